"""Tests for the Jaccard join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starclean.llm import signature_tree
from starclean.llm.jaccard import jaccard_join, deduplicate_by_component
from starclean.llm.signature_tree import Linker, build_tree, build_leaves
from tests.llm.support import (
    EDGE_CASE_ROWS,
    sort_rows,
    documents,
    mutate_text,
    ascii_lower,
    generate_text,
    split_words,
)


def shingles(text, width=5):
    words = split_words(ascii_lower(text))
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def connected_components(num_nodes, links):
    components = [{node} for node in range(num_nodes)]
    for a, b in links:
        for node in (merged := components[a] | components[b]):
            components[node] = merged
    return components


def brute_force_links(sets, percent):
    for a, b in combinations(range(len(sets)), 2):
        overlap = len(sets[a] & sets[b])
        if overlap and 100 * overlap >= percent * (
            len(sets[a]) + len(sets[b]) - overlap
        ):
            yield a, b


def reference_cluster_members(rows, width=5, percent=80):
    sets = [shingles(row[1], width) for row in rows]
    for row, shingle_set, component in zip(
        rows, sets, connected_components(len(rows), brute_force_links(sets, percent))
    ):
        ids = [rows[member][0] for member in component if rows[member][0] is not None]
        yield row[0], len(shingle_set), min(ids, default=None)


def tree_links(sets, percent):
    tokens = np.array([token for token_set in sets for token in token_set])
    tree = build_tree(build_leaves(tokens, np.array(list(map(len, sets)))))
    return list(Linker(range(len(sets)), percent).links(tree, tree))


@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=1, max_size=25),
    st.sampled_from([50, 80, 100]),
)
def test_signature_tree_components_match_brute_force(sets, percent):
    links = tree_links(sets, percent)
    assert all(
        similarity == len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b, similarity in links
    )
    actual = connected_components(len(sets), [link[:2] for link in links])
    assert actual == connected_components(len(sets), brute_force_links(sets, percent))


@pytest.mark.parametrize("own_tokens, links", [(3, 1999), (30, 0)])
def test_comparison_count_is_linear_for_heavily_overlapping_sets(own_tokens, links):
    sets = [
        {*range(100), *range(100 * n, 100 * n + own_tokens)} for n in range(1, 2001)
    ]
    with patch.object(
        signature_tree, "best_case", wraps=signature_tree.best_case
    ) as best_case_spy:
        assert len(tree_links(sets, 80)) == links
    assert best_case_spy.call_count < 10 * len(sets)


def make_near_duplicate_corpus():
    """Build rows with near-threshold clusters, a long chain, shared passages, exact ties and short texts."""
    texts = [mutate_text(generate_text("crowd", 150), n, n % 6) for n in range(120)]
    texts += [
        mutate_text(generate_text(n // 3, 30 + n // 3), n, n % 3) for n in range(90)
    ]
    chain = generate_text("chain", 400).split()
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 9)]
    texts += [
        f"{generate_text('passage', 80)} {generate_text(-n, n)}" for n in range(1, 40)
    ]
    unique_words = [f"w{n}" for n in range(200)]
    texts += [
        " ".join(unique_words[a:b])
        for a, b in [(0, 54), (0, 44), (100, 154), (100, 143)]
    ]
    texts += ["a b", "A\tb ", "b a", "a b c d e", "a b c d e f", "É x", "é x"]
    random.Random(5).shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS, (None, texts[0])]


@pytest.mark.parametrize(
    "width, percent, tile_load", [(5, 80, 500_000), (5, 80, 4000), (2, 65, 9000)]
)
def test_join_components_match_brute_force(
    spark, as_if_large, width, percent, tile_load
):
    rows = make_near_duplicate_corpus()
    members_df, links_df = jaccard_join(
        documents(spark, rows), width, percent, tile_load
    )
    actual = members_df.select("doc_id", "n_shingles", "component_id").collect()
    assert sort_rows(actual) == sort_rows(
        reference_cluster_members(rows, width, percent)
    )
    assert min(row.similarity for row in links_df.collect()) >= percent / 100


@pytest.mark.parametrize("tile_load", [500_000, 9000])
def test_every_link_option_returns_distinct_links_and_degrees(spark, tile_load):
    rows = list(enumerate(row[1] for row in make_near_duplicate_corpus()))
    pairs = list(brute_force_links([shingles(text) for _, text in rows], 80))
    result = jaccard_join(documents(spark, rows), tile_load=tile_load, every_link=True)
    members = result.members.orderBy("doc_id").collect()
    assert sort_rows(row[:3] for row in members) == sort_rows(
        reference_cluster_members(rows)
    )
    degrees = Counter(member for pair in pairs for member in pair)
    assert [row.n_links for row in members] == [degrees[doc_id] for doc_id, _ in rows]
    key_pairs = {
        tuple(sorted(members[member].set_key for member in pair)) for pair in pairs
    }
    actual_links = result.links.select("link", "node").collect()
    assert sort_rows(actual_links) == sort_rows((a, b) for a, b in key_pairs if a != b)


def test_deduplication_keeps_one_full_row_per_component(spark):
    text = generate_text("original", 200)
    rows = [
        (5, text),
        (3, mutate_text(text, 1, 1)),
        (3, mutate_text(text, 1, 1)),
        (4, text.upper()),
    ]
    docs = documents(
        spark,
        [*rows, (6, generate_text(6)), (7, ""), (8, ""), (9, None), (None, "alone")],
    )
    deduplicated_df = deduplicate_by_component(docs, jaccard_join(docs).members)
    assert deduplicated_df.columns == docs.columns
    assert sort_rows(deduplicated_df.select("doc_id").collect()) == [
        (3,),
        (6,),
        (7,),
        (8,),
        (9,),
        (None,),
    ]


@pytest.mark.parametrize("every_link", [False, True])
def test_empty_input_returns_no_members(spark, every_link):
    assert (
        jaccard_join(documents(spark, []), every_link=every_link).members.collect()
        == []
    )
