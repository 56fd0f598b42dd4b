"""Tests that packing places each token exactly once, in allowed sequence lengths with little padding."""

import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starclean.llm.packing import (
    SEQUENCE_COSTS,
    best_fit_decreasing,
    build_packed_sequences,
    pack_documents,
)
from tests.llm.support import sort_rows
from tests.support import table

COSTS = {8: 12.0, 16: 20.0, 32: 50.0}


def reference_best_fit(sizes):
    bins = []
    for i, size in enumerate(sizes):
        candidate_bins = [bin_ for bin_ in bins if bin_[0] - sum(bin_[1]) >= size]
        if not candidate_bins:
            overflows = {c: sum(sizes[i:]) - c for c in COSTS if c >= size}
            total_costs = {
                c: COSTS[c] + (n > 0) * max(12, n * 20 / 16)
                for c, n in overflows.items()
            }
            bins.append((min(total_costs, key=total_costs.get), []))
        min(candidate_bins or bins[-1:], key=lambda bin_: bin_[0] - sum(bin_[1]))[
            1
        ].append(size)
    return [
        (min(c for c in COSTS if c >= sum(contents)), contents) for _, contents in bins
    ]


@given(st.lists(st.integers(1, 32), max_size=40))
def test_best_fit_matches_brute_force(sizes):
    sizes.sort(reverse=True)
    bin_ids, _, capacities = best_fit_decreasing(sizes, COSTS)
    contents = [
        [size for size, bin_id in zip(sizes, bin_ids) if bin_id == i]
        for i in range(len(capacities))
    ]
    assert list(zip(capacities, contents)) == reference_best_fit(sizes)


def test_best_fit_picks_cheapest_capacity_and_shrinks_bins_to_fit():
    assert best_fit_decreasing([20, 12, 9, 7], COSTS).capacities == [32, 16]
    assert best_fit_decreasing([8, 8, 8], {8: 12.0, 15: 13.0}).capacities == [8, 8, 8]


def make_lengths_df(spark, rows):
    return table(spark, rows, doc_id="bigint", n_tokens="bigint").selectExpr(
        "*", "1 AS total"
    )


def test_packs_each_token_once_regardless_of_partitioning(spark):
    rng = random.Random(3)
    sizes = {
        n: 700 if n % 3 else int(rng.lognormvariate(6.5, 1.2)) + 1 for n in range(3000)
    }
    sizes |= {-1: 8192, -2: 8193, -3: 1_000_000}
    lengths_df = make_lengths_df(spark, sizes.items())
    placements = pack_documents(lengths_df, pool_pieces=1000).collect()
    assert sort_rows(placements) == sort_rows(
        pack_documents(lengths_df.repartition(7), pool_pieces=1000).collect()
    )

    tokens_per_doc = defaultdict(int)
    tokens_per_sequence = defaultdict(int)
    capacities = {}
    for row in sorted(placements, key=lambda row: row.first_token):
        assert (
            row.first_token == tokens_per_doc[row.doc_id]
            and row.first_token % 8192 == 0
        )
        tokens_per_doc[row.doc_id] += row.n_tokens
    for row in sorted(placements, key=lambda row: row.offset):
        assert row.offset == tokens_per_sequence[row.sequence_id]
        tokens_per_sequence[row.sequence_id] += row.n_tokens
        capacities[row.sequence_id] = row.capacity
    assert tokens_per_doc == sizes
    assert capacities == {
        n: min(c for c in SEQUENCE_COSTS if c >= tokens_per_sequence[n])
        for n in tokens_per_sequence
    }
    assert sum(tokens_per_sequence.values()) > 0.94 * sum(capacities.values())


def test_handles_edge_case_rows_and_empty_input(spark):
    edge_case_rows = [(1, None), (2, 0), (3, -4), (None, 5), (4, 3), (4, 3)]
    placements_df = pack_documents(
        make_lengths_df(spark, edge_case_rows), COSTS
    ).select("doc_id", "offset", "capacity")
    assert sort_rows(placements_df.collect()) == [(4, 5, 16), (4, 8, 16), (None, 0, 16)]
    assert pack_documents(make_lengths_df(spark, [])).collect() == []


def test_sequences_contain_token_ids_and_padding(spark):
    ids_by_doc = {1: range(100, 140), 2: range(200, 205), 3: range(0)}
    rows = [
        (doc_id, np.array(ids, "<u4").tobytes(), len(ids))
        for doc_id, ids in ids_by_doc.items()
    ]
    encoded_df = spark.createDataFrame(
        rows, "doc_id bigint, ids binary, n_tokens bigint"
    )
    sequences = sorted(
        build_packed_sequences(
            pack_documents(encoded_df, COSTS), encoded_df, 7
        ).collect()
    )
    assert [
        (np.frombuffer(row.ids, "<u4").tolist(), row.offsets) for row in sequences
    ] == [
        ([*range(100, 132)], [0]),
        ([*range(132, 140), *range(200, 205), 7, 7, 7], [0, 8]),
    ]


def test_rejects_empty_sequence_costs(spark):
    with pytest.raises(ValueError):
        pack_documents(make_lengths_df(spark, []), {})
