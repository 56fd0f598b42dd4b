"""Tests that fingerprints depend only on the terms in the document frequency band."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from starclean.llm.fingerprints import (
    fingerprint,
    build_lexicon,
    fingerprint_similarity,
    with_fingerprints,
)
from tests.llm.support import EDGE_CASE_ROWS, documents, extract_terms


def article(seed):
    """Generate a text with two stop words, 80 mid-frequency terms and one unique term."""
    mid_freq_terms = [
        f"term{term_id}" for term_id in random.Random(seed).sample(range(3000), 80)
    ]
    return " ".join(["the", "and", *mid_freq_terms, f"own{seed}"])


TEXTS = [article(seed) for seed in range(300)]


@pytest.fixture(scope="module")
def compare(spark):
    lexicon = build_lexicon(documents(spark, list(enumerate(TEXTS))))

    def compute_similarities(pairs):
        pairs_df = documents(spark, [(i, *pair) for i, pair in enumerate(pairs)])
        fingerprint_cols = (
            fingerprint(col(name), lexicon).alias(name) for name in ("text", "lang")
        )
        fingerprints_df = pairs_df.select("doc_id", *fingerprint_cols)
        similarity_df = fingerprints_df.select(
            "doc_id", fingerprint_similarity(col("text"), col("lang"))
        )
        return [value for _, value in sorted(similarity_df.collect())]

    return compute_similarities


def test_fingerprint_depends_only_on_terms_in_frequency_band(compare):
    frequencies = Counter(term for text in TEXTS for term in set(extract_terms(text)))
    in_band = [
        [term for term in extract_terms(text) if 2 <= frequencies[term] <= 30]
        for text in TEXTS
    ]
    rewritten = [", ".join(reversed(terms * 2)).upper() for terms in in_band]
    assert set(compare(zip(TEXTS, rewritten))) == {1.0}


def test_similarity_decreases_as_more_terms_are_replaced(compare):
    def mean_similarity(prefix_length):
        pairs = [
            (
                text,
                " ".join(text.split()[:prefix_length] + other.split()[prefix_length:]),
            )
            for text, other in zip(TEXTS[:100], TEXTS[100:])
        ]
        return sum(compare(pairs)) / len(pairs)

    few_replaced, third_replaced, unrelated = map(mean_similarity, (80, 55, 0))
    assert 1 > few_replaced > 0.8 and 0.55 > third_replaced > 0.25 and unrelated < 0.03


def test_texts_without_lexicon_terms_fall_back_to_other_terms(compare):
    pairs = [
        ("the and", "and the"),
        ("never seen", "quite new"),
        (None, " ?! "),
        ("", "the"),
    ]
    assert compare(pairs) == [1.0, 0.0, 1.0, 0.0]


def test_edge_case_rows_get_consistent_non_null_fingerprints(spark):
    rows = (
        with_fingerprints(documents(spark, EDGE_CASE_ROWS))
        .select("text", "fingerprint")
        .collect()
    )
    assert len(rows) == len(EDGE_CASE_ROWS) and None not in {
        row.fingerprint for row in rows
    }
    assert len(set(rows)) == len({row.text for row in rows})
    assert with_fingerprints(documents(spark, [])).collect() == []
