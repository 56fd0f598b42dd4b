"""Tests for the Kneser-Ney model against a textbook reference, and the quality rules built on it."""

import math
import re
import string
from collections import Counter, defaultdict
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql.functions import xxhash64

from starclean.llm import kneser_ney
from starclean.llm.quality import (
    COUNT_COLUMNS,
    PerplexityBand,
    evaluate_quality,
    filter_by_quality,
)
from starclean.llm.shards import to_payload_rows
from starclean.llm.texts import CASE_SENSITIVE_TABLE, hash_words
from tests.llm.support import (
    EDGE_CASE_ROWS,
    sort_rows,
    documents,
    mutate_text,
    generate_text,
    split_words,
)
from tests.support import get_explain_output


def reference_discounts(counts):
    n = Counter(counts)
    if all(n[count] for count in range(1, 5)):
        y = n[1] / (n[1] + 2 * n[2])
        estimates = [
            count - (count + 1) * y * n[count + 1] / n[count] for count in (1, 2, 3)
        ]
        if min(estimates) > 0:
            return estimates
    return [0.5, 1.0, 1.5]


def reference_log_probabilities(texts, order, min_count):
    def extract_ngrams(text):
        spaced = re.sub(f"[{re.escape(string.punctuation)}]+", r" \g<0> ", text or "")
        slots = kneser_ney.word_slots(
            hash_words([spaced.encode()], CASE_SENSITIVE_TABLE).hashes
        )
        tokens = ["start"] * (order - 1) + slots.tolist() + ["end"]
        return list(zip(*(tokens[offset:] for offset in range(order))))

    counts = {order: Counter(ngram for text in texts for ngram in extract_ngrams(text))}
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(ngram[1:] for ngram in counts[n + 1])
    discounted = defaultdict(float)
    totals = Counter()
    backoff_mass = Counter()
    for n, ngram_counts in counts.items():
        discounts = reference_discounts(ngram_counts.values())
        for ngram, count in ngram_counts.items():
            discount = (
                count if n > 1 and count < min_count else discounts[min(count, 3) - 1]
            )
            discounted[ngram] = count - discount
            totals[ngram[:-1]] += count
            backoff_mass[ngram[:-1]] += discount

    def probability(ngram):
        if not ngram:
            return 1 / (2**20 - 2)
        return (
            discounted[ngram] + backoff_mass[ngram[:-1]] * probability(ngram[1:])
        ) / totals[ngram[:-1]]

    return {
        text: [
            sum(math.log(probability(ngram[-n:])) for ngram in extract_ngrams(text))
            for n in (order, 1)
        ]
        for text in texts
    }


@pytest.mark.parametrize(
    "order, min_count, head_size",
    [(2, 2, 500), (2, 4, 500), (3, 1, 10**6), (3, 2, 2000)],
)
def test_scores_match_reference_model_regardless_of_head_size(
    spark, order, min_count, head_size
):
    rows = [
        (seed, generate_text(seed % 50, lang="eo")) for seed in range(60)
    ] + EDGE_CASE_ROWS
    docs = documents(spark, rows)
    model = kneser_ney.train(docs, order, min_count, head_size)
    texts_df = docs.select("text", xxhash64("text").alias("text_key")).distinct()
    scores = texts_df.join(
        kneser_ney.log_probabilities(docs, model), "text_key"
    ).collect()
    expected = reference_log_probabilities([row[1] for row in rows], order, min_count)
    assert len(scores) == len(expected)
    for row in scores:
        actual = [row.log_probability, row.word_log_probability]
        assert actual == pytest.approx(expected[row.text], rel=1e-4, abs=2e-3)


def test_bigram_weights_require_single_shuffle(spark):
    docs = documents(
        spark, [(seed, generate_text(seed)) for seed in range(5)] + EDGE_CASE_ROWS
    )
    with patch.object(kneser_ney, "store", wraps=kneser_ney.store) as store_spy:
        kneser_ney.train(docs)
    [weights_df] = store_spy.call_args.args
    assert get_explain_output(weights_df).count("Exchange") == 1


def test_rare_bigrams_are_aggregated_per_context_before_shuffle():
    batch = pa.record_batch({"text": ["a b"] * 2 + [f"a w{n}" for n in range(50)]})
    [bigrams] = kneser_ney._count_ngrams(2, [batch])
    [(contexts, _, counts)] = kneser_ney._key_by_context(
        2, 2, to_payload_rows(*bigrams)
    )
    by_context = defaultdict(list)
    for context, count in zip(contexts, counts):
        by_context[context].append(count)
    assert sorted(max(by_context.values(), key=len)) == [2, 50]
    assert counts.sum() == 3 * 52


def reference_counts(text):
    words, text = split_words(text), text or ""
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    counts = len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text))
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return *counts, len(lines) - len(set(lines)), len(repeated_positions), failed


CLEAN_DOCS = [
    (seed, generate_text(seed, 150, lang), lang)
    for seed, lang in enumerate(["ka", "ka", "ur"] * 70)
]
DUPLICATE_DOCS = [
    (1000 + n, mutate_text(generate_text("copied", 150), n, n % 2), "ka")
    for n in range(100)
]
# Synthetic, deliberately corrupted texts. The first one is duplicated across several rows.
SYMBOL_HEAVY_TEXT = " ".join(
    word + "#$%"[i % 3] * 3 for i, word in enumerate(generate_text("symbols").split())
)
LOW_QUALITY_DOCS = [(2000 + n, SYMBOL_HEAVY_TEXT, "ka") for n in range(3)] + [
    (2003, " | ".join(dict.fromkeys(generate_text("menu").split())), "ka"),
    (2004, generate_text("mislabelled", lang="eo"), "ur"),
    (2005, "buy now please " * 30, "ka"),
]


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(
        spark, CLEAN_DOCS + DUPLICATE_DOCS + LOW_QUALITY_DOCS + EDGE_CASE_ROWS
    )


@pytest.fixture(scope="module")
def verdicts(corpus):
    return evaluate_quality(corpus)


def test_counts_match_python_reference(verdicts):
    expected = [
        (row[0], *reference_counts(row[1]))
        for row in CLEAN_DOCS + DUPLICATE_DOCS + LOW_QUALITY_DOCS + EDGE_CASE_ROWS
    ]
    assert sort_rows(
        verdicts.select("doc_id", *COUNT_COLUMNS, "base_failed").collect()
    ) == sort_rows(expected)
    assert verdicts.filter("kept IS NULL OR base_failed AND kept").isEmpty()


def test_keeps_clean_and_rejects_low_quality_docs_regardless_of_duplicates(verdicts):
    reasons = {row.doc_id: row.reason for row in verdicts.collect()}
    assert {reasons[row[0]] for row in CLEAN_DOCS + DUPLICATE_DOCS} == {None}
    assert [reasons[row[0]] for row in LOW_QUALITY_DOCS] == ["high_perplexity"] * 5 + [
        "base"
    ]
    assert reasons[None] is reasons[9011] is reasons[2**62 + 1] is None


def test_filtering_preserves_columns_and_duplicate_rows(corpus, verdicts):
    filtered_df = filter_by_quality(corpus, verdicts)
    assert filtered_df.columns == corpus.columns
    expected_df = verdicts.filter("kept").select("doc_id")
    assert sort_rows(filtered_df.select("doc_id").collect()) == sort_rows(
        expected_df.collect()
    )


def test_perplexity_band_can_be_overridden_per_language(spark):
    verdicts_df = evaluate_quality(
        documents(spark, CLEAN_DOCS), language_bands={"ur": PerplexityBand(0.99, 1.02)}
    )
    assert set(map(tuple, verdicts_df.select("lang", "reason").collect())) == {
        ("ka", None),
        ("ur", None),
        ("ur", "low_perplexity"),
        ("ur", "high_perplexity"),
    }


def test_empty_input_returns_no_verdicts(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []
