"""Document quality filters based on basic text statistics and per-language perplexity bands."""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, lit, struct, when, xxhash64

from starclean.llm import kneser_ney
from starclean.llm.arrays import run_indices, run_sums
from starclean.llm.texts import (
    CASE_SENSITIVE_TABLE,
    PUNCTUATION,
    WHITE_SPACE,
    HashedWords,
    as_bytes,
    hash_windows,
    hash_words,
    make_text_udf,
    to_struct_array,
    window_starts,
)
from starclean.runtime.scratch import ScratchWorkspace, store

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOLS = b"#*$%&|<>"
# Whitespace and UTF-8 continuation bytes.
_UNCOUNTED_BYTES = WHITE_SPACE + bytes(range(0x80, 0xC0))
_REPEAT_NGRAM_SIZE = 3


class PerplexityBand(NamedTuple):
    """The accepted perplexity range, as exponents of the language's median perplexity."""

    lower: float = 0.6
    upper: float = 1.25


DEFAULT_BAND = PerplexityBand()


def evaluate_quality(
    docs: DataFrame,
    order: int = 2,
    band: PerplexityBand = DEFAULT_BAND,
    language_bands: Mapping[str, PerplexityBand] | None = None,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Return one quality result per (``doc_id``, ``text``, ``lang``) row, ignoring other columns.

    ``base_failed`` flags texts with too few words or too many words in repeated trigrams. The rest
    are ``kept`` if their ``perplexity``, under an n-gram model of ``order`` trained on all of
    ``docs``, is within their language's band; otherwise ``reason`` says if it is too high or low.
    Perplexity is normalized by the number of words containing a letter or digit, so standalone
    punctuation adds to the loss without inflating the word count.

    The model memorizes heavily duplicated text, but its unigram level cannot, because it uses
    continuation counts instead of raw frequencies. ``perplexity_power`` is therefore the higher of
    the full-order and unigram scores, each relative to its own median, so duplication neither
    causes good text to be rejected nor lets low-quality text pass.

    Null text has no words and fails. Documents with a null ``lang`` share a separate band. Texts
    are deduplicated when computing medians, and duplicate rows all get the same result.
    ``text_key`` is the ``xxhash64`` of the text. Empty input returns no rows.
    """
    model = kneser_ney.train(docs, order)
    counts_schema = ", ".join(
        f"{name} bigint" for name in (*COUNT_COLUMNS, "n_real_words")
    )
    counts_df = docs.select(
        "doc_id",
        "lang",
        xxhash64("text").alias("text_key"),
        make_text_udf(_compute_text_counts, counts_schema)("text").alias("counts"),
    ).select("doc_id", "lang", "text_key", "counts.*")
    too_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    with ScratchWorkspace() as workspace:
        log_probs_df = workspace.store(kneser_ney.log_probabilities(docs, model))
        scored_df = store(
            counts_df.join(log_probs_df, "text_key", "left").withColumns(
                {
                    "base_failed": (col("n_words") < min_words) | too_repetitive,
                    "entropy": expr("-log_probability / (n_real_words + 1)"),
                    "word_entropy": expr("-word_log_probability / (n_real_words + 1)"),
                    "language": struct("lang"),
                }
            )
        )

    perplexity_power = expr("greatest(entropy / median, word_entropy / word_median)")
    lower, upper = _perplexity_band_bounds(band, language_bands or {})
    reason = (
        when(col("base_failed"), "base")
        .when(perplexity_power > upper, "high_perplexity")
        .when(perplexity_power < lower, "low_perplexity")
    )
    return scored_df.join(
        store(_median_entropies_by_language(scored_df)), "language", "left"
    ).select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        reason.isNull().alias("kept"),
        reason.alias("reason"),
        exp("entropy").alias("perplexity"),
        perplexity_power.alias("perplexity_power"),
        "lang",
        "text_key",
    )


def filter_by_quality(docs: DataFrame, quality_df: DataFrame) -> DataFrame:
    """Return the unmodified rows of ``docs`` that ``evaluate_quality`` marked as ``kept``."""
    passed_df = quality_df.filter("kept").select(
        struct("doc_id", "lang", "text_key").alias("row")
    )
    join_key = struct(
        docs["doc_id"], docs["lang"], xxhash64(docs["text"]).alias("text_key")
    )
    return docs.join(passed_df, join_key == passed_df["row"], "left_semi")


def _perplexity_band_bounds(
    band: PerplexityBand, language_bands: Mapping[str, PerplexityBand]
) -> tuple[Column, Column]:
    bounds = lit(list(band))
    for language, language_band in language_bands.items():
        bounds = when(col("lang") == language, lit(list(language_band))).otherwise(
            bounds
        )
    return bounds[0], bounds[1]


def _median_entropies_by_language(scored_df: DataFrame) -> DataFrame:
    """Compute both median entropies per language, to 0.01, from a histogram of distinct texts."""
    eligible_df = scored_df.filter("NOT base_failed")
    entropies_df = eligible_df.select("language", "text_key", "entropy", "word_entropy")
    unpivoted_df = entropies_df.distinct().unpivot(
        "language", ["entropy", "word_entropy"], "kind", "value"
    )
    bins = unpivoted_df.groupBy(
        "language", "kind", expr("greatest(round(value, 2), 0.01D) AS bin")
    )
    window = Window.partitionBy("language", "kind")
    reached_median = 2 * F.sum("count").over(window.orderBy("bin")) >= F.sum(
        "count"
    ).over(window)
    upper_half_df = bins.count().withColumn("reached", reached_median).filter("reached")
    return upper_half_df.groupBy("language").agg(
        expr("min(bin) FILTER (WHERE kind = 'entropy') AS median"),
        expr("min(bin) FILTER (WHERE kind = 'word_entropy') AS word_median"),
    )


def _compute_text_counts(column: pa.Array) -> pa.StructArray:
    texts = as_bytes(column)
    words = hash_words(texts, CASE_SENSITIVE_TABLE)
    return to_struct_array(
        n_words=words.counts,
        word_chars=[len(text.translate(None, _UNCOUNTED_BYTES)) for text in texts],
        n_symbols=[len(text) - len(text.translate(None, _SYMBOLS)) for text in texts],
        n_dup_lines=[_count_duplicate_lines(text) for text in texts],
        n_repeat_words=_count_repeated_ngram_words(words),
        n_real_words=[len(text.translate(None, PUNCTUATION).split()) for text in texts],
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_ngram_words(words: HashedWords) -> np.ndarray:
    """Count the words in each text that belong to an n-gram repeated within that text."""
    starts, ngram_counts = window_starts(words.counts, _REPEAT_NGRAM_SIZE)
    keys = hash_windows(words.hashes, starts, _REPEAT_NGRAM_SIZE) + run_indices(
        ngram_counts
    ).view(np.uint64)
    sort_order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[sort_order]) == 0)
    repeated_starts = starts[
        sort_order[np.concatenate((duplicate_indices, duplicate_indices + 1))]
    ]
    is_repeated = np.zeros(len(words.hashes), bool)
    for offset in range(_REPEAT_NGRAM_SIZE):
        is_repeated[repeated_starts + offset] = True
    return run_sums(is_repeated, words.counts)
