"""License detection using a positional inverted index of rare words.

A text that contains most of a template must contain one of its few rarest words, so only those are
indexed, each with its position in the template. An index hit gives a candidate start offset, which
matches if all key phrases and enough of the other words occur near their expected positions.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starclean.llm.arrays import (
    run_offsets,
    search_sorted_keys,
    run_sums,
    unique_per_run,
)
from starclean.llm.license_templates import TEMPLATES, Template
from starclean.llm.shards import Batches, Columns, map_to_rows, count_keys
from starclean.llm.texts import (
    TERMS_TABLE,
    as_bytes,
    hash_words,
    make_text_udf,
    iter_slices,
    to_struct_array,
)

# Position tolerance, in words, for a word or key phrase. Allows for insertions and deletions.
SLACK = 3

_SCAN_SCHEMA = """
    n_words bigint,
    labels array<string>,
    matches array<struct<label string, template bigint, start bigint, size bigint, score double>>
"""
_MATCH_TYPE = pa.struct(
    {
        "label": pa.string(),
        "template": pa.int64(),
        "start": pa.int64(),
        "size": pa.int64(),
        "score": pa.float64(),
    }
)


class _CompiledTemplate(NamedTuple):
    """A template's word hashes, key phrases with their positions, and minimum matching word count."""

    label: str
    words: list[int]
    phrases: list[tuple[int, list[int]]]
    needed: int


# Maps each indexed word hash to its (template index, position in template) pairs.
_Postings = dict[int, list[tuple[int, int]]]


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, min_percent: int = 80
) -> DataFrame:
    """Scan the full ``text`` for licenses and add ``n_words``, ``matches`` and ``labels`` columns.

    Words are runs of ASCII letters (case-insensitive), digits and non-ASCII characters. Each match
    has the template's ``label`` and index, a ``start`` word offset, a ``size`` in words, and a
    ``score``: the fraction of template words found, which must reach ``min_percent`` percent.
    ``labels`` holds the sorted labels of matches not contained in a longer match, so a Lesser
    General Public License is not also reported as a General Public License. Document frequencies
    are computed over all of ``docs`` and affect only the lookup cost, never the results.

    Null text has no words or matches. All rows, including duplicates, and all other columns are
    preserved; existing columns with the output names are overwritten. Empty input returns no rows.
    """
    patterns = [_compile_template(template, min_percent) for template in templates]
    postings = _build_inverted_index(patterns, _document_frequencies(docs, patterns))
    scan_udf = make_text_udf(partial(_scan_texts, patterns, postings), _SCAN_SCHEMA)
    scanned_df = docs.withColumn("matches", scan_udf("text"))
    output_columns = ("n_words", "matches", "labels")
    return scanned_df.withColumns(
        {name: col("matches")[name] for name in output_columns}
    )


def _hash_terms(text: str) -> list[int]:
    return hash_words([text.encode()], TERMS_TABLE).hashes.tolist()


def _phrase_matches_at(words: list[int], phrase: list[int], offset: int) -> bool:
    return offset >= 0 and words[offset : offset + len(phrase)] == phrase


def _compile_template(template: Template, min_percent: int) -> _CompiledTemplate:
    words, phrases = _hash_terms(template.wording), []
    for text in template.key_phrases or (template.wording,):
        phrase = _hash_terms(text)
        offsets = [
            offset
            for offset in range(len(words))
            if _phrase_matches_at(words, phrase, offset)
        ]
        if not phrase or not offsets:
            raise ValueError(
                f"The {template.label} template lacks its key phrase {text!r}."
            )
        phrases.append((offsets[0], phrase))
    return _CompiledTemplate(
        template.label, words, phrases, math.ceil(len(words) * min_percent / 100)
    )


def _document_frequencies(
    docs: DataFrame, patterns: list[_CompiledTemplate]
) -> dict[int, int]:
    """Count the rows containing each template word, collecting one count per word to the driver."""
    template_words = np.array(
        sorted({word for pattern in patterns for word in pattern.words}), np.uint64
    )

    def count_partition(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for chunk in iter_slices(batch["text"]):
                hashes, counts = hash_words(as_bytes(batch["text"][chunk]), TERMS_TABLE)
                in_template, _ = search_sorted_keys(template_words, hashes)
                yield count_keys(
                    unique_per_run(hashes[in_template], run_sums(in_template, counts))[
                        0
                    ]
                )

    totals_df = (
        map_to_rows(docs.select("text"), count_partition, "word", "rows")
        .groupBy("word")
        .sum("rows")
    )
    return {word % 2**64: doc_count for word, doc_count in totals_df.collect()}


def _build_inverted_index(
    patterns: list[_CompiledTemplate], frequencies: dict[int, int]
) -> _Postings:
    """Index each template's k + 1 rarest words, where k is the number of words a match may omit."""
    postings = defaultdict(list)
    for template_idx, pattern in enumerate(patterns):
        rarest_first = sorted(
            enumerate(pattern.words), key=lambda entry: frequencies.get(entry[1], 0)
        )
        for position, word in rarest_first[: len(pattern.words) - pattern.needed + 1]:
            postings[word].append((template_idx, position))
    return dict(postings)


def _scan_texts(
    patterns: list[_CompiledTemplate], postings: _Postings, texts: pa.Array
) -> pa.StructArray:
    hashes, counts = hash_words(as_bytes(texts), TERMS_TABLE)
    is_indexed, _ = search_sorted_keys(np.array(sorted(postings), np.uint64), hashes)
    text_offsets = run_offsets(counts)
    matches = [[] for _ in counts]
    for text_idx in np.flatnonzero(run_sums(is_indexed, counts)):
        text_slice = slice(text_offsets[text_idx], text_offsets[text_idx + 1])
        words = hashes[text_slice].tolist()
        alignments = {
            (text_pos - template_pos + shift, template_idx)
            for text_pos in np.flatnonzero(is_indexed[text_slice]).tolist()
            for template_idx, template_pos in postings[words[text_pos]]
            for shift in range(-SLACK, SLACK + 1)
        }
        for start, template_idx in sorted(alignments):
            pattern = patterns[template_idx]
            if score := _score_match(pattern, words, start):
                span_start = max(start, 0)
                span_end = min(start + len(pattern.words), len(words))
                matches[text_idx].append(
                    (
                        pattern.label,
                        template_idx,
                        span_start,
                        span_end - span_start,
                        score,
                    )
                )
    return to_struct_array(
        n_words=counts,
        labels=pa.array(map(_outermost_match_labels, matches), pa.list_(pa.string())),
        matches=pa.array(matches, pa.list_(_MATCH_TYPE)),
    )


def _outermost_match_labels(
    matches: list[tuple[str, int, int, int, float]],
) -> list[str]:
    """Return the labels of matches not contained in a longer match, using one interval sweep."""
    spans = {(start, size) for _, _, start, size, _ in matches}
    outer_spans, max_end = set(), 0
    for start, size in sorted(spans, key=lambda span: (span[0], -span[1])):
        if start + size > max_end:
            outer_spans.add((start, size))
            max_end = start + size
    return sorted(
        {label for label, _, start, size, _ in matches if (start, size) in outer_spans}
    )


def _score_match(pattern: _CompiledTemplate, words: list[int], start: int) -> float:
    """Return the fraction of template words found when aligned at ``start``, or 0 for no match.

    The first key phrase must be at its exact position, so a notice matches at only one offset.
    """
    (position, phrase), *other_phrases = pattern.phrases
    if not _phrase_matches_at(words, phrase, start + position):
        return 0.0
    nearby_starts = range(start - SLACK, start + SLACK + 1)

    def occurs_near(position: int, phrase: list[int]) -> bool:
        return any(
            _phrase_matches_at(words, phrase, offset + position)
            for offset in nearby_starts
        )

    if not all(occurs_near(*entry) for entry in other_phrases):
        return 0.0
    n_matched = sum(
        occurs_near(position, [word]) for position, word in enumerate(pattern.words)
    )
    return n_matched / len(pattern.words) if n_matched >= pattern.needed else 0.0
