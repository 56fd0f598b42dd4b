"""Tests for the license index against a brute-force search of every position."""

import random

import pytest

from starclean.llm.license_templates import TEMPLATES, Template
from starclean.llm.licenses import SLACK, scan_licenses
from tests.llm.support import (
    EDGE_CASE_ROWS,
    sort_rows,
    documents,
    generate_text,
    extract_terms,
)

MIT = next(
    template.wording
    for template in TEMPLATES
    if template.label == "mit" and template.key_phrases
)


def reference_matches(text):
    words = extract_terms(text)

    def occurs_near(phrase, position, slack):
        window = range(max(position - slack, 0), position + slack + 1)
        return any(words[i : i + len(phrase)] == phrase for i in window)

    for template_id, template in enumerate(TEMPLATES):
        template_words = extract_terms(template.wording)
        phrases = [extract_terms(phrase) for phrase in template.key_phrases] or [
            template_words
        ]
        offsets = [
            next(
                i
                for i in range(len(template_words))
                if template_words[i : i + len(phrase)] == phrase
            )
            for phrase in phrases
        ]
        slacks = [0] + [SLACK] * len(phrases)
        for start in range(-len(template_words), len(words)):
            if all(
                map(
                    occurs_near, phrases, [start + offset for offset in offsets], slacks
                )
            ):
                num_matched = sum(
                    occurs_near([word], start + i, SLACK)
                    for i, word in enumerate(template_words)
                )
                if 100 * num_matched >= 80 * len(template_words):
                    yield template_id, max(start, 0), num_matched / len(template_words)


def make_corrupted_notices(seed):
    """Mix synthetic prose with license texts that have words dropped, replaced or inserted."""
    rng, words = random.Random(seed), []
    for template in rng.sample(TEMPLATES, 3) + rng.sample(TEMPLATES[-7:], 2):
        for word in template.wording.split():
            words += rng.choices(
                [[word], [], ["other"], [word, "more"]], [30, 1, 1, 1]
            )[0]
        words += generate_text(seed, rng.randrange(4)).split()
    return " ".join(words)


def test_scan_matches_brute_force_search(spark):
    rows = [(seed, make_corrupted_notices(seed)) for seed in range(80)]
    scanned = scan_licenses(documents(spark, rows)).collect()
    actual = [
        (row.doc_id, m.template, m.start, m.score)
        for row in scanned
        for m in row.matches
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, *match) for doc_id, text in rows for match in reference_matches(text)
    )
    assert sum(score < 1 for *_, score in actual) > 20


def test_labels_use_most_specific_license(spark):
    expected = {
        "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
        "the GNU LESSER GENERAL PUBLIC\n * LICENSE, or the MIT_license": [
            "lgpl",
            "mit",
        ],
        MIT.replace("any person", "anyone at all"): ["mit"],
        MIT.replace("without restriction", "with restrictions"): [],
        "submit license plates, mit licenses, mité license, license mit": [],
    }
    scanned = scan_licenses(documents(spark, list(enumerate(expected)))).collect()
    assert {row.text: row.labels for row in scanned} == expected


def test_repeated_nested_names_are_labelled_by_outermost_match(spark):
    nested = "Lesser General Public License " * 60_000
    rows = [(1, nested), (2, nested + "or General Public License")]
    scanned_df = scan_licenses(documents(spark, rows)).select("doc_id", "labels")
    assert dict(scanned_df.collect()) == {1: ["lgpl"], 2: ["gpl", "lgpl"]}


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [*EDGE_CASE_ROWS, (1, generate_text(1, 50_000) + " MIT License" * 2000)]
    scanned_df = scan_licenses(documents(spark, rows)).selectExpr(
        "doc_id", "n_words", "size(matches)"
    )
    expected = [
        (row[0], len(extract_terms(row[1])), 2000 * (row[0] == 1)) for row in rows
    ]
    assert sort_rows(scanned_df.collect()) == sort_rows(expected)
    assert scan_licenses(documents(spark, [])).collect() == []


def test_rejects_key_phrase_missing_from_template(spark):
    with pytest.raises(ValueError, match="lacks its key phrase"):
        scan_licenses(
            documents(spark, []), [Template("own", "free for all", ("for none",))]
        )
