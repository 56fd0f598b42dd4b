"""Tests for cross-parsing against naive substring search, and for accuracy on unseen text."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starclean.llm import language
from tests.llm.support import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    sort_rows,
    documents,
    generate_text,
)

LABELLED_DOCS = [
    (n, generate_text(n, 60, lang), lang)
    for n, lang in enumerate(["ka"] * 80 + ["ur", "eo"] * 5)
]


def reference_phrase_count(text, reference):
    count = 0
    for start in range(0, len(text), language.CHUNK_BYTES):
        remaining = text[start : start + language.CHUNK_BYTES]
        while remaining:
            match_length = 1
            while (
                match_length < len(remaining)
                and remaining[: match_length + 1] in reference
            ):
                match_length += 1
            count = count + 1
            remaining = remaining[match_length:]
    return count


@settings(deadline=None, max_examples=60)
@given(
    st.text("abé", max_size=200),
    st.lists(st.text("abéz", max_size=60), min_size=1, max_size=4),
)
def test_suffix_automaton_finds_longest_matches(reference, texts):
    reference, texts = reference.encode(), [f"a{text}".encode() * 9 for text in texts]
    [counts] = language.count_phrases(
        texts, [language.build_suffix_automaton(reference)]
    )
    assert counts.tolist() == [
        reference_phrase_count(text, reference) for text in texts
    ]


@pytest.fixture(scope="module")
def model(spark):
    return language.train(
        documents(spark, LABELLED_DOCS + EDGE_CASE_ROWS), sample_documents=20
    )


def test_classifies_short_unseen_texts_despite_class_imbalance(spark, model):
    languages = enumerate([*SYLLABLES] * 40, 500)
    unseen = [(n, generate_text(-n, 8, lang).upper(), lang) for n, lang in languages]
    rows = language.with_language_predictions(documents(spark, unseen), model).collect()
    assert sum(row.lang_pred == row.lang for row in rows) >= 119
    assert all(1 / 3 <= row.score <= 1 for row in rows)


def test_every_edge_case_row_gets_a_prediction(spark, model):
    rows = language.with_language_predictions(
        documents(spark, [*EDGE_CASE_ROWS, (1, "12 345 ?!")]), model
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 1
    undetermined_scores = {
        row.doc_id: row.score for row in rows if row.lang_pred not in SYLLABLES
    }
    assert undetermined_scores == dict.fromkeys([-5, 1, 9001, 9002, 9003], 0.0)


def test_ties_are_broken_alphabetically(spark):
    same_text_df = documents(spark, [(1, "same words", "zz"), (2, "same words", "aa")])
    predictions_df = language.with_language_predictions(
        same_text_df, language.train(same_text_df)
    ).select("lang_pred", "score")
    assert sort_rows(predictions_df.collect()) == [("aa", 0.5)] * 2


def test_filtering_drops_unknown_scripts_and_fills_missing_labels(spark, model):
    rows = [
        (1, generate_text(-1, lang="ur")),
        (2, generate_text(-2), "own"),
        (3, "чужой язык"),
    ]
    docs = documents(spark, [*rows, (4, None), (5, "7")])
    filtered_df = language.filter_by_language_confidence(docs, model)
    assert filtered_df.columns == docs.columns
    actual = filtered_df.select("doc_id", "lang", "found").collect()
    assert sort_rows(actual) == [(1, "ur", "extra"), (2, "own", "extra")]


def test_model_trained_without_labels_predicts_undetermined(spark):
    empty_df = documents(spark, [])
    empty_model = language.train(empty_df)
    assert language.with_language_predictions(empty_df, empty_model).collect() == []
    assert (
        language.with_language_predictions(documents(spark, [(1, "word")]), empty_model)
        .first()
        .lang_pred
        == "und"
    )


def test_train_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2 languages"):
        language.train(documents(spark, LABELLED_DOCS), max_languages=2)
