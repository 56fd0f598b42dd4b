"""Tests for the built-in corpus queries against reference implementations on sample documents."""

import hashlib
import re
import zlib

import duckdb
import numpy as np
import pytest

from starclean.llm import expected_sql, queries
from starclean.llm.inputs import read_documents
from tests.llm.support import sort_rows


@pytest.fixture(scope="module")
def sample_ids(spark, sample_dir, tokenizer):
    rows = read_documents(spark, sample_dir).orderBy("doc_id").collect()
    return {
        row.doc_id: tokenizer.encode(row.text, add_special_tokens=False).ids
        for row in rows
    }


def serialize_ids(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize(
    "query, statement",
    [
        pytest.param(queries.jaccard_groups, expected_sql.JACCARD_GROUPS, id="groups"),
        pytest.param(
            queries.license_scan, expected_sql.LICENSE_NAME_POSITIONS, id="licences"
        ),
    ],
)
def test_query_matches_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as connection:
        connection.register("documents", read_documents(spark, sample_dir).toArrow())
        expected = connection.sql(statement)
        actual = query(spark, sample_dir).select(expected.columns).collect()
        assert sort_rows(actual) == sort_rows(expected.fetchall())


@pytest.mark.filterwarnings("ignore:.*anyone can undo")
def test_replaces_all_pii_and_leaves_other_texts_unchanged(spark, larger_sample_dir):
    pii_pattern = re.compile(
        r"\S+@\S+|\d{16}|\d{3}-\d{4}|\d+(?:\.\d+){3}|[0-9a-fA-F]{40}"
    )
    original_texts = dict(
        read_documents(spark, larger_sample_dir).select("doc_id", "text").collect()
    )
    rows = queries.pii_pseudonyms(spark, larger_sample_dir).collect()
    assert len(rows) == len(original_texts) and any(row.n_replaced for row in rows)
    for row in rows:
        pii_values = pii_pattern.findall(original_texts[row.doc_id])
        assert not set(pii_values) & set(pii_pattern.findall(row.text))
        assert row.n_replaced == len(pii_values) and (
            row.text != original_texts[row.doc_id]
        ) == bool(pii_values)


def test_token_file_report_matches_tokenizer(spark, sample_dir, sample_ids):
    expected, start = [], 0
    for doc_id, ids in sample_ids.items():
        expected.append(
            (doc_id, start, len(ids) + 1, zlib.crc32(serialize_ids([*ids, 2])))
        )
        start += len(ids) + 1
    assert sort_rows(queries.token_files(spark, sample_dir).collect()) == sort_rows(
        expected
    )


def test_round_trip_report_matches_tokenizer(spark, sample_dir, sample_ids, tokenizer):
    def compute_digests(ids):
        decoded = tokenizer.decode(ids, skip_special_tokens=False).encode()
        return (
            hashlib.sha256(content).hexdigest()
            for content in (serialize_ids(ids), decoded)
        )

    expected = [
        (doc_id, len(ids), *compute_digests(ids)) for doc_id, ids in sample_ids.items()
    ]
    assert sort_rows(queries.bpe_round_trip(spark, sample_dir).collect()) == sort_rows(
        expected
    )
