"""Tests for encoding, decoding and token files against the reference tokenizer library."""

import json
import os
import random
import shutil
from itertools import accumulate

import numpy as np
import pytest

from starclean.llm import bpe
from starclean.llm.token_files import TokenReader, read_token_files, write_token_files
from tests.llm.support import EDGE_CASE_ROWS, sort_rows, documents, generate_text

# Characters and substrings that could break pre-tokenization or normalization.
EDGE_CASE_FRAGMENTS = [
    *"aZ9'. \t\n\x0b\x1c\x85\xa0 　́가ΣİßǅⅧ😀",
    "'s",
    "'LL",
    "<|endoftext|>",
]
ROWS = [
    *((n * 7 % 300, generate_text(n, n, "eo")) for n in range(300)),
    *(
        (1000 + n, "".join(random.Random(n).choices(EDGE_CASE_FRAGMENTS, k=30)))
        for n in range(300)
    ),
    *EDGE_CASE_ROWS,
    (
        2000,
        " ".join(
            f"{chr(code)} a{chr(code) * 2}z'. x{chr(code)}" for code in range(0x600)
        ),
    ),
]


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize(
    "rows", [ROWS, [(1, None), (2, "")], []], ids=["mixed", "blank", "empty"]
)
def test_encode_and_decode_match_reference_tokenizer(
    spark, vocabulary, tokenizer, rows
):
    decoded_df = bpe.decode(bpe.encode(documents(spark, rows), vocabulary), vocabulary)
    encodings = [(row[0], encode_text(tokenizer, row[1])) for row in rows]
    expected = [
        (doc_id, ids, tokenizer.decode(ids, skip_special_tokens=False))
        for doc_id, ids in encodings
    ]
    assert sort_rows(
        decoded_df.select("doc_id", bpe.id_array("ids"), "text").collect()
    ) == sort_rows(expected)


def test_decoding_during_encode_matches_separate_decode(spark, vocabulary):
    round_trip_df = bpe.encode(
        documents(spark, ROWS),
        vocabulary,
        derived=bpe.make_text_decoder(spark, vocabulary),
    )
    assert sort_rows(round_trip_df.collect()) == sort_rows(
        bpe.decode(round_trip_df, vocabulary).collect()
    )


def test_unknown_and_null_ids_decode_to_empty_string(spark, vocabulary, tokenizer):
    ids = [320, 49_408, 4_000_000_000, 321]
    encoded_df = spark.createDataFrame(
        [(np.array(ids, "<u4").tobytes(),), (None,)], "ids binary"
    )
    texts = [row.text for row in bpe.decode(encoded_df, vocabulary).collect()]
    assert texts == [tokenizer.decode(ids), ""]


def test_rejects_tokenizer_that_encodes_whitespace(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with pytest.raises(ValueError, match="word by word"):
        bpe.Vocabulary.from_file(spark, path)


@pytest.fixture(scope="module")
def folder(spark, vocabulary, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("tokens") / "with space"
    write_token_files(
        documents(spark, ROWS), str(output_dir), vocabulary, 2, file_bytes=30_000
    )
    return output_dir


def test_token_files_contain_all_documents_in_id_order(spark, tokenizer, folder):
    stored_df = read_token_files(spark, str(folder)).select(
        "start", "doc_id", bpe.id_array("ids")
    )
    starts, doc_ids, token_ids = zip(*sorted(stored_df.collect()))
    assert sort_rows(zip(doc_ids, token_ids)) == sort_rows(
        (row[0], [*encode_text(tokenizer, row[1]), 2]) for row in ROWS
    )
    assert doc_ids == (None, *sorted(doc_ids[1:]))
    assert starts == (0, *accumulate(map(len, token_ids[:-1])))
    assert len(json.loads((folder / "manifest.json").read_text())["files"]) > 3


def test_reads_single_document_without_spark(tokenizer, folder):
    reader = TokenReader(str(folder))
    assert len(reader.dictionary) > 1000
    for doc_id, text, *_ in [*ROWS[:300:17], EDGE_CASE_ROWS[0], EDGE_CASE_ROWS[-1]]:
        assert reader.ids(doc_id).tolist() == [*encode_text(tokenizer, text), 2]
    with pytest.raises(KeyError):
        reader.ids(555)


def test_detects_compression_dictionary_mismatch(folder, tmp_path):
    copied_dir = shutil.copytree(folder, tmp_path / "copy")
    (copied_dir / "dictionary.zstd").write_bytes(b"deliberately replaced")
    with pytest.raises(ValueError, match="another dictionary"):
        TokenReader(str(copied_dir)).ids(7)


def test_write_fails_if_output_directory_exists(spark, vocabulary, folder):
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, ROWS), str(folder), vocabulary, 2)


@pytest.mark.parametrize("rows", [[], [(None, None)]], ids=["empty", "null"])
def test_writes_input_too_small_to_train_dictionary(spark, vocabulary, tmp_path, rows):
    output_uri = f"file:{tmp_path}/tokens"
    write_token_files(documents(spark, rows), output_uri, vocabulary, 2)
    assert sort_rows(read_token_files(spark, output_uri).collect()) == [
        (None, 0, b"\2\0\0\0")
    ] * len(rows)
