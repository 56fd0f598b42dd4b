"""Distributed byte-pair encoding (BPE) over deduplicated words, and decoding by token lookup.

A corpus repeats its words dozens of times, so each distinct word is tokenized only once:

1. Split documents into words, one block of documents at a time. Each block is dictionary-encoded
   into its distinct words and a layout that holds the word index for every position in its texts.
2. Shuffle the distinct words by word. Each task holds one shard of the distinct-word table and
   tokenizes the words it has not cached. Even the most frequent word arrives only once per block.
3. Shuffle the token ids back to their blocks and join them to the layouts.

Token ids are stored as one binary value per document, in little-endian uint32 format.
"""

import re
import secrets
import string
import zlib
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor, octet_length
from tokenizers import Tokenizer

from starclean.llm.arrays import run_offsets, run_sums
from starclean.llm.shards import (
    Batches,
    Columns,
    Shards,
    chunks,
    pack,
    pack_numbers,
    plan_shards,
    split_join_sides,
    unpack,
    unpack_numbers,
)
from starclean.llm.texts import WHITE_SPACE, as_bytes, make_text_udf, iter_slices
from starclean.runtime.scratch import ScratchWorkspace

ID_TYPE = np.dtype("<u4")

_BLOCK_BYTES = 20 * 1024 * 1024
_BLOCK_SCHEMA = """
    shard int, block bigint, doc_ids array<bigint>, word_counts array<int>,
    positions binary, words binary
"""
# The Latin, Greek and Cyrillic alphabets end below this code point.
_ALPHABET_CODEPOINT_LIMIT = 0x530
_DOCUMENTS_PER_BATCH = 256


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition and its vocabulary size."""

    definition: Broadcast
    size: int

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> Self:
        """Load and broadcast a ``tokenizers`` file, which only needs to exist on the driver.

        The tokenizer must encode words independently of the whitespace between them, and decode by
        joining tokens with spaces. Truncation and padding are disabled.
        """
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        probes = ["one", *(f"one{sep}one" for sep in WHITE_SPACE.decode())]
        single, *pairs = (
            tokenizer.encode(text, add_special_tokens=False).ids for text in probes
        )
        if tokenizer.decoder or any(pair != 2 * single for pair in pairs):
            raise ValueError(f"The tokenizer does not work word by word: {path}")
        size = max(tokenizer.get_vocab().values()) + 1
        return cls(spark.sparkContext.broadcast(tokenizer.to_str()), size)

    @property
    def narrow_type(self) -> np.dtype:
        """The smallest dtype, uint16 or uint32, that fits every token id."""
        return np.dtype("<u2") if self.size <= 1 << 16 else ID_TYPE


class DerivedColumn(NamedTuple):
    """The name, Spark SQL type and compute function of a column derived from packed token ids."""

    name: str
    kind: str
    compute: Callable[[pa.Array], pa.Array]


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    workspace: ScratchWorkspace | None = None,
    derived: DerivedColumn | None = None,
) -> DataFrame:
    """Tokenize each row's full ``text`` without special tokens, returning ``doc_id`` and ``ids``.

    Null or blank text produces no ids. There is one output row per input row, even if ``doc_id`` is
    null or duplicated. Other columns are ignored, and empty input returns no rows. If ``workspace``
    is given, the result is readable only while it is open. A ``derived`` column is computed in the
    process that joins the ids, which uses half as many Python workers as adding a separate step.
    """
    shards = plan_shards(docs)
    workspace = workspace or ScratchWorkspace()
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    blocks = texts.mapInArrow(partial(_split_into_blocks, shards), _BLOCK_SCHEMA)
    words, layouts = workspace.store_apart(blocks, "words IS NOT NULL")
    shuffled_words = shards.send(words.select("block", "words"), _emit_distinct_words)
    encoded = workspace.store(
        shards.address(shuffled_words, partial(_encode_words, vocabulary))
    )
    workspace.release(words)
    schema = "doc_id bigint, ids binary" + (
        f", {derived.name} {derived.kind}" if derived else ""
    )
    joined = shards.meet(encoded, layouts.drop("words"))
    return joined.mapInArrow(
        partial(_join_ids, vocabulary.narrow_type, derived), schema
    )


def make_text_decoder(spark: SparkSession, vocabulary: Vocabulary) -> DerivedColumn:
    """Build a ``text`` column that decodes ids to space-separated tokens, as the tokenizer does.

    The id-to-token lookup table is bounded by the vocabulary size, so it is broadcast to avoid a
    shuffle. Null ids decode to an empty string, and unknown ids are skipped.
    """
    tokenizer = Tokenizer.from_str(vocabulary.definition.value)
    tokens = pa.array(
        [tokenizer.id_to_token(token_id) for token_id in range(vocabulary.size + 1)]
    )
    return DerivedColumn(
        "text", "string", partial(_join_pieces, spark.sparkContext.broadcast(tokens))
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``ids`` into ``text``, preserving all rows and other columns."""
    name, data_type, compute = make_text_decoder(encoded.sparkSession, vocabulary)
    return encoded.withColumn(name, make_text_udf(compute, data_type)("ids"))


def to_id_array(ids: Column) -> Column:
    """Return the number of token ids in each packed binary value."""
    return floor(octet_length(ids) / ID_TYPE.itemsize)


def id_array(ids: Column) -> Column:
    """Unpack a binary column of token ids into an ``array<bigint>`` column."""

    def unpack_ids(packed_ids: pa.Array) -> pa.Array:
        values, counts = _flatten_ids(packed_ids)
        return pa.ListArray.from_arrays(run_offsets(counts), values.astype(np.int64))

    return make_text_udf(unpack_ids, "array<bigint>")(ids)


def _split_into_blocks(shards: Shards, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"], _BLOCK_BYTES):
            yield _build_block(shards, batch[row_slice])
            pa.default_memory_pool().release_unused()


def _build_block(shards: Shards, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Dictionary-encode a batch into a layout row and a words row, with frequent words first."""
    word_lists = pc.ascii_split_whitespace(batch["text"].fill_null(""))
    dict_encoded = word_lists.flatten().cast(pa.binary()).dictionary_encode()
    words = dict_encoded.dictionary.to_numpy(False)
    positions = dict_encoded.indices.to_numpy()
    _, freq_exponents = np.frexp(np.bincount(positions))
    shard_ids = shards.of(
        np.fromiter(map(zlib.crc32, words), np.uint64, len(words)) << 32
    )
    order = np.argsort(shard_ids - freq_exponents * shards.count)
    word_indices = np.empty(len(order), np.uint32)
    word_indices[order] = np.arange(len(order))
    block_ids = np.full(2, secrets.randbits(64), np.uint64)
    offsets = [0, len(batch), len(batch)]
    return pa.record_batch(
        {
            "shard": shards.of(block_ids),
            "block": block_ids.view(np.int64),
            "doc_ids": pa.ListArray.from_arrays(offsets, batch["doc_id"]),
            "word_counts": pa.ListArray.from_arrays(
                offsets, word_lists.value_lengths()
            ),
            "positions": [pack_numbers(word_indices[positions]), None],
            "words": [None, pack(shards.first_key(shard_ids[order]), words[order])],
        }
    )


def _emit_distinct_words(batches: Batches) -> Iterator[Columns]:
    """Yield (key, block id, word index, word). A shard's words share a key, so keys pack well."""
    for batch in batches:
        for block_id, packed_words in zip(
            batch["block"].to_pylist(), batch["words"], strict=True
        ):
            keys, words = unpack(packed_words.as_py())
            indices = np.argsort(keys, kind="stable").astype(np.uint32)
            yield keys[indices], np.full(len(words), block_id), indices, words[indices]


def _encode_words(vocabulary: Vocabulary, batches: Batches) -> Iterator[Columns]:
    """Yield (block id, word index, token ids) for each word shuffled to this shard."""
    encoder, cache = _WordEncoder(vocabulary), {}
    for _, block_ids, word_indices, words in chunks(batches):
        cache.update((word, encoder.ids(word)) for word in set(words).difference(cache))
        order = np.argsort(block_ids.view(np.uint64), kind="stable")
        ids = np.fromiter(map(cache.get, words[order]), object, len(words))
        yield block_ids[order].view(np.uint64), word_indices[order], ids


class _WordEncoder:
    """Encodes individual words.

    Normalization and pre-tokenization cost more than BPE merging. For letters with trailing
    punctuation, a fast path replaces both with a per-letter lookup table built from the tokenizer.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._tokenizer = Tokenizer.from_str(vocabulary.definition.value)
        self._merge = self._tokenizer.model.tokenize
        self._kind = vocabulary.narrow_type.char
        self._letters = dict(self._prepared_letters())
        self._endings = {}
        letters = "".join(map(chr, self._letters))
        self._plain = re.compile(f"([{letters} ]+)([{re.escape(string.punctuation)}]*)")
        probes = [f"{letters}{suffix}" for suffix in ("", ".", "'", string.punctuation)]
        if any(self.ids(probe.encode()) != self._in_full(probe) for probe in probes):
            self._plain = re.compile("(?!)")

    def ids(self, word: bytes) -> bytes:
        """Return the word's token ids, packed in the vocabulary's ``narrow_type``."""
        text = word.decode(errors="replace")
        if not (match := self._plain.fullmatch(text)):
            return self._in_full(text)
        stem, suffix = match.groups()
        if suffix not in self._endings:
            self._endings[suffix] = self._in_full(suffix)
        tokens = self._merge(stem.translate(self._letters))
        return (
            array(self._kind, [token.id for token in tokens]).tobytes()
            + self._endings[suffix]
        )

    def _in_full(self, text: str) -> bytes:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        return array(self._kind, encoding.ids).tobytes()

    def _prepared_letters(self) -> Iterator[tuple[int, str]]:
        """Yield each letter's code point and its normalized, pre-tokenized form.

        Yield nothing if an added token could match inside a word.
        """
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added = self._tokenizer.get_added_tokens_decoder().values()
        if (
            normalizer
            and pre_tokenizer
            and all(re.search(r"\W[a-z]", t.content) for t in added)
        ):
            for letter in filter(
                str.isalpha, map(chr, range(_ALPHABET_CODEPOINT_LIMIT))
            ):
                if len(normalized := normalizer.normalize_str(letter)) == 1:
                    yield ord(letter), pre_tokenizer.pre_tokenize_str(normalized)[0][0]


def _join_ids(
    dtype: np.dtype, derived: DerivedColumn | None, batches: Batches
) -> Iterator[pa.RecordBatch]:
    encoded, layouts = split_join_sides(batches)
    for layout in (row for batch in layouts for row in batch.to_struct_array()):
        for docs in _assemble_documents(
            layout, _get_block_word_ids(layout["block"].as_py(), encoded), dtype
        ):
            if derived:
                docs = docs.append_column(derived.name, derived.compute(docs["ids"]))
            yield docs


def _get_block_word_ids(block_id: int, encoded: Batches) -> pa.Array:
    """Return one block's token ids by word index. The task's other blocks stay compressed."""
    tables = []
    for block_ids, indices, ids in chunks(encoded):
        mask = block_ids.view(np.int64) == block_id
        tables.append(
            pa.table({"number": indices[mask], "ids": pa.array(ids[mask], pa.binary())})
        )
    return pa.concat_tables(tables).sort_by("number")["ids"].combine_chunks()


def _assemble_documents(
    layout: pa.StructScalar, ids_by_word: pa.Array, dtype: np.dtype
) -> Iterator[pa.RecordBatch]:
    """Yield a block's documents in batches, concatenating their words' token ids in text order."""
    word_counts = layout["word_counts"].values.to_numpy()
    doc_offsets = run_offsets(word_counts)
    doc_ids = layout["doc_ids"].values
    positions = unpack_numbers(layout["positions"].as_py(), doc_offsets[-1], np.uint32)
    for start in range(0, len(doc_ids), _DOCUMENTS_PER_BATCH):
        batch_offsets = run_offsets(word_counts[start : start + _DOCUMENTS_PER_BATCH])
        ordered_ids = ids_by_word.take(
            positions[doc_offsets[start] :][: batch_offsets[-1]]
        )
        joined = as_bytes(
            pc.binary_join(pa.ListArray.from_arrays(batch_offsets, ordered_ids), b"")
        )
        packed_ids = [
            np.frombuffer(buffer, dtype).astype(ID_TYPE).tobytes() for buffer in joined
        ]
        yield pa.record_batch(
            {"doc_id": doc_ids.slice(start, len(packed_ids)), "ids": packed_ids}
        )


def _flatten_ids(packed_ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    buffers = as_bytes(packed_ids)
    counts = np.array([len(buffer) // ID_TYPE.itemsize for buffer in buffers])
    return np.frombuffer(b"".join(buffers), ID_TYPE), counts


def _join_pieces(id_to_token: Broadcast, packed_ids: pa.Array) -> pa.Array:
    ids, counts = _flatten_ids(packed_ids)
    # Clamp out-of-range ids to the null sentinel at the end of the lookup table.
    tokens = id_to_token.value.take(np.minimum(ids, len(id_to_token.value) - 1))
    if tokens.null_count:
        tokens, counts = tokens.drop_null(), run_sums(
            tokens.is_valid().to_numpy(False), counts
        )
    return pc.binary_join(pa.ListArray.from_arrays(run_offsets(counts), tokens), " ")
