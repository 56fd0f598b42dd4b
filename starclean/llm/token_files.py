"""Compressed token id files with random access to individual documents.

Each document is a separate zstandard frame. Short documents compress poorly on their own, so all
frames share a dictionary trained on serialized id arrays. An output folder contains:

``dictionary.zstd``
    The compression dictionary; empty if there was too little training data.
``tokens-NNNNNN.bin``
    The frames of one range of documents in ascending ``doc_id`` order, then one index entry per
    document, then a footer with the dictionary's SHA-256. All numbers are little-endian.
``manifest.json``
    The ordered list of files, each with its id range and global token offset. It is written last,
    so a folder without it is incomplete.
"""

import hashlib
import json
import os
import struct
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, batched, chain

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring

from starclean.llm.bpe import ID_TYPE, DerivedColumn, Vocabulary, encode
from starclean.llm.ranges import IdRanges
from starclean.llm.shards import Batches
from starclean.llm.texts import as_bytes
from starclean.runtime.scratch import ScratchWorkspace
from starclean.runtime.session import get_shuffle_partitions

DICTIONARY, MANIFEST = "dictionary.zstd", "manifest.json"

_MAGIC = b"TOKZSTD1"
# Dictionary hash, number of index entries, bytes per token id and magic bytes.
_FOOTER_FORMAT = "<32sQB8s"
# Document id, byte offset and size of its frame, and its token offset within the file.
_INDEX_ENTRY = np.dtype(
    [
        ("has_id", "?"),
        ("doc_id", "<i8"),
        ("offset", "<u8"),
        ("size", "<u4"),
        ("start", "<u8"),
    ]
)
_MANIFEST_SCHEMA = (
    "name string, first_id bigint, last_id bigint, n_documents bigint, n_tokens bigint"
)
_SAMPLE_TOKENS = 4096
_DOCUMENTS_PER_BATCH = 256


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    end_id: int,
    sample_documents: int = 1000,
    dictionary_bytes: int = 112_640,
    file_bytes: int = 256 * 1024 * 1024,
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write to a new ``folder`` on shared storage.

    The dictionary is trained on at most ``sample_documents`` documents sampled from the whole
    table, using up to 4096 tokens of each. It affects only the file sizes.

    A null or blank text is written as just the end id. Every row is written: null ``doc_id`` values
    come first, and duplicate ids are ordered deterministically. Other columns are ignored. An empty
    table produces a manifest with no files.
    """
    if not 0 <= end_id < vocabulary.size:
        raise ValueError(
            f"The end id must lie within the {vocabulary.size} ids of the vocabulary."
        )
    folder = _to_absolute_path(folder)
    fs, path = FileSystem.from_uri(folder)
    if fs.get_file_info(path).type != FileType.NotFound:
        raise FileExistsError(f"Token files are written to a new folder only: {folder}")
    serialize = partial(_serialize, vocabulary.narrow_type, end_id)
    samples = [
        serialize(ids) for ids in _sample_ids(docs, vocabulary, sample_documents)
    ]
    dictionary = _train_dictionary(samples, dictionary_bytes)

    def compress(id_arrays: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(
            1, _load_zstd_dictionary(dictionary), write_checksum=True
        )
        return pa.array(
            [compressor.compress(serialize(ids)) for ids in as_bytes(id_arrays)]
        )

    fs.create_dir(path)
    _write_atomically(folder, DICTIONARY, [dictionary])
    with ScratchWorkspace() as workspace:
        with ScratchWorkspace() as encode_workspace:
            encoded = encode(
                docs,
                vocabulary,
                encode_workspace,
                DerivedColumn("frame", "binary", compress),
            )
            frames = workspace.store(
                encoded.selectExpr("doc_id", "frame", "length(frame) AS size")
            )
        [(size,)] = frames.selectExpr("coalesce(sum(size), 0)").collect()
        ranges = IdRanges.of(
            frames, max(get_shuffle_partitions(docs.sparkSession), size // file_bytes)
        )
        bucketed = frames.select(
            ranges.number(col("doc_id")).alias("number"), "doc_id", "frame"
        )
        sorted_df = bucketed.repartitionById(
            len(ranges), "number"
        ).sortWithinPartitions("doc_id", "frame")
        digest = hashlib.sha256(dictionary)
        write = partial(
            _write_file, folder, digest.digest(), vocabulary.narrow_type.itemsize
        )
        stats = [
            row.asDict()
            for row in sorted_df.mapInArrow(write, _MANIFEST_SCHEMA).collect()
        ]
    starts = accumulate((file["n_tokens"] for file in stats), initial=0)
    file_entries = [
        {**file, "start": start} for file, start in zip(stats, starts, strict=False)
    ]
    manifest = {
        "dictionary_sha256": digest.hexdigest(),
        "end_id": end_id,
        "files": file_entries,
    }
    _write_atomically(folder, MANIFEST, [json.dumps(manifest).encode()])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all documents in a folder as ``doc_id``, ``start`` (global token offset) and ``ids``."""
    reader = TokenReader(folder)
    files = [(file["name"], file["start"]) for file in reader.files]
    files_df = spark.createDataFrame(files, "name string, start bigint").repartition(
        len(files) or 1
    )
    read = partial(_read_files, reader.folder, reader.dictionary)
    return files_df.mapInArrow(read, "doc_id bigint, start bigint, ids binary")


class TokenReader:
    """Reads individual documents from a folder of token files, without Spark."""

    def __init__(self, folder: str) -> None:
        self.folder = _to_absolute_path(folder)
        with _open(self.folder, MANIFEST) as manifest, _open(
            self.folder, DICTIONARY
        ) as dictionary:
            self.files = json.loads(manifest.read())["files"]
            self.dictionary = dictionary.read()

    def ids(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first ``doc_id`` match, reading one index and one frame."""
        for file in self.files:
            if (
                file["first_id"] is not None
                and file["first_id"] <= doc_id <= file["last_id"]
            ):
                with _open(self.folder, file["name"]) as source:
                    token_file = _TokenFile(source, self.dictionary)
                    index = token_file.index
                    for entry in index[index["has_id"] & (index["doc_id"] == doc_id)]:
                        return token_file.ids(entry)
        raise KeyError(doc_id)


class _TokenFile:
    """An open token file, validated against the given compression dictionary."""

    def __init__(self, source: pa.NativeFile, dictionary: bytes) -> None:
        index_end = source.seek(source.size() - struct.calcsize(_FOOTER_FORMAT))
        digest, num_entries, id_bytes, magic = struct.unpack(
            _FOOTER_FORMAT, source.read()
        )
        if magic != _MAGIC or digest != hashlib.sha256(dictionary).digest():
            raise ValueError(
                "A token file is damaged or belongs to another dictionary."
            )
        index_size = num_entries * _INDEX_ENTRY.itemsize
        self.index = np.frombuffer(
            source.read_at(index_size, index_end - index_size), _INDEX_ENTRY
        )
        self._source = source
        self._stored_type = f"<u{id_bytes}"
        self._decompressor = zstandard.ZstdDecompressor(
            _load_zstd_dictionary(dictionary)
        )

    def ids(self, entry: np.void) -> np.ndarray:
        """Return the token ids of one document."""
        return next(self.ids_of_run([entry]))

    def ids_of_run(self, entries: list[np.void]) -> Iterator[np.ndarray]:
        """Yield the token ids of consecutive documents, fetched in a single read."""
        sizes = [int(entry["size"]) for entry in entries]
        frames = pa.BufferReader(
            self._source.read_at(sum(sizes), int(entries[0]["offset"]))
        )
        for size in sizes:
            data = self._decompressor.decompress(frames.read(size))
            yield np.frombuffer(data, self._stored_type).astype(ID_TYPE)


def _to_absolute_path(folder: str) -> str:
    return folder.rstrip("/") if ":/" in folder else os.path.abspath(folder)


def _open(folder: str, name: str) -> pa.NativeFile:
    fs, path = FileSystem.from_uri(folder)
    return fs.open_input_file(f"{path}/{name}")


def _write_atomically(
    folder: str, name: str, chunks: Iterator[bytes] | list[bytes]
) -> None:
    """Write to a temp file and rename it, so a failed or duplicate task leaves no partial file."""
    fs, path = FileSystem.from_uri(folder)
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}.draft"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for chunk in chunks:
            stream.write(chunk)
    fs.move(temp_path, f"{path}/{name}")


def _serialize(stored_type: np.dtype, end_id: int, ids: bytes) -> bytes:
    data = np.frombuffer(ids, ID_TYPE).astype(stored_type).tobytes()
    return data + end_id.to_bytes(stored_type.itemsize, "little")


def _sample_ids(docs: DataFrame, vocabulary: Vocabulary, count: int) -> list[bytes]:
    texts = docs.select("doc_id", "text")
    sample = texts.sample(
        fraction=min(1.0, count / max(texts.count(), 1)), seed=0
    ).limit(count)
    with ScratchWorkspace() as workspace:
        encoded = encode(workspace.store(sample), vocabulary, workspace)
        prefixes = encoded.select(
            substring("ids", 1, _SAMPLE_TOKENS * ID_TYPE.itemsize)
        )
        return sorted(bytes(ids) for (ids,) in prefixes.collect())


def _train_dictionary(samples: list[bytes], size: int) -> bytes:
    """Train a dictionary of up to 10% of the sample bytes; return empty bytes if data is scarce."""
    size = min(size, sum(map(len, samples)) // 10)
    if len(samples) < 16 or size < 1024:
        return b""
    return zstandard.train_dictionary(
        size, samples, k=64, d=6, split_point=1.0
    ).as_bytes()


def _load_zstd_dictionary(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def _write_file(
    folder: str, digest: bytes, id_bytes: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Write the sorted frames of one id range to a file and yield its manifest entry."""
    batches = iter(batches)
    if (first_batch := next(batches, None)) is None:
        return
    entries, num_tokens = [], 0

    def iter_chunks() -> Iterator[bytes]:
        nonlocal num_tokens
        offset = 0
        for batch in chain([first_batch], batches):
            frames = as_bytes(batch["frame"])
            for doc_id, frame in zip(batch["doc_id"].to_pylist(), frames, strict=True):
                entries.append(
                    (doc_id is not None, doc_id or 0, offset, len(frame), num_tokens)
                )
                offset += len(frame)
                num_tokens += zstandard.frame_content_size(frame) // id_bytes
                yield frame
        yield np.array(entries, _INDEX_ENTRY).tobytes()
        yield struct.pack(_FOOTER_FORMAT, digest, len(entries), id_bytes, _MAGIC)

    name = f"tokens-{first_batch['number'][0].as_py():06d}.bin"
    _write_atomically(folder, name, iter_chunks())
    ids = [doc_id for has_id, doc_id, *_ in entries if has_id] or [None]
    stats = dict(
        first_id=ids[0], last_id=ids[-1], n_documents=len(entries), n_tokens=num_tokens
    )
    columns = {key: pa.array([value], pa.int64()) for key, value in stats.items()}
    yield pa.record_batch({"name": [name], **columns})


def _read_files(
    folder: str, dictionary: bytes, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for file in (file for batch in batches for file in batch.to_pylist()):
        with _open(folder, file["name"]) as source:
            token_file = _TokenFile(source, dictionary)
            for entries in map(
                np.array, batched(token_file.index, _DOCUMENTS_PER_BATCH)
            ):
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            entries["doc_id"].copy(), mask=~entries["has_id"]
                        ),
                        "start": entries["start"].astype(np.int64) + file["start"],
                        "ids": [
                            ids.tobytes() for ids in token_file.ids_of_run(entries)
                        ],
                    }
                )
