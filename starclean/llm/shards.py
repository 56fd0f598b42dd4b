"""Shuffle and store small records as sorted, compressed arrays.

A corpus has about one word per six bytes, so one Spark row per word or n-gram would shuffle many
times the corpus size. Instead, each row holds a whole array of records. Records are passed as
``Columns``, whose first array holds uniformly distributed 64-bit keys. A shard is a key range.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, lit

from starclean.llm.arrays import run_offsets, find_equal_runs
from starclean.runtime.session import get_shuffle_partitions

Columns = tuple[np.ndarray, ...]
Batches = Iterable[pa.RecordBatch]
# Maps a partition's Arrow batches to columnar records.
Producer = Callable[[Batches], Iterable[Columns]]

# Target amount of source text per shard, sized so that its records fit in one task's memory.
TEXT_BYTES_PER_SHARD = 16 * 1024 * 1024
_RECORDS_PER_CHUNK = 500_000
_LENGTH_PREFIX_BYTES = 4


@dataclass(frozen=True)
class Shards:
    """A partitioning of the key space into ``count`` equal ranges.

    Each task writes to at most ``fan_out`` destinations, which keeps its arrays large. With more
    shards than that, records are routed in multiple shuffles through progressively smaller groups
    of shards.
    """

    count: int
    fan_out: int = 1024

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Return the shard id of each key."""
        return ((keys >> 32) * self.count >> 32).astype(np.int32)

    def first_key(self, shard_ids: np.ndarray) -> np.ndarray:
        """Return the lowest key in each shard's range."""
        return (
            (shard_ids.astype(np.uint64) << 32) + (self.count - 1)
        ) // self.count << 32

    def address(self, df: DataFrame, producer: Producer) -> DataFrame:
        """Return the produced records as (``shard``, ``payload``) rows for the final shuffle."""
        width = 1
        while width * self.fan_out < self.count:
            width *= self.fan_out
        while True:
            df = df.mapInArrow(
                partial(self._deal, producer, width), "shard int, payload binary"
            )
            if width == 1:
                return df
            target = f"int(shard + pmod(xxhash64(payload), least({width}, {self.count} - shard)))"
            df = df.repartitionById(self.count, expr(target))
            producer, width = chunks, width // self.fan_out

    def send(self, df: DataFrame, producer: Producer) -> DataFrame:
        """Shuffle the produced records so that each partition holds exactly one shard."""
        return self.address(df, producer).repartitionById(self.count, "shard")

    def meet(self, build_df: DataFrame, stream_df: DataFrame) -> DataFrame:
        """Co-partition two outputs of ``address`` by shard, to read with ``split_join_sides``."""
        union_df = build_df.withColumn("held", lit(True)).unionByName(
            stream_df.withColumn("held", lit(False)), allowMissingColumns=True
        )
        return union_df.repartitionById(self.count, "shard").sortWithinPartitions(
            desc("held")
        )

    def sum_by_key(self, df: DataFrame, producer: Producer) -> DataFrame:
        """Sum values by key into a packed table, with map-side pre-aggregation."""
        shuffled_df = self.send(
            df, lambda batches: (add_up(*part) for part in producer(batches))
        )
        return map_to_packed_table(shuffled_df, merged)

    def _deal(
        self, producer: Producer, width: int, batches: Batches
    ) -> Iterator[pa.RecordBatch]:
        for columns in producer(batches):
            columns = in_key_order(*columns)
            group_ids = self.of(columns[0]) // width * width
            starts, sizes = find_equal_runs(group_ids)
            payloads = [
                pack(*(column[start : start + size] for column in columns))
                for start, size in zip(starts, sizes, strict=True)
            ]
            if payloads:
                yield pa.record_batch({"shard": group_ids[starts], "payload": payloads})


def plan_shards(docs: DataFrame) -> Shards:
    """Choose a shard count from the total size of ``text``, at least one per shuffle partition."""
    [(size,)] = docs.selectExpr("coalesce(sum(octet_length(text)), 0)").collect()
    return Shards(
        max(get_shuffle_partitions(docs.sparkSession), size // TEXT_BYTES_PER_SHARD)
    )


def in_key_order(keys: np.ndarray, *values: np.ndarray) -> Columns:
    """Return the records sorted by key."""
    if (keys[:-1] <= keys[1:]).all():
        return keys, *values
    order = np.argsort(keys)
    return tuple(column[order] for column in (keys, *values))


def add_up(*columns: np.ndarray) -> Columns:
    """Return the sorted distinct keys and the per-key sum of each value column."""
    keys, *values = in_key_order(*columns)
    starts, _ = find_equal_runs(keys)
    if len(starts) == len(keys):
        return keys, *values
    return keys[starts], *(np.add.reduceat(column, starts) for column in values)


def count_keys(keys: np.ndarray) -> Columns:
    """Return the sorted distinct keys and their occurrence counts."""
    keys = np.sort(keys)
    starts, counts = find_equal_runs(keys)
    return keys[starts], counts


def chunks(batches: Batches) -> Iterator[Columns]:
    """Deserialize the ``payload`` column into chunks of several hundred thousand records."""
    buffer, num_records = [], 0
    for batch in batches:
        for payload in batch["payload"]:
            buffer.append(unpack(payload.as_py()))
            num_records += len(buffer[-1][0])
            if num_records >= _RECORDS_PER_CHUNK:
                yield _concat_and_clear(buffer)
                num_records = 0
    if buffer:
        yield _concat_and_clear(buffer)


def merged(
    batches: Batches, combine: Callable[..., Columns] = add_up
) -> Iterator[Columns]:
    """Combine a partition's records into one table, yielding nothing if the partition is empty.

    Buffered records are combined whenever their count doubles, so memory usage scales with the
    output rather than the input.
    """
    parts = []
    for chunk in chunks(batches):
        parts.append(chunk)
        if sum(len(part[0]) for part in parts) > 2 * (
            len(parts[0][0]) + _RECORDS_PER_CHUNK
        ):
            parts.append(combine(*_concat_and_clear(parts)))
    if parts:
        yield combine(*_concat_and_clear(parts))


def split_join_sides(batches: Batches) -> tuple[list[pa.RecordBatch], Batches]:
    """Split a partition of ``Shards.meet`` into its buffered build side and its stream side."""
    batches, build_batches = iter(batches), []
    for batch in batches:
        num_build_rows = pc.sum(batch["held"]).as_py()
        build_batches.append(batch[:num_build_rows])
        if num_build_rows < len(batch):
            return build_batches, chain([batch[num_build_rows:]], batches)
    return build_batches, []


def to_payload_rows(
    *columns: np.ndarray, **constants: bool
) -> Iterator[pa.RecordBatch]:
    """Serialize records into packed table rows, adding ``constants`` as literal columns."""
    for start in range(0, len(columns[0]), _RECORDS_PER_CHUNK):
        payload = pack(
            *(column[start : start + _RECORDS_PER_CHUNK] for column in columns)
        )
        yield pa.RecordBatch.from_pylist([{"payload": payload, **constants}])


def map_to_packed_table(df: DataFrame, producer: Producer) -> DataFrame:
    """Pack the records produced from each partition into ``payload`` rows, without a shuffle."""

    def pack_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in producer(batches):
            yield from to_payload_rows(*columns)

    return df.mapInArrow(pack_partition, "payload binary")


def map_to_rows(df: DataFrame, producer: Producer, *names: str) -> DataFrame:
    """Return one row per produced record. All columns must be 64-bit integers."""

    def map_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in producer(batches):
            yield pa.record_batch(
                [column.view(np.int64) for column in columns], list(names)
            )

    return df.mapInArrow(map_partition, ", ".join(f"{name} bigint" for name in names))


def collect_sums(packed_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect a packed key-value table as sorted keys and sums. It must fit in driver memory."""
    empty_result = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    payloads = pa.record_batch(
        {"payload": [row.payload for row in packed_df.collect()]}
    )
    return next(merged([payloads]), empty_result)


def pack(keys: np.ndarray, *values: np.ndarray) -> bytes:
    """Compress records: delta-encode keys, dictionary-encode hashes, concatenate byte strings."""
    parts = [pack_numbers(np.diff(keys, prepend=np.uint64(0)))]
    for column in values:
        if column.dtype == object:
            lengths = np.fromiter(map(len, column), np.uint32, len(column))
            parts += [
                pack_numbers(lengths),
                zstandard.compress(b"".join(column.tolist()), 3),
            ]
        elif column.dtype == np.uint64:
            dictionary, indices = np.unique(column, return_inverse=True)
            parts += [pack(dictionary), pack_numbers(indices.astype(np.uint32))]
        else:
            parts.append(pack_numbers(column))
    type_codes = "".join(column.dtype.char for column in values)
    return _frame(
        [len(keys).to_bytes(_LENGTH_PREFIX_BYTES), type_codes.encode(), *parts]
    )


def unpack(payload: bytes) -> Columns:
    """Deserialize the records in a payload created by ``pack``."""
    parts = _unframe(payload)
    count = int.from_bytes(next(parts))
    type_codes = next(parts).decode()
    columns = [np.cumsum(unpack_numbers(next(parts), count, np.uint64))]
    for dtype in map(np.dtype, type_codes):
        if dtype == object:
            offsets = pa.py_buffer(
                run_offsets(unpack_numbers(next(parts), count, np.uint32))
            )
            data = pa.py_buffer(zstandard.decompress(next(parts)))
            values = pa.Array.from_buffers(
                pa.large_binary(), count, [None, offsets, data]
            )
            columns.append(values.to_numpy(zero_copy_only=False))
        elif dtype == np.uint64:
            [dictionary] = unpack(next(parts))
            columns.append(dictionary[unpack_numbers(next(parts), count, np.uint32)])
        else:
            columns.append(unpack_numbers(next(parts), count, dtype))
    return tuple(columns)


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Split numbers into byte planes (byte stream split) and compress each plane separately."""
    planes = (
        np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, numbers.itemsize).T
    )
    used_bits = np.bitwise_or.reduce(numbers.view(f"u{numbers.itemsize}")).tobytes()
    return _frame(
        zstandard.compress(plane.tobytes(), 1) if bits else b""
        for plane, bits in zip(planes, used_bits, strict=True)
    )


def unpack_numbers(data: bytes, count: int, dtype: np.dtype) -> np.ndarray:
    """Decode ``count`` numbers from the output of ``pack_numbers``."""
    numbers = np.zeros(count, dtype)
    for byte_index, plane in enumerate(_unframe(data)):
        if plane:
            plane_bytes = np.frombuffer(zstandard.decompress(plane), np.uint8)
            numbers.view(np.uint8)[byte_index :: numbers.itemsize] = plane_bytes
    return numbers


def _frame(parts: Iterable[bytes]) -> bytes:
    return b"".join(len(part).to_bytes(_LENGTH_PREFIX_BYTES) + part for part in parts)


def _unframe(data: bytes) -> Iterator[bytes]:
    end = 0
    while end < len(data):
        start = end + _LENGTH_PREFIX_BYTES
        end = start + int.from_bytes(data[end:start])
        yield data[start:end]


def _concat_and_clear(parts: list[Columns]) -> Columns:
    """Concatenate the parts and clear the list to free their memory."""
    concatenated = tuple(np.concatenate(column) for column in zip(*parts, strict=True))
    parts.clear()
    return concatenated
