"""Tests for word hashing, record serialization, shard shuffles and ID range partitioning."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, spark_partition_id, xxhash64

from starclean.llm.ranges import IdRanges
from starclean.llm.shards import Shards, map_to_rows, merged, pack, unpack
from starclean.llm.texts import CASE_SENSITIVE_TABLE, hash_words, iter_slices
from tests.llm.support import split_words

KEYS = st.integers(0, 2**64 - 1)


@given(st.lists(st.text("ab\x00é \n\x1f", max_size=40), min_size=1, max_size=8))
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes, counts = hash_words([text.encode() for text in texts], CASE_SENSITIVE_TABLE)
    words = [word for text in texts for word in split_words(text)]
    assert counts.tolist() == [len(split_words(text)) for text in texts]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_similar_long_words_have_no_hash_collisions():
    texts = [b"a" * position + b"b" + b"a" * (99 - position) for position in range(100)]
    assert len(set(hash_words(texts, CASE_SENSITIVE_TABLE).hashes)) == 100


@given(st.lists(st.none() | st.text(max_size=30), max_size=30))
def test_slices_cover_every_text_once(texts):
    slices = iter_slices(pa.array(texts, pa.string()), 50)
    assert [text for batch_slice in slices for text in texts[batch_slice]] == texts


@given(
    st.lists(st.tuples(KEYS, KEYS, st.integers(-(2**40), 2**40), st.binary(max_size=9)))
)
def test_pack_unpack_round_trip(records):
    dtypes = (np.uint64, np.uint64, np.int64, object)
    columns = [
        np.array([record[i] for record in records], dtype)
        for i, dtype in enumerate(dtypes)
    ]
    assert list(zip(*unpack(pack(*columns)))) == records


@pytest.mark.parametrize("count", [1, 7, 211, 6_000_000])
def test_first_key_maps_back_to_its_shard(count):
    shards = Shards(count)
    shard_ids = np.linspace(0, count - 1, 500).astype(np.int32)
    assert (shards.of(shards.first_key(shard_ids)) == shard_ids).all()


@pytest.mark.parametrize("fan_out", [2, 1024])
def test_single_and_multi_stage_shuffles_route_records_to_correct_shard(spark, fan_out):
    keys_df = spark.range(0, 3000, 1, 3).select(
        xxhash64(greatest(lit(1000), "id") % 700)
    )

    def to_records(batches):
        for batch in batches:
            yield batch[0].to_numpy().view(np.uint64), np.ones(len(batch), np.int64)

    shards = Shards(5, fan_out)
    counts_df = map_to_rows(shards.send(keys_df, to_records), merged, "key", "count")
    result = counts_df.withColumn("partition", spark_partition_id()).collect()
    expected = Counter(key for (key,) in keys_df.collect())
    assert sorted(row[:2] for row in result) == sorted(expected.items())
    keys = np.array([row.key for row in result]).view(np.uint64)
    assert shards.of(keys).tolist() == [row.partition for row in result]


def test_id_ranges_are_ordered_and_balanced_for_skewed_ids(spark):
    ids_df = spark.range(4000).selectExpr(
        "IF(id = 7, NULL, id * id * id * id * id) AS doc_id"
    )
    ranges = IdRanges.of(ids_df, 10)
    grouped = ids_df.groupBy(ranges.number(col("doc_id")).alias("number"))
    range_stats = sorted(grouped.agg(F.max("doc_id"), F.count("*")).collect())
    assert [max_id for _, max_id, _ in range_stats] == ranges.limits
    assert max(row_count for *_, row_count in range_stats) < 900
