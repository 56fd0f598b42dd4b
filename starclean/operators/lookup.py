"""Skew-resistant joins from a large DataFrame to a lookup table of any size.

The lookup table is broadcast only if its measured size is small. Otherwise both sides are shuffled,
and hot keys are salted across tasks using the hash of a ``spread_by`` column. Either input may be
read twice, so pass stored or materialized data.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from starclean.functions.flags import holds
from starclean.operators.columns import LINE_NO, quoted
from starclean.runtime.parallel import run_concurrently
from starclean.runtime.scratch import materialize
from starclean.runtime.session import get_shuffle_partitions

# A higher session broadcast threshold raises this limit; a negative one disables broadcasts.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
_BYTES_PER_CELL = 16

# Salt buckets for hot keys are sized so that this many add up to an average task's load.
_PIECES_PER_TASK = 16

# Maximum number of keys in an IN filter.
_LISTED_KEYS = 200


def lookup(
    rows: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    spread_by: str = LINE_NO,
) -> DataFrame:
    """Left join ``rows`` to ``table`` on ``join_keys``. Null keys never match."""
    if fits_broadcast(table):
        return rows.join(broadcast(table), list(join_keys), "left")
    return _salted_join(
        rows, table, join_keys, _find_hot_keys(rows, join_keys), spread_by
    )


def lookup_all(
    rows: DataFrame,
    tables: Mapping[tuple[str, ...], DataFrame],
    spread_by: str = LINE_NO,
) -> DataFrame:
    """Apply ``lookup`` for each (join keys, table) entry, measuring table sizes concurrently."""
    can_broadcast = run_concurrently(
        rows.sparkSession, lambda _, table: fits_broadcast(table), tables
    )
    joined_df = rows
    for join_keys, table in tables.items():
        if can_broadcast[join_keys]:
            joined_df = joined_df.join(broadcast(table), list(join_keys), "left")
        else:
            joined_df = _salted_join(
                joined_df, table, join_keys, _find_hot_keys(rows, join_keys), spread_by
            )
    return joined_df


def lookup_where(
    rows: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    needed: Column,
    spread_by: str = LINE_NO,
) -> DataFrame:
    """Apply ``lookup`` where ``needed`` is true. Other rows get nulls and are not shuffled."""
    if fits_broadcast(table):
        broadcast_df = broadcast(table.withColumn("_needed", lit(True)))
        joined_df = rows.withColumn("_needed", needed).join(
            broadcast_df, [*join_keys, "_needed"], "left"
        )
        return joined_df.drop("_needed")
    filtered_df = rows.filter(needed)
    joined_df = _salted_join(
        filtered_df, table, join_keys, _find_hot_keys(filtered_df, join_keys), spread_by
    )
    return joined_df.unionByName(rows.filter(~holds(needed)), allowMissingColumns=True)


def lookup_matching(
    rows: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    matches: Column,
    spread_by: str = LINE_NO,
) -> DataFrame:
    """Apply ``lookup`` with the extra condition ``matches``, for tables with a few rows per key."""
    if fits_broadcast(table):
        return _left_join_with_condition(rows, broadcast(table), join_keys, matches)
    salted_df, replicated_df = _with_salt(
        rows, table, join_keys, _find_hot_keys(rows, join_keys), spread_by
    )
    return _left_join_with_condition(
        salted_df, replicated_df, [*join_keys, "_salt"], matches
    ).drop("_salt")


def filter_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``table`` whose unique key is in ``keys``, using a left semi join.

    A small key set is broadcast, so a small batch can be compared with a large stored table without
    shuffling that table.
    """
    keys_df = broadcast(keys) if fits_broadcast(keys) else keys.distinct()
    return table.join(keys_df, keys.columns, "left_semi")


def prune_by_batch_keys(table: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Prune ``table`` with a pushdown filter on the batch's ``key`` values, including null.

    Small batches use an IN list. Larger ones use a min/max range, so some keys outside the batch
    may remain. Files sorted by the key can then be skipped or only partly read.
    """
    key_col = col(quoted(key))
    agg_exprs = F.min(key_col), F.max(key_col), count(key_col), count("*")
    [(min_key, max_key, non_null_count, row_count)] = batch_df.select(
        *agg_exprs
    ).collect()
    predicate = key_col.between(min_key, max_key)
    if non_null_count <= _LISTED_KEYS:
        predicate = key_col.isin(
            [value for (value,) in batch_df.select(key_col).dropna().collect()]
        )
    return table.filter(
        predicate | key_col.isNull() if row_count > non_null_count else predicate
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's measured, uncompressed size is within the broadcast limit."""
    threshold = _parse_byte_size(
        table.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    )
    if threshold < 0:
        return False
    size_exprs = (
        f"{_BYTES_PER_CELL}L + coalesce(octet_length(string({quoted(name)})), 0)"
        for name in table.columns
    )
    [(size_bytes,)] = table.selectExpr(
        f"coalesce(sum({' + '.join(size_exprs)}), 0)"
    ).collect()
    return size_bytes <= max(BROADCAST_LIMIT_BYTES, threshold)


def _parse_byte_size(setting: str) -> int:
    number, unit = re.match(r"\s*(-?\d+)([kmgt]?)", setting.lower()).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t").index(unit)


def _left_join_with_condition(
    rows: DataFrame, table: DataFrame, join_keys: Sequence[str], matches: Column
) -> DataFrame:
    """Left join on equal keys and an extra condition, without duplicating the key columns."""
    key_aliases = {name: f"_offered_{index}" for index, name in enumerate(join_keys)}
    key_conditions = [
        col(quoted(name)) == col(alias) for name, alias in key_aliases.items()
    ]
    joined_df = rows.join(
        table.withColumnsRenamed(key_aliases), [*key_conditions, matches], "left"
    )
    return joined_df.drop(*key_aliases.values())


def _key_hash(join_keys: Sequence[str]) -> Column:
    return xxhash64(*(col(quoted(name)).cast("string") for name in join_keys))


def _find_hot_keys(rows: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return the hash and salt bucket count of each key too large for a single bucket.

    The number of hot keys is bounded by ``_PIECES_PER_TASK`` times the shuffle partition count,
    regardless of input size, so the result is safe to broadcast.
    """
    key_counts_df = materialize(
        rows.groupBy(_key_hash(join_keys).alias("_hot_key")).count()
    )
    [(total_rows,)] = key_counts_df.selectExpr("coalesce(sum(count), 0)").collect()
    bucket_size = (
        total_rows // (_PIECES_PER_TASK * get_shuffle_partitions(rows.sparkSession)) + 1
    )
    hot_keys_df = key_counts_df.filter(col("count") > bucket_size)
    return hot_keys_df.select(
        "_hot_key", ceil(col("count") / bucket_size).alias("_pieces")
    )


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    hot_keys_df: DataFrame,
    spread_by: str,
) -> DataFrame:
    """Left join with a shuffle, salting hot keys so that none overloads a task."""
    salted_df, replicated_df = _with_salt(
        rows, table, join_keys, hot_keys_df, spread_by
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], "left").drop("_salt")


def _with_salt(
    rows: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    hot_keys_df: DataFrame,
    spread_by: str,
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to both sides, replicating each hot key's lookup rows across its salt buckets.

    The salt is a hash rather than a random number, so a retried task sends each row to the same
    partition.
    """
    num_buckets = coalesce("_pieces", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(
            broadcast(hot_keys_df), _key_hash(join_keys) == col("_hot_key"), "left"
        )
        return joined_df.withColumn("_salt", salt).drop(*hot_keys_df.columns)

    salted_df = add_salt(rows, pmod(xxhash64(spread_by), num_buckets))
    replicated_df = add_salt(table, explode(sequence(lit(0), num_buckets - 1)))
    return salted_df, replicated_df
