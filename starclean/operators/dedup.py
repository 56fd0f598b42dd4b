"""Row deduplication.

Every operator is a plain aggregation, so duplicates are combined map-side before the shuffle.
Even a heavily skewed key shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, max_by, min_by, struct

from starclean.operators.columns import LINE_NO, data_columns, digest, to_struct, quoted

COPIES_COL = "copies"


def drop_copies(rows: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Deduplicate on all data columns, keeping the first occurrence and its number of ``copies``.

    If ``keep`` is given, only those data columns are returned. The others are still compared, but
    are shuffled as one digest, which makes the shuffle of a wide table several times smaller.
    """
    columns = data_columns(rows.columns)
    if keep is None:
        keys = list(map(quoted, columns))
    else:
        keys = [
            digest(name for name in columns if name not in keep).alias("_others"),
            *keep,
        ]
    deduped_df = rows.groupBy(*keys).agg(
        F.min(LINE_NO).alias(LINE_NO), count("*").alias(COPIES_COL)
    )
    return deduped_df.drop("_others")


def deduplicate_by_key(rows: DataFrame, *keys: str) -> DataFrame:
    """Return the first row per key with the key's number of ``copies``. Null keys compare equal."""
    non_key_cols = [name for name in rows.columns if name not in keys]
    deduped_df = rows.groupBy(*keys).agg(
        min_by(to_struct(non_key_cols), LINE_NO).alias("_first"),
        count("*").alias(COPIES_COL),
    )
    return deduped_df.select(*keys, "_first.*", COPIES_COL)


def get_latest_values(
    rows: DataFrame,
    keys: Sequence[str],
    age_order: Sequence[Column],
    filled: Sequence[str],
    sparse: Sequence[str] = (),
    precedence: Sequence[Column] = (),
) -> DataFrame:
    """Return each column's latest non-null value per key, with the key's number of ``versions``.

    ``age_order`` must sort a key's rows from oldest to newest, without ties. The ``filled`` columns
    are never null, so they are taken from the latest row as one struct. Each ``sparse`` column
    comes from the latest row where it is non-null. If ``precedence`` is given, values come only
    from the rows that rank highest by it.
    """
    latest_row = max_by(to_struct(filled), struct(*precedence, *age_order)).alias(
        "_newest"
    )
    latest_non_null = [
        max_by(name, struct(*precedence, isnotnull(name), *age_order)).alias(name)
        for name in sparse
    ]
    latest_df = rows.groupBy(*keys).agg(
        latest_row, *latest_non_null, count("*").alias("versions")
    )
    return latest_df.select(*keys, "_newest.*", *sparse, "versions")
