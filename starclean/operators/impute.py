"""Impute missing values from other rows with the same key.

Each key is aggregated to one row and joined back. A window partitioned by the key would put all
rows of a skewed key, such as the busiest customer or store, into one task.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    when,
)

from starclean.functions.flags import first_matching_label
from starclean.functions.text import UNKNOWN
from starclean.operators.columns import LINE_NO
from starclean.operators.lookup import lookup, lookup_where
from starclean.runtime.scratch import materialize

# Audit labels recording the source of each value in an imputed column.
ORIGINAL = "Original"
FROM_HISTORY = "Mapped_From_History"
PLACEHOLDER = "Unknown_Placeholder"


def get_last_known_values(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return each column's last non-null value for every non-null key that has missing values."""
    line_no = col(LINE_NO)
    last_known = [max_by(c, when(isnotnull(c), line_no)).alias(c) for c in columns]
    has_nulls = bool_or(_any_null(columns)).alias("_is_needed")
    history_df = df.filter(isnotnull(key)).groupBy(key).agg(*last_known, has_nulls)
    return materialize(history_df.filter("_is_needed").drop("_is_needed"))


def fill_from_history(
    df: DataFrame,
    history_df: DataFrame,
    key: str,
    audit_names: Mapping[str, str],
    placeholder: str = UNKNOWN,
) -> DataFrame:
    """Fill nulls from the result of ``get_last_known_values``, falling back to ``placeholder``.

    ``audit_names`` maps each column to the short name used in the audit columns added for it:
    ``<column>_original``, ``is_<short>_imputed`` and ``<short>_impute_flag``.
    """
    history_cols = {name: f"_known_{name}" for name in audit_names}
    output_cols = {}
    for name, short_name in audit_names.items():
        original = col(name)
        last_known = col(history_cols[name])
        output_cols[name] = coalesce(original, last_known, lit(placeholder))
        output_cols[f"{name}_original"] = original
        output_cols[f"is_{short_name}_imputed"] = isnull(original)
        output_cols[f"{short_name}_impute_flag"] = first_matching_label(
            {ORIGINAL: isnotnull(original), FROM_HISTORY: isnotnull(last_known)},
            PLACEHOLDER,
        )
    lookup_df = history_df.withColumnsRenamed(history_cols)
    joined_df = lookup_where(df, lookup_df, [key], needed=_any_null(audit_names))
    return joined_df.withColumns(output_cols).drop(*history_cols.values())


def first_where(column: str, condition: Column) -> Column:
    """Build an aggregate returning ``column`` from the first matching row, or null if none."""
    return min_by(column, when(condition, col(LINE_NO))).alias(column)


def overwrite_by_key(
    df: DataFrame, lookup_df: DataFrame, key: str, column: str, default: str = UNKNOWN
) -> DataFrame:
    """Overwrite ``column`` with each key's value in ``lookup_df``, falling back to ``default``."""
    return lookup(df.drop(column), materialize(lookup_df), [key]).fillna(
        {column: default}
    )


def _any_null(columns: Iterable[str]) -> Column:
    return reduce(or_, map(isnull, columns))
