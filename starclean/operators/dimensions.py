"""Dimension tables and their surrogate keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit

from starclean.functions.dates import date_dimension_columns, date_key
from starclean.operators.columns import LINE_NO
from starclean.operators.lookup import lookup_all
from starclean.operators.numbering import with_row_number


def build_first_seen_dimension(
    df: DataFrame, natural_key: Sequence[str], surrogate_key: str
) -> DataFrame:
    """Assign surrogate keys 1..n to the distinct natural keys, ordered by ``first_line_no``.

    Appending rows to the source never changes an existing surrogate key.
    """
    members_df = df.groupBy(*natural_key).agg(F.min(LINE_NO).alias("first_line_no"))
    return with_row_number(members_df, ["first_line_no"], surrogate_key).select(
        surrogate_key, *natural_key, "first_line_no"
    )


def build_coded_dimension(
    members_df: DataFrame, order_by: Sequence[str], surrogate_key: str, code_format: str
) -> DataFrame:
    """Key each member by its rank in ``order_by``, using a format such as ``PROD-%03d``."""
    code = format_string(code_format, surrogate_key).alias(surrogate_key)
    return with_row_number(members_df, order_by, surrogate_key).select(
        code, *members_df.columns
    )


def with_calendar_attributes(dates_df: DataFrame, key: str) -> DataFrame:
    """Add the ``yyyyMMdd`` key and the calendar attributes of ``full_date``."""
    full_date = col("full_date")
    return dates_df.select(date_key(full_date).alias(key), "*").withColumns(
        date_dimension_columns(full_date)
    )


def star_join(
    fact_df: DataFrame, dimensions: Mapping[str, DataFrame], spread_by: str
) -> DataFrame:
    """Inner join the facts to every table in ``dimensions``, a mapping of join key to dimension."""
    match_flags = {key: f"_has_{key}" for key in dimensions}
    flagged_dims = {
        (key,): dim_df.withColumn(match_flags[key], lit(True))
        for key, dim_df in dimensions.items()
    }
    joined_df = lookup_all(fact_df, flagged_dims, spread_by).filter(
        " AND ".join(match_flags.values())
    )
    attribute_cols = [
        name
        for key, dim_df in dimensions.items()
        for name in dim_df.columns
        if name != key
    ]
    return joined_df.selectExpr(*fact_df.columns, *attribute_cols)
