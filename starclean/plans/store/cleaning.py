"""Cleaning steps that turn raw point-of-sale (POS) logs into valid sales.

Deduplication by sale id runs before validation, so an invalid first row masks a valid resend.
"""

from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull

from starclean.functions.dates import parse_date
from starclean.functions.numbers import number_or_zero, whole_or_zero
from starclean.functions.text import has_text, strip_upper, tidy_text
from starclean.operators.columns import LINE_NO
from starclean.operators.dedup import COPIES_COL, drop_copies, deduplicate_by_key
from starclean.operators.impute import first_where, overwrite_by_key
from starclean.runtime.scratch import materialize_large

# Parsers for the key and measure columns. A missing or unparseable measure defaults to 0.
COLUMN_PARSERS = {
    "store_code": strip_upper,
    "product_name": tidy_text,
    "sale_date": partial(parse_date, day_first=True),
    "quantity": whole_or_zero,
    "unit_price": number_or_zero,
    "discount_percent": number_or_zero,
}

# Conditions that make a parsed row invalid, in evaluation order, and the columns they check.
DEFECT_CONDITIONS = {
    "bad_date": "sale_date IS NULL",
    "bad_quantity": "quantity <= 0",
    "negative_price": "unit_price < 0",
}
VALIDATED_COLUMNS = ("sale_date", "quantity", "unit_price")


def with_typed_values(logs_df: DataFrame) -> DataFrame:
    """Apply ``COLUMN_PARSERS`` to the matching columns present in ``logs_df``."""
    columns_to_parse = [name for name in logs_df.columns if name in COLUMN_PARSERS]
    return logs_df.withColumns(
        {name: COLUMN_PARSERS[name](col(name)) for name in columns_to_parse}
    )


def with_normalized_text(df: DataFrame, *columns: str) -> DataFrame:
    """Normalize whitespace and case in ``columns``. Null or blank values become ``Unknown``."""
    return df.withColumns({name: tidy_text(col(name)) for name in columns})


def deduplicate_logs(logs_df: DataFrame, *columns: str) -> DataFrame:
    """Return the first row for each raw sale id, parsed and with its ``copies`` count.

    Entire rows are shuffled, so pass ``columns`` if only some are needed. Parsing runs before the
    shuffle because dates and numbers are smaller than their string representations.
    """
    selected_df = logs_df.select(LINE_NO, "sale_id", *columns) if columns else logs_df
    return deduplicate_by_key(with_typed_values(selected_df), "sale_id")


def flag_valid_sales(
    logs_df: DataFrame, defect_names: Collection[str] = tuple(DEFECT_CONDITIONS)
) -> DataFrame:
    """Add ``is_sale`` to parsed rows: true unless any of the named ``DEFECT_CONDITIONS`` match."""
    is_invalid = (
        " OR ".join(DEFECT_CONDITIONS[name] for name in defect_names) or "false"
    )
    return logs_df.withColumn("is_sale", expr(f"NOT ({is_invalid})"))


def first_region() -> Column:
    """Return an aggregate for a store's first non-blank region, including its invalid rows.

    POS terminals often leave the region blank and sometimes report the wrong one.
    """
    return first_where("region", isnotnull("store_code") & has_text(col("region")))


def with_store_region(df: DataFrame, logs_df: DataFrame) -> DataFrame:
    """Overwrite each row's region with its store's ``first_region`` in ``logs_df``."""
    raw_regions_df = drop_copies(logs_df.select(LINE_NO, "store_code", "region"))
    regions_df = with_normalized_text(
        raw_regions_df.groupBy("store_code").agg(first_region()), "region"
    )
    return overwrite_by_key(df, regions_df, "store_code", "region")


def clean_logs(logs_df: DataFrame) -> DataFrame:
    """Return the valid sales with typed values, normalized text and their store's region."""
    flagged_df = materialize_large(flag_valid_sales(deduplicate_logs(logs_df)))
    sales_df = with_store_region(flagged_df.filter("is_sale"), flagged_df).drop(
        "is_sale", COPIES_COL
    )
    return with_normalized_text(sales_df, "branch", "province", "category")
