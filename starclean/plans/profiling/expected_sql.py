"""Expected results of the exact profiling queries, in DuckDB SQL."""

from starclean.functions.expected_sql import number, percentage, strip, parse_timestamp
from starclean.operators.columns import data_columns
from starclean.sources.tables import RAW_SCHEMAS, WEB_TRANSACTIONS

_SOURCE_TABLES = ("shop_orders", "store_logs", "web_transactions")
_NUMERIC_COLUMNS = ("quantity", "unit_price", "discount_rate", "transaction_amount")
_union_all = " UNION ALL ".join

PREVIEW_ROWS = "SELECT * FROM web_transactions ORDER BY line_no LIMIT 5"

PROFILE_SCHEMA = _union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {position} AS column_no,
               replace(lower(typeof(min({column}))), 'varchar', 'string') AS data_type,
               count(*) AS row_count, count({column}) AS non_null_count
        FROM {table}"""
    for table in _SOURCE_TABLES
    for position, column in enumerate(RAW_SCHEMAS[table], 1)
)

PROFILE_MISSING = _union_all(
    f"""SELECT '{column}' AS column_name, count(*) - count({column}) AS missing_count,
               {percentage(f"count(*) - count({column})", "count(*)")} AS missing_pct
        FROM web_transactions""" for column in data_columns(WEB_TRANSACTIONS)
)

PROFILE_NUMERIC = _union_all(
    f"""SELECT '{column}' AS column_name, count(x) AS value_count, fsum(x) / count(x) AS mean,
               stddev_samp(x) AS std_dev, min(x) AS min_value,
               round(quantile_cont(x, 0.25), 8) AS q1, round(quantile_cont(x, 0.5), 8) AS median,
               round(quantile_cont(x, 0.75), 8) AS q3, max(x) AS max_value
        FROM (SELECT {number(column)}::DOUBLE AS x FROM web_transactions)"""
    for column in _NUMERIC_COLUMNS
)

PROFILE_DISTINCT = _union_all(
    f"""SELECT '{column}' AS column_name, count(DISTINCT {column}) AS distinct_count
        FROM web_transactions""" for column in data_columns(WEB_TRANSACTIONS)
)

PROFILE_VALUE_SHAPES = _union_all(
    rf"""SELECT '{column}' AS column_name,
               translate(regexp_replace({column}, '[\pL\pM]+', 'A', 'g'), '012345678', '999999999')
                   AS shape,
               count(*) AS row_count, min({column}) AS example
        FROM web_transactions WHERE {column} IS NOT NULL GROUP BY shape"""
    for column in ("order_date", "load_timestamp", *_NUMERIC_COLUMNS)
)

_DATE_PREFIX_PATTERN = r"^(\d\d?)[-/](\d\d?)[-/]"

DATE_ORDER_EVIDENCE = _union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name,
               count(*) FILTER (a > 12) AS day_first_only,
               count(*) FILTER (b > 12) AS month_first_only,
               count(*) FILTER (a <= 12 AND b <= 12 AND a <> b) AS ambiguous
        FROM (SELECT TRY_CAST(regexp_extract({strip(column)}, '{_DATE_PREFIX_PATTERN}', 1) AS INT) AS a,
                     TRY_CAST(regexp_extract({strip(column)}, '{_DATE_PREFIX_PATTERN}', 2) AS INT) AS b
              FROM {table} WHERE {parse_timestamp(column)} IS NOT NULL)"""
    for table, column in [
        ("shop_orders", "order_date"),
        ("store_logs", "sale_date"),
        ("web_transactions", "order_date"),
        ("order_batches", "order_datetime"),
        ("order_batches", "order_date"),
    ]
)

COUNT_DUPLICATE_ROWS = _union_all(
    f"""SELECT '{table}' AS table_name, coalesce(sum(n), 0)::BIGINT AS row_count,
               coalesce(sum(n - 1), 0)::BIGINT AS duplicate_rows,
               count(*) FILTER (n > 1) AS duplicated_sets
        FROM (SELECT * EXCLUDE (line_no), count(*) AS n FROM {table} GROUP BY ALL)"""
    for table in _SOURCE_TABLES
)

COUNT_DUPLICATE_KEYS = _union_all(
    f"""SELECT '{table}' AS table_name, '{key}' AS key_column, count(*) AS row_count,
               count(*) - count(DISTINCT [{key}]) AS repeated_rows,
               count(*) - count({key}) AS null_key_rows
        FROM {table}"""
    for table, key in [
        ("shop_orders", "order_id"),
        ("store_logs", "sale_id"),
        ("web_transactions", "transaction_id"),
        ("order_batches", "order_id"),
    ]
)
