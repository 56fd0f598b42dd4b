"""DuckDB SQL for the expected file query results. Workbook queries cannot be expressed in SQL."""

from starclean.functions.expected_sql import number
from starclean.operators.columns import data_columns
from starclean.sources.tables import FEED_SCHEMAS, WEB_TRANSACTIONS

_RECORDS_CTES = r"""
WITH texts AS (
    SELECT file_id, feed,
           regexp_extract_all(ltrim(decode(content), chr(65279)), '("[^"]*"|[^"\r\n])+') AS lines
    FROM csv_exports
), lines AS (
    SELECT file_id, feed, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS record_no
    FROM texts
), unquoted AS (
    SELECT *, list_transform(regexp_extract_all(line || ',', '("[^"]*"|[^",])*,'),
        lambda f: IF(f[1] = '"', replace(f[2:-3], '""', '"'), f[:-2])) AS written
    FROM lines
), records AS (
    SELECT *, list_transform(written, lambda f: IF(f IN (
        '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#NA',
        '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'), NULL, f)) AS fields
    FROM unquoted
)
"""


def feed_records_sql(feed: str) -> str:
    """Build a query that returns a feed's records with all data columns as strings."""
    columns = enumerate(data_columns(FEED_SCHEMAS[feed]), 1)
    select_list = ", ".join(
        f"fields[{position}] AS {name}" for position, name in columns
    )
    return f"""{_RECORDS_CTES}
    SELECT file_id, record_no, {select_list} FROM records WHERE feed = '{feed}' AND record_no > 0"""


def replace_table_with_feed(feed: str, table: str, query: str) -> str:
    """Wrap ``query`` to read a feed's records, numbered by arrival, instead of a raw table."""
    return f"""
    WITH {table} AS (
        SELECT row_number() OVER (ORDER BY file_id, record_no) AS line_no,
               * EXCLUDE (file_id, record_no)
        FROM ({feed_records_sql(feed)})
    )
    SELECT * FROM ({query})"""


SCAN_CSV_TEXT = feed_records_sql("store")

SCAN_CSV_INFERRED = f"""{_RECORDS_CTES}, headers AS (
    SELECT file_id, unnest(written) AS column_name, generate_subscripts(written, 1) AS place
    FROM records WHERE record_no = 0
), cells AS (
    SELECT feed, column_name, IF(record_no > 0, fields[place], NULL) AS cell
    FROM records JOIN headers USING (file_id)
), typed AS (
    SELECT *, {number("cell")} AS value FROM cells
)
SELECT feed, column_name,
       CASE WHEN count(cell) = 0 THEN 'double'
            WHEN count(value) < count(cell) THEN 'string'
            WHEN bool_or(regexp_matches(cell, '[.eE]')) THEN 'double'
            ELSE 'bigint' END AS inferred_type,
       (SELECT count(*) FROM records r WHERE r.feed = typed.feed AND record_no > 0) AS row_count,
       count(cell) AS non_null_count,
       IF(count(value) = count(cell), sum(value), NULL)::DOUBLE AS value_sum
FROM typed GROUP BY feed, column_name
"""

EXPORT_CSV = f"""
SELECT line_no, {", ".join(f"nullif({c}, '') AS {c}" for c in data_columns(WEB_TRANSACTIONS))}
FROM web_transactions
"""
