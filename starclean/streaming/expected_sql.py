"""DuckDB SQL for the expected output of each streaming job after all input is processed."""

from starclean.functions.expected_sql import percentage
from starclean.plans.files.expected_sql import SCAN_CSV_TEXT
from starclean.plans.orders.expected_sql import INCREMENTAL_LOAD, BASE_CTES
from starclean.plans.store.expected_sql import DEDUP_FIRST_BY_KEY
from starclean.plans.transactions.expected_sql import LOAD_DELAY

STREAM_CSV_INGEST = SCAN_CSV_TEXT

STREAM_DEDUP_SALES = f"SELECT * EXCLUDE (copies) FROM ({DEDUP_FIRST_BY_KEY})"

STREAM_LATENESS_BY_DAY = f"""
SELECT order_date, count(*) AS row_count, count(*) FILTER (is_late) AS late_rows,
       {percentage("count(*) FILTER (is_late)", "count(*)")} AS late_pct,
       max(load_delay_hours) AS max_delay_hours
FROM ({LOAD_DELAY}) GROUP BY order_date
"""

INCREMENTAL_LOAD_STREAM = INCREMENTAL_LOAD

STREAM_DAILY_NET_SALES = f"""{BASE_CTES}
SELECT date_key, sales_channel, count(*) AS order_count, sum(quantity)::BIGINT AS total_quantity,
       sum(gross_amount)::DOUBLE AS gross_sales, sum(net_amount)::DOUBLE AS net_sales
FROM facts GROUP BY ALL
"""
