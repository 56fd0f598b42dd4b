"""DuckDB reference SQL that defines the expected results of the order warehouse queries."""

from starclean.functions.expected_sql import (
    round_to_cents,
    date_key,
    number,
    percentage,
    strip,
    parse_timestamp,
)
from starclean.sources.tables import ORDER_FIELDS

_VERSIONED_COLUMNS = (
    "customer_id product_id order_ts quantity unit_price discount_pct gross_amount net_amount"
    " payment_method sales_channel updated_at"
).split()
_LAST_KNOWN = ", ".join(
    f"last({c} ORDER BY updated_at NULLS LAST, line_no) FILTER ({c} IS NOT NULL) AS {c}"
    for c in _VERSIONED_COLUMNS
)
_AS_DOUBLES = ", ".join(
    f"{c}::DOUBLE AS {c}"
    for c in ("unit_price", "discount_pct", "gross_amount", "net_amount")
)
_FACT_COLUMNS = f"""order_id, date_key, customer_key, product_key, quantity, {_AS_DOUBLES},
            payment_method, sales_channel, updated_at"""


def _reject_reason_sql(customer_table: str) -> str:
    return f"""
        CASE WHEN (customer_id IN (SELECT customer_id FROM {customer_table})) IS NOT TRUE
             THEN 'INVALID_CUSTOMER_FK'
             WHEN (product_id IN (SELECT product_id FROM product_master)) IS NOT TRUE
             THEN 'INVALID_PRODUCT_FK'
             WHEN order_ts IS NULL THEN 'INVALID_ORDER_DATE'
             WHEN qty IS NULL OR price IS NULL OR discount IS NULL
                  OR qty <= 0 OR price <= 0 OR discount < 0 OR discount > 100
             THEN 'INVALID_METRICS' END"""


BASE_CTES = f"""
WITH customers AS (
    SELECT row_number() OVER (ORDER BY line_no) AS customer_key, * EXCLUDE (line_no)
    FROM customer_master
), products AS (
    SELECT row_number() OVER (ORDER BY line_no) AS product_key, * EXCLUDE (line_no)
    FROM product_master
), all_customers AS (
    SELECT DISTINCT ON (customer_id) *
    FROM (SELECT *, false AS is_new FROM customer_master
          UNION ALL BY NAME SELECT *, true AS is_new FROM customer_additions)
    WHERE customer_id IS NOT NULL ORDER BY is_new, line_no
), aligned AS (
    SELECT o.*, coalesce(NOT list_contains(column_names, 'discount_pct'), false) AS defaulted,
           IF(defaulted, '0', discount_pct) AS discount_text,
           CASE WHEN order_datetime <> '' THEN order_datetime
                WHEN order_date <> '' THEN order_date END AS order_time_text
    FROM order_batches o LEFT JOIN batch_sheets USING (batch_no)
), typed AS (
    SELECT *, {parse_timestamp("order_time_text")} AS order_ts, {number("quantity")} AS qty,
           {number("unit_price")} AS price, {number("discount_text")} AS discount
    FROM aligned
), checked AS (
    SELECT *, {_reject_reason_sql("customer_master")} AS reason_code, {round_to_cents("qty * price")} AS gross,
           {strip("sales_channel")} AS channel
    FROM typed
), priced AS (
    SELECT line_no, batch_no, order_id, customer_id, product_id, order_ts,
           trunc(qty)::BIGINT AS quantity, price AS unit_price, discount AS discount_pct,
           gross AS gross_amount, {round_to_cents("gross * (100 - discount) * 0.01")} AS net_amount,
           upper({strip("payment_method")}) AS payment_method,
           upper(channel[1]) || lower(channel[2:]) AS sales_channel, updated_at
    FROM checked WHERE reason_code IS NULL
), versions AS (
    SELECT batch_no, order_id, {_LAST_KNOWN}, count(*) AS versions
    FROM priced WHERE order_id IS NOT NULL GROUP BY batch_no, order_id
), keyed AS (
    SELECT *, {date_key("order_ts")} AS date_key,
           min(batch_no) OVER (PARTITION BY order_id) AS first_batch_no
    FROM versions JOIN customers USING (customer_id) JOIN products USING (product_id)
), facts AS (
    SELECT * FROM keyed WHERE batch_no = first_batch_no
), rejects AS (
    SELECT * FROM checked WHERE reason_code IS NOT NULL
), batches AS (
    SELECT batch_no, row_number() OVER (ORDER BY batch_no) AS run_id,
           (SELECT count(*) FROM order_batches o WHERE o.batch_no = b.batch_no) AS rows_extracted,
           (SELECT count(*) FROM versions v WHERE v.batch_no = b.batch_no) AS rows_valid,
           (SELECT count(*) FROM rejects r WHERE r.batch_no = b.batch_no) AS rows_rejected,
           (SELECT count(*) FROM facts f WHERE f.batch_no = b.batch_no) AS rows_loaded
    FROM (SELECT batch_no FROM batch_sheets UNION SELECT batch_no FROM order_batches) b
), run_log AS (
    SELECT run_id, 'orders_batch_' || batch_no AS batch_name, rows_extracted,
           rows_valid + rows_rejected AS rows_read, rows_valid, rows_rejected, rows_loaded,
           'SUCCESS' AS status
    FROM batches
)
"""

ALIGN_BATCH_COLUMNS = f"""{BASE_CTES}
SELECT line_no, batch_no, order_time_text,
       CASE WHEN order_datetime <> '' THEN 'order_datetime'
            WHEN order_date <> '' THEN 'order_date' END AS date_source,
       discount_text AS discount_pct, defaulted AS discount_defaulted
FROM aligned
"""

VALIDATE_ORDERS = f"""{BASE_CTES}
SELECT line_no, batch_no, order_id, reason_code IS NULL AS is_valid, reason_code FROM checked
"""

PRICE_VALID_ORDERS = f"{BASE_CTES} SELECT * REPLACE ({_AS_DOUBLES}) FROM priced"

LATEST_ORDER_VERSIONS = f"{BASE_CTES} SELECT * REPLACE ({_AS_DOUBLES}) FROM versions"

SKIPPED_ORDER_VERSIONS = f"""{BASE_CTES}
SELECT v.batch_no, order_id, f.batch_no AS loaded_batch_no,
       f.net_amount::DOUBLE AS stored_net_amount, v.net_amount::DOUBLE AS skipped_net_amount,
       coalesce(v.updated_at > f.updated_at, false) AS is_newer
FROM versions v JOIN facts f USING (order_id) WHERE v.batch_no > f.batch_no
"""

REJECT_RATES = f"""{BASE_CTES}
SELECT batch_no, reason AS reason_code, count(*) FILTER (c.reason_code = reason) AS rejected_rows,
       count(*) AS batch_rows,
       {percentage("count(*) FILTER (c.reason_code = reason)", "count(*)")} AS reject_pct
FROM checked c, unnest(['INVALID_CUSTOMER_FK', 'INVALID_PRODUCT_FK', 'INVALID_ORDER_DATE',
                        'INVALID_METRICS']) reasons(reason)
GROUP BY batch_no, reason
"""

ORPHAN_KEYS = " UNION ALL ".join(
    f"""SELECT '{dim}' AS dimension, {dim}_id AS missing_id, count(*) AS row_count,
               min(batch_no) AS first_batch_no, max(batch_no) AS last_batch_no
        FROM order_batches ANTI JOIN {dim}_master USING ({dim}_id) GROUP BY {dim}_id"""
    for dim in ("customer", "product")
)

CHECK_CONSTRAINTS = f"""{BASE_CTES}, counts(constraint_name, violations) AS (
    SELECT 'order_id_primary_key', count(*) - count(DISTINCT order_id) FROM typed
    UNION ALL SELECT 'customer_foreign_key', count(customer_id)
        FROM typed ANTI JOIN customer_master USING (customer_id)
    UNION ALL SELECT 'product_foreign_key', count(product_id)
        FROM typed ANTI JOIN product_master USING (product_id)
    UNION ALL SELECT 'quantity_not_null', count(*) FROM typed WHERE qty IS NULL
    UNION ALL SELECT 'quantity_positive', count(*) FROM typed WHERE qty <= 0
    UNION ALL SELECT 'unit_price_not_negative', count(*) FROM typed WHERE price < 0
    UNION ALL SELECT 'discount_in_range', count(*)
        FROM typed WHERE {number("discount_pct")} NOT BETWEEN 0 AND 100
    UNION ALL SELECT 'product_name_unique', count(product_name) - count(DISTINCT product_name)
        FROM product_master
    UNION ALL SELECT 'category_not_null', count(*) - count(category) FROM product_master
)
SELECT *, violations = 0 AS passed FROM counts
"""

NET_SALES_BY_SEGMENT = f"""{BASE_CTES}
SELECT segment, category, year(order_ts)::INT AS year, quarter(order_ts)::INT AS quarter,
       count(*) AS order_count, count(DISTINCT customer_id) AS customer_count,
       sum(quantity)::BIGINT AS total_quantity, sum(gross_amount)::DOUBLE AS gross_sales,
       sum(net_amount)::DOUBLE AS net_sales
FROM facts GROUP BY ALL
"""

CREATE_TABLES_IF_ABSENT = """
SELECT *, IF(table_name = 'dim_customer', (SELECT count(*) FROM customer_master), 0) AS row_count
FROM (VALUES
    ('dim_customer', 'customer_key,customer_id,customer_name,province,segment'),
    ('dim_product', 'product_key,product_id,product_name,category'),
    ('dim_date', 'date_key,full_date,day,month,quarter,year'),
    ('fact_sales', 'order_id,date_key,customer_key,product_key,quantity,unit_price,discount_pct,'
        || 'gross_amount,net_amount,payment_method,sales_channel,updated_at'),
    ('quarantine', 'quarantine_id,order_id,customer_id,product_id,reason_code,source_batch'),
    ('run_log', 'run_id,batch_name,started_at,ended_at,rows_extracted,rows_read,rows_valid,'
        || 'rows_rejected,rows_loaded,status')
) layout(table_name, column_names)
"""

SEED_DIMENSIONS = f"""{BASE_CTES}
SELECT 'customer' AS dimension, customer_key AS surrogate_key, customer_id AS natural_id,
       customer_name AS member_name, province, segment, NULL::VARCHAR AS category
FROM customers
UNION ALL SELECT 'product', product_key, product_id, product_name, NULL, NULL, category
FROM products
"""

APPEND_NEW_CUSTOMERS = f"""{BASE_CTES}
SELECT row_number() OVER (ORDER BY is_new, line_no) AS customer_key, customer_id, customer_name,
       province, segment, is_new
FROM all_customers
"""

INCREMENTAL_LOAD = f"{BASE_CTES} SELECT {_FACT_COLUMNS} FROM facts"

INCREMENTAL_QUARANTINE = f"""{BASE_CTES}
SELECT row_number() OVER (ORDER BY batch_no, line_no) AS quarantine_id, order_id, customer_id,
       product_id, reason_code, 'orders_batch_' || batch_no AS source_batch
FROM rejects
"""

INCREMENTAL_DIM_DATE = f"""{BASE_CTES}
SELECT DISTINCT date_key, order_ts::DATE AS full_date, day(order_ts)::INT AS day,
       month(order_ts)::INT AS month, quarter(order_ts)::INT AS quarter, year(order_ts)::INT AS year
FROM keyed
"""

INCREMENTAL_RUN_LOG = f"{BASE_CTES} SELECT * FROM run_log"

INCREMENTAL_LOAD_RERUN = f"""{BASE_CTES}
SELECT * FROM run_log
UNION ALL SELECT * REPLACE (run_id + count(*) OVER () AS run_id, 0 AS rows_loaded) FROM run_log
"""

INCREMENTAL_LOAD_RESTART = f"""{BASE_CTES}, finished AS (
    SELECT batch_no FROM batches WHERE run_id = 1 AND (SELECT count(*) FROM batches) > 1
), sizes(table_name, rows_after_stop, rows_after_restart) AS (
    SELECT 'dim_customer', count(*), count(*) FROM customers
    UNION ALL SELECT 'dim_product', count(*), count(*) FROM products
    UNION ALL SELECT 'dim_date', count(DISTINCT date_key) FILTER (batch_no IN (FROM finished)),
        count(DISTINCT date_key) FROM keyed
    UNION ALL SELECT 'fact_sales', count(*) FILTER (batch_no IN (FROM finished)), count(*)
        FROM facts
    UNION ALL SELECT 'quarantine', count(*) FILTER (batch_no IN (FROM finished)), count(*)
        FROM rejects
    UNION ALL SELECT 'run_log', count(*) FILTER (batch_no IN (FROM finished)), count(*)
        FROM batches
)
SELECT *, rows_after_restart AS distinct_keys FROM sizes
"""

ORDER_CORRECTIONS_UPSERT = f"""{BASE_CTES}
SELECT {_FACT_COLUMNS}, first_batch_no, batch_no AS winning_batch_no FROM keyed
QUALIFY row_number()
    OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS FIRST, batch_no DESC) = 1
"""

QUARANTINE_REPLAY = f"""{BASE_CTES}, replayed AS (
    SELECT line_no, batch_no, order_id, reason_code AS old_reason,
           {_reject_reason_sql("all_customers")} AS new_reason
    FROM rejects
)
SELECT *, CASE WHEN new_reason IS NOT NULL THEN 'rejected' WHEN order_id IS NULL THEN 'no_order_id'
               WHEN order_id IN (SELECT order_id FROM facts) THEN 'already_loaded'
               ELSE 'recovered' END AS outcome
FROM replayed
"""

WAREHOUSE_SQL = f"""{BASE_CTES}
SELECT 'segment' AS topic, segment AS item, count(*) AS row_count,
       sum(net_amount)::DOUBLE AS net_sales
FROM facts GROUP BY segment
UNION ALL SELECT 'category', category, count(*), sum(net_amount) FROM facts GROUP BY category
UNION ALL SELECT 'quarter', year(order_ts) || '-Q' || quarter(order_ts), count(*), sum(net_amount)
FROM facts GROUP BY 2
UNION ALL SELECT 'rejected', reason_code, count(*), NULL FROM rejects GROUP BY reason_code
UNION ALL SELECT 'loaded', batch_name, rows_loaded, NULL FROM run_log
"""

_REPAIRABLE_COLUMNS = [
    name for name, dtype in ORDER_FIELDS.items() if dtype == "string"
]
_CORRECTED_COLUMNS = ", ".join(
    f"IF(map_contains(cells, '{name}'), cells['{name}'], {name}) AS {name}"
    for name in _REPAIRABLE_COLUMNS
)

QUARANTINE_REPAIR = f"""
WITH loaded AS ({INCREMENTAL_LOAD}), verdicts AS ({VALIDATE_ORDERS}), changes AS (
    SELECT order_line_no AS line_no, map(list(column_name), list(new_value)) AS cells
    FROM (SELECT DISTINCT ON (order_line_no, column_name) *
          FROM order_repairs ORDER BY line_no DESC)
    WHERE column_name IN {tuple(_REPAIRABLE_COLUMNS)} GROUP BY order_line_no
), corrected AS (
    SELECT * EXCLUDE (cells) REPLACE ({_CORRECTED_COLUMNS}) FROM order_batches JOIN changes USING (line_no)
    WHERE line_no IN (SELECT line_no FROM verdicts WHERE NOT is_valid)
), passing AS ({INCREMENTAL_LOAD.replace("FROM order_batches", "FROM corrected")})
SELECT *, false AS is_recovered FROM loaded
UNION ALL SELECT *, true FROM passing ANTI JOIN loaded USING (order_id)
"""

PUBLISH_AUDIT_EXPORTS = f"""{BASE_CTES}, sizes(batch_no, export_name, row_count) AS (
    SELECT batch_no, 'run_log', run_id FROM batches
    UNION ALL SELECT batch_no, 'quarantine', (sum(rows_rejected) OVER (ORDER BY batch_no))::BIGINT
    FROM batches
)
SELECT *, row_count AS distinct_ids FROM sizes
"""
