"""Expected results of the store queries, in DuckDB SQL."""

from starclean.functions.expected_sql import (
    round_to_cents,
    date_key,
    number,
    strip,
    normalize_text,
    parse_timestamp,
)
from starclean.plans.files.expected_sql import replace_table_with_feed

_TOTAL_AMOUNT = round_to_cents(
    "quantity * unit_price * (100 - discount_percent) * 0.01"
)

STEPS = f"""
WITH typed AS (
    SELECT line_no, sale_id, upper({strip("store_code")}) AS store_code,
           {normalize_text("branch")} AS branch, {normalize_text("province")} AS province,
           {normalize_text("region", "")} AS own_region,
           {normalize_text("product_name")} AS product_name, {normalize_text("category")} AS category,
           {parse_timestamp("sale_date", day_first=True)}::DATE AS sale_date,
           trunc(coalesce({number("quantity")}, 0))::BIGINT AS quantity,
           coalesce({number("unit_price")}, 0) AS unit_price,
           coalesce({number("discount_percent")}, 0) AS discount_percent,
           row_number() OVER (PARTITION BY sale_id ORDER BY line_no) = 1 AS is_first
    FROM store_logs
), firsts AS (
    SELECT *,
           coalesce(arg_min(own_region, line_no) FILTER (own_region <> '' AND store_code NOT NULL)
                    OVER (PARTITION BY store_code), 'Unknown') AS region,
           {_TOTAL_AMOUNT} AS total_amount
    FROM typed WHERE is_first
), sales AS (
    SELECT * FROM firsts WHERE sale_date NOT NULL AND quantity > 0 AND unit_price >= 0
), locations AS (
    SELECT DISTINCT ON (store_code) store_code, branch, province, region FROM sales ORDER BY line_no
), products AS (
    SELECT printf('PROD-%03d', row_number() OVER (ORDER BY category, product_name)) AS product_id, *
    FROM (SELECT DISTINCT ON (product_name) product_name, category FROM sales ORDER BY line_no)
), described AS (
    SELECT l.*, p.*, sale_id, sale_date, quantity, unit_price, discount_percent, total_amount
    FROM sales s JOIN locations l USING (store_code) JOIN products p USING (product_name)
)
"""

DEDUP_FIRST_BY_KEY = """
SELECT *, count(*) OVER (PARTITION BY sale_id) AS copies
FROM store_logs QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY line_no) = 1
"""

SORT_STORE_LOGS = """
SELECT row_number() OVER (ORDER BY category NULLS LAST, product_name NULLS LAST, line_no)
           AS sort_position,
       category, product_name, line_no
FROM store_logs
"""

CLEAN_TEXT = f"""{STEPS}
SELECT line_no, branch, province, own_region AS region, product_name, category FROM typed
"""

PARSE_DATE_DAYFIRST = f"{STEPS} SELECT line_no, sale_date FROM typed"

PROPAGATE_STORE_REGION = (
    f"{STEPS} SELECT line_no, store_code, own_region, region FROM firsts"
)

STORE_LOGS_CLEAN = f"""{STEPS}
SELECT line_no, sale_id, store_code, branch, province, region, product_name, category, sale_date,
       quantity, unit_price::DOUBLE AS unit_price, discount_percent::DOUBLE AS discount_percent
FROM sales
"""

STORE_DIM_LOCATION = f"{STEPS} SELECT * FROM locations"

STORE_DIM_PRODUCT = f"{STEPS} SELECT * FROM products"

_CALENDAR_COLUMNS = """
    sale_date AS full_date, year(sale_date)::INT AS year, quarter(sale_date)::INT AS quarter,
    month(sale_date)::INT AS month, monthname(sale_date) AS month_name, day(sale_date)::INT AS day,
    dayname(sale_date) AS day_of_week
"""

STORE_DIM_DATE = f"""{STEPS}
SELECT DISTINCT {date_key("sale_date")} AS date_id, {_CALENDAR_COLUMNS} FROM sales
"""

STORE_STAR_REFRESH = f"""{STEPS}
SELECT sale_id, {date_key("sale_date")} AS date_id, store_code, product_id, quantity,
       unit_price::DOUBLE AS unit_price, discount_percent::DOUBLE AS discount_percent,
       total_amount::DOUBLE AS total_amount,
       bool_and(sale_id IS NOT NULL AND store_code IS NOT NULL
                AND discount_percent BETWEEN 0 AND 100) OVER () AS published
FROM sales JOIN products USING (product_name)
"""

STORE_STAR_FROM_CSV = replace_table_with_feed("store", "store_logs", STORE_STAR_REFRESH)

GUARDED_REFRESH = f"""{STEPS}, candidates AS (
    SELECT 1 AS attempt, * FROM sales
    UNION ALL SELECT 2, * FROM firsts WHERE sale_date IS NOT NULL
    UNION ALL SELECT 3, * FROM sales
), attempts AS (
    SELECT attempt, count(line_no) AS facts, coalesce(sum(total_amount), 0) AS total,
           count(line_no) FILTER (sale_id IS NULL OR store_code IS NULL OR quantity <= 0
               OR unit_price < 0 OR discount_percent NOT BETWEEN 0 AND 100) AS violating
    FROM (VALUES (1), (2), (3)) numbers(attempt) LEFT JOIN candidates USING (attempt)
    GROUP BY attempt
)
SELECT attempt, facts AS candidate_facts, violating AS violating_facts, violating = 0 AS published,
       coalesce(arg_max(facts, attempt) FILTER (violating = 0) OVER so_far, 0) AS stored_facts,
       coalesce(arg_max(total, attempt) FILTER (violating = 0) OVER so_far, 0)::DOUBLE
           AS stored_total
FROM attempts WINDOW so_far AS (ORDER BY attempt)
"""

STORE_CONSTRAINT_REPORT = f"""{STEPS}, broken AS (
    SELECT least(count(*) - count(store_code), 1) AS location_primary_key,
           count(*) - count(sale_id) AS sale_id_not_null,
           count(*) - count(store_code) AS store_code_not_null,
           count(*) FILTER (quantity <= 0) AS quantity_positive,
           count(*) FILTER (unit_price < 0) AS unit_price_not_negative,
           count(*) FILTER (discount_percent NOT BETWEEN 0 AND 100) AS discount_in_range,
           count(*) FILTER (total_amount < 0) AS total_amount_not_negative
    FROM firsts WHERE sale_date IS NOT NULL
), counts AS (
    SELECT * FROM broken UNPIVOT (violations FOR constraint_name IN (*))
    UNION ALL SELECT unnest([
        'location_not_null', 'product_primary_key', 'product_name_unique', 'product_not_null',
        'date_primary_key', 'full_date_unique', 'full_date_not_null', 'sale_id_unique',
        'sale_not_null', 'location_foreign_key', 'product_foreign_key', 'date_foreign_key']), 0
)
SELECT *, violations = 0 AS passed FROM counts
"""

STORE_SALES_DETAIL = f"""{STEPS}
SELECT sale_id, {date_key("sale_date")} AS date_id, store_code, product_id, quantity,
       unit_price::DOUBLE AS unit_price, discount_percent::DOUBLE AS discount_percent,
       total_amount::DOUBLE AS total_amount, branch, province, region, product_name, category,
       {_CALENDAR_COLUMNS}
FROM described
"""

STORE_STAR_ROW_COUNTS = f"""{STEPS}
SELECT 'dim_location' AS table_name, count(*) AS row_count FROM locations
UNION ALL SELECT 'dim_product', count(*) FROM products
UNION ALL SELECT 'dim_date', count(DISTINCT sale_date) FROM sales
UNION ALL SELECT 'fact_sales', count(*) FROM sales
"""

STORE_TOP_BRANCH_PRODUCTS = f"""{STEPS}
SELECT row_number() OVER (ORDER BY sum(total_amount) DESC, region, branch, category, product_name)
           ::INT AS place,
       region, branch, category, product_name,
       sum(quantity)::BIGINT AS total_quantity, sum(total_amount)::DOUBLE AS total_sales
FROM described GROUP BY region, branch, category, product_name QUALIFY place <= 10
"""

STORE_SALES_BY_MONTH = f"""{STEPS}
SELECT region, category, year(sale_date)::INT AS year, month(sale_date)::INT AS month,
       count(*) AS sale_count, count(DISTINCT store_code) AS store_count,
       sum(quantity)::BIGINT AS total_quantity, sum(total_amount)::DOUBLE AS total_sales
FROM described GROUP BY ALL
"""

STORE_ROW_FUNNEL = f"""{STEPS}
SELECT store_code,
       CASE WHEN NOT is_first THEN 'repeated_sale_id' WHEN sale_date IS NULL THEN 'bad_date'
            WHEN quantity <= 0 THEN 'bad_quantity' WHEN unit_price < 0 THEN 'negative_price'
            ELSE 'kept' END AS outcome,
       count(*) AS row_count
FROM typed GROUP BY ALL
"""

STORE_HIDDEN_CORRECTIONS = f"""{STEPS}, lost AS (
    SELECT sale_id, line_no AS first_line_no,
           CASE WHEN sale_date IS NULL THEN 'bad_date' WHEN quantity <= 0 THEN 'bad_quantity'
                ELSE 'negative_price' END AS defect
    FROM firsts ANTI JOIN sales USING (line_no)
)
SELECT DISTINCT ON (sale_id) lost.*, line_no, store_code, sale_date, quantity,
       unit_price::DOUBLE AS unit_price, discount_percent::DOUBLE AS discount_percent,
       {_TOTAL_AMOUNT}::DOUBLE AS total_amount
FROM lost JOIN typed USING (sale_id)
WHERE sale_date IS NOT NULL AND quantity > 0 AND unit_price >= 0 ORDER BY line_no
"""

DIMENSION_CONFLICTS = f"""{STEPS}, claims(attribute, natural_key, value, line_no) AS (
    SELECT 'branch', store_code, branch, line_no FROM firsts
    UNION ALL SELECT 'province', store_code, province, line_no FROM firsts
    UNION ALL SELECT 'region', store_code, own_region, line_no FROM firsts
    UNION ALL SELECT 'category', product_name, category, line_no FROM firsts
), tallies AS (
    SELECT attribute, natural_key, value, count(*) AS uses, min(line_no) AS first_line
    FROM claims WHERE value NOT IN ('Unknown', '') AND natural_key <> 'Unknown' GROUP BY ALL
)
SELECT attribute, natural_key, count(*) AS value_count, sum(uses)::BIGINT AS row_count,
       first(value ORDER BY first_line) AS first_value,
       first(value ORDER BY uses DESC, value) AS commonest_value, max(uses) AS commonest_rows
FROM tallies GROUP BY ALL HAVING count(*) > 1
"""

_HISTORY_CTES = f"""{STEPS}, days AS (
    SELECT store_code, sale_date, branch FROM sales WHERE branch <> 'Unknown' GROUP BY 1, 2, 3
    QUALIFY row_number()
        OVER (PARTITION BY store_code, sale_date ORDER BY count(*) DESC, min(line_no)) = 1
), steady AS (
    SELECT * FROM days WINDOW in_turn AS (PARTITION BY store_code ORDER BY sale_date)
    QUALIFY branch IN (lag(branch) OVER in_turn, lead(branch) OVER in_turn)
), runs AS (
    SELECT store_code, branch, min(sale_date) AS since
    FROM (SELECT *, row_number() OVER (PARTITION BY store_code ORDER BY sale_date)
                    - row_number() OVER (PARTITION BY store_code, branch ORDER BY sale_date) AS run
          FROM steady)
    GROUP BY store_code, branch, run
), history AS (
    SELECT store_code, (row_number() OVER in_turn)::INT AS version_no,
           coalesce(r.branch, l.branch) AS branch, province, region,
           IF(row_number() OVER in_turn = 1, opened, since) AS valid_from,
           lead(since) OVER in_turn AS valid_to, lead(since) OVER in_turn IS NULL AS is_current
    FROM locations l
    JOIN (SELECT store_code, min(sale_date) AS opened FROM sales GROUP BY 1) USING (store_code)
    LEFT JOIN runs r USING (store_code)
    WINDOW in_turn AS (PARTITION BY store_code ORDER BY since)
)
"""

STORE_ATTRIBUTE_HISTORY = f"{_HISTORY_CTES} SELECT * FROM history"

STORE_SALES_AS_OF = f"""{_HISTORY_CTES}
SELECT sale_id, s.store_code, sale_date, h.version_no, h.branch, c.branch AS current_branch,
       total_amount::DOUBLE AS total_amount
FROM sales s
LEFT JOIN history h ON h.store_code = s.store_code AND h.valid_from <= sale_date
    AND sale_date < coalesce(h.valid_to, 'infinity')
LEFT JOIN (FROM history WHERE is_current) c ON c.store_code = s.store_code
"""
