"""Expected results of the web shop queries, in DuckDB SQL."""

from starclean.functions.expected_sql import (
    round_to_cents,
    parse_money,
    strip,
    parse_timestamp,
    title,
)

STEPS = f"""
WITH different AS (
    SELECT min(line_no) AS line_no, * EXCLUDE (line_no) FROM shop_orders GROUP BY ALL
), typed AS (
    SELECT *, {parse_money("unit_price")} AS price, {parse_timestamp("order_date")}::DATE AS day FROM different
), cleaned AS (
    SELECT line_no, order_id,
           {title(strip("coalesce(customer_name, 'Unknown')"))} AS customer_name,
           lower({strip("coalesce(email, 'n/a')")}) AS email,
           {title(strip("coalesce(product, 'Unknown')"))} AS product,
           {title(strip("coalesce(category, 'Uncategorized')"))} AS category,
           day AS order_date, quantity, price AS unit_price, quantity * price AS amount,
           (typed.unit_price IS NOT NULL AND price IS NULL)
               OR (typed.order_date IS NOT NULL AND day IS NULL) AS unreadable
    FROM typed
), customers AS (
    SELECT row_number() OVER (ORDER BY min(line_no)) AS customer_id, customer_name, email,
           min(line_no) AS first_line_no
    FROM cleaned GROUP BY customer_name, email
), products AS (
    SELECT row_number() OVER (ORDER BY min(line_no)) AS product_id, product, category,
           min(line_no) AS first_line_no
    FROM cleaned GROUP BY product, category
)
"""

SHOP_ORDERS_CLEAN = f"""{STEPS}
SELECT * REPLACE (unit_price::DOUBLE AS unit_price, amount::DOUBLE AS amount) FROM cleaned
"""

PARSE_CURRENCY = f"""
WITH typed AS (
    SELECT *, {parse_money("unit_price")} AS price, {parse_money("amount")} AS total FROM shop_orders
)
SELECT line_no, price::DOUBLE AS unit_price, total::DOUBLE AS amount,
       typed.unit_price IS NOT NULL AND price IS NULL AS unit_price_junk,
       typed.amount IS NOT NULL AND total IS NULL AS amount_junk
FROM typed
"""

PARSE_DATE_MONTHFIRST = f"""
WITH typed AS (SELECT *, {parse_timestamp("order_date")}::DATE AS day FROM shop_orders)
SELECT line_no, day AS order_date, typed.order_date IS NOT NULL AND day IS NULL AS unreadable
FROM typed
"""

SHOP_DIM_CUSTOMER = f"{STEPS} SELECT * FROM customers"

SHOP_DIM_PRODUCT = f"{STEPS} SELECT * FROM products"

SHOP_STAR_REFRESH = f"""{STEPS}
SELECT row_number() OVER (ORDER BY line_no) AS transaction_id, customer_id, product_id,
       amount::DOUBLE AS amount, customer_name, email, product, category,
       NOT bool_or(unreadable) OVER () AS published
FROM cleaned JOIN customers USING (customer_name, email) JOIN products USING (product, category)
"""

SHOP_TOP_SPENDERS = f"""{STEPS}, totals AS (
    SELECT customer_name, sum(amount) AS total FROM cleaned GROUP BY customer_name
)
SELECT row_number() OVER (ORDER BY total DESC NULLS LAST, customer_name)::INT AS place,
       customer_name, total::DOUBLE AS total_spend,
       format('{{:,.2f}}', {round_to_cents("total")}::DOUBLE) AS total_spend_text
FROM totals QUALIFY place <= 3
"""

SHOP_AMOUNT_AUDIT = f"""{STEPS}, amounts AS (
    SELECT amount AS written, {parse_money("amount")} AS stated, quantity * price AS computed FROM typed
)
SELECT CASE WHEN stated = computed THEN 'agrees' WHEN stated > computed THEN 'overstated'
            WHEN stated < computed THEN 'understated' WHEN stated IS NOT NULL THEN 'not_computable'
            WHEN written IS NOT NULL THEN 'junk' ELSE 'missing' END AS verdict,
       count(*) AS order_count, sum(stated)::DOUBLE AS stated_total,
       sum(computed)::DOUBLE AS recomputed_total
FROM amounts GROUP BY verdict
"""
