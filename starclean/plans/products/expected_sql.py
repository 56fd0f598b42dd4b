"""DuckDB SQL for the expected results of the conformed product sales report."""

from starclean.functions.expected_sql import normalize_text
from starclean.plans.orders import expected_sql as orders
from starclean.plans.shop import expected_sql as shop
from starclean.plans.store import expected_sql as store

_ENTRIES = " UNION ALL ".join(
    f"""({ctes} SELECT '{star}', {name_col}, false, NULL::DECIMAL(38,6) FROM products
         UNION ALL SELECT '{star}', {name_col}, true, {amount_col}::DECIMAL(38,6) FROM {fact_table})"""
    for star, ctes, name_col, amount_col, fact_table in [
        ("shop", shop.STEPS, "product", "amount", "cleaned"),
        ("store", store.STEPS, "product_name", "total_amount", "sales"),
        ("order", orders.BASE_CTES, "product_name", "net_amount", "facts"),
    ]
)

CONFORMED_PRODUCT_SALES = f"""
WITH entries(star, written, is_fact, amount) AS ({_ENTRIES})
SELECT row_number() OVER (ORDER BY product_name) AS conformed_key, product_name,
       count(*) FILTER (NOT is_fact) AS member_count, count(*) FILTER (is_fact) AS sale_count,
       coalesce(sum(amount) FILTER (star = 'shop'), 0)::DOUBLE AS shop_sales,
       coalesce(sum(amount) FILTER (star = 'store'), 0)::DOUBLE AS store_sales,
       coalesce(sum(amount) FILTER (star = 'order'), 0)::DOUBLE AS order_sales,
       coalesce(sum(amount), 0)::DOUBLE AS total_sales
FROM (SELECT *, {normalize_text("written")} AS product_name FROM entries) GROUP BY product_name
"""
