"""DuckDB reference SQL defining the expected results of the online transaction queries."""

from starclean.functions.expected_sql import (
    round_to_cents,
    number,
    percentage,
    strip,
    parse_timestamp,
)
from starclean.sources.tables import WEB_TRANSACTIONS


def _impute_sql(column: str, short_name: str) -> str:
    last_known = f"""arg_max({column}, line_no) FILTER (customer_id IS NOT NULL)
                OVER (PARTITION BY customer_id)"""
    return f"""
        coalesce({column}, {last_known}, 'Unknown') AS filled_{short_name},
        CASE WHEN {column} IS NOT NULL THEN 'Original'
             WHEN {last_known} IS NOT NULL THEN 'Mapped_From_History'
             ELSE 'Unknown_Placeholder' END AS {short_name}_impute_flag"""


def _iqr_bounds_sql(relation: str, amount: str = "expected", by: str = "") -> str:
    """Build SQL for the quartiles and IQR fences.

    They need at most eight decimal places, so rounding the doubles is exact.
    """
    q1, median, q3 = (
        f"quantile_cont({amount}::DOUBLE, {p})::DECIMAL(36,7)"
        for p in (0.25, 0.5, 0.75)
    )
    return f"""
        SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
        FROM (SELECT {by} count({amount}) AS value_count, {q1} AS q1, {median} AS median, {q3} AS q3
              FROM {relation} GROUP BY ALL)"""


def _cap_outliers_sql(relation: str) -> str:
    return f"""
        SELECT r.*,
               coalesce(is_regular AND expected NOT BETWEEN lower_fence AND upper_fence, false)
                   AS is_outlier,
               IF(is_regular AND expected IS NOT NULL,
                  least(greatest(expected::DECIMAL(38,8), lower_fence, 0), upper_fence),
                  expected::DECIMAL(38,8)) AS final_amount
        FROM {relation} r, ({_iqr_bounds_sql(f"{relation} WHERE is_regular")})"""


def _load_delay_hours_sql(date_expr: str) -> str:
    return f"(epoch_us(load_ts) - epoch_us({date_expr}::DATE::TIMESTAMP)) / 3.6e9"


_BASE_CTES = f"""
WITH parsed AS (
    SELECT *,
           {number("quantity")} AS qty, {number("unit_price")} AS price,
           {number("discount_rate")} AS rate, {number("transaction_amount")} AS stated,
           {parse_timestamp("load_timestamp")} AS load_ts,
           {parse_timestamp("order_date", day_first=True)} AS dmy, {parse_timestamp("order_date")} AS mdy,
           CASE WHEN lower({strip("gender")}) IN ('m', 'male', 'man', 'ชาย', 'ผู้ชาย') THEN 'M'
                WHEN lower({strip("gender")}) IN ('f', 'female', 'woman', 'หญิง', 'ผู้หญิง')
                THEN 'F' ELSE 'Unknown' END AS gender_label,
           CASE WHEN regexp_matches(lower(payment_method), 'credit|cc|บัตรเครดิต')
                THEN 'Credit Card'
                WHEN regexp_matches(lower(payment_method), 'prompt|พร้อมเพย์') THEN 'PromptPay'
                WHEN regexp_matches(lower(payment_method), 'cod|delivery|ปลายทาง|เก็บเงิน')
                THEN 'Cash on Delivery'
                WHEN regexp_matches(lower(payment_method), 'transfer|bank|โอน')
                THEN 'Bank Transfer' ELSE 'Unknown' END AS payment_label,
           CASE lower({strip("order_status")})
                WHEN 'completed' THEN 'Completed' WHEN 'done' THEN 'Completed'
                WHEN 'processing' THEN 'Processing'
                WHEN 'cancelled' THEN 'Cancelled' WHEN 'cancel' THEN 'Cancelled'
                WHEN 'returned' THEN 'Returned' ELSE 'Unknown' END AS status_label,
           {_impute_sql("customer_email", "email")}, {_impute_sql("province", "province")}
    FROM web_transactions
), derived AS (
    SELECT *, {round_to_cents("qty * price * (1 - rate)")} AS expected,
           dmy IS NOT NULL AND (load_ts IS NULL OR dmy <= load_ts) AS dmy_fits,
           mdy IS NOT NULL AND (load_ts IS NULL OR mdy <= load_ts) AS mdy_fits,
           (CASE WHEN dmy_fits THEN dmy WHEN mdy_fits THEN mdy ELSE load_ts END)::DATE AS day
    FROM parsed
), judged AS (
    SELECT *, NOT (dmy_fits OR mdy_fits) AS is_order_date_imputed,
           coalesce(qty BETWEEN 1 AND 20, false) AS is_quantity_valid,
           abs(stated - expected::DECIMAL(38,6)) AS difference,
           coalesce(difference > 1, false) AS is_amount_mismatch,
           status_label <> 'Unknown' AS is_order_status_valid,
           {_load_delay_hours_sql("day")} AS load_delay_hours, coalesce(load_delay_hours > 24, false) AS is_late
    FROM derived
), kept AS (
    SELECT *, count(*) OVER copy_set AS copies FROM judged
    WINDOW copy_set AS (PARTITION BY transaction_id, customer_id, customer_name, customer_email,
        gender_label, province, payment_label, day, is_order_date_imputed, load_timestamp, quantity,
        unit_price, discount_rate, transaction_amount, order_status, is_promotion)
    QUALIFY line_no = min(line_no) OVER copy_set
), all_rows AS (
    SELECT *, is_promotion IS DISTINCT FROM 'Y' AS is_regular FROM judged
), kept_rows AS (
    SELECT *, is_promotion IS DISTINCT FROM 'Y' AS is_regular FROM kept
), capped AS (
    {_cap_outliers_sql("kept_rows")}
), cleaned AS (
    SELECT line_no, transaction_id, customer_id, customer_name, filled_email AS customer_email,
           gender_label AS gender, filled_province AS province, payment_label AS payment_method,
           day AS order_date, load_timestamp, qty::DOUBLE AS quantity, price::DOUBLE AS unit_price,
           rate::DOUBLE AS discount_rate, final_amount::DOUBLE AS transaction_amount,
           status_label AS order_status, is_promotion,
           c.customer_email AS customer_email_original,
           c.customer_email IS NULL AS is_email_imputed, email_impute_flag,
           c.province AS province_original, c.province IS NULL AS is_province_imputed,
           province_impute_flag, is_order_date_imputed, is_quantity_valid,
           expected::DOUBLE AS expected_amount, difference::DOUBLE AS amount_diff,
           is_amount_mismatch, stated::DOUBLE AS transaction_amount_original, is_order_status_valid,
           is_outlier, expected::DOUBLE AS transaction_amount_before_cap, load_ts,
           load_delay_hours, is_late
    FROM capped c
)
"""

COERCE_NUMBERS = f"""{_BASE_CTES}
SELECT line_no, qty::DOUBLE AS quantity, price::DOUBLE AS unit_price, rate::DOUBLE AS discount_rate,
       stated::DOUBLE AS transaction_amount, coalesce(trunc(qty), 0)::BIGINT AS quantity_whole,
       (list_count([p.quantity, p.unit_price, p.discount_rate, p.transaction_amount])
           - list_count([qty, price, rate, stated]))::INT AS junk_cells
FROM parsed p
"""

COERCE_TIMESTAMP = f"{_BASE_CTES} SELECT line_no, load_ts FROM parsed"

RESOLVE_AMBIGUOUS_DATE = f"""{_BASE_CTES}
SELECT line_no, day AS order_date, is_order_date_imputed, load_ts FROM judged
"""

LOAD_DELAY = f"""{_BASE_CTES}
SELECT line_no, day AS order_date, load_ts, load_delay_hours, is_late FROM judged
"""

STANDARDIZE_LABELS = f"""{_BASE_CTES}
SELECT line_no, gender_label AS gender, payment_label AS payment_method,
       status_label AS order_status, is_order_status_valid
FROM judged
"""

INVALID_QUANTITIES = f"""{_BASE_CTES}
SELECT line_no, transaction_id, qty::DOUBLE AS quantity, price::DOUBLE AS unit_price,
       rate::DOUBLE AS discount_rate
FROM judged WHERE NOT is_quantity_valid
"""

RECONCILE_AMOUNT = f"""{_BASE_CTES}
SELECT line_no, expected::DOUBLE AS transaction_amount,
       stated::DOUBLE AS transaction_amount_original, expected::DOUBLE AS expected_amount,
       difference::DOUBLE AS amount_diff, is_amount_mismatch
FROM judged
"""

IQR_BOUNDS = f"""{_BASE_CTES}
SELECT value_count, f.q1::DOUBLE AS q1, f.q3::DOUBLE AS q3, (f.q3 - f.q1)::DOUBLE AS iqr,
       lower_fence::DOUBLE AS lower_fence, upper_fence::DOUBLE AS upper_fence
FROM ({_iqr_bounds_sql("all_rows WHERE is_regular")}) f
"""

REGULAR_AMOUNTS = f"""{_BASE_CTES}
SELECT expected::DOUBLE AS amount FROM all_rows WHERE is_regular AND expected IS NOT NULL
"""

CAP_OUTLIERS = f"""{_BASE_CTES}
SELECT line_no, expected::DOUBLE AS transaction_amount_before_cap, is_outlier,
       final_amount::DOUBLE AS transaction_amount
FROM ({_cap_outliers_sql("all_rows")})
"""

IMPUTE_FROM_HISTORY = f"""{_BASE_CTES}
SELECT line_no, customer_id, filled_email AS customer_email,
       p.customer_email AS customer_email_original, p.customer_email IS NULL AS is_email_imputed,
       email_impute_flag, filled_province AS province, p.province AS province_original,
       p.province IS NULL AS is_province_imputed, province_impute_flag
FROM parsed p
"""

IDENTITY_CONFLICTS = f"""{_BASE_CTES}
SELECT DISTINCT customer_id, customer_name, filled_email AS customer_email,
       count(DISTINCT customer_name) OVER (PARTITION BY filled_email) AS name_count
FROM parsed WHERE filled_email <> 'Unknown' QUALIFY name_count > 1
"""

CUSTOMER_IDENTITY_CLUSTERS = f"""
WITH RECURSIVE accounts AS (
    SELECT DISTINCT customer_id, lower({strip("customer_email")}) AS email
    FROM web_transactions WHERE customer_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.customer_id AS here, b.customer_id AS there
    FROM accounts a JOIN accounts b USING (email) WHERE email NOT IN ('', 'unknown')
), reach(customer_id, other) AS (
    SELECT customer_id, customer_id FROM accounts
    UNION SELECT customer_id, there FROM reach JOIN links ON other = here
)
SELECT customer_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY ALL
"""

DEDUP_STANDARDIZED = f"{_BASE_CTES} SELECT line_no, transaction_id, copies FROM kept"

RESENT_TRANSACTION_CHANGES = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, count(*) AS repeated_keys,
               count(*) FILTER (spellings > 1) AS changed_keys
        FROM (SELECT count(DISTINCT [{column}]) AS spellings FROM web_transactions
              WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1)"""
    for column in WEB_TRANSACTIONS
    if column not in ("line_no", "transaction_id")
)

TRANSACTIONS_CLEAN = f"{_BASE_CTES} SELECT * FROM cleaned"

TRANSACTIONS_QUALITY_REPORT = f"""{_BASE_CTES}, counts(metric, count_before, count_after) AS (
    VALUES
    ('Total Rows', (SELECT count(*) FROM judged), (SELECT count(*) FROM cleaned)),
    ('Missing Customer Email',
     (SELECT count(*) FROM judged WHERE customer_email IS NULL),
     (SELECT count(*) FROM cleaned WHERE customer_email IS NULL)),
    ('Exact Duplicate Rows',
     (SELECT count(*) FROM web_transactions)
         - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (line_no) FROM web_transactions)),
     (SELECT count(*) FROM cleaned)
         - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (line_no) FROM cleaned))),
    ('Invalid Order Dates',
     (SELECT count(*) FROM judged WHERE is_order_date_imputed),
     (SELECT count(*) FROM cleaned WHERE order_date IS NULL)),
    ('Mismatched Transaction Amounts',
     (SELECT count(*) FROM judged WHERE is_amount_mismatch),
     (SELECT count(*) FROM cleaned WHERE abs(transaction_amount_before_cap - expected_amount) > 1)),
    ('Outliers Capped (Non-Promo)', 0,
     (SELECT count(*) FROM capped WHERE final_amount <> expected::DECIMAL(38,8))),
    ('Late Data Loads (>24h)',
     (SELECT count(*) FROM judged WHERE {_load_delay_hours_sql("dmy")} > 24),
     (SELECT count(*) FROM cleaned WHERE is_late)),
    ('Invalid Order Statuses',
     (SELECT count(*) FROM judged WHERE coalesce(order_status, '')
          NOT IN ('Completed', 'Processing', 'Cancelled', 'Returned')),
     (SELECT count(*) FROM cleaned WHERE order_status = 'Unknown'))
)
SELECT *, CASE WHEN count_after = count_before THEN 'unchanged' WHEN count_after = 0 THEN 'cleared'
               WHEN count_after < count_before THEN 'reduced' ELSE 'increased' END AS status
FROM counts
"""

STATUS_VALUE_COUNTS = f"""{_BASE_CTES}
SELECT status_label AS order_status, count(*) AS row_count,
       row_number() OVER (ORDER BY count(*) DESC, status_label)::INT AS place
FROM kept GROUP BY status_label
"""

_FLAGS = (
    "is_email_imputed is_province_imputed is_order_date_imputed is_quantity_valid"
    " is_amount_mismatch is_order_status_valid is_outlier is_late"
).split()

AUDIT_FLAG_COUNTS = _BASE_CTES + " UNION ALL ".join(
    f"""SELECT '{flag}' AS flag_name, count(*) FILTER ({flag}) AS true_rows,
               count(*) FILTER (NOT {flag}) AS false_rows FROM cleaned"""
    for flag in _FLAGS
)

BOXPLOT_STATS = f"""{_BASE_CTES}, staged AS (
    SELECT 'before' AS stage, is_promotion, expected::DECIMAL(38,8) AS amount FROM capped
    UNION ALL SELECT 'after', is_promotion, final_amount FROM capped
), boxes AS (
    {_iqr_bounds_sql("staged WHERE amount IS NOT NULL", "amount", by="stage, is_promotion,")}
)
SELECT stage, is_promotion, value_count, q1::DOUBLE AS q1, median::DOUBLE AS median,
       q3::DOUBLE AS q3,
       min(amount) FILTER (amount >= lower_fence)::DOUBLE AS whisker_low,
       max(amount) FILTER (amount <= upper_fence)::DOUBLE AS whisker_high,
       count(*) FILTER (amount NOT BETWEEN lower_fence AND upper_fence) AS outlier_count
FROM staged JOIN boxes USING (stage, is_promotion) GROUP BY ALL
"""

LATENESS_SUMMARY = f"""{_BASE_CTES}
SELECT IF(is_late, 'Late (> 24 hrs)', 'On-Time (<= 24 hrs)') AS label, count(*) AS row_count,
       {percentage("count(*)", "(SELECT count(*) FROM kept)")} AS pct
FROM kept GROUP BY is_late
"""

CLEANING_REVENUE_BRIDGE = _BASE_CTES + " UNION ALL ".join(
    f"""SELECT {stage_no} AS stage_no, '{stage}' AS stage, count(*) AS row_count,
               count({amount}) AS amount_count, coalesce(sum({amount}), 0)::DOUBLE AS total_amount
        FROM {relation}"""
    for stage_no, stage, amount, relation in [
        (1, "stated", "stated", "judged"),
        (2, "deduplicated", "stated", "capped"),
        (3, "recomputed", "expected", "capped"),
        (4, "capped", "final_amount", "capped"),
        (
            5,
            "email_required",
            "final_amount",
            "capped WHERE customer_email IS NOT NULL",
        ),
    ]
)

QUALITY_SCORECARD = f"""{_BASE_CTES}, originals AS (
    SELECT min(line_no) AS first_line, * EXCLUDE (line_no) FROM web_transactions GROUP BY ALL
), verdicts AS (
    SELECT coalesce(strftime(load_ts, '%Y-%m'), 'unknown') AS load_month,
           customer_email IS NULL OR province IS NULL AS completeness,
           line_no NOT IN (SELECT first_line FROM originals) AS uniqueness,
           gender IS DISTINCT FROM gender_label OR payment_method IS DISTINCT FROM payment_label
               OR order_status IS DISTINCT FROM status_label AS consistency,
           NOT (is_quantity_valid AND is_order_status_valid) AS validity,
           is_amount_mismatch AS accuracy, is_late AS timeliness
    FROM judged
)
SELECT load_month, dimension, count(*) AS row_count, count(*) FILTER (fails) AS failing_rows,
       {percentage("count(*) FILTER (NOT fails)", "count(*)")} AS pass_pct
FROM verdicts UNPIVOT (fails FOR dimension IN
    (completeness, uniqueness, consistency, validity, accuracy, timeliness))
GROUP BY load_month, dimension
"""

DATE_AMBIGUITY_AUDIT = f"""{_BASE_CTES}, outcomes AS (
    SELECT line_no,
           CASE WHEN dmy IS NULL AND mdy IS NULL THEN 'unreadable'
                WHEN is_order_date_imputed THEN 'after_load' WHEN dmy = mdy THEN 'unambiguous'
                WHEN dmy_fits AND mdy_fits THEN 'day_first_by_default'
                WHEN dmy_fits THEN 'day_first_by_load' ELSE 'month_first_by_load' END AS outcome
    FROM judged
)
SELECT outcome, count(line_no) AS row_count
FROM unnest(['unreadable', 'after_load', 'unambiguous', 'day_first_by_default', 'day_first_by_load',
             'month_first_by_load']) every(outcome)
LEFT JOIN outcomes USING (outcome) GROUP BY outcome
"""

LABEL_MAPPING_AUDIT = f"""{_BASE_CTES}, cells(column_name, raw_value, label) AS (
    SELECT 'gender', gender, gender_label FROM parsed
    UNION ALL SELECT 'payment_method', payment_method, payment_label FROM parsed
    UNION ALL SELECT 'order_status', order_status, status_label FROM parsed
)
SELECT *, count(*) AS row_count FROM cells GROUP BY ALL
"""
