"""Clean raw online transactions and record every repair in audit columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from starclean.operators.columns import LINE_NO
from starclean.operators.dedup import COPIES_COL, drop_copies
from starclean.operators.impute import fill_from_history, get_last_known_values
from starclean.operators.outliers import cap_to_fences
from starclean.plans.transactions import repairs
from starclean.runtime.parallel import together
from starclean.runtime.scratch import materialize_large
from starclean.sources.tables import WEB_TRANSACTIONS

# Columns imputed from a customer's other rows, mapped to the short names used in audit columns.
CONTACT_COLUMNS = {"customer_email": "email", "province": "province"}

AUDIT_COLUMNS = (
    "customer_email_original",
    "is_email_imputed",
    "email_impute_flag",
    "province_original",
    "is_province_imputed",
    "province_impute_flag",
    "is_order_date_imputed",
    "is_quantity_valid",
    "expected_amount",
    "amount_diff",
    "is_amount_mismatch",
    "transaction_amount_original",
    "is_order_status_valid",
    "is_outlier",
    "transaction_amount_before_cap",
    "load_ts",
    "load_delay_hours",
    "is_late",
)
AUDIT_FLAGS = tuple(name for name in AUDIT_COLUMNS if name.startswith("is_"))
CLEAN_COLUMNS = (*WEB_TRANSACTIONS, *AUDIT_COLUMNS)


def is_promotion() -> Column:
    """Return whether the promotion flag is exactly ``Y``. Large promotion amounts are expected."""
    return col("is_promotion").eqNullSafe("Y")


def get_last_known_contacts(raw: DataFrame) -> DataFrame:
    """Return the last known email and province of each customer missing either in any row."""
    return get_last_known_values(raw, "customer_id", list(CONTACT_COLUMNS))


def impute_contacts(df: DataFrame, history: DataFrame) -> DataFrame:
    """Impute missing emails and provinces from ``get_last_known_contacts`` and add audit columns."""
    return fill_from_history(df, history, "customer_id", CONTACT_COLUMNS)


def deduplicate_transactions(
    raw: DataFrame, keep: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate rows, ignoring label spelling and date format, and count them in ``copies``.

    Gender, payment method and order date are standardized first; other columns are compared as raw
    text. Pass only the columns a report needs in ``keep`` to greatly reduce the shuffle size.
    """
    standardized = repairs.with_standardized_labels(raw, "gender", "payment_method")
    return drop_copies(repairs.with_resolved_date(standardized), keep)


def prepare_transactions(raw: DataFrame) -> DataFrame:
    """Deduplicate the transactions and apply all row-level repairs and flags."""
    return (
        deduplicate_transactions(raw)
        .transform(repairs.with_numbers)
        .transform(repairs.with_quantity_check)
        .transform(repairs.with_reconciled_amount)
        .transform(repairs.with_status)
        .transform(repairs.with_load_delay)
    )


def cap_amounts(reconciled: DataFrame) -> DataFrame:
    """Flag and cap outlier amounts, excluding promotions.

    The input is materialized, so select only the required columns first.
    """
    return cap_to_fences(
        materialize_large(reconciled), "transaction_amount", exempt=is_promotion()
    )


def clean_amounts(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the original, uncapped and final amounts of each deduplicated row.

    The result also includes ``copies`` and the raw ``keep`` columns.
    """
    deduplicated = deduplicate_transactions(
        raw, [*repairs.NUMERIC_COLUMNS, "is_promotion", *keep]
    )
    reconciled = repairs.with_reconciled_amount(repairs.with_numbers(deduplicated))
    amount_columns = ["transaction_amount", "transaction_amount_original"]
    return cap_amounts(
        reconciled.select(COPIES_COL, "is_promotion", *amount_columns, *keep)
    )


def clean_transactions(
    raw: DataFrame, columns: Sequence[str] = CLEAN_COLUMNS
) -> DataFrame:
    """Return the cleaned transactions, optionally limited to ``columns``.

    Only duplicate rows are removed. Duplicates would get the same imputed values, so contacts are
    imputed last, on the deduplicated rows only, but using the history of all raw rows.
    """

    def prepare_and_cap() -> DataFrame:
        prepared = prepare_transactions(raw)
        required_columns = {
            LINE_NO,
            "customer_id",
            *CONTACT_COLUMNS,
            "is_promotion",
            "transaction_amount",
            *columns,
        }
        return cap_amounts(
            prepared.drop(
                *(name for name in prepared.columns if name not in required_columns)
            )
        )

    capped, history = together(
        raw.sparkSession, prepare_and_cap, lambda: get_last_known_contacts(raw)
    )
    return impute_contacts(capped, history).selectExpr(*columns)
