"""Identify potential duplicate customers by email address. No records are merged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from starclean.functions.text import UNKNOWN, strip_lower
from starclean.operators.columns import LINE_NO
from starclean.operators.components import cluster_by_shared_value
from starclean.operators.conflicts import find_conflicting_rows
from starclean.operators.impute import fill_from_history, get_last_known_values
from starclean.runtime.scratch import materialize

IDENTITY_COLUMNS = ("customer_id", "customer_name", "customer_email")


def find_shared_email_conflicts(raw_df: DataFrame) -> DataFrame:
    """Return each (id, name, email) whose email maps to multiple names after imputation.

    Transactions are first deduplicated to the latest row per identity. This preserves the last
    known values and makes everything after the scan scale with customers rather than orders.
    """
    identities_df = materialize(
        raw_df.groupBy(*IDENTITY_COLUMNS).agg(F.max(LINE_NO).alias(LINE_NO))
    )
    history_df = get_last_known_values(identities_df, "customer_id", ["customer_email"])
    imputed_df = fill_from_history(
        identities_df, history_df, "customer_id", {"customer_email": "email"}
    )
    known_email_df = imputed_df.filter(col("customer_email") != UNKNOWN).select(
        *IDENTITY_COLUMNS
    )
    return find_conflicting_rows(
        known_email_df, "customer_email", "customer_name", "name_count"
    )


def cluster_accounts(raw_df: DataFrame) -> DataFrame:
    """Group customer ids into connected components linked by shared email addresses.

    Matching ignores case and surrounding whitespace. Blank and placeholder emails never match.
    """
    email = strip_lower(col("customer_email"))
    accounts_df = raw_df.withColumn(
        "email", when(~email.isin("", UNKNOWN.lower()), email)
    )
    return cluster_by_shared_value(accounts_df, "customer_id", "email")
