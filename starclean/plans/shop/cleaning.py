"""Cleaning steps for the web shop's order export."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_contains, coalesce, col, expr, lit

from starclean.functions.dates import parse_date
from starclean.functions.flags import is_unparseable
from starclean.functions.money import parse_money
from starclean.functions.numbers import parse_number
from starclean.functions.text import strip_lower, strip_title
from starclean.operators.dedup import COPIES_COL, drop_copies

# Placeholders for a missing email address and a missing category.
EMAIL_PLACEHOLDER = "n/a"
UNCATEGORIZED = "Uncategorized"


def normalize_names(orders_df: DataFrame) -> DataFrame:
    """Trim whitespace and normalize case in the customer and product columns."""
    return orders_df.withColumns(
        {
            "customer_name": strip_title(col("customer_name")),
            "email": coalesce(strip_lower(col("email")), lit(EMAIL_PLACEHOLDER)),
            "product": strip_title(col("product")),
            "category": strip_title(col("category"), UNCATEGORIZED),
        }
    )


def clean_orders(orders_df: DataFrame) -> DataFrame:
    """Drop exact duplicates, normalize text, parse prices and dates, and recompute ``amount``.

    Deduplication runs before normalization, so a resent row with different whitespace counts as
    another order. The stated amount is often missing or wrong and is discarded. A row is flagged
    ``unreadable`` if any value fails to parse, including the quantity when it is a string, as in
    CSV input.
    """
    parsers = {"unit_price": parse_money, "order_date": parse_date}
    if dict(orders_df.dtypes)["quantity"] == "string":
        parsers["quantity"] = parse_number
    raw_names = {name: f"raw_{name}" for name in parsers}
    raw_cols = {name: col(raw_name) for name, raw_name in raw_names.items()}
    parse_errors = array(
        *(is_unparseable(raw_col, col(name)) for name, raw_col in raw_cols.items())
    )
    return (
        normalize_names(drop_copies(orders_df))
        .withColumnsRenamed(raw_names)
        .withColumns({name: parse(raw_cols[name]) for name, parse in parsers.items()})
        .withColumns(
            {
                "amount": expr("quantity * unit_price"),
                "unreadable": array_contains(parse_errors, True),
            }
        )
        .drop(COPIES_COL, *raw_names.values())
    )
