"""Monetary arithmetic in exact decimals, rounded half-even, so totals are order-independent."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, format_number, lit, replace

from starclean.functions.flags import fail_if_unparseable
from starclean.functions.numbers import parse_number

# Wide enough for the product of any three parsed numbers.
AMOUNT_TYPE = "decimal(30,2)"

# The baht sign and the thousands separator.
CURRENCY_MARKS = ("฿", ",")


def parse_money(text: Column, strict: bool = False) -> Column:
    """Parse an amount such as ``฿1,250.50``.

    Invalid input returns null, or fails the job if ``strict``.
    """
    stripped = text
    for symbol in CURRENCY_MARKS:
        stripped = replace(stripped, lit(symbol))
    amount = parse_number(stripped)
    return fail_if_unparseable(text, amount, "amount") if strict else amount


def round_to_cents(amount: Column) -> Column:
    """Round half-even to two decimal places."""
    return bround(amount, 2)


def discount_multiplier(discount_percent: Column) -> Column:
    """Return the fraction of the price remaining after a percentage discount."""
    return (100 - discount_percent) * lit(Decimal("0.01"))


def total_after_discount_rate(
    quantity: Column, unit_price: Column, discount_rate: Column
) -> Column:
    """Compute quantity * price * (1 - rate), rounding once. The rate is a fraction."""
    return _rounded_product(
        quantity * unit_price, (1 - discount_rate).cast("decimal(16,6)")
    )


def total_after_discount_percent(
    quantity: Column, unit_price: Column, discount_percent: Column
) -> Column:
    """Compute quantity * price * (1 - percent / 100), rounding once."""
    multiplier = discount_multiplier(discount_percent).cast("decimal(16,8)")
    return _rounded_product(quantity * unit_price, multiplier)


def _rounded_product(gross: Column, multiplier: Column) -> Column:
    """Compute ``gross * multiplier``, correctly rounded to cents for all parsed numbers.

    The full product can need 45 digits. Spark would round it to 38 first, which can turn a near
    tie into a tie. To avoid double rounding, the nearest multiple of ten million is multiplied
    separately: it yields an even number of whole cents and cannot affect how the remainder rounds.
    """
    high = F.round(gross, -7).cast("decimal(19,0)")
    low = (gross - high).cast("decimal(19,12)")
    return (
        (high * multiplier).cast(AMOUNT_TYPE) + round_to_cents(low * multiplier)
    ).cast(AMOUNT_TYPE)


def gross_amount(quantity: Column, unit_price: Column) -> Column:
    """Compute quantity * price, rounded to cents."""
    return round_to_cents(quantity * unit_price).cast("decimal(20,2)")


def net_amount(gross: Column, discount_percent: Column) -> Column:
    """Apply a discount of 0 to 100 percent to an already rounded gross amount and round again."""
    multiplier = discount_multiplier(discount_percent).cast("decimal(9,8)")
    return round_to_cents(gross * multiplier).cast("decimal(20,2)")


def format_money(amount: Column) -> Column:
    """Format an amount with thousands separators and two decimal places, e.g. ``12,345.60``."""
    return format_number(round_to_cents(amount), 2)
