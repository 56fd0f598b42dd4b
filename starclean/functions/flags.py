"""Null-safe predicates: a comparison with null evaluates to false."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    isnotnull,
    isnull,
    lit,
    raise_error,
    when,
)


def holds(condition: Column) -> Column:
    """Evaluate ``condition``, treating null as false."""
    return coalesce(condition, lit(False))


def is_in_range(value: Column, lower_bound: int, upper_bound: int) -> Column:
    """Check whether ``value`` is non-null and within the inclusive bounds."""
    return holds(value.between(lower_bound, upper_bound))


def is_unparseable(raw: Column, parsed: Column) -> Column:
    """Check whether a non-null raw value failed to parse."""
    return isnotnull(raw) & isnull(parsed)


def fail_if_unparseable(raw: Column, parsed: Column, type_name: str) -> Column:
    """Return ``parsed``, or fail the job with an error quoting the unparseable raw value."""
    parse_error = raise_error(concat(lit(f"Unreadable {type_name}: '"), raw, lit("'")))
    return coalesce(parsed, when(isnotnull(raw), parse_error))


def first_matching_label(
    cases: Mapping[str, Column | str], default: str | None = None
) -> Column:
    """Return the label of the first true condition (a Column or SQL string), or ``default``."""
    conditions = {
        label: expr(cond) if isinstance(cond, str) else cond
        for label, cond in cases.items()
    }
    return coalesce(
        *(when(cond, label) for label, cond in conditions.items()), lit(default)
    )
