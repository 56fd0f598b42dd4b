"""Database-style constraints, validated by a Spark job because Parquet tables enforce none.

Row-level constraints are evaluated with one aggregate per table. Unique and foreign key constraints
depend only on how often a key occurs and whether it exists in the parent table, so they share one
aggregation. No join is needed, and hot keys are partially aggregated before the shuffle.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import IntEnum
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, get, lit

from starclean.operators.columns import literal_table, quoted, row_key_sql


class _ViolationRule(IntEnum):
    """Which occurrences of a key count as violations."""

    ALL = 0
    ALL_BUT_FIRST = 1
    ALL_UNLESS_OFFERED = 2


@dataclass(frozen=True)
class _KeyCountSpec:
    """Spec for counting the rows of ``table`` that match the SQL ``condition``, grouped by ``key``.

    ``is_offer`` marks the parent (referenced) side of a foreign key.
    """

    table: str
    rule: _ViolationRule
    condition: str
    key: Sequence[str] = ()
    is_offer: bool = False


Constraint = tuple[_KeyCountSpec, ...]


class ConstraintError(ValueError):
    """Raised when validation fails. ``violations`` holds the row count per failed constraint."""

    def __init__(self, violations: Mapping[str, int]):
        self.violations = dict(violations)
        details = ", ".join(
            f"{name} ({count} rows)" for name, count in violations.items()
        )
        super().__init__(f"Constraints violated: {details}")


def check(table: str, condition: str) -> Constraint:
    """Require that the SQL ``condition`` is never false. As in SQL, a null result passes."""
    return (_KeyCountSpec(table, _ViolationRule.ALL, f"NOT ({condition})"),)


def not_null(table: str, *columns: str) -> Constraint:
    """Require all the given columns to be non-null."""
    return check(table, _all_not_null_sql(columns))


def unique(table: str, *columns: str) -> Constraint:
    """Require non-null keys to be unique. Each row after a key's first is a violation."""
    return (
        _KeyCountSpec(
            table, _ViolationRule.ALL_BUT_FIRST, _all_not_null_sql(columns), columns
        ),
    )


def primary_key(table: str, *columns: str) -> Constraint:
    """Require the key to be non-null and unique."""
    return not_null(table, *columns) + unique(table, *columns)


def foreign_key(
    table: str, column: str, parent: str, parent_column: str = ""
) -> Constraint:
    """Require each non-null value to exist in ``parent``, by default in the same-named column."""
    child_key = [column]
    parent_key = [parent_column or column]
    return (
        _KeyCountSpec(
            table,
            _ViolationRule.ALL_UNLESS_OFFERED,
            _all_not_null_sql(child_key),
            child_key,
        ),
        _KeyCountSpec(
            parent,
            _ViolationRule.ALL_UNLESS_OFFERED,
            _all_not_null_sql(parent_key),
            parent_key,
            is_offer=True,
        ),
    )


def count_violations(
    tables: Mapping[str, DataFrame], constraints: Mapping[str, Constraint]
) -> DataFrame:
    """Return one row per ``constraint_name`` with its ``violations`` count and ``passed`` flag."""
    row_rules = defaultdict(list)
    key_rules = defaultdict(list)
    table_dtypes = {name: dict(df.dtypes) for name, df in tables.items()}
    for constraint_id, constraint in enumerate(constraints.values()):
        key_dtypes = [
            table_dtypes[spec.table].get(name)
            for spec in constraint
            for name in spec.key
        ]
        is_integer_key = all(dtype in ("int", "bigint") for dtype in key_dtypes)
        for spec in constraint:
            if spec.key:
                key_rules[spec.table].append(
                    _key_entry_sql(constraint_id, spec, is_integer_key)
                )
            else:
                row_rules[spec.table].append(
                    f"{constraint_id}, count_if({spec.condition})"
                )
    zero_counts_df = literal_table(
        next(iter(tables.values())).sparkSession,
        {"number": "int", "violations": "bigint"},
        [(constraint_id, 0) for constraint_id in range(len(constraints))],
    )
    count_dfs = [
        tables[table].selectExpr(f"stack({len(rules)}, {', '.join(rules)})")
        for table, rules in row_rules.items()
    ]
    if key_rules:
        count_dfs.append(_count_violations_by_key(tables, key_rules))
    by_constraint = reduce(DataFrame.union, count_dfs, zero_counts_df).groupBy("number")
    totals_df = by_constraint.agg(F.sum("violations").alias("violations"))
    return totals_df.select(
        get(lit(list(constraints)), "number").alias("constraint_name"),
        "violations",
        expr("violations = 0 AS passed"),
    )


def get_failed_constraints(
    tables: Mapping[str, DataFrame], constraints: Mapping[str, Constraint]
) -> dict[str, int]:
    """Return the violation count per failed constraint. If empty, the tables are safe to write."""
    counts = count_violations(tables, constraints).collect()
    return {
        name: violations for name, violations, passed in sorted(counts) if not passed
    }


def enforce_constraints(
    tables: Mapping[str, DataFrame], constraints: Mapping[str, Constraint]
) -> None:
    """Raise ``ConstraintError`` if any constraint is violated."""
    if violations := get_failed_constraints(tables, constraints):
        raise ConstraintError(violations)


def _all_not_null_sql(columns: Sequence[str]) -> str:
    return " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns)


def _count_violations_by_key(
    tables: Mapping[str, DataFrame], entries: Mapping[str, list[str]]
) -> DataFrame:
    """Return the violation count for each key, labeled with its constraint's ``number``."""
    entry_dfs = [
        tables[table].selectExpr(f"inline(array({', '.join(table_entries)}))")
        for table, table_entries in entries.items()
    ]
    violations_sql = (
        f"IF(rule = {_ViolationRule.ALL_BUT_FIRST}, uses - 1, IF(offers = 0, uses, 0))"
    )
    return (
        reduce(DataFrame.union, entry_dfs)
        .filter("number IS NOT NULL")
        .groupBy("number", "rule", "whole_key", "text_key")
        .agg(
            expr("count_if(NOT is_offer) AS uses"), expr("count_if(is_offer) AS offers")
        )
        .selectExpr("number", violations_sql)
    )


def _key_entry_sql(
    constraint_id: int, spec: _KeyCountSpec, is_integer_key: bool
) -> str:
    """Build the SQL struct for one key occurrence, null if the row doesn't match the condition."""
    if len(spec.key) > 1:
        integer_key = "0L"
        text_key = row_key_sql(spec.key)
    elif is_integer_key:
        integer_key = f"bigint({quoted(spec.key[0])})"
        text_key = "''"
    else:
        integer_key = "0L"
        text_key = f"string({quoted(spec.key[0])})"
    fields = (
        f"{constraint_id} AS number, {spec.rule} AS rule, {spec.is_offer} AS is_offer"
    )
    return f"IF({spec.condition}, struct({fields}, {integer_key} whole_key, {text_key} text_key), NULL)"
