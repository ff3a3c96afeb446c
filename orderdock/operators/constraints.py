"""Table constraint checks. Parquet doesn't enforce constraints, so each load must."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from orderdock.operators.aggregate import aggregate


class ConstraintViolation(ValueError):
    """Raised when data violates a constraint and must not be published."""


def failed_rule_names(rules: Mapping[str, str]) -> str:
    """Build a SQL expression for the array of rule names that a row violates.

    ``rules`` maps each name to a predicate that is true for invalid rows.
    """
    name_exprs = ", ".join(
        f"IF({predicate}, '{name}', NULL)" for name, predicate in rules.items()
    )
    return f"array_compact(array({name_exprs}))"


def violates_any_rule(rules: Mapping[str, str]) -> str:
    return f"coalesce({' OR '.join(f'({predicate})' for predicate in rules.values())}, false)"


def find_violations(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Return each invalid row once per violated rule, with the rule name in ``rule``."""
    return df.where(violates_any_rule(rules)).selectExpr(
        "*", f"explode({failed_rule_names(rules)}) AS rule"
    )


def require_rules(df: DataFrame, rules: Mapping[str, str]) -> None:
    """Raise ``ConstraintViolation`` if any row violates a rule."""
    counts = df.selectExpr(
        *(f"count_if({predicate})" for predicate in rules.values())
    ).first()
    violations = [
        f"{name} in {count} rows" for name, count in zip(rules, counts) if count
    ]
    if violations:
        raise ConstraintViolation(", ".join(violations))


def require_primary_key(df: DataFrame, key: Sequence[str]) -> None:
    """Raise ``ConstraintViolation`` unless the key is non-null and unique."""
    rules = {
        "key_null": " OR ".join(f"{c} IS NULL" for c in key),
        "key_repeated": "copies > 1",
    }
    require_rules(aggregate(df, key, copies="count(*)"), rules)


def require_same_keys(before: DataFrame, after: DataFrame, key: Sequence[str]) -> None:
    """Raise ``ConstraintViolation`` unless both DataFrames have the same row count per key."""
    signed_keys = before.selectExpr(*key, "-1 AS side").union(
        after.selectExpr(*key, "1 AS side")
    )
    rules = {"key_lost": "surplus < 0", "key_gained": "surplus > 0"}
    require_rules(aggregate(signed_keys, key, surplus="sum(side)"), rules)
