"""Validate JSON records against a list of required, typed fields."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from fractions import Fraction

from pyspark.sql import DataFrame

from orderdock.functions import json
from orderdock.functions.json import Scalar


@dataclass(frozen=True)
class Field:
    """A required field of a JSON record.

    ``convert`` produces the typed value, or null on failure. ``checks`` maps each error code to a
    condition that must be true. ``fallback`` names the field to read if this one is missing, and
    ``repair`` cleans the value before validation.
    """

    name: str
    convert: Callable[[Scalar], str]
    checks: Mapping[str, Callable[[Scalar], str]] = field(default_factory=dict)
    fallback: str | None = None
    repair: Callable[[Scalar], Scalar] | None = None


@dataclass(frozen=True)
class RejectThreshold:
    """Fails a load whose reject rate is strictly greater than ``max_rate``.

    A load with no valid records writes nothing, and passes unless ``fail_if_all_rejected`` is set.
    """

    max_rate: float = 0.01
    fail_if_all_rejected: bool = False

    def trips(self, valid_count: str, rejected_count: str) -> str:
        """Build a SQL predicate that is true when the threshold is exceeded.

        Uses integer arithmetic, so a rate exactly at the threshold (e.g. 1 in 100) passes.
        """
        rate = Fraction(str(self.max_rate)).limit_denominator(1_000_000)
        exceeded = f"{rejected_count} * {rate.denominator} > ({valid_count} + {rejected_count}) * {rate.numerator}"
        return (
            f"({exceeded})"
            if self.fail_if_all_rejected
            else f"({valid_count} > 0 AND {exceeded})"
        )


def validate(df: DataFrame, record_col: str, fields: Sequence[Field]) -> DataFrame:
    """Validate the VARIANT column ``record_col`` without dropping any rows.

    Adds each field's converted value (null if conversion fails, independently of other fields),
    ``is_valid``, and for rejected rows ``bad_fields`` ("order_id,amount") and ``error``
    ("order_id: missing; amount: negative"). For non-object records, ``bad_fields`` is "record".
    """
    names = [f.name for f in fields]
    fallbacks = {f.name: f.fallback for f in fields if f.fallback}
    parsed, scalars = json.with_scalars(df, record_col, names, fallbacks)
    values = {
        f.name: f.repair(scalars[f.name]) if f.repair else scalars[f.name]
        for f in fields
    }

    # Wrapping each value in explode() stops Catalyst from inlining the conversions into pushed-down
    # filters, and keeps each generated method small enough for the JIT compiler.
    for f in fields:
        parsed = parsed.selectExpr(
            "*", f"explode(array({f.convert(values[f.name])})) AS {f.name}"
        )

    field_errors = ", ".join(_first_field_error(f, values[f.name]) for f in fields)
    error_expr = f"""CASE
        WHEN {record_col} IS NULL THEN 'record: malformed JSON'
        WHEN {scalars[names[0]].kind} IS NULL AND NOT {json.is_object(record_col)}
            THEN 'record: not an object'
        ELSE concat_ws('; ', {field_errors})
    END"""
    bad_fields = "replace(regexp_replace(_error, ':[^;]*', ''), '; ', ',')"
    return parsed.selectExpr("*", f"explode(array({error_expr})) AS _error").selectExpr(
        *df.columns,
        *names,
        "_error = '' AS is_valid",
        f"IF(_error = '', NULL, {bad_fields}) AS bad_fields",
        "nullif(_error, '') AS error",
    )


def _first_field_error(spec: Field, value: Scalar) -> str:
    """Build a SQL expression for the field's first error as "name: code", or null if valid."""
    conditions = {
        "missing": f"{value.kind} IS NULL",
        "null": f"{value.kind} = 'null'",
        "not convertible": f"{spec.name} IS NULL",
        **{
            code: f"({check(value)}) IS NOT TRUE" for code, check in spec.checks.items()
        },
    }
    branches = " ".join(
        f"WHEN {condition} THEN '{spec.name}: {code}'"
        for code, condition in conditions.items()
    )
    return f"CASE {branches} END"
