"""Exact money arithmetic."""

from __future__ import annotations

from orderdock.schemas import AMOUNT, CENTS, PRICE

ZERO = f"CAST(0 AS {AMOUNT})"


def round_to_cents(amount: str) -> str:
    """Round half away from zero to two decimal places."""
    return f"CAST({amount} AS {CENTS})"


def to_price(price: str) -> str:
    """Round a double from its shortest decimal form, so 1.005 becomes 1.01; null on overflow."""
    return f"try_cast({price} AS {PRICE})"


def is_finite(number: str) -> str:
    """Return false for positive or negative infinity and NaN, which Spark sorts above infinity."""
    return f"(abs({number}) < double('Infinity'))"


def coalesce_zero(amount: str) -> str:
    return f"coalesce({amount}, {ZERO})"


def negate(amount: str) -> str:
    """Negate by subtraction to keep all 38 digits; Spark's unary minus and ``abs`` round to 34."""
    return f"({ZERO} - {amount})"


def abs_diff(left: str, right: str) -> str:
    """Return the absolute difference between two amounts."""
    return f"(greatest({left}, {right}) - least({left}, {right}))"
