"""Order status helpers. Statuses are stored as received and normalized only for reporting."""

from __future__ import annotations

from collections.abc import Iterable

from orderdock.functions.money import ZERO

# Statuses the storefronts are known to send, and the subset excluded from revenue.
KNOWN_STATUSES = (
    "new",
    "payment_failed",
    "paid",
    "on_hold",
    "shipped",
    "delivered",
    "cancelled",
    "refunded",
)
VOID_STATUSES = ("cancelled", "refunded")


def normalize_status(status: str) -> str:
    """Lowercase a status and trim leading and trailing spaces (U+0020)."""
    return f"lower(trim({status}))"


def has_status(status: str, statuses: Iterable[str]) -> str:
    return f"({normalize_status(status)} IN ({', '.join(map(repr, statuses))}))"


def net_amount(status: str, amount: str) -> str:
    """Return an order's contribution to revenue: zero if it was cancelled or refunded."""
    return f"IF({has_status(status, VOID_STATUSES)}, {ZERO}, {amount})"
