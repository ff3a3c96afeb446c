"""Compare two versions of a row."""

from __future__ import annotations

from collections.abc import Sequence


def differing_fields(left: str, right: str, fields: Sequence[str]) -> str:
    """Return the comma-separated names of fields that differ between two structs, or '' if none.

    The comparison is null-safe: null equals null and differs from every non-null value.
    """
    diff_exprs = ", ".join(
        f"IF({left}.{field} <=> {right}.{field}, NULL, '{field}')" for field in fields
    )
    return f"concat_ws(',', {diff_exprs})"
