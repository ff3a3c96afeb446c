"""Run date and timestamp helpers. All dates in this library are in UTC."""

from __future__ import annotations

import re
from datetime import date, datetime, timezone


def parse_day(day: str | date | None) -> date:
    """Parse a job's date argument. Raise ``ValueError`` if it is missing, malformed or invalid."""
    if isinstance(day, date) and not isinstance(day, datetime):
        return day
    if not isinstance(day, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", day):
        raise ValueError(f"expected a day as YYYY-MM-DD, got {day!r}")
    return date.fromisoformat(day)


def utc_datetime(year: int, month: int, day: int, hour: int = 0) -> datetime:
    return datetime(year, month, day, hour, tzinfo=timezone.utc)


def day_literal(day: str | date) -> str:
    return f"DATE '{parse_day(day).isoformat()}'"


def timestamp_literal(timestamp: datetime) -> str:
    """Build a TIMESTAMP literal. Naive datetimes are UTC, regardless of the driver's time zone."""
    if timestamp.tzinfo is None:
        timestamp = timestamp.replace(tzinfo=timezone.utc)
    return f"TIMESTAMP '{timestamp.isoformat()}'"


def end_of_day(day: str) -> str:
    """Return midnight at the start of the next day."""
    return f"CAST(date_add({day}, 1) AS timestamp)"


def start_of_month(day: str) -> str:
    """Truncate a date or timestamp to the first day of its month."""
    return f"trunc(CAST({day} AS date), 'month')"


def micros_between(start: str, end: str) -> str:
    return f"(unix_micros({end}) - unix_micros({start}))"
