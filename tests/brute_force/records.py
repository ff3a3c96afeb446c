"""Reference implementations of JSON decoding and order record validation, one value at a time."""

from __future__ import annotations

import json
import math
import re
import sys
from datetime import datetime, timedelta, timezone
from decimal import MAX_EMAX, MIN_EMIN, ROUND_HALF_UP, Context, Decimal, setcontext

# Some test values are nested more deeply than Python allows by default.
sys.setrecursionlimit(10_000)

setcontext(Context(prec=200, rounding=ROUND_HALF_UP, Emax=MAX_EMAX, Emin=MIN_EMIN))

ORDER_FIELDS = ("order_id", "customer_id", "status", "amount", "ordered_at")
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
MALFORMED = object()

_JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    Decimal: "number",
    bool: "boolean",
}
_ISO_TIMESTAMP_PATTERN = re.compile(
    r"(\d{4})-(\d\d)-(\d\d)"
    r"(?:[T ](\d\d):(\d\d)(?::(\d\d)(?:\.(\d+))?)?(?:Z|([+-])(\d\d):?(\d\d))?)?",
    re.ASCII,
)


def number(text):
    """Parse a ``Decimal``, clamping oversized exponents to a supported but still out-of-range value."""
    return Decimal(re.sub(r"(?i)(e[+-]?)0*[1-9]\d{15,}", r"\g<1>" + "9" * 15, text))


def decode(text):
    def reject_constant(name):
        raise ValueError(name)

    try:
        return json.loads(
            text, parse_int=Decimal, parse_float=number, parse_constant=reject_constant
        )
    except (TypeError, ValueError):
        return MALFORMED


def json_type(value):
    return None if value is MALFORMED else _JSON_TYPE_NAMES.get(type(value), "null")


def canonical(value):
    """Serialise a JSON value in canonical form, so that equal values produce identical strings."""
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{json.dumps(k)}:{canonical(value[k])}" for k in sorted(value))
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(canonical, value)) + "]"
    if isinstance(value, Decimal):
        return str(value.normalize()) if value else "0"
    return json.dumps(value)


def to_integer(value):
    if isinstance(value, bool):
        return int(value)
    if isinstance(value, str) and re.fullmatch(r"[+-]?[0-9]+(\.0+)?", value.strip(" ")):
        value = Decimal(value)
    if isinstance(value, Decimal) and -(2**63) <= value < 2**63 and value == int(value):
        return int(value)
    return None


def to_unrounded_amount(value):
    number_pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    if isinstance(value, str) and re.fullmatch(number_pattern, value.strip(" ")):
        return number(value)
    return value if isinstance(value, Decimal) else None


def to_amount(value):
    amount = to_unrounded_amount(value)
    if amount is None or abs(amount) >= 10**20:
        return None
    amount = amount.quantize(Decimal("1e-18"))
    return amount if abs(amount) < 10**20 else None


def to_timestamp(value):
    if isinstance(value, str) and re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", value):
        value = Decimal(value)
    try:
        if isinstance(value, Decimal) and abs(value) < 10**18:
            micros = value * (1000 if abs(value) > 2 * 10**10 else 1_000_000)
            return EPOCH + timedelta(microseconds=math.floor(micros))
        if isinstance(value, str) and (
            match := _ISO_TIMESTAMP_PATTERN.fullmatch(value)
        ):
            *datetime_parts, fraction, sign, hours, minutes = match.groups("0")
            if int(minutes) > 59:
                return None
            offset = timedelta(hours=int(hours), minutes=int(minutes)) * (
                -1 if sign == "-" else 1
            )
            micros = int(fraction.ljust(6, "0")[:6])
            return datetime(
                *map(int, datetime_parts), micros, timezone(offset)
            ).astimezone(timezone.utc)
    except (OverflowError, ValueError):
        pass
    return None


def convert(record):
    """Cast the five order fields to their types, using None where a cast fails."""
    get_field = record.get if isinstance(record, dict) else lambda name: None
    return {
        "order_id": to_integer(get_field("order_id")),
        "customer_id": to_integer(get_field("customer_id")),
        "status": get_field("status") if isinstance(get_field("status"), str) else None,
        "amount": to_amount(get_field("amount")),
        "ordered_at": to_timestamp(get_field("ordered_at")),
    }


def validate_record(record):
    """Return the converted fields along with ``is_valid`` and ``bad_fields``."""
    values = convert(record)
    invalid_names = [
        name
        for name in ORDER_FIELDS
        if values[name] is None
        or (name == "amount" and to_unrounded_amount(record["amount"]) < 0)
    ]
    bad_fields = (
        (",".join(invalid_names) or None) if isinstance(record, dict) else "record"
    )
    return {**values, "is_valid": not invalid_names, "bad_fields": bad_fields}


def normalise_text(text):
    return text.strip(" ").lower()
