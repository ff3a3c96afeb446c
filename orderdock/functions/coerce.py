"""Lenient coercion of JSON values to typed columns. Values that cannot be converted become null.

Spark's built-in casts are too permissive (12.5 becomes 12, true becomes 1.00, "now" becomes a
timestamp), so each conversion checks the JSON type and text format before casting.
"""

from __future__ import annotations

from orderdock.functions.json import Scalar
from orderdock.schemas import AMOUNT

# Accepted formats for numeric strings.
_INTEGER = r"\A *([+-]?\d++)(?:\.0++)? *\z"
_DECIMAL = r"\A *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"
_EPOCH = r"\A[+-]?\d++(?:\.\d++)?\z"

# Accepted ISO 8601 timestamp formats. Calendar validation is left to the cast.
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"[T ](?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d++)?)?"
_UTC_TIME = rf"\A{_DATE}(?:{_TIME}Z?)?\z"
_OFFSET_TIME = rf"\A({_DATE}{_TIME})([+-](?:[01]\d|2[0-3])):?([0-5]\d)\z"

# Epoch values above this magnitude are read as milliseconds, the rest as seconds.
_MAX_EPOCH_SECONDS = 20_000_000_000

# An epoch has at most 18 significant digits at microsecond precision. Later digits are replaced
# with 1 where rounding could carry into the first 18 or drop a nonzero remainder.
_ROUND_UP_DIGIT = r"((?:\A[-+0.]*+[1-9](?:\.?\d){17}|\G(?!\A))[0-4.]*+)[5-9]"
_EXCESS_FRACTION_DIGITS = r"(?<=\.\d{22})0*+[1-9]\d*+\z"

# Epoch microseconds at the start of year 1 and the end of year 9999.
_MIN_EPOCH_MICROS = -62_135_596_800_000_000
_MAX_EPOCH_MICROS = 253_402_300_799_999_999


def to_integer(value: Scalar) -> str:
    """Convert a whole number (including 12.0), its string form or a boolean to a bigint."""
    kind, text = value
    rounded = f"try_cast({to_decimal(text, 'decimal(19,0)')} AS bigint)"
    is_lossless = (
        f"{_significant_digits(text)} = {_significant_digits(f'string({rounded})')}"
    )
    return f"""CASE {kind}
        WHEN 'number' THEN coalesce(try_cast({text} AS bigint), IF({is_lossless}, {rounded}, NULL))
        WHEN 'string' THEN try_cast(regexp_extract({text}, r'{_INTEGER}') AS bigint)
        WHEN 'boolean' THEN IF({text} = 'true', 1L, 0L)
    END"""


def to_text(value: Scalar) -> str:
    """Return a JSON string unchanged, or null for any other type."""
    return f"IF({value.kind} = 'string', {value.text}, NULL)"


def to_amount(value: Scalar) -> str:
    """Convert a number or numeric string with magnitude below 1e20 to a decimal amount.

    Rounds half away from zero to 18 decimal places.
    """
    kind, text = value
    is_numeric = (
        f"{kind} = 'number' OR {kind} = 'string' AND {text} RLIKE r'{_DECIMAL}'"
    )
    return f"IF({is_numeric}, {to_decimal(text, AMOUNT)}, NULL)"


def is_not_negative(value: Scalar) -> str:
    """Check the sign in the raw text, since rounding would hide it for -1e-30. "-0.00" is zero."""
    return (
        rf"NOT (contains({value.text}, '-') AND {value.text} RLIKE r'\A *-[0.]*+[1-9]')"
    )


def to_instant(value: Scalar) -> str:
    """Parse ISO 8601 text or an epoch as a timestamp (years 1-9999), truncated to microseconds."""
    kind, text = value
    local_ts = f"try_cast(regexp_extract({text}, r'{_OFFSET_TIME}', 1) AS timestamp)"
    offset_text = f"regexp_replace({text}, r'{_OFFSET_TIME}', '$2:$3')"
    offset = f"try_cast({offset_text} AS interval hour to minute)"
    return f"""CASE
        WHEN {kind} NOT IN ('string', 'number') THEN NULL
        WHEN {text} RLIKE r'{_UTC_TIME}' THEN try_cast(replace({text}, 'Z') AS timestamp)
        WHEN {text} RLIKE r'{_OFFSET_TIME}' THEN {_try_micros_to_timestamp(f"unix_micros({local_ts} - {offset})")}
        WHEN {kind} = 'number' OR {text} RLIKE r'{_EPOCH}'
            THEN {_try_micros_to_timestamp(_to_epoch_micros(value))}
    END"""


def _to_epoch_micros(value: Scalar) -> str:
    """Floor an epoch to microseconds, even though the intermediate cast rounds to nearest."""
    carry_safe_text = f"regexp_replace({value.text}, r'{_ROUND_UP_DIGIT}', '$11')"
    epoch = to_decimal(
        f"regexp_replace({carry_safe_text}, r'{_EXCESS_FRACTION_DIGITS}', '1')",
        "decimal(38,23)",
    )
    micros_per_unit = f"IF(abs({epoch}) > {_MAX_EPOCH_SECONDS}BD, 1000BD, 1000000BD)"
    is_tiny_negative = (
        f"try_cast({value.text} AS double) > -1e-7 AND NOT ({is_not_negative(value)})"
    )
    return f"IF({is_tiny_negative}, -1L, bigint(floor(floor({epoch}, 6) * {micros_per_unit})))"


def to_decimal(text: str, decimal_type: str) -> str:
    """Cast text to decimal, checking magnitude first: rescaling 1e-999999999 would stall a task."""
    magnitude = f"abs(try_cast({text} AS double))"
    return (
        f"try_cast(CASE WHEN {magnitude} < 1e-30 THEN '0' WHEN {magnitude} < 1e30 THEN {text} END "
        f"AS {decimal_type})"
    )


def _significant_digits(text: str) -> str:
    return f"trim(BOTH '0' FROM regexp_replace({text}, '[eE].*|[-.]', ''))"


def _try_micros_to_timestamp(micros: str) -> str:
    """Convert epoch microseconds to a timestamp, or null outside the years 1 to 9999.

    Each bound is shifted to the matching bigint limit, so ``try_add`` overflows to null when out of
    range. BETWEEN would repeat the expression and make the generated method too long for the JIT.
    """
    for shift in (2**63 - 1 - _MAX_EPOCH_MICROS, -(2**63) - _MIN_EPOCH_MICROS):
        micros = f"(try_add({micros}, {shift}L) - {shift}L)"
    return f"timestamp_micros({micros})"
