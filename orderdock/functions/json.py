"""Strict, lossless JSON parsing on top of Spark's VARIANT type.

This module works around three ``parse_json`` behaviors that would affect validation results. It
ignores trailing content after the first value. It reads a *wide* number (one with an exponent or
more than 38 digits) as a double, so these are encoded as tagged strings and decoded by this
module's accessors. It also rejects deep nesting and very long strings and keys, so rejected input
is parsed again without those limits.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

# Tags start with the noncharacter U+FDD0. Input strings that start with it get a string tag.
_SENTINEL = chr(0xFDD0)
_NUMBER_TAG = f"{_SENTINEL}number:"
_STRING_TAG = f"{_SENTINEL}string:"
_QUOTE_BEFORE_SENTINEL = rf'(?<!\\)"(?={_SENTINEL}|\\u(?i:fdd0))'

# JSON tokens, and the text up to and including the next wide number outside of strings.
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_NARROW_NUMBER = r"-?[\d.]{1,38}+(?![\d.eE])"
_NEXT_WIDE_NUMBER = (
    rf'\G((?:{_STRING}|[^"\d-]++|{_NARROW_NUMBER})*+)({_NUMBER})(?!\s*:)'
)

# Cheap prefilter that lets most inputs skip that search. Requires a character before the number.
_WIDE_NUMBER_PREFILTER = r"[-:,\[ \t\r\n][\d.]{1,38}+[\d.eE]"

# An oversized key is encoded as two fields named after its hash: the original key, then its value.
_MAX_KEY_LENGTH = 50_000
_KEY_OR_OTHER_TEXT = rf'(?s){_STRING}\s*+:?|[^"]++|"'
_TAGGED = (
    rf'"{_SENTINEL}(?<!\\".)(?:number:([^"]++)"|string:(?<=("){_STRING_TAG})'
    rf'|\w{{32}}0":(")(?:{_STRING_TAG})?+({_STRING[1:]}),"{_SENTINEL}\w{{32}}1")'
)

# Spark traverses a VARIANT recursively, so in very deeply nested input, anything beyond this depth
# is encoded as a tagged JSON string.
_MAX_PARSE_DEPTH = 200
_NESTED_TAG = f"{_SENTINEL}nested:"
_BRACKET_OR_OTHER_TEXT = rf'(?s)(?:{_STRING}|[^"\[\]{{}}]++)++|.'
_NESTED_FRAGMENT = rf'(?:(?<!\\)"{_NESTED_TAG}|\G(?<!\A|[\]}}]"))([^"\\]*+)(?:\\(.)|")'

_UNLIMITED_PARSER_OPTIONS = (
    f"map('maxNestingDepth', '{2**31 - 1}', 'maxStringLen', '{2**31 - 1}', "
    f"'maxNumLen', '{2**31 - 1}', 'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)

_FALSY = r'\A(?:null|false|""|\[\]|\{\}|-?[0.]+(?:[eE].*)?)\z'


class Scalar(NamedTuple):
    """Expressions for a JSON value's type name and its unquoted text; null for a missing value."""

    kind: str
    text: str


def with_parsed_json(df: DataFrame, text: str, output_col: str) -> DataFrame:
    """Parse ``text`` into a VARIANT column; null unless it is exactly one well-formed JSON value.

    Valid JSON over the 128 MiB VARIANT limit fails the job instead of being treated as malformed.

    The text is parsed inside a two-element array with its own hash as the second element, so
    trailing content either makes the array invalid or displaces the hash. The array is emitted by
    a generator because Catalyst would otherwise duplicate the parse in every pushed-down filter.
    """
    may_contain_sentinel = " OR ".join(
        f"contains({text}, r'{s}')" for s in (_SENTINEL, "\\uf", "\\uF")
    )
    escaped = (
        f"""regexp_replace({text}, r'{_QUOTE_BEFORE_SENTINEL}', '"{_STRING_TAG}')"""
    )
    needs_tags = f"concat(' ', {text}) RLIKE r'{_WIDE_NUMBER_PREFILTER}' OR {may_contain_sentinel}"
    tagged = f"IF({needs_tags}, {_tag_wide_numbers(escaped)}, {text})"
    checksum = f"xxhash64({text})"
    default_parse = f"try_parse_json(concat('[', {tagged}, ',', {checksum}, ']'))"
    fallback_parse = f"IF({_is_well_formed(text, checksum)}, {_parse_oversized_pair(escaped, checksum)}, NULL)"
    pair = f"coalesce({default_parse}, {fallback_parse})"
    checksum_matches = "try_variant_get(_pair, '$[1]', 'bigint') = _seal"
    return (
        df.selectExpr(
            "*", f"inline(array(struct({pair} AS _pair, {checksum} AS _seal)))"
        )
        .selectExpr(
            "*",
            f"IF({checksum_matches}, try_variant_get(_pair, '$[0]'), NULL) AS {output_col}",
        )
        .drop("_pair", "_seal")
    )


def with_scalars(
    df: DataFrame,
    value: str,
    fields: Sequence[str],
    fallbacks: dict[str, str] | None = None,
) -> tuple[DataFrame, dict[str, Scalar]]:
    """Extract object fields into helper columns. Return the DataFrame and a ``Scalar`` per field.

    Each field is extracted once, however many rules use it. ``fallbacks`` maps a field to the one
    to read when it is missing.
    """
    raw_exprs, schema_exprs, scalar_exprs = [], [], []
    scalars = {name: Scalar(f"_{name}_kind", f"_{name}_text") for name in fields}
    for name, (kind, text) in scalars.items():
        field_expr = member(value, name)
        if fallbacks and name in fallbacks:
            field_expr = f"coalesce({field_expr}, {member(value, fallbacks[name])})"
        schema, raw = f"_{name}_schema", f"_{name}_raw"
        raw_exprs.append(f"{_raw_text(field_expr)} AS {raw}")
        schema_exprs.append(f"{_schema(field_expr, raw)} AS {schema}")
        scalar_exprs += [
            f"{_kind(schema, raw)} AS {kind}",
            f"{_strip_tag(raw)} AS {text}",
        ]
    for exprs in (raw_exprs, schema_exprs, scalar_exprs):
        df = df.selectExpr("*", *exprs)
    return df, scalars


def member(value: str, name: str) -> str:
    """Get an object field: SQL null if it is missing, a VARIANT null if it is JSON null."""
    return f"try_variant_get({value}, '$.{name}')"


def object_as_map(value: str) -> str:
    """Convert a JSON object to a map; null for any other type."""
    raw_map = f"try_variant_get({value}, '$', 'map<string,variant>')"
    long_key = _raw_text(f"{raw_map}[concat(left(name, 33), '0')]")
    filtered_map = (
        f"map_filter({raw_map}, (name, _) -> NOT {_is_long_key_placeholder('name', 0)})"
    )
    original_key = f"IF({_is_long_key_placeholder('name', 1)}, {_strip_tag(long_key)}, {_strip_tag('name')})"
    return f"transform_keys({filtered_map}, (name, _) -> {original_key})"


def array_elements(value: str) -> str:
    """Return the elements of a JSON array; null for any other type."""
    return f"try_variant_get({value}, '$', 'array<variant>')"


def is_object(value: str) -> str:
    return f"(try_variant_get({value}, '$', 'struct<any:variant>') IS NOT NULL)"


def is_truthy(value: str) -> str:
    """Return false for a missing value, null, false, zero, "", [] and {}, and true otherwise."""
    return f"coalesce({json_text(value)} NOT RLIKE r'{_FALSY}', false)"


def json_type(value: str) -> str:
    """Return the JSON type: 'object', 'array', 'string', 'number', 'boolean' or 'null'."""
    kind = _kind(_schema(value, _raw_text(value)), _raw_text(value))
    return f"IF({is_object(value)}, 'object', {kind})"


def string_value(value: str) -> str:
    """Return the decoded text of a JSON string; null for any other type."""
    return f"IF({json_type(value)} = 'string', {_raw_text(value)}, NULL)"


def json_text(value: str) -> str:
    """Serialize the value as single-line JSON, preserving full numeric precision."""
    text = f"to_json({value})"
    nesting_restored = f"regexp_replace({text}, r'{_NESTED_FRAGMENT}', '$1$2')"
    untagged = f"regexp_replace({nesting_restored}, r'{_TAGGED}', '$1$2$3$4')"
    return f"IF(contains({text}, '{_SENTINEL}'), {untagged}, {text})"


def _is_well_formed(text: str, checksum: str) -> str:
    """Validate JSON of any depth or size: ``from_json`` checks and skips non-schema fields."""
    wrapped = f"""concat('{{"skipped":[', {_shorten_long_keys(text)}, ',0],"seal":', {checksum}, '}}')"""
    return f"from_json({wrapped}, 'seal bigint', {_UNLIMITED_PARSER_OPTIONS}).seal = {checksum}"


def _parse_oversized_pair(escaped: str, checksum: str) -> str:
    text = _shorten_long_keys(_tag_wide_numbers(_stringify_deep_nesting(escaped)))
    pair = f"from_json(concat('[', {text}, ',', {checksum}, ']'), 'array<variant>', {_UNLIMITED_PARSER_OPTIONS})"
    return f"coalesce(to_variant_object({pair}), raise_error('JSON text too large for a VARIANT'))"


def _tag_wide_numbers(text: str) -> str:
    return f"""regexp_replace({text}, r'{_NEXT_WIDE_NUMBER}', '$1"{_NUMBER_TAG}$2"')"""


def _shorten_long_keys(text: str) -> str:
    is_long_key = f"""octet_length(t) > {_MAX_KEY_LENGTH} AND t LIKE '"%:'"""
    placeholder = f"""'"{_SENTINEL}', md5(t)"""
    encoded_key = f"""concat({placeholder}, '0":', trim(TRAILING ':' FROM t), ',', {placeholder}, '1":')"""
    tokens = f"regexp_extract_all({text}, r'{_KEY_OR_OTHER_TEXT}', 0)"
    return (
        f"array_join(transform({tokens}, t -> IF({is_long_key}, {encoded_key}, t)), '')"
    )


def _stringify_deep_nesting(text: str) -> str:
    """Split the text wherever nesting crosses ``_MAX_PARSE_DEPTH`` and quote the deeper parts."""
    depth = "s.depth + CASE WHEN t IN ('[', '{') THEN 1 WHEN t IN (']', '}') THEN -1 ELSE 0 END"
    split_offsets = f"""aggregate(
        regexp_extract_all(whole, r'{_BRACKET_OR_OTHER_TEXT}', 0),
        struct(0 AS depth, 0 AS chars, array(0) AS cuts),
        (s, t) -> struct(
            {depth} AS depth,
            s.chars + length(t) AS chars,
            IF(s.depth + {depth} = {2 * _MAX_PARSE_DEPTH + 1},
               concat(s.cuts, array(s.chars + s.depth - {_MAX_PARSE_DEPTH})), s.cuts) AS cuts),
        s -> concat(s.cuts, array(s.chars)))"""
    part = "substring(whole, cuts[i - 1] + 1, cuts[i] - cuts[i - 1])"
    escaped = (
        rf"""regexp_replace(translate({part}, '\t\n\r', '   '), r'["\\]', r'\\$0')"""
    )
    quoted = f"""IF(i % 2 = 0, concat('"{_NESTED_TAG}', {escaped}, '"'), {part})"""
    joined = f"array_join(transform(sequence(1, size(cuts) - 1), i -> {quoted}), '')"
    return f"transform(array({text}), whole -> transform(array({split_offsets}), cuts -> {joined})[0])[0]"


def _is_long_key_placeholder(key: str, suffix: int) -> str:
    return (
        rf"(startswith({key}, '{_SENTINEL}') AND {key} RLIKE r'\A.\w{{32}}{suffix}\z')"
    )


def _raw_text(value: str) -> str:
    return f"try_variant_get({value}, '$', 'string')"


def _strip_tag(raw: str) -> str:
    return f"IF(startswith({raw}, '{_SENTINEL}'), substring({raw}, {len(_NUMBER_TAG) + 1}), {raw})"


def _schema(value: str, raw: str) -> str:
    """Return a scalar's SQL type, or the JSON text of a value that may be an object or array.

    Inferring the schema of a deeply nested value would overflow the stack.
    """
    brackets = f"({ord('[')}, {ord('{')})"
    return (
        f"IF(ascii({raw}) IN {brackets}, to_json({value}), schema_of_variant({value}))"
    )


def _kind(schema: str, raw: str) -> str:
    return f"""CASE
        WHEN {schema} = 'STRING' THEN IF(startswith({raw}, '{_NUMBER_TAG}'), 'number', 'string')
        WHEN {schema} = 'BIGINT' OR startswith({schema}, 'DECIMAL') THEN 'number'
        ELSE try_element_at(
            map('{{', 'object', '[', 'array', '"', 'string',
                'D', 'number', 'B', 'boolean', 'V', 'null'),
            substring({schema}, 1, 1))
    END"""
