"""Tests for JSON decoding, type conversion, validation and the reject threshold."""

from __future__ import annotations

import json as pyjson
from datetime import date, datetime
from decimal import Decimal
from random import Random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from orderdock.functions import json
from orderdock.functions.days import parse_day
from orderdock.functions.money import abs_diff, negate, to_price
from orderdock.operators.validation import RejectThreshold
from orderdock.plans.orders.records import validate_messages
from tests import awkward
from tests.awkward import make_record_json
from tests.brute_force import products
from tests.brute_force.records import (
    ORDER_FIELDS,
    MALFORMED,
    canonical,
    decode,
    json_type,
    validate_record,
)
from tests.support import (
    assert_same_rows,
    at,
    collect_dicts,
    create_df,
    collect_sorted_tuples,
)

FIELD_TEST_VALUES = {
    "order_id": (awkward.VALID_IDS + awkward.EXTREME_IDS, awkward.INVALID_IDS),
    "status": (awkward.VALID_STATUSES, awkward.INVALID_STATUSES),
    "amount": (
        awkward.VALID_AMOUNTS + awkward.EXTREME_AMOUNTS,
        awkward.INVALID_AMOUNTS,
    ),
    "ordered_at": (awkward.VALID_TIMESTAMPS, awkward.INVALID_TIMESTAMPS),
}


def validate_payloads(spark, payloads):
    df = create_df(spark, "n int, payload string", list(enumerate(payloads)))
    return validate_messages(df).drop("record").orderBy("n")


def assert_validation_matches_reference(spark, payloads):
    expected = [{"payload": text, **validate_record(decode(text))} for text in payloads]
    assert_same_rows(validate_payloads(spark, payloads).drop("n", "error"), expected)


@pytest.mark.parametrize("field", FIELD_TEST_VALUES)
def test_accepts_valid_and_rejects_invalid_field_values(spark, field):
    valid, invalid = FIELD_TEST_VALUES[field]
    payloads = [make_record_json(**{field: text}) for text in [*valid, *invalid, None]]
    bad_fields = [
        row["bad_fields"] for row in collect_dicts(validate_payloads(spark, payloads))
    ]
    assert bad_fields == [None] * len(valid) + [field] * (len(invalid) + 1)
    assert_validation_matches_reference(spark, payloads)


def test_converts_field_values(spark):
    expected_timestamp = at("2026-08-16T10:00")
    cases = [
        ("order_id", '"12.0"', 12),
        ("order_id", "true", 1),
        ("order_id", "9007199254740993e0", 9007199254740993),
        ("status", '" Paid "', " Paid "),
        ("amount", '"19.999"', Decimal("19.999")),
        ("amount", "0.1234567890123456785e0", Decimal("0.123456789012345679")),
        ("ordered_at", '"2026-08-16T12:00:00+02:00"', expected_timestamp),
        ("ordered_at", '"2026-08-16T09:30-0030"', expected_timestamp),
        ("ordered_at", "1786874400", expected_timestamp),
        ("ordered_at", "1786874400000", expected_timestamp),
        ("ordered_at", '"2020-01-01"', at("2020-01-01T00:00")),
        (
            "ordered_at",
            '"2020-01-01 00:00:00.9999999"',
            at("2020-01-01T00:00:00.999999"),
        ),
    ]
    rows = collect_dicts(
        validate_payloads(
            spark, [make_record_json(**{field: text}) for field, text, _ in cases]
        )
    )
    assert [row[field] for row, (field, _, _) in zip(rows, cases)] == [
        value for *_, value in cases
    ]


def test_errors_list_each_invalid_field_once_in_order(spark):
    invalid_record = make_record_json(
        order_id=None, customer_id="null", status="3", amount='"-1"'
    )
    assert [
        row["error"]
        for row in collect_dicts(
            validate_payloads(spark, [invalid_record, "7", "{", make_record_json()])
        )
    ] == [
        "order_id: missing; customer_id: null; status: not convertible; amount: negative",
        "record: not an object",
        "record: malformed JSON",
        None,
    ]


def test_validation_of_fuzzed_records_matches_reference(spark):
    # The records are synthetic and deliberately corrupted.
    rng = Random(1)
    literals = [
        text
        for valid, invalid in FIELD_TEST_VALUES.values()
        for text in valid + invalid
    ]
    literals = [text for text in literals if "\\ud" not in text]

    def corrupt(text):
        for _ in range(rng.choice([1, 1, 2])):
            position = rng.randrange(len(text) + 1)
            replacement = rng.choice(["", *'0123456789.eE+-: TZ",[]{}\\'])
            text = text[:position] + replacement + text[position + rng.randrange(2) :]
        return text

    values = (corrupt(rng.choice(literals)) for _ in range(20_000))
    payloads = [
        make_record_json(**dict.fromkeys(ORDER_FIELDS, value)) for value in values
    ]
    payloads += [corrupt(make_record_json(amount="1.5e1")) for _ in range(3000)]
    assert_validation_matches_reference(spark, payloads)


def assert_round_trip(spark, texts):
    parsed_df = json.with_parsed_json(
        create_df(spark, "text string", [(t,) for t in texts]), "text", "v"
    )
    actual_df = parsed_df.selectExpr(
        "text",
        f"{json.json_type('v')} AS kind",
        f"{json.json_text('v')} AS again",
        f"{json.is_truthy('v')} AS truthy",
    )
    expected = [
        {
            "text": text,
            "kind": json_type(value),
            "again": None if value is MALFORMED else canonical(value),
            "truthy": value is not MALFORMED and bool(value),
        }
        for text, value in zip(texts, map(decode, texts))
    ]
    assert_same_rows(
        actual_df, expected, {"again": lambda text: canonical(decode(text))}
    )


def test_json_parsing_is_strict_and_lossless(spark):
    literals = [
        text
        for valid, invalid in FIELD_TEST_VALUES.values()
        for text in valid + invalid
    ]
    literals += [
        f"[0,{space}{sign}1e400]" for space in ("", *" \t\r\n") for sign in ("", "-")
    ]
    long_texts = [
        "[" + "1,2.5e400," * 50_000 + "0]",
        '["' + "\\n1e5" * 100_000 + '",1e5]',
    ]
    assert_round_trip(
        spark,
        [
            None,
            *awkward.MALFORMED_JSON,
            *awkward.NON_OBJECT_JSON,
            *literals,
            *long_texts,
        ],
    )


def test_strings_resembling_type_tags_remain_strings(spark):
    sentinel = chr(0xFDD0)
    tag_like_strings = [
        sentinel,
        f"{sentinel}number:12",
        f"{sentinel}string:x",
        f'"{sentinel}number:1',
        sentinel + "0" * 33,
    ]
    literals = [pyjson.dumps(text, ensure_ascii=False) for text in tag_like_strings]
    literals += [*map(pyjson.dumps, tag_like_strings), '"\\uFdD0number:1"']
    assert_round_trip(
        spark, [*literals, *(f'{{{s}:[{s},1e5,"\\\\",{s}]}}' for s in literals)]
    )
    assert_validation_matches_reference(
        spark,
        [
            make_record_json(**{field: text})
            for field in ORDER_FIELDS
            for text in literals
        ],
    )


def test_oversized_json_round_trips(spark):
    members = list(awkward.OVERSIZED_MEMBERS.values())
    shared_prefix_members = [
        f'"{prefix}{"n" * 60_000}{suffix}":{suffix}'
        for prefix in ("", chr(0xFDD0))
        for suffix in "12"
    ]
    texts = [f"{{{member}}}" for member in [*members, ",".join(shared_prefix_members)]]
    assert_round_trip(spark, [*texts, *(text[:-1] for text in texts), texts[0] + "1"])

    parsed_df = json.with_parsed_json(
        create_df(spark, "text string", [(texts[-1],)]), "text", "v"
    )
    keys = collect_sorted_tuples(
        parsed_df, f"explode(map_keys({json.object_as_map('v')}))"
    )
    assert keys == sorted((key,) for key in decode(texts[-1]))


def test_deeply_nested_json_round_trips(spark):
    inner_json = f'{{"]\\"\\\\":[1e400,"}}","{chr(0xFDD0)}number:1"]}}'
    nested_documents = [
        "[" * 100_000 + "]" * 100_000,
        '[{"a":' * 900 + inner_json + '},"after",[{}]]' * 900,
    ]
    df = create_df(
        spark,
        "text string",
        [(text,) for document in nested_documents for text in (document, document[1:])],
    )
    parsed_df = json.with_parsed_json(df, "text", "v")
    actual = collect_sorted_tuples(
        parsed_df, json.json_type("v"), f"{json.json_text('v')} = text"
    )
    assert actual == [(None, None)] * 2 + [("array", True)] * 2


json_values = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats() | st.text(),
    lambda inner: st.lists(inner, max_size=4)
    | st.dictionaries(st.text(), inner, max_size=4),
    max_leaves=8,
)


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(json_values, min_size=30, max_size=60))
def test_arbitrary_json_values_round_trip(spark, values):
    assert_round_trip(spark, [pyjson.dumps(value) for value in values])


@pytest.mark.parametrize(
    ("gate", "tripped"),
    [
        (RejectThreshold(), [(98, 1), (2500, 26)]),
        (RejectThreshold(fail_if_all_rejected=True), [(0, 5), (98, 1), (2500, 26)]),
        (RejectThreshold(max_rate=0), [(98, 1), (99, 1), (2500, 26)]),
    ],
)
def test_reject_threshold_trips_above_max_rate_and_exempts_fully_rejected_runs_by_default(
    spark, gate, tripped
):
    counts = [(0, 0), (100, 0), (99, 1), (98, 1), (2500, 26), (0, 5)]
    runs_df = create_df(spark, "ok bigint, bad bigint", counts)
    assert collect_sorted_tuples(runs_df.where(gate.trips("ok", "bad"))) == tripped


def test_prices_round_from_shortest_decimal_representation(spark):
    rng = Random(1)
    ties = [
        float(f"{rng.randrange(10**n)}.{rng.randrange(100):02}5")
        for n in [*range(9)] * 2000
    ]
    prices = [1.005, -2.675, 99999999.994, 99999999.995, float("nan"), None, *ties]
    df = create_df(spark, "n int, p double", list(enumerate(prices)))
    expected = [
        {"n": n, "price": products.round_price(price)} for n, price in enumerate(prices)
    ]
    assert_same_rows(df.selectExpr("n", f"{to_price('p')} AS price"), expected)


def test_amounts_preserve_38_digit_precision(spark):
    large = Decimal("12345678901234567890.123456789012345678")
    small = Decimal("1e-18")
    df = create_df(spark, "a decimal(38,18), b decimal(38,18)", [(large, small)])
    assert collect_sorted_tuples(df, negate("a"), abs_diff("b", "a")) == [
        (-large, large - small)
    ]


@pytest.mark.parametrize(
    "day",
    [
        None,
        "",
        "2026-02-30",
        "20260320",
        "2026-3-20",
        "2026-W12-5",
        datetime(2026, 3, 20),
    ],
)
def test_parse_day_rejects_missing_or_invalid_dates(day):
    with pytest.raises(ValueError):
        parse_day(day)


def test_parse_day_accepts_iso_strings_and_dates():
    assert parse_day("2024-02-29") == parse_day(date(2024, 2, 29)) == date(2024, 2, 29)
