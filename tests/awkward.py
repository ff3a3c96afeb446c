"""A small edge-case test dataset. All values, including the malformed text, are synthetic."""

from __future__ import annotations

import json
import math
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from tests.support import at

# JSON literals for each field: valid values first, then invalid ones.
VALID_IDS = [
    *("12", '"12"', "12.0", '"12.000"', '" +12 "', '"-0"', "-7", "true", "false"),
    *("1.2e1", "120E-1"),
    *(
        '"00000000000000000000012"',
        "9007199254740993e0",
        "0e99",
        "12." + "0" * 45,
        "-0.0",
    ),
]
EXTREME_IDS = [
    "9223372036854775807",
    '"-9223372036854775808"',
    "9.223372036854775807e18",
]
INVALID_IDS = [
    *(
        "12.5",
        '"12.5"',
        '"x"',
        '""',
        '"1e1"',
        '"true"',
        '"1_2"',
        '"١٢"',
        '"12\\n"',
        "null",
        "[12]",
    ),
    *(
        "{}",
        "9223372036854775808",
        '"-9223372036854775809"',
        "1e400",
        "1e-400",
        "1e19",
        "1.25e1",
    ),
    *(
        "12." + "0" * 44 + "1",
        "1.0000000000000000000001",
        '"12 3"',
        "0.99999999999999999999e0",
    ),
]
VALID_STATUSES = [
    *(
        '"new"',
        '" NEW "',
        '"paid"',
        '"Cancelled"',
        '""',
        '"livré"',
        '"a\\"b\\\\c\\nd"',
        '"1e5"',
    ),
    *('"\\ud83c\\udf81"', '"null"', '"paid\\t"', '"\\u0000"'),
]
INVALID_STATUSES = ["12", "true", "null", '["new"]', "{}", "1e400"]
VALID_AMOUNTS = [
    *(
        "0",
        '"-0.00"',
        "-0.0",
        "-0e5",
        '"19.999"',
        "19.99",
        '" 5.25 "',
        '"25990e-3"',
        '"+.5"',
    ),
    *('"5."', '"13.4500000000000000005"', "0.1234567890123456785e0", "1e-30"),
    *('"1e-999999999"', '"0e999999"'),
    *("1.5E3", "0." + "3" * 50, '"12345678901234567.123456789012345678"', "0.00000001"),
]
EXTREME_AMOUNTS = ['"99999999999999999999.9999999999999999994"', "9.9e19"]
INVALID_AMOUNTS = [
    *(
        "-0.001",
        "-1e-30",
        "-1e-400",
        '"-5"',
        '"NaN"',
        '"Infinity"',
        "true",
        "null",
        '""',
        '"7,50"',
    ),
    *(
        '"1e20"',
        "1e400",
        '"99999999999999999999.9999999999999999995"',
        '"1e2147483647"',
        '"5d"',
    ),
    *('"0x10"', '"."', "[5]", '"1 0"'),
]
VALID_TIMESTAMPS = [
    *(
        '"2026-03-02"',
        '"2026-03-02T10:00"',
        '"2026-03-02T10:00Z"',
        '"2026-03-02 10:00:05"',
    ),
    *(
        '"2026-03-02T10:00:05.123456789Z"',
        '"2026-03-02T12:00:00+02:00"',
        '"2026-03-02T10:00-0030"',
    ),
    *(
        '"2026-03-02T10:00:00.5+23:59"',
        '"2024-02-29"',
        '"0001-01-01T00:00:00Z"',
        '"1582-10-10"',
    ),
    *(
        '"9999-12-31T23:59:59.999999Z"',
        "1772445600",
        '"1772445600"',
        "1772445600123",
        "0",
        "-1.5",
    ),
    *(
        "1772445600.1234569",
        '"+1772445600.5"',
        "1.7724456e9",
        "20000000000",
        "20000000001",
    ),
    *("-20000000001", '"20260302"', "1772445600." + "9" * 20),
]
INVALID_TIMESTAMPS = [
    *(
        '"2026-02-30"',
        '"2026-02-29T00:00:00Z"',
        '"now"',
        '"10:00:00"',
        '"2026-03"',
        '"2026-3-2"',
    ),
    *(
        '"2026-03-02T24:00:00"',
        '"2026-03-02T10:00:60"',
        '"2026-03-02T10"',
        '"2026-03-02Z"',
        '""',
    ),
    *(
        '" 2026-03-02"',
        '"2026-03-02T10:00+02"',
        '"2026-03-02T10:00+24:00"',
        '"0000-12-31"',
        "true",
    ),
    *(
        '"0001-01-01T00:00:00+01:00"',
        '"9999-12-31T23:00:00-02:00"',
        "253402300800000",
        "1e30",
    ),
    *(
        '"1.7e9"',
        "null",
        '"2026-03-02\\n"',
        '"2026-13-01T10:00+01:00"',
        "-62135596800001",
    ),
]
NON_OBJECT_JSON = [
    "7",
    "null",
    "[]",
    '"text"',
    "true",
    "1e400",
    '[{"order_id":1}]',
    '"{}"',
]
MALFORMED_JSON = [
    *(
        "",
        " ",
        '{"order_id":1',
        "<html>",
        '{"order_id":1} x',
        "{}{}",
        "{},{}",
        "{}]",
        "{'a':1}",
    ),
    *(
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1,}',
        "{1e5:2}",
        '{"a":"x\ty"}',
        '{"a":1.e5}',
        '{"a":-}',
    ),
]
EXTRA_MEMBERS = [
    *(
        '"note":"1e5, \\"2E7\\" [x]"',
        '"Status":3',
        '"shipping":{"amount":-1,"status":null}',
    ),
    *('"a.b":[1e-7,null]', '"":true', '"na\\u00efve":null', '"gift":1,"gift":"yes"'),
]

STATUSES = [
    *(
        "new",
        "new",
        "paid",
        "paid",
        "shipped",
        "delivered",
        "cancelled",
        "refunded",
        "on_hold",
    ),
    *(" Paid", "CANCELLED ", "", "  ", "livré", "paid\t"),
]
TITLES = [
    *(
        "Kettle",
        " kettle ",
        "",
        "NULL",
        "null",
        'a "quoted", title',
        "back\\slash\\",
        "two\nlines",
    ),
    *(
        "cr\rlf\r\n",
        "Tür 置",
        "#hash",
        '"',
        '""',
        "\\N",
        " ",
        "\ttab",
        "x" * 40_000,
        "\r",
    ),
]
START = at("2026-03-01T00:00")
GUEST_CUSTOMER_ID = 1
HOT_ORDER_ID = 3_000_000_007


# Members that exceed the default limits of Spark's JSON parser.
OVERSIZED_MEMBERS = {
    "deep": '"extra":' + "[" * 1100 + "]" * 1100,
    "long name": f'"{"n" * 50_001}" : 1e5',
    "long string": f'"extra":"{"s" * 20_000_001}"',
}


def make_record_json(**overrides: str | None) -> str:
    """Build a record from valid defaults and raw JSON overrides. None omits the member."""
    defaults = {
        "order_id": "1",
        "customer_id": "7",
        "status": '"paid"',
        "amount": '"19.99"',
        "ordered_at": '"2026-03-02T10:00:00Z"',
    }
    pairs = (
        f'"{name}":{text}'
        for name, text in {**defaults, **overrides}.items()
        if text is not None
    )
    return "{" + ",".join(pairs) + "}"


def make_page_body(records, has_more: str = "false") -> str:
    return f'{{"data":[{",".join(records)}],"has_more":{has_more}}}'


def make_response(
    body, page_no=1, attempt_no=1, http_status=200, shop_id=1, run_day=date(2026, 3, 20)
):
    return (shop_id, run_day, page_no, attempt_no, START, http_status, 10, body)


def tables(seed: int = 0) -> dict[str, list]:
    random = Random(seed)
    generators = {
        "order_pages": _generate_order_pages,
        "stg_orders": _generate_stg_orders,
        "dead_letters": _generate_dead_letters,
        "products": _generate_products,
        "product_feed": _generate_product_feed,
        "order_messages": _generate_order_messages,
        "order_changes": _generate_order_changes,
        "events": _generate_events,
    }
    dataset = {
        name: list(generate(random)) for name, generate in generators.items()
    } | _generate_star_schema(random)
    dataset["api_answers"] = list(_generate_api_responses(Random(seed + 1)))
    for rows in dataset.values():
        random.shuffle(rows)
    return dataset


def _random_order_id(random):
    return (
        HOT_ORDER_ID
        if random.random() < 0.33
        else 3_000_000_000 + random.randrange(900)
    )


def _random_customer_id(random):
    return GUEST_CUSTOMER_ID if random.random() < 0.33 else random.randrange(-2, 40)


def _random_timestamp(random, days=25):
    return START + timedelta(minutes=15 * random.randrange(days * 96))


def _random_amount(random):
    edge_cases = [
        "0",
        "0.005",
        "-0.005",
        "2.675",
        "1e-18",
        "12345678901234567.123456789012345678",
    ]
    return Decimal(
        random.choice(edge_cases) if random.random() < 0.1 else random.randrange(5, 15)
    )


def _record(random, invalid=False, **members):
    """Generate a JSON record with occasional valid edge cases, and corrupt it if ``invalid``."""
    if invalid and random.random() < 0.15:
        return random.choice(NON_OBJECT_JSON)
    members = {
        "order_id": str(_random_order_id(random)),
        "customer_id": str(_random_customer_id(random)),
        "status": json.dumps(random.choice(STATUSES)),
        "amount": str(random.randrange(5, 15)),
        "ordered_at": json.dumps(_random_timestamp(random).isoformat()),
        **members,
    }
    valid_literals = (
        VALID_IDS,
        VALID_IDS + EXTREME_IDS,
        VALID_STATUSES,
        VALID_AMOUNTS,
        VALID_TIMESTAMPS,
    )
    invalid_literals = (
        INVALID_IDS,
        INVALID_IDS,
        INVALID_STATUSES,
        INVALID_AMOUNTS,
        INVALID_TIMESTAMPS,
    )
    for name, literals in zip(members, valid_literals):
        if random.random() < 0.1:
            members[name] = random.choice(literals)
    if invalid:
        for name, literals in random.sample(
            list(zip(members, invalid_literals)), random.choice([1, 1, 2])
        ):
            members[name] = random.choice([*literals, None])
    text = make_record_json(**members)
    if random.random() < 0.2:
        text = f"{{{random.choice(EXTRA_MEMBERS)},{text[1:]}"
    if not invalid and random.random() < 0.05:
        text = f'{{"amount":"overruled",{text[1:]}'
    return text


def _generate_order_pages(random):
    truthy_literals = [
        "true",
        "true",
        "1",
        '"false"',
        '"0"',
        "[0]",
        '{"a":0}',
        "1e-400",
        "0.5",
        '" "',
    ]
    falsy_literals = ["false", "null", "0", "0.0", "-0e7", '""', "[]", "{ }"]
    last_pages = [
        *(make_page_body([make_record_json()], flag) for flag in falsy_literals),
        *(
            f'{{"data":{data},"has_more":true}}'
            for data in [*falsy_literals, '"x"', "5", "true", '{"a":1}']
        ),
        *(
            '{"has_more":true}',
            f'{{"data":[{make_record_json()}]}}',
            "[1]",
            "null",
            None,
        ),
        *MALFORMED_JSON[:8],
        f'{{"data":5,"has_more":true,"data":[{make_record_json()}],"has_more":0}}',
        *["absent"] * 4,
        *["failed"] * 4,
    ]
    random.shuffle(last_pages)
    days = [
        date(2026, 3, d)
        for d in (2, 3, 4, 5, 6, 8, 9, 10, 11, 12, 14, 15, 16, 20, 21, 23)
    ]
    run_keys = [
        (shop, day) for day in days for shop in (1, 2, 3, -4) if random.random() < 0.9
    ]
    long_runs = [(5, date(2026, 3, 20)), (5, date(2026, 3, 3))]
    for index, (shop, day) in enumerate(run_keys + long_runs):
        is_long = shop == 5
        invalid_rate = 0.004 if is_long else random.choice([0, 0, 0, 0, 0, 0.3, 1])
        page_sizes = [
            random.randrange(1, 40)
            for _ in range(70 if is_long else random.randrange(4))
        ]
        bodies = [
            make_page_body(
                [_record(random, random.random() < invalid_rate) for _ in range(size)],
                random.choice(truthy_literals),
            )
            for size in page_sizes
        ]
        last_page = last_pages[index % len(last_pages)]
        if is_long:
            last_page = "absent" if day.day == 20 else "failed"
        pages = dict(enumerate([*bodies, last_page], start=1))
        for unreachable_page_no in random.sample(
            [-1, 0, len(pages) + 1, len(pages) + 3, 2**63 - 1], 2
        ):
            pages[unreachable_page_no] = make_page_body(
                [_record(random)], random.choice(["true", "false"])
            )
        for page_no, body in pages.items():
            if body != "absent":
                yield from _generate_attempts(random, (shop, day, page_no), body)


def _generate_attempts(random, page_key, body):
    num_failures = (
        random.choice([2, 5, 6]) if body == "failed" else random.choice([0, 0, 0, 1, 4])
    )
    ignored_body = make_page_body([make_record_json(order_id="999")], "true")
    responses = [
        (random.choice([None, 199, 300, 404, 429, 500, 599]), ignored_body)
        for _ in range(num_failures)
    ]
    if body != "failed":
        responses.append((random.choice([200, 200, 204, 299]), body))
    if num_failures >= 5 or (body != "failed" and random.random() < 0.2):
        responses.append((200, ignored_body))
    attempt_no = random.choice([0, 0, -3, 5])
    for status, text in responses:
        attempt_no += random.choice([1, 1, 3])
        elapsed_ms = random.choice([None, *range(0, 400, 20)])
        yield (
            *page_key,
            attempt_no,
            _random_timestamp(random),
            status,
            elapsed_ms,
            text,
        )


def _generate_stg_orders(random):
    outliers = [
        at("0001-01-01T00:00"),
        at("1969-12-31T23:59:59.5"),
        at("9999-12-31T23:00"),
    ]
    ids = [
        -5,
        12,
        2**40,
        *(3_000_000_000 + n for n in range(700) if random.random() < 0.7),
    ]
    for order_id in ids:
        burst_time = START + timedelta(
            seconds=random.choice([30, 60, 60.000001]) * random.randrange(9)
        )
        ordered_at = random.choice(
            [
                burst_time,
                burst_time,
                _random_timestamp(random),
                _random_timestamp(random) - timedelta(70),
            ]
        )
        if random.random() < 0.02:
            ordered_at = random.choice(outliers)
        values = (
            _random_customer_id(random),
            random.choice(STATUSES),
            _random_amount(random),
            ordered_at,
        )
        yield (order_id, *values, _random_timestamp(random))


def _generate_dead_letters(random):
    errors = [
        '"amount: bad"',
        '"Amount: bad "',
        '""',
        '"caf\\u00e9"',
        '"café"',
        "5",
        "null",
        "1e9",
    ]
    repair_cases = [
        {"amount": '"7,50"'},
        {"amount": '"7,5,0"'},
        {"amount": '" 7,50"'},
        {"amount": "[7,50]"},
        {"ordered_at": None, "created_at": "1772445600"},
        {"ordered_at": "null", "created_at": "1772445600"},
        {},
    ]
    for _ in range(300):
        row = _record(random, random.random() < 0.4, **random.choice(repair_cases))
        line = f'{{"row": {row}, "error": {random.choice(errors)}}}'
        if random.random() < 0.15:
            line = random.choice(
                [
                    *MALFORMED_JSON,
                    line[:-1],
                    f'{{"row": {row}}}',
                    '{"error": "x"}',
                    "[]",
                ]
            )
        for _ in range(random.choice([1, 1, 3])):
            yield (date(2025, random.choice([11, 12]), random.choice([1, 30])), line)


def _generate_products(random):
    prices = [None, *map(Decimal, ["0", "-1.50", "9.99", "10", "99999999.99", "0.01"])]
    for index, product_id in enumerate([-3, 2**40, *range(1, 30)]):
        title = TITLES[index] if index < len(TITLES) else f"Product {index}"
        yield (product_id, title, random.choice(prices), _random_timestamp(random, 12))


def _generate_product_feed(random):
    prices = [
        None,
        None,
        1.005,
        -2.675,
        9.99,
        9.994,
        10.0,
        -0.001,
        1e-300,
        99999999.994,
    ]
    violations = [
        *(
            {"price": p}
            for p in (math.nan, math.inf, -math.inf, 99999999.995, -1e8, 1e300)
        ),
        *(
            {"id": None},
            {"title": None},
            {"id": None, "title": None, "price": math.nan},
        ),
    ]
    for index, feed_seq in enumerate(random.sample(range(-50, 2000), 500)):
        row = {
            "feed_seq": feed_seq,
            "load_id": 20 if random.random() < 0.33 else random.randrange(-2, 40),
            "id": 1 if random.random() < 0.33 else random.choice([2**41, *range(45)]),
            "title": random.choice(TITLES),
            "price": random.choice(prices),
            "fetched_at": START + timedelta(hours=6 * random.randrange(100)),
        }
        if index < len(violations) + 2:
            row.update(violations[index % len(violations)], load_id=index % 9)
        yield row


def _generate_order_messages(random):
    edge_case_lines = [
        "null",
        "5",
        '{"qty":1}',
        '{"product_id":2,"qty":0}',
        '{"product_id":2,"qty":1.5}',
    ]
    edge_case_lines += [
        '{"product_id":"3","qty":" 2.0"}',
        '{"product_id":true,"qty":2e0}',
    ]

    def make_line_item():
        product_id = random.choice([1, random.randrange(60), random.randrange(60)])
        valid_line = f'{{"product_id":{product_id},"qty":{random.randrange(1, 4)}}}'
        return random.choice(edge_case_lines) if random.random() < 0.2 else valid_line

    received_at = START + timedelta(days=5)
    for message_id in sorted(random.sample(range(-20, 5000), 1200)):
        received_at += timedelta(minutes=random.choice([0, 0, 5, 15]))
        members = {
            "status": json.dumps(
                random.choice(["new", " New", "paid", "Cancelled ", "shipped"])
            ),
            "order_id": str(
                random.choice(
                    [_random_order_id(random), 3_000_000_500 + message_id // 70]
                )
            ),
        }
        if random.random() < 0.8:
            ordered_at = received_at - timedelta(
                minutes=random.choice([0, 30, 60, 61, 150, 200])
            )
            members["ordered_at"] = json.dumps(ordered_at.isoformat())
        if random.random() < 0.7:
            lines = (
                f"[{','.join(make_line_item() for _ in range(random.randrange(5)))}]"
            )
            members[random.choice(["lines"] * 9 + ["l\\u0069nes"])] = random.choice(
                [lines] * 8 + ["null", make_line_item()]
            )
        payload = _record(random, random.random() < 0.04, **members)
        if random.random() < 0.03:
            payload = random.choice([None, *MALFORMED_JSON])
        row = (
            message_id,
            random.choice([None, _random_customer_id(random)]),
            received_at,
            payload,
        )
        yield from [row] * random.choice([1, 1, 1, 3])


def _generate_order_changes(random):
    def make_change(lsn, order_id, op, *values):
        committed_at = START + timedelta(
            hours=max(lsn, 0) // 8 + random.choice([0, 0, 0, -30, 50])
        )
        return (lsn, committed_at, op, order_id, *values)

    values = (GUEST_CUSTOMER_ID, "new", Decimal(1), START)
    for lsn in sorted(random.sample(range(-20, 4000), 1200)):
        if random.random() < 0.6:
            customer_id = random.choice([GUEST_CUSTOMER_ID, random.randrange(2, 2000)])
            new_values = (
                customer_id,
                random.choice(STATUSES),
                _random_amount(random),
                _random_timestamp(random, 4),
            )
            values = tuple(
                None if random.random() < 0.08 else value for value in new_values
            )
        op = random.choice(["U"] * 8 + ["I", "I", "D", "D", "d", ""])
        row_image = (
            (None,) * 4 if random.random() < (0.8 if op == "D" else 0.03) else values
        )
        yield from [
            make_change(lsn, _random_order_id(random), op, *row_image)
        ] * random.choice([1, 1, 1, 2])

    # Add a long chain of customer reassignments, with cyclic and dead-end status transitions.
    for n in range(40):
        statuses = ["ping", "pong", "ping"] if n % 2 else ["paid", "stuck", "stuck"]
        for step, status in enumerate(statuses):
            yield make_change(
                4001 + 3 * n + step,
                n + 100,
                "U",
                5000 + n + min(step, 1),
                status,
                None,
                None,
            )


def _generate_api_responses(random):
    """Generate alternative responses for the recorded runs, copying one day's to a new date."""
    for shop_id, day, page_no, attempt_no, _, status, _, body in _generate_order_pages(
        random
    ):
        elapsed_ms = random.choices([None, 10, 30_000, 30_001], [5, 50, 5, 1])[0]
        for run_day in [day, date(2026, 3, 31)] if day == date(2026, 3, 20) else [day]:
            yield shop_id, run_day, page_no, attempt_no, status, elapsed_ms, body


def _generate_events(random):
    props = [
        None,
        "{}",
        '{"k": 1}',
        ' {"k": 1} ',
        '{"k":1,"k":2}',
        "[]",
        "null",
        *MALFORMED_JSON[:8],
    ]
    for _ in range(300):
        row = (
            random.randrange(100),
            random.choice(
                [None, *(datetime(2024, 1, day, 23, 59) for day in (1, 2, 3, 3, 3))]
            ),
            random.choice([None, 1, 2, 2, 2]),
            random.choice([None, "click", "Click", "", "view"]),
            random.choice([None, math.nan, math.inf, 1.5]),
            random.choice(props[:5] if random.random() < 0.7 else props),
        )
        yield from [row] * random.choice([1, 2, 4])


def _generate_star_schema(random):
    prices = [None, math.nan, math.inf, -5.25, 10.5, 1000.125]
    days = [
        None,
        datetime(1995, 1, 31, 23, 59),
        datetime(1995, 2, 1),
        datetime(2001, 2, 1),
    ]
    return {
        "region": [(0, "North"), (1, "South")],
        "nation": [(0, "Aland", 0), (1, "Bland", 0), (2, "Cland", 1), (3, "Dland", 9)],
        "customer": [(key, random.choice([None, 0, 1, 2, 3, 7])) for key in range(20)],
        "part": [(key,) for key in range(10)],
        "orders": [
            (
                key,
                random.choice([None, *range(-1, 23)]),
                random.choice(prices),
                random.choice(days),
            )
            for key in range(150)
        ],
        "lineitem": [
            (random.randrange(160), random.choice([None, *range(10)]))
            for _ in range(300)
        ],
    }
