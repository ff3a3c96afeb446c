"""Tests for refreshing, seeding and correcting the product table."""

from __future__ import annotations

from decimal import Decimal
from random import Random

import pytest

from orderdock import read_table
from orderdock.operators.constraints import ConstraintViolation
from orderdock.plans.products import catalogue
from orderdock.plans.products.catalogue import PRODUCTS
from tests.awkward import TITLES
from tests.support import at, create_df, collect_sorted_tuples

FIRST = at("2026-03-01T00:00")
SECOND = at("2026-03-02T00:00")


def test_reseeding_preserves_titles_and_updates_load_time(spark, warehouse, tmp_path):
    rng = Random(5)
    alphabet = [*'a ,"\\\n\r\t#\x00\ufeff\u2028é\ufdd0', "nul", "esc", "\ufdd0nul"]
    random_titles = (
        "".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(3000)
    )
    prices = [None, Decimal("-99999999.99"), Decimal("0.00"), Decimal("0.07")]
    rows = [
        (n - 1, title, prices[n % 4], SECOND)
        for n, title in enumerate([*TITLES, *random_titles])
    ]
    catalogue.export_seeds(create_df(spark, PRODUCTS, rows), str(tmp_path / "seeds"))
    for load_time in (FIRST, SECOND):
        catalogue.seed(warehouse, str(tmp_path / "seeds"), load_time)
    assert collect_sorted_tuples(warehouse.read(PRODUCTS)) == rows


def test_seed_accepts_spreadsheet_csv_with_bom_and_crlf(warehouse, tmp_path):
    (tmp_path / "seed.csv").write_bytes(
        b'\xef\xbb\xbfid,title,price\r\n1,"a, b",1.005\r\n2,c,\r\n'
    )
    catalogue.seed(warehouse, str(tmp_path / "seed.csv"), FIRST)
    assert collect_sorted_tuples(warehouse.read(PRODUCTS), "title", "price") == [
        ("a, b", Decimal("1.01")),
        ("c", None),
    ]


@pytest.mark.parametrize(
    ("text", "error"),
    [
        ("id,title,price\n1,,2\n", "title_null"),
        ("id,title,price\n1,a,2\n1,b,2\n", "key_repeated"),
        ("id,title,price\n1,a,99999999.995\n", "price_overflow"),
        ("id,title,price\n1,a,cheap\n", "price_not_a_number"),
        ("id,price,title\n1,2,3\n", "FAILED_READ_FILE|header"),
    ],
)
def test_invalid_seed_files_publish_nothing(warehouse, tmp_path, text, error):
    (tmp_path / "seed.csv").write_text(text)
    with pytest.raises(Exception, match=error):
        catalogue.seed(warehouse, str(tmp_path / "seed.csv"), FIRST)
    assert PRODUCTS not in warehouse.snapshot()


def test_corrections_apply_in_order_and_atomically(warehouse):
    # A synthetic SQL injection payload that would break any statement it was interpolated into.
    injection_title = "x'); DROP TABLE products; -- %s :title ? {products} ${env:HOME}"
    catalogue.apply_corrections(
        warehouse, [(1, "a", 12.5), (2, "b", Decimal("2.675"))], FIRST
    )
    catalogue.apply_corrections(
        warehouse, [(1, "c", 1), (-1, injection_title, 19.995), (1, "d", None)], SECOND
    )
    with pytest.raises(ConstraintViolation, match="title_null"):
        catalogue.apply_corrections(
            warehouse, [(2, None, 1), (2, "overwrites the bad row", 1)], SECOND
        )
    assert collect_sorted_tuples(warehouse.read(PRODUCTS)) == [
        (-1, injection_title, Decimal("20.00"), SECOND),
        (1, "d", None, SECOND),
        (2, "b", Decimal("2.68"), FIRST),
    ]


def test_seed_and_correction_prices_are_rounded_exactly(warehouse, tmp_path):
    just_below_half = "1.00499999999999999"
    (tmp_path / "seed.csv").write_text(
        f"id,title,price\n1,a,{just_below_half}\n2,b,1e-999999999\n"
    )
    catalogue.seed(warehouse, str(tmp_path / "seed.csv"), FIRST)
    corrections = [
        (3, "c", Decimal(just_below_half)),
        (4, "d", Decimal("99999999.9949999999999")),
    ]
    catalogue.apply_corrections(warehouse, corrections, FIRST)
    prices = [
        str(price)
        for _, price in collect_sorted_tuples(warehouse.read(PRODUCTS), "id", "price")
    ]
    assert prices == ["1.00", "0.00", "1.00", "99999999.99"]
    for non_finite_price in (float("nan"), float("-inf"), Decimal("Infinity")):
        with pytest.raises(ConstraintViolation, match="price_not_finite"):
            catalogue.apply_corrections(warehouse, [(5, "e", non_finite_price)], FIRST)
