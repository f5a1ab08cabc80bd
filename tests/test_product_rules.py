"""Price, stock, size and style rules on hand-built products.

Every product here is made up for the test. One shared product has a size
option declared as S, M, m, L and four variants:

  id  option1  price  compare-at  available  quantity
  1   S        50.00  200.00      false      0
  2   M        80.00  100.00      true       1
  3   m        90.00  160.00      true       1
  4   L        70.00  null        false      3
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from vitrine.operators import pricing, sizes, stock, style
from vitrine.sources.products import product_columns

VARIANTS = [
    {"id": 1, "option1": "S", "price": "50.00", "compare_at_price": "200.00",
     "available": False, "inventory_quantity": 0},
    {"id": 2, "option1": "M", "price": "80.00", "compare_at_price": "100.00",
     "available": True, "inventory_quantity": 1},
    {"id": 3, "option1": "m", "price": "90.00", "compare_at_price": "160.00",
     "available": True, "inventory_quantity": 1},
    {"id": 4, "option1": "L", "price": "70.00", "compare_at_price": None,
     "available": False, "inventory_quantity": 3},
]
SHARED = {"id": 9, "title": "Shared", "options": [
    {"name": "Size", "position": 1, "values": ["S", "M", "m", "L"]}], "variants": VARIANTS}


def product(spark, obj):
    df = spark.createDataFrame([(json.dumps(obj),)], "body string")
    return df.select(*product_columns(F.try_parse_json("body")))


def one(df, col):
    return df.select(col.alias("v")).first()["v"]


@pytest.fixture(scope="module")
def shared(spark):
    return product(spark, SHARED).cache()


def test_lowest_price_among_available(shared):
    assert one(shared, pricing.min_available_price(F.col("variants"),
                                                   lambda v: v["avail_truthy"])) == 80.0
    assert one(shared, pricing.min_available_price(
        F.col("variants"), stock.variant_in_stock_flag_or_qty)) == 70.0


def test_markdown_pairs_in_cents(spark):
    cents = dict(SHARED, variants=[
        dict(v, price=str(int(float(v["price"]) * 100)),
             compare_at_price=None if v["compare_at_price"] is None
             else str(int(float(v["compare_at_price"]) * 100)))
        for v in VARIANTS])
    p = product(spark, cents)
    o, s, d = pricing.markdown_pairs(F.col("variants"))
    assert p.select(o, s, d).first() == (160.0, 80.0, 50.0)


def test_price_envelope(shared, spark):
    o, s, d = pricing.envelope(F.col("variants"))
    assert shared.select(o, s, d).first() == (200.0, 50.0, 75.0)
    up = product(spark, {"variants": [{"price": "120", "compare_at_price": "100"}]})
    assert up.select(d).first()[0] == -20.0


@pytest.mark.parametrize("wanted,expected", [
    ("2", (100.0, 80.0, 20.0)), ("4", (70.0, 70.0, 0.0)), ("77", (200.0, 50.0, 75.0))])
def test_selected_variant_or_envelope(shared, wanted, expected):
    o, s, d = pricing.selected_or_envelope(F.col("variants"), F.lit(wanted))
    assert shared.select(o, s, d).first() == expected


def test_distinct_price_lists(shared, spark):
    prices, compares = pricing.distinct_lists(F.col("variants"))
    row = shared.select(F.array_join(prices, " | "),
                        pricing.single_price_discount(prices, compares)).first()
    assert row == ("50.00 | 80.00 | 90.00 | 70.00", "")
    two = product(spark, {"variants": [{"price": "10.0", "compare_at_price": "20"},
                                       {"price": "10.00", "compare_at_price": "20"}]})
    p2, c2 = pricing.distinct_lists(F.col("variants"))
    assert one(two, pricing.single_price_discount(p2, c2)) == ""


def test_sizes(shared, spark):
    o, v = F.col("options"), F.col("variants")
    assert one(shared, sizes.available_else_declared(o, v)) == "M"
    assert one(shared, sizes.declared_folded(o, v)) == "S, M, L"
    assert one(shared, sizes.declared_exact(o, v)) == "S | M | m | L"
    assert one(shared, sizes.by_position(o, v)) == "M, m, L"
    none_left = product(spark, dict(SHARED, variants=[dict(x, available=False)
                                                      for x in VARIANTS]))
    assert one(none_left, sizes.available_else_declared(o, v)) == "S | M | L"


def test_style_from_tags(spark):
    p = product(spark, {"tags": "Style:Boho, style_maxi, red"})
    assert one(p, style.style_from_options_or_tags(F.col("options"), F.col("tags"))) \
        == "Boho, maxi"


def test_stock_rules(spark):
    p = product(spark, {"available": None, "variants": [{"available": True}]})
    assert one(p, stock.product_override(F.col("product_available"), F.col("variants"))) \
        is False
    assert one(p, stock.any_variant_strict(F.col("variants"))) is True
    empty = product(spark, {"variants": []})
    assert one(empty, stock.any_variant_truthy(F.col("variants"))) is False
