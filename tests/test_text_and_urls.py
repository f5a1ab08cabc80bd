"""Text cleaning, money parsing, URL and asset-name rules on literal values.
All inputs are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vitrine.functions import money, urls
from vitrine.functions.text import (BREAKS_LISTS, BREAKS_NONE, clean_text_flat,
                                    clean_text_lines, strip)
from vitrine.operators import pricing


def value(spark, col, text):
    df = spark.createDataFrame([(text,)], "x string")
    return df.select(col.alias("v")).first()["v"]


def test_flat_text_decodes_first(spark):
    assert value(spark, clean_text_flat(F.col("x"), BREAKS_NONE), "a &lt;b&gt; c") == "a c"
    assert value(spark, clean_text_flat(F.col("x"), BREAKS_LISTS), "a < b<br>c") == "a < b c"
    assert value(spark, clean_text_flat(F.col("x"), BREAKS_NONE), "a < b<br>c") == "a c"


def test_line_text_decodes_last(spark):
    assert value(spark, clean_text_lines(F.col("x")), "a &lt;b&gt; c") == "a <b> c"
    assert value(spark, clean_text_lines(F.col("x")), "<p>a</p><p>b</p>") == "a\n b"


def test_strip_follows_python_whitespace(spark):
    assert value(spark, strip(F.col("x")), " \t x y 　\n") == "x y"


@pytest.mark.parametrize("fn,text,expected", [
    (money.parse_units, "1,299.50", 1299.5),
    (money.parse_units, " 99.5 ", 99.5),
    (money.parse_units, "none", None),
    (money.parse_cents, "12950", 129.5),
    (money.parse_cents, "1,299", None),
    (money.parse_units, "12d", None),
])
def test_money(spark, fn, text, expected):
    assert value(spark, fn(F.col("x")), text) == expected


def test_msrp_discount_rounds_like_printf(spark):
    df = spark.createDataFrame([("200", "0.05")], "m string, p string")
    assert df.select(pricing.msrp_discount(F.col("m"), F.col("p"))).first()[0] == 99.97


def test_width_param_replaced_in_place(spark):
    got = value(spark, urls.set_param(F.col("x")), "/a.jpg?v=1&width=9&v=2&x=#f")
    assert got == "/a.jpg?v=2&width=400&x=#f"


@pytest.mark.parametrize("url,cls", [
    ("https://s.example/search?q=x", "search"),
    ("https://s.example/collections/a/products/b", "product"),
    ("https://s.example/collections/a?q=/search", "collection"),
    ("https://s.example/pages/about", "other"),
])
def test_classify(spark, url, cls):
    assert value(spark, urls.classify(F.col("x")), url) == cls
