"""Price rules over a product's variants: envelopes, markdown pairs, the
selected variant, lowest in-stock price and distinct price lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..functions.binding import let
from ..functions.money import parse_cents, parse_plain, parse_units, percent_off, two_decimals
from ..functions.text import strip


def _nonnull(arr: Column) -> Column:
    return F.filter(arr, lambda x: x.isNotNull())


def _min(arr: Column) -> Column:
    return F.array_min(_nonnull(arr))


def _max(arr: Column) -> Column:
    return F.array_max(_nonnull(arr))


def min_available_price(variants: Column, in_stock) -> Column:
    """Lowest parsable unit price among in-stock variants (``in_stock`` is a
    variant predicate), else among all variants, else NULL."""
    avail = F.transform(F.filter(variants, in_stock), lambda v: parse_units(v["price"]))
    every = F.transform(variants, lambda v: parse_units(v["price"]))
    return F.coalesce(_min(avail), _min(every))


def envelope(variants: Column) -> tuple[Column, Column, Column]:
    """Highest compare-at and lowest price over all variants (units); the
    discount whenever both exist and the original is above 0, so it can be
    zero or negative."""
    original = _max(F.transform(variants, lambda v: parse_units(v["compare_at_price"])))
    sale = _min(F.transform(variants, lambda v: parse_units(v["price"])))
    pct = let(F.struct(original.alias("o"), sale.alias("s")), lambda b: F.when(
        b["o"].isNotNull() & b["s"].isNotNull() & (b["o"] > 0), percent_off(b["o"], b["s"])))
    return original, sale, pct


def markdown_pairs(variants: Column) -> tuple[Column, Column, Column]:
    """Cent prices: over variants available (JSON true) whose compare-at is
    above their price, the highest compare-at and the lowest price (possibly
    from different variants); NULLs when there is no such variant."""
    pairs = F.transform(variants, lambda v: F.struct(
        v["avail_true"].alias("ok"),
        parse_cents(v["price"]).alias("p"),
        parse_cents(v["compare_at_price"]).alias("c")))
    marked = F.filter(pairs, lambda x: x["ok"] & (x["c"] > x["p"]))
    both = let(marked, lambda m: F.struct(
        F.array_max(F.transform(m, lambda x: x["c"])).alias("o"),
        F.array_min(F.transform(m, lambda x: x["p"])).alias("s")))
    bound = let(both, lambda b: F.struct(
        b["o"].alias("o"), b["s"].alias("s"),
        F.when(b["o"].isNotNull(), percent_off(b["o"], b["s"])).alias("d")))
    return bound["o"], bound["s"], bound["d"]


def has_markdown(variants: Column, cents: bool = False) -> Column:
    """Some variant is available (JSON true) with compare-at above price."""
    parse = parse_cents if cents else parse_units
    return F.coalesce(F.exists(variants, lambda v: v["avail_true"] & (
        parse(v["compare_at_price"]) > parse(v["price"]))), F.lit(False))


def selected_variant(variants: Column, wanted_id: Column) -> Column:
    """First variant whose id as text equals ``wanted_id``; NULL otherwise."""
    return F.try_element_at(F.filter(variants, lambda v: v["id"] == wanted_id), F.lit(1))


def selected_or_envelope(variants: Column, wanted_id: Column) -> tuple[Column, Column, Column]:
    """With a selected variant: its price, and its compare-at or the price
    when missing (0 stays 0). Without: lowest price and highest compare-at
    above 0, else the price. Discount only when marked down, else 0."""
    def priced(sel: Column) -> Column:
        sel_sale = parse_units(sel["price"])
        env_sale = _min(F.transform(variants, lambda v: parse_units(v["price"])))
        positive = F.filter(F.transform(variants, lambda v: parse_units(v["compare_at_price"])),
                            lambda x: x > 0)
        has_sel = sel.isNotNull()
        return let(F.struct(
            F.when(has_sel, sel_sale).otherwise(env_sale).alias("s"),
            F.when(has_sel, F.coalesce(parse_units(sel["compare_at_price"]), sel_sale))
             .otherwise(F.coalesce(F.array_max(positive), env_sale)).alias("o")),
            lambda b: F.struct(b["o"].alias("o"), b["s"].alias("s"), F.when(
                b["o"] > b["s"], percent_off(b["o"], b["s"])).otherwise(F.lit(0.0)).alias("d")))
    bound = let(selected_variant(variants, wanted_id), priced)
    return bound["o"], bound["s"], bound["d"]


def distinct_strings(values: Column) -> Column:
    """Stripped texts without NULL, blank or 'none' (any case), distinct as
    exact strings in first-seen order."""
    s = F.transform(values, lambda x: strip(x))
    s = F.filter(s, lambda x: x.isNotNull() & (x != "") & (F.lower(x) != "none"))
    return F.array_distinct(s)


def distinct_lists(variants: Column) -> tuple[Column, Column]:
    prices = distinct_strings(F.transform(variants, lambda v: v["price"]))
    compares = distinct_strings(F.transform(variants, lambda v: v["compare_at_price"]))
    return prices, compares


def single_price_discount(prices: Column, compares: Column) -> Column:
    """round2 percent as two-decimal text when each list holds exactly one
    value, both parse as plain decimals and the compare-at is above 0 and the
    price; else ''."""
    p = parse_plain(F.try_element_at(prices, F.lit(1)))
    c = parse_plain(F.try_element_at(compares, F.lit(1)))
    ok = (F.size(prices) == 1) & (F.size(compares) == 1) & p.isNotNull() & c.isNotNull() \
        & (c > 0) & (c > p)
    return F.when(ok, two_decimals(percent_off(c, p))).otherwise(F.lit(""))


def single_value(prices: Column) -> Column:
    """The value when exactly one distinct price string parses, else NULL."""
    parsed = _nonnull(F.transform(prices, parse_plain))
    return F.when(F.size(parsed) == 1, F.element_at(parsed, 1))


def msrp_discount(msrp: Column, price: Column) -> Column:
    """Discount from msrp text and price text (no comma removal), only when
    msrp is above 0 and above the price."""
    m, p = parse_plain(msrp), parse_plain(price)
    return F.when(m.isNotNull() & p.isNotNull() & (m > 0) & (m > p), percent_off(m, p))

