"""Stock rules: whether a product counts as in stock, per store profile."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..functions import loose as L
from ..functions.text import strip
from ..sources.products import PRODUCT_STOCK_KEYS, VARIANT_STOCK_KEYS


def _exists(arr: Column, pred) -> Column:
    return F.coalesce(F.exists(arr, pred), F.lit(False))


def variant_in_stock_flag_or_qty(v: Column) -> Column:
    """A variant flagged available (JSON true) or holding quantity above 0."""
    return v["avail_true"] | F.coalesce(v["qty"] > 0, F.lit(False))


def any_variant_strict(variants: Column) -> Column:
    """Some variant's available is JSON true; no variants means out."""
    return _exists(variants, lambda v: v["avail_true"])


def any_variant_truthy(variants: Column) -> Column:
    """Some variant's available is truthy (so the text "false" counts)."""
    return _exists(variants, lambda v: v["avail_truthy"])


def lists_available_variant(product: Column) -> Column:
    """As ``any_variant_truthy``, for a product as VARIANT of which nothing else is needed."""
    return _exists(L.variant_array(product, "$.variants"), lambda v: L.truthy(L.get(v, "$.available", "variant")))


def flag_or_quantity(variants: Column) -> Column:
    return _exists(variants, variant_in_stock_flag_or_qty)


def product_override(product_available: Column, variants: Column) -> Column:
    """A product-level ``available`` key, when present, decides by its
    truthiness (JSON null is out, the text "false" is in); otherwise
    ``flag_or_quantity``."""
    return F.when(product_available.isNotNull(), L.truthy(product_available)) \
        .otherwise(flag_or_quantity(variants))


# Words that decide loose stock values (stripped, lower-cased).
IN_STOCK_WORDS = ("true", "1", "yes", "available", "in stock")
OUT_OF_STOCK_WORDS = ("false", "0", "no", "out of stock", "sold out", "unavailable")


def decide_loose(v: Column) -> Column:
    """Three-valued reading of one loose stock value: a bool decides, a number
    is in above 0, a known word decides, numeric text above 0 is in; anything
    else (null, other text) leaves it open (NULL)."""
    k = L.kind(v)
    text = F.lower(strip(F.try_variant_get(v, "$", "string")))
    num_text = L.parse_number(F.try_variant_get(v, "$", "string"))
    return (F.when(k == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
            .when(L.is_numeric_kind(k), F.try_variant_get(v, "$", "double") > 0)
            .when(k == "STRING",
                  F.when(text.isin(*IN_STOCK_WORDS), F.lit(True))
                   .when(text.isin(*OUT_OF_STOCK_WORDS), F.lit(False))
                   .when(num_text > 0, F.lit(True))))


def variant_positive(v: Column) -> Column:
    """An embedded variant value counts as stock: true, a number above 0, or
    an in-stock word. Numeric text does not count."""
    k = L.kind(v)
    text = F.lower(strip(F.try_variant_get(v, "$", "string")))
    return F.coalesce(
        F.when(k == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
         .when(L.is_numeric_kind(k), F.try_variant_get(v, "$", "double") > 0)
         .when(k == "STRING", text.isin(*IN_STOCK_WORDS)),
        F.lit(False))


def multi_key(stock_values: Column, embedded: Column) -> Column:
    """Search items: the first deciding product-level key wins; else in if any
    embedded variant holds a positive value under the variant keys, out if
    variants exist but none does; in without variants."""
    first = F.coalesce(*[decide_loose(stock_values[i]) for i in range(len(PRODUCT_STOCK_KEYS))])
    any_variant = _exists(embedded, lambda e: F.exists(
        F.array(*[F.try_variant_get(e, f"$.{k}", "variant") for k in VARIANT_STOCK_KEYS]),
        variant_positive))
    return F.coalesce(first, F.when(F.size(embedded) > 0, any_variant), F.lit(True))
