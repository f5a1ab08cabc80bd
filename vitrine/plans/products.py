"""Per-product jobs over landed feed pages.

Each job reads the final try of every feed request, keeps usable pages
(status 200, a JSON object with a products list) and derives one row per
product (run_id, source_id, page, pos). All of them are narrow after the
final-try shuffle: variants, options and tags arrive nested, so prices, stock
and sizes are array expressions evaluated in the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import names, urls
from ..functions.money import parse_cents, parse_units
from ..functions.text import (BREAKS_BLOCKS, BREAKS_LISTS, BREAKS_NONE, clean_text_flat,
                              clean_text_lines)
from ..operators import pricing, sizes, stock, style
from ..sources import feeds, landed
from ..tables import Tables

KEY = ["run_id", "source_id", "page", "pos"]


def _products(spark: SparkSession, data_dir: str, with_sources: bool = False) -> DataFrame:
    t = Tables(spark, data_dir)
    return feeds.usable_feed_products(t.responses, t.sources if with_sources else None)


def stock_any_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock from variants, strictly (JSON true) and loosely (truthy)."""
    p = _products(spark, data_dir)
    return p.select(*KEY, stock.any_variant_strict(F.col("variants")).alias("in_stock_strict"),
                    stock.any_variant_truthy(F.col("variants")).alias("in_stock_truthy"))


def stock_flag_or_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """In stock when a variant is flagged available or holds quantity above 0."""
    p = _products(spark, data_dir)
    return p.select(*KEY, stock.flag_or_quantity(F.col("variants")).alias("in_stock"))


def stock_product_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """A product-level available key, when present, overrides the variants."""
    p = _products(spark, data_dir)
    return p.select(*KEY, stock.product_override(F.col("product_available"), F.col("variants"))
                    .alias("in_stock"))


def availability_filtered(source_url) -> F.Column:
    return source_url.contains("filter.v.availability=1")


def drops_sold_out(profile, target, source_url) -> F.Column:
    """Profiles that drop sold-out products: discovery (both tables), the
    pinned_variant collection, and multi_collection feeds filtered for
    availability."""
    return ((profile == "discovery")
            | ((profile == "pinned_variant") & (target == "collection"))
            | ((profile == "multi_collection") & availability_filtered(source_url)))


def filter_in_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products kept after each profile's sold-out filter."""
    p = _products(spark, data_dir, with_sources=True)
    keep = ~drops_sold_out(F.col("profile"), F.col("target"), F.col("source_url")) \
        | stock.any_variant_truthy(F.col("variants"))
    return p.where(keep).select(*KEY, "product_id")


def filter_on_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with an available variant priced below its compare-at price."""
    p = _products(spark, data_dir)
    return p.where(pricing.has_markdown(F.col("variants"))).select(*KEY, "product_id")


def price_min_available(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest truthy-available variant price, else lowest of all."""
    p = _products(spark, data_dir)
    return p.select(*KEY, pricing.min_available_price(
        F.col("variants"), lambda v: v["avail_truthy"]).alias("price"))


def price_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest compare-at and lowest price over all variants."""
    p = _products(spark, data_dir)
    original, sale, pct = pricing.envelope(F.col("variants"))
    return p.select(*KEY, original.alias("original_price"), sale.alias("sale_price"),
                    pct.alias("discount_percent"))


def price_distinct_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct price and compare-at strings, and a discount when both single."""
    p = _products(spark, data_dir)
    prices, compares = pricing.distinct_lists(F.col("variants"))
    return p.select(*KEY, F.array_join(prices, " | ").alias("price_list"),
                    F.array_join(compares, " | ").alias("compare_at_list"),
                    pricing.single_price_discount(prices, compares).alias("discount_text"))


def sizes_available_else_declared(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _products(spark, data_dir)
    return p.select(*KEY, sizes.available_else_declared(F.col("options"), F.col("variants"))
                    .alias("sizes"))


def sizes_declared_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _products(spark, data_dir)
    return p.select(*KEY, sizes.declared_folded(F.col("options"), F.col("variants"))
                    .alias("sizes"))


def sizes_declared_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _products(spark, data_dir)
    return p.select(*KEY, sizes.declared_exact(F.col("options"), F.col("variants"))
                    .alias("sizes"))


def sizes_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _products(spark, data_dir)
    return p.select(*KEY, sizes.by_position(F.col("options"), F.col("variants"))
                    .alias("sizes"))


def _pcols():
    return {c: F.col(c) for c in ("options", "tags", "type", "product_type", "title")}


def derive_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """Style label by the source's profile."""
    p = _products(spark, data_dir, with_sources=True)
    return p.select(*KEY, style.derive_style(F.col("profile"), _pcols()).alias("style"))


def primary_image_column(profile, base) -> F.Column:
    first_variant = F.try_element_at(F.col("variants"), F.lit(1))
    return (F.when(profile == "discovery",
                   style.image_discovery(F.col("images_raw"), F.col("featured_image"), base))
             .when(profile == "multi_collection",
                   style.image_multi_collection(F.col("image"), F.col("images_raw")))
             .when(profile == "strict_list", style.image_first_src(F.col("images_raw")))
             .when(profile == "pinned_variant",
                   style.image_pinned(first_variant, F.col("image"), F.col("images_raw"))))


def primary_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary image URL by the source's profile."""
    p = _products(spark, data_dir, with_sources=True)
    return p.select(*KEY, primary_image_column(F.col("profile"), F.col("base_url"))
                    .alias("image_url"))


def set_url_param(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct image URL of feed products with width set to 400."""
    p = _products(spark, data_dir)
    srcs = p.select(F.explode(F.transform("images_raw", lambda v: F.coalesce(
        F.try_variant_get(v, "$.src", "string"), F.try_variant_get(v, "$", "string"))))
        .alias("image_url"))
    srcs = srcs.unionByName(p.select(F.col("image_src").alias("image_url")))
    distinct = srcs.where(F.col("image_url").isNotNull() & (F.col("image_url") != "")).distinct()
    return distinct.select("image_url", urls.set_param(F.col("image_url")).alias("sized_url"))


def flat_text_column(profile) -> F.Column:
    text = F.when((profile == "discovery") & F.col("description").isNotNull(),
                  F.col("description")).otherwise(F.col("body_html"))
    return (F.when(profile == "discovery", clean_text_flat(text, BREAKS_LISTS))
             .when(profile == "pinned_variant", clean_text_flat(text, BREAKS_BLOCKS))
             .otherwise(clean_text_flat(text, BREAKS_NONE)))


def clean_text_flat_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat description text under each profile's break rule."""
    p = _products(spark, data_dir, with_sources=True)
    return p.select(*KEY, flat_text_column(F.col("profile")).alias("text"))


def clean_text_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Description text keeping line breaks."""
    p = _products(spark, data_dir)
    return p.select(*KEY, clean_text_lines(F.col("body_html")).alias("text"))


def resolve_asset_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored image name and MIME type of every product on usable feed pages."""
    p = _products(spark, data_dir, with_sources=True)
    image = primary_image_column(F.col("profile"), F.col("base_url"))
    ext = names.image_extension(image)
    return p.select("source_id", "product_id",
                    F.concat(F.col("image_prefix"), names.asset_stem(F.col("title")), ext)
                     .alias("asset_name"),
                    names.mime_type(ext).alias("mime_type"))


def parse_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every variant price and compare-at price of feeds (units) and .js
    documents (cents) as numbers."""
    t = Tables(spark, data_dir)
    feed = feeds.usable_feed_products(t.responses).select(
        "run_id", "url", F.col("pos").alias("product_pos"), F.lit("units").alias("unit"),
        "variants")
    docs = landed.one_per_url(
        feeds.product_docs(t.responses).where(F.col("unit") == "cents")).select(
        "run_id", "url", F.lit(0).alias("product_pos"), "unit", "variants")
    rows = feed.unionByName(docs).select(
        "run_id", "url", "product_pos", "unit",
        F.posexplode("variants").alias("variant_pos", "v"))
    fields = rows.select(
        "run_id", "url", "product_pos", "variant_pos", "unit",
        F.explode(F.array(
            F.struct(F.lit("price").alias("field"), F.col("v.price").alias("raw")),
            F.struct(F.lit("compare_at_price").alias("field"),
                     F.col("v.compare_at_price").alias("raw")))).alias("f"))
    return fields.select(
        "run_id", "url", "product_pos", "variant_pos", F.col("f.field").alias("field"),
        F.col("f.raw").alias("raw"),
        F.when(F.col("unit") == "cents", parse_cents(F.col("f.raw")))
         .otherwise(parse_units(F.col("f.raw"))).alias("amount"))



# DuckDB SQL stating the price envelope over the landed feed pages: final try
# per request, usable pages, every product's highest compare-at and lowest
# price (units: commas removed, stripped, finite decimals only) and the
# discount rounded as '%.2f' prints it.
_WS_SQL = (r"[\s\x{{0b}}\x{{1c}}-\x{{1f}}\x{{85}}\x{{a0}}\x{{1680}}\x{{2000}}-\x{{200a}}"
           r"\x{{2028}}\x{{2029}}\x{{202f}}\x{{205f}}\x{{3000}}]")
_STRIPPED_SQL = "regexp_replace(replace({x}, ',', ''), '^" + _WS_SQL + "+|" + _WS_SQL + "+$', '', 'g')"
_UNIT_SQL = ("CASE WHEN regexp_matches(" + _STRIPPED_SQL + ", "
             r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') "
             "THEN TRY_CAST(" + _STRIPPED_SQL + " AS DOUBLE) END")

PRICE_ENVELOPE_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM landed_responses WHERE kind = 'feed'),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id, source_id, url, page
                                   ORDER BY attempt DESC, response_id DESC) AS rn FROM d),
f AS (SELECT run_id, source_id, page, json_extract(body, '$.products[*]') AS products
      FROM r WHERE rn = 1 AND status = 200 AND json_valid(body)
        AND json_type(body, '$.products') = 'ARRAY'),
p AS (SELECT run_id, source_id, page, unnest(products) AS product,
             generate_subscripts(products, 1) - 1 AS pos FROM f),
v AS (SELECT run_id, source_id, page, pos,
             coalesce(json_extract(product, '$.variants[*]'), []) AS variants FROM p),
e AS (SELECT run_id, source_id, page, pos,
             list_max(list_transform(variants, lambda x:
                 {_UNIT_SQL.format(x="json_extract_string(x, '$.compare_at_price')")}))
               AS original_price,
             list_min(list_transform(variants, lambda x:
                 {_UNIT_SQL.format(x="json_extract_string(x, '$.price')")}))
               AS sale_price
      FROM v)
SELECT run_id, source_id, page, CAST(pos AS INTEGER) AS pos, original_price, sale_price,
       CASE WHEN original_price > 0 AND sale_price IS NOT NULL
            THEN CAST(printf('%.2f', (original_price - sale_price) / original_price * 100)
                      AS DOUBLE) END AS discount_percent
FROM e
"""


_FEED_PRODUCTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM landed_responses WHERE kind = 'feed'),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id, source_id, url, page
                                   ORDER BY attempt DESC, response_id DESC) AS rn FROM d),
f AS (SELECT store, run_id, source_id, page, json_extract(body, '$.products[*]') AS products
      FROM r WHERE rn = 1 AND status = 200 AND json_valid(body)
        AND json_type(body, '$.products') = 'ARRAY'),
p AS (SELECT store, run_id, source_id, page, unnest(products) AS product,
             generate_subscripts(products, 1) - 1 AS pos FROM f),
v AS (SELECT store, run_id, source_id, page, CAST(pos AS INTEGER) AS pos, product,
             coalesce(json_extract(product, '$.variants[*]'), []) AS variants FROM p)
"""

# Python truthiness of a variant's available value: true, a nonzero number,
# non-empty text, a non-empty list or object.
_TRUTHY_SQL = """(CASE json_type(x, '$.available')
    WHEN 'BOOLEAN' THEN json_extract_string(x, '$.available') = 'true'
    WHEN 'VARCHAR' THEN length(json_extract_string(x, '$.available')) > 0
    WHEN 'BIGINT' THEN CAST(json_extract_string(x, '$.available') AS DOUBLE) <> 0
    WHEN 'UBIGINT' THEN CAST(json_extract_string(x, '$.available') AS DOUBLE) <> 0
    WHEN 'DOUBLE' THEN CAST(json_extract_string(x, '$.available') AS DOUBLE) <> 0
    WHEN 'ARRAY' THEN json_array_length(x, '$.available') > 0
    WHEN 'OBJECT' THEN CAST(json_extract(x, '$.available') AS VARCHAR) <> '{}'
    ELSE false END)"""
_STRICT_SQL = ("(json_type(x, '$.available') = 'BOOLEAN' "
               "AND json_extract_string(x, '$.available') = 'true')")

# DuckDB SQL stating the lowest truthy-available price, else the lowest price.
PRICE_MIN_AVAILABLE_SQL = _FEED_PRODUCTS_SQL + f"""
SELECT run_id, source_id, page, pos,
       coalesce(list_min(list_transform(list_filter(variants, lambda x: {_TRUTHY_SQL}),
                                        lambda x: {_UNIT_SQL.format(x="json_extract_string(x, '$.price')")})),
                list_min(list_transform(variants,
                                        lambda x: {_UNIT_SQL.format(x="json_extract_string(x, '$.price')")})))
         AS price
FROM v
"""

# DuckDB SQL stating stock from variants, strictly and loosely.
STOCK_ANY_VARIANT_SQL = _FEED_PRODUCTS_SQL + f"""
SELECT run_id, source_id, page, pos,
       coalesce(list_bool_or(list_transform(variants, lambda x: {_STRICT_SQL})), false)
         AS in_stock_strict,
       coalesce(list_bool_or(list_transform(variants, lambda x: {_TRUTHY_SQL})), false)
         AS in_stock_truthy
FROM v
"""

# A variant is in stock when available is JSON true or its quantity (a JSON
# number, or text holding a plain number) is above 0.
_QTY_SQL = ("(CASE WHEN json_type(x, '$.inventory_quantity') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            "THEN CAST(json_extract_string(x, '$.inventory_quantity') AS DOUBLE) "
            "WHEN json_type(x, '$.inventory_quantity') = 'VARCHAR' AND regexp_matches("
            "regexp_replace(json_extract_string(x, '$.inventory_quantity'), '^" + _WS_SQL.format()
            + "+|" + _WS_SQL.format() + "+$', '', 'g'), "
            r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') "
            "THEN TRY_CAST(regexp_replace(json_extract_string(x, '$.inventory_quantity'), '^"
            + _WS_SQL.format() + "+|" + _WS_SQL.format() + "+$', '', 'g') AS DOUBLE) END)")
_FLAG_OR_QTY_SQL = f"({_STRICT_SQL} OR coalesce({_QTY_SQL} > 0, false))"

# DuckDB SQL stating stock from a variant flag or positive quantity.
STOCK_FLAG_OR_QUANTITY_SQL = _FEED_PRODUCTS_SQL + f"""
SELECT run_id, source_id, page, pos,
       coalesce(list_bool_or(list_transform(variants, lambda x: {_FLAG_OR_QTY_SQL})), false)
         AS in_stock
FROM v
"""

# DuckDB SQL stating stock where a product-level available key, when present
# (JSON null included), decides by its truthiness.
STOCK_PRODUCT_OVERRIDE_SQL = _FEED_PRODUCTS_SQL + f"""
SELECT run_id, source_id, page, pos,
       CASE WHEN json_type(product, '$.available') IS NOT NULL
            THEN {_TRUTHY_SQL.replace("(x,", "(product,")}
            ELSE coalesce(list_bool_or(list_transform(variants, lambda x: {_FLAG_OR_QTY_SQL})),
                          false) END AS in_stock
FROM v
"""
