"""Jobs over search result items: stock from loose keys, sizes from
embedded variants, discounts, links and descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import urls
from ..operators import pages, pricing, sizes, stock
from ..sources import feeds, landed
from ..sources.embedded import embedded_variants
from ..tables import Tables

KEY = ["run_id", "source_id", "page", "pos"]


def _items(spark, data_dir, with_sources=False):
    t = Tables(spark, data_dir)
    return feeds.usable_search_items(t.responses, t.sources if with_sources else None)


def stock_multi_key(spark: SparkSession, data_dir: str) -> DataFrame:
    it = _items(spark, data_dir)
    return it.select(*KEY, stock.multi_key(F.col("stock_values"),
                                           embedded_variants(F.col("ss_variants")))
                     .alias("in_stock"))


def embedded_titles() -> F.Column:
    return F.transform(embedded_variants(F.col("ss_variants")),
                       lambda v: F.try_variant_get(v, "$.title", "string"))


def sizes_from_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    # Titles are a column of their own: the entity-decoding Python UDF cannot
    # sit inside the lambdas that deduplicate them.
    it = _items(spark, data_dir).withColumn("titles", embedded_titles())
    return it.select(*KEY, sizes.from_titles(F.col("titles")).alias("sizes"))


def discount_from_msrp(spark: SparkSession, data_dir: str) -> DataFrame:
    it = _items(spark, data_dir)
    return it.select(*KEY, pricing.msrp_discount(F.col("msrp"), F.col("price"))
                     .alias("discount_percent"))


def absolutize_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    it = _items(spark, data_dir, with_sources=True)
    return it.select(*KEY, urls.absolutize_image(F.col("imageUrl"), F.col("base_url"))
                     .alias("image_url"),
                     urls.absolutize_product(F.col("url_item"), F.col("base_url"))
                     .alias("product_url"))


def first_description(spark: SparkSession, data_dir: str) -> DataFrame:
    it = _items(spark, data_dir)
    return it.select(*KEY, pages.first_visible_text(F.col("description_candidates"))
                     .alias("description"))


def enriched_descriptions(items: DataFrame, responses: DataFrame,
                          enabled: bool = True) -> DataFrame:
    """``description`` for each item: its first non-blank candidate field;
    when blank (and enabled) the description element of the item's landed
    product page, else that page's JSON-LD description; '' otherwise.

    Only the pages of items that need them are parsed: the needed
    (run, URL) pairs are semi-joined to the landed product pages first.
    """
    base = items.withColumn("description", pages.first_visible_text("description_candidates"))
    if not enabled:
        return base
    base = base.withColumn("page_url", urls.absolutize_product(F.col("url_item"),
                                                               F.col("base_url")))
    needed = base.where(F.col("description") == "").select(
        "run_id", F.col("page_url").alias("url")).distinct()
    pg = (landed.final_tries(responses, kinds=["product_page"])
          .where(landed.is_ok())
          .join(needed, ["run_id", "url"], "left_semi"))
    parsed = pg.select("run_id", "source_id", "url",
                       F.coalesce(pages.page_description("body"),
                                  pages.jsonld_description("body"), F.lit(""))
                        .alias("page_description"))
    # the item's own source first; another source's request for the page else
    own = parsed.select("run_id", "source_id", F.col("url").alias("page_url"),
                        F.col("page_description").alias("own_description"))
    other = landed.one_per_url(parsed.withColumn("page", F.lit(1))).select(
        "run_id", F.col("url").alias("page_url"), "page_description")
    out = (base.join(own, ["run_id", "source_id", "page_url"], "left")
               .join(other, ["run_id", "page_url"], "left")
               .withColumn("page_description", F.coalesce("own_description", "page_description"))
               .drop("own_description"))
    return out.withColumn("description", F.when(
        F.col("description") == "", F.coalesce("page_description", F.lit("")))
        .otherwise(F.col("description")))


def enrich_descriptions(spark: SparkSession, data_dir: str, enabled: bool = True) -> DataFrame:
    t = Tables(spark, data_dir)
    it = feeds.usable_search_items(t.responses, t.sources)
    return enriched_descriptions(it, t.responses, enabled).select(*KEY, "description")


# DuckDB SQL over the items of usable search pages (final try, status 200,
# valid JSON), one row per (run_id, source_id, page, pos).
_WS_SQL = (r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
           r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")


def _strip_sql(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g')"


def _plain_sql(x: str) -> str:
    ok = f"regexp_matches({_strip_sql(x)}, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$')"
    return f"CASE WHEN {ok} THEN TRY_CAST({_strip_sql(x)} AS DOUBLE) END"


_SEARCH_ITEMS_SQL = """
WITH d AS (SELECT DISTINCT * FROM landed_responses WHERE kind = 'search'),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id, source_id, url, page
                                   ORDER BY attempt DESC, response_id DESC) AS rn FROM d),
f AS (SELECT run_id, source_id, page,
             CASE WHEN json_type(body, '$.results') = 'ARRAY'
                  THEN json_extract(body, '$.results[*]') ELSE [] END AS results
      FROM r WHERE rn = 1 AND status = 200 AND json_valid(body)),
i AS (SELECT run_id, source_id, page, unnest(results) AS item,
             CAST(generate_subscripts(results, 1) - 1 AS INTEGER) AS pos FROM f)
"""

# Discount from msrp and price texts (no comma removal), only when msrp is
# above 0 and above the price, rounded as '%.2f' prints it.
DISCOUNT_FROM_MSRP_SQL = _SEARCH_ITEMS_SQL + f"""
, m AS (SELECT run_id, source_id, page, pos,
               {_plain_sql("json_extract_string(item, '$.msrp')")} AS msrp,
               {_plain_sql("json_extract_string(item, '$.price')")} AS price FROM i)
SELECT run_id, source_id, page, pos,
       CASE WHEN msrp > 0 AND msrp > price
            THEN CAST(printf('%.2f', (msrp - price) / msrp * 100) AS DOUBLE) END
         AS discount_percent
FROM m
"""

# Image and product links made absolute against the source's store origin.
ABSOLUTIZE_URLS_SQL = _SEARCH_ITEMS_SQL + f"""
, u AS (SELECT i.run_id, i.source_id, i.page, i.pos, s.base_url,
               coalesce({_strip_sql("json_extract_string(item, '$.imageUrl')")}, '') AS img,
               coalesce({_strip_sql("json_extract_string(item, '$.url')")}, '') AS prod
        FROM i JOIN feed_sources s USING (source_id))
SELECT run_id, source_id, page, pos,
       CASE WHEN starts_with(img, '//') THEN 'https:' || img
            WHEN starts_with(img, '/') THEN base_url || img ELSE img END AS image_url,
       CASE WHEN prod = '' THEN prod WHEN starts_with(prod, 'http') THEN prod
            ELSE base_url || prod END AS product_url
FROM u
"""
