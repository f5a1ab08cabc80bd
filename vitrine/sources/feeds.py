"""Scans of landed payloads into one row per product, result or document.

* paged feeds  ``{"products": [...]}``, 250 per page, read from page 1 until a
  stop rule ends the walk;
* search pages ``{"results": [...], "pagination": {...}}``, walked by their
  ``nextPage`` pointers;
* product documents: a bare ``.js`` product priced in cents, or a ``.json``
  envelope ``{"product": {...}}`` priced in units.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import loose as L
from ..operators.joins import lookup_side
from ..session import work_dir
from . import landed
from .products import item_columns, product_columns

FEED_PAGE_SIZE = 250
SEARCH_PAGE_SIZE = 100

# Profiles whose feed walk also ends after the first short page.
SHORT_STOP_PROFILES = ("strict_list", "pinned_variant")

RUN_SOURCE = ["run_id", "source_id"]


def source_lookup(sources: DataFrame) -> DataFrame:
    """Per-source configuration for joins onto landed rows."""
    return lookup_side(sources.select(
        "source_id", "store", "store_rank", "profile", "target", "source_rank",
        F.col("url").alias("source_url"), "base_url", "image_prefix"))


def feed_pages(responses: DataFrame, runs=None) -> DataFrame:
    """Final tries of feed requests with the parsed product list and its size.

    ``ok``: status 200 and a JSON object holding a ``products`` list.
    """
    f = landed.with_doc(landed.final_tries(responses, kinds=["feed"], runs=runs))
    products = L.variant_array(F.col("doc"), "$.products")
    return (f.withColumn("products", products)
             .withColumn("ok", landed.is_ok() & products.isNotNull())
             .withColumn("n_products", F.coalesce(F.size(products), F.lit(0))))


def page_stops(pages: DataFrame, sources: DataFrame,
               page_size: int = FEED_PAGE_SIZE) -> DataFrame:
    """Per (run_id, source_id): the last page read and whether a failure
    came before the stop.

    Reading ends before the first page that is missing, failed or empty; for
    short-stop profiles also after the first page shorter than ``page_size``.
    Only page metadata is shuffled; the gap search is an anti join on
    (run, source, page), so no source is gathered into one task.
    """
    meta = (pages.select("run_id", "source_id", "page", "ok", "n_products")
                 .join(source_lookup(sources).select("source_id", "profile"), "source_id"))
    present = meta.select("run_id", "source_id", "page")
    gaps = (present.select("run_id", "source_id", (F.col("page") + 1).alias("page"))
                   .join(present, ["run_id", "source_id", "page"], "left_anti")
                   .groupBy(*RUN_SOURCE).agg(F.min("page").alias("first_gap")))
    short = F.col("profile").isin(*SHORT_STOP_PROFILES)
    agg = meta.groupBy(*RUN_SOURCE).agg(
        F.min(F.when(~F.col("ok"), F.col("page"))).alias("first_bad"),
        F.min(F.when(F.col("ok") & (F.col("n_products") == 0), F.col("page"))).alias("first_empty"),
        F.min(F.when(short & F.col("ok") & (F.col("n_products") > 0)
                     & (F.col("n_products") < page_size), F.col("page"))).alias("first_short"),
        F.min("page").alias("min_page"))
    stops = agg.join(gaps, RUN_SOURCE, "left").withColumn(
        "first_gap", F.when(F.col("min_page") > 1, F.lit(1)).otherwise(F.col("first_gap")))
    end_exclusive = F.least("first_bad", "first_empty", "first_gap")
    last_read = F.least(end_exclusive - 1, F.col("first_short"))
    stop_page = F.least("first_empty", "first_short")
    failure = F.least("first_bad", "first_gap")
    return stops.select(
        *RUN_SOURCE,
        last_read.alias("last_page"),
        F.coalesce(failure <= F.coalesce(stop_page, F.lit(1 << 30)), F.lit(False))
         .alias("failed_before_stop"))


def read_feed_pages(responses: DataFrame, sources: DataFrame, runs=None) -> DataFrame:
    """Feed pages that the walk reads, with the source's failure flag."""
    pages = feed_pages(responses, runs)
    stops = page_stops(pages, sources)
    return (pages.join(stops, RUN_SOURCE)
                 .where(F.col("page") <= F.col("last_page")))


def explode_products(pages: DataFrame, sources: DataFrame | None = None) -> DataFrame:
    """One row per product of the given pages: page, pos (0-based), the raw
    VARIANT ``product`` and its typed columns; with source configuration when
    ``sources`` is given."""
    rows = (pages.select("run_id", "store", "source_id", "url", "page",
                         *[c for c in ("failed_before_stop",) if c in pages.columns],
                         F.posexplode("products").alias("pos", "product")))
    rows = rows.select("*", *product_columns(F.col("product")))
    if sources is not None:
        rows = rows.join(source_lookup(sources).drop("store"), "source_id")
    return rows


def scanned_feed_products(responses: DataFrame, sources: DataFrame, runs=None) -> DataFrame:
    """Products of the pages each source's walk reads (stop rules applied)."""
    return explode_products(read_feed_pages(responses, sources, runs), sources)


def usable_feed_products(responses: DataFrame, sources: DataFrame | None = None,
                         runs=None) -> DataFrame:
    """Every product on usable feed pages (status 200, valid JSON), stop rules
    not applied."""
    pages = feed_pages(responses, runs).where(F.col("ok"))
    return explode_products(pages, sources)


# --------------------------------------------------------------------------
# Search results


def search_pages(responses: DataFrame, runs=None) -> DataFrame:
    """Final tries of search requests, parsed, with results and next page."""
    f = landed.with_doc(landed.final_tries(responses, kinds=["search"], runs=runs))
    results = L.variant_array(F.col("doc"), "$.results")
    nxt = L.number(L.get(F.col("doc"), "$.pagination.nextPage", "variant")).cast("int")
    return (f.withColumn("results", results)
             .withColumn("ok", landed.is_ok() & F.col("doc").isNotNull())
             .withColumn("n_results", F.coalesce(F.size(results), F.lit(0)))
             .withColumn("next_page", nxt))


def walk_search_pages(pages: DataFrame) -> DataFrame:
    """Order in which each (run, source) reads its search pages.

    Reading starts at page 1 and follows ``nextPage``; it stops on a page
    without results, without a next page (missing, null or 0), or whose next
    page was already read or is not usable. Because every page has one
    successor, the pages read are those reachable from page 1, and
    ``page_seq`` is one plus their distance from it.

    Distances are found by pointer doubling: after round k every page within
    2**k steps of page 1 is known, and the jump table is squared. Each round
    is a join on (run, source, page), so a source with many pages is spread
    over the cluster. A walk is never longer than its source's number of
    usable pages, so the number of rounds is fixed up front (one small
    aggregate); every round's tables are written to the shared work folder
    and read back, one job each, which also cuts the lineage.
    """
    spark = pages.sparkSession
    key = ["run_id", "source_id", "page"]
    nodes = pages.where(F.col("ok")).select(*key, "n_results", "next_page")
    usable = nodes.select(F.col("run_id").alias("u_run"), F.col("source_id").alias("u_source"),
                          F.col("page").alias("succ"))
    follow = ((F.col("run_id") == F.col("u_run")) & (F.col("source_id") == F.col("u_source"))
              & (F.col("next_page") == F.col("succ"))
              & (F.col("n_results") > 0) & (F.col("next_page") != 0))
    longest = nodes.groupBy("run_id", "source_id").count().agg(F.max("count")).first()[0] or 0
    rounds = max(1, int(longest).bit_length())
    root = work_dir(spark, "search-walk")

    def settle(df: DataFrame, name: str) -> DataFrame:
        path = f"{root}/{name}"
        df.write.parquet(path)
        return spark.read.parquet(path)

    jump = settle(nodes.join(usable, follow, "left").select(*key, "succ"), "jump-0")
    seen = nodes.where(F.col("page") == 1).select(*key, F.lit(0).alias("seq"))
    step = 1
    for r in range(rounds):
        reached = (seen.join(jump, key)
                       .where(F.col("succ").isNotNull())
                       .select("run_id", "source_id", F.col("succ").alias("page"),
                               (F.col("seq") + step).alias("seq")))
        seen = settle(seen.unionByName(reached).groupBy(*key).agg(F.min("seq").alias("seq")),
                      f"seen-{r}")
        if r + 1 < rounds:
            j2 = jump.select("run_id", "source_id", F.col("page").alias("succ"),
                             F.col("succ").alias("succ2"))
            jump = settle(jump.join(j2, ["run_id", "source_id", "succ"], "left")
                              .select("run_id", "source_id", "page",
                                      F.col("succ2").alias("succ")), f"jump-{r + 1}")
            step *= 2
    return seen.select(*key, (F.col("seq") + 1).alias("page_seq"))


def scanned_search_items(responses: DataFrame, sources: DataFrame | None = None,
                         runs=None) -> DataFrame:
    """One row per result item of the pages each search walk reads."""
    pages = search_pages(responses, runs)
    order = walk_search_pages(pages)
    rows = (pages.join(order, ["run_id", "source_id", "page"])
                 .select("run_id", "store", "source_id", "url", "page", "page_seq",
                         F.posexplode(F.coalesce("results", F.array().cast("array<variant>")))
                          .alias("pos", "item")))
    rows = rows.select("*", *item_columns(F.col("item")))
    if sources is not None:
        rows = rows.join(source_lookup(sources).drop("store"), "source_id")
    return rows


def usable_search_items(responses: DataFrame, sources: DataFrame | None = None,
                        runs=None) -> DataFrame:
    """Every item of usable search pages (status 200, valid JSON), no walk."""
    pages = search_pages(responses, runs).where(F.col("ok"))
    rows = pages.select("run_id", "store", "source_id", "url", "page",
                        F.posexplode(F.coalesce("results", F.array().cast("array<variant>")))
                         .alias("pos", "item"))
    rows = rows.select("*", *item_columns(F.col("item")))
    if sources is not None:
        rows = rows.join(source_lookup(sources).drop("store"), "source_id")
    return rows


# --------------------------------------------------------------------------
# Product documents


def product_docs(responses: DataFrame, runs=None) -> DataFrame:
    """One product per usable document (final try, status 200, valid JSON).

    ``.js`` URLs are bare products priced in cents; ``.json`` URLs are
    envelopes priced in units, where an envelope without ``product`` still
    gives one row with empty fields.
    """
    f = landed.final_tries(responses, kinds=["product_doc"], runs=runs).where(landed.is_ok())
    # exploded, as filters on a plain column would be pushed down with a parse of their own
    f = f.select("*", F.explode(F.array(F.try_parse_json("body"))).alias("doc"))
    path = F.regexp_replace(F.col("url"), r"[?#].*$", "")
    unit = (F.when(path.endswith(".js"), F.lit("cents"))
             .when(path.endswith(".json"), F.lit("units")))
    product = (F.when(unit == "cents", F.col("doc"))
                .otherwise(L.get(F.col("doc"), "$.product", "variant")))
    docs = (f.where(F.col("doc").isNotNull())
             .withColumn("unit", unit)
             .where(F.col("unit").isNotNull())
             .withColumn("product", product))
    return docs.select("*", *product_columns(F.col("product")))
