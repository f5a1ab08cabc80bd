"""Fresh store-table rows of one or more runs, by store profile.

Each builder turns landed responses into typed rows of one common layout
(``ROW_COLUMNS``): the sale columns, the collection columns, the text forms
the published tables show, and the order columns that decide every "first
row" pick. Builders read only the runs asked for, so the run filter reaches
the Parquet scan.

Profiles:
  multi_collection  several collection feeds into one sale table
  strict_list       paged feeds, prices listed rather than reduced
  discovery         search pages and product documents (sale), feeds
                    (collection)
  pinned_variant    one product document whose URL names a variant (sale),
                    feeds (collection)
  search_api        paged search results with loose stock flags
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import urls
from ..functions.money import parse_plain, two_decimals
from ..functions.text import (BREAKS_BLOCKS, BREAKS_LISTS, BREAKS_NONE, clean_text_flat,
                              clean_text_lines, is_blank, strip)
from ..operators import dedupe, pricing, sizes, stock, style
from ..operators.joins import lookup_side
from ..sources import feeds
from ..sources.embedded import embedded_variants
from ..session import work_dir
from ..tables import Tables
from .configuration import source_label
from .documents import pinned_documents
from .pages import joined_product_docs
from .search import embedded_titles, enriched_descriptions

ROW_ID = ["run_id", "source_id", "page", "pos"]

# Every builder returns these columns, in this order.
ROW_COLUMNS = (
    "store", "store_rank", "target", "profile", "run_id", "source_id", "source_rank", "page",
    "pos", "image_prefix", "base_url", "id", "brand", "title", "original_price", "sale_price",
    "discount_percent", "price", "site_url", "store_link", "image_url", "created_at",
    "product_url", "style", "collection_name", "sizes", "description", "is_available",
    "source_link", "original_text", "sale_text", "discount_text", "price_text",
    "price_list", "compare_at_list")


def _money_text(x: Column) -> Column:
    return F.coalesce(two_decimals(x), F.lit(""))


def _finish(df: DataFrame, **cols: Column) -> DataFrame:
    """Select ``ROW_COLUMNS`` from ``df``, taking the given expressions and
    NULL for columns a profile does not fill."""
    types = {"store_rank": "int", "source_rank": "int", "page": "int", "pos": "int",
             "original_price": "double", "sale_price": "double", "discount_percent": "double",
             "price": "double", "is_available": "boolean"}
    out = []
    for name in ROW_COLUMNS:
        if name in cols:
            c = cols[name]
        elif name in df.columns:
            c = F.col(name)
        else:
            c = F.lit(None)
        out.append(c.cast(types.get(name, "string")).alias(name))
    return df.select(*out)


def _in_runs(df: DataFrame, runs: Sequence[str] | None) -> DataFrame:
    return df if runs is None else df.where(F.col("run_id").isin(*list(runs)))


def _profile_sources(sources: DataFrame, profile: str, target: str | None = None) -> DataFrame:
    s = sources.where(F.col("profile") == profile)
    return s if target is None else s.where(F.col("target") == target)


class FeedScan:
    """Feed pages of one profile's sources (one target, when given): the
    products each walk reads and the sources whose walk met a failed page
    before its stop.

    Each page is parsed once, into a table that the stop rules and the products
    are both taken from.
    """

    def __init__(self, t: Tables, runs: Sequence[str] | None, profile: str,
                 target: str | None = None):
        srcs = _profile_sources(t.sources, profile, target)
        responses = t.responses.join(lookup_side(srcs.select("source_id")), "source_id", "left_semi")
        pages = persist_table(t.spark, feeds.feed_pages(responses, runs).select(
            "run_id", "store", "source_id", "url", "page", "ok", "n_products", "products"),
            f"{profile}-pages")
        stops = feeds.page_stops(pages, srcs)
        read = pages.join(stops, feeds.RUN_SOURCE).where(F.col("page") <= F.col("last_page"))
        # The typed products are written once to the shared work folder and
        # read back: every builder and table of the job reuses them, and the
        # plans downstream start from a plain scan.
        typed = feeds.explode_products(read, srcs).drop("product")
        self.products = persist_table(t.spark, typed, f"{profile}-products")
        self.failed_sources = persist_table(
            t.spark, stops.where("failed_before_stop").select(*feeds.RUN_SOURCE),
            f"{profile}-failed-sources")


def persist_table(spark, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared work folder and read it back."""
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def _memo(t: Tables, key, build):
    plans = t.__dict__.setdefault("_plans", {})
    if key not in plans:
        plans[key] = build()
    return plans[key]


def feed_scan(t: Tables, runs: Sequence[str] | None, profile: str,
              target: str | None = None) -> FeedScan:
    """The job's feed scan of a profile (and target) for these runs."""
    key = ("feed", None if runs is None else tuple(runs), profile, target)
    return _memo(t, key, lambda: FeedScan(t, runs, profile, target))


def _first_per_feed_id(p: DataFrame, missing_rule: str) -> DataFrame:
    """First product per id (as text) within each (run, source), in page and
    position order. ``missing_rule``: 'keep' keeps every product with a
    missing id (absent, null, 0, '0' or ''), 'drop' drops them, 'key' treats
    each missing form as an ordinary key."""
    keys = ["run_id", "source_id", "product_id"]
    missing = F.coalesce(F.col("product_id").isin("0", ""), F.lit(True))
    if missing_rule == "keep":
        return dedupe.first_rows_keep_blank(p, keys, missing, ["page", "pos"], ROW_ID)
    if missing_rule == "drop":
        p = p.where(~missing)
    return dedupe.first_rows(p, keys, ["page", "pos"], ROW_ID)


def _first_per_store_key(rows: DataFrame, key: Column) -> DataFrame:
    """First row per stripped key within each (run, store, target), in
    source, page and position order; rows with a blank key all stay."""
    keyed = rows.withColumn("_k", strip(key))
    out = dedupe.first_rows_keep_blank(
        keyed, ["run_id", "store", "target", "_k"], is_blank(F.col("_k")),
        ["source_rank", "page", "pos"], ROW_ID)
    return out.drop("_k")


# --------------------------------------------------------------------------
# multi_collection


def multi_collection_kept(t: Tables, runs: Sequence[str] | None) -> DataFrame:
    """Products each multi_collection source keeps: sources with a failed
    page before their stop drop out whole; sources filtered for availability
    drop sold-out products before the first-per-id pick."""
    scan = feed_scan(t, runs, "multi_collection")
    p = scan.products.join(scan.failed_sources, feeds.RUN_SOURCE, "left_anti")
    in_stock = stock.any_variant_truthy(F.col("variants"))
    filtered = F.col("source_url").contains("filter.v.availability=1")
    p = p.where(~filtered | in_stock)
    return _first_per_feed_id(p, "key")


def multi_collection_sale(t: Tables, runs: Sequence[str] | None) -> DataFrame:
    """Sale rows: collections concatenated by source rank, each product kept
    in the first collection that kept it (blank ids all kept)."""
    p = _first_per_store_key(multi_collection_kept(t, runs), F.col("product_id"))
    original, sale, pct = pricing.envelope(F.col("variants"))
    return _finish(
        p, id=F.col("product_id"), brand=F.col("vendor"),
        original_price=original, sale_price=sale, discount_percent=pct,
        site_url=F.col("source_url"), source_link=F.col("source_url"),
        image_url=style.image_multi_collection(F.col("image"), F.col("images_raw")),
        product_url=urls.product_url_from_handle(F.col("base_url"), F.col("handle")),
        style=F.coalesce(F.col("title"), F.lit("")),
        collection_name=urls.collection_handle(F.col("source_url")),
        sizes=sizes.declared_exact(F.col("options"), F.col("variants")),
        description=clean_text_flat(F.col("body_html"), BREAKS_NONE),
        is_available=stock.any_variant_truthy(F.col("variants")),
        original_text=_money_text(original), sale_text=_money_text(sale),
        discount_text=_money_text(pct))


# --------------------------------------------------------------------------
# strict_list


def _stores_of(failed_sources: DataFrame, t: Tables) -> DataFrame:
    return (failed_sources.join(lookup_side(t.sources.select("source_id", "store")), "source_id")
            .select("run_id", "store").distinct())


def strict_list_failed_stores(t: Tables, runs: Sequence[str] | None) -> DataFrame:
    """(run_id, store) of strict_list stores whose run failed: a failed or
    unparsable page before the stop of any of their sources."""
    return _stores_of(feed_scan(t, runs, "strict_list").failed_sources, t)


def strict_list_rows(t: Tables, runs: Sequence[str] | None) -> DataFrame:
    """Sale and collection rows; a failed page before the stop of any of a
    store's sources fails that store's run (no rows)."""
    scan = feed_scan(t, runs, "strict_list")
    p = scan.products.join(_stores_of(scan.failed_sources, t), ["run_id", "store"], "left_anti")
    p = _first_per_feed_id(p, "key")
    prices, compares = pricing.distinct_lists(F.col("variants"))
    discount_text = pricing.single_price_discount(prices, compares)
    price_list = F.array_join(prices, " | ")
    compare_list = F.array_join(compares, " | ")
    return _finish(
        p, id=F.col("product_id"), brand=F.col("vendor"),
        original_price=pricing.single_value(compares), sale_price=pricing.single_value(prices),
        discount_percent=discount_text.try_cast("double"),
        price=pricing.single_value(prices),
        site_url=F.col("source_url"), store_link=F.col("source_url"),
        source_link=F.col("source_url"),
        image_url=style.image_first_src(F.col("images_raw")),
        product_url=urls.product_url_from_handle(F.col("base_url"), F.col("handle")),
        style=F.coalesce(F.col("product_type"), F.lit("")),
        collection_name=urls.collection_handle(F.col("source_url")),
        sizes=sizes.declared_folded(F.col("options"), F.col("variants")),
        description=clean_text_lines(F.col("body_html")),
        is_available=stock.product_override(F.col("product_available"), F.col("variants")),
        original_text=compare_list, sale_text=price_list, discount_text=discount_text,
        price_text=price_list, price_list=price_list, compare_at_list=compare_list)


# --------------------------------------------------------------------------
# discovery


def _discovery_text() -> Column:
    text = F.when(F.col("description").isNotNull(), F.col("description")) \
        .otherwise(F.col("body_html"))
    return clean_text_flat(text, BREAKS_LISTS)


def _discovery_style() -> Column:
    return F.coalesce(F.when(is_blank(F.col("type")), F.col("product_type"))
                      .otherwise(F.col("type")), F.lit(""))


def discovery_collection(t: Tables, runs: Sequence[str] | None) -> DataFrame:
    """Collection rows: pages up to the first empty one (a failed page ends
    the walk but keeps earlier pages), first per id with missing ids all
    kept, in-stock products only, lowest in-stock price, first per URL."""
    p = _first_per_feed_id(feed_scan(t, runs, "discovery", "collection").products, "keep")
    p = p.where(stock.any_variant_truthy(F.col("variants")))
    p = p.withColumn("product_url", urls.product_url_from_handle(F.col("base_url"),
                                                                 F.col("handle")))
    p = _first_per_store_key(p, F.col("product_url"))
    price = pricing.min_available_price(F.col("variants"), lambda v: v["avail_truthy"])
    return _finish(
        p, id=F.col("product_id"), brand=F.col("vendor"), price=price,
        store_link=F.col("source_url"), source_link=urls.feed_url(F.col("source_url")),
        image_url=style.image_discovery(F.col("images_raw"), F.col("featured_image"),
                                        F.col("base_url")),
        style=_discovery_style(),
        collection_name=source_label(F.lit("discovery"), F.col("source_url")),
        sizes=sizes.available_else_declared(F.col("options"), F.col("variants")),
        description=_discovery_text(), is_available=F.lit(True),
        price_text=_money_text(price))


def discovery_sale(t: Tables, runs: Sequence[str] | None) -> DataFrame:
    """Sale rows: product URLs found through the store's seeds joined to
    their cent-priced documents, real markdowns only, first per URL."""
    d = joined_product_docs(_in_runs(t.responses, runs), t.sources)
    cfg = lookup_side(t.sources.select("source_id", F.col("url").alias("source_url"),
                                       "store_rank", "target", "profile"))
    d = d.join(cfg, "source_id").withColumnRenamed("seed_pos", "pos")
    d = d.where(pricing.has_markdown(F.col("variants"), cents=True))
    # written once, as the pick of first rows reads them more than once
    d = _first_per_store_key(persist_table(t.spark, d, "discovery-documents"), F.col("product_url"))
    original, sale, pct = pricing.markdown_pairs(F.col("variants"))
    return _finish(
        d, id=F.col("product_id"), brand=F.col("vendor"),
        original_price=original, sale_price=sale, discount_percent=pct,
        site_url=F.col("source_url"), source_link=F.col("doc_url"),
        image_url=style.image_discovery(F.col("images_raw"), F.col("featured_image"),
                                        F.col("base_url")),
        style=_discovery_style(),
        collection_name=source_label(F.lit("discovery"), F.col("source_url")),
        sizes=sizes.available_else_declared(F.col("options"), F.col("variants")),
        description=_discovery_text(), is_available=F.lit(True),
        original_text=_money_text(original), sale_text=_money_text(sale),
        discount_text=_money_text(pct))


# --------------------------------------------------------------------------
# pinned_variant


def _pinned_style() -> Column:
    return style.style_from_options_or_tags(F.col("options"), F.col("tags"))


def pinned_sale(t: Tables, runs: Sequence[str] | None) -> DataFrame:
    """One sale row per pinned document: the variant its seed URL selects,
    else the price envelope; the seed URL, query kept, is the product URL."""
    d = _in_runs(pinned_documents(t.responses, t.sources), runs)
    d = d.withColumnRenamed("url", "doc_url").withColumn("pos", F.lit(0)) \
         .withColumn("page", F.col("page").cast("int"))
    sel = pricing.selected_variant(F.col("variants"), F.col("wanted_variant"))
    original, sale, pct = pricing.selected_or_envelope(F.col("variants"), F.col("wanted_variant"))
    available = F.when(sel.isNotNull(), stock.variant_in_stock_flag_or_qty(sel)) \
        .otherwise(stock.flag_or_quantity(F.col("variants")))
    return _finish(
        d, id=F.col("product_id"), brand=F.col("vendor"),
        original_price=original, sale_price=sale, discount_percent=pct,
        site_url=F.col("base_url"), source_link=F.col("doc_url"),
        image_url=style.image_pinned(sel, F.col("image"), F.col("images_raw")),
        product_url=F.col("source_url"), style=_pinned_style(),
        collection_name=source_label(F.lit("pinned_variant"), F.col("source_url")),
        sizes=sizes.by_position(F.col("options"), F.col("variants")),
        description=clean_text_flat(F.col("body_html"), BREAKS_BLOCKS),
        is_available=F.coalesce(available, F.lit(False)),
        original_text=_money_text(original), sale_text=_money_text(sale),
        discount_text=_money_text(pct))


def pinned_collection(t: Tables, runs: Sequence[str] | None) -> DataFrame:
    """Collection rows: pages until a short or empty page, first per id,
    in-stock products (flag or quantity) at their lowest in-stock price."""
    p = _first_per_feed_id(feed_scan(t, runs, "pinned_variant", "collection").products, "key")
    p = p.where(stock.flag_or_quantity(F.col("variants")))
    price = pricing.min_available_price(F.col("variants"), stock.variant_in_stock_flag_or_qty)
    collection = F.coalesce(urls.collection_handle(F.col("source_url")), F.lit(""))
    url = F.concat(F.col("base_url"), F.lit("/collections/"), collection, F.lit("/products/"),
                   F.coalesce(strip(F.col("handle")), F.lit("")))
    first_variant = F.try_element_at(F.col("variants"), F.lit(1))
    return _finish(
        p, id=F.col("product_id"), brand=F.col("vendor"), price=price,
        store_link=F.col("source_url"), source_link=urls.feed_url(F.col("source_url")),
        image_url=style.image_pinned(first_variant, F.col("image"), F.col("images_raw")),
        product_url=url, style=_pinned_style(),
        collection_name=source_label(F.lit("pinned_variant"), F.col("source_url")),
        sizes=sizes.by_position(F.col("options"), F.col("variants")),
        description=clean_text_flat(F.col("body_html"), BREAKS_BLOCKS),
        is_available=F.lit(True), price_text=_money_text(price))


# --------------------------------------------------------------------------
# search_api


def search_failures(pages: DataFrame, order: DataFrame) -> DataFrame:
    """(run_id, source_id) whose walk meets a failed page: page 1 landed but
    unusable, or a visited page pointing on to a page that is not usable or
    was never landed."""
    key = ["run_id", "source_id", "page"]
    ok_pages = pages.where("ok").select(*key)
    first_bad = pages.where((F.col("page") == 1) & ~F.col("ok")).select(*feeds.RUN_SOURCE)
    visited = order.join(pages.select(*key, "n_results", "next_page"), key)
    wants = visited.where((F.col("n_results") > 0) & F.col("next_page").isNotNull()
                          & (F.col("next_page") != 0)) \
        .select("run_id", "source_id", F.col("next_page").alias("page"))
    broken = wants.join(ok_pages, key, "left_anti").select(*feeds.RUN_SOURCE)
    return first_bad.unionByName(broken).distinct()


class SearchWalk:
    """Search pages of search_api sources, the order each walk reads them,
    and the (run, store) pairs whose walk met a failed page."""

    def __init__(self, t: Tables, runs: Sequence[str] | None):
        srcs = _profile_sources(t.sources, "search_api")
        responses = t.responses.join(lookup_side(srcs.select("source_id")), "source_id", "left_semi")
        self.sources = srcs
        self.pages = persist_table(t.spark, feeds.search_pages(responses, runs).select(
            "run_id", "store", "source_id", "url", "page", "ok", "n_results", "next_page", "results"),
            "search-pages")
        self.order = feeds.walk_search_pages(self.pages)
        self.failed_stores = _stores_of(search_failures(self.pages, self.order), t)


def search_walk(t: Tables, runs: Sequence[str] | None) -> SearchWalk:
    """The job's one search walk for these runs."""
    return _memo(t, ("search", None if runs is None else tuple(runs)),
                 lambda: SearchWalk(t, runs))


def search_api_failed_stores(t: Tables, runs: Sequence[str] | None) -> DataFrame:
    return search_walk(t, runs).failed_stores


def search_api_rows(t: Tables, runs: Sequence[str] | None) -> DataFrame:
    """Sale and collection rows from walked search results; a failed page
    in any of a store's walks fails the store's run."""
    walk = search_walk(t, runs)
    srcs, pages, order, fails = walk.sources, walk.pages, walk.order, walk.failed_stores
    items = (pages.join(order, ["run_id", "source_id", "page"])
                  .select("run_id", "store", "source_id", "url", "page", "page_seq",
                          F.posexplode(F.coalesce("results", F.array().cast("array<variant>")))
                           .alias("pos", "item")))
    items = items.select("*", *feeds.item_columns(F.col("item"))).drop("item")
    items = items.join(fails.distinct(), ["run_id", "store"], "left_anti")
    items = items.join(feeds.source_lookup(srcs).drop("store"), "source_id")
    items = items.withColumnRenamed("item_id", "product_id")
    missing = F.coalesce(F.col("product_id").isin("0", "") | is_blank(F.col("product_id")),
                         F.lit(True))
    items = items.where(~missing)
    items = dedupe.first_rows(items, ["run_id", "source_id", "product_id"], ["page_seq", "pos"],
                              ROW_ID)
    # Parsed embedded variants and their titles are columns of their own: the
    # entity-decoding UDF cannot sit inside the array lambdas that use them.
    items = items.withColumn("embedded", embedded_variants(F.col("ss_variants"))) \
                 .withColumn("titles", embedded_titles())
    items = enriched_descriptions(items, _in_runs(t.responses, runs))
    original, sale = parse_plain(F.col("msrp")), parse_plain(F.col("price"))
    pct = pricing.msrp_discount(F.col("msrp"), F.col("price"))
    return _finish(
        items.withColumn("page", F.col("page_seq")), id=F.col("product_id"),
        brand=F.col("brand"), title=F.col("name"),
        original_price=original, sale_price=sale, discount_percent=pct, price=sale,
        site_url=F.col("source_url"), store_link=F.col("source_url"),
        source_link=F.col("source_url"), image_url=F.col("imageUrl"), created_at=F.lit(""),
        product_url=urls.absolutize_product(F.col("url_item"), F.col("base_url")),
        style=F.coalesce(F.col("mfield_global_title_type"), F.lit("")),
        collection_name=F.lit("sale"), sizes=sizes.from_titles(F.col("titles")),
        description=F.col("description"),
        is_available=stock.multi_key(F.col("stock_values"), F.col("embedded")),
        original_text=F.coalesce(F.col("msrp"), F.lit("")),
        sale_text=F.coalesce(F.col("price"), F.lit("")), discount_text=_money_text(pct),
        price_text=F.coalesce(F.col("price"), F.lit("")))


# --------------------------------------------------------------------------

BUILDERS = {
    ("multi_collection", "sale"): multi_collection_sale,
    ("discovery", "sale"): discovery_sale,
    ("discovery", "collection"): discovery_collection,
    ("pinned_variant", "sale"): pinned_sale,
    ("pinned_variant", "collection"): pinned_collection,
}
# Profiles whose one builder yields rows of both tables.
BOTH_TABLES = {"strict_list": strict_list_rows, "search_api": search_api_rows}


def fresh_rows(t: Tables, runs: Sequence[str] | None = None,
               profiles: Sequence[str] | None = None) -> DataFrame:
    """Fresh rows of every store table of the given profiles and runs."""
    parts = []
    for (profile, _), build in BUILDERS.items():
        if profiles is None or profile in profiles:
            parts.append(build(t, runs))
    for profile, build in BOTH_TABLES.items():
        if profiles is None or profile in profiles:
            parts.append(build(t, runs))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
