"""Feed-level jobs: first product per id, per-feed limits, the union of a
store's collections, first row per store-table key, the snapshot upsert, and
the new images a refresh stores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import loose as L
from ..functions import urls
from ..functions.text import is_blank, strip
from ..operators import assets, dedupe, stock
from ..session import work_dir
from ..sources import feeds
from ..sources.asset_store import AssetStore
from ..tables import Tables
from . import refresh, store_tables as S
from .pages import discovered_products, with_cent_docs

OUT = ["run_id", "source_id", "page", "pos", "product_id"]


def listed_ids(t: Tables, runs: Sequence[str] | None = None) -> DataFrame:
    """The products on the pages that each feed walk reads, as ids: ``run_id, source_id, page, pos,
    product_id, in_stock`` and their source's columns.

    Every landed page is parsed once, into a thin table of ids that also tells where its walk stops.
    """
    pages = feeds.feed_pages(t.responses, runs)
    product = F.col("product")
    rows = pages.select("run_id", "source_id", "page", "ok", "n_products", F.posexplode_outer("products").alias("pos", "product"))
    ids = S.persist_table(t.spark, rows.select(
        *[c for c in rows.columns if c != "product"], L.get(product, "$.id").alias("product_id"),
        stock.lists_available_variant(product).alias("in_stock")), "listed-ids")
    # a page without products has one row, without a position
    stops = feeds.page_stops(ids.where("coalesce(pos, 0) = 0"), t.sources)
    return (ids.where("pos is not null").drop("ok", "n_products").join(stops, feeds.RUN_SOURCE)
            .where("page <= last_page").join(feeds.source_lookup(t.sources), "source_id"))


def deduped_feed_products(t: Tables, runs=None) -> DataFrame:
    """First product per id within each (run, source), by profile rule:
    discovery keeps every product with a missing id, search_api drops them,
    the others treat each missing form as one key. multi_collection feeds
    filtered for availability drop sold-out products first."""
    p = listed_ids(t, runs).where("profile <> 'search_api'")
    filtered = (F.col("profile") == "multi_collection") \
        & F.col("source_url").contains("filter.v.availability=1")
    p = p.where(~filtered | F.col("in_stock"))
    keep_missing = S._first_per_feed_id(p.where(F.col("profile") == "discovery"), "keep")
    keyed = S._first_per_feed_id(p.where(F.col("profile") != "discovery"), "key")
    cols = [*OUT, "store", "profile", "target", "source_rank"]
    return keep_missing.select(*cols).unionByName(keyed.select(*cols))


def deduped_search_items(t: Tables, runs=None) -> DataFrame:
    """search_api results in walk order, missing ids dropped, first per id."""
    items = feeds.scanned_search_items(t.responses, t.sources, runs) \
        .withColumnRenamed("item_id", "product_id")
    missing = F.coalesce(F.col("product_id").isin("0", "") | is_blank(F.col("product_id")),
                         F.lit(True))
    items = items.where((F.col("profile") == "search_api") & ~missing)
    return dedupe.first_rows(items, ["run_id", "source_id", "product_id"], ["page_seq", "pos"],
                             S.ROW_ID)


def dedupe_feed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    feed = deduped_feed_products(t).select(*OUT)
    search = deduped_search_items(t).select(*OUT)
    return feed.unionByName(search)


def first_n(df: DataFrame, partition: Sequence[str], order: Sequence[str],
            n: int | None) -> DataFrame:
    """The first ``n`` rows per partition (all when ``n`` is None). Spark
    plans ``row_number() <= n`` as a group limit that cuts every partition to
    ``n`` rows per group before the shuffle."""
    if n is None:
        return df
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def limited_products(t: Tables, n: int | None = 30, runs=None) -> DataFrame:
    """First ``n`` deduplicated products of each feed (the multi_collection
    stock filter already applied); for discovery sale seeds, the first ``n``
    discovered product URLs of each store across all its seeds."""
    feed = first_n(deduped_feed_products(t, runs), ["run_id", "source_id"], ["page", "pos"], n)
    search = first_n(deduped_search_items(t, runs), ["run_id", "source_id"],
                     ["page_seq", "pos"], n)
    responses = S._in_runs(t.responses, runs)
    found = discovered_products(responses, t.sources)
    found = first_n(found, ["run_id", "store"], ["source_rank", "page", "seed_pos"], n)
    found = (with_cent_docs(found, responses, t.sources, how="left")
                  .select("run_id", "source_id", "page", F.col("seed_pos").alias("pos"),
                          "product_id"))
    return feed.select(*OUT).unionByName(search.select(*OUT)).unionByName(found)


def limit_per_collection(spark: SparkSession, data_dir: str, n: int | None = 30) -> DataFrame:
    return limited_products(Tables(spark, data_dir), n)


def union_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each multi_collection store's products in the first collection that
    kept them."""
    t = Tables(spark, data_dir)
    p = S._first_per_store_key(S.multi_collection_kept(t, None), F.col("product_id"))
    return p.select("run_id", "store", "product_id", "source_id",
                    urls.collection_handle(F.col("source_url")).alias("collection"))


def dedupe_keep_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fresh rows kept by the first-per-key pick of discovery tables (key:
    product URL) and multi_collection sale tables (key: id)."""
    t = Tables(spark, data_dir)
    disc = S.discovery_sale(t, None).unionByName(S.discovery_collection(t, None)) \
        .withColumn("dedupe_key", strip(F.col("product_url")))
    multi = S.multi_collection_sale(t, None).withColumn("dedupe_key", strip(F.col("id")))
    return disc.unionByName(multi).select("run_id", "store", "target", "source_id", "page",
                                          "pos", "dedupe_key")


def merge_snapshot(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """multi_collection sale rows of ``run_id`` (default: the latest run of
    such stores) over the stores' previous rows."""
    t = Tables(spark, data_dir)
    run = run_id or refresh.latest_run(t, "multi_collection")
    fresh = S.multi_collection_sale(t, [run])
    m = refresh.merged(t, fresh.withColumn("image", F.lit("")), "sale",
                       refresh.stores_in_run(t, run, "multi_collection"))
    return m.select("store", "merge_key",
                    F.when(F.col("generation") == 0, "fresh").otherwise("previous")
                     .alias("origin"), "sale_price")


def store_new_assets(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Image files of the fresh rows of every run, added to the asset store under
    ``root`` unless their name is taken. Lists the files that this call added.

    A new store starts with the files of ``stored_assets``. With a lasting
    ``root``, each call adds to what the calls before it left there.
    """
    t = Tables(spark, data_dir)
    store = AssetStore(spark, root or work_dir(spark, "asset-store"))
    if store.files().isEmpty():
        store.append(t.assets)
    order = ["store_rank", "run_id", "target", "source_rank", "page", "pos"]
    shown = refresh.persist(spark, refresh.with_images(t, S.fresh_rows(t)).where("image <> ''").select(
        "image", "image_url", "first_ok_download_id", *order), "shown-images")
    stored = store.stored_among(shown.select(F.col("image").alias("name")).distinct())
    new = refresh.persist(spark, assets.new_assets(shown, t.downloads, stored, order), "new-images")
    store.append(new)
    return new.select("name", "mime_type", F.length("content").cast("bigint").alias("content_length"))
