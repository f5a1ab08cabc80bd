"""Jobs across runs: refresh outcome counts, price changes between runs,
distinct-product and discount-quantile estimates, and the replay of every
run over the snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import is_blank, strip
from ..operators import pricing
from ..operators.joins import lookup_side
from ..session import work_dir
from ..sources import feeds, sinks
from ..tables import Tables
from . import products, refresh, store_tables as S


def _multi_stores(t: Tables) -> DataFrame:
    return lookup_side(t.sources.where(F.col("profile") == "multi_collection")
                       .select("store").distinct())


def refresh_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per multi_collection store and run that refreshed it from the stored
    snapshot: fresh rows, previous keys carried, previous keys replaced."""
    t = Tables(spark, data_dir)
    stores = _multi_stores(t)
    runs = (t.responses.where(F.col("kind") == "feed").join(stores, "store", "left_semi")
            .select("store", "run_id").distinct())
    fresh = S.multi_collection_sale(t, None).select("store", "run_id",
                                                    strip(F.col("id")).alias("sid"))
    fresh_counts = fresh.groupBy("store", "run_id").agg(F.count(F.lit(1)).alias("fresh"))
    fresh_ids = fresh.where(~is_blank(F.col("sid"))).distinct()
    prev = refresh.previous_rows(t, "sale").select("store", "merge_key")
    # previous keys are counted once per store, and replaced ones from the fresh
    # side, so no run meets all previous rows of its store
    prev = prev.where(F.col("merge_key").isNotNull())
    stored = prev.groupBy("store").agg(F.count(F.lit(1)).alias("stored"))
    replaced = fresh_ids.join(prev.withColumnRenamed("merge_key", "sid"), ["store", "sid"]) \
        .groupBy("store", "run_id").agg(F.count(F.lit(1)).alias("replaced"))
    out = runs.join(fresh_counts, ["store", "run_id"], "left") \
              .join(replaced, ["store", "run_id"], "left").join(stored, "store", "left") \
              .withColumn("carried", F.coalesce("stored", F.lit(0)) - F.coalesce("replaced", F.lit(0)))
    fresh_n = F.coalesce("fresh", F.lit(0)).cast("bigint")
    carried = F.coalesce("carried", F.lit(0)).cast("bigint")
    return out.select("store", "run_id", fresh_n.alias("fresh"), carried.alias("carried"),
                      F.coalesce("replaced", F.lit(0)).cast("bigint").alias("replaced"),
                      (fresh_n + carried).alias("total"))


def product_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose lowest variant price changed between consecutive runs
    of their store in which they appear. The per-run price is a partial
    aggregate; the lag window holds one product's handful of runs."""
    t = Tables(spark, data_dir)
    p = feeds.usable_feed_products(t.responses)
    _, sale, _ = pricing.envelope(F.col("variants"))
    per_run = (p.select("store", "run_id", strip(F.col("product_id")).alias("product_id"),
                        sale.alias("sale"))
                .where(~is_blank(F.col("product_id")))
                .groupBy("store", "product_id", "run_id").agg(F.min("sale").alias("price")))
    w = Window.partitionBy("store", "product_id").orderBy("run_id")
    changes = (per_run.withColumn("previous_run_id", F.lag("run_id").over(w))
                      .withColumn("previous_price", F.lag("price").over(w)))
    return changes.where(F.col("previous_run_id").isNotNull()
                         & ~F.col("price").eqNullSafe(F.col("previous_price"))) \
        .select("store", "product_id", "run_id", "previous_run_id", "previous_price", "price")


def listed_product_ids(t: Tables) -> DataFrame:
    """(store, run_id, product_id) of every product on usable feed pages,
    search pages and product documents."""
    feed = feeds.usable_feed_products(t.responses).select("store", "run_id", "product_id")
    search = feeds.usable_search_items(t.responses).select(
        "store", "run_id", F.col("item_id").alias("product_id"))
    docs = feeds.product_docs(t.responses).select("store", "run_id", "product_id")
    ids = feed.unionByName(search).unionByName(docs)
    return ids.where(~is_blank(F.col("product_id")))


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate (1% relative standard deviation) of distinct
    product ids per store and run; sketches merge map-side."""
    t = Tables(spark, data_dir)
    ids = listed_product_ids(t)
    return ids.groupBy("store", "run_id").agg(
        F.approx_count_distinct("product_id", rsd=0.01).cast("bigint").alias("distinct_products"))


def discount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of envelope discounts per store and run,
    from mergeable quantile sketches (rank error below 0.01%)."""
    t = Tables(spark, data_dir)
    p = feeds.usable_feed_products(t.responses)
    _, _, pct = pricing.envelope(F.col("variants"))
    d = p.select("store", "run_id", pct.alias("d")).where(F.col("d").isNotNull())
    q = F.percentile_approx("d", [0.5, 0.9], 10000)
    agg = d.groupBy("store", "run_id").agg(q.alias("q"), F.count(F.lit(1)).alias("n"))
    return agg.select("store", "run_id", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      "n")


# --------------------------------------------------------------------------
# Replay

REPLAY_COLUMNS = ("store", "id", "product_url", "merge_key", "sale_price", "original_price",
                  "discount_percent", "is_available", "last_fresh_run", "generation")


def replay_runs(spark: SparkSession, t: Tables, root: str) -> DataFrame:
    """Apply the multi_collection sale refresh of every run, in run order,
    starting from the stored sale tabs. Each run's table is written as a
    snapshot version and read back as the next run's previous table, which
    also cuts the lineage."""
    stores = _multi_stores(t)
    table = refresh.previous_rows(t, "sale").join(stores, "store", "left_semi").select(
        "store", "id", "product_url", "merge_key", "sale_price", "original_price",
        "discount_percent", "is_available", F.lit(None).cast("string").alias("last_fresh_run"),
        F.lit(0).alias("generation"), refresh.nowhere())
    runs = [r[0] for r in t.responses.where(F.col("kind") == "feed")
            .join(stores, "store", "left_semi").select("run_id").distinct()
            .orderBy("run_id").collect()]
    # Fresh rows of every run are built in one pass and written once; each
    # run of the replay reads its own slice.
    all_fresh = refresh.persist(spark, S.multi_collection_sale(t, None), "replay-fresh")
    for run in runs:
        fresh = all_fresh.where(F.col("run_id") == run).select(
            "store", "id", "product_url",
            refresh.merge_key(F.col("id"), F.col("product_url")).alias("merge_key"),
            "sale_price", "original_price", "discount_percent", "is_available",
            F.lit(run).alias("last_fresh_run"), F.lit(0).alias("generation"), refresh.place())
        refreshed = refresh.stores_in_run(t, run, "multi_collection")
        previous = refresh.last_per_key(table.join(refreshed, "store", "left_semi"),
                                        ["store", "merge_key"])
        fresh_keys = fresh.where(F.col("merge_key").isNotNull()) \
            .select("store", "merge_key").distinct()
        carried = previous.join(fresh_keys, ["store", "merge_key"], "left_anti") \
            .withColumn("generation", F.col("generation") + 1)
        untouched = table.join(refreshed, "store", "left_anti")
        table_next = fresh.unionByName(carried).unionByName(untouched)
        sinks.write_snapshot_version(table_next, root, version=run)
        table = sinks.read_latest(spark, root)
    return table


def replay_refresh_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    final = replay_runs(spark, t, work_dir(spark, "replay"))
    return final.select("store", strip(F.coalesce("id", F.lit(""))).alias("id"), "sale_price",
                        "original_price", "discount_percent", "is_available", "last_fresh_run",
                        "generation")


# DuckDB SQL stating the price changes: per store and stripped product id, the
# lowest parsable price over the product's usable feed rows of each run, and
# the runs where it differs from the product's previous run.
PRODUCT_PRICE_CHANGES_SQL = products._FEED_PRODUCTS_SQL + f"""
, ids AS (SELECT store, run_id,
                 regexp_replace(json_extract_string(product, '$.id'),
                                '^{products._WS_SQL.format()}+|{products._WS_SQL.format()}+$',
                                '', 'g') AS product_id,
                 list_min(list_transform(variants, lambda x: {products._UNIT_SQL.format(
                     x="json_extract_string(x, '$.price')")})) AS sale
          FROM v),
per_run AS (SELECT store, product_id, run_id, min(sale) AS price FROM ids
            WHERE product_id IS NOT NULL AND product_id <> '' GROUP BY ALL),
c AS (SELECT *, lag(run_id) OVER w AS previous_run_id, lag(price) OVER w AS previous_price
      FROM per_run WINDOW w AS (PARTITION BY store, product_id ORDER BY run_id))
SELECT store, product_id, run_id, previous_run_id, previous_price, price FROM c
WHERE previous_run_id IS NOT NULL AND price IS DISTINCT FROM previous_price
"""
