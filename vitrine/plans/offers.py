"""What stores ask for their products: a price history kept from the stream of
landed responses, prices compared between stores, and published products that
their store no longer lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import loose as L
from ..functions import urls
from ..functions.money import parse_units, percent_off
from ..functions.text import is_blank, strip
from ..session import work_dir
from ..sources import feeds, landed
from ..sources import grid as G
from ..streaming import landed as stream
from ..tables import Tables

# --------------------------------------------------------------------------
# Price history


def _product_offer(product: Column, cents: bool = False) -> Column:
    """Id, lowest price and highest compare-at price of a product object."""
    variants = F.coalesce(L.variant_array(product, "$.variants"), F.array().cast("array<variant>"))
    price = lambda name: F.transform(
        variants, lambda v: parse_units(L.get(v, f"$.{name}")) / F.lit(100.0 if cents else 1.0))
    return F.struct(strip(L.get(product, "$.id")).alias("product_id"),
                    F.array_min(price("price")).alias("sale_price"),
                    F.array_max(price("compare_at_price")).alias("original_price"))


def _result_offer(item: Column) -> Column:
    return F.struct(strip(L.get(item, "$.id")).alias("product_id"),
                    parse_units(L.get(item, "$.price")).alias("sale_price"),
                    parse_units(L.get(item, "$.msrp")).alias("original_price"))


def response_offers(responses: DataFrame) -> DataFrame:
    """Landed rows of feeds, searches and product documents with their ``offers``
    in place of the body. Failed tries have none, but still count as tries."""
    rows = responses.where(F.col("kind").isin(*landed.JSON_KINDS)).withColumn(
        "doc", F.when(landed.is_ok(), F.try_parse_json("body")))
    doc, product = F.col("doc"), L.get(F.col("doc"), "$.product", "variant")
    offers = (F.when(F.col("kind") == "feed", F.transform(L.variant_array(doc, "$.products"), lambda p: _product_offer(p)))
              .when(F.col("kind") == "search", F.transform(L.variant_array(doc, "$.results"), _result_offer))
              .when(product.isNotNull(), F.array(_product_offer(product)))
              .when(doc.isNotNull(), F.array(_product_offer(doc, cents=True))))
    return rows.select(*landed.REQUEST_KEY, "store", "attempt", "response_id", offers.alias("offers"))


def offers_per_run(tries: DataFrame) -> DataFrame:
    """Lowest price and highest compare-at price of each product in each run. Ids that are missing,
    blank or 0 name no product."""
    return (tries.select("store", "run_id", F.inline("offers"))
            .where(~is_blank(F.col("product_id")) & (F.col("product_id") != "0"))
            .groupBy("store", "product_id", "run_id")
            .agg(F.min("sale_price").alias("sale_price"), F.max("original_price").alias("original_price")))


def offer_history(tries: DataFrame) -> DataFrame:
    """One row per stretch of runs in which a product kept its prices. A run
    without the product does not end a stretch."""
    per_run = offers_per_run(tries)
    runs = Window.partitionBy("store", "product_id").orderBy("run_id")
    same = F.lag("run_id").over(runs).isNotNull()
    for price in ("sale_price", "original_price"):
        same = same & F.col(price).eqNullSafe(F.lag(price).over(runs))
    return (per_run.withColumn("starts", (~same).cast("int"))
            .withColumn("version", F.sum("starts").over(runs).cast("int"))
            .groupBy("store", "product_id", "version")
            .agg(F.min("run_id").alias("from_run"), F.max("run_id").alias("last_run"),
                 F.count("*").alias("runs"), F.min("sale_price").alias("sale_price"),
                 F.min("original_price").alias("original_price")))


def track_offer_history(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The price history of every product after all responses landed so far.

    The stream appends the offers of new responses to a log under ``root`` and
    notes there how far it came, so a later start with the same ``root`` reads only
    what is new. Late tries correct past versions. Without ``root``, the history
    starts afresh.
    """
    t = Tables(spark, data_dir)
    root = (root or work_dir(spark, "offer-history")).rstrip("/")
    query = stream.start_final_try_stream(
        spark, f"{t.data_dir}/landed_responses.parquet", t.responses.schema, f"{root}/offers", f"{root}/progress",
        writer=lambda table: stream.append_best_tries(table, response_offers))
    query.awaitTermination()
    return offer_history(stream.best_tries(spark.read.parquet(f"{root}/offers").drop("batch")))


# --------------------------------------------------------------------------
# Published tables


def _published(t: Tables, target: str) -> DataFrame:
    """Stored rows of a table kind with their merge key and store."""
    price = "sale_price" if target == "sale" else "price"
    return (G.wide_rows(t.grid, target).withColumn("merge_key", G.merge_key(target))
            .join(G.store_names(t.sources), "sheet_name")
            .select("tab", "row_no", "merge_key", "store", "store_rank", "brand", "title",
                    F.col(price).alias("price_text")))


def compare_store_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items that at least two stores price, with the cheapest store.

    Rows are the same item if brand and title are equal without outer spaces and
    letter case. Of a product's rows in a tab only the last counts. A cell may list
    several prices, of which the lowest counts. Ties go to the store that comes
    first in precedence.
    """
    t = Tables(spark, data_dir)
    rows = _published(t, "sale").unionByName(_published(t, "collection"))
    row = F.struct("store", "store_rank", "brand", "title", "price_text")
    last = (rows.where("merge_key is not null").groupBy("tab", "merge_key")
            .agg(F.max_by(row, "row_no").alias("row")).select("row.*"))
    price = F.array_min(F.transform(F.split("price_text", r" \| "), parse_units))
    priced = last.unionByName(rows.where("merge_key is null").select(*last.columns)).select(
        "store", "store_rank", F.lower(strip(F.col("brand"))).alias("brand"),
        F.lower(strip(F.col("title"))).alias("title"), price.alias("price")).where(
        "brand <> '' and title <> '' and price is not null")
    by_store = priced.groupBy("brand", "title", "store").agg(
        F.min("store_rank").alias("store_rank"), F.min("price").alias("low"), F.max("price").alias("high"))
    return by_store.groupBy("brand", "title").agg(
        F.count("*").alias("stores"), F.min("low").alias("lowest_price"), F.max("high").alias("highest_price"),
        F.min_by("store", F.struct("low", "store_rank", "store")).alias("cheapest_store")).where("stores > 1")


def listed_keys(t: Tables) -> DataFrame:
    """``store, merge_key, last_listed_run``: the latest run that lists a product
    under each of its keys, its id and its URL."""
    product_url = F.concat("base_url", F.lit("/products/"), strip(F.col("handle")))
    docs = feeds.product_docs(t.responses).join(
        feeds.source_lookup(t.sources).select("source_id", "base_url"), "source_id")
    parts = [rows.select("store", "run_id", F.array(strip(F.col("product_id")), product_url).alias("keys"))
             for rows in (feeds.usable_feed_products(t.responses, t.sources), docs)]
    items = feeds.usable_search_items(t.responses, t.sources)
    parts.append(items.select("store", "run_id", F.array(
        strip(F.col("item_id")), urls.absolutize_product(F.col("url_item"), F.col("base_url"))).alias("keys")))
    every = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return (every.select("store", "run_id", F.explode("keys").alias("merge_key")).where("merge_key <> ''")
            .groupBy("store", "merge_key").agg(F.max("run_id").alias("last_listed_run")))


def find_delisted_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published products that the latest run of their store doesn't list.

    ``certain`` is false if that run has a failed request that could have listed
    the product. Stores without any landed run are left out.
    """
    t = Tables(spark, data_dir)
    keys = _published(t, "sale").unionByName(_published(t, "collection")).where(
        "merge_key is not null").select("tab", "store", "merge_key").distinct()
    latest = t.responses.groupBy("store").agg(F.max("run_id").alias("latest_run"))
    thin = t.responses.where("kind <> 'product_page'").select(
        *landed.REQUEST_KEY, "store", "attempt", "response_id", landed.failure_reason().isNotNull().alias("failed"))
    failed = stream.best_tries(thin).where("failed").select("store", F.col("run_id").alias("latest_run")).distinct()
    runs = latest.join(failed.withColumn("failed", F.lit(True)), ["store", "latest_run"], "left").select(
        "store", "latest_run", F.col("failed").isNull().alias("certain"))
    return (keys.join(runs, "store").join(listed_keys(t), ["store", "merge_key"], "left")
            .where("last_listed_run is null or last_listed_run < latest_run")
            .select("tab", "merge_key", "store", "latest_run", "last_listed_run", "certain"))


# --------------------------------------------------------------------------
# Markdowns


def verify_markdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that their store's latest run shows as marked down, with the prices asked for them
    in earlier runs.

    ``claimed_discount`` follows from the original price that the store names, ``real_discount``
    from the lowest price it asked before. ``ever_asked`` tells whether any earlier price reached
    the original price. Products without an earlier price have NULLs there.
    """
    t = Tables(spark, data_dir)
    asked = offers_per_run(stream.best_tries(response_offers(t.responses)))
    latest = t.responses.groupBy("store").agg(F.max("run_id").alias("latest_run"))
    now, before = F.col("run_id") == F.col("latest_run"), F.when(F.col("run_id") < F.col("latest_run"), F.col("sale_price"))
    priced = asked.join(latest, "store").groupBy("store", "product_id", F.col("latest_run").alias("run_id")).agg(
        F.max(F.when(now, F.col("original_price"))).alias("original_price"),
        F.max(F.when(now, F.col("sale_price"))).alias("sale_price"),
        F.min(before).alias("lowest_before"), F.max(before).alias("highest_before"))
    discount = lambda price: F.when(F.col(price) != 0, percent_off(F.col(price), F.col("sale_price")))
    return priced.where("sale_price < original_price").select(
        "store", "product_id", "run_id", "original_price", "sale_price", "lowest_before", "highest_before",
        discount("original_price").alias("claimed_discount"), discount("lowest_before").alias("real_discount"),
        (F.col("highest_before") >= F.col("original_price")).alias("ever_asked"))
