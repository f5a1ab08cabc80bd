"""Scans of landed payloads into flat rows: feed products, search results,
product documents and embedded variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import loose as L
from ..sources import feeds, landed
from ..sources.embedded import embedded_variants
from ..tables import Tables


def scan_paged_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per product on the feed pages each source's walk reads."""
    t = Tables(spark, data_dir)
    p = feeds.scanned_feed_products(t.responses, t.sources)
    return p.select("run_id", "source_id", "page", "pos", "product_id", "handle", "title",
                    F.size("variants").alias("n_variants"))


def scan_search_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per result on the search pages each walk reads."""
    t = Tables(spark, data_dir)
    s = feeds.scanned_search_items(t.responses)
    return s.select("run_id", "source_id", "page_seq", "page", "pos", "item_id", "name")


def scan_product_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One product per usable document, cents (.js) or units (.json)."""
    t = Tables(spark, data_dir)
    d = landed.one_per_url(feeds.product_docs(t.responses))
    return d.select("run_id", "url", "unit", "product_id", "handle",
                    F.size("variants").alias("n_variants"))


def json_text(v) -> F.Column:
    """A JSON value as text: a string's content, other values as JSON shows
    them (true, false, numbers, null); NULL when absent."""
    return F.when(L.kind(v) == "STRING", F.try_variant_get(v, "$", "string")) \
        .otherwise(F.to_json(v))


def scan_embedded_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per variant embedded in the items of usable search pages."""
    t = Tables(spark, data_dir)
    items = feeds.usable_search_items(t.responses)
    rows = items.select("run_id", "source_id", "page", F.col("pos").alias("item_pos"),
                        F.posexplode(embedded_variants(F.col("ss_variants")))
                         .alias("variant_pos", "v"))
    return rows.select("run_id", "source_id", "page", "item_pos", "variant_pos",
                       F.try_variant_get("v", "$.title", "string").alias("title"),
                       json_text(F.try_variant_get("v", "$.available", "variant"))
                        .alias("available_json"))
