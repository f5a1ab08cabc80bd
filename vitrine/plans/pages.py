"""Jobs over landed HTML: product page text and descriptions, search page
links, and the discovery of product URLs from a store's seeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import loose as L
from ..functions import urls
from ..operators import pages
from ..operators.joins import lookup_side
from ..sources.products import PRODUCT_COLUMN_NAMES
from ..sources import feeds, landed
from ..tables import Tables


def _product_pages(spark, data_dir):
    t = Tables(spark, data_dir)
    return landed.one_per_url(landed.final_tries(t.responses, kinds=["product_page"])
                              .where(landed.is_ok() & F.col("body").isNotNull()))


def extract_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return _product_pages(spark, data_dir).select(
        "run_id", "url", pages.page_text("body").alias("text"))


def extract_page_description(spark: SparkSession, data_dir: str) -> DataFrame:
    return _product_pages(spark, data_dir).select(
        "run_id", "url", pages.page_description("body").alias("description"))


def extract_jsonld_description(spark: SparkSession, data_dir: str) -> DataFrame:
    return _product_pages(spark, data_dir).select(
        "run_id", "url", pages.jsonld_description("body").alias("description"))


def page_links(responses: DataFrame, sources: DataFrame) -> DataFrame:
    """Canonical product links of each usable search page, in order.

    Every landed search page is parsed where it is read, before the final-try
    shuffle, so the shuffle carries short link lists instead of HTML and
    the parsing spreads over the scan's tasks, as does the work on the links.
    A re-landed copy is parsed twice; failed tries have no body and cost nothing.
    """
    origins = lookup_side(sources.select("source_id", "base_url").distinct())
    raw = (responses.where(F.col("kind") == "search_page")
                    .withColumn("hrefs", pages.product_hrefs("body"))
                    .drop("body")
                    .join(origins, "source_id")
                    .withColumn("links", pages.canonical_links(F.col("hrefs"), F.col("base_url")))
                    .drop("hrefs", "base_url"))
    return (landed.final_tries(raw)
            .where(landed.is_ok())
            .drop("store")
            .join(feeds.source_lookup(sources), "source_id"))


def extract_product_links(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    p = page_links(t.responses, t.sources)
    return p.select("run_id", "source_id",
                    F.posexplode("links").alias("link_rank", "product_url")) \
            .withColumn("link_rank", F.col("link_rank") + 1)


def canonical_product_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct (store, href) of anchors on usable search pages, with its
    canonical product URL and document URL."""
    t = Tables(spark, data_dir)
    sp = (landed.final_tries(t.responses, kinds=["search_page"])
          .where(landed.is_ok() & F.col("body").isNotNull()))
    anchors = (sp.select("store", F.explode(pages.anchor_hrefs("body")).alias("href"))
                 .distinct())
    stores = lookup_side(t.sources.select("store", "base_url").distinct())
    a = anchors.join(stores, "store")
    canon = urls.canonical_product_url(pages.resolve_href(F.col("href"), F.col("base_url")),
                                       F.col("base_url"))
    return a.select("store", "href", canon.alias("product_url"),
                    F.when(canon.isNotNull(), F.concat(canon, F.lit(".js"))).alias("js_url"))


def discovered_products(responses: DataFrame, sources: DataFrame) -> DataFrame:
    """Product URLs found through discovery stores' sale seeds, each credited
    to the first seed (source_rank, then link order) that found it.

    Search seeds expand to their page's links; product seeds stand for their
    canonical URL; other seeds give nothing. The first-seed pick is a window
    partitioned by (run, store, URL), so no store is gathered in one task.
    """
    cfg = feeds.source_lookup(sources)
    seeds = cfg.where((F.col("profile") == "discovery") & (F.col("target") == "sale"))
    cls = urls.classify(F.col("source_url"))
    links = page_links(responses, sources).where(
        (F.col("profile") == "discovery") & (F.col("target") == "sale")
        & (urls.classify(F.col("source_url")) == "search"))
    from_search = links.select("run_id", "store", "source_id", "source_rank", "base_url",
                               "image_prefix", "page",
                               F.posexplode("links").alias("seed_pos", "product_url"))
    runs = responses.select("run_id", "store").distinct()
    product_seeds = (seeds.where(cls == "product")
                     .join(runs, "store")
                     .select("run_id", "store", "source_id", "source_rank", "base_url",
                             "image_prefix", F.lit(1).alias("page"), F.lit(0).alias("seed_pos"),
                             urls.canonical_product_url(F.col("source_url"), F.col("base_url"))
                              .alias("product_url"))
                     .where(F.col("product_url").isNotNull()))
    found = from_search.unionByName(product_seeds)
    first = Window.partitionBy("run_id", "store", "product_url").orderBy(
        "source_rank", "page", "seed_pos")
    return (found.withColumn("_rn", F.row_number().over(first))
                 .where(F.col("_rn") == 1).drop("_rn"))


def discover_products(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    d = discovered_products(t.responses, t.sources)
    return d.select("run_id", "store", "product_url", "source_id", "seed_pos")


def joined_product_docs(responses: DataFrame, sources: DataFrame) -> DataFrame:
    """Discovered URLs with their landed .js document (final try, status 200,
    valid non-empty JSON); URLs without one drop out."""
    d = discovered_products(responses, sources)
    return with_cent_docs(d, responses, sources, PRODUCT_COLUMN_NAMES)


def with_cent_docs(found: DataFrame, responses: DataFrame, sources: DataFrame,
                   columns=("product_id",), how: str = "inner") -> DataFrame:
    """Discovered URLs with one usable document each. Several sources of a
    store may have fetched it: the crediting source's own request comes
    first, then the others by their rank."""
    ranks = lookup_side(sources.select(F.col("source_id").alias("doc_source"),
                                       F.col("source_rank").alias("doc_rank")))
    docs = usable_cent_docs(responses, columns).join(ranks, "doc_source", "left")
    joined = found.withColumn("doc_url", F.concat("product_url", F.lit(".js"))).join(
        docs, ["run_id", "doc_url"], how)
    own = F.col("doc_source").eqNullSafe(F.col("source_id"))
    first = Window.partitionBy("run_id", "store", "product_url").orderBy(
        own.desc(), "doc_rank", "doc_source")
    return (joined.withColumn("_rn", F.row_number().over(first)).where("_rn = 1")
                  .drop("_rn", "doc_source", "doc_rank"))


def usable_cent_docs(responses: DataFrame, columns=("product_id",)) -> DataFrame:
    """Cent-priced product documents (final try, status 200, valid and
    non-empty JSON), keyed by (run_id, doc_url, doc_source)."""
    docs = feeds.product_docs(responses).where(F.col("unit") == "cents") \
        .where(F.coalesce(F.size(L.get(F.col("doc"), "$", "map<string,variant>")), F.lit(-1)) != 0)
    return docs.select("run_id", F.col("url").alias("doc_url"),
                       F.col("source_id").alias("doc_source"), "unit", *columns)


def join_product_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    j = joined_product_docs(t.responses, t.sources)
    return j.select("run_id", "store", "product_url", "source_id", "product_id")
