"""Sheet reading, merges, dedupes, feed stop rules, partition independence,
plan shape and the restartable final-try stream. Rows are made up for the
test unless read from the sample tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from vitrine.operators import dedupe, snapshots
from vitrine.plans import crawl, products
from vitrine.sources import feeds, landed
from vitrine.sources import grid as G

SOURCES_SCHEMA = ("source_id string, store string, store_rank int, profile string, "
                  "target string, source_rank int, url string, base_url string, "
                  "image_prefix string")


def test_header_last_position_and_short_rows(spark):
    grid = spark.createDataFrame([("X_sale_sheet", 0, ["a", "b", "a"]),
                                  ("X_sale_sheet", 1, ["1", "2"]),
                                  ("Y_sale_sheet", 0, ["a"])],
                                 "tab string, row_no int, cells array<string>")
    got = {(r.name, r.value) for r in G.long_cells(grid).collect()}
    assert got == {("a", ""), ("b", "2")}


def test_merge_keeps_fresh_and_latest_previous(spark):
    prev_rows = spark.createDataFrame(
        [("s", "1", "old", 1), ("s", "2", "a", 2), ("s", "3", "c", 3), ("s", "2", "b", 4),
         ("s", None, "keyless", 5)], "store string, merge_key string, val string, row_no int")
    prev = snapshots.latest_per_key(prev_rows, ["store"], "merge_key", "row_no", ["val"])
    fresh = spark.createDataFrame([("s", "1", "new")], "store string, merge_key string, val string")
    out = snapshots.merge_over_previous(fresh, prev.select("store", "merge_key", "val"), ["store"])
    assert sorted((r.merge_key, r.val) for r in out.collect()) == [
        ("1", "new"), ("2", "b"), ("3", "c")]
    positions = {r.merge_key: r.position for r in prev.collect()}
    assert positions == {"1": 1, "2": 2, "3": 3}


def test_tiered_dedupe_does_not_canonicalise_urls(spark):
    rows = spark.createDataFrame(
        [(1, "/P/a", "", "", ""), (2, "/p/A", "", "", ""), (3, "/p/a?variant=1", "", "", "")],
        "row_no int, product_url string, Id string, brand string, title string")
    kept = snapshots.combine(rows, ["product_url", "Id", "brand", "title"], "Id", ["row_no"])
    assert sorted(r.row_no for r in kept.collect()) == [1, 3]


def test_blank_rows_dropped(spark):
    rows = spark.createDataFrame([(1, " ", " "), (2, "", "x")], "row_no int, a string, b string")
    assert [r.row_no for r in snapshots.drop_blank_rows(rows, ["a", "b"]).collect()] == [2]


def test_page_stop_rules(spark):
    sizes = [2, 1, 2, 0, 2]
    sources = spark.createDataFrame(
        [("short", "s", 1, "strict_list", "sale", 1, "u", "b", "p"),
         ("empty", "s", 1, "multi_collection", "sale", 2, "u", "b", "p")], SOURCES_SCHEMA)
    pages = spark.createDataFrame(
        [("r", src, i + 1, True, n) for src in ("short", "empty") for i, n in enumerate(sizes)],
        "run_id string, source_id string, page int, ok boolean, n_products int")
    stops = {r.source_id: r.last_page for r in feeds.page_stops(pages, sources, 2).collect()}
    read = {src: sum(sizes[:last]) for src, last in stops.items()}
    assert read == {"short": 3, "empty": 5}


def test_failed_page_before_stop(spark):
    sources = spark.createDataFrame(
        [("m", "s", 1, "multi_collection", "sale", 1, "u", "b", "p")], SOURCES_SCHEMA)
    pages = spark.createDataFrame([("r", "m", 1, True, 250), ("r", "m", 2, False, 0)],
                                  "run_id string, source_id string, page int, ok boolean, "
                                  "n_products int")
    row = feeds.page_stops(pages, sources).first()
    assert row.last_page == 1 and row.failed_before_stop


def test_first_per_key_ignores_partitioning(spark):
    df = spark.range(2000).select((F.col("id") % 7).alias("k"), F.col("id").alias("o"),
                                  (F.col("id") * 3).alias("v"))
    a = dedupe.first_per_key(df.repartition(1), ["k"], ["o"])
    b = dedupe.first_per_key(df.repartition(13, "v"), ["k"], ["o"])
    assert sorted(a.collect()) == sorted(b.collect())
    assert sorted(r.o for r in a.collect()) == list(range(7))


def test_price_and_stock_plans_stay_in_the_jvm(spark, sample_dir):
    for job in (products.price_envelope, products.stock_any_variant,
                products.sizes_declared_exact, products.price_distinct_lists):
        plan = job(spark, sample_dir)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan


def test_final_tries_one_row_per_request(spark, sample_dir):
    df = crawl.final_tries(spark, sample_dir)
    assert df.count() == df.select(*landed.REQUEST_KEY).distinct().count()


def test_search_walk_follows_pointers_and_stops_on_cycles(spark):
    # page 1 points to 3, page 3 back to 1; page 2 is landed but never named
    pages = spark.createDataFrame(
        [("r", "s", 1, True, 5, 3), ("r", "s", 3, True, 5, 1), ("r", "s", 2, True, 5, 4),
         ("r", "t", 1, True, 5, 2), ("r", "t", 2, True, 5, 3), ("r", "t", 3, True, 5, 4),
         ("r", "t", 4, True, 0, 5), ("r", "t", 5, True, 5, 0)],
        "run_id string, source_id string, page int, ok boolean, n_results int, next_page int")
    got = sorted((r.source_id, r.page, r.page_seq)
                 for r in feeds.walk_search_pages(pages).collect())
    assert got == [("s", 1, 1), ("s", 3, 2),
                   ("t", 1, 1), ("t", 2, 2), ("t", 3, 3), ("t", 4, 4)]
