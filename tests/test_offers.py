"""Price history, prices between stores and delisted products, over small landed
and stored tables made up for the test."""

from __future__ import annotations

import json

import pytest

from vitrine.plans import offers

SOURCE = ("source_id string, store string, store_rank int, profile string, target string, source_rank int, "
          "url string, base_url string, image_prefix string")
RESPONSE = ("response_id long, run_id string, store string, source_id string, kind string, url string, page int, "
            "attempt int, status int, body string, fetched_at timestamp, landed_at timestamp")


def feed(*products):
    return json.dumps({"products": [{"id": i, "handle": f"h{i}", "variants": [
        {"price": p, "compare_at_price": "1,200.00"} for p in prices]} for i, *prices in products]})


def response(n, run, body, store="a", kind="feed", attempt=1, status=200, url="u"):
    return (n, run, store, f"{store}:1", kind, url, 1, attempt, status, body, None, None)


FIRST = [response(1, "r1", feed((7, "20", "10.50"), (0, "1"))), response(2, "r2", feed((7, "10.5"))),
         response(3, "r4", feed((7, "9"))), response(4, "r3", feed((8, "5")))]
LATE = [response(5, "r2", feed((7, "8")), attempt=2), response(6, "r4", None, attempt=2, status=500),
        response(7, "r5", json.dumps({"id": "7", "variants": [{"price": 800, "compare_at_price": 120000}]}),
                 kind="product_doc", url="https://a.example/products/h7.js"),
        response(8, "r1", feed((9, "3")), store="b")]
HEADER = ["id", "brand", "title", "sale_price", "product_url"]
GRID = [("A_sale_sheet", 0, HEADER), ("A_sale_sheet", 1, ["7", "Lin", "Robe", "1", ""]),
        ("A_sale_sheet", 2, [" 7 ", " LIN", "robe ", "1,000.00 | 900", ""]),
        ("A_sale_sheet", 3, ["", "x", "y", "2", "https://a.example/products/h8"]),
        ("A_sale_sheet", 4, ["", "x", "", "2", ""]),
        ("B_collection_sheet", 0, ["Id", "brand", "title", "price"]),
        ("B_collection_sheet", 1, ["9", "lin", "ROBE", "900"]), ("B_collection_sheet", 2, ["10", "x", "y", "none"])]


@pytest.fixture
def folder(spark, scratch):
    """A folder of the three tables with the first responses, and a way to land more."""
    def land(rows):
        spark.createDataFrame(rows, RESPONSE).coalesce(1).write.mode("append").parquet(
            f"{scratch}/landed_responses.parquet")
    land(FIRST)
    spark.createDataFrame([
        ("a:1", "a", 2, "strict_list", "sale", 1, "u", "https://a.example", "S_A_"),
        ("b:1", "b", 1, "strict_list", "collection", 1, "u", "https://b.example", "C_B_")],
        SOURCE).write.parquet(f"{scratch}/feed_sources.parquet")
    spark.createDataFrame(GRID, "tab string, row_no int, cells array<string>").write.parquet(
        f"{scratch}/snapshot_grid.parquet")
    return scratch, land


def history(rows):
    return sorted((r.store, r.product_id, r.version, r.from_run, r.last_run, r.runs, r.sale_price,
                   r.original_price) for r in rows.collect())


def test_history_resumes_and_takes_late_tries(spark, folder):
    path, land = folder
    root = f"{path}/history"
    assert history(offers.track_offer_history(spark, path, root)) == [
        ("a", "7", 1, "r1", "r2", 2, 10.5, 1200.0), ("a", "7", 2, "r4", "r4", 1, 9.0, 1200.0),
        ("a", "8", 1, "r3", "r3", 1, 5.0, 1200.0)]
    land(LATE + FIRST[:1])
    resumed = history(offers.track_offer_history(spark, path, root))
    assert resumed == [
        ("a", "7", 1, "r1", "r1", 1, 10.5, 1200.0), ("a", "7", 2, "r2", "r5", 2, 8.0, 1200.0),
        ("a", "8", 1, "r3", "r3", 1, 5.0, 1200.0), ("b", "9", 1, "r1", "r1", 1, 3.0, 1200.0)]
    assert history(offers.track_offer_history(spark, path)) == resumed


def test_prices_between_stores(spark, folder):
    assert [tuple(r) for r in offers.compare_store_prices(spark, folder[0]).collect()] == [
        ("lin", "robe", 2, 900.0, 900.0, "b")]


def test_delisted_products(spark, folder):
    path, land = folder
    found = lambda: sorted(tuple(r) for r in offers.find_delisted_products(spark, path).collect())
    assert found() == [("A_sale_sheet", "https://a.example/products/h8", "a", "r4", "r3", True)]
    land(LATE)
    assert found() == [("A_sale_sheet", "https://a.example/products/h8", "a", "r5", "r3", True),
                       ("B_collection_sheet", "10", "b", "r1", None, True)]
    land([response(9, "r6", None, status=404)])
    assert ("A_sale_sheet", "7", "a", "r6", "r5", False) in found()


def test_markdowns_against_earlier_prices(spark, scratch):
    rows = [response(1, "r1", feed((1, "900"), (2, "1500"), (3, "50"))), response(2, "r2", feed((1, "800"), (3, "0"))),
            response(3, "r3", feed((1, "850", "990"), (2, "600"), (3, "70"), (4, "1200"), (5, "1"), ("", "2"))),
            response(4, "r3", feed((9, "1")), attempt=0), response(5, "r1", feed((6, "1")), store="b"),
            response(6, "r2", None, store="b", status=500)]
    spark.createDataFrame(rows, RESPONSE).write.parquet(f"{scratch}/landed_responses.parquet")
    got = sorted(tuple(r)[1:] for r in offers.verify_markdowns(spark, scratch).collect())
    assert got == [("1", "r3", 1200.0, 850.0, 800.0, 900.0, 29.17, -6.25, False),
                   ("2", "r3", 1200.0, 600.0, 1500.0, 1500.0, 50.0, 60.0, True),
                   ("3", "r3", 1200.0, 70.0, 0.0, 50.0, 94.17, None, False),
                   ("5", "r3", 1200.0, 1.0, None, None, 99.92, None, None)]
