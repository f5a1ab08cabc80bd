"""URLs that several sources fetched, and stores that a refresh leaves alone.
The landed rows are made up for the test."""

from __future__ import annotations

import json

import pytest

from vitrine.plans import search
from vitrine.plans.pages import with_cent_docs
from vitrine.sources import landed

RESPONSE = ("run_id string, source_id string, url string, page int, response_id long, store string, "
            "kind string, attempt int, status int, body string, fetched_at timestamp, landed_at timestamp")
URL = "https://s.example/products/robe"


def response(source, n, body, kind="product_doc", url=URL + ".js", status=200):
    return ("r1", source, url, 1, n, "s", kind, 1, status, body, None, None)


@pytest.fixture(scope="module")
def sources(spark):
    return spark.createDataFrame([("s:a", 3), ("s:b", 2), ("s:c", 1)], "source_id string, source_rank int")


def product_ids(spark, sources, rows, credited):
    found = spark.createDataFrame([("r1", "s", credited, URL)],
                                  "run_id string, store string, source_id string, product_url string")
    docs = with_cent_docs(found, spark.createDataFrame(rows, RESPONSE), sources, how="left")
    return [r.product_id for r in docs.collect()]


def test_the_crediting_source_has_the_first_word(spark, sources):
    rows = [response(f"s:{x}", i, json.dumps({"id": x})) for i, x in enumerate("abc")]
    assert product_ids(spark, sources, rows, "s:a") == ["a"]
    assert product_ids(spark, sources, rows[1:], "s:a") == ["c"]
    rows[0] = response("s:a", 0, None, status=404)
    assert product_ids(spark, sources, rows, "s:a") == ["c"]
    assert product_ids(spark, sources, rows[:1], "s:a") == [None]


def test_one_row_per_url(spark):
    rows = [response("s:b", 1, "b"), response("s:a", 2, "a"), response("s:a", 3, "x", url=URL)]
    kept = landed.one_per_url(spark.createDataFrame(rows, RESPONSE)).collect()
    assert sorted(r.body for r in kept) == ["a", "x"]


def test_descriptions_come_from_the_items_own_source(spark):
    page = '<script type="application/ld+json">{"@type": "Product", "description": "from %s"}</script>'
    rows = [response(f"s:{x}", i, page % x, "product_page", URL) for i, x in enumerate("ab")]
    items = spark.createDataFrame(
        [("r1", "s:b", "/products/robe", "https://s.example", [""]),
         ("r1", "s:c", "/products/robe", "https://s.example", [""])],
        "run_id string, source_id string, url_item string, base_url string, description_candidates array<string>")
    responses = spark.createDataFrame(rows, RESPONSE)
    got = {r.source_id: r.description for r in search.enriched_descriptions(items, responses).collect()}
    assert got == {"s:b": "from b", "s:c": "from a"}
    off = search.enriched_descriptions(items, responses, enabled=False).collect()
    assert {r.description for r in off} == {""}
