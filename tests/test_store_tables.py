"""Rows of the store tables, field by field, from landed pages made up for the test."""

from __future__ import annotations

import json

import pytest

from tests.test_offers import GRID, RESPONSE, SOURCE
from vitrine.plans import store_tables
from vitrine.plans.snapshots import export_store_tables
from vitrine.sources import sinks
from vitrine.tables import Tables

ROBE = {"id": 5, "title": "Robe", "vendor": "Lin", "handle": "robe", "product_type": "Robes", "created_at": "2026-01-02T03:04:05Z",
        "body_html": "<p>Soft &amp; warm</p><ul><li>Silk</li></ul>", "images": [{"src": "https://cdn.example/a.png"}],
        "options": [{"name": "Size", "position": 1, "values": ["S", "M", "s"]}],
        "variants": [{"option1": "S", "price": "80.00", "compare_at_price": "100.00", "available": True},
                     {"option1": "M", "price": "90.00", "compare_at_price": "1,000.00", "available": False}]}
SOLD_OUT = {"id": 6, "title": "Gone", "handle": "gone", "variants": [{"price": "5", "available": False}]}


@pytest.fixture
def rows_of(spark, scratch):
    """The fresh rows of a store with one feed."""
    def build(profile, target, url, builder):
        page = json.dumps({"products": [ROBE, SOLD_OUT, ROBE]})
        spark.createDataFrame([(1, "r1", "a", "a:1", "feed", "u", 1, 1, 200, page, None, None),
                               (2, "r1", "a", "a:1", "feed", "u", 2, 1, 200, '{"products": []}', None, None)],
                              RESPONSE).write.parquet(f"{scratch}/landed_responses.parquet")
        spark.createDataFrame([("a:1", "a", 1, profile, target, 1, url, "https://a.example", "S_A_")],
                              SOURCE).write.parquet(f"{scratch}/feed_sources.parquet")
        return sorted((r.asDict() for r in builder(Tables(spark, scratch), None).collect()), key=lambda r: r["id"])
    return build


def test_multi_collection_sale(rows_of):
    url = "https://a.example/collections/summer-sale?filter.v.availability=1&sort_by=price"
    (row,) = rows_of("multi_collection", "sale", url, store_tables.multi_collection_sale)
    want = {"id": "5", "brand": "Lin", "title": "Robe", "original_price": 1000.0, "sale_price": 80.0, "discount_percent": 92.0,
            "site_url": url, "source_link": url, "image_url": "https://cdn.example/a.png?width=400",
            "created_at": "2026-01-02T03:04:05Z", "product_url": "https://a.example/products/robe", "style": "Robe",
            "collection_name": "summer-sale", "sizes": "S | M | s", "description": "Soft & warm Silk", "is_available": True}
    assert {name: row[name] for name in want} == want


def test_strict_list_sale(rows_of):
    url = "https://a.example/collections/sale"
    robe, gone = rows_of("strict_list", "sale", url, store_tables.strict_list_rows)
    # a price shows if just one of the listed texts is a plain number, and texts with a comma are none;
    # opening tags leave a space behind the line break
    want = {"id": "5", "brand": "Lin", "title": "Robe", "original_price": 100.0, "sale_price": None, "discount_percent": None,
            "price_list": "80.00 | 90.00", "compare_at_list": "100.00 | 1,000.00", "site_url": url, "source_link": url,
            "image_url": "https://cdn.example/a.png", "product_url": "https://a.example/products/robe", "style": "Robes",
            "collection_name": "sale", "sizes": "S, M", "description": "Soft & warm\n Silk", "is_available": True}
    assert {name: robe[name] for name in want} == want
    assert (gone["sale_price"], gone["is_available"]) == (5.0, False)


def test_discovery_collection(rows_of):
    (row,) = rows_of("discovery", "collection", "https://a.example/collections/new", store_tables.discovery_collection)
    want = {"id": "5", "brand": "Lin", "title": "Robe", "price": 80.0, "store_link": "https://a.example/collections/new",
            "source_link": "https://a.example/collections/new/products.json", "product_url": "https://a.example/products/robe",
            "style": "Robes", "sizes": "S", "description": "Soft & warm Silk", "is_available": True}
    assert {name: row[name] for name in want} == want


@pytest.fixture
def landed_rows_of(spark, scratch):
    """The fresh rows that a builder makes of the given responses and sources of store a."""
    def build(builder, profile, sources, responses):
        spark.createDataFrame([
            (n, "r1", "a", source, kind, url, page, 1, 200, json.dumps(body), None, None)
            for n, (source, kind, url, page, body) in enumerate(responses)], RESPONSE).write.parquet(f"{scratch}/landed_responses.parquet")
        spark.createDataFrame([(source, "a", 1, profile, target, rank, url, "https://a.example", "S_A_")
                               for rank, (source, target, url) in enumerate(sources, 1)],
                              SOURCE).write.parquet(f"{scratch}/feed_sources.parquet")
        return sorted((r.asDict() for r in builder(Tables(spark, scratch), None).collect()), key=lambda r: r["id"])
    return build


def shown(row, want):
    return {name: row[name] for name in want}


STYLED = {"id": 5, "title": "Robe", "vendor": "Lin", "handle": "robe", "body_html": "<p>Soft</p><p>Warm</p>", "tags": "new, Style:Boho, x",
          "image": {"src": "https://cdn.example/whole.png"}, "options": [{"name": "Size", "position": 2, "values": ["S", "M"]}],
          "variants": [{"id": 1, "option1": "Red", "option2": "S", "price": "80.00", "compare_at_price": "100.00", "available": False},
                       {"id": 2, "option1": "Red", "option2": "M", "price": "90.00", "compare_at_price": "120.00",
                        "inventory_quantity": 3, "featured_image": {"src": "https://cdn.example/m.png"}}]}


def test_pinned_variant_sale(landed_rows_of):
    url = "https://a.example/products/robe?variant=2"
    (row,) = landed_rows_of(store_tables.pinned_sale, "pinned_variant", [("a:1", "sale", url)],
                            [("a:1", "product_doc", "https://a.example/products/robe.json", 1, {"product": STYLED})])
    want = {"id": "5", "brand": "Lin", "title": "Robe", "original_price": 120.0, "sale_price": 90.0, "discount_percent": 25.0,
            "site_url": "https://a.example", "source_link": "https://a.example/products/robe.json", "product_url": url,
            "image_url": "https://cdn.example/m.png", "style": "Boho", "sizes": "M", "is_available": True}
    assert shown(row, want) == want


def test_pinned_variant_collection(landed_rows_of):
    page = "https://a.example/collections/robes"
    sold_out = {**STYLED, "id": 6, "variants": STYLED["variants"][:1]}
    (row,) = landed_rows_of(store_tables.pinned_collection, "pinned_variant", [("a:1", "collection", page)],
                            [("a:1", "feed", "u", 1, {"products": [STYLED, sold_out]})])
    want = {"id": "5", "price": 90.0, "price_text": "90.00", "store_link": page, "source_link": f"{page}/products.json",
            "product_url": f"{page}/products/robe", "image_url": "https://cdn.example/whole.png", "style": "Boho", "sizes": "M",
            "is_available": True}
    assert shown(row, want) == want


def test_discovery_sale(landed_rows_of):
    base = "https://a.example/products"
    robe = {"id": 5, "title": "Robe", "vendor": "Lin", "type": " ", "product_type": "Robes", "featured_image": "//cdn.example/a.png",
            "description": "<p>Soft</p>", "options": [{"name": "Size", "position": 1, "values": ["S", "M", "L"]}], "variants": [
                {"option1": "S", "price": 8000, "compare_at_price": 10000, "available": True},
                {"option1": "M", "price": 9000, "compare_at_price": 16000, "available": True},
                {"option1": "L", "price": 100, "compare_at_price": 90000, "available": False}]}
    full_price = {"id": 6, "variants": [{"price": 8000, "compare_at_price": 8000, "available": True}]}
    seeds = [("a:1", "sale", f"{base}/robe?x=1"), ("a:2", "sale", f"{base}/plain")]
    (row,) = landed_rows_of(store_tables.discovery_sale, "discovery", seeds, [
        ("a:1", "product_doc", f"{base}/robe.js", 1, robe), ("a:2", "product_doc", f"{base}/plain.js", 1, full_price)])
    want = {"id": "5", "brand": "Lin", "title": "Robe", "original_price": 160.0, "sale_price": 80.0, "discount_percent": 50.0,
            "original_text": "160.00", "site_url": f"{base}/robe?x=1", "source_link": f"{base}/robe.js", "product_url": f"{base}/robe",
            "image_url": "https://cdn.example/a.png?width=400", "style": "Robes", "sizes": "S | M", "description": "Soft",
            "is_available": True}
    assert shown(row, want) == want


def test_search_api_rows(landed_rows_of):
    url = "https://a.example/search"
    item = {"id": 5, "brand": "Lin", "name": "Robe", "msrp": "100", "price": "75", "imageUrl": "//cdn.example/a.png", "url": "/products/robe",
            "mfield_global_title_type": "Robes", "description": "<p>Soft</p>", "inStock": "no"}
    dear = {"id": 6, "name": "Dear", "msrp": "1,000", "price": "900", "url": "https://a.example/products/dear"}
    pages = [{"results": [item], "pagination": {"nextPage": 2}}, {"results": [dear, item], "pagination": {"nextPage": None}}]
    robe, other = landed_rows_of(store_tables.search_api_rows, "search_api", [("a:1", "sale", url)],
                                 [("a:1", "search", url, n, page) for n, page in enumerate(pages, 1)])
    want = {"id": "5", "brand": "Lin", "title": "Robe", "original_price": 100.0, "sale_price": 75.0, "discount_percent": 25.0,
            "price": 75.0, "site_url": url, "image_url": "//cdn.example/a.png", "product_url": "https://a.example/products/robe",
            "style": "Robes", "description": "Soft", "is_available": False, "page": 1}
    assert shown(robe, want) == want
    want = {"original_price": None, "original_text": "1,000", "sale_price": 900.0, "discount_percent": None, "is_available": True}
    assert shown(other, want) == want


def test_exports_keep_earlier_versions(spark, scratch):
    spark.createDataFrame(GRID, "tab string, row_no int, cells array<string>").write.parquet(f"{scratch}/snapshot_grid.parquet")
    root = f"{scratch}/export"
    first, second = (sorted(map(repr, export_store_tables(spark, scratch, root).collect())) for _ in range(2))
    versions = sinks.list_versions(spark, root)
    assert len(versions) == 2 and first == second
    assert sorted(map(repr, spark.read.parquet(versions[0]).collect())) == first
