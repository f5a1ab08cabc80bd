"""Jobs over landed feeds, search results and pages, row by row. All responses are made up for the test."""

from __future__ import annotations

import json

import pytest

from tests.test_offers import RESPONSE, SOURCE
from vitrine.plans import feed_rows, pages, products, scans, search


def variants(*available, **values):
    return [{"available": a, **values} for a in available]


FEEDS = {
    "d:c": [{"id": 5, "images": ["//cdn.example/a.png?v=1"], "variants": variants(True)}, {"id": 5, "variants": variants("false")},
            {"variants": variants(False, None)}, {"id": 0, "variants": variants(1)}, {"id": 0, "variants": variants(0, 2)}],
    "m:1": [{"id": 1, "variants": variants(False)}, {"id": 1, "variants": variants(1, price="5", compare_at_price="9")},
            {"id": 2, "image": {"src": "https://cdn.example/b.png"}, "variants": variants(True, price="80.00", compare_at_price="1,000.00")},
            {"id": "", "variants": variants(True, price="9", compare_at_price="9")}, {"id": "", "variants": variants(True)}],
    "m:2": [{"id": 2, "images": [{"src": "https://cdn.example/c.png?width=90"}]}, {"id": 3, "variants": variants(False)}, {"id": ""}],
}
RESULTS = [
    {"id": 7, "description": " ", "body_html": "<p>Warm <script>x()</script>robe</p>", "ss_variants":
        "[{&quot;title&quot;:&quot;S&quot;,&quot;available&quot;:true},{&quot;title&quot;:&quot; s &quot;,&quot;available&quot;:"
        "&quot;no&quot;},{&quot;title&quot;:&quot;M&quot;,&quot;available&quot;:null}]"},
    {"id": 7, "available": " Sold Out ", "contents": "Silk &amp; linen"}, {"id": None, "stock": "unknown", "inventory": "3"},
    {"id": "", "ss_variants": "{}"}, {"id": 0, "ss_variants": '[{"title": "L", "inventoryQuantity": 0}]'}]
SEARCH_PAGE = """<a href="/products/outside">o</a><main><a href="/collections/x/products/Robe?x=1">r</a><a href="/about">a</a>
<a href="/products/robe">again</a><a href="/products/gift-card">g</a><a href="https://else.example/products/silk#top">s</a></main>"""
PRODUCT_PAGE = """<head><style>.a {}</style><script type="application/ld+json">{not json</script>
<script type="application/ld+json">[{"description": " "}, {"description": "<b>From</b> data &amp; more"}]</script></head>
<!-- left out --><p>Soft &amp;   warm</p><div class="rte">too short</div>
<div class="rte">This robe is made of <i>washed</i> silk and dries fast.</div>"""


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("landed") / "tables")
    landed = [(source, "feed", "u", page, {"products": found}) for source, whole in FEEDS.items()
              for page, found in ((1, whole), (2, []))]
    landed += [("q:1", "search", "u", 1, {"results": RESULTS}),
               ("d:s1", "product_doc", "https://d.example/products/Robe.js", 1, {"id": 77}),
               ("d:s1", "search_page", "https://d.example/search?q=sale", 1, SEARCH_PAGE),
               ("q:1", "product_page", "https://q.example/p", 1, PRODUCT_PAGE),
               ("q:1", "product_page", "https://q.example/broken", 1, "<div <p>Bare &lt text</")]
    spark.createDataFrame([
        (n, "r1", source[0], source, kind, url, page, 1, 200, body if isinstance(body, str) else json.dumps(body), None, None)
        for n, (source, kind, url, page, body) in enumerate(landed)], RESPONSE).write.parquet(f"{path}/landed_responses.parquet")
    source = lambda name, profile, target, rank, url: (
        name, name[0], 1, profile, target, rank, url, f"https://{name[0]}.example", f"S_{name[0]}_")
    spark.createDataFrame([
        source("d:c", "discovery", "collection", 1, "https://d.example/collections/new"),
        source("d:s1", "discovery", "sale", 1, "https://d.example/search?q=sale"),
        source("d:s2", "discovery", "sale", 2, "https://d.example/collections/y/products/Linen?variant=3"),
        source("m:1", "multi_collection", "sale", 1, "https://m.example/collections/summer?filter.v.availability=1"),
        source("m:2", "multi_collection", "sale", 2, "https://m.example/collections/winter"),
        source("q:1", "search_api", "sale", 1, "https://q.example/search")], SOURCE).write.parquet(f"{path}/feed_sources.parquet")
    return path


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_first_product_per_id(spark, folder):
    assert rows(feed_rows.dedupe_feed_ids(spark, folder), "source_id", "pos", "product_id") == [
        ("d:c", 0, "5"), ("d:c", 2, None), ("d:c", 3, "0"), ("d:c", 4, "0"),
        ("m:1", 1, "1"), ("m:1", 2, "2"), ("m:1", 3, ""), ("m:2", 0, "2"), ("m:2", 1, "3"), ("m:2", 2, ""), ("q:1", 0, "7")]


def test_first_products_of_each_feed(spark, folder):
    assert rows(feed_rows.limit_per_collection(spark, folder, 2), "source_id", "page", "pos", "product_id") == [
        ("d:c", 1, 0, "5"), ("d:c", 1, 2, None), ("d:s1", 1, 0, "77"), ("d:s1", 1, 1, None),
        ("m:1", 1, 1, "1"), ("m:1", 1, 2, "2"), ("m:2", 1, 0, "2"), ("m:2", 1, 1, "3"), ("q:1", 1, 0, "7")]


def test_union_of_collections(spark, folder):
    assert rows(feed_rows.union_collections(spark, folder), "store", "source_id", "product_id", "collection") == [
        ("m", "m:1", "", "summer"), ("m", "m:1", "1", "summer"), ("m", "m:1", "2", "summer"),
        ("m", "m:2", "", "winter"), ("m", "m:2", "3", "winter")]


def test_products_in_stock_and_on_sale(spark, folder):
    assert rows(products.filter_in_stock(spark, folder), "source_id", "pos") == [
        ("d:c", 0), ("d:c", 1), ("d:c", 3), ("d:c", 4), *[("m:1", i) for i in (1, 2, 3, 4)], *[("m:2", i) for i in (0, 1, 2)]]
    assert rows(products.filter_on_sale(spark, folder), "source_id", "pos") == [("m:1", 2)]


def test_primary_images(spark, folder):
    found = {r[:2]: r[2] for r in rows(products.primary_image(spark, folder), "source_id", "pos", "image_url")}
    assert len(found) == 13
    assert {k: v for k, v in found.items() if v} == {
        ("d:c", 0): "https://cdn.example/a.png?v=1&width=400", ("m:1", 2): "https://cdn.example/b.png?width=400",
        ("m:2", 0): "https://cdn.example/c.png?width=400"}


def test_search_items(spark, folder):
    assert rows(scans.scan_embedded_variants(spark, folder), "item_pos", "variant_pos", "title", "available_json") == [
        (0, 0, "S", "true"), (0, 1, " s ", "no"), (0, 2, "M", "null"), (4, 0, "L", None)]
    assert rows(search.sizes_from_titles(spark, folder), "pos", "sizes") == [
        (0, "S | M"), (1, ""), (2, ""), (3, ""), (4, "L")]
    assert rows(search.stock_multi_key(spark, folder), "pos", "in_stock") == [
        (0, True), (1, False), (2, True), (3, True), (4, False)]
    assert rows(search.first_description(spark, folder), "pos", "description") == [
        (0, "Warm robe"), (1, "Silk & linen"), (2, ""), (3, ""), (4, "")]


def test_links_of_search_pages(spark, folder):
    base = "https://d.example/products"
    assert rows(pages.extract_product_links(spark, folder), "source_id", "link_rank", "product_url") == [
        ("d:s1", 1, f"{base}/Robe"), ("d:s1", 2, f"{base}/silk")]
    assert rows(pages.discover_products(spark, folder), "source_id", "seed_pos", "product_url") == [
        ("d:s1", 0, f"{base}/Robe"), ("d:s1", 1, f"{base}/silk"), ("d:s2", 0, f"{base}/Linen")]
    urls = {r[0]: r[1:] for r in rows(pages.canonical_product_urls(spark, folder), "href", "product_url", "js_url")}
    assert len(urls) == 6 and urls["/about"] == (None, None)
    assert urls["/collections/x/products/Robe?x=1"] == (f"{base}/Robe", f"{base}/Robe.js")
    assert urls["https://else.example/products/silk#top"] == (f"{base}/silk", f"{base}/silk.js")


def test_product_pages(spark, folder):
    page, broken = "https://q.example/p", "https://q.example/broken"
    text = dict(rows(pages.extract_page_text(spark, folder), "url", "text"))
    assert text[page] == "Soft & warm too short This robe is made of washed silk and dries fast." and broken in text
    assert dict(rows(pages.extract_page_description(spark, folder), "url", "description")) == {
        page: "This robe is made of washed silk and dries fast.", broken: None}
    assert dict(rows(pages.extract_jsonld_description(spark, folder), "url", "description")) == {
        page: "From data & more", broken: None}
