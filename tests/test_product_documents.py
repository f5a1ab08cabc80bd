"""Product documents are parsed once, and empty ones aren't joined to their URLs."""

from __future__ import annotations

from vitrine.plans import pages
from vitrine.sources import feeds


def documents(spark):
    rows = [("run-1", "a", "a:1", f"https://a.example/products/{i}.js", 1, "product_doc", 1, f"r{i}", 200, body)
            for i, body in enumerate(['{"id": 7}', " { } ", "[]", "no json", None, '{"id": null}'])]
    return spark.createDataFrame(rows, "run_id string, store string, source_id string, url string, page int, kind string, "
                                       "attempt int, response_id string, status int, body string")


def test_each_document_is_parsed_once(spark):
    docs = feeds.product_docs(documents(spark)).where("unit = 'cents' and product_id is not null")
    assert docs._jdf.queryExecution().optimizedPlan().toString().lower().count("parsejson") == 1


def test_empty_and_unusable_documents_are_left_out(spark):
    found = pages.usable_cent_docs(documents(spark)).collect()
    assert sorted((r.doc_url[-4], r.product_id) for r in found) == [("0", "7"), ("2", None), ("5", None)]
