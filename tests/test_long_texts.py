"""Character references in long texts are decoded as Python decodes them."""

from __future__ import annotations

import html
import random

from pyspark.sql import functions as F

from vitrine.functions.text import decode_long_text

# made up for the test: whole, cut and unknown references between plain text
PIECES = ["&amp;", "&lt", "&notit;", "&#65;", "&#x1F600;", "&#0;", "&#150", "&", "&&amp;lt;", " ", "é", "😀", "\n", "<b>",
          "&NewLine;", "&bogus;", "x;", "&nbsp;", "&#xZ;", "&#;", "&CounterClockwiseContourIntegral;", "a" * 33]


def test_long_texts_decode_like_html_unescape(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choices(PIECES, k=rng.randrange(9))) for _ in range(500)] + [None, "", "&"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("decoded", decode_long_text(F.col("text")))
    assert all(r.decoded == (r.text and html.unescape(r.text)) for r in rows.collect())


def test_python_gets_no_whole_texts(spark):
    plan = spark.range(3).select(decode_long_text(F.col("id").cast("string")))._jdf.queryExecution().optimizedPlan().toString()
    assert "_decode_references(regexp_extract_all(" in plan
