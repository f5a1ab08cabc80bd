"""Property checks of the order-preserving dedupes against brute force on
small generated rows (keys include blanks, padded and repeated values)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from vitrine.functions.text import is_blank
from vitrine.operators import dedupe, snapshots
from pyspark.sql import functions as F

KEYS = st.sampled_from(["a", " a", "b", "", "  ", "A", None])
ROWS = st.lists(st.tuples(KEYS, st.integers(0, 3)), min_size=1, max_size=25)
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, rows):
    data = [(i, k, g) for i, (k, g) in enumerate(rows)]
    return spark.createDataFrame(data, "pos int, k string, g int")


@SETTINGS
@given(rows=ROWS)
def test_keep_blank_matches_brute_force(spark, rows):
    df = _frame(spark, rows).withColumn("sk", F.regexp_replace("k", r"^\s+|\s+$", ""))
    got = sorted(r.pos for r in dedupe.first_rows_keep_blank(
        df, ["g", "sk"], is_blank(F.col("sk")), ["pos"], ["pos"]).collect())
    seen, want = set(), []
    for i, (k, g) in enumerate(rows):
        sk = None if k is None else k.strip()
        if not sk:
            want.append(i)
        elif (g, sk) not in seen:
            seen.add((g, sk))
            want.append(i)
    assert got == want


@SETTINGS
@given(rows=ROWS)
def test_combine_is_idempotent(spark, rows):
    data = [(i, k or "", "", "b", str(g)) for i, (k, g) in enumerate(rows)]
    df = spark.createDataFrame(data, "row_no int, product_url string, Id string, "
                                     "brand string, title string")
    fields = ["product_url", "Id", "brand", "title"]
    once = snapshots.combine(df, fields, "Id", ["row_no"]).select("row_no", *fields)
    twice = snapshots.combine(once, fields, "Id", ["row_no"]).select("row_no", *fields)
    assert sorted(once.collect()) == sorted(twice.collect())
