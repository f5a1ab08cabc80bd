"""Landed responses: final tries, usable payloads and failure reasons.

A request is (run_id, source_id, url, page). The crawler may land several
tries of a request (retries after 429/5xx or connection errors), and the
landing process may write a row twice or weeks late. Every job reads the
request's final try: the highest attempt, copies counted once, whatever the
landing time.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REQUEST_KEY = ["run_id", "source_id", "url", "page"]
JSON_KINDS = ("feed", "search", "product_doc")


def final_tries(responses: DataFrame, kinds: Iterable[str] | None = None,
                runs: Iterable[str] | None = None) -> DataFrame:
    """One row per request: its highest attempt (ties to the highest
    response_id), with ``tries`` the number of distinct attempts landed.

    Filters on kind and run are applied before the shuffle and reach the
    Parquet scan. The pick is an aggregation, so each task first reduces
    its own retries and re-landed copies of a request (map-side), and a
    request retried very often never gathers its tries in one task.
    """
    df = responses
    if kinds is not None:
        df = df.where(F.col("kind").isin(*list(kinds)))
    if runs is not None:
        df = df.where(F.col("run_id").isin(*list(runs)))
    # landed_at never decides a final try and no job reads it from one, so
    # it is left out and pruned from the scan.
    rest = [c for c in df.columns if c not in REQUEST_KEY and c != "landed_at"]
    agg = df.groupBy(*REQUEST_KEY).agg(
        F.max_by(F.struct(*rest), F.struct("attempt", "response_id")).alias("_final"),
        F.size(F.collect_set("attempt")).alias("tries"))
    return agg.select(*REQUEST_KEY, *[F.col(f"_final.{c}").alias(c) for c in rest], "tries")


def one_per_url(rows: DataFrame) -> DataFrame:
    """One row per run and URL. Several sources may request the same URL in a
    run and get different bodies; the source with the smallest id counts."""
    first = Window.partitionBy("run_id", "url").orderBy("source_id", "page")
    return rows.withColumn("_rn", F.row_number().over(first)).where("_rn = 1").drop("_rn")


def with_doc(final: DataFrame) -> DataFrame:
    """Parse the body once into a VARIANT ``doc`` (NULL for invalid JSON)."""
    return final.withColumn("doc", F.try_parse_json("body"))


def is_ok(status: Column | None = None) -> Column:
    status = F.col("status") if status is None else status
    return F.coalesce(status == 200, F.lit(False))


def failure_reason() -> Column:
    """'connection' for no status, 'http_<status>' for a non-200 status,
    'bad_json' for a JSON kind whose body does not parse; NULL if usable."""
    kind, status, body = F.col("kind"), F.col("status"), F.col("body")
    return (F.when(status.isNull(), F.lit("connection"))
            .when(status != 200, F.concat(F.lit("http_"), status.cast("string")))
            .when(kind.isin(*JSON_KINDS) & F.try_parse_json(body).isNull(), F.lit("bad_json")))
