"""Crawl bookkeeping: final tries, failure quarantine, per-run health and
image download outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import lookup_side
from ..session import work_dir
from ..sources import landed
from ..sources.sinks import write_table
from ..tables import Tables


def final_tries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per request: its final try, re-landed copies removed."""
    t = Tables(spark, data_dir)
    return landed.final_tries(t.responses).select(
        "run_id", "source_id", "url", "page", "response_id", "kind", "attempt", "status",
        "body", "fetched_at", "tries")


def quarantine(responses: DataFrame, sources: DataFrame) -> DataFrame:
    """Final tries split into usable and rejected (``reason``), and whether a
    request's source loses its data under its profile's failure policy:
    multi_collection drops a source with a rejected feed page; strict_list and
    search_api drop the store's whole run on a rejected feed or search page."""
    f = landed.final_tries(responses).withColumn("reason", landed.failure_reason())
    cfg = lookup_side(sources.select("source_id", "profile"))
    f = f.join(cfg, "source_id", "left")
    rejected_page = F.col("reason").isNotNull() & F.col("kind").isin("feed", "search")
    by_source = (f.where(rejected_page & (F.col("profile") == "multi_collection"))
                  .select("run_id", "source_id").distinct()
                  .withColumn("source_hit", F.lit(True)))
    by_store = (f.where(rejected_page & F.col("profile").isin("strict_list", "search_api"))
                 .select("run_id", "store").distinct()
                 .withColumn("store_hit", F.lit(True)))
    out = (f.join(by_source, ["run_id", "source_id"], "left")
            .join(by_store, ["run_id", "store"], "left"))
    dropped = ((F.col("profile") == "multi_collection") & F.coalesce("source_hit", F.lit(False))) \
        | (F.col("profile").isin("strict_list", "search_api") & F.coalesce("store_hit", F.lit(False)))
    return out.select("run_id", "store", "source_id", "url", "page", "kind", "reason",
                      dropped.alias("source_dropped"))


def quarantine_failed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable and rejected requests with reasons; rejected ones are written
    to a rejects table first, and the written count is checked against the
    plan before the result is handed on."""
    t = Tables(spark, data_dir)
    q = quarantine(t.responses, t.sources)
    rejects_path = work_dir(spark, "rejects")
    rejects = q.where(F.col("reason").isNotNull())
    write_table(rejects, rejects_path)
    written = spark.read.parquet(rejects_path).count()
    expected = rejects.count()
    if written != expected:
        raise RuntimeError(f"rejects table holds {written} rows, expected {expected}")
    return q.drop("store")


def run_calendar(spark: SparkSession, responses: DataFrame) -> DataFrame:
    """Each run's instant (its date at 06:00 UTC) and the next run's instant.

    Runs are a handful of scheduled refreshes, so the distinct run ids are
    gathered and ordered on the driver and shipped back as a small table.
    """
    runs = sorted(r[0] for r in responses.select("run_id").distinct().collect())
    rows = [(r, runs[i + 1] if i + 1 < len(runs) else None) for i, r in enumerate(runs)]
    cal = spark.createDataFrame(rows, "run_id string, next_run_id string")

    def instant(c):
        return F.to_timestamp(F.concat(F.substring(c, 5, 8), F.lit(" 06:00")), "yyyyMMdd HH:mm")
    return cal.select("run_id", "next_run_id", instant(F.col("run_id")).alias("run_at"),
                      instant(F.col("next_run_id")).alias("next_run_at"))


def crawl_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and run: requests, retried and failed requests, bad JSON
    bodies, re-landed copies and rows landed after the next run began."""
    t = Tables(spark, data_dir)
    f = landed.final_tries(t.responses)
    req = f.groupBy("store", "run_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("tries") > 1, True)).alias("retried"),
        F.count(F.when(~landed.is_ok(), True)).alias("failed"),
        F.count(F.when(landed.is_ok() & (landed.failure_reason() == "bad_json"), True))
         .alias("bad_json"))
    cal = F.broadcast(run_calendar(spark, t.responses))
    distinct_rows = (t.responses.select("store", "run_id", "response_id", "landed_at")
                     .dropDuplicates(["response_id"]))
    landed_rows = t.responses.groupBy("store", "run_id").agg(F.count(F.lit(1)).alias("rows"))
    late = (distinct_rows.join(cal, "run_id")
            .groupBy("store", "run_id").agg(
                F.count(F.lit(1)).alias("distinct_rows"),
                F.count(F.when(F.col("landed_at") > F.col("next_run_at"), True)).alias("late_rows")))
    return (req.join(landed_rows, ["store", "run_id"], "left")
               .join(late, ["store", "run_id"], "left")
               .select("store", "run_id", "requests", "retried", "failed", "bad_json",
                       (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows"),
                       F.coalesce("late_rows", F.lit(0)).cast("bigint").alias("late_rows")))


def download_outcomes(downloads: DataFrame) -> DataFrame:
    """Per image URL: whether an attempt succeeded, the first successful
    download (earliest fetched_at, then lowest id) and its size. Partial
    aggregation combines attempts before the shuffle, so a URL fetched very
    often does not gather its rows in one task."""
    ok = (F.col("status") == 200) & F.col("content").isNotNull()
    order = F.when(ok, F.struct("fetched_at", "download_id"))
    best = F.min_by(F.struct("download_id", F.length("content").cast("bigint").alias("bytes")),
                    order)
    return downloads.groupBy("url").agg(
        F.coalesce(F.max(ok), F.lit(False)).alias("succeeded"),
        best.alias("best"),
        F.count(F.lit(1)).alias("attempts"))


def image_download_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    o = download_outcomes(t.downloads)
    return o.select("url", "succeeded", F.col("best.download_id").alias("first_ok_download_id"),
                    F.col("best.bytes").alias("bytes"), "attempts")


# DuckDB SQL stating the same results over the landed tables, registered as
# views under their names; tests compare the jobs above with it.
FINAL_TRIES_SQL = """
WITH d AS (SELECT DISTINCT * FROM landed_responses),
t AS (SELECT run_id, source_id, url, page, count(DISTINCT attempt) AS tries
      FROM d GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id, source_id, url, page
                                   ORDER BY attempt DESC, response_id DESC) AS rn FROM d)
SELECT r.run_id, r.source_id, r.url, r.page, r.response_id, r.kind, r.attempt, r.status,
       r.body, r.fetched_at, CAST(t.tries AS INTEGER) AS tries
FROM r JOIN t USING (run_id, source_id, url, page) WHERE rn = 1
"""

IMAGE_DOWNLOAD_OUTCOMES_SQL = """
WITH ok AS (SELECT url, download_id, octet_length(content) AS bytes,
                   row_number() OVER (PARTITION BY url ORDER BY fetched_at, download_id) AS rn
            FROM image_downloads WHERE status = 200 AND content IS NOT NULL),
a AS (SELECT url, count(*) AS attempts FROM image_downloads GROUP BY url)
SELECT a.url, ok.url IS NOT NULL AS succeeded, ok.download_id AS first_ok_download_id,
       CAST(ok.bytes AS BIGINT) AS bytes, CAST(a.attempts AS BIGINT) AS attempts
FROM a LEFT JOIN ok ON ok.url = a.url AND ok.rn = 1
"""

CRAWL_HEALTH_SQL = """
WITH d AS (SELECT DISTINCT * FROM landed_responses),
t AS (SELECT run_id, source_id, url, page, count(DISTINCT attempt) AS tries
      FROM d GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id, source_id, url, page
                                   ORDER BY attempt DESC, response_id DESC) AS rn FROM d),
f AS (SELECT r.*, t.tries FROM r JOIN t USING (run_id, source_id, url, page) WHERE rn = 1),
req AS (SELECT store, run_id, count(*) AS requests,
               count(*) FILTER (WHERE tries > 1) AS retried,
               count(*) FILTER (WHERE status IS NULL OR status <> 200) AS failed,
               count(*) FILTER (WHERE status = 200 AND kind IN ('feed', 'search', 'product_doc')
                                AND NOT coalesce(json_valid(body), false)) AS bad_json
        FROM f GROUP BY ALL),
runs AS (SELECT run_id, lead(run_id) OVER (ORDER BY run_id) AS next_run
         FROM (SELECT DISTINCT run_id FROM landed_responses)),
cal AS (SELECT run_id, epoch_us(strptime(substr(next_run, 5, 8) || ' 06:00', '%Y%m%d %H:%M'))
               AS next_at FROM runs),
dd AS (SELECT DISTINCT ON (response_id) store, run_id, response_id, epoch_us(landed_at) AS landed
       FROM landed_responses ORDER BY response_id),
late AS (SELECT store, run_id, count(*) AS distinct_rows,
                count(*) FILTER (WHERE landed > next_at) AS late_rows
         FROM dd JOIN cal USING (run_id) GROUP BY ALL),
lr AS (SELECT store, run_id, count(*) AS landed_rows FROM landed_responses GROUP BY ALL)
SELECT req.store, req.run_id, requests, retried, failed, bad_json,
       landed_rows - distinct_rows AS duplicate_rows, coalesce(late_rows, 0) AS late_rows
FROM req LEFT JOIN lr USING (store, run_id) LEFT JOIN late USING (store, run_id)
"""
