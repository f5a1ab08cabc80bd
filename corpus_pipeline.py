"""From raw documents to a training mixture.

``STAGES`` names the steps in their order. Each takes the documents that the step
before it wrote and returns those it keeps; all but the last return the columns of
``documents``. ``run`` writes the result of each step, so a lost executor never
costs more than one step.

Steps tell rows apart by their place in the files that hold them, not by ``doc_id``,
which can be NULL or repeated. Documents with a NULL or empty text are documents like
others: the classifier scores them, and no other step drops them. A step only reads
``text`` and, for the mixture, ``doc_id`` and ``source``; every other column comes back
as it was, whatever its name, but for ``n_chars``, which follows a changed text.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm import decontaminate, line_duplicates, mixing, near_duplicates, quality
from vitrine.llm.tables import stored, table, unbounded


def numbered(docs: DataFrame) -> DataFrame:
    """``doc_id, text, row``: a number for every row, its text, and its other columns.

    The number counts the files of ``docs`` and the rows within them, so it is the same on every
    read. Documents that don't come straight from files are written first.
    """
    try:
        place = docs.metadataColumn("_metadata")
        rows = docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("row"), "text",
                           place["file_path"].alias("file"), place["row_index"].alias("index"))
    except AnalysisException:
        return numbered(stored(docs, "rows"))
    files = rows.select("file").distinct().select(
        "file", F.row_number().over(Window.orderBy("file")).cast("long").alias("number"))
    return rows.join(stored(files, "files"), "file").select(
        (F.shiftleft("number", 36) + F.col("index")).alias("doc_id"), "text", "row")


def as_they_were(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Numbered rows with the ``columns`` that they had before."""
    return rows.select(*[F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in columns])


def without(rows: DataFrame, found: DataFrame) -> DataFrame:
    """Numbered rows of which ``found`` doesn't hold the number."""
    return rows.join(unbounded(found.select("doc_id").distinct()), "doc_id", "left_anti")


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from ``labels``."""
    labelled = quality.labelled_sample(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
    scored = quality.score_quality(docs.select("text", F.struct("*").alias("row")), quality.fit_rules(labelled))
    return scored.where("predicted = 1").select("row.*")


def new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines seen earlier; those with nothing left go."""
    left = line_duplicates.drop_seen_lines(numbered(docs))
    changed = F.size("dropped_lines") > 0
    left = left.where(~changed | (F.trim("text") != ""))
    if "n_chars" in docs.columns:
        length = F.when(changed, F.length("text").cast("long")).otherwise(F.col("row.n_chars"))
        left = left.withColumn("row", F.col("row").withField("n_chars", length))
    return as_they_were(left, docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    rows = numbered(docs)
    return as_they_were(without(rows, near_duplicates.near_duplicates(rows).where("not kept")), docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of ``benchmark``."""
    rows = numbered(docs)
    found = decontaminate.benchmark_matches(rows, table(spark, sf_dir, "benchmark"))
    return as_they_were(without(rows, found), docs.columns)


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that sources reach their weights, in shuffled order."""
    return mixing.mix_sources(docs)


STAGES = [
    ("quality", good_quality),
    ("lines", new_lines),
    ("near duplicates", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("mixture", mixture),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
