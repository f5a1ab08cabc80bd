"""Shared plumbing of the corpus operators: written intermediate tables, row
keys and word patterns."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.session import work_dir

#: A word is a run of characters other than space and ASCII control white space.
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared work area and read it back,
    which cuts its lineage: a lost executor costs a re-read, not a recompute."""
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def unbounded(df: DataFrame) -> DataFrame:
    """``df`` as a side of a join that always shuffles. For tables that grow with
    the corpus: they are never broadcast, so a join runs alike at every size."""
    return df.hint("merge")


def chunks(sizes: list[int], most: int) -> Iterator[tuple[int, int]]:
    """Consecutive stretches of ``sizes`` that sum to ``most`` at most, or hold
    one item that is larger on its own."""
    first, total = 0, 0
    for i, size in enumerate(sizes):
        if i > first and total + size > most:
            yield first, i
            first, total = i, 0
        total += size
    if first < len(sizes):
        yield first, len(sizes)


def row_key() -> Column:
    """Identity of a document row: equal ids with equal texts are one document."""
    return F.xxhash64(F.col("doc_id"), F.col("text"))
