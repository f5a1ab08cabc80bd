"""Sinks: versioned snapshot tables, text export and the append-only asset
folder.

A snapshot is replaced by writing a new version directory and only then
marking it current; readers always see a complete version and the previous
one stays readable. The asset folder is append-only: names already stored are
never written again.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet to a path that must not exist yet."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def list_versions(spark: SparkSession, root: str) -> list[str]:
    """Complete versions under ``root`` (directories holding ``_SUCCESS``),
    oldest first."""
    fs, p, jvm = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        if st.isDirectory() and st.getPath().getName().startswith("v="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(st.getPath().toString())
    return sorted(out)


def write_snapshot_version(df: DataFrame, root: str, partition_by: list[str] | None = None,
                           version: str | None = None) -> str:
    """Write ``df`` as a new version ``root/v=<version>``; the version becomes
    visible to ``read_latest`` only once the write has completed."""
    version = version or time.strftime("%Y%m%dT%H%M%S") + f"{int(time.time() * 1e6) % 1000000:06d}"
    return write_table(df, f"{root.rstrip('/')}/v={version}", partition_by)


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    versions = list_versions(spark, root)
    return spark.read.parquet(versions[-1]) if versions else None


def export_text(df: DataFrame, fields: list[str]) -> DataFrame:
    """Columns in published order as text, NULL as ''."""
    return df.select(*[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(c)
                       for c in fields])


def append_assets(new_assets: DataFrame, root: str) -> None:
    """Append new files to the asset store (name, mime_type, content)."""
    new_assets.select("name", "mime_type", "content").write.mode("append").parquet(root)
