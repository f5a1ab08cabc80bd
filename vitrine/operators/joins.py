"""Join helpers: broadcast a lookup side only behind a size bound."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A plan whose estimated size is below this many bytes is broadcast. File scans
# estimate their size from the files read, and filters, projections and
# aggregations only shrink it, so the estimate bounds the side; the margin
# covers Parquet's compression.
BROADCAST_MAX_ESTIMATE = 8 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df``'s plan (no job runs)."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size))


def lookup_side(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcast when its size estimate proves it small.

    Any other side is returned unchanged: adaptive execution then picks the
    join from the size measured at run time.
    """
    return F.broadcast(df) if estimated_bytes(df) <= BROADCAST_MAX_ESTIMATE else df


def among(df: DataFrame, column: str, names: Collection[str], how: str = "left_semi") -> DataFrame:
    """Rows of ``df`` whose text ``column`` is one of ``names``, or none of them with ``left_anti``.

    Names are joined, as the optimizer walks a long list in a condition again for every rule and
    every plan that holds it.
    """
    named = df.sparkSession.createDataFrame([(name,) for name in names], f"`{column}` string")
    return df.join(F.broadcast(named), column, how).select(*[F.col(f"`{c}`") for c in df.columns])
