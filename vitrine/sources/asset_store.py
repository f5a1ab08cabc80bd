"""A lasting store of image files that never holds a name twice.

Files lie in buckets by the hash of their name. Beside them, each append leaves a Bloom filter of its
names per bucket. A name that no filter knows is new for certain; for the others, only the names in
their buckets are read, never the images.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import sinks

SCHEMA = "name string, mime_type string, content binary, bucket int"
#: Bits of a filter, as Spark's bitmap functions have them, and how many of them a name sets. Some
#: 3,000 names in a bucket leave one new name in 70 to be looked up.
BITS, HASHES = 32_768, 3


class AssetStore:
    """Image files under ``root``. ``buckets`` has to stay the same for the life of the store."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 256):
        self.spark, self.root, self.buckets = spark, root.rstrip("/"), buckets

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("name"), F.lit(self.buckets)).cast("int").alias("bucket")

    def _exists(self, folder: str) -> bool:
        fs, path, _ = sinks._fs(self.spark, f"{self.root}/{folder}")
        return fs.exists(path)

    def files(self) -> DataFrame:
        if not self._exists("files"):
            return self.spark.createDataFrame([], SCHEMA)
        return self.spark.read.schema(SCHEMA).parquet(f"{self.root}/files")

    def stored_among(self, names: DataFrame) -> DataFrame:
        """Those of ``names`` (``name``) that the store holds."""
        if not self._exists("filters"):
            return names.select("name").where("false")
        filters = self.spark.read.schema("bucket int, bits binary").parquet(f"{self.root}/filters").groupBy(
            "bucket").agg(F.bitmap_or_agg("bits").alias("bits"))
        is_set = " and ".join(
            f"shiftright(cast(conv(hex(substring(bits, p{i} div 8 + 1, 1)), 16, 10) as int), p{i} % 8) % 2 = 1"
            for i in range(HASHES))
        maybe = names.select("name", self._bucket(), *_positions()).join(filters, "bucket").where(is_set).select(
            "name", "bucket")
        hit = [r["bucket"] for r in maybe.select("bucket").distinct().collect()]
        return self.files().where(F.col("bucket").isin(hit)).select("name", "bucket").join(
            maybe, ["name", "bucket"], "left_semi").select("name")

    def append(self, new: DataFrame) -> None:
        """Add files (``name, mime_type, content``) under names that the store doesn't hold yet.

        Filters are written first: after a stop in between they know names that aren't there, which
        costs a look, while the other way round a name could be stored twice.

        Files are gathered by bucket, or every task would write to each of them. Spark splits the
        partitions of large buckets again.
        """
        rows = new.select("name", "mime_type", "content", self._bucket())
        bits = new.select(self._bucket(), F.explode(F.array(*_positions())).alias("bit"))
        bits.groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits")).write.mode("append").parquet(
            f"{self.root}/filters")
        rows.hint("rebalance", F.col("bucket")).write.mode("append").partitionBy("bucket").parquet(f"{self.root}/files")


def _positions() -> list[Column]:
    return [F.pmod(F.xxhash64("name", F.lit(i)), F.lit(BITS)).alias(f"p{i}") for i in range(HASHES)]
