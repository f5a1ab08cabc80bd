"""Named input tables of a catalog refresh, read from one folder of Parquet files."""

from __future__ import annotations

from collections.abc import Collection
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators.joins import among

# Catalyst's constraint propagation derives predicates from every filter and
# join condition; over the wide string-cleaning expressions of these jobs it
# costs far more optimizer time than it saves, and never prunes anything here.
# Sessions that have not chosen a value get it switched off.
SESSION_DEFAULTS = {"spark.sql.constraintPropagation.enabled": "false"}


def tune_session(spark: SparkSession) -> None:
    for key, value in SESSION_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


class Tables:
    """Lazily opened landed tables under ``data_dir`` (``<name>.parquet``).

    Every job takes a ``Tables`` (or its DataFrames), so the same code runs on
    a laptop folder or a cluster path.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        tune_session(spark)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.data_dir}/{name}.parquet")

    def part(self, runs: Collection[str] | None = None, stores: Collection[str] | None = None) -> Tables:
        """The same tables, with the landed responses of the given runs and stores only."""
        part = Tables(self.spark, self.data_dir)
        part.responses = self.responses
        if runs is not None:
            part.responses = part.responses.where(F.col("run_id").isin(*runs))
        if stores is not None:
            part.responses = among(part.responses, "store", stores)
        return part

    @cached_property
    def sources(self) -> DataFrame:
        return self.read("feed_sources")

    @cached_property
    def responses(self) -> DataFrame:
        return self.read("landed_responses")

    @cached_property
    def downloads(self) -> DataFrame:
        return self.read("image_downloads")

    @cached_property
    def assets(self) -> DataFrame:
        return self.read("stored_assets")

    @cached_property
    def grid(self) -> DataFrame:
        return self.read("snapshot_grid")
