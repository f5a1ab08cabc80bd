"""Publishing to a lasting root: runs in any order, stops and repeated calls give the same store
tables, and the asset store holds no name twice."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from vitrine.plans import feed_rows
from vitrine.sources.asset_store import AssetStore
from vitrine.tables import Tables


def test_asset_store_takes_each_name_once(spark, sample_dir, scratch):
    store = AssetStore(spark, f"{scratch}/small", buckets=4)
    names = lambda *numbers: spark.createDataFrame([(f"S_{i}.jpg",) for i in numbers], "name string")
    files = lambda *numbers: names(*numbers).withColumn("mime_type", F.lit("image/jpeg")).withColumn(
        "content", F.col("name").cast("binary"))
    assert store.stored_among(names(1)).count() == 0
    store.append(files(*range(300)))
    store.append(files(*range(500, 520)))
    found = store.stored_among(names(*range(250, 900))).collect()
    assert sorted(r.name for r in found) == sorted(f"S_{i}.jpg" for i in [*range(250, 300), *range(500, 520)])

    root = f"{scratch}/assets"
    added = feed_rows.store_new_assets(spark, sample_dir, root).collect()
    stored = AssetStore(spark, root).files()
    before = Tables(spark, sample_dir).assets
    assert added and stored.count() == len(added) + before.count() == stored.select("name").distinct().count()
    assert stored.join(before, ["name", "mime_type", "content"]).count() == before.count()
    assert feed_rows.store_new_assets(spark, sample_dir, root).count() == 0


def test_image_files_are_gathered_by_bucket(spark, scratch):
    store = AssetStore(spark, scratch, buckets=4)
    store.append(spark.range(400, numPartitions=8).selectExpr(
        "concat('S_', id, '.jpg') as name", "'image/jpeg' as mime_type", "cast(cast(id as string) as binary) as content"))
    assert store.files().count() == 400 and len(store.files().inputFiles()) == 4
