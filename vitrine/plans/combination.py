"""The combined tables of all stores, kept current store by store.

For every key (product URL, else id, else brand and title) the table holds each store's first row,
and marks the one of the store that takes precedence. When some stores publish new tables, only the
keys whose first row there differs from before are decided anew, among the rows already held of the
other stores. Keys are spread over buckets by their hash, and only buckets with such a key are read
and written again.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators import dedupe, snapshots
from ..operators.joins import among, lookup_side
from ..sources import grid as G
from ..sources.published import PublishedTables
from ..session import work_dir
from ..tables import Tables
from . import publishing, refresh

KEY = ["target", "tier", "dedupe_key"]
HELD = ("bucket string, target string, tier int, dedupe_key string, store string, store_rank int, "
        "cells array<string>, wins boolean")


def published_cells(t: Tables, tables: PublishedTables, target: str, number: int,
                    stores: Collection[str] | None = None) -> DataFrame:
    """``store, store_rank, row_key`` and the published cells of the stores' tables as of manifest
    ``number``. ``row_key`` orders the rows of a store."""
    rows = publishing.published_rows(t.spark, tables, number, stores).where(F.col("target") == target)
    ranks = t.sources.groupBy("store").agg(F.min("store_rank").alias("store_rank"))
    return (rows.withColumn("available_text", F.lit(None).cast("string")).join(lookup_side(ranks), "store")
            .select("store", "store_rank", F.struct("generation", "place").alias("row_key"), *refresh.cell_exprs(target)))


def first_rows(t: Tables, tables: PublishedTables, number: int, stores: Collection[str], buckets: int) -> DataFrame:
    """The first row of every key in each of the stores' tables."""
    parts = []
    for target in ("sale", "collection"):
        fields = G.fields_of(target)
        rows = snapshots.drop_blank_rows(published_cells(t, tables, target, number, stores), fields)
        tier, key = dedupe.tiered_key(F.col("product_url"), F.col(G.id_field(target)), F.col("brand"), F.col("title"))
        rows = rows.select("store", "store_rank", "row_key", tier.alias("tier"), key.alias("dedupe_key"),
                           F.array(*[F.col(f"`{f}`") for f in fields]).alias("cells"))
        parts.append(dedupe.first_per_key(rows, ["store", "tier", "dedupe_key"], ["row_key"])
                     .withColumn("target", F.lit(target)))
    bucket = F.pmod(F.xxhash64(*KEY), F.lit(buckets)).cast("string")
    return parts[0].unionByName(parts[1]).select(bucket.alias("bucket"), *KEY, "store", "store_rank", "cells")


class CombinedTables:
    """The combined tables beside the store tables published under ``root``.

    ``buckets`` belongs to the table: with another number, a new one is built. A store's precedence
    is read when its own table changes.
    """

    def __init__(self, t: Tables, root: str, buckets: int = 64):
        self.t, self.buckets = t, buckets
        self.stores = publishing.store_tables(t.spark, t, root)
        self.held = PublishedTables(t.spark, f"{root.rstrip('/')}/combined-{buckets}", StructType.fromDDL(HELD), by="bucket")

    def update(self, number: int | None = None) -> list[str]:
        """Follow the store tables up to their manifest ``number`` (default: the newest one). Returns
        the buckets that were written.

        A combined table has the number of the manifest that it stands for, so a call that was
        stopped leaves nothing behind that the next one would have to know.
        """
        number = number or max(self.stores.numbers(), default=0)
        done = max(self.held.numbers(), default=0)
        if number <= done:
            return []
        before, now = self.stores.manifest(done) if done else {}, self.stores.manifest(number)
        changed = [store for store, entry in now.items() if entry["version"] != before.get(store, {}).get("version")]
        new = refresh.persist(self.t.spark, first_rows(self.t, self.stores, number, changed, self.buckets), "first-rows")
        sides = new.withColumn("side", F.lit(1))
        if before:
            old = first_rows(self.t, self.stores, done, [s for s in changed if s in before], self.buckets)
            sides = sides.unionByName(old.withColumn("side", F.lit(-1)))
        differing = sides.groupBy("bucket", *KEY, "store", F.xxhash64("cells", "store_rank")).agg(
            F.sum("side").alias("side")).where("side <> 0")
        buckets = sorted(r["bucket"] for r in differing.select("bucket").distinct().collect())
        manifest = self.held.manifest(done) if done else {}
        others = among(self.held.read({b: manifest[b] for b in buckets if b in manifest}), "store", changed, "left_anti")
        rows = others.select(*new.columns).unionByName(new.where(F.col("bucket").isin(buckets)))
        # a key has one row per store at most
        rank = F.row_number().over(Window.partitionBy("bucket", *KEY).orderBy("store_rank", "store"))
        rows = rows.repartition("bucket").withColumn("wins", rank == 1)
        self.held.publish(rows, {b: [] for b in buckets}, manifest, number)
        return buckets

    def rows(self, number: int | None = None) -> DataFrame:
        """``target, store, tier, dedupe_key, cells`` of the combined tables, as of ``number`` or the
        newest state. Cells are in the order of the published columns."""
        return self.held.read(self.held.manifest(number)).where("wins").select(
            "target", "store", "tier", "dedupe_key", "cells")


def update_combined_tables(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The combined sale and collection tables after the latest run, updated from those of the stored
    store tables by deciding only the keys that the run changed.

    With a lasting ``root``, each call goes on from what the calls before it left there.
    """
    t = Tables(spark, data_dir)
    root = root or work_dir(spark, "published")
    publishing.publish_runs(spark, t, root, runs=[refresh.latest_run(t)])
    combined = CombinedTables(t, root)
    for number in combined.stores.numbers():
        combined.update(number)
    return combined.rows()
