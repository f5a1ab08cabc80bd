"""Near-duplicate embeddings, found exactly.

Two unit vectors with a cosine of at least ``c`` are at most ``sqrt(2 - 2c)`` apart. Vectors are
rotated onto their principal axes, and the axes dealt out to blocks, so that each block holds a
share of the variance. If each block may have that share of the squared distance, close vectors
keep within it in one block at least.

Each block is joined on its own: its leading axis is cut into strips as wide as two such
distances, and a vector goes to its own strip and to the neighbour it is nearer to. Strips with
many vectors are compared in parts of bounded size. What is close enough in a block is compared
in full. A pair counts in the first block that finds it, which rounded coordinates decide alike in
every task. Only counts and links that hold groups together leave a task, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.components import connected_components
from vitrine.llm.tables import stored, table, unbounded

#: Axes in a block.
AXES = 16
#: Steps of the rounded coordinates in a unit. Products of rounded unit vectors are exact in 32-bit floats.
STEPS = 2_048
#: Vectors of a strip compared at once, and rows and columns of one partial product.
PART, ROWS, COLUMNS = 32_768, 512, 8_192


def unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # squares of any component fit a double
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of doubles, shorter ones filled up with zeros."""
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return out


@dataclass(frozen=True)
class Blocks:
    """The rotation, the blocks of its axes, and the rounded distance allowed in each block."""

    rotation: np.ndarray
    axes: list[np.ndarray]
    reach: list[int]

    @classmethod
    def of(cls, moments: np.ndarray, cosine: float) -> Blocks:
        """Blocks for unit vectors whose products of components sum to ``moments``."""
        variance, rotation = np.linalg.eigh(moments)
        variance, rotation = np.maximum(variance[::-1], 0), rotation[:, ::-1]
        n = ceil(len(variance) / AXES)
        axes = [np.arange(i, len(variance), n) for i in range(n)]
        shares = np.array([variance[a].sum() for a in axes]) / variance.sum()
        # rounding moves a coordinate by half a step, so a difference by one
        reach = [ceil(sqrt(max(0.0, 2 - 2 * cosine) * share) * STEPS + sqrt(len(a))) + 1
                 for a, share in zip(axes, shares)]
        return cls(rotation, axes, reach)

    def rounded(self, units: np.ndarray) -> np.ndarray:
        return np.rint(units @ self.rotation * STEPS).astype(np.int16)

    def within(self, block: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which pairs of rounded vectors are within reach in ``block``."""
        a, b = (x[:, self.axes[block]].astype(np.float32) for x in (a, b))
        return (a ** 2).sum(1)[:, None] + (b ** 2).sum(1) - 2 * (a @ b.T) <= self.reach[block] ** 2


@dataclass
class Vectors:
    """Vectors of one part of a strip. ``home`` marks those whose own strip it is."""

    ids: np.ndarray
    copies: np.ndarray
    home: np.ndarray
    rounded: np.ndarray
    units: np.ndarray

    def only(self, rows: np.ndarray | slice) -> Vectors:
        return Vectors(self.ids[rows], self.copies[rows], self.home[rows], self.rounded[rows], self.units[rows])


class Ties:
    """Links that connect what belongs together, one per vector at most."""

    def __init__(self, ids: np.ndarray):
        self.ids, self.root = np.sort(ids), np.arange(len(ids))
        self.links: list[np.ndarray] = []

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        a, b = np.searchsorted(self.ids, a), np.searchsorted(self.ids, b)
        while True:
            low, high = np.minimum(self.root[a], self.root[b]), np.maximum(self.root[a], self.root[b])
            apart = low < high
            if not apart.any():
                return
            high, first = np.unique(high[apart], return_index=True)
            low = low[apart][first]
            self.links.append(np.stack([self.ids[low], self.ids[high]], axis=1))
            self.root[high] = low
            while (self.root != self.root[self.root]).any():
                self.root = self.root[self.root]


def linked(blocks: Blocks, block: int, cosine: float, a: Vectors,
           b: Vectors) -> Iterator[tuple[Vectors, Vectors, np.ndarray]]:
    """Pieces of the table of links between ``a`` and ``b`` that ``block`` is the first to find."""
    for i in range(0, len(a.ids), ROWS):
        for j in range(0, len(b.ids), COLUMNS):
            rows, columns = a.only(slice(i, i + ROWS)), b.only(slice(j, j + COLUMNS))
            near = blocks.within(block, rows.rounded, columns.rounded)
            _, *same = np.intersect1d(rows.ids, columns.ids, assume_unique=True, return_indices=True)
            near[tuple(same)] = False
            some, others = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
            rows, columns = rows.only(some), columns.only(others)
            found = near[np.ix_(some, others)] & (rows.units @ columns.units.T >= cosine)
            for earlier in range(block) if found.any() else ():
                found &= ~blocks.within(earlier, rows.rounded, columns.rounded)
            if found.any():
                yield rows, columns, found


def strips(vectors: DataFrame, blocks: Blocks, width: int) -> DataFrame:
    """``block, strip, home`` and the vector, for each strip that it takes part in."""
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rounded = blocks.rounded(unit(matrix(batch["embedding"], width)))
            batch = batch.assign(rounded=[r.tobytes() for r in rounded])
            for block, (axes, reach) in enumerate(zip(blocks.axes, blocks.reach)):
                leading = rounded[:, axes[0]].astype(np.int64)
                own = leading // (2 * reach)
                nearer = np.where(leading - own * 2 * reach < reach, own - 1, own + 1)
                for home, strip in ((True, own), (False, nearer)):
                    yield batch.assign(block=block, strip=strip, home=home)

    return vectors.mapInPandas(place, f"id long, copies long, embedding {dict(vectors.dtypes)['embedding']}, "
                                      "rounded binary, block int, strip int, home boolean")


def links_between(vectors: DataFrame, cosine: float, width: int) -> DataFrame:
    """``a, b, n``: links that connect the vectors (``id, copies, embedding``) at ``cosine`` or
    above, and with a NULL ``b``, the ``copies`` of others that ``a`` is linked with."""
    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        moments = np.zeros((width, width))
        for batch in batches:
            units = unit(matrix(batch["embedding"], width))
            moments += units.T @ units
        yield pd.DataFrame({"i": range(width), "row": list(moments)})

    rows = vectors.mapInPandas(sums, "i int, row array<double>").select("i", F.posexplode("row").alias("j", "v"))
    moments = np.zeros((width, width))
    for r in rows.groupBy("i", "j").agg(F.sum("v").alias("v")).collect():
        moments[r["i"], r["j"]] = r["v"]
    if not moments.any():
        return vectors.select(F.col("id").alias("a"), F.col("id").alias("b"), F.lit(0).cast("long").alias("n"))
    blocks = Blocks.of(moments, cosine)

    placed = strips(vectors, blocks, width)
    # a unit vector has few strips to go to, whatever the number of vectors
    parts = F.broadcast(placed.groupBy("block", "strip").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts")))
    part, other = F.pmod(F.xxhash64("id"), "parts").cast("int"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    tasks = (placed.join(parts, ["block", "strip"]).withColumn("part", part).withColumn("other", other)
             .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
             .drop("parts", "other"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        everything = Vectors(group["id"].to_numpy(), group["copies"].to_numpy(), group["home"].to_numpy(bool),
                             np.frombuffer(b"".join(group["rounded"]), np.int16).reshape(len(group), -1),
                             unit(matrix(group["embedding"], width)))
        part, low, high = group["part"].to_numpy(), group["low"].iloc[0], group["high"].iloc[0]
        a, b = everything.only(part == low), everything.only(part == high)
        counts, ties = pd.Series(0, everything.ids), Ties(everything.ids)
        for homes, others in [(a, b), (b, a)][:1 if low == high else 2]:
            for rows, columns, found in linked(blocks, group["block"].iloc[0], cosine, homes.only(homes.home), others):
                counts[rows.ids] += found @ columns.copies
                i, j = np.nonzero(found)
                ties.add(rows.ids[i], columns.ids[j])
        counts = counts[counts > 0]
        links = np.concatenate([np.zeros((0, 2), np.int64), *ties.links])
        return pd.DataFrame({"a": np.concatenate([counts.index, links[:, 0]]),
                             "b": pd.array([None] * len(counts) + links[:, 1].tolist(), "Int64"),
                             "n": np.concatenate([counts, np.zeros(len(links), np.int64)])})

    return tasks.groupBy("block", "strip", "low", "high").applyInPandas(compare, "a long, b long, n long")


def close_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id, embedding``).

    Two rows are linked if the cosine of their vectors, in doubles, is at least ``cosine``.
    ``n_links`` counts the other rows linked with a row, ``component_id`` is the smallest
    ``vec_id`` that links lead to, and ``kept`` marks the row of that id. Vectors that are NULL,
    empty or zero, or hold a NULL, NaN or infinite component, are linked with nothing. Of vectors
    of different lengths, the shorter one counts as filled up with zeros. Rows that repeat a
    ``vec_id`` are rows like others; a NULL ``vec_id`` names no component while there is another.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.coalesce(F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", F.when(usable, F.col("embedding")).alias("embedding"))

    # equal vectors are compared once; the number of a class is written, so it stays the same
    classes = rows.where("embedding is not null").groupBy("embedding").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    classes = stored(classes.withColumn("id", F.monotonically_increasing_id()), "vectors")
    width = classes.agg(F.max(F.size("embedding"))).first()[0] or 1
    found = stored(links_between(classes.select("id", "copies", "embedding"), cosine, width), "links")

    counts = found.where("b is null").groupBy("a").agg(F.sum("n").alias("n"))
    groups = connected_components(found.where("b is not null").select("a", "b"))
    named = classes.select("embedding", "copies", "vec_id", "id").join(
        unbounded(counts), F.col("id") == F.col("a"), "left").drop("a").join(
        unbounded(groups.withColumnRenamed("id", "member")), F.col("id") == F.col("member"), "left").select(
        "embedding", "vec_id", F.coalesce("component", "id").alias("component"),
        (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    named = stored(named, "components")
    lowest = named.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    result = named.join(unbounded(lowest), "component").select("embedding", "n_links", "component_id")
    out = rows.where("embedding is not null").join(unbounded(result), "embedding").select(
        "vec_id", "n_links", "component_id")
    alone = rows.where("embedding is null").select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                                   F.col("vec_id").alias("component_id"))
    return out.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def close_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all embeddings."""
    return close_vectors(table(spark, data_dir, "embeddings"))
