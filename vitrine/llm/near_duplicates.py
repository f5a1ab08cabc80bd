"""Near-duplicate documents by MinHash signatures and exact confirmation.

Each distinct shingle set gets a signature of minima under 32 hash functions.
Documents are posted under every (coordinate, value) pair of their signature. Two
sets at the wanted similarity agree on at least ``AGREE`` coordinates (all but
about one such pair in 100,000), so each document may skip its ``AGREE - 1``
longest posting lists and still meets every partner in a shorter one. What very
many documents share, like a common passage, is skipped that way.

Documents that meet in a list form a group around the list's smallest id. Groups
are compared in blocks of bounded size on their full shingle sets, and a block
returns links that connect what belongs together instead of all its pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.components import connected_components
from vitrine.llm.shingles import shingle_sets
from vitrine.llm.tables import chunks, stored, table, unbounded

COORDINATES, AGREE = 32, 14
#: Members of a group compared at once, and columns of one partial product.
BLOCK, COLUMNS = 512, 4_096
CHUNK_CHARACTERS = 2_000_000

_RNG = np.random.default_rng(41)
_FACTORS = _RNG.integers(0, 1 << 31, COORDINATES, np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RNG.integers(0, 1 << 32, COORDINATES, np.uint64).astype(np.uint32)


def signature(shingles: np.ndarray) -> np.ndarray:
    low = np.full(COORDINATES, 0xFFFFFFFF, np.uint32)
    for first in range(0, len(shingles), COLUMNS):
        x = (shingles[first:first + COLUMNS] >> np.uint64(32)).astype(np.uint32)
        low = np.minimum(low, (x[:, None] * _FACTORS + _SHIFTS).min(axis=0))
    return low


def signed_sets(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, n_shingles, set_key, minima`` of every document."""
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].where(batch["text"].notna(), "").tolist()
            for first, last in chunks([len(t) for t in texts], CHUNK_CHARACTERS):
                sets = shingle_sets(texts[first:last], width)
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].iloc[first:last], "n_shingles": [len(s) for s in sets],
                    "set_key": [hashlib.blake2b(s.tobytes(), digest_size=12).digest() for s in sets],
                    "minima": [signature(s).view(np.int32) for s in sets]})

    return docs.select("doc_id", "text").mapInPandas(
        sign, "doc_id long, n_shingles long, set_key binary, minima array<int>")


def groups_of_candidates(sets: DataFrame) -> DataFrame:
    """``hub, id``: members of the groups that may hold similar sets."""
    posts = sets.select("id", F.posexplode("minima").alias("coordinate", "value")).select(
        "id", F.xxhash64("coordinate", "value").alias("token"))
    lengths = posts.groupBy("token").agg(F.count("*").alias("n")).where("n > 1")
    shared = posts.join(unbounded(lengths), "token").groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("n", "token"))).alias("tokens"))
    prefix = stored(shared.where(F.size("tokens") >= AGREE).select("id", F.explode(F.slice(
        "tokens", F.lit(1), F.size("tokens") - (AGREE - 1)).getField("token")).alias("token")), "postings")
    hubs = prefix.groupBy("token").agg(F.min("id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    return prefix.join(unbounded(hubs), "token").select("hub", "id").distinct()


def similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of ``sets`` share at least ``percent`` of their union."""
    sizes = np.array([len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    used = times[column] > 1
    names = np.cumsum(times > 1) - 1
    row, column = row[used], names[column[used]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        part = slice(*np.searchsorted(column, [first, first + COLUMNS]))
        held = np.zeros((len(sets), min(COLUMNS, int(column[-1]) + 1 - first)), np.float32)
        held[row[part], column[part] - first] = 1
        common += held @ held.T
    common = common.astype(np.float64)  # counts fit 32 bits, a hundredfold of them may not
    return 100 * common >= percent * (sizes[:, None] + sizes - common)


def spanning_links(ids: np.ndarray, linked: np.ndarray) -> list[tuple[int, int]]:
    """Links from the first member of each component to its others."""
    links, left = [], np.ones(len(ids), bool)
    for root in range(len(ids)):
        if not left[root]:
            continue
        reached = np.zeros(len(ids), bool)
        reached[root] = True
        front = reached
        while front.any():
            front = linked[front].any(axis=0) & ~reached
            reached = reached | front
        left &= ~reached
        links += [(int(ids[root]), int(ids[i])) for i in np.flatnonzero(reached) if i != root]
    return links


def confirmed_links(members: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """``a, b``: links that connect the similar members of each group."""
    sizes = members.groupBy("hub").agg(F.ceil(F.count("*") / (BLOCK // 2)).alias("blocks"))
    block, other = F.pmod(F.xxhash64("id"), F.col("blocks")), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    dealt = members.join(unbounded(sizes), "hub").select("hub", "id", block.alias("block"), other.alias("other"))
    placed = dealt.select("id", F.xxhash64("hub", F.least("block", "other"), F.greatest("block", "other")).alias("task"))
    rows = placed.join(unbounded(texts), "id").repartition("task").sortWithinPartitions("task", "id")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_groups(batches, "task"):
            sets = shingle_sets(group["text"].tolist(), width)
            links = spanning_links(group["id"].to_numpy(), similar(sets, percent))
            if links:
                yield pd.DataFrame(links, columns=["a", "b"])

    return rows.mapInPandas(compare, "a long, b long")


def whole_groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Rows of sorted batches, one frame per value of ``key``."""
    rest = None
    for batch in batches:
        if rest is not None:
            batch = pd.concat([rest, batch], ignore_index=True)
        keys = batch[key].to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist()]
        for first, last in zip(cuts, cuts[1:]):
            yield batch.iloc[first:last]
        rest = batch.iloc[cuts[-1]:] if len(batch) else None
    if rest is not None:
        yield rest


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    Documents are linked if their sets of ``width``-word shingles share at least
    ``percent`` of their union; ``component_id`` is the smallest ``doc_id`` that
    links lead to, and only that document is ``kept``. A document without words
    is linked with nothing. Rows that repeat a ``doc_id`` are linked through it,
    and all rows of the smallest id are kept. Rows with a NULL ``doc_id`` can't
    be named by others: they are their own class, with a NULL ``component_id``,
    and are kept.
    """
    signed = stored(signed_sets(docs.where("doc_id is not null"), width), "signatures")
    classes = signed.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("id"), F.first("minima").alias("minima"))
    classes = stored(classes, "classes")
    members = stored(groups_of_candidates(classes.select("id", "minima")), "groups")
    texts = docs.select(F.col("doc_id").alias("id"), "text").where("text is not null").join(
        unbounded(members.select("id").distinct()), "id", "left_semi")
    same = signed.where("n_shingles > 0").join(
        unbounded(classes.select("set_key", "id")), "set_key").where("doc_id <> id")
    links = confirmed_links(members, texts, width, percent).unionByName(
        same.select(F.col("id").alias("a"), F.col("doc_id").alias("b")))
    found = connected_components(links)
    out = signed.select("doc_id", "n_shingles").join(unbounded(found), F.col("doc_id") == F.col("id"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    unnamed = signed_sets(docs.where("doc_id is null"), width).select(
        "doc_id", "n_shingles", F.lit(None).cast("long").alias("component_id"))
    return out.unionByName(unnamed).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents by four-word shingles."""
    return near_duplicates(table(spark, data_dir, "documents"), width=4)
