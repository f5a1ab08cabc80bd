"""Remove lines that were already seen, up to one edit.

Two lines with at most one edit between them agree on one of their halves. So each
line is posted under its length and both halves, and probes the lists of its own
length and of the next smaller one with the substrings that could be such a half.
Lines that meet in a list are candidates, verified by a bit-parallel edit distance
that only follows the diagonals within reach.

A half that very many lines share would make a candidate of every pair. The lines
of such lists are matched without pairs: lines one replacement apart are equal
without the character at that place, and lines one insertion apart are equal when
the longer one loses a character. The first line under each such key is enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.tables import chunks, stored, table, unbounded

#: Edits between two lines that count as one. The keys below rely on it being 1.
EDITS = 1
#: Lines of a list of which all pairs are verified.
LIST = 24
CHUNK_CHARACTERS = 1_000_000

_BASE = np.uint64(0x5851F42D4C957F2D)
_BACK = np.uint64(pow(int(_BASE), -1, 1 << 64))
_POWERS: dict[np.uint64, np.ndarray] = {}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, CHUNK_CHARACTERS + 1), base)
        steps[0] = 1
        known = _POWERS[base] = np.multiply.accumulate(steps)
    return known[:n]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    return x ^ (x >> np.uint64(29))


class Prefixes:
    """Hashes of any substring of joined lines, from sums over their prefixes."""

    def __init__(self, lines: list[str]):
        codes = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32)
        terms = _mixed(codes.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(codes))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
        self.lengths = np.array([len(t) for t in lines], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def part(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return (self.sums[last] - self.sums[first]) * _powers(_BACK, len(self.sums))[first]


def half_keys(lines: list[str]) -> np.ndarray:
    """Four keys a line: its halves under its own length, and the substrings that
    would be the halves of a line shorter by one."""
    text = Prefixes(lines)
    start, n = text.starts, text.lengths
    half, less = n // 2, (n - 1) // 2
    key = lambda part, side, length: _mixed(_mixed(part) + (2 * length + side).astype(np.uint64))
    return np.stack([
        key(text.part(start, start + half), 0, n), key(text.part(start + half, start + n), 1, n),
        key(text.part(start, start + less), 0, n - 1), key(text.part(start + less + 1, start + n), 1, n - 1)],
        axis=1).view(np.int64)


def within_edits(a: str, b: str, most: int) -> bool:
    """Whether the edit distance of ``a`` and ``b`` is ``most`` at most.

    Bit ``i`` of the vectors stands for the ``i``-th of the ``2 * most + 1``
    diagonals around the main one, and says how the distance changes from the
    cell above; one step handles a character of ``b`` on all diagonals.
    """
    if abs(len(a) - len(b)) > most:
        return False
    if len(a) <= most:
        return True if len(b) <= most else within_edits(b, a, most)
    width = 2 * most + 1
    full = (1 << width) - 1
    places: dict[str, int] = {}
    for i, c in enumerate(a[:most]):
        places[c] = places.get(c, 0) | 1 << i + most + 1
    # places: for each character, the diagonals on which it stands in the current step
    rises, falls, distance = full & ~((1 << most) - 1), 0, most
    at = 0
    for j, c in enumerate(b):
        at = j + most
        places = {k: v >> 1 for k, v in places.items() if v >> 1}
        if at < len(a):
            places[a[at]] = places.get(a[at], 0) | 1 << width - 1
        equal = places.get(c, 0)
        flat = (((equal & rises) + rises) ^ rises) | equal | falls
        right_up = falls | full & ~(flat | rises)
        right_down = flat & rises
        if at < len(a):
            distance += not flat >> width - 1 & 1
        else:
            bit = len(a) - 1 - j + most
            distance += (right_up >> bit & 1) - (right_down >> bit & 1)
        flat &= full
        rises, falls = right_down & full | full & ~(flat >> 1 | right_up), flat >> 1 & right_up
    return distance <= most


def lines_of(docs: DataFrame, shortest: int) -> DataFrame:
    """``name, line, at``: the lines of ``shortest`` characters or more, with a
    hash that stands for the line, and where it is."""
    return (docs.where("doc_id is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("number", "line"))
            .where(F.length(F.trim("line")) >= shortest)
            .select(F.xxhash64("line").alias("name"), "line", F.struct("doc_id", "number").alias("at")))


def keyed_lines(lines: DataFrame) -> DataFrame:
    """``name, at, times, k0 .. k3`` of every distinct line: its first place, how
    often it occurs, and its keys."""
    def add_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["line"].tolist()
            for first, last in chunks([len(t) for t in texts], CHUNK_CHARACTERS):
                part = batch.iloc[first:last][["name", "doc_id", "number"]]
                keys = half_keys(texts[first:last])
                yield part.assign(**{f"k{i}": keys[:, i] for i in range(4)})

    rows = lines.select("name", "at.doc_id", "at.number", "line").mapInPandas(
        add_keys, "name long, doc_id long, number int, k0 long, k1 long, k2 long, k3 long")
    return rows.groupBy("name").agg(
        F.min(F.struct("doc_id", "number")).alias("at"), F.count("*").alias("times"),
        *[F.first(f"k{i}").alias(f"k{i}") for i in range(4)])


def verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``name`` of the later line of each pair ``early, late`` within reach."""
    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            near = [within_edits(a, b, EDITS) for a, b in zip(batch["a"], batch["b"])]
            yield batch.loc[near, ["name"]]

    return (pairs.join(texts.select(F.col("name").alias("early"), F.col("line").alias("a")), "early")
            .join(texts.select(F.col("name").alias("late"), F.col("line").alias("b")), "late")
            .select(F.col("late").alias("name"), "a", "b").mapInPandas(check, "name long"))


def matched_without_pairs(lines: DataFrame) -> DataFrame:
    """``name`` of the lines (``name, at, line``) one edit from an earlier one."""
    def shorten(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, doc_id, number, line in batch.itertuples(index=False):
                text = Prefixes([line])
                n = len(line)
                place, zero = np.arange(n), np.zeros(n, np.int64)
                ahead, behind = text.part(zero, place), text.part(place + 1, zero + n)
                without = ahead + behind * _powers(_BASE, n)
                replaced = _mixed(_mixed(without) + (place + 2).astype(np.uint64))
                whole = text.part(zero[:1], zero[:1] + n)
                # a run of equal characters loses any of them to the same effect
                keys = np.concatenate([replaced, _mixed(np.unique(without)), _mixed(whole)]).view(np.int64)
                kinds = np.repeat([0, 1, 2], [n, len(keys) - n - 1, 1])
                for first in range(0, len(keys), CHUNK_CHARACTERS):
                    part = slice(first, first + CHUNK_CHARACTERS)
                    yield pd.DataFrame({"key": keys[part], "kind": kinds[part], "name": name,
                                        "doc_id": doc_id, "number": number})

    rows = lines.select("name", "at.doc_id", "at.number", "line").mapInPandas(
        shorten, "key long, kind int, name long, doc_id long, number int").select(
        "key", "kind", "name", F.struct("doc_id", "number").alias("at"))
    rows = stored(rows, "variants")
    first = rows.groupBy("key").agg(*[
        F.min(F.when(F.col("kind") == k, F.col("at"))).alias(f"first{k}") for k in range(3)])
    earlier = (F.when(F.col("kind") == 0, F.col("first0")).when(F.col("kind") == 1, F.col("first2"))
               .otherwise(F.col("first1")))
    return rows.join(first, "key").where(earlier < F.col("at")).select("name")


def lines_near_earlier_ones(lines: DataFrame, known: DataFrame) -> DataFrame:
    """``name`` of the distinct lines (``known``) within reach of an earlier one."""
    posts = stored(known.select("name", "at", F.explode(F.array(*[
        F.struct(F.col(f"k{i}").alias("key"), F.lit(i < 2).alias("own")) for i in range(4)])).alias("k")).select(
        "k.key", "k.own", "name", "at"), "postings")
    sizes = posts.groupBy("key").agg(F.count("*").alias("n"), F.max("own").alias("used")).where("n > 1 and used")
    shared = stored(posts.join(sizes.select("key", "n"), "key"), "shared")
    short = shared.where(F.col("n") <= LIST)
    a = short.where("own").select("key", F.col("name").alias("x"), F.col("at").alias("x_at"))
    b = short.select("key", F.col("name").alias("y"), F.col("at").alias("y_at"))
    before = F.col("x_at") < F.col("y_at")
    pairs = stored(a.join(b, "key").where("x <> y").select(
        F.when(before, F.col("x")).otherwise(F.col("y")).alias("early"),
        F.when(before, F.col("y")).otherwise(F.col("x")).alias("late")).distinct(), "pairs")
    crowded = stored(shared.where(F.col("n") > LIST).select("name", "at").distinct(), "crowded")
    wanted = pairs.select(F.col("early").alias("name")).unionByName(
        pairs.select(F.col("late").alias("name"))).unionByName(crowded.select("name")).distinct()
    texts = stored(lines.select("name", "line").join(
        unbounded(wanted), "name", "left_semi").dropDuplicates(["name"]), "texts")
    return verified(pairs, texts).unionByName(
        matched_without_pairs(crowded.join(texts, "name"))).distinct()


def kept_lines(text: Column, dropped: Column) -> Column:
    return F.array_join(F.filter(
        F.split(text, "\n"), lambda line, i: ~F.array_contains(dropped, i)), "\n")


def drop_seen_lines(docs: DataFrame, shortest: int = 20) -> DataFrame:
    """``docs`` without the lines that equal an earlier line up to one edit, and
    with ``dropped_lines``, the numbers of those that went (from 0).

    Earlier means in a document with a smaller ``doc_id``, or above in the same
    one, and is judged on the input. Lines of fewer than ``shortest`` characters
    without outer spaces always stay. A NULL text stays NULL. Rows that repeat a
    ``doc_id`` lose the same line numbers; rows with a NULL one stay as they are.
    A column of ``docs`` named ``dropped_lines`` is replaced.
    """
    lines = lines_of(docs, shortest)
    known = stored(keyed_lines(lines), "lines")
    near = lines_near_earlier_ones(lines, known).withColumn("near", F.lit(True))
    gone = known.join(near, "name", "left").where("times > 1 or near").select(
        "name", F.when(F.col("near"), None).otherwise(F.col("at")).alias("stays"))
    dropped = (lines.select("name", "at").join(gone, "name").where(~F.col("at").eqNullSafe(F.col("stays")))
               .groupBy(F.col("at.doc_id").alias("_doc")).agg(F.collect_set("at.number").alias("_dropped")))
    kept = [c for c in docs.columns if c != "dropped_lines"]
    return docs.select(*kept).join(
        unbounded(stored(dropped, "dropped")), F.col("doc_id") == F.col("_doc"), "left").select(
        *[F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(
            kept_lines(F.col("text"), F.col("_dropped"))).alias("text") if c == "text" else F.col(f"`{c}`") for c in kept],
        F.coalesce(F.sort_array("_dropped"), F.array().cast("array<int>")).alias("dropped_lines"))


def document_line_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with the lines that they lose and the text that is left."""
    return drop_seen_lines(table(spark, data_dir, "documents").select("doc_id", "text"))
