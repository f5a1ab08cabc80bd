"""How the vocabulary of each source differs from other sources of its language.

The documents are read twice. The first pass counts in how many documents each term occurs and
keeps the terms that are frequent enough, exactly. These are cut into shards of bounded size, and
each shard gets a minimal perfect hash: a function that gives its terms the numbers from 0 on, and
stores them to tell other terms apart. The second pass counts the occurrences of kept terms per
source in dense arrays under these numbers.

Shares of terms are whole numbers of billionths, so results don't depend on how the work is cut.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.tables import chunks, stored, table, unbounded

CHUNK_CHARACTERS = 4_000_000
#: Distinct terms counted in a worker, and numbers it holds for its sources, before it passes them on.
HELD_TERMS, HELD_SLOTS = 500_000, 16_000_000
#: Bytes of terms in a shard, on average, and in the shards broadcast for one reading of the documents.
SHARD_BYTES, ROUND_BYTES = 128_000, 64_000_000
#: Sources whose counts meet in one task.
SOURCES = 128
UNIT = 1_000_000_000

#: Upper-case ASCII letters as lower-case ones, other ASCII characters as spaces.
_LETTERS = bytes(b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalpha() else 0x20 for b in range(256))


def terms_of(text: str) -> list[bytes]:
    """Runs of letters and non-ASCII characters; only A-Z are lower-cased."""
    return text.encode("utf-8", "surrogatepass").translate(_LETTERS).split()


def shard_of(term: bytes, shards: int) -> int:
    return zlib.crc32(term) % shards


@dataclass(frozen=True)
class PerfectHash:
    """Numbers ``0 .. n-1`` for ``n`` distinct terms.

    On each level, terms that alone hash to a place keep it; the others go on to the next level
    with another hash function. A term that isn't among the ``n`` may find a place too, but not
    its own text there.
    """

    levels: list[np.ndarray]
    terms: pa.Array

    @classmethod
    def of(cls, terms: list[str]) -> PerfectHash:
        left, levels, order, used = np.array(terms, object), [], [], 0
        while len(left):
            places = 2 * len(left) + 1
            at = cls._places(left, len(levels), places)
            alone = np.bincount(at, minlength=places)[at] == 1
            number = np.full(places, -1, np.int32)
            number[at[alone]] = used + np.arange(alone.sum())
            levels.append(number)
            order += left[alone].tolist()
            used, left = len(order), left[~alone]
        return cls(levels, pa.array(order, pa.string()))

    @staticmethod
    def _places(terms: np.ndarray, level: int, places: int) -> np.ndarray:
        hashed = pd.util.hash_array(terms, hash_key=f"{level:016d}", categorize=False)
        return (hashed % np.uint64(places)).astype(np.int64)

    def __len__(self) -> int:
        return len(self.terms)

    def numbers(self, terms: np.ndarray) -> np.ndarray:
        """The number of each term, -1 for terms that have none."""
        found, left = np.full(len(terms), -1, np.int64), np.arange(len(terms))
        for level, number in enumerate(self.levels):
            if not len(left):
                break
            found[left] = number[self._places(terms[left], level, len(number))]
            left = left[found[left] < 0]
        placed = np.flatnonzero(found >= 0)
        own = pc.equal(self.terms.take(pa.array(found[placed])), pa.array(terms[placed], pa.string()))
        found[placed[~own.to_numpy(zero_copy_only=False)]] = -1
        return found


def frequent_terms(docs: DataFrame, least: int) -> DataFrame:
    """``lang, term`` of all terms in at least ``least`` documents of a language."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, Counter] = defaultdict(Counter)

        def rows() -> Iterator[pd.DataFrame]:
            for lang, counts in held.items():
                yield pd.DataFrame({"lang": lang, "term": [t.decode("utf-8", "replace") for t in counts],
                                    "n": list(counts.values())})
            held.clear()

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                held[lang].update(set(terms_of(text)))
                if len(held[lang]) > HELD_TERMS:
                    yield from rows()
            if sum(map(len, held.values())) > HELD_TERMS:
                yield from rows()
        yield from rows()

    found = docs.select("lang", "text").mapInPandas(count, "lang string, term string, n long")
    return found.groupBy("lang", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("lang", "term")


def hashed_terms(kept: DataFrame, shards: int) -> DataFrame:
    """``lang, shard, levels, terms``: the perfect hash of each shard, its terms in their order."""
    def build(shard: pd.DataFrame) -> pd.DataFrame:
        hashed = PerfectHash.of(shard["term"].tolist())
        return pd.DataFrame({"lang": shard["lang"].iloc[:1], "shard": shard["shard"].iloc[:1],
                             "levels": [[number.tobytes() for number in hashed.levels]],
                             "terms": [hashed.terms.to_pylist()]})

    rows = kept.withColumn("shard", (F.crc32("term") % shards).cast("int"))
    return rows.groupBy("lang", "shard").applyInPandas(
        build, "lang string, shard int, levels array<binary>, terms array<string>")


def rounds_of(hashes: DataFrame) -> Iterator[dict[tuple[str, int], PerfectHash]]:
    """The perfect hashes of all shards, in parts of ``ROUND_BYTES`` at most."""
    size = F.aggregate("levels", F.lit(0), lambda n, level: n + F.octet_length(level)) + F.aggregate(
        "terms", F.lit(0), lambda n, term: n + F.octet_length(term) + 4)
    sizes = hashes.select("lang", "shard", size.alias("n")).orderBy("lang", "shard").collect()
    for first, last in chunks([r["n"] for r in sizes], ROUND_BYTES):
        bounds = [F.struct(F.lit(r["lang"]), F.lit(r["shard"])) for r in (sizes[first], sizes[last - 1])]
        part = hashes.where(F.struct("lang", "shard").between(*bounds)).toArrow()
        yield {(lang.as_py(), shard.as_py()): PerfectHash(
                   [np.frombuffer(level, np.int32) for level in levels.as_py()], pa.array(terms.as_py(), pa.string()))
               for lang, shard, levels, terms in zip(*part.columns)}


class Numbering:
    """Numbers that the terms of a language have over all its shards of one round.

    A term is looked up in its shard once; the number is remembered while there is room.
    """

    def __init__(self, hashes: dict[int, PerfectHash], shards: int):
        self.hashes, self.shards, self.known = hashes, shards, {}
        self.order = sorted(hashes)
        self.starts = np.concatenate([[0], np.cumsum([len(hashes[shard]) for shard in self.order])]).astype(np.int64)

    def __len__(self) -> int:
        return int(self.starts[-1])

    def look_up(self, terms: set[bytes]) -> None:
        """Find the numbers of all ``terms``, -1 for terms that have none."""
        new = defaultdict(list)
        for term in terms.difference(self.known):
            new[shard_of(term, self.shards)].append(term)
        for some in new.values():
            self.known.update(dict.fromkeys(some, -1))
        for shard, start in zip(self.order, self.starts.tolist()):
            if some := new.get(shard):
                found = self.hashes[shard].numbers(np.array([t.decode("utf-8", "replace") for t in some], object))
                self.known.update((t, start + n) for t, n in zip(some, found.tolist()) if n >= 0)

    def by_shard(self, counts: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Shard, slots in it and their counts, for every shard with counts other than 0."""
        some = np.flatnonzero(counts)
        cuts = np.searchsorted(some, self.starts)
        for shard, start, first, last in zip(self.order, self.starts, cuts, cuts[1:]):
            if last > first:
                yield shard, some[first:last] - start, counts[some[first:last]]


def slot_counts(docs: DataFrame, known: Broadcast, shards: int) -> DataFrame:
    """``lang, source, shard, slot, n``: occurrences of the terms of one round."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, held, dense = defaultdict(dict), defaultdict(Counter), {}
        for (lang, shard), hashed in known.value.items():
            hashes[lang][shard] = hashed
        numberings = {lang: Numbering(of_lang, shards) for lang, of_lang in hashes.items()}

        def settle() -> None:
            for lang, numbering in numberings.items():
                of_lang = {key: words for key, words in held.items() if key[0] == lang}
                numbering.look_up(set().union(*of_lang.values()))
                for key, words in of_lang.items():
                    if key not in dense:
                        dense[key] = np.zeros(len(numbering), np.int64)
                    numbers = np.fromiter(map(numbering.known.__getitem__, words), np.int64, len(words))
                    some = numbers >= 0
                    dense[key][numbers[some]] += np.fromiter(words.values(), np.int64, len(words))[some]
                if len(numbering.known) > HELD_TERMS // 2 // len(numberings):
                    numbering.known.clear()
            held.clear()

        def rows() -> Iterator[pd.DataFrame]:
            found = [(*key, *part) for key, counts in dense.items() for part in numberings[key[0]].by_shard(counts)]
            dense.clear()
            if found:  # without rows, the columns of arrays would have no type
                yield pd.DataFrame(found, columns=["lang", "source", "shard", "slots", "counts"])

        for batch in batches:
            for first, last in chunks(batch["text"].str.len().tolist(), CHUNK_CHARACTERS):
                for (lang, source), texts in batch.iloc[first:last].groupby(["lang", "source"])["text"]:
                    if lang in numberings:
                        held[lang, source].update(terms_of(" ".join(texts)))
                slots = sum(len(numberings[lang]) for lang, _ in {*dense, *held})
                if sum(map(len, held.values())) > HELD_TERMS // 2 or slots > HELD_SLOTS:
                    settle()
                if slots > HELD_SLOTS:
                    yield from rows()
        settle()
        yield from rows()

    found = docs.mapInPandas(count, "lang string, source string, shard int, slots array<int>, counts array<long>")
    return found.select("lang", "source", "shard", F.explode(F.arrays_zip("slots", "counts")).alias("c")).groupBy(
        "lang", "source", "shard", F.col("c.slots").alias("slot")).agg(F.sum("c.counts").alias("n"))


def share(count: str, total: str, terms: str) -> F.Column:
    """Billionths of all occurrences, with two more of each term, plus one."""
    return F.expr(f"1 + cast({UNIT} * cast({count} + 2 as decimal(28, 0)) as decimal(38, 0)) "
                  f"div cast({total} + 2 * {terms} as decimal(28, 0))")


def divergence(p: str, q: str) -> F.Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) div ({p} + {q})")


def between_sources(counts: DataFrame, groups: DataFrame, sizes: DataFrame, shards: int) -> DataFrame:
    """``lang, source, item, value``: the divergence of every two sources of a language, summed
    over its terms. Counts meet per shard, in blocks of sources of bounded size."""
    arrays = counts.groupBy("lang", "source", "shard").agg(F.collect_list(F.struct("slot", "n")).alias("counts"))
    every = groups.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    rows = every.join(unbounded(sizes), ["lang", "shard"], "left").join(
        unbounded(arrays), ["lang", "source", "shard"], "left")
    blocks = groups.groupBy("lang").agg(F.ceil(F.count("*") / (SOURCES // 2)).cast("int").alias("blocks"))
    block, other = F.pmod(F.xxhash64("source"), "blocks").cast("int"), F.sequence(F.lit(0), F.col("blocks") - 1)
    placed = (rows.join(blocks, "lang").withColumn("block", block).withColumn("other", F.explode(other))
              .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
              .select("lang", "shard", "low", "high", "block", "source", "total", "terms", "size",
                      F.col("counts.slot").alias("slots"), F.col("counts.n").alias("ns")))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("source")
        size = 0 if group["size"].isna().iloc[0] else int(group["size"].iloc[0])
        rest = group["total"].to_numpy() + 2 * group["terms"].to_numpy()
        shares = np.zeros((len(group), size), np.int64)
        for row, whole, slots, ns in zip(shares, rest.tolist(), group["slots"], group["ns"]) if size else ():
            row[:] = 1 + 2 * UNIT // whole
            if slots is not None:
                row[slots] = [1 + UNIT * (n + 2) // whole for n in ns.tolist()]
        names, blocks = group["source"].to_numpy(), group["block"].to_numpy()
        apart = group["low"].iloc[0] != group["high"].iloc[0]
        found = []
        for i, p in enumerate(shares):
            # within one block every two sources meet, between two only those of different blocks
            others = i + 1 + np.flatnonzero((blocks[i + 1:] != blocks[i]) | (not apart))
            q = shares[others]
            values = ((q - p) ** 2 // np.maximum(q + p, 1)).sum(axis=1)
            found += [(names[i], names[j], v) for j, v in zip(others, values.tolist())]
        out = pd.DataFrame(found, columns=["source", "item", "value"])
        return out.assign(lang=group["lang"].iloc[0])[["lang", "source", "item", "value"]]

    one_way = placed.groupBy("lang", "shard", "low", "high").applyInPandas(
        compare, "lang string, source string, item string, value long").groupBy("lang", "source", "item").agg(
        F.sum("value").alias("value"))
    return one_way.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("back")).select(
        "lang", F.when(F.col("back"), F.col("item")).otherwise(F.col("source")).alias("source"),
        F.when(F.col("back"), F.col("source")).otherwise(F.col("item")).alias("item"), "value")


def source_divergence(docs: DataFrame, least: int = 10, top: int = 10) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language in ``docs``
    (``text, lang, source``).

    A language keeps the terms that occur in at least ``least`` of its documents. ``part`` is
    ``pair`` for the divergence from each other source of the language, and ``term`` for the
    ``top`` terms that are more frequent in the source than in the whole language. The divergence
    of two shares is the square of their difference over their sum, rounded down; ranks go by
    value, then by name. NULLs count as empty strings, so documents without a language or source
    are a group like others. Sources without any term are compared as well. Repeated rows count
    each time.

    The documents are read once for the frequencies and once for every ``ROUND_BYTES`` of kept terms.
    """
    empty = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    docs = docs.select(*map(empty, ("lang", "source", "text")))
    context = docs.sparkSession.sparkContext
    kept = stored(frequent_terms(docs, least), "kept-terms")
    size = kept.groupBy("lang").agg(F.sum(F.octet_length("term") + 8).alias("n")).agg(F.max("n")).first()[0]
    shards = -(-(size or 1) // SHARD_BYTES)
    hashes = stored(hashed_terms(kept, shards), "hashed-terms")
    terms = hashes.select("lang", "shard", F.posexplode("terms").alias("slot", "term"))
    counted = [stored(slot_counts(docs, context.broadcast(part), shards), "term-counts")
               for part in rounds_of(hashes)]
    nothing = terms.where("false").select("lang", F.col("term").alias("source"), "shard", "slot",
                                            F.lit(0).cast("long").alias("n"))
    counts = reduce(DataFrame.unionByName, counted, nothing)

    sizes = hashes.select("lang", "shard", F.size("terms").alias("size"))
    vocabulary = sizes.groupBy("lang").agg(F.sum("size").alias("terms"))
    groups = (docs.groupBy("lang", "source").agg(F.lit(1))
              .join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
              .join(vocabulary, "lang", "left")
              .select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"),
                      F.coalesce("terms", F.lit(0)).alias("terms")))
    groups = stored(groups, "groups")
    pairs = between_sources(counts, groups, sizes, shards).withColumn("part", F.lit("pair"))

    whole = counts.groupBy("lang", "shard", "slot").agg(F.sum("n").alias("lang_n"))
    totals = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"))
    shares = (counts.join(whole, ["lang", "shard", "slot"]).join(groups, ["lang", "source"]).join(totals, "lang")
              .withColumn("p", share("n", "total", "terms")).withColumn("q", share("lang_n", "lang_total", "terms"))
              .where("n > 0 and p > q").join(unbounded(terms), ["lang", "shard", "slot"])
              .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                      divergence("p", "q").alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(order)).select(
        "lang", "source", "part", "item", "value", "rank")
    return ranked(pairs).unionByName(ranked(shares).where(F.col("rank") <= top))


def documents_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of all documents diverge."""
    return source_divergence(table(spark, data_dir, "documents"))
