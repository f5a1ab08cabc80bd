"""Remove text that already occurs earlier in the corpus.

A byte goes if it lies in a stretch of ``length`` bytes that also starts earlier.
Sorting all suffixes of a corpus would find these stretches, but moves a hundred
times its size. Here only suffixes at anchors are sorted: positions whose run of
``RUN`` bytes has a locally smallest hash. Every stretch of ``length`` bytes holds
an anchor, and equal stretches hold the same ones.

1. Runs at anchors that occur only once in the corpus are ruled out by their hash.
2. The other anchors' suffixes, followed by the text before the anchor read
   backwards, are sorted within each task and exchanged as front-coded runs: each
   suffix as the length of the prefix it shares with the one before, and the rest.
3. Each receiving task merges its runs with a loser tree that remembers those
   lengths, so a prefix known to be shared is never compared again. The merged
   order shows, for every stretch around an anchor, which occurrence is the first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.near_duplicates import whole_groups
from vitrine.llm.tables import chunks, stored, table

RUN = 32
CHUNK_BYTES = 2_000_000
#: Bytes of text per task that merges runs.
BYTES_PER_MERGE = 8_000_000
#: Suffixes that a task gathers before it sends them as sorted runs.
SUFFIXES_PER_RUN = 200_000

_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) of each ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def anchors(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of all stretches of ``length`` bytes
    that lie within one of the texts, which end at ``ends``."""
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashed, width = _BYTES[data], 1
    while width < RUN:
        hashed = hashed[:-width] * np.uint64(0x9E3779B97F4A7C15 + 2 * width) + hashed[width:]
        hashed ^= hashed >> np.uint64(29)
        width *= 2
    places = length - RUN + 1
    low = _sliding(hashed, places, np.minimum)
    for end in ends[:-1].tolist():  # no stretch crosses the end of a text
        low[max(0, end - length + 1):end] = 0
    padding = np.zeros(places - 1, np.uint64)
    reached = _sliding(np.concatenate([padding, low, padding]), places, np.maximum)
    at = np.flatnonzero((reached == hashed) & (hashed > 0))
    return at, hashed[at]


def encoded(batch: pd.DataFrame) -> Iterator[tuple[int, list[bytes], np.ndarray, np.ndarray]]:
    """Texts of a batch in chunks: first row, bytes, joined bytes, and ends."""
    texts = [(t if isinstance(t, str) else "").encode("utf-8", "surrogatepass") for t in batch["text"]]
    for first, last in chunks([len(t) for t in texts], CHUNK_BYTES):
        part = texts[first:last]
        yield first, part, np.frombuffer(b"".join(part), np.uint8), np.cumsum([len(t) for t in part])


def repeated_runs(docs: DataFrame, length: int, merges: int) -> DataFrame:
    """``digest, runs``: for each distinct text, the hashes of the runs at its
    anchors that occur elsewhere too, in the text itself or in another one."""
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, part, data, ends in encoded(batch):
                at, hashed = anchors(data, ends, length)
                owner = np.searchsorted(ends, at, "right")
                order = np.lexsort((owner, hashed, hashed % np.uint64(merges)))
                hashed, owner = hashed[order], owner[order]
                again = np.zeros(len(hashed), np.int64)
                again[1:] = (hashed[1:] == hashed[:-1]) & (owner[1:] == owner[:-1])
                # a second copy in a text counts as one in another text, further ones tell nothing
                once = again + np.roll(again, 1) * again < 2
                hashed, owner, again = hashed[once], owner[once], again[once]
                digests = batch["digest"].to_numpy()[first:first + len(part)]
                bucket = (hashed % np.uint64(merges)).astype(np.int64)
                cuts = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1))
                yield pd.DataFrame({
                    "bucket": bucket[cuts[:-1]],
                    "digests": [digests[owner[a:b]] ^ again[a:b] for a, b in zip(cuts, cuts[1:])],
                    "runs": [hashed[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]})

    def recurring(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_groups(batches, "bucket"):
            hashed = np.concatenate([np.frombuffer(r, np.uint64) for r in group["runs"]])
            digests = np.concatenate(group["digests"].to_list())
            order = np.lexsort((digests, hashed))
            hashed, digests = hashed[order], digests[order]
            new = np.ones(len(hashed), bool)  # equal texts count once
            new[1:] = (hashed[1:] != hashed[:-1]) | (digests[1:] != digests[:-1])
            hashed, digests = hashed[new], digests[new]
            beside = np.concatenate([[False], hashed[1:] == hashed[:-1], [False]])
            repeated = beside[1:] | beside[:-1]
            hashed, digests = hashed[repeated], digests[repeated]
            order = np.argsort(digests, kind="stable")
            hashed, digests = hashed[order], digests[order]
            cuts = np.flatnonzero(np.concatenate([[True], digests[1:] != digests[:-1], [True]])) if len(digests) else [0]
            yield pd.DataFrame({"digest": digests[cuts[:-1]],
                                "runs": [hashed[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]})

    rows = docs.select("text", F.xxhash64("text").alias("digest")).mapInPandas(
        sketch, "bucket long, digests array<long>, runs binary")
    return (rows.repartition(merges, "bucket").sortWithinPartitions("bucket")
            .mapInPandas(recurring, "digest long, runs binary")
            .groupBy("digest").agg(F.collect_list("runs").alias("runs")))


def shared_prefix(x: bytes, y: bytes, known: int) -> int:
    """Length of the common prefix of two strings that share ``known`` bytes."""
    low, high = known, min(len(x), len(y))
    if low < high and x[low] != y[low]:
        return low
    while low < high:
        middle = (low + high + 1) // 2
        if x[low:middle] == y[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def front_coded(suffixes: list[bytes]) -> tuple[bytes, bytes, bytes]:
    """Shared lengths, rest lengths and rests of sorted suffixes."""
    shared = [0, *(len(x) if x == y else shared_prefix(x, y, 0) for x, y in zip(suffixes, suffixes[1:]))]
    rests = [s[n:] for s, n in zip(suffixes, shared)]
    return bytes(shared), bytes(map(len, rests)), b"".join(rests)


def decoded(shared: bytes, sizes: bytes, rests: bytes) -> Iterator[tuple[int, bytes]]:
    last, at = b"", 0
    for n, size in zip(shared, sizes):
        last = last[:n] + rests[at:at + size]
        at += size
        yield n, last


def merged(runs: list[Iterator[tuple[int, bytes]]]) -> Iterator[tuple[int, int, bytes]]:
    """Merge sorted runs: what each suffix shares with the one before it in the
    merged order, its run, and the suffix.

    Inner nodes of the tree hold the losers with the length of the prefix they
    share with the winner that passed them. Against the last winner, the suffix
    that shares more is the smaller one; only equal lengths need a look at the
    bytes, and only behind the shared prefix.
    """
    size = 1
    while size < len(runs):
        size *= 2
    ended = (-1, None, -1)  # shared length, suffix, run
    pull = lambda r: next(((n, s, r) for n, s in runs[r]), ended)

    def play(a, b):
        """Winner and loser, the loser with its shared length to the winner."""
        if a[1] is None or b[1] is None:
            return (b, a) if a[1] is None else (a, b)
        if a[0] != b[0]:
            return (a, b) if a[0] > b[0] else (b, a)
        x, y, n = a[1], b[1], a[0]
        if x == y:
            return (a, (len(x), y, b[2])) if a[2] < b[2] else (b, (len(x), x, a[2]))
        n = shared_prefix(x, y, n)
        return (a, (n, y, b[2])) if x[n:] < y[n:] else (b, (n, x, a[2]))

    losers = [ended] * size
    level = [(0, s[1], s[2]) if (s := pull(r))[1] is not None else ended for r in range(len(runs))]
    level += [ended] * (size - len(runs))
    base = size
    while base > 1:
        base //= 2
        games = [play(level[2 * i], level[2 * i + 1]) for i in range(base)]
        losers[base:2 * base] = [loser for _, loser in games]
        level = [winner for winner, _ in games]
    winner = level[0]
    while winner[1] is not None:
        yield winner[0], winner[2], winner[1]
        run = winner[2]
        winner = pull(run)
        node = (size + run) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def first_occurrences(shared: np.ndarray, back: np.ndarray, before: np.ndarray, after: np.ndarray,
                      rank: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For suffixes in merged order, the nearest and farthest start before the
    anchor of a stretch that also occurs earlier; -1 if there is none.

    ``back[i, o]`` is a hash of the ``o`` bytes before the anchor, ``before`` and
    ``after`` say how far the text reaches, ``rank`` orders the occurrences.
    """
    nearest, farthest = np.full(len(rank), -1), np.full(len(rank), -1)
    by_rank = np.argsort(rank)
    beside = np.maximum(shared, np.append(shared[1:], 0))
    for o in range(length - RUN + 1):
        possible = (before >= o) & (after >= length - o) & (beside >= length - o)
        rows = by_rank[possible[by_rank]]
        ahead = np.cumsum(shared < length - o).astype(np.uint64)
        key = (back[rows, o] ^ ahead[rows] * np.uint64(0x7FB5D329728EA185)) * np.uint64(0x9E3779B97F4A7C15)
        order = np.argsort(key, kind="stable")  # within a key, the earliest stays first
        later = rows[order[1:]][key[order[1:]] == key[order[:-1]]]
        farthest[later] = o
        nearest[later] = np.where(nearest[later] < 0, o, nearest[later])
    return nearest, farthest


def coded_runs(rows: dict[int, list[tuple[bytes, int, int]]]) -> Iterator[pd.DataFrame]:
    """One sorted, front-coded run for each merging task."""
    for bucket, found in rows.items():
        found.sort()
        shared, sizes, rests = front_coded([s for s, _, _ in found])
        yield pd.DataFrame({"bucket": [bucket], "shared": [shared], "sizes": [sizes], "rests": [rests],
                            "ids": [[d for _, d, _ in found]], "places": [[a for _, _, a in found]]})


def repeated_stretches(docs: DataFrame, flagged: DataFrame, length: int, merges: int) -> DataFrame:
    """``doc_id, start, end`` of bytes that occur earlier, around each anchor."""
    reach = length - RUN

    def sort_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows: dict[int, list[tuple[bytes, int, int]]] = {}
        held = 0
        for batch in batches:
            for first, part, data, ends in encoded(batch):
                at, hashed = anchors(data, ends, length)
                owner = np.searchsorted(ends, at, "right")
                wanted = np.zeros(len(at), bool)
                limits = np.searchsorted(owner, np.arange(len(part) + 1))
                for i, runs in enumerate(batch["runs"].iloc[first:first + len(part)]):
                    own = slice(limits[i], limits[i + 1])
                    wanted[own] = np.isin(hashed[own], np.frombuffer(b"".join(runs), np.uint64))
                ids = batch["doc_id"].to_numpy()[first:first + len(part)].tolist()
                starts = (ends - [len(t) for t in part])[owner]
                buckets = (hashed % np.uint64(merges)).astype(np.int64)
                for a, b, o in zip((at - starts)[wanted].tolist(), buckets[wanted].tolist(), owner[wanted].tolist()):
                    text = part[o]
                    rows.setdefault(b, []).append(
                        (text[a:a + length].ljust(length, b"\xff") + text[max(0, a - reach):a][::-1], ids[o], a))
                held += int(wanted.sum())
                if held > SUFFIXES_PER_RUN:
                    yield from coded_runs(rows)
                    rows, held = {}, 0
        yield from coded_runs(rows)

    def merge_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_groups(batches, "bucket"):
            order = list(merged([decoded(*r) for r in zip(group["shared"], group["sizes"], group["rests"])]))
            runs = np.array([r for _, r, _ in order])
            # the merge takes each run in its order, so its ids follow suit
            spot = np.empty(len(runs), np.int64)
            spot[np.argsort(runs, kind="stable")] = np.arange(len(runs))
            ids = np.concatenate(group["ids"].to_list())[spot]
            places = np.concatenate(group["places"].to_list())[spot]
            text = np.frombuffer(b"".join(s.ljust(length + reach, b"\xff") for _, _, s in order), np.uint8)
            text = text.reshape(len(order), length + reach)
            back = np.zeros((len(order), reach + 1), np.uint64)
            for o in range(reach):
                back[:, o + 1] = (back[:, o] + _BYTES[text[:, length + o]]) * np.uint64(0x9E3779B97F4A7C15)
            rank = np.empty(len(order), np.int64)
            rank[np.lexsort((places, ids))] = np.arange(len(order))
            nearest, farthest = first_occurrences(
                np.array([n for n, _, _ in order]), back, np.array([len(s) - length for _, _, s in order]),
                length - (text[:, :length] == 0xFF).sum(axis=1), rank, length)
            found = farthest >= 0
            yield pd.DataFrame({"doc_id": ids[found], "start": (places - farthest)[found],
                                "end": (places - nearest + length)[found]})

    runs = docs.join(flagged, "doc_id").mapInPandas(
        sort_runs, "bucket long, shared binary, sizes binary, rests binary, ids array<long>, places array<long>")
    return (runs.repartition(merges, "bucket").sortWithinPartitions("bucket")
            .mapInPandas(merge_runs, "doc_id long, start long, end long"))


def remove_repeated_text(docs: DataFrame, length: int = 100) -> DataFrame:
    """``doc_id, text_bytes, kept_bytes, spans`` of every document.

    ``kept_bytes`` is the UTF-8 text without the bytes in ``spans``, the maximal
    stretches covered by strings of ``length`` bytes that also start earlier: in a
    document with a smaller ``doc_id``, or before in the same one. A NULL text is
    empty. Rows that repeat a ``doc_id`` are one document with the largest of
    their texts; rows with a NULL ``doc_id`` can't be ordered and stay whole.
    """
    if not RUN <= length <= 128:
        raise ValueError(f"length must be {RUN} to 128 bytes")
    named = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    repeats = named.groupBy("doc_id").count().where("count > 1")
    if not repeats.isEmpty():
        named = named.groupBy("doc_id").agg(F.max("text").alias("text"))
    size = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    merges = max(1, -(-size // BYTES_PER_MERGE))
    long_enough = named.where(F.octet_length("text") >= length)
    texts = stored(long_enough.select("doc_id", F.octet_length("text").alias("size"),
                                      F.xxhash64("text").alias("digest"), F.md5("text").alias("md5")), "digests")
    firsts = texts.groupBy("digest", "md5").agg(F.min("doc_id").alias("first"))
    # a text that an earlier document has as well goes as a whole
    copies = texts.join(firsts, ["digest", "md5"]).where("doc_id > first").select(
        "doc_id", F.lit(0).cast("long").alias("start"), F.col("size").cast("long").alias("end"))
    flagged = stored(repeated_runs(long_enough, length, merges).join(firsts, "digest").select(
        F.col("first").alias("doc_id"), "runs"), "runs")
    spans = repeated_stretches(long_enough, flagged, length, merges).unionByName(copies).groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [(t if isinstance(t, str) else "").encode("utf-8", "surrogatepass") for t in batch["text"]]
            joined = [join_spans(s) if s is not None else [] for s in batch["spans"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text_bytes": [len(t) for t in texts],
                                "kept_bytes": [without(t, s) for t, s in zip(texts, joined)],
                                "spans": [[{"start": a, "end": b} for a, b in s] for s in joined]})

    schema = "doc_id long, text_bytes long, kept_bytes binary, spans array<struct<start:long,end:long>>"
    whole = docs.where("doc_id is null").select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn(
        "spans", F.lit(None).cast("array<struct<start:long,end:long>>"))
    return named.join(stored(spans, "spans"), "doc_id", "left").unionByName(whole).mapInPandas(cut, schema)


def join_spans(spans) -> list[tuple[int, int]]:
    """Sorted spans with those that touch made one."""
    joined: list[tuple[int, int]] = []
    for s in spans:
        start, end = s["start"], s["end"]
        if joined and start <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(end, joined[-1][1]))
        else:
            joined.append((start, end))
    return joined


def without(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    starts, ends = [0, *(b for _, b in spans)], [*(a for a, _ in spans), len(text)]
    return b"".join(text[a:b] for a, b in zip(starts, ends))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without stretches of 100 bytes seen earlier."""
    out = remove_repeated_text(table(spark, data_dir, "documents"), 100)
    return out.select("doc_id", F.col("text_bytes").alias("n_bytes"),
                      (F.col("text_bytes") - F.octet_length("kept_bytes")).alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("kept_bytes", 256).alias("kept_sha256"))
