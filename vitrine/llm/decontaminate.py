"""Find benchmark items inside documents, edits included.

An item that may have ``k`` edits is cut into ``k + 1`` pieces. However the edits
fall, they leave one piece whole, so every place where the item occurs holds a run
of words equal to one of its pieces. A table from the pieces' hashes to their items
names the candidates of a document; they are aligned with the item and kept by
their exact edit distance. Nothing within reach is missed.

The pieces are a table that every task holds. Items with more words than such a
table should hold are spread over several, each searched on its own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from vitrine.llm.tables import chunks, table

WORDS = re.compile(r"\w+")
#: Words of its items that one index may hold in every task; a longer item has its own.
MOST_WORDS = 2_000_000
#: Characters of text searched at once.
CHUNK_CHARACTERS = 2_000_000


def words_of(text: str) -> list[str]:
    return WORDS.findall(text.lower())


def most_edits(length: int, similarity: float) -> int:
    """Edits that an item of ``length`` words may have; one word at least is left."""
    return min(length - 1, int(length * (1 - similarity) + 1e-9))


def run_hashes(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each of ``starts``."""
    hashed = np.zeros(len(starts), np.uint64)
    for i in range(length):
        hashed = (hashed + words[starts + i].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    return hashed


class BenchmarkIndex:
    """Items as numbered words, and the hashes of their pieces by length."""

    def __init__(self, items: list[tuple[object, list[str]]], similarity: float):
        self.ids = [item_id for item_id, _ in items]
        self.number_of: dict[str, int] = {}
        for _, words in items:
            for w in words:
                self.number_of.setdefault(w, len(self.number_of) + 1)
        self.items = [self.numbers(words) for _, words in items]
        self.most = [most_edits(len(words), similarity) for _, words in items]
        pieces: dict[int, list[tuple[int, int]]] = {}
        for i, (words, most) in enumerate(zip(self.items, self.most)):
            cuts = [len(words) * n // (most + 1) for n in range(most + 2)]
            for first, last in zip(cuts, cuts[1:]):
                pieces.setdefault(last - first, []).append((i, first))
        #: by length: hashes in their order, with the item and the place in it of each
        self.pieces: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        begins = np.cumsum([0, *map(len, self.items)])
        joined = np.concatenate([*self.items, np.zeros(0, np.int32)])
        for length, places in pieces.items():
            item, first = np.array(places, np.int32).T
            hashed = run_hashes(joined, begins[item] + first, length)
            order = np.argsort(hashed, kind="stable")
            self.pieces[length] = hashed[order], item[order], first[order]

    def numbers(self, words: list[str]) -> np.ndarray:
        """Numbers of the words, 0 for those of no item."""
        get = self.number_of.get
        return np.array([get(w, 0) for w in words], np.int32)

    def candidates(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Distinct triples of a document's number, an item's number and where the
        item would start in ``words``, which holds the documents up to ``ends``."""
        triples = [np.zeros((0, 3), np.int64)]
        every = np.flatnonzero(words)
        # known words from each place on, up to the end of its document
        stops = np.unique(np.concatenate([np.flatnonzero(words == 0), ends]))
        room = stops[np.searchsorted(stops, every, "right")] - every
        for length, (known, item, offset) in self.pieces.items():
            starts = every[room >= length]
            hashed = run_hashes(words, starts, length)
            first = np.searchsorted(known, hashed)
            hit = known[np.minimum(first, len(known) - 1)] == hashed
            starts, hashed, first = starts[hit], hashed[hit], first[hit]
            n = np.searchsorted(known, hashed, "right") - first
            entry = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
            window = np.repeat(starts, n)
            triples.append(np.stack([
                np.searchsorted(ends, window, "right"), item[entry], window - offset[entry]], axis=1))
        return np.unique(np.concatenate(triples), axis=0)


def best_match(item: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """Edit distance of ``item`` to the nearest stretch of ``words``, with the
    stretch's start and end."""
    m = len(words)
    columns = np.arange(m + 1)
    cost, begin = np.zeros(m + 1, np.int64), columns.copy()
    for i, symbol in enumerate(item, 1):
        diagonal, above = cost[:-1] + (words != symbol), cost[1:] + 1
        new = np.append(i, np.minimum(diagonal, above))
        new_begin = np.append(0, np.where(diagonal <= above, begin[:-1], begin[1:]))
        # insertions: the cheapest cell to the left plus the distance to it
        source = np.maximum.accumulate(np.where(
            new - columns == np.minimum.accumulate(new - columns), columns, 0))
        cost, begin = new[source] + columns - source, new_begin[source]
    end = int(cost.argmin())
    return int(cost[end]), int(begin[end]), end


def matches(index: BenchmarkIndex, texts: list[str]) -> Iterator[tuple[int, int, int, int, int]]:
    """Number of the text, number of the item, start, end and edits of each place."""
    numbers = [index.numbers(words_of(t)) for t in texts]
    ends = np.cumsum([len(n) for n in numbers])
    reached, last = 0, None
    for doc, i, at in index.candidates(np.concatenate(numbers), ends).tolist():
        words, item, most = numbers[doc], index.items[i], index.most[i]
        at -= int(ends[doc]) - len(words)
        if last != (doc, i):
            reached, last = 0, (doc, i)
        if at + len(item) // 2 < reached:
            continue  # inside the stretch just found
        low = max(0, at - most)
        stretch = words[low:at + len(item) + most]
        if (Counter(item.tolist()) & Counter(stretch.tolist())).total() < len(item) - most:
            continue  # every word that isn't edited has to be there
        edits, start, end = best_match(item, stretch)
        if edits <= most:
            yield doc, i, low + start, low + end, edits
            reached = low + end


def indexes(items: DataFrame, similarity: float) -> Iterator[BenchmarkIndex]:
    """Indexes that hold every item between them; one without items if there are none."""
    rows = items.select("item_id", "text").where("item_id is not null and text is not null").distinct()
    found, total = [], 0
    for r in rows.toLocalIterator():
        words = words_of(r["text"])
        if found and total + len(words) > MOST_WORDS:
            yield BenchmarkIndex(found, similarity)
            found, total = [], 0
        if words:
            found.append((r["item_id"], words))
            total += len(words)
    yield BenchmarkIndex(found, similarity)


def benchmark_matches(docs: DataFrame, items: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``doc_id, item_id, start_word, end_word, edits`` for every place in ``docs``
    where an item occurs with at most ``1 - similarity`` edits per word.

    Words are runs of letters, digits and underscores in lower case. Documents
    and items that are NULL or have no word match nothing; repeated rows are
    searched each on their own; a NULL ``doc_id`` is kept. ``docs`` is read once
    for every ``MOST_WORDS`` words of the items.
    """
    context = docs.sparkSession.sparkContext
    return reduce(DataFrame.unionByName, [
        indexed_matches(docs, context.broadcast(index), dict(items.dtypes)["item_id"])
        for index in indexes(items, similarity)])


def indexed_matches(docs: DataFrame, index: Broadcast[BenchmarkIndex], item_kind: str) -> DataFrame:
    """The matches of one index's items."""
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = index.value
        for batch in batches:
            found = []
            texts = batch["text"].where(batch["text"].notna(), "").tolist()
            for first, last in chunks([len(t) for t in texts], CHUNK_CHARACTERS) if known.items else ():
                found += [(batch["doc_id"].iloc[first + doc], known.ids[i], *place)
                          for doc, i, *place in matches(known, texts[first:last])]
            yield pd.DataFrame(found, columns=["doc_id", "item_id", "start_word", "end_word", "edits"])

    return docs.select("doc_id", "text").mapInPandas(
        search, f"doc_id {dict(docs.dtypes)['doc_id']}, item_id {item_kind}, start_word int, end_word int, edits int")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its place and edits."""
    return benchmark_matches(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
