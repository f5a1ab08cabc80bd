"""Stretches of a text that repeat the same words over and over.

A run is a stretch of words with a period: each word equals the one a period
later. A run of at least two periods holds two neighbouring points of the grid
``0, period, 2 * period, ...``, so comparing neighbours on the grids of all periods
finds every run, with as many comparisons as the harmonic series adds up to. How
far the words around two equal points agree, forwards and backwards, gives the
run's ends (``CommonPrefixes``).

Texts are handled in batches of bounded size inside Arrow batches, without a shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from vitrine.llm.tables import chunks

#: Every distance modulo 13 is the difference of two of these.
CYCLE, COVER = 13, (0, 1, 3, 9)
#: Runs are this long at least, in words, and two periods at least.
SHORTEST = 12
#: A grid point inside a run has as many equal neighbours on one side at least: the words of a
#: run that equal the one a period later are ``max(SHORTEST - period, period)`` in a row or more.
NEIGHBOURS = 3
CHUNK_CHARACTERS = 4_000_000
#: Grid points extended at once.
POINTS = 1 << 20

SCHEMA = """doc_id long, n_runs long, start long, length long, period long, exponent_milli long,
            runs_sha256 string, collapsed_sha256 string"""


def _shifts() -> np.ndarray:
    """For two positions modulo ``CYCLE``, the steps after which both are in the cover."""
    inside = np.isin(np.arange(2 * CYCLE) % CYCLE, COVER)
    return np.array([[next(k for k in range(CYCLE) if inside[i + k] and inside[j + k]) for j in range(CYCLE)]
                     for i in range(CYCLE)])


SHIFTS = _shifts()


class CommonPrefixes:
    """How many words any two suffixes of ``words`` have in common at their start.

    Only suffixes at positions of a difference cover are sorted. From any two positions, a few
    steps lead to two such suffixes; what those share is the smallest common prefix of neighbours
    between them in sorted order, which a sparse table of minima answers at once. The last word
    has to occur nowhere else.
    """

    def __init__(self, words: np.ndarray):
        self.words = np.concatenate([words, np.full(CYCLE, -1, words.dtype)])
        n = len(words)
        at = np.flatnonzero(np.isin(np.arange(n) % CYCLE, COVER))
        self.sample = np.full(n, -1, np.int64)
        self.sample[at] = np.arange(len(at))
        columns = [self.words[at + k] for k in range(CYCLE)]
        ranks = [self._ranked(columns)]
        while ranks[-1].max() < len(at) - 1:
            later = at + (CYCLE << (len(ranks) - 1))
            following = np.where(later < n, ranks[-1][self.sample[np.minimum(later, n - 1)]], -1)
            ranks.append(self._ranked([ranks[-1], following]))
        self.rank = ranks[-1]
        order = at[np.argsort(self.rank)]
        shared = self._shared(order[:-1], order[1:], ranks)
        self.minima = [shared]
        while 2 << (len(self.minima) - 1) <= len(shared):
            last, step = self.minima[-1], 1 << (len(self.minima) - 1)
            self.minima.append(np.minimum(last[:-step], last[step:]))

    @staticmethod
    def _ranked(columns: list[np.ndarray]) -> np.ndarray:
        order = np.lexsort(columns[::-1])
        new = np.zeros(len(order), bool)
        for column in columns:
            new[1:] |= column[order[1:]] != column[order[:-1]]
        rank = np.empty(len(order), np.int64)
        rank[order] = np.cumsum(new)
        return rank

    def _shared(self, i: np.ndarray, j: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
        """Common prefixes of sampled suffixes, by stretches that halve in length."""
        length = np.zeros(len(i), np.int64)
        last = len(self.sample) - 1
        for level in range(len(ranks) - 1, -1, -1):
            a, b = i + length, j + length
            inside = np.maximum(a, b) <= last
            a, b = self.sample[np.minimum(a, last)], self.sample[np.minimum(b, last)]
            length += np.where(inside & (ranks[level][a] == ranks[level][b]), CYCLE << level, 0)
        return length + self._compared(i + length, j + length, np.full(len(i), CYCLE))

    def _compared(self, i: np.ndarray, j: np.ndarray, steps: np.ndarray) -> np.ndarray:
        """How many of the first ``steps`` words agree, before the first that doesn't."""
        agree = np.zeros(len(i), np.int64)
        for k in range(int(steps.max(initial=0))):
            agree += (agree == k) & (k < steps) & (self.words[i + k] == self.words[j + k])
        return agree

    def lengths(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Common prefixes of the suffixes at ``i`` and those at ``j``, all ``i`` unlike ``j``."""
        steps = SHIFTS[i % CYCLE, j % CYCLE]
        found = self._compared(i, j, steps)
        go_on = np.flatnonzero(found == steps)
        a = self.rank[self.sample[i[go_on] + steps[go_on]]]
        b = self.rank[self.sample[j[go_on] + steps[go_on]]]
        first, last = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp((last - first).astype(float))[1] - 1
        for k in np.unique(level):
            here = np.flatnonzero(level == k)
            found[go_on[here]] += np.minimum(self.minima[k][first[here]], self.minima[k][last[here] - (1 << k)])
        return found


class Texts:
    """Words of several texts as numbers, the shortest text first, each ending with a number of
    its own. Nothing that repeats reaches across such an end."""

    def __init__(self, texts: list[np.ndarray]):
        self.order = sorted(range(len(texts)), key=lambda i: len(texts[i]))
        self.sizes = np.array([len(texts[i]) for i in self.order])
        ends = -2 - np.arange(len(texts) + 1)
        self.words = np.concatenate([ends[:1], *(
            part for i, end in zip(self.order, ends[1:, None]) for part in (texts[i], end))])
        self.starts = np.cumsum(self.sizes + 1) - self.sizes

    def grid_points(self) -> Iterator[tuple[np.ndarray, int]]:
        """Points that look like the inside of a run, and their period. Only texts that can hold
        two periods are looked at."""
        first_text = 0
        for period in range(1, int(self.sizes[-1]) // 2 + 1):
            while self.sizes[first_text] < max(2 * period, SHORTEST):
                first_text += 1
            start, words = self.starts[first_text], self.words
            grid = words[start::period]
            points = start + period * np.flatnonzero(grid[:-1] == grid[1:])
            if len(points):
                ahead = behind = np.ones(len(points), bool)
                for k in range(1, NEIGHBOURS + 1):
                    later = np.minimum(points + k, len(words) - 1 - period)
                    ahead = ahead & (words[later] == words[later + period])
                    behind = behind & (words[np.maximum(points - k, 0)] == words[points + period - k])
                points = points[ahead | behind]
            if len(points):
                yield points, period

    def text_of(self, points: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, points, "right") - 1


def runs_of(texts: list[np.ndarray]) -> list[np.ndarray]:
    """The runs of each text as rows of start, length and smallest period."""
    runs = [np.zeros((0, 3), np.int64)] * len(texts)
    if max(map(len, texts), default=0) < SHORTEST:
        return runs
    everything = Texts(texts)
    repetitive = np.zeros(len(texts), bool)
    for points, _ in everything.grid_points():
        repetitive[everything.text_of(points)] = True
    chosen = [everything.order[i] for i in np.flatnonzero(repetitive)]
    if not chosen:
        return runs
    some = Texts([texts[i] for i in chosen])
    forwards, backwards = CommonPrefixes(some.words), CommonPrefixes(some.words[::-1])
    found, waiting, held = np.zeros((0, 3), np.int64), [], 0

    def extended() -> np.ndarray:
        at = np.concatenate([points for points, _ in waiting])
        period = np.repeat([p for _, p in waiting], [len(points) for points, _ in waiting])
        before = backwards.lengths(len(some.words) - at, len(some.words) - at - period)
        length = before + period + forwards.lengths(at, at + period)
        long_enough = length >= np.maximum(SHORTEST, 2 * period)
        rows = np.stack([at - before, length, period], axis=1)[long_enough]
        # a stretch found again with a multiple of its period counts with the smallest
        rows = np.concatenate([found, rows])
        rows = rows[np.lexsort(rows.T[::-1])]
        return rows[np.any(np.diff(rows[:, :2], axis=0, prepend=-1), axis=1)]

    for points, period in some.grid_points():
        waiting.append((points, period))
        held += len(points)
        if held >= POINTS:
            found, waiting, held = extended(), [], 0
    if waiting:
        found = extended()
    cuts = np.searchsorted(found[:, 0], some.starts)
    for i, (first, last) in enumerate(zip(cuts, [*cuts[1:], len(found)])):
        runs[chosen[some.order[i]]] = found[first:last] - [some.starts[i], 0, 0]
    return runs


def _row(words: list[bytes], runs: np.ndarray) -> tuple:
    """The columns of ``SCHEMA`` after ``doc_id``."""
    longest = (None,) * 4
    if len(runs):
        start, length, period = runs[np.lexsort((runs[:, 2], runs[:, 0], -runs[:, 1]))[0]].tolist()
        longest = start, length, period, 1000 * length // period
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
        runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    listing = "".join("%d,%d,%d\n" % tuple(run) for run in runs.tolist())
    return (len(runs), *longest, hashlib.sha256(listing.encode()).hexdigest(),
            hashlib.sha256(b" ".join(words)).hexdigest())


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Runs in each row of ``docs`` (``doc_id, text``).

    A run is a stretch of words (between ASCII white space, compared exactly) of at least
    ``SHORTEST`` words and two periods that no neighbouring word prolongs. ``start, length,
    period`` describe the longest, the earliest and then the one of the smallest period among
    equals, with its length in thousandths of a period as ``exponent_milli``.
    ``runs_sha256`` sums up all runs, and ``collapsed_sha256`` the text in which only the first
    period of each run is left, joined by single spaces. NULL, empty and blank texts have no runs
    and NULLs for the longest. Every row gives one row, with its ``doc_id`` as it is.
    """
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].where(batch["text"].notna(), "").tolist()
            for first, last in chunks([len(t) for t in texts], CHUNK_CHARACTERS):
                words = [t.encode("utf-8", "surrogatepass").split() for t in texts[first:last]]
                flat = np.empty(sum(map(len, words)), object)
                flat[:] = [w for text in words for w in text]
                numbers = np.split(pd.factorize(flat)[0], np.cumsum([len(w) for w in words])[:-1])
                rows = [_row(*pair) for pair in zip(words, runs_of(numbers))]
                out = pd.DataFrame(rows, columns=["n_runs", "start", "length", "period", "exponent_milli",
                                                  "runs_sha256", "collapsed_sha256"])
                out[["start", "length", "period", "exponent_milli"]] = out[
                    ["start", "length", "period", "exponent_milli"]].astype("Int64")
                out.insert(0, "doc_id", batch["doc_id"].iloc[first:last].to_numpy())
                yield out

    return docs.select("doc_id", "text").mapInPandas(search, SCHEMA)
