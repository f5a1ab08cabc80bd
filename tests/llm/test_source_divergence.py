"""Divergence of sources against exact counts in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from vitrine.llm import source_divergence as divergence
from vitrine.llm.source_divergence import PerfectHash, source_divergence

LOWER = {i: i + 32 for i in range(ord("A"), ord("Z") + 1)}


def plain(rows, least=10, top=10):
    rows = [tuple(x or "" for x in r) for r in rows]
    out = set()
    for lang in {r[1] for r in rows}:
        words = [(s, re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", t.translate(LOWER))) for t, l, s in rows if l == lang]
        frequency = Counter(w for _, found in words for w in set(found))
        kept = [w for w, n in frequency.items() if n >= least]
        counts = {s: Counter() for s, _ in words}
        for s, found in words:
            counts[s].update(found)

        def shares(count):
            whole = sum(count[w] for w in kept) + 2 * len(kept)
            return {w: 1 + 10 ** 9 * (count[w] + 2) // whole for w in kept}

        apart = lambda p, q: (p - q) ** 2 // (p + q)
        p, q = {s: shares(c) for s, c in counts.items()}, shares(sum(counts.values(), Counter()))
        for s in counts:
            pairs = [(-sum(apart(p[s][w], p[o][w]) for w in kept), o.encode(), o) for o in counts if o != s]
            terms = [(-apart(p[s][w], q[w]), w.encode(), w) for w in kept if counts[s][w] and p[s][w] > q[w]]
            for part, found in ("pair", sorted(pairs)), ("term", sorted(terms)[:top]):
                out |= {(lang, s, part, item, -value, i + 1) for i, (value, _, item) in enumerate(found)}
    return out


@pytest.fixture
def rows():
    rng = random.Random(4)
    words = ["w" + "".join(rng.choices("abcdeé日", k=5)) for _ in range(300)] + ["Été", "ÉTÉ", "it's", "a1b", "\U0001F600"]
    made = [(" ".join(rng.choices(words[40 * (i % 5):], k=rng.randint(0, 60))).title(), rng.choice(["en", "fr", None]),
             rng.choice(["web", "web", "web", "news", "books", "", None])) for i in range(400)]
    return made + [(None, None, "silent"), ("", "en", "empty"), ("few words", "xx", "a"), ("few words", "xx", "b")]


@pytest.mark.parametrize("small", [False, True])
def test_equals_plain_counts(spark, rows, small, monkeypatch):
    if small:  # several shards, readings and blocks of sources
        monkeypatch.setattr(divergence, "SHARD_BYTES", 500)
        monkeypatch.setattr(divergence, "ROUND_BYTES", 6_000)
        monkeypatch.setattr(divergence, "SOURCES", 4)
    docs = spark.createDataFrame([(*r, 5, "x") for r in rows], "text string, lang string, source string, total int, term string")
    got = [tuple(r) for r in source_divergence(docs.repartition(3)).collect()]
    assert len(got) == len(set(got)) and set(got) == plain(rows)


def test_tasks_without_documents(spark, rows):
    docs = spark.createDataFrame(rows, "text string, lang string, source string").repartition(20, "lang")
    assert {tuple(r) for r in source_divergence(docs).collect()} == plain(rows)


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


def test_perfect_hash():
    terms = [f"term{i}" for i in range(5_000)]
    hashed = PerfectHash.of(terms)
    assert sorted(hashed.numbers(np.array(terms, object))) == list(range(5_000))
    assert set(hashed.numbers(np.array([f"other{i}" for i in range(9_000)], object))) == {-1}
