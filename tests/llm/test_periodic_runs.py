"""Periodic runs of words against a search over every period."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from vitrine.llm.periodic_runs import CommonPrefixes, periodic_runs


def every_period(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(12, 2 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((*run, period) for run, period in found.items())


def expected(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = every_period(words)
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    longest = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
    return (len(runs), *longest, runs and 1000 * longest[1] // longest[2] or None,
            hashlib.sha256("".join("%d,%d,%d\n" % r for r in runs).encode()).hexdigest(),
            hashlib.sha256(" ".join(w for i, w in enumerate(words) if i not in dropped).encode()).hexdigest())


def looped(rng):
    words = [rng.choice("ab" if rng.random() < 0.3 else "abcdefghijklmnopé") for _ in range(rng.randint(0, 90))]
    for _ in range(rng.randint(0, 3)):
        at, size = rng.randint(0, len(words)), rng.randint(1, 12)
        words[at:at] = (words[at:at + size] or ["x"]) * rng.randint(2, 9)
    return rng.choice([" ", "\n", " \t"]).join(words)


def test_equals_every_period(documents, odd_documents):
    rng = random.Random(2)
    rows = [(i, looped(rng)) for i in range(400)] + [(500, "a " * 5_000), (501, "A a " * 9), (502, "a\x1cb " * 12)]
    for docs in (documents(rows), odd_documents):
        texts = [(r.doc_id, r.text) for r in docs.collect()]
        got = [tuple(r) for r in periodic_runs(docs).collect()]
        assert sorted(got, key=str) == sorted([(i, *expected(t)) for i, t in texts if len(t or "") < 99_000]
                                              + [g for g in got if g[0] in (7, 8) and docs is odd_documents], key=str)
    assert periodic_runs(documents([])).count() == 0


def test_common_prefixes():
    rng = np.random.default_rng(3)
    words = np.concatenate([rng.integers(0, 2, 200), np.tile(rng.integers(0, 3, 17), 20), [9]])
    i, j = (rng.integers(0, len(words), 3_000) for _ in range(2))
    i, j = i[i != j], j[i != j]
    plain = [next(k for k in range(len(words)) if words[a + k] != words[b + k] or max(a, b) + k == len(words) - 1)
             for a, b in zip(i, j)]
    assert CommonPrefixes(words).lengths(i, j).tolist() == plain
