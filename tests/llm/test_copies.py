"""Near duplicates, repeated stretches and repeated lines against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from vitrine.llm import components, tables
from vitrine.llm import near_duplicates as copies
from vitrine.llm.components import connected_components
from vitrine.llm.line_duplicates import drop_seen_lines, within_edits
from vitrine.llm.near_duplicates import near_duplicates
from vitrine.llm.repeated_text import decoded, front_coded, merged, remove_repeated_text


def edited(text, rng, n):
    words = text.split(" ")
    for _ in range(n):
        words[rng.randrange(len(words))] = "edit%d" % rng.randrange(1000)
    return " ".join(words)


@pytest.fixture(scope="module")
def copied(words):
    """Groups of near copies, a passage shared by unrelated texts, and singles."""
    rng = random.Random(3)
    rows = [(i, words(60, i)) for i in range(40)]
    rows += [(100 + i, edited(words(80, 500), rng, i % 7)) for i in range(60)]
    rows += [(200 + i, words(20, i + 900) + " " + words(60, 77) + " " + words(20, i + 1900)) for i in range(50)]
    rows += [(300 + i, rows[i][1].upper()) for i in range(5)]
    rows += [(400, "a b"), (401, "A  b"), (402, ""), (403, None), (404, ""), (405, "a b c")]
    return rows


def shingles(text, width):
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()


@pytest.mark.parametrize("width", [4, 5])
def test_near_duplicates_equal_all_pairs(documents, copied, width):
    sets = {i: shingles(t, width) for i, t in copied}
    low = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            least = min(low[a], low[b])
            changed |= low[a] != low[b]
            low[a] = low[b] = least
    got = {r.doc_id: r for r in near_duplicates(documents(copied), width=width).collect()}
    assert {i: r.component_id for i, r in got.items()} == low
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_near_duplicates_of_odd_rows(documents, odd_documents):
    got = near_duplicates(odd_documents).collect()
    assert len(got) == odd_documents.count()
    assert all(r.kept for r in got if r.doc_id is None)
    assert {r.component_id for r in got if r.doc_id == 8} == {7}
    assert near_duplicates(documents([])).count() == 0


def test_components_of_a_long_chain(spark):
    order = list(range(300))
    random.Random(1).shuffle(order)
    links = spark.createDataFrame(list(zip(order, order[1:])) + [(900, 901), (901, 900)], "a long, b long")
    got = {r.id: r.component for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(300)} | {900: 900, 901: 900}


def test_repeated_text_equals_brute_force(documents, copied):
    rows = copied + [(500, "é" * 300), (501, "xy" * 90), (502, copied[0][1] + copied[0][1])]
    got = {r.doc_id: r for r in remove_repeated_text(documents(rows)).collect()}
    seen = set()
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone = [False] * len(data)
        for p in range(len(data) - 99):
            if data[p:p + 100] in seen:
                gone[p:p + 100] = [True] * 100
            seen.add(data[p:p + 100])
        assert got[i].kept_bytes == bytes(b for b, g in zip(data, gone) if not g), i
        assert sum(s.end - s.start for s in got[i].spans) == sum(gone)


def test_repeated_text_of_odd_rows(documents, odd_documents):
    got = remove_repeated_text(odd_documents).collect()
    assert {r.doc_id for r in got} == {r.doc_id for r in odd_documents.collect()}
    assert [bytes(r.kept_bytes) for r in got if r.doc_id == 8] == [b""]
    assert remove_repeated_text(documents([])).count() == 0


@given(st.lists(st.lists(st.binary(min_size=1, max_size=6), max_size=8), min_size=1, max_size=7))
def test_merge_of_front_coded_runs(runs):
    runs = [sorted(r) for r in runs]
    out = list(merged([decoded(*front_coded(r)) for r in runs]))
    assert [s for _, _, s in out] == sorted(s for r in runs for s in r)
    for (_, _, a), (n, _, b) in zip(out, out[1:]):
        assert a[:n] == b[:n] and (a == b or a[n:n + 1] != b[n:n + 1])


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


@settings(max_examples=500)
@given(st.text("ab", max_size=9), st.text("ab", max_size=9), st.integers(1, 4))
def test_bounded_edit_distance(a, b, most):
    assert within_edits(a, b, most) == (distance(a, b) <= most)


def test_seen_lines_equal_all_pairs(documents, words):
    rng = random.Random(8)
    base = [words(6, s) for s in range(6)]
    texts = []
    for i in range(120):
        lines = []
        for _ in range(rng.randint(1, 4)):
            line = rng.choice(base)
            for _ in range(rng.randint(0, 2)):
                at = rng.randrange(len(line))
                line = line[:at] + rng.choice(["", "z", line[at] + "q"]) + line[at + 1:]
            lines.append(line)
        texts.append((i, "\n".join([*lines, "short"])))
    got = {r.doc_id: r for r in drop_seen_lines(documents(texts)).collect()}
    before = []
    for i, text in texts:
        lines, gone = text.split("\n"), []
        for n, line in enumerate(lines):
            if len(line) >= 20:
                if any(abs(len(b) - len(line)) < 2 and distance(b, line) <= 1 for b in before):
                    gone.append(n)
                before.append(line)
        assert got[i].dropped_lines == gone
        assert got[i].text == "\n".join(x for n, x in enumerate(lines) if n not in gone)


def test_seen_lines_of_odd_rows(documents, odd_documents):
    got = drop_seen_lines(odd_documents)
    assert got.columns == [*odd_documents.columns, "dropped_lines"]
    assert got.count() == odd_documents.count()
    assert [r.dropped_lines for r in got.collect() if r.doc_id == 8] == [[0]]
    assert drop_seen_lines(documents([])).count() == 0


def test_digest_of_what_is_left(spark, sample_dir):
    from vitrine.llm.repeated_text import document_repeats
    rows = document_repeats(spark, sample_dir).where("n_removed = 0").limit(3).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sample_dir}/documents.parquet").collect()}
    assert all(r.kept_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest() for r in rows)


def plans_of_written_tables(module, monkeypatch):
    plans = []

    def stored(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return tables.stored(df, name)

    monkeypatch.setattr(module, "stored", stored)
    return plans


def test_near_duplicates_never_broadcast_growing_tables(spark, monkeypatch):
    plans = plans_of_written_tables(copies, monkeypatch)
    docs = spark.createDataFrame([(i, "one two three four five six " * 2 + "x" * (i % 2)) for i in range(6)],
                                 "doc_id long, text string")
    found = near_duplicates(docs)
    assert {r.component_id for r in found.collect()} == {0}
    plans.append(found._jdf.queryExecution().executedPlan().toString())
    assert len(plans) == 5 and not any("Broadcast" in plan for plan in plans)


def test_components_never_broadcast_links(spark, monkeypatch):
    plans = plans_of_written_tables(components, monkeypatch)
    found = connected_components(spark.createDataFrame([(1, 2), (3, 2), (5, 4)], "a long, b long"))
    assert {tuple(r) for r in found.collect()} == {(1, 1), (2, 1), (3, 1), (4, 4), (5, 4)}
    assert len(plans) > 4 and not any("Broadcast" in plan for plan in plans)
