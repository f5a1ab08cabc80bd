"""Token counts, classifiers, matches, mixing and search."""

from __future__ import annotations

import math
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from vitrine.llm import decontaminate, language, licenses, mixing, quality, token_counts, topk
from vitrine.llm.license_texts import license_templates


def test_token_counts_equal_the_tokenizer(documents, odd_documents, spark, sample_dir):
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    docs = odd_documents.select("doc_id", "text").unionByName(
        spark.read.parquet(f"{sample_dir}/documents.parquet").select("doc_id", "text")).unionByName(
        documents([(1, "I'm  <|endoftext|>\n\n x  y\x1c\x1d 12³ ½ it's\r\n ")]).select("doc_id", "text"))
    want = sorted(len(tokenizer.encode(r.text or "", add_special_tokens=False)) for r in docs.collect())
    got = token_counts.token_counts(docs, file, limit=512).collect()
    assert sorted(r.n_tokens for r in got) == want
    assert all(r.over_limit == (r.n_tokens > 512) for r in got)
    assert token_counts.token_counts(documents([]), file).count() == 0


def test_language_on_held_out_documents(spark, small_dir, documents, odd_documents):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    rows = language.document_languages(spark, small_dir).join(docs, "doc_id").where("held_out").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    texts, langs = language.training_sample(docs)
    got = language.identify_languages(odd_documents, language.fit_languages(texts, langs)).collect()
    assert {r.lang_pred for r in got if r.doc_id in (1, 2, 3, -1)} == {"und"}
    assert all(0 <= r.score <= 1 for r in got)
    assert language.training_sample(documents([])) == ([], [])
    assert {r.lang_pred for r in language.identify_languages(odd_documents, None).collect()} == {"und"}


def test_languages_seen_in_one_long_text_are_learned(spark, small_dir, documents):
    """Made-up languages, each with letters or endings of its own."""
    def text(letters, n, seed):
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(n))

    common = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text", "lang")
    rare = {"x1": "αβγδεζηθ", "x2": "абвгдежз", "x3": "אבגדהוזח"}
    free = iter(i for i in range(10_000_000, 10_000_100) if zlib.crc32(str(i).encode()) % 4 != 2)
    rows = [(next(free), text(letters, 30_000, 1), lang) for lang, letters in rare.items()]
    texts, langs = language.training_sample(common.unionByName(spark.createDataFrame(rows, common.schema)))
    assert set(rare) <= set(langs) and max(map(len, texts)) <= 20_000
    model = language.fit_languages(texts, langs)
    best, _ = model.predict([text(letters, 50, 2) for letters in rare.values()])
    assert [model.languages[b] for b in best] == list(rare)


def test_many_languages_are_learned():
    """260 made-up languages of three letters each."""
    letters = [chr(0x4E00 + 3 * i) + chr(0x4E01 + 3 * i) + chr(0x4E02 + 3 * i) for i in range(260)]
    texts = [" ".join(random.Random(seed).choices(known, k=80)) for known in letters for seed in (1, 2)]
    names = [f"l{i:03}" for i in range(260)]
    model = language.fit_languages(texts, [name for name in names for _ in (1, 2)])
    best, _ = model.predict([" ".join(random.Random(3).choices(known, k=60)) for known in letters])
    assert np.mean(best == np.arange(260)) > 0.97


def test_quality_on_held_out_documents(spark, small_dir, odd_documents):
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    scored = quality.document_quality(spark, small_dir).join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r.predicted == r.quality for r in scored]) > 0.93
    sample = spark.createDataFrame([("ok text", 1), (None, 1)], "text string, label int")
    got = quality.score_quality(odd_documents, quality.fit_rules(sample)).collect()
    assert len(got) == odd_documents.count() and all(r.predicted == 1 and 0 <= r.score <= 1 for r in got)


def test_rules_compile_to_the_sum_of_their_weights(spark):
    model = quality.RuleEnsemble(0.5, [((("a", True, 1.0), ("b", False, 2.0)), 2.0), ((("a", False, 1.0),), -1.0)])
    row = spark.createDataFrame([(3.0, 2.0), (1.0, 0.0)], "a double, b double").select(model.score().alias("s")).collect()
    assert [round(r.s, 9) for r in row] == [round(1 / (1 + math.exp(-x)), 9) for x in (2.5, -0.5)]


def test_benchmark_matches_find_edited_items(spark, documents, words, odd_documents):
    items = [(i, words(15 + 3 * i, 100 + i)) for i in range(12)] + [(50, "tiny item"), (51, None), (52, "?!")]
    rows = []
    for i, text in items[:12]:
        parts = text.split()
        parts[len(parts) // 2] = "changed"
        rows += [(i, f"{words(50, i)} {text.upper()} {words(9, i)}"), (100 + i, f"{words(41, i)} {' '.join(parts)}")]
    rows += [(200, words(300, 5)), (201, "a tiny item, here"), (202, items[0][1])]
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.edits) for r in decontaminate.benchmark_matches(documents(rows), bench).collect()}
    want = {(i, i, 0) for i in range(12)} | {(100 + i, i, 1) for i in range(12)} | {(201, 50, 0), (202, 0, 0)}
    assert got == want
    assert decontaminate.benchmark_matches(odd_documents, bench).count() == 0
    assert decontaminate.benchmark_matches(documents(rows), bench.limit(0)).count() == 0


def test_license_matches(documents, words, odd_documents):
    mit = license_templates()["MIT"][0]
    rows = [(1, f"{words(30, 1)}\nReleased under the MIT License.\n{words(5, 2)}"),
            (2, mit.replace("free of charge", "at no charge")), (3, words(50, 3) + " license version the MIT"),
            (4, "Licensed under CC BY-NC 4.0. " * 2), (5, "Released under the Foo License")]
    got = {(r.doc_id, r.license): r for r in licenses.license_matches(documents(rows)).collect()}
    assert set(got) == {(1, "MIT"), (2, "MIT"), (4, "CC-BY-NC-4.0")}
    place = got[1, "MIT"]
    assert rows[0][1][place.start:place.end] == "Released under the MIT License" and place.coverage == 1
    assert 0.9 < got[2, "MIT"].coverage < 1
    assert licenses.license_matches(documents(rows)).where("doc_id = 4").count() == 2
    assert licenses.license_matches(odd_documents).count() == 0


GNU_HEADER = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU %s as published by
the Free Software Foundation, either version %s of the License, or
(at your option) any later version."""


@pytest.mark.parametrize("text, license", [
    ("This work is licensed under the GNU General Public License, version 2", "GPL-2.0"),
    ("This work is licensed under the GNU General Public License, version 3", "GPL-3.0"),
    ("It is licensed under the GNU Lesser General Public License, version 3.", "LGPL-3.0"),
    (GNU_HEADER % ("General Public License", 2), "GPL-2.0"),
    (GNU_HEADER % ("General Public License", 3), "GPL-3.0"),
    (GNU_HEADER % ("Lesser General Public License", 2.1), "LGPL-2.1"),
    (GNU_HEADER % ("Lesser General Public License", 3), "LGPL-3.0"),
    (GNU_HEADER % ("Affero General Public License", 3), "AGPL-3.0"),
    ("GNU GENERAL PUBLIC LICENSE\n  Version 2, June 1991", "GPL-2.0"),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "CC-BY-4.0"),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "CC-BY-SA-4.0"),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial 3.0 Unported License.", "CC-BY-NC-3.0"),
    ("Licensed under CC BY 4.0", "CC-BY-4.0"), ("Licensed under CC BY-SA 4.0", "CC-BY-SA-4.0"),
    ("Licensed under CC BY-NC 4.0", "CC-BY-NC-4.0"), ("Licensed under CC BY-NC-SA 4.0", "CC-BY-NC-SA-4.0"),
    ("# SPDX-License-Identifier: BSD-3-Clause", "BSD-3-Clause"),
    (license_templates()["BSD-2-Clause"][0], "BSD-2-Clause"), (license_templates()["BSD-3-Clause"][0], "BSD-3-Clause"),
    (license_templates()["Apache-2.0"][0], "Apache-2.0"),
])
def test_licenses_of_a_family_are_told_apart(words, text, license):
    index = licenses.TemplateIndex(license_templates())
    found = licenses.find_templates(index, f"{words(40, 1)}\n{text}\n{words(40, 2)}", 0.8)
    assert [name for name, *_ in found] == [license]


def test_coverage_equals_the_longest_common_subsequence(words):
    """Templates with words replaced, left out and put in, among other text."""
    def common(a, b):
        row = [0] * (len(b) + 1)
        for x in a:
            last, row = row, [0]
            for j, y in enumerate(b):
                row.append(last[j] + 1 if x == y else max(last[j + 1], row[-1]))
        return row[-1]

    rng = random.Random(6)
    for seed in range(40):
        template = words(60, seed)
        changed = template.split()
        for place in sorted(rng.sample(range(60), 8), reverse=True):
            changed[place:place + 1] = rng.choice([["new"], [], [changed[place], "new"]])
        text = " ".join([words(50, 900), *changed, words(50, 901)])
        (found,) = licenses.find_templates(licenses.TemplateIndex({"own": [template]}), text, 0.8)
        assert found[1] == common(template.split(), text.split()) / 60
        assert text[found[2]:found[3]].split()[0] in template and len(text[found[2]:found[3]].split()) <= len(changed)


def test_mixture_reaches_its_weights(documents, words, spark, odd_documents):
    docs = documents([(i, words(5, i)) for i in range(4000)], source="a").unionByName(
        documents([(i, words(5, i)) for i in range(4000, 5000)], source="b"))
    weights = spark.createDataFrame([("a", 1.0), ("b", 3.0), ("c", 9.0)], "source string, weight double")
    mixed = mixing.mix_sources(docs, weights)
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts["b"] / counts["a"] - 3) < 0.3 and abs(sum(counts.values()) - 5000) < 300
    copies = mixed.where("source = 'b'").groupBy("doc_id").agg(F.count("*").alias("n"), F.max("copy").alias("top"))
    assert copies.where("n <> top + 1").count() == 0
    none = 1 - copies.count() / 1000
    assert abs(none - math.exp(-3.75)) < 0.02
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mixing.mix_sources(docs, weights).collect()))
    mixing.mix_sources(odd_documents).collect()
    assert mixing.mix_sources(documents([])).count() == 0


@pytest.mark.parametrize("mean", [0.2, 3.0, 900.0])
def test_poisson_probabilities(spark, mean):
    cdf = spark.range(1).select(mixing.poisson_cdf(F.lit(mean)).alias("c")).first().c
    assert abs(cdf[-1] - 1) < 1e-9
    assert abs(sum(1 - c for c in cdf) - mean) < 1e-6 * max(1, mean)


def test_benchmark_matches_find_items_with_all_edits_that_similarity_allows(spark, documents, words):
    rng, items, rows, want = random.Random(4), [], [], set()
    for i in range(300):
        text = words(15 + i % 6 if i < 200 else 25 + i % 40, 1000 + i).split()
        items.append((i, " ".join(text)))
        edits = len(text) // 5
        for place in sorted(rng.sample(range(len(text)), edits), reverse=True):
            text[place:place + 1] = rng.choice([["EDIT"], [], [text[place], "EDIT"]])
        rows.append((i, " ".join([words(i % 7 + 1, i), *text, words(9, 500 + i)])))
        want.add((i, i))
    got = decontaminate.benchmark_matches(documents(rows), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == want


def test_large_benchmarks_are_searched_in_parts(spark, documents, words, monkeypatch):
    items = [(i, words(20, 300 + i)) for i in range(9)] + [(9, words(70, 309))]
    docs = documents([(i, f"{words(30, i)} {text}") for i, text in items])
    bench = spark.createDataFrame(items, "item_id long, text string")
    monkeypatch.setattr(decontaminate, "MOST_WORDS", 50)
    got = decontaminate.benchmark_matches(docs, bench).collect()
    assert sorted((r.doc_id, r.item_id, r.edits) for r in got) == [(i, i, 0) for i in range(10)]


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-50, 50, (700, 6))
    vectors[100:200] = vectors[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1, None]), (None, [1, 2]), (902, [])]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = topk.exact_top_k(frame, frame.where("vec_id % 50 = 0"), k=7, block_rows=150, query_rows=4).collect()
    whole = np.vstack([vectors, np.zeros((1, 6), int)])
    ids = np.array([*range(700), 902])
    for q in range(0, 700, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:7]
        mine = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == q)
        assert mine == [(n, ids[i], scores[i]) for n, i in enumerate(best, 1)]
    assert topk.exact_top_k(frame.limit(0), frame.limit(0)).count() == 0


def test_pipeline_stages(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    assert [name for name, _ in corpus_pipeline.STAGES] == [
        "quality", "lines", "near duplicates", "benchmarks", "mixture"]
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, sample_dir), "test-stage")
        assert docs.columns == columns and 0 < docs.count() <= left
        left = docs.count()
    assert corpus_pipeline.mixture(spark, docs, sample_dir).columns == [*columns, "copy"]


def test_pipeline_stages_keep_columns_of_any_name(spark, sample_dir, words):
    """Clean documents pass every step with all their values."""
    names = ["_id", "_source", "score", "predicted", "dropped_lines", "row", "file", "_metadata", "number", "order"]
    clean = [r.text for r in spark.read.parquet(f"{sample_dir}/documents.parquet").join(
        spark.read.parquet(f"{sample_dir}/labels.parquet").where("quality = 1"), "doc_id").limit(5).collect()]
    rows = [(i, f"{text} {words(12, i)}", "web", *[f"{name} {i}" for name in names]) for i, text in enumerate(clean)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    for _, stage in (corpus_pipeline.STAGES[0], corpus_pipeline.STAGES[2], corpus_pipeline.STAGES[4]):
        got = stage(spark, docs, sample_dir)
        assert got.columns[:len(docs.columns)] == docs.columns
        assert {tuple(r)[:len(docs.columns)] for r in got.collect()} <= set(rows)
    assert sorted(map(tuple, corpus_pipeline.as_they_were(corpus_pipeline.numbered(docs), docs.columns).collect())) == rows


def test_pipeline_stages_take_empty_tables(spark, sample_dir, documents):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents([]), sample_dir).collect() == []


def test_pipeline_stages_tell_rows_without_an_id_of_their_own_apart(spark, sample_dir, odd_documents, documents, words):
    def left(stage, docs):
        return sorted(((r.doc_id, r.text) for r in stage(spark, docs, sample_dir).collect()), key=repr)

    odd = [(r.doc_id, r.text) for r in odd_documents.collect()]
    long_text = max((t for _, t in odd if t), key=len)
    once = [row for row in odd if row[1] not in ("same row", long_text)]
    assert left(corpus_pipeline.without_benchmarks, odd_documents) == sorted(odd, key=repr)
    # of equal texts, one row stays
    kept = left(corpus_pipeline.one_of_each_group, odd_documents)
    assert [row for row in kept if row in once] == sorted(once, key=repr)
    assert sorted(t for _, t in kept if t in ("same row", long_text)) == sorted(["same row", long_text])

    item = spark.read.parquet(f"{sample_dir}/benchmark.parquet").first().text
    clean = words(40, 1)
    assert left(corpus_pipeline.without_benchmarks, documents(
        [(None, f"{words(9, 2)} {item}"), (None, clean), (1, item), (1, clean)])) == [(1, clean), (None, clean)]
    for stage in (corpus_pipeline.new_lines, corpus_pipeline.one_of_each_group):
        for doc_id in (None, 1):
            assert left(stage, documents([(doc_id, clean), (doc_id, clean)])) == [(doc_id, clean)]
