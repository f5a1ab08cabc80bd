"""Language identification with a string kernel.

Two texts are as similar as the sets of their 1- to 4-character substrings
(blended spectrum, presence only), by the cosine of these sets. A few hundred
landmark documents span the kernel's feature space (Nystrom), and ridge
regression on the kernel values separates each language from the rest. Because
the kernel is an inner product of presence vectors, landmarks and regression
weights multiply out to one matrix, and a batch of texts is scored by one
matrix product.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.tables import chunks, table

LETTER = re.compile(r"[^\W\d_]")
LONGEST, HASH_BITS = 4, 18
#: Characters hashed at once, and texts scored by one product.
CHUNK_CHARACTERS, CHUNK_TEXTS = 1_000_000, 256


def substrings(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, the number of the text and the hash of all substrings."""
    units = [np.frombuffer(t.lower().encode("utf-32-le", "surrogatepass"), np.uint32) for t in texts]
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), [len(u) for u in units])
    codes = np.concatenate(units).astype(np.uint64) if units else np.zeros(0, np.uint64)
    hashed = np.zeros(len(codes), np.uint64)
    for n in range(1, LONGEST + 1):
        if len(codes) < n:
            return
        m = len(codes) - n + 1
        hashed = (hashed[:m] + codes[n - 1:] + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
        whole = owner[:m] == owner[n - 1:]
        yield owner[:m][whole], (hashed[whole] >> np.uint64(64 - HASH_BITS)).astype(np.int64)


def presence(texts: list[str], feature_of: np.ndarray, width: int) -> np.ndarray:
    """One row per text with a 1 for every feature that occurs in it."""
    out = np.zeros((len(texts), width + 1), np.float32)  # the last column takes what is no feature
    for first, last in chunks([len(t) for t in texts], CHUNK_CHARACTERS):
        for owner, hashed in substrings(texts[first:last]):
            out[first + owner, feature_of[hashed]] = 1
    return out[:, :width]


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    feature_of: np.ndarray
    weights: np.ndarray
    intercept: np.ndarray

    def margins(self, texts: list[str]) -> np.ndarray:
        found = presence(texts, self.feature_of, len(self.weights))
        norm = np.sqrt(np.maximum(found.sum(axis=1, keepdims=True), 1))
        return found @ self.weights / norm + self.intercept

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Language numbers and scores: the softmax of the margins."""
        margins = 6 * self.margins(texts)
        odds = np.exp(margins - margins.max(axis=1, keepdims=True))
        return margins.argmax(axis=1), odds.max(axis=1) / odds.sum(axis=1)


def common_substrings(texts: list[str], langs: list[str], features: int) -> np.ndarray:
    """Hashes of the substrings that most texts of each language hold, the same
    number for every language; between equals, those that occur more often."""
    n_hashes = 1 << HASH_BITS
    languages = sorted(set(langs))
    chosen = np.zeros(n_hashes, bool)
    for language in languages:
        texts_with, times = np.zeros(n_hashes, np.int64), np.zeros(n_hashes, np.int64)
        for text in (t for t, lang in zip(texts, langs) if lang == language):
            found = np.concatenate([hashed for _, hashed in substrings([text])])
            counts = np.bincount(found, minlength=n_hashes)
            times += counts
            texts_with += counts > 0
        seen = np.flatnonzero(times)
        order = np.lexsort((-times[seen], -texts_with[seen]))
        chosen[seen[order[:max(64, features // len(languages))]]] = True
    return np.flatnonzero(chosen)


def fit_languages(texts: list[str], langs: list[str], landmarks: int = 300, features: int = 8_192,
                  ridge: float = 1e-3) -> LanguageModel:
    """Fit on a sample that fits in memory. Languages take turns in giving a
    landmark, and each gives one at least."""
    languages = sorted(set(langs))
    order = pd.Series(langs).groupby(langs).cumcount().argsort(kind="stable")
    texts, langs = [texts[i] for i in order], [langs[i] for i in order]
    landmarks = max(landmarks, len(languages))
    chosen = common_substrings(texts, langs, features)
    feature_of = np.full(1 << HASH_BITS, len(chosen), np.int32)
    feature_of[chosen] = np.arange(len(chosen))

    found = presence(texts, feature_of, len(chosen))
    found /= np.sqrt(np.maximum(found.sum(axis=1, keepdims=True), 1))
    marks = found[:landmarks]
    to_marks, among = (found @ marks.T).astype(float), (marks @ marks.T).astype(float)
    targets = np.where(np.array(langs)[:, None] == np.array(languages), 1.0, -1.0)
    intercept = targets.mean(axis=0)
    balance = 1 / np.maximum((targets > 0).mean(axis=0), 1e-9)
    row_weight = (balance * (targets > 0)).sum(axis=1)[:, None]
    left = to_marks.T @ (row_weight * to_marks) + ridge * len(texts) * (among + 1e-6 * np.eye(len(among)))
    alpha = np.linalg.lstsq(left, to_marks.T @ (row_weight * (targets - intercept)), rcond=None)[0]
    return LanguageModel(languages, feature_of, (marks.T @ alpha).astype(np.float32), intercept.astype(np.float32))


def held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def training_sample(docs: DataFrame, most: int = 3_000, longest: int = 20_000) -> tuple[list[str], list[str]]:
    """Texts and languages of about ``most`` documents. Held-out rows are excluded.

    Every language gets about the same number of documents, chosen by a hash of
    id and text, and one at least. Repeated rows count once. Of a text with more than ``longest`` characters, a
    stretch of that length is taken, whose place is chosen by the same hash.
    """
    usable = docs.where(F.col("lang").isNotNull() & ~F.coalesce(held_out(), F.lit(True)) & F.col("text").rlike(r"\p{L}"))
    spread = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1) / float(1 << 63)
    counts = usable.groupBy("lang").agg(F.count("*").alias("n"), F.min(spread).alias("first")).collect()
    if not counts:
        return [], []
    share = F.create_map(*[F.lit(x) for r in counts for x in (r["lang"], max(r["first"], most / len(counts) / r["n"]))])
    start = F.floor(F.pmod(F.xxhash64("doc_id", "text"), F.greatest(F.lit(1), F.length("text") - longest + 1))).cast("int")
    rows = usable.where(spread <= share[F.col("lang")]).select(
        F.substring("text", start + 1, F.lit(longest)).alias("text"), "lang").distinct().collect()
    rows.sort(key=lambda r: hashlib.md5(r["text"].encode("utf-8", "surrogatepass")).digest())
    return [r["text"] for r in rows], [r["lang"] for r in rows]


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs``.

    A text that is NULL or has no letter is ``und`` with score 0, and so is
    every text if there is no model, because nothing was there to learn from.
    """
    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), CHUNK_TEXTS):
                part = batch.iloc[first:first + CHUNK_TEXTS]
                langs, scores = ["und"] * len(part), np.zeros(len(part))
                rows = [i for i, t in enumerate(part["text"]) if isinstance(t, str) and LETTER.search(t)]
                if rows and model:
                    best, scores[rows] = model.predict([part["text"].iloc[i] for i in rows])
                    for i, b in zip(rows, best):
                        langs[i] = model.languages[b]
                yield pd.DataFrame({"doc_id": part["doc_id"], "lang_pred": langs, "score": scores})

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInPandas(label, f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of all documents."""
    docs = table(spark, data_dir, "documents")
    texts, langs = training_sample(docs)
    model = fit_languages(texts, langs) if texts else None
    return identify_languages(docs, model).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score")
