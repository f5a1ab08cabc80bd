"""Find license texts and notices inside documents.

The templates are cut into runs of words, and in every window of runs the one
with the smallest hash is kept (winnowing): any longer stretch shared with a
template shares a kept run. An inverted index from these fingerprints to their
places in the templates names the candidates of a document, each with the
diagonal on which it would match. A banded alignment along that diagonal then
says which part of the template the document holds, and where.

Licenses of one family differ by a word or a number. The words of a license's name,
such as its version, are therefore never among those that a match may lack, and of
matches that overlap, the one with the fewest differences for its length is reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from vitrine.llm.license_texts import license_templates
from vitrine.llm.tables import table

WORDS = re.compile(r"\w+")
#: Words in a run, and runs in a window of which one is kept.
RUN, WINDOW = 3, 3
#: Diagonals on either side of a candidate's that an alignment may use: so many at
#: most, and one for every four words, so that short notices in a row stay apart.
BAND = 12

@dataclass
class TemplateIndex:
    """Winnowed fingerprints of templates, as an inverted index."""

    templates: dict[str, list[str]]

    def __post_init__(self):
        named = [(name, WORDS.findall(text.lower())) for name in sorted(self.templates) for text in self.templates[name]]
        self.names = [name for name, _ in named]
        split = [words for _, words in named]
        self.number_of: dict[str, int] = {}
        for words in split:
            for w in words:
                self.number_of.setdefault(w, len(self.number_of) + 1)
        #: words that a match has to hold; "2" may stand for "2.0"
        self.needed = [{self.number_of[w] for w in set(WORDS.findall(name.lower())) & set(words) - {"0"}}
                       for name, words in named]
        self.words = [self.numbers(words) for words in split]
        self.places: dict[int, list[tuple[int, int]]] = {}
        for t, words in enumerate(self.words):
            hashes = run_hashes(words)
            windows = max(1, len(hashes) - WINDOW + 1) if len(hashes) else 0
            kept = {i + int(hashes[i:i + WINDOW].argmin()) for i in range(windows)}
            for i in sorted(kept):
                self.places.setdefault(int(hashes[i]), []).append((t, i))
        self.fingerprints = np.array(sorted(self.places), np.uint64)

    def numbers(self, words: list[str]) -> np.ndarray:
        get = self.number_of.get
        return np.array([get(w, 0) for w in words], np.int64)

    def candidates(self, words: np.ndarray) -> list[tuple[int, int]]:
        """Distinct pairs of a template and where it would start in ``words``."""
        hashes = run_hashes(words)
        found = set()
        for i in np.flatnonzero(np.isin(hashes, self.fingerprints)).tolist():
            found |= {(t, i - at) for t, at in self.places[int(hashes[i])]}
        return sorted(found)


def run_hashes(words: np.ndarray) -> np.ndarray:
    """Hash of each run of words; a run may be the whole of a shorter text."""
    n = min(RUN, len(words))
    hashed = np.zeros(max(0, len(words) - n + 1) if n else 0, np.uint64)
    for i in range(n):
        hashed = (hashed + words[i:i + len(hashed)].astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    return hashed


def align(template: np.ndarray, words: np.ndarray, start: int) -> tuple[int, int, int]:
    """Longest common subsequence of the template and ``words`` within the band
    around ``start``: its length, and the first and last matched word."""
    band = min(BAND, 1 + len(template) // 4)
    width = 2 * band + 1
    best, first, last = (np.zeros(width + 1, np.int64) for _ in range(3))
    first -= 1
    low = start - band
    padded = np.zeros(len(template) + width, np.int64)
    inside = slice(max(0, low), max(0, min(len(words), low + len(padded))))
    padded[inside.start - low:inside.start - low + inside.stop - inside.start] = words[inside]
    for i, symbol in enumerate(template):
        # cell j of row i stands for the word i + j of the band; up is cell j + 1, diagonal cell j
        hit = padded[i:i + width] == symbol
        diagonal = best[:width] + hit
        above = np.append(best[1:width], 0)
        take = hit & (diagonal > above)
        score = np.where(take, diagonal, above)
        begin = np.where(take, np.where(first[:width] < 0, low + i + np.arange(width), first[:width]),
                         np.append(first[1:width], -1))
        end = np.where(take, low + i + np.arange(width), np.append(last[1:width], 0))
        # a cell to the left may be better
        source = np.maximum.accumulate(np.where(score == np.maximum.accumulate(score), np.arange(width), 0))
        best[:width], first[:width], last[:width] = score[source], begin[source], end[source]
    top = int(best[:width].argmax())
    return int(best[top]), int(first[top]), int(last[top]) + 1


def find_templates(index: TemplateIndex, text: str, least: float) -> list[tuple[str, float, int, int]]:
    """License, covered share of its template, and first and past-last character in ``text``."""
    places = [m.span() for m in WORDS.finditer(text)]
    words = index.numbers([text[a:b].lower() for a, b in places])
    found: list[tuple[int, int, int, int, int]] = []
    reached: dict[int, int] = {}
    for t, start in index.candidates(words):
        if start + BAND < reached.get(t, -BAND):
            continue  # the stretch just found
        size = len(index.words[t])
        matched, first, last = align(index.words[t], words, start)
        if matched >= least * size and index.needed[t] <= set(words[first:last].tolist()):
            differences = size - matched + last - first - matched
            found.append((differences - matched, first, last, t, matched))
            reached[t] = last
    taken = np.zeros(len(words), bool)
    best = []
    for _, first, last, t, matched in sorted(found):
        if not taken[first:last].any():
            taken[first:last] = True
            best.append((index.names[t], matched / len(index.words[t]), places[first][0], places[last - 1][1]))
    return sorted(best, key=lambda match: match[2])


def license_matches(docs: DataFrame, templates: dict[str, list[str]] | None = None, least: float = 0.8) -> DataFrame:
    """``doc_id, license, coverage, start, end`` for each place in ``docs`` that
    holds at least the share ``least`` of a template's words in their order.
    ``templates`` holds the texts of each license, by default those of common
    licenses; every task keeps all of them.

    ``start`` and ``end`` are character offsets of the matched span. Words are
    runs of letters, digits and underscores in lower case. A NULL, empty or
    wordless text matches nothing; repeated rows are scanned each on their own.
    """
    index = TemplateIndex(license_templates() if templates is None else templates)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(doc_id, *place) for doc_id, text in zip(batch["doc_id"], batch["text"])
                     if isinstance(text, str) for place in find_templates(index, text, least)]
            yield pd.DataFrame(found, columns=["doc_id", "license", "coverage", "start", "end"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInPandas(
        scan, f"doc_id {kind}, license string, coverage double, start int, end int")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in all documents."""
    return license_matches(table(spark, data_dir, "documents"))
