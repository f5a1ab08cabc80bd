"""Small document tables for the corpus operators; all texts are made up."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copy int, score string, name string"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds documents from (doc_id, text) pairs, with columns of clashing names."""
    def build(rows, lang="en", source="web"):
        return spark.createDataFrame([
            (i, t, lang, source, None if t is None else len(t), 9, "x", None) for i, t in rows], SCHEMA)
    return build


@pytest.fixture(scope="session")
def words():
    """``words(n, seed)``: a text of ``n`` random words."""
    def build(n, seed):
        rng = random.Random(seed)
        return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 8))) for _ in range(n))
    return build


@pytest.fixture(scope="session")
def odd_documents(documents, words):
    """NULLs, empty and blank texts, repeated rows and ids, a very long text."""
    long_text = words(30_000, 1)
    return documents([(None, None), (None, "no id at all here"), (1, None), (2, ""), (3, " \n\t "), (4, "é"),
                      (5, "same row"), (5, "same row"), (6, "one text"), (6, "another text"),
                      (7, long_text), (8, long_text), (9, "\U0001F600 <|endoftext|> \x00 \x1c x"), (-1, "!!! ???")])
