"""Token counts of documents without building their token ids.

A byte-level BPE tokenizer first cuts a text into pre-tokens and then merges
each pre-token on its own, so the number of pieces of a pre-token does not
depend on its surroundings. Every task therefore counts the pieces of each
distinct pre-token once, looks the counts up for the pre-token frequencies of
a document, and adds them.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession

from vitrine.llm.tables import table

#: Pre-token pattern of byte-level BPE tokenizers.
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

#: Distinct pre-tokens a task remembers before it starts afresh (about 100 MB).
REMEMBERED = 500_000


class PieceCounts(dict):
    """Pre-token to number of pieces, counted at the first look-up."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer

    def __missing__(self, pre_token: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        n = self[pre_token] = len(self.tokenizer.encode(pre_token, add_special_tokens=False))
        return n


class TokenCounter:
    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer, pre_tokenizers

        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if tokenizer.normalizer is not None or not isinstance(
                tokenizer.pre_tokenizer, pre_tokenizers.ByteLevel):
            raise ValueError(f"{tokenizer_file}: not a plain byte-level BPE tokenizer")
        self.pieces = PieceCounts(tokenizer)
        special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(
            regex.escape(s) for s in sorted(special, key=len, reverse=True))) if special else None

    def count(self, text: str) -> int:
        """Pieces of ``text``; a special token spelled out in it counts once."""
        parts = self.special.split(text) if self.special else [text]
        frequencies: Counter[str] = Counter()
        for part in parts:
            frequencies.update(PRE_TOKEN.findall(part))
        pieces = self.pieces
        return len(parts) - 1 + sum([pieces[t] * n for t, n in frequencies.items()])


@lru_cache(maxsize=2)
def token_counter(tokenizer_file: str) -> TokenCounter:
    """One counter per Python worker, so its table of pieces serves all its tasks."""
    return TokenCounter(tokenizer_file)


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    ``tokenizer_file`` must be readable on every executor. A NULL text counts
    as empty (0 bytes, 0 tokens); repeated rows are counted each on their own;
    a NULL ``doc_id`` is kept; other columns are ignored.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = token_counter(tokenizer_file)
        for batch in batches:
            texts = [t if isinstance(t, str) else "" for t in batch["text"]]
            n_tokens = [counter.count(t) for t in texts]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"],
                "n_bytes": [len(t.encode("utf-8")) for t in texts],
                "n_tokens": n_tokens,
                "over_limit": [n > limit for n in n_tokens]})

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInPandas(
        count, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents under the byte-level 50k vocabulary."""
    return token_counts(table(spark, data_dir, "documents"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
