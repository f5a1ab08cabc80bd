"""Order-preserving deduplication.

Row order is data: every "first row per key" pick is by an explicit order
column, never by ``dropDuplicates`` or task order. Picks aggregate with a
partial (map-side) ``min_by``, so a key that holds a third of all rows is
combined in every task before the shuffle and never gathers its rows in one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import is_blank, strip


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order``."""
    whole = F.struct(*[df[c].alias(c) for c in df.columns])
    ordering = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    return (df.groupBy(*keys).agg(F.min_by(whole, ordering).alias("_first"))
              .select("_first.*"))


def first_per_key_keep_blank(df: DataFrame, key: str, partition: Sequence[str],
                             order: Sequence[str | Column]) -> DataFrame:
    """First row per (``partition``, ``key``); rows whose key is blank all stay.

    Blank keys bypass the aggregation, so they cannot form one hot group.
    """
    blank = is_blank(F.col(key))
    kept = first_per_key(df.where(~blank), [*partition, key], order)
    return kept.unionByName(df.where(blank))


def tiered_key(url: Column, ident: Column, brand: Column, title: Column) -> tuple[Column, Column]:
    """(tier, key) for cross-store deduplication: the stripped, lower-cased
    URL if non-blank (tier 1), else the id (tier 2), else brand and title
    (tier 3, as a JSON pair so no two pairs share a text). Tiers never match
    each other because the tier is part of the key."""
    def norm(c: Column) -> Column:
        return F.lower(strip(F.coalesce(c, F.lit(""))))
    tier = (F.when(~is_blank(url), F.lit(1))
             .when(~is_blank(ident), F.lit(2))
             .otherwise(F.lit(3)))
    key = (F.when(tier == 1, norm(url))
            .when(tier == 2, norm(ident))
            .otherwise(F.to_json(F.array(norm(brand), norm(title)))))
    return tier, key


def first_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str],
               row_id: Sequence[str]) -> DataFrame:
    """Rows of ``df`` that come first (by ``order``) within their ``keys``.

    Only keys and positions are aggregated (partially, map-side); the wide
    rows are then semi-joined on their unique ``row_id``, so nested product
    payloads are never carried through the aggregation and a hot key never
    lands in one task.
    """
    pos = [*order, *[c for c in row_id if c not in order]]
    firsts = (df.groupBy(*keys).agg(F.min(F.struct(*pos)).alias("_m"))
                .select(*[F.col(f"_m.{c}").alias(c) for c in pos]))
    return df.join(firsts.select(*row_id), list(row_id), "left_semi")


def first_rows_keep_blank(df: DataFrame, keys: Sequence[str], blank: Column,
                          order: Sequence[str], row_id: Sequence[str]) -> DataFrame:
    """As ``first_rows``, but rows where ``blank`` holds all stay."""
    kept = first_rows(df.where(~blank), keys, order, row_id)
    return kept.unionByName(df.where(blank))
