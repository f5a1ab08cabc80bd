"""Snapshot operators: conforming stored rows to the published layout,
dropping blank rows, reducing previous rows to one per merge key, the upsert
of fresh rows over previous ones, and the cross-store combination."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import is_blank
from . import dedupe


def conform(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Exactly ``fields`` in order, matched case-sensitively; absent ones ''."""
    present = set(df.columns)
    return df.select(*[(F.col(f"`{f}`") if f in present else F.lit("")).alias(f)
                       for f in fields])


def all_blank(fields: Sequence[str]) -> Column:
    """True when every listed cell is blank after stripping."""
    checks = [is_blank(F.col(f"`{f}`")) for f in fields]
    out = checks[0]
    for c in checks[1:]:
        out = out & c
    return out


def drop_blank_rows(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    return df.where(~all_blank(fields))


def latest_per_key(rows: DataFrame, group: Sequence[str], key: str, order: str,
                   values: Sequence[str]) -> DataFrame:
    """One row per (group, key): the ``values`` of the row with the highest
    ``order`` placed at the lowest ``order`` of the key (``position``), and
    that row's order (``source_order``). Keyless rows are dropped.

    Both picks are partial aggregates, so a hot key is combined map-side.
    """
    winner = F.struct(*[F.col(f"`{v}`").alias(v) for v in values])
    agg = (rows.where(F.col(key).isNotNull())
               .groupBy(*group, key)
               .agg(F.min(order).alias("position"),
                    F.max(order).alias("source_order"),
                    F.max_by(winner, F.col(order)).alias("_last")))
    return agg.select(*group, key, "position", "source_order", "_last.*")


def merge_over_previous(fresh: DataFrame, previous: DataFrame, group: Sequence[str],
                        key: str = "merge_key") -> DataFrame:
    """Upsert without delete: every fresh row stays (duplicates and keyless
    ones too); a previous row survives only if its key is not a fresh key of
    the same group. The anti join reads only the fresh keys."""
    fresh_keys = fresh.where(F.col(key).isNotNull()).select(*group, key).distinct()
    carried = previous.join(fresh_keys, [*group, key], "left_anti")
    return fresh.unionByName(carried, allowMissingColumns=True)


def combine(rows: DataFrame, fields: Sequence[str], id_field: str,
            order: Sequence[str]) -> DataFrame:
    """Cross-store table: blank rows dropped, then the first row per tiered
    key (URL, else id, else brand and title) in ``order``."""
    kept = drop_blank_rows(rows, fields)
    tier, key = dedupe.tiered_key(F.col("product_url"), F.col(f"`{id_field}`"),
                                  F.col("brand"), F.col("title"))
    keyed = kept.withColumn("tier", tier).withColumn("dedupe_key", key)
    return dedupe.first_per_key(keyed, ["tier", "dedupe_key"], order)
