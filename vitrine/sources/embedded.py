"""Variants embedded in search items as HTML-escaped JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..functions.text import decode_entities


def embedded_variants(ss_variants: Column) -> Column:
    """Entity-decode and parse the list; blank, invalid or non-list text gives
    an empty array<variant>."""
    parsed = F.try_parse_json(decode_entities(ss_variants))
    return F.coalesce(F.try_variant_get(parsed, "$", "array<variant>"),
                      F.array().cast("array<variant>"))
