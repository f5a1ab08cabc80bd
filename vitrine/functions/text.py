"""Whitespace, entity decoding and HTML-to-text cleaning.

Whitespace follows Python's ``str.isspace``: Unicode White_Space plus the
separators U+001C..U+001F, so no-break spaces, tabs and newlines all count.
"""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

WS = r"[\s\x{1c}-\x{1f}]"
_LEAD_TRAIL = r"(?U)^" + WS + r"+|" + WS + r"+$"
_RUNS = r"(?U)" + WS + r"+"


def strip(c: Column) -> Column:
    """Python ``str.strip()``: remove leading and trailing whitespace."""
    return F.regexp_replace(c, _LEAD_TRAIL, "")


def collapse(c: Column) -> Column:
    """Collapse every whitespace run to one space and strip the ends."""
    return strip(F.regexp_replace(c, _RUNS, " "))


def is_blank(c: Column) -> Column:
    return F.coalesce(strip(c) == F.lit(""), F.lit(True))


def _unescape(value):
    if isinstance(value, str) and "&" in value:
        return html.unescape(value)
    return value


@F.pandas_udf(StringType())
def decode_entities(s: pd.Series) -> pd.Series:
    """HTML5 entity decoding (named, decimal and hex references), Arrow-batched."""
    return s.map(_unescape)


# What html.unescape takes for a character reference.
_REFERENCE = r"&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[^\t\n\f <&#;]{1,32};?)"


@F.pandas_udf(ArrayType(StringType()))
def _decode_references(references: pd.Series) -> pd.Series:
    return references.map(lambda found: None if found is None else [html.unescape(r) for r in found])


def decode_long_text(c: Column) -> Column:
    """As ``decode_entities``, for long texts: Python gets their character references only, so its
    memory doesn't grow with the texts."""
    decoded = _decode_references(F.regexp_extract_all(c, F.lit(_REFERENCE), F.lit(0)))
    pieces = F.zip_with(F.split(c, _REFERENCE, -1), decoded, lambda text, char: F.concat(text, F.coalesce(char, F.lit(""))))
    return F.when(c.contains("&"), F.array_join(pieces, "")).otherwise(c)


# Break tags that become whitespace before the general tag rule, per profile.
BREAKS_NONE: tuple[str, ...] = ()
BREAKS_LISTS = (r"<br[\s\x{1c}-\x{1f}]*/?>", r"</p>", r"</li>")
BREAKS_BLOCKS = BREAKS_LISTS + (r"</div>",)

_TAG = r"<[^>]+>"


def clean_text_flat(c: Column, breaks: tuple[str, ...] = BREAKS_NONE) -> Column:
    """Flat text: decode entities first, then break tags and then every tag
    span become whitespace, runs collapse to one space, ends are stripped.
    Decoding first means an escaped '&lt;b&gt;' is removed like a tag."""
    t = decode_long_text(c)
    for pattern in breaks:
        t = F.regexp_replace(t, "(?iU)" + pattern, "\n")
    t = F.regexp_replace(t, _TAG, " ")
    return F.coalesce(collapse(t), F.lit(""))


def clean_text_lines(c: Column) -> Column:
    """Text keeping line breaks: <br> and closing p, li, ul, ol become
    newlines, other tags spaces; entities are decoded after that, so escaped
    markup survives as text. Space/tab runs and newline runs collapse
    separately; the ends are stripped."""
    t = F.regexp_replace(c, r"(?iU)<br[\s\x{1c}-\x{1f}]*/?>", "\n")
    t = F.regexp_replace(t, r"(?i)</p>|</li>|</ul>|</ol>", "\n")
    t = F.regexp_replace(t, _TAG, " ")
    t = decode_long_text(t)
    t = F.regexp_replace(t, r"[ \t]+", " ")
    t = F.regexp_replace(t, r"\n+", "\n")
    return F.coalesce(strip(t), F.lit(""))
