"""HTML page jobs: visible text, description elements, JSON-LD descriptions
and product links. Parsing runs in Arrow-batched pandas UDFs (one parse per
page); canonicalising, deduplicating and ranking links stay in the JVM."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from ..functions import html_tree, urls
from ..functions.text import strip
from .sizes import distinct_values


@F.pandas_udf(StringType())
def page_text(markup: pd.Series) -> pd.Series:
    """Visible text of each document (script, style and comments left out)."""
    return markup.map(html_tree.visible_text)


@F.pandas_udf(StringType())
def page_description(markup: pd.Series) -> pd.Series:
    """First description element over 40 characters, by selector priority."""
    return markup.map(html_tree.page_description)


@F.pandas_udf(StringType())
def jsonld_description(markup: pd.Series) -> pd.Series:
    """First non-blank JSON-LD description."""
    return markup.map(html_tree.jsonld_description)


@F.pandas_udf(StringType())
def first_visible_text(candidates: pd.Series) -> pd.Series:
    """First candidate whose visible text is non-blank, as that text; else ''."""
    def pick(values):
        if values is None:
            return ""
        for v in values:
            text = html_tree.visible_text(v)
            if text:
                return text
        return ""
    return candidates.map(pick)


@F.pandas_udf(ArrayType(StringType()))
def product_hrefs(markup: pd.Series) -> pd.Series:
    """Raw product hrefs of each search page, by selector priority."""
    return markup.map(html_tree.product_hrefs)


@F.pandas_udf(ArrayType(StringType()))
def anchor_hrefs(markup: pd.Series) -> pd.Series:
    """Every anchor href of each page, in document order."""
    return markup.map(html_tree.anchor_hrefs)


# Handles never listed as products (lower-cased).
SKIPPED_HANDLES = ("gift-card", "gift-cards", "all")


def resolve_href(href: Column, base: Column) -> Column:
    """The href against the store origin, as urljoin resolves the forms that
    product links use: absolute, scheme-relative, root-relative and relative."""
    h = strip(href)
    return (F.when(h.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*://"), h)
             .when(h.startswith("//"), F.concat(F.lit("https:"), h))
             .when(h.startswith("/"), F.concat(base, h))
             .otherwise(F.concat(base, F.lit("/"), h)))


def canonical_links(hrefs: Column, base: Column) -> Column:
    """Canonical product URLs of raw hrefs, deduplicated ignoring case (first
    kept), without gift-card, gift-cards and all handles."""
    canon = F.transform(hrefs, lambda h: urls.canonical_product_url(resolve_href(h, base), base))
    kept = distinct_values(canon, True, False)
    return F.filter(kept, lambda u: ~F.lower(F.element_at(F.split(u, "/"), -1))
                    .isin(*SKIPPED_HANDLES))
