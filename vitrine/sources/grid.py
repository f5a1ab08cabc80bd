"""The published store tables as stored sheet cells, read back into rows.

A tab holds one store table: row 0 is its header, later rows its data in
sheet order. A header name found twice takes its last position; cells past a
row's end read as ''; cells past the header are dropped. Tab
``<Name>_sale_sheet`` or ``<Name>_collection_sheet`` belongs to the store
whose image prefix ends ``<Name>_``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.joins import lookup_side
from ..functions.text import is_blank, strip

# Published column names of the two store tables, in export order.
SALE_FIELDS = ("id", "brand", "title", "original_price", "sale_price", "discount_percent",
               "site_url", "image_url", "image", "created_at", "product_url", "Style",
               "Collection Name", "Sizes", "Description", "is_available", "source_link")
COLLECTION_FIELDS = ("Id", "brand", "store_link", "title", "price", "description", "Size",
                     "Style", "image_url", "image", "product_url", "is_available",
                     "source_link")

TAB_PATTERN = r"^(.*)_(sale|collection)_sheet$"


def fields_of(target: str) -> tuple[str, ...]:
    return SALE_FIELDS if target == "sale" else COLLECTION_FIELDS


def id_field(target: str) -> str:
    return "id" if target == "sale" else "Id"


def distinct_rows(grid: DataFrame) -> DataFrame:
    """Rows equal in (tab, row_no) are copies: keep one, with the tab's
    store name and target parsed from its title."""
    return (grid.dropDuplicates(["tab", "row_no"])
                .withColumn("sheet_name", F.regexp_extract("tab", TAB_PATTERN, 1))
                .withColumn("target", F.regexp_extract("tab", TAB_PATTERN, 2)))


def header_positions(grid: DataFrame) -> DataFrame:
    """(tab, name, pos): each header name at its last 0-based position."""
    head = grid.where(F.col("row_no") == 0).dropDuplicates(["tab", "row_no"])
    cells = head.select("tab", F.posexplode("cells").alias("pos", "name"))
    return cells.groupBy("tab", "name").agg(F.max("pos").alias("pos"))


def header_maps(grid: DataFrame) -> DataFrame:
    """(tab, header): one map of name to last position per tab. One row per
    tab, so it is broadcast behind a measured bound."""
    hp = header_positions(grid)
    return lookup_side(hp.groupBy("tab").agg(
        F.map_from_entries(F.collect_list(F.struct("name", "pos"))).alias("header")))


def cell(name: str) -> Column:
    """Text of the named column in a data row with its tab's ``header``."""
    pos = F.try_element_at(F.col("header"), F.lit(name))
    return F.coalesce(F.try_element_at(F.col("cells"), pos + 1), F.lit(""))


def data_rows(grid: DataFrame) -> DataFrame:
    """Data rows (row_no > 0) of tabs that have a header, with ``header``."""
    rows = distinct_rows(grid).where(F.col("row_no") > 0)
    return rows.join(header_maps(grid), "tab")


def long_cells(grid: DataFrame) -> DataFrame:
    """One row per (tab, data row, header name) with its cell text."""
    rows = distinct_rows(grid).where(F.col("row_no") > 0).select("tab", "row_no", "cells")
    names = lookup_side(header_positions(grid))
    return rows.join(names, "tab").select(
        "tab", "row_no", "name",
        F.coalesce(F.try_element_at(F.col("cells"), F.col("pos") + 1), F.lit("")).alias("value"))


def wide_rows(grid: DataFrame, target: str) -> DataFrame:
    """Data rows of the target's tabs with one text column per published
    name ('' when the tab lacks it), plus tab, sheet_name and row_no."""
    rows = data_rows(grid).where(F.col("target") == target)
    return rows.select("tab", "sheet_name", "target", "row_no",
                       *[cell(f).alias(f) for f in fields_of(target)])


def store_names(sources: DataFrame) -> DataFrame:
    """(store, store_rank, sheet_name): the sheet name is the image prefix
    without its S_/C_ lead and trailing underscore."""
    name = F.regexp_extract("image_prefix", r"^[A-Za-z]+_(.*)_$", 1)
    return lookup_side(sources.select("store", "store_rank", name.alias("sheet_name"))
                              .distinct())


def merge_key(target: str) -> Column:
    """Stripped id (Id for collection tables), else stripped product_url;
    NULL when both are blank. Case-sensitive."""
    ident = strip(F.col(id_field(target)))
    url = strip(F.col("product_url"))
    return (F.when(~is_blank(F.col(id_field(target))), ident)
             .when(~is_blank(F.col("product_url")), url))
