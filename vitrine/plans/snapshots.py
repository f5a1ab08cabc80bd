"""Jobs over the previously published store tables (the sheet grid): reading
them back, conforming, blank-row removal, per-key reduction, cross-store
combination and versioned text export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import dedupe, snapshots
from ..session import work_dir
from ..sources import grid as G
from ..sources import sinks
from ..tables import Tables


def load_previous_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (tab, data row, header name) with the cell text."""
    return G.long_cells(Tables(spark, data_dir).grid)


def _both_targets(grid: DataFrame, build) -> DataFrame:
    return build(grid, "sale").unionByName(build(grid, "collection"))


def latest_rows(grid: DataFrame, target: str) -> DataFrame:
    """Previous rows of the target's tabs reduced to one per merge key."""
    rows = G.wide_rows(grid, target).withColumn("merge_key", G.merge_key(target))
    return snapshots.latest_per_key(rows, ["tab", "sheet_name"], "merge_key", "row_no",
                                    G.fields_of(target))


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    g = Tables(spark, data_dir).grid
    out = _both_targets(g, lambda grid, target: latest_rows(grid, target).select(
        "tab", "merge_key", "position", "source_order"))
    return out.select("tab", "merge_key", F.col("position").cast("int").alias("position"),
                      F.col("source_order").cast("int").alias("source_row_no"))


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data row as exactly the published cells of its tab's table."""
    g = Tables(spark, data_dir).grid

    def build(grid, target):
        rows = G.wide_rows(grid, target)
        return rows.select("tab", "row_no",
                           F.array(*[F.col(f"`{f}`") for f in G.fields_of(target)])
                            .alias("cells"))
    return _both_targets(g, build)


def drop_blank_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data rows with at least one non-blank published cell."""
    g = Tables(spark, data_dir).grid

    def build(grid, target):
        rows = snapshots.drop_blank_rows(G.wide_rows(grid, target), G.fields_of(target))
        return rows.select("tab", "row_no")
    return _both_targets(g, build)


def ranked_rows(tables: Tables, target: str) -> DataFrame:
    """The target's stored rows with their store and its precedence."""
    rows = G.wide_rows(tables.grid, target)
    return rows.join(G.store_names(tables.sources), "sheet_name")


def dedupe_tiered_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows kept by the cross-store dedupe of each table kind, by store
    precedence then sheet order, with their tier and key."""
    t = Tables(spark, data_dir)

    def build(_, target):
        rows = ranked_rows(t, target)
        tier, key = dedupe.tiered_key(F.col("product_url"), F.col(G.id_field(target)),
                                      F.col("brand"), F.col("title"))
        keyed = rows.select("tab", "row_no", "store_rank", tier.alias("tier"),
                            key.alias("dedupe_key"))
        return dedupe.first_per_key(keyed, ["tier", "dedupe_key"], ["store_rank", "row_no"]) \
            .select("tab", "row_no", "tier", "dedupe_key")
    return _both_targets(t.grid, build)


def combined_table(tables: Tables, target: str) -> DataFrame:
    """The combined table of a kind: all stores' rows by precedence, blank
    rows dropped, first row per tiered key; original cell texts kept."""
    fields = G.fields_of(target)
    rows = ranked_rows(tables, target)
    kept = snapshots.combine(rows, fields, G.id_field(target), ["store_rank", "row_no"])
    return kept.select("store", "store_rank", "row_no", *[F.col(f"`{f}`") for f in fields])


def combine_collection_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The combined collection table, replaced in full by a new version."""
    t = Tables(spark, data_dir)
    combined = combined_table(t, "collection")
    root = work_dir(spark, "combined-collection")
    sinks.write_snapshot_version(combined, root)
    out = sinks.read_latest(spark, root)
    return out.drop("store_rank")


def combine_sale_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The combined sale table from all stores' stored sale tables, replaced
    in full by a new version."""
    t = Tables(spark, data_dir)
    combined = combined_table(t, "sale")
    root = work_dir(spark, "combined-sale")
    sinks.write_snapshot_version(combined, root)
    return sinks.read_latest(spark, root).drop("store_rank")


def export_lines(grid: DataFrame, target: str) -> DataFrame:
    """(tab, line_no, cells): the header line 0 with the published names,
    then each data row's published cells in sheet order."""
    fields = G.fields_of(target)
    tabs = (G.distinct_rows(grid).where(F.col("target") == target)
              .select("tab").distinct())
    header = tabs.select("tab", F.lit(0).alias("line_no"),
                         F.array(*[F.lit(f) for f in fields]).alias("cells"))
    rows = G.wide_rows(grid, target)
    body = rows.select("tab", "row_no",
                       F.array(*[F.col(f"`{f}`") for f in fields]).alias("cells"))
    # A data row keeps its sheet row number as its line number, so order is
    # kept without gathering a table into one task.
    body = body.select("tab", F.col("row_no").cast("int").alias("line_no"), "cells")
    return header.unionByName(body)


def export_store_tables(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every store table as text lines with its exact header, written as a new
    complete version under ``root`` (default: a new folder). Versions that
    earlier calls left there stay readable."""
    g = Tables(spark, data_dir).grid
    lines = export_lines(g, "sale").unionByName(export_lines(g, "collection"))
    root = root or work_dir(spark, "store-tables")
    sinks.write_snapshot_version(lines, root, partition_by=None)
    return sinks.read_latest(spark, root)


# --------------------------------------------------------------------------
# DuckDB SQL stating the same results over the sheet grid (and sources),
# registered as views under their names; tests compare the jobs above with it.

# Python's whitespace (str.isspace) as an RE2 class, for stripping cells.
_WS = (r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}"
       r"\x{202f}\x{205f}\x{3000}]")


def _strip_sql(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


_GRID_SQL = """
g AS (SELECT DISTINCT tab, row_no, cells FROM snapshot_grid),
hc AS (SELECT tab, unnest(cells) AS name, generate_subscripts(cells, 1) AS pos
       FROM g WHERE row_no = 0),
h AS (SELECT tab, name, max(pos) AS pos FROM hc GROUP BY tab, name)
"""


def _wide_sql(target: str) -> str:
    fields = G.fields_of(target)
    cols = ", ".join(f'coalesce(g.cells[h{i}.pos], \'\') AS "{f}"' for i, f in enumerate(fields))
    joins = " ".join(f"LEFT JOIN h h{i} ON h{i}.tab = g.tab AND h{i}.name = '{f}'"
                     for i, f in enumerate(fields))
    return (f"w_{target} AS (SELECT g.tab, g.row_no, "
            f"regexp_extract(g.tab, '^(.*)_(sale|collection)_sheet$', 1) AS sheet_name, {cols} "
            f"FROM g {joins} WHERE g.row_no > 0 AND g.tab IN (SELECT tab FROM h) "
            f"AND regexp_extract(g.tab, '^(.*)_(sale|collection)_sheet$', 2) = '{target}')")


LOAD_PREVIOUS_SNAPSHOT_SQL = f"""
WITH {_GRID_SQL}
SELECT g.tab, g.row_no, h.name, coalesce(g.cells[h.pos], '') AS value
FROM g JOIN h USING (tab) WHERE g.row_no > 0
"""


def _conform_sql(target: str) -> str:
    cells = ", ".join(f'"{f}"' for f in G.fields_of(target))
    return f"SELECT tab, row_no, [{cells}] AS cells FROM w_{target}"


CONFORM_SCHEMA_SQL = f"""
WITH {_GRID_SQL}, {_wide_sql('sale')}, {_wide_sql('collection')}
{_conform_sql('sale')} UNION ALL {_conform_sql('collection')}
"""


def _not_blank_sql(target: str) -> str:
    checks = " OR ".join(f"{_strip_sql(chr(34) + f + chr(34))} <> ''" for f in G.fields_of(target))
    return f"SELECT tab, row_no FROM w_{target} WHERE {checks}"


DROP_BLANK_ROWS_SQL = f"""
WITH {_GRID_SQL}, {_wide_sql('sale')}, {_wide_sql('collection')}
{_not_blank_sql('sale')} UNION ALL {_not_blank_sql('collection')}
"""


def _latest_sql(target: str) -> str:
    ident, url = _strip_sql(f'"{G.id_field(target)}"'), _strip_sql("product_url")
    key = f"CASE WHEN {ident} <> '' THEN {ident} WHEN {url} <> '' THEN {url} END"
    return (f"SELECT tab, merge_key, CAST(min(row_no) AS INTEGER) AS position, "
            f"CAST(max(row_no) AS INTEGER) AS source_row_no FROM "
            f"(SELECT tab, row_no, {key} AS merge_key FROM w_{target}) "
            f"WHERE merge_key IS NOT NULL GROUP BY tab, merge_key")


LATEST_PER_KEY_SQL = f"""
WITH {_GRID_SQL}, {_wide_sql('sale')}, {_wide_sql('collection')}
{_latest_sql('sale')} UNION ALL {_latest_sql('collection')}
"""

_STORES_SQL = """
s AS (SELECT DISTINCT store, store_rank,
             regexp_extract(image_prefix, '^[A-Za-z]+_(.*)_$', 1) AS sheet_name
      FROM feed_sources)
"""


def _norm_sql(c: str) -> str:
    return f"lower({_strip_sql(c)})"


def _tiered_sql(target: str, source: str | None = None) -> str:
    norm = _norm_sql
    url, ident = norm("product_url"), norm(f'"{G.id_field(target)}"')
    tier = f"CASE WHEN {url} <> '' THEN 1 WHEN {ident} <> '' THEN 2 ELSE 3 END"
    key = (f"CASE WHEN {url} <> '' THEN {url} WHEN {ident} <> '' THEN {ident} "
           f"ELSE CAST(to_json([{norm('brand')}, {norm('title')}]) AS VARCHAR) END")
    return (f"SELECT *, {tier} AS tier, {key} AS dedupe_key FROM {source or 'w_' + target} "
            f"JOIN s USING (sheet_name)")


DEDUPE_TIERED_KEY_SQL = f"""
WITH {_GRID_SQL}, {_wide_sql('sale')}, {_wide_sql('collection')}, {_STORES_SQL},
k AS ({_tiered_sql('sale')} UNION ALL BY NAME {_tiered_sql('collection')}),
r AS (SELECT tab, row_no, tier, dedupe_key,
             row_number() OVER (PARTITION BY regexp_extract(tab, '_(sale|collection)_sheet$', 1),
                                tier, dedupe_key ORDER BY store_rank, row_no) AS rn FROM k)
SELECT tab, row_no, tier, dedupe_key FROM r WHERE rn = 1
"""

def _combine_sql(target: str) -> str:
    fields = G.fields_of(target)
    columns = ", ".join(f'"{f}"' for f in fields)
    not_blank = " OR ".join(f"{_strip_sql(chr(34) + f + chr(34))} <> ''" for f in fields)
    return f"""
WITH {_GRID_SQL}, {_wide_sql(target)}, {_STORES_SQL},
nb AS (SELECT * FROM w_{target} WHERE {not_blank}),
k AS ({_tiered_sql(target, 'nb')}),
r AS (SELECT *, row_number() OVER (PARTITION BY tier, dedupe_key
                                   ORDER BY store_rank, row_no) AS rn FROM k)
SELECT store, row_no, {columns} FROM r WHERE rn = 1
"""


COMBINE_COLLECTION_TABLES_SQL = _combine_sql("collection")
COMBINE_SALE_TABLES_SQL = _combine_sql("sale")


def _export_sql(target: str) -> str:
    names = ", ".join(f"'{f}'" for f in G.fields_of(target))
    cells = ", ".join(f'"{f}"' for f in G.fields_of(target))
    return (f"SELECT DISTINCT tab, 0 AS line_no, [{names}] AS cells FROM g "
            f"WHERE regexp_extract(tab, '^(.*)_(sale|collection)_sheet$', 2) = '{target}' "
            f"UNION ALL SELECT tab, row_no AS line_no, [{cells}] AS cells FROM w_{target}")


EXPORT_STORE_TABLES_SQL = f"""
WITH {_GRID_SQL}, {_wide_sql('sale')}, {_wide_sql('collection')}
{_export_sql('sale')} UNION ALL {_export_sql('collection')}
"""
