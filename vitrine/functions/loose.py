"""Reading loosely typed JSON values held as Spark VARIANT.

Landed payloads carry the same field as a bool, a number, text or JSON null,
and sometimes not at all. ``schema_of_variant`` tells these apart without
leaving the JVM: JSON null is ``VOID``, an absent key is SQL NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip

# Plain finite decimal or exponent numbers; Python's float() also takes
# 'nan', 'inf' and '1_000', which are treated as unparsable here.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_NUMERIC_KINDS = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)"


def kind(v: Column) -> Column:
    """JSON kind of a variant: BOOLEAN, STRING, VOID, BIGINT, DECIMAL(..), OBJECT<..> ...;
    NULL when the value is absent."""
    return F.schema_of_variant(v)


def is_numeric_kind(k: Column) -> Column:
    return k.rlike(_NUMERIC_KINDS)


def get(v: Column, path: str, type_: str = "string") -> Column:
    return F.try_variant_get(v, path, type_)


def as_text(v: Column) -> Column:
    """The value as text: strings as they are, numbers without added decimals,
    JSON null and absent as NULL."""
    return F.try_variant_get(v, "$", "string")


def is_json_true(v: Column) -> Column:
    """True only for the JSON literal true (the text "true" does not count)."""
    return F.coalesce((kind(v) == F.lit("BOOLEAN")) & F.try_variant_get(v, "$", "boolean"),
                      F.lit(False))


def truthy(v: Column) -> Column:
    """Python truthiness of a JSON value: true, a nonzero number, non-empty
    text, a non-empty list or object. JSON null, absent, false, 0 and '' are
    not truthy; the text "false" is."""
    k = kind(v)
    return (F.when(v.isNull() | k.isNull(), F.lit(False))
            .when(k == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
            .when(k == "STRING", F.length(F.try_variant_get(v, "$", "string")) > 0)
            .when(k == "VOID", F.lit(False))
            .when(is_numeric_kind(k), F.try_variant_get(v, "$", "double") != 0)
            .otherwise(~F.to_json(v).isin("{}", "[]")))


def parse_number(text: Column) -> Column:
    """Strip and parse a plain finite decimal; anything else is NULL."""
    s = strip(text)
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def number(v: Column) -> Column:
    """A JSON number, or text holding a plain number, as a double; else NULL."""
    k = kind(v)
    return (F.when(is_numeric_kind(k), F.try_variant_get(v, "$", "double"))
            .when(k == "STRING", parse_number(F.try_variant_get(v, "$", "string"))))


def image_src(v: Column) -> Column:
    """An image given as text or as an object with ``src``."""
    return F.when(kind(v) == "STRING", F.try_variant_get(v, "$", "string")) \
        .otherwise(F.try_variant_get(v, "$.src", "string"))


def variant_array(v: Column, path: str) -> Column:
    """A JSON list as array<variant>; NULL when absent or not a list."""
    return F.try_variant_get(v, path, "array<variant>")
