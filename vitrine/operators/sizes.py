"""Size lists from options and variants, one rule per store profile."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..functions.binding import let
from ..functions.loose import parse_number
from ..functions.text import strip
from .stock import variant_in_stock_flag_or_qty

PLACEHOLDERS = ("default", "default title")
PIPE = " | "
COMMA = ", "


def distinct_values(values: Column, fold_case: bool, drop_placeholders: bool) -> Column:
    """Strip values, drop NULL and blank ones (and the placeholders 'default'
    and 'default title' in any case when asked), keep the first spelling of
    each value in order, comparing case-insensitively when ``fold_case``."""
    v = F.filter(F.transform(values, lambda x: strip(x)),
                 lambda x: x.isNotNull() & (x != ""))
    if drop_placeholders:
        v = F.filter(v, lambda x: ~F.lower(x).isin(*PLACEHOLDERS))
    if not fold_case:
        return F.array_distinct(v)
    # Fold over (key, value) pairs built once, keeping a pair only when its
    # key is new: each element is cleaned and lower-cased a single time.
    pairs = F.transform(v, lambda x: F.struct(F.lower(x).alias("k"), x.alias("v")))
    start = F.array().cast("array<struct<k:string,v:string>>")
    kept = F.aggregate(pairs, start, lambda acc, p: F.when(
        F.exists(acc, lambda a: a["k"] == p["k"]), acc).otherwise(F.concat(acc, F.array(p))))
    return F.transform(kept, lambda p: p["v"])


def _option_field(v: Column, position: Column) -> Column:
    return F.try_element_at(F.array(v["option1"], v["option2"], v["option3"]), position)


def _named(options: Column, names: tuple[str, ...]) -> Column:
    return F.filter(options, lambda o: F.lower(strip(o["name"])).isin(*names))


def _int_position(o: Column) -> Column:
    n = parse_number(o["position"])
    return F.when(n == F.floor(n), n.cast("int"))


def available_else_declared(options: Column, variants: Column) -> Column:
    """Sizes of the first 'size'/'sizes' option with a position of 1..3, read
    from variants available as JSON true; if none result, the declared values
    of all such options. Case-folded, placeholders dropped, pipe-joined."""
    sized = _named(options, ("size", "sizes"))
    positioned = F.filter(sized, lambda o: _int_position(o).isin(1, 2, 3))

    def with_options(pos_opts: Column) -> Column:
        def with_position(pos: Column) -> Column:
            avail = F.transform(F.filter(variants, lambda v: v["avail_true"]),
                                lambda v: _option_field(v, pos))
            from_variants = F.when(pos.isNotNull(), distinct_values(avail, True, True)) \
                .otherwise(F.array().cast("array<string>"))
            declared = distinct_values(
                F.flatten(F.transform(pos_opts, lambda o: o["values"])), True, True)
            return let(from_variants, lambda fv: F.array_join(
                F.when(F.size(fv) > 0, fv).otherwise(declared), PIPE))
        return let(_int_position(F.try_element_at(pos_opts, F.lit(1))), with_position)
    return let(positioned, with_options)


def from_titles(titles: Column) -> Column:
    """Every embedded variant title, whatever the stock; case-folded,
    placeholders kept, pipe-joined."""
    return F.array_join(distinct_values(titles, True, False), PIPE)


def declared_folded(options: Column, variants: Column) -> Column:
    """Non-blank declared values of 'size' options, else every variant's
    option1; case-folded, placeholders kept, comma-joined."""
    declared = F.filter(F.flatten(F.transform(_named(options, ("size",)), lambda o: o["values"])),
                        lambda x: F.coalesce(strip(x) != "", F.lit(False)))
    return let(declared, lambda d: F.array_join(distinct_values(
        F.when(F.size(d) > 0, d).otherwise(F.transform(variants, lambda v: v["option1"])),
        True, False), COMMA))


def declared_exact(options: Column, variants: Column) -> Column:
    """Declared values of 'size' options exactly as spelled; only when that
    raw list is empty, variants' option1 without placeholders. Pipe-joined."""
    declared = F.flatten(F.transform(_named(options, ("size",)), lambda o: o["values"]))
    fallback = F.filter(F.transform(variants, lambda v: v["option1"]),
                        lambda x: ~F.coalesce(F.lower(strip(x)).isin(*PLACEHOLDERS), F.lit(False)))
    return let(declared, lambda d: F.array_join(distinct_values(
        F.when(F.size(d) > 0, d).otherwise(fallback), False, False), PIPE))


def by_position(options: Column, variants: Column, only_available: bool = True) -> Column:
    """The variant field at the first 'size' option's numeric position, else
    option1, over in-stock variants (flag or quantity); exact case,
    placeholders dropped, comma-joined. No fallback to declared values."""
    first = F.try_element_at(_named(options, ("size",)), F.lit(1))
    chosen = F.filter(variants, variant_in_stock_flag_or_qty) if only_available else variants
    return let(F.coalesce(_int_position(first), F.lit(1)), lambda pos: F.array_join(
        distinct_values(F.transform(chosen, lambda v: _option_field(v, pos)), False, True),
        COMMA))
