"""Money parsing and the two-decimal rounding of published percents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .loose import NUMBER_PATTERN
from .text import strip


def two_decimals(x: Column) -> Column:
    """Text with exactly two decimals, no grouping ('%.2f')."""
    return F.call_function("format_number", x, F.lit("0.00"))


def round2(x: Column) -> Column:
    """Round a double to two decimals the way '%.2f' prints it (the exact
    binary value, ties to even), e.g. 99.975 gives 99.97. Spark's ``round``
    rounds half up on the decimal form and disagrees on such values."""
    return two_decimals(x).try_cast("double")


def parse_units(text: Column) -> Column:
    """Unit prices such as '1,299.50' or ' 99.5 ': remove commas, strip,
    parse a finite decimal. Blank, 'none' and anything else give NULL."""
    s = strip(F.regexp_replace(text, ",", ""))
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def parse_plain(text: Column) -> Column:
    """A plain decimal without comma removal (so '1,299' is NULL)."""
    s = strip(text)
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def parse_cents(text: Column) -> Column:
    """Cent amounts: parse without comma removal, divide by 100, round2."""
    return round2(parse_plain(text) / F.lit(100.0))


def percent_off(original: Column, sale: Column) -> Column:
    """round2(((original - sale) / original) * 100), in that operation order."""
    return round2(((original - sale) / original) * F.lit(100.0))
