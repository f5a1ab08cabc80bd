"""Binding a column value once for several uses.

Array lambdas run interpreted, outside whole-stage codegen, and Spark does
not share a sub-expression between the uses inside them: an expression used
twice, or used inside a lambda over an array, is evaluated again for every
use and every element. ``let`` evaluates it once and hands it to the body as
a lambda variable.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)
