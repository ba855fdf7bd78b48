"""Column expressions that several corpus jobs use."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that separates words: blank, tab, line ends.
BLANKS = r"[ \x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def word_list(text: Column) -> Column:
    """The blank-separated words of a text; empty for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), BLANKS), lambda w: w != "")


def total(numbers: Column) -> Column:
    """Sum of an array of numbers, as a long."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda a, x: a + x)
