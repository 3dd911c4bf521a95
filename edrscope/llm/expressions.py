"""Column helpers shared by the operators that work with built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = r"\x20\x09-\x0D"  # the white space that separates words


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once per row however often it is used.

    Without this the optimizer may move ``value`` into a loop over its own elements.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def split_words(text: Column) -> Column:
    """Array of the words of a text; null and blank texts have none."""
    inner = F.regexp_replace(F.coalesce(text, F.lit("")), rf"^[{BLANKS}]+|[{BLANKS}]+$", "")
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, rf"[{BLANKS}]+"))


def total(values: Column) -> Column:
    """Sum of an array of long; 0 if it is empty."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, b: a + b)
