"""Column expressions shared by the operators that work on text with Spark's own functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space between words: tab, line feed, vertical tab, form feed, carriage return and space.
WORD_GAP = "\t\n\x0b\x0c\r "


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def count_of(text: Column, characters: str) -> Column:
    """How many code points of ``text`` are among ``characters``."""
    return F.length(text) - F.length(F.translate(text, characters, ""))


def words_of(text: Column) -> Column:
    """The words of ``text`` in order."""
    return F.filter(F.split(text, "[\\x20\\x09-\\x0D]+"), lambda w: w != "")


def normal_cdf(z: Column) -> Column:
    """The standard normal distribution function, with an error below 1e-7 (a polynomial of Abramowitz and Stegun, 26.2.17)."""
    weights = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)

    def upper_tail(t: Column) -> Column:
        total = F.lit(0.0)
        for w in reversed(weights):
            total = t * (F.lit(w) + total)
        return total

    def of(z: Column) -> Column:
        tail = let(1 / (1 + 0.2316419 * F.abs(z)), upper_tail) * F.exp(-z * z / 2) / 2.5066282746310002
        return let(tail, lambda p: F.when(z > 0, 1 - p).otherwise(p))

    return let(z, of)
