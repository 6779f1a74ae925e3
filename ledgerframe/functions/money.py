"""Exact arithmetic on amounts that arrive as doubles.

Sums must not depend on the order in which partial aggregates are merged, which
sums of doubles do. Reports that round to two decimals work in integer minor
units (cents). Results that aren't rounded sum decimals, which keep every
decimal place that was written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_amount(amount: Column) -> Column:
    """Amount as a decimal with up to 18 places, for sums that are reported unrounded.

    Amounts and their sums must stay below 10**20; larger ones raise an error.
    """
    return amount.cast("decimal(38,18)")


def to_units(amount: Column, scale: int = 2) -> Column:
    """Amount as a whole number of minor units (``scale`` decimal places)."""
    return F.round(amount * (10**scale)).cast("long")


def units_to_double(units: Column, scale: int = 2) -> Column:
    """Minor units back to a double amount."""
    return units.cast("double") / (10**scale)


def half_up_mean_units(total_units: str, count: str) -> Column:
    """Exact mean of ``total_units / count`` rounded half away from zero, in minor units.

    Both arguments are column names of longs; ``count`` must be positive where
    the result is used. Uses integer division only, so no intermediate
    rounding can move a value across the half-way point.
    """
    return F.expr(
        f"CASE WHEN {count} > 0 THEN sign({total_units}) * "
        f"((2 * abs({total_units}) + {count}) div (2 * {count})) END"
    ).cast("long")
