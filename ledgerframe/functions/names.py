"""How names, emails and phone numbers are compared."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def folded(text: Column) -> Column:
    """Text in lower case, without blanks at either end and with inner runs of blanks reduced to one.

    Null when nothing is left. Only the blank U+0020 counts, and accents and hyphens stay.
    """
    return F.nullif(F.regexp_replace(F.trim(F.lower(text)), " +", " "), F.lit(""))


def digits(text: Column) -> Column:
    """The digits 0-9 of a text, null when it has none."""
    return F.nullif(F.regexp_replace(text, "[^0-9]", ""), F.lit(""))


def full_name(first: Column, second: Column) -> Column:
    """Both parts with a blank between them, as compared; null when either is null or blank."""
    return F.concat(folded(first), F.lit(" "), folded(second))
