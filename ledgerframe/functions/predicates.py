"""Row predicates and small expressions shared by the transaction operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Category codes that get their own totals in the trailing statistics.
TOTAL_CATEGORIES = ("AA", "CC", "FF")
# Category codes that get their own average column in the category pivot.
STANDARD_CATEGORIES = ("AA", "BB", "CC", "DD", "EE", "FF", "GG")


def usable_transaction() -> Column:
    """A transaction row counts when it names an account, a day and an amount."""
    return (
        F.col("account_id").isNotNull()
        & F.col("transaction_day").isNotNull()
        & F.col("transaction_amount").isNotNull()
    )


def category_is(code: str) -> Column:
    """Exact text match on the category (case, blanks and invisible characters count)."""
    return F.col("category") == F.lit(code)


def first_null(columns: list[str]) -> Column:
    """Name of the first column in ``columns`` that is null, else null."""
    return F.coalesce(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
