"""Aggregate expressions for counts and exact monetary sums."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from tillstar.schemas import AMOUNT


def sum_or_null(amount: str | Column) -> Column:
    """Return the exact sum of the amounts, or null if there are none."""
    return F.sum(amount).cast(AMOUNT)


def total(amount: str | Column) -> Column:
    """Return the exact sum of the amounts, or 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(AMOUNT)


def sum_counts(count: str | Column) -> Column:
    """Return the sum of the counts, or 0 if there are none."""
    return coalesce(F.sum(count), lit(0))


def all_equal(column: str) -> Column:
    """Check whether all values in a group are equal (null-safe), avoiding the extra shuffle of a distinct count."""
    non_null_count = F.count(column)
    return (non_null_count == 0) | (
        (non_null_count == F.count("*")) & (F.min(column) == F.max(column))
    )
