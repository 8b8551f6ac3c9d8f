"""Dotted category paths such as ``cookery.heat.toaster``."""

from pyspark.sql import Column
from pyspark.sql.functions import substring_index


def category_leaf(path: str | Column) -> Column:
    """Return the last segment of the path, which is the only part stored in the warehouse."""
    return substring_index(path, ".", -1)


def department(path: str | Column) -> Column:
    """Return the first segment of the path."""
    return substring_index(path, ".", 1)
