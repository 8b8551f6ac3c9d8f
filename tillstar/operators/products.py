"""The product dimension: one row per product key, overwritten without history (SCD Type 1).

A product takes the attributes of its last landed row. A late-arriving row (``out_of_turn``), such as a backfilled or
streamed document, is only considered if the product has no newer document.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    length,
    lit,
    max_by,
    struct,
    when,
)

from tillstar.functions.product_key import non_null_product_key
from tillstar.functions.times import DEFAULT_FLOOR, sold_after
from tillstar.operators.merge import merge
from tillstar.schemas import LATEST_DOCUMENT_SCHEMA, PRODUCT_CONFLICTS_SCHEMA

# The width of the dimension's text columns in relational targets.
MAX_TEXT_LENGTH = 255

ATTRIBUTES = ["category_code", "brand"]


def attribute_sets(
    landed: DataFrame, floor: str = DEFAULT_FLOOR, counted: DataFrame | None = None
) -> DataFrame:
    """Aggregate rows after the date floor by product and attributes, merging in prior aggregates from ``counted``.

    Each group has a ``row_count``, the ``last_id`` of its in-order rows, and its ``newest`` document, whose ``late_id``
    is set if that row arrived late. Partial aggregation reduces a hot product to a few rows per task.
    """
    has_late_flag = "out_of_turn" in landed.columns
    is_late = col("out_of_turn") if has_late_flag else lit(False)
    sales = landed.filter(sold_after(floor)).select(
        "product_id",
        *ATTRIBUTES,
        lit(1).alias("row_count"),
        when(~is_late, col("id")).alias("last_id"),
        struct("mongo_id", when(is_late, col("id")).alias("late_id")).alias("newest"),
    )
    grouped = (sales if counted is None else sales.unionByName(counted)).groupBy(
        "product_id", *ATTRIBUTES
    )
    # Finding the latest document requires a sort, which can be skipped when all rows were landed in order.
    latest = (
        F.max("newest") if has_late_flag else lit(None).cast(LATEST_DOCUMENT_SCHEMA)
    )
    return grouped.agg(
        F.sum("row_count").alias("row_count"),
        F.max("last_id").alias("last_id"),
        latest.alias("newest"),
    )


def summarise_attribute_sets(product_attributes: DataFrame) -> DataFrame:
    """Aggregate :func:`attribute_sets` to one row per product, for building and validating the dimension.

    Each row has the product's ``row_count``, its number of ``attribute_sets``, the length of its ``longest_text``, and
    the id (``source_id``), ``category_code`` and ``brand`` of the source row that takes precedence.
    """
    products = product_attributes.groupBy("product_id").agg(
        F.sum("row_count").alias("row_count"),
        count("*").alias("attribute_sets"),
        F.max(greatest(*map(length, ATTRIBUTES))).alias("longest_text"),
        F.max(struct(col("last_id").alias("source_id"), *ATTRIBUTES)).alias("last"),
        max_by(
            struct(col("newest.late_id").alias("source_id"), *ATTRIBUTES), "newest"
        ).alias("late"),
    )
    resolved_products = products.withColumn("deciding", greatest("last", "late"))
    return resolved_products.select(
        "product_id", "row_count", "attribute_sets", "longest_text", "deciding.*"
    )


def product_summaries(landed: DataFrame, floor: str = DEFAULT_FLOOR) -> DataFrame:
    """Summarise all products sold after the date floor. See :func:`summarise_attribute_sets`."""
    return summarise_attribute_sets(attribute_sets(landed, floor))


def dimension_rows(summaries: DataFrame) -> DataFrame:
    """Build dimension rows, including ``source_id``, for products that have a valid key."""
    valid_products = summaries.filter(col("product_id") >= 0)
    return valid_products.select(
        non_null_product_key().alias("id"), *ATTRIBUTES, "source_id"
    )


def merge_products(dimension: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert products. If the dimension has a ``source_id`` column, older rows never overwrite newer values."""
    if "source_id" in dimension.columns:
        return merge(dimension, updates, ["id"], newer_by="source_id")
    return merge(dimension, updates.drop("source_id"), ["id"])


def find_unmergeable_products(
    summaries: DataFrame, max_text_length: int = MAX_TEXT_LENGTH
) -> DataFrame:
    """Return products that have ``no_key``, ``conflicting`` attributes, or text that is ``too_long``."""
    flagged_products = summaries.select(
        *PRODUCT_CONFLICTS_SCHEMA.names,
        (~_is_true(col("product_id") >= 0)).alias("no_key"),
        (col("attribute_sets") > 1).alias("conflicting"),
        _is_true(col("longest_text") > max_text_length).alias("too_long"),
    )
    return flagged_products.filter("no_key OR conflicting OR too_long")


def conflicting_products(summaries: DataFrame) -> DataFrame:
    """Return products with conflicting brand or category code values."""
    return (
        find_unmergeable_products(summaries)
        .filter("conflicting")
        .select(PRODUCT_CONFLICTS_SCHEMA.names)
    )


def observed_products(landed: DataFrame) -> DataFrame:
    """Return the legacy product list: every distinct combination of product and attributes."""
    return landed.select("product_id", "category_id", *ATTRIBUTES).distinct()


def _is_true(condition: Column) -> Column:
    return coalesce(condition, lit(False))
