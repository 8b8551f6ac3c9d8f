"""Expose the warehouse tables as temporary views for ad-hoc Spark SQL."""

from pyspark.sql import SparkSession

from tillstar.functions.product_key import product_key
from tillstar.functions.times import DEFAULT_FLOOR
from tillstar.operators.staging import stage_sales
from tillstar.sources.stored import STORED_SCHEMAS, table_exists, read_table
from tillstar.sources.table import Table

# Tables in which loads record rejected rows and attribute conflicts.
SIDE_TABLES = ("quarantine", "unusable_extract_rows", "product_conflicts")


def register_views(
    spark: SparkSession, folder: str, floor: str = DEFAULT_FLOOR
) -> list[str]:
    """Register each table in ``folder`` as a temporary view of the same name, and return the view names.

    ``raw_sales`` gets an extra ``product_hash`` column. ``non_duplicate_sales`` shows the full deduplicated sales
    history, whereas a load stages only the sales it needs to re-aggregate.
    """
    views = {
        name: read_table(spark, folder, name)
        for name in STORED_SCHEMAS
        if table_exists(spark, folder, name)
    }
    views |= {
        name: Table(spark, f"{folder}/{name}").read()
        for name in SIDE_TABLES
        if table_exists(spark, folder, name)
    }
    if "raw_sales" in views:
        views["non_duplicate_sales"] = stage_sales(views["raw_sales"], floor)
        views["raw_sales"] = views["raw_sales"].withColumn(
            "product_hash", product_key()
        )
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
