"""Globally ordered ids and running totals, computed without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from tillstar.schemas import BIGINT, INT, schema_of
from tillstar.sources.literals import create_literal_df
from tillstar.sources.workspace import Materializer, save


def with_increasing_id(df: DataFrame, order_by: Sequence[str], above: int) -> DataFrame:
    """Add an ``id`` greater than ``above`` that increases monotonically, with gaps, in ``order_by`` order.

    The sort key must be unique so that a retried task assigns the same ids.
    """
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return ordered.withColumn("id", monotonically_increasing_id() + (above + 1))


def with_running_total(
    df: DataFrame,
    order_by: Sequence[Column],
    value_col: str,
    materialize: Materializer = save,
) -> DataFrame:
    """Add a 1-based ``position`` and the ``running_total`` and ``grand_total`` of the non-null ``value_col``.

    Rows are range-partitioned by ``order_by`` and each partition is summed independently. Only one count and one sum
    per partition are collected to the driver, to compute each partition's starting offsets.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("range", spark_partition_id())
    ).rows
    partition_stats = partitioned.groupBy("range").agg(
        count("*"), F.sum(value_col).alias("sum")
    )
    sum_type = partition_stats.schema["sum"].dataType

    offsets, rows_before, total_before = [], 0, 0
    for partition_id, row_count, partition_total in sorted(partition_stats.collect()):
        offsets.append((partition_id, rows_before, total_before))
        rows_before += row_count
        total_before += partition_total
    offsets_df = create_literal_df(
        df.sparkSession,
        offsets,
        schema_of(range=INT, rows_before=BIGINT, total_before=sum_type),
    )

    running_window = (
        Window.partitionBy("range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.join(broadcast(offsets_df), "range").select(
        *df.columns,
        (col("rows_before") + row_number().over(running_window)).alias("position"),
        (col("total_before") + F.sum(value_col).over(running_window)).alias(
            "running_total"
        ),
        lit(total_before).cast(sum_type).alias("grand_total"),
    )
