"""Price history: the periods during which each product's price was unchanged."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lag,
    lead,
    max_by,
    min_by,
    to_date,
    trunc,
)

from tillstar.functions.times import DEFAULT_FLOOR, sold_after
from tillstar.sources.workspace import save

PRODUCT_MONTH = ["product_id", "month"]


def price_periods(landed: DataFrame, floor: str = DEFAULT_FLOOR) -> DataFrame:
    """Return one row per product and run of consecutive equal prices, numbered chronologically.

    A window partitioned by product alone would put a hot product's entire history in one task. To avoid that skew, runs
    are computed per month, which bounds the partition size, and then merged using a per-product monthly summary.
    """
    runs = save(_runs_within_months(landed, floor)).rows
    return (
        runs.join(_month_offsets(runs), PRODUCT_MONTH)
        .groupBy("product_id", (col("first_period") + col("run_no")).alias("period_no"))
        .agg(
            F.max("price").alias("price"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("observations").alias("observations"),
            max_by(coalesce("next_run_start", "next_month_start"), "last_seen").alias(
                "replaced_at"
            ),
        )
    )


def _runs_within_months(landed: DataFrame, floor: str) -> DataFrame:
    """Find equal-price runs per product and month, with a 0-based ``run_no``. Tied timestamps use the highest price."""
    priced_sales = landed.filter(
        sold_after(floor) & isnotnull("product_id") & isnotnull("price")
    )
    observations = priced_sales.groupBy("product_id", "event_time").agg(
        F.max("price").alias("price")
    )
    month_window = Window.partitionBy(PRODUCT_MONTH)
    time_window = month_window.orderBy("event_time")
    return (
        observations.withColumn("month", trunc(to_date("event_time"), "month"))
        .withColumn("changed", col("price") != lag("price").over(time_window))
        .withColumn(
            "run_no",
            count_if("changed").over(
                time_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*PRODUCT_MONTH, "run_no", "price")
        .agg(
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            count("*").alias("observations"),
        )
        .withColumn(
            "next_run_start", lead("first_seen").over(month_window.orderBy("run_no"))
        )
    )


def _month_offsets(runs: DataFrame) -> DataFrame:
    """Return the first run's period number and the next month's first observation time, per product and month."""
    months = runs.groupBy(PRODUCT_MONTH).agg(
        min_by("price", "run_no").alias("opening_price"),
        max_by("price", "run_no").alias("closing_price"),
        F.max("run_no").alias("changes"),
        F.min("first_seen").alias("start"),
    )
    product_window = Window.partitionBy("product_id").orderBy("month")
    starts_new_period = ~col("opening_price").eqNullSafe(
        lag("closing_price").over(product_window)
    )
    cumulative_periods = F.sum("new_periods").over(
        product_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return months.withColumn(
        "new_periods", starts_new_period.cast("int") + col("changes")
    ).select(
        *PRODUCT_MONTH,
        (cumulative_periods - col("changes")).alias("first_period"),
        lead("start").over(product_window).alias("next_month_start"),
    )
