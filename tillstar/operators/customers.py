"""Customer analytics: RFM (recency, frequency, monetary) scores and monthly cohort retention."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    isnotnull,
    lit,
    posexplode,
    sequence,
    timestamp_diff,
    to_date,
    trunc,
    when,
)

from tillstar.functions.measures import total
from tillstar.functions.times import timestamp_literal
from tillstar.operators.numbering import with_running_total
from tillstar.sources.workspace import Materializer, MaterializedResult, save

TOP_SCORE = 5


def buyer_totals(sales: DataFrame) -> DataFrame:
    """Aggregate deduplicated sales per known buyer: first and last sale time, sale and order counts, and revenue.

    Sales are pre-aggregated per order, so counting the orders of a high-volume buyer is spread across all tasks.
    """
    orders = sales.filter(isnotnull("user_id")).groupBy("user_id", "order_id")
    per_order = orders.agg(
        F.min("event_time").alias("first_sale"),
        F.max("event_time").alias("last_sale"),
        count("*").alias("sales_count"),
        F.sum("price").alias("revenue"),
    )
    return per_order.groupBy("user_id").agg(
        F.min("first_sale").alias("first_sale"),
        F.max("last_sale").alias("last_sale"),
        F.sum("sales_count").alias("sales_count"),
        count("order_id").alias("order_count"),
        total("revenue").alias("revenue"),
    )


def with_rfm_scores(buyers: MaterializedResult, materialize: Materializer) -> DataFrame:
    """Add each buyer's quintile scores (1 to 5) for recency, frequency and revenue.

    Quintiles are based on the share of buyers with a strictly smaller value, so ties get the same score. A buyer gains
    a point for each quintile boundary exceeded, and only those twelve exact boundary values are collected.
    """
    measures = _rfm_measures()
    unpivoted = buyers.rows.select(
        posexplode(array(*measures.values())).alias("measure", "value")
    )
    value_counts = unpivoted.groupBy("measure", "value").count()
    ranked = with_running_total(
        value_counts, [col("measure"), col("value")], "count", materialize
    )
    rank = col("running_total") - col("measure").cast("long") * buyers.row_count
    rank_conditions = (
        TOP_SCORE * rank >= quintile * buyers.row_count
        for quintile in range(1, TOP_SCORE)
    )
    per_measure = ranked.groupBy("measure").agg(
        array(*(F.min(when(cond, col("value"))) for cond in rank_conditions))
    )
    boundaries = dict(per_measure.collect())
    return buyers.rows.withColumns(
        {
            score: sum(
                (
                    (value > boundary).cast("int")
                    for boundary in boundaries.get(index, [])
                ),
                lit(1),
            )
            for index, (score, value) in enumerate(measures.items())
        }
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention, sales and revenue for cohorts of buyers grouped by the month of their first sale.

    Every cohort runs through the month of the latest sale, with inactive months zero-filled. The window processes one
    row per buyer and month, and downstream row counts are bounded by the square of the number of months.
    """
    buyer_sales = sales.filter(isnotnull("user_id")).withColumn(
        "month", trunc(to_date("event_time"), "month")
    )
    per_buyer = buyer_sales.groupBy("user_id", "month").agg(
        count("*").alias("sales"), F.sum("price").alias("revenue")
    )
    with_cohort = per_buyer.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("user_id"))
    )
    per_cohort = with_cohort.groupBy("cohort_month", "month").agg(
        count("*").alias("active_buyers"),
        F.sum("sales").alias("sales_count"),
        total("revenue").alias("revenue"),
    )
    activity = save(per_cohort, last_month=F.max("month"))

    months = sequence(
        "cohort_month",
        lit(activity.metrics["last_month"]).cast("date"),
        expr("INTERVAL 1 MONTH"),
    )
    cohorts = activity.rows.filter("month = cohort_month").withColumnRenamed(
        "active_buyers", "cohort_size"
    )
    month_spine = cohorts.select(
        "cohort_month", "cohort_size", posexplode(months).alias("months_since", "month")
    )
    zero_filled = month_spine.join(
        activity.rows, ["cohort_month", "month"], "left"
    ).fillna(0)
    return zero_filled.withColumn(
        "retention", col("active_buyers") / col("cohort_size")
    ).select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_buyers",
        "retention",
        "sales_count",
        "revenue",
    )


def _rfm_measures() -> dict[str, Column]:
    """Return the measure for each score, cast to a common decimal type so that a single sort ranks them all."""
    last_sale = timestamp_diff(
        "MICROSECOND", timestamp_literal("1970-01-01"), "last_sale"
    )
    measures = {
        "recency_score": last_sale,
        "frequency_score": col("order_count"),
        "revenue_score": col("revenue"),
    }
    return {score: value.cast("decimal(22, 2)") for score, value in measures.items()}
