"""Approximate profiling with fixed-size sketches, for metrics that would otherwise require a full shuffle."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    substring_index,
    to_date,
    trunc,
    when,
    xxhash64,
)

from tillstar.functions.measures import sum_counts, total
from tillstar.operators.profiling import PROFILED_COLUMNS

# Number of intermediate groups in the two-stage merge, so that no task receives a sketch from every scan task.
MERGE_GROUPS = 256

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def monthly_distinct_estimates(landed: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate the distinct-count profile per month ('YYYY-MM') and overall ('all') in one scan.

    The HyperLogLog sketches have 2 ** ``precision`` registers; 14 gives a standard error of 0.8%.
    """
    dated_sales = _with_merge_group(landed.filter(isnotnull("event_time")))
    # Hash the values first so that empty strings are counted; the sketch would otherwise skip them.
    sketches = (
        hll_sketch_agg(when(isnotnull(column), xxhash64(column)), precision).alias(name)
        for name, column in PROFILED_COLUMNS.items()
    )
    partials = dated_sales.groupBy(
        trunc(to_date("event_time"), "month").alias("month"), "merge_group"
    ).agg(count("*").alias("rows"), F.sum("price").alias("sales"), *sketches)
    periods = partials.withColumn(
        "period", substring_index(col("month").cast("string"), "-", 2)
    )
    final_aggs = (
        sum_counts("rows").alias("row_count"),
        total("sales").alias("total_sales"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in PROFILED_COLUMNS
        ),
    )
    return (
        periods.groupBy("period")
        .agg(*final_aggs)
        .unionByName(partials.agg(lit("all").alias("period"), *final_aggs))
    )


def price_quantiles(
    landed: DataFrame, quantiles: Mapping[str, float] = QUANTILES, accuracy: int = 2000
) -> DataFrame:
    """Return each category's exact price count and range, and quantiles with relative rank error 1 / ``accuracy``."""
    summary = (
        landed.filter(isnotnull("price"))
        .groupBy("category_code")
        .agg(
            count("*").alias("row_count"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            percentile_approx("price", list(quantiles.values()), accuracy).alias(
                "quantiles"
            ),
        )
    )
    return summary.withColumns(
        {name: get("quantiles", i) for i, name in enumerate(quantiles)}
    ).drop("quantiles")


def frequent_products(landed: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every product with at least ``min_share`` of the rows, and none with less than half that share.

    A frequent-items sketch with k counters has an error of at most 3.5 / k of the row count. Sizing it for an error of
    a quarter of ``min_share`` and filtering at three quarters of ``min_share`` satisfies both guarantees.
    """
    n_counters = int(3.5 / (min_share / 4)) + 1
    product_sales = _with_merge_group(landed.filter(isnotnull("product_id")))
    partials = product_sales.groupBy("merge_group").agg(
        count("*").alias("rows"),
        expr(f"approx_top_k_accumulate(product_id, {n_counters})").alias("sketch"),
    )
    # Group by a constant, because a global sketch merge fails in Spark on empty input.
    merged = partials.groupBy(lit(True)).agg(
        F.sum("rows").alias("total_rows"),
        expr(f"approx_top_k_combine(sketch, {n_counters})").alias("sketch"),
    )
    top_k = merged.select(
        "total_rows",
        inline(expr(f"approx_top_k_estimate(sketch, {int(2 / min_share) + 1})")),
    )
    return top_k.filter(col("count") >= col("total_rows") * (0.75 * min_share)).select(
        col("item").alias("product_id"),
        col("count").alias("estimated_rows"),
        "total_rows",
    )


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn("merge_group", spark_partition_id() % MERGE_GROUPS)
