"""The sales fact table: sales count and total price per product and hour."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if

from tillstar.functions.measures import sum_or_null
from tillstar.functions.product_key import non_null_product_key
from tillstar.functions.times import DEFAULT_FLOOR, hour_key
from tillstar.operators.merge import merge
from tillstar.operators.staging import (
    distinct_sales,
    history_for_groups,
    sales_affected_by_run,
)
from tillstar.sources.workspace import Materializer, MaterializedResult

FACT_KEY = ["date_key", "product_hash"]
MEASURES = ["sales_count", "price"]


def hourly_facts(sales: DataFrame, **extra_measures: Column) -> DataFrame:
    """Aggregate deduplicated sales by product and hour. Sales without a product key are excluded."""
    return _totals(
        sales.withColumn("date_key", hour_key()),
        sales_count=count("*"),
        **extra_measures
    )


def recompute_facts(
    landed: DataFrame, groups: MaterializedResult, floor: str = DEFAULT_FLOOR
) -> DataFrame:
    """Recompute the facts for ``groups`` from all landed rows. Groups with no sales get count 0 and a null price."""
    sales = distinct_sales(history_for_groups(landed, groups), floor).withColumn(
        "date_key", hour_key()
    )
    return _totals(
        sales.unionByName(groups.rows, allowMissingColumns=True),
        sales_count=count("event_time"),
    )


def recompute_affected_facts(
    landed: DataFrame,
    after_id: int,
    materialize: Materializer,
    floor: str = DEFAULT_FLOOR,
) -> DataFrame:
    """Recompute the facts affected by rows with an id above ``after_id``, using all landed rows.

    Aggregating only the current run would lose the earlier sales of an hour with late-arriving rows. ``earlier_sales``
    is the number of a fact's sales that were seen before the run.
    """
    return hourly_facts(
        sales_affected_by_run(landed, after_id, materialize, floor),
        earlier_sales=count_if("seen_before"),
    )


def merge_facts(target: DataFrame, facts: DataFrame) -> DataFrame:
    """Upsert facts. Measures are overwritten rather than incremented, so the merge is idempotent."""
    return merge(target, facts.select(*FACT_KEY, *MEASURES), FACT_KEY)


def with_stored_row_count(facts: DataFrame, stored: DataFrame) -> DataFrame:
    """Add ``stored_rows``, the number of stored facts that have the same product and hour."""
    counts = stored.groupBy(FACT_KEY).agg(count("*").alias("stored_rows"))
    return facts.join(counts, FACT_KEY, "left").fillna(0, "stored_rows")


def _totals(
    sales: DataFrame, sales_count: Column, **extra_measures: Column
) -> DataFrame:
    """Aggregate by hour and product, shuffling on the numeric id and then computing the product key once per fact."""
    measures = {
        "sales_count": sales_count,
        "price": sum_or_null("price"),
        **extra_measures,
    }
    grouped = sales.filter(col("product_id") >= 0).groupBy("date_key", "product_id")
    totals = grouped.agg(*(measure.alias(name) for name, measure in measures.items()))
    return totals.select(
        "date_key", non_null_product_key().alias("product_hash"), *measures
    )
