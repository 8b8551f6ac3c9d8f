"""Repairs for star schema constraint violations that a relational database would have prevented."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, when

from tillstar.functions.measures import sum_or_null
from tillstar.functions.times import hour_key, received_at, timestamp_literal
from tillstar.operators.calendar import calendar_rows_for_keys
from tillstar.operators.constraints import unknown_products
from tillstar.operators.facts import FACT_KEY, MEASURES
from tillstar.operators.staging import filter_by_iso_day
from tillstar.schemas import DIM_PRODUCTS_SCHEMA, SALE_FIELDS
from tillstar.sources.workspace import Materializer


def expected_calendar_rows(calendar: DataFrame, facts: DataFrame) -> DataFrame:
    """Build the expected calendar row for every hour key in the calendar or the facts. Invalid keys are skipped."""
    return calendar_rows_for_keys(
        calendar.select("date_key").unionByName(facts.select("date_key"))
    )


def missing_product_rows(
    dimension: DataFrame, facts: DataFrame, sold_products: DataFrame
) -> DataFrame:
    """Build a dimension row for each orphaned product key, with attributes from ``sold_products`` or else nulls."""
    return (
        unknown_products(facts, dimension)
        .join(sold_products, "id", "left")
        .select(DIM_PRODUCTS_SCHEMA.names)
    )


def deduplicate_facts(facts: DataFrame) -> DataFrame:
    """Merge facts with the same product and hour, keeping the lowest id and counting input rows in ``merged_rows``.

    Rows with equal measures are treated as duplicates left by an upsert and count once. Rows with different measures
    are treated as partial totals appended by separate runs and are summed. Facts with a null in either key column
    cannot be matched reliably, so they are not merged.
    """
    null_key_id = when(isnull("date_key") | isnull("product_hash"), col("id")).alias(
        "apart"
    )
    partials = facts.groupBy(*FACT_KEY, null_key_id, *MEASURES).agg(
        F.min("id").alias("id"), count("*").alias("copies")
    )
    merged_facts = partials.groupBy(*FACT_KEY, "apart").agg(
        F.min("id").alias("id"),
        F.sum("sales_count").alias("sales_count"),
        sum_or_null("price").alias("price"),
        F.sum("copies").alias("merged_rows"),
    )
    return merged_facts.select("id", *FACT_KEY, *MEASURES, "merged_rows")


def recover_placeholder_times(
    landed: DataFrame, placeholder: str, floor: str, materialize: Materializer
) -> DataFrame:
    """Return each distinct sale with the placeholder timestamp, plus its ``copies``, ``recovered_time`` and hour key.

    The recovered time is the earliest arrival after the date floor among the rows of the sale's order, or among its own
    duplicates if it has no order. It is null if no document id provides such a timestamp.
    """
    arrival = when(received_at() > timestamp_literal(floor), received_at())
    sale_key = [name for name in SALE_FIELDS if name != "event_time"]
    undated = filter_by_iso_day(landed, placeholder).filter(
        col("event_time") == timestamp_literal(placeholder)
    )
    sales = materialize(
        undated.groupBy(sale_key).agg(
            count("*").alias("copies"), F.min(arrival).alias("own_receipt")
        )
    ).rows

    # Aggregate orders before the semi join and materialize them before the next join, so a huge order causes no skew.
    arrivals = landed.groupBy("order_id").agg(F.min(arrival).alias("order_receipt"))
    orders = materialize(
        arrivals.join(
            materialize(sales.select("order_id").distinct()).rows, "order_id", "semi"
        )
    ).rows
    recovered = coalesce("order_receipt", "own_receipt")
    joined = sales.join(orders, "order_id", "left")
    return joined.select(
        *sale_key,
        "copies",
        recovered.alias("recovered_time"),
        hour_key(recovered).alias("date_key")
    )
