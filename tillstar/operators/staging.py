"""Staging: filter landed rows by the date floor, deduplicate them, and add product and hour keys.

Deduplication uses aggregation, so a heavily duplicated sale is reduced to one row per task before the shuffle.
"""

from collections.abc import Collection
from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set

from tillstar.functions.product_key import product_key
from tillstar.functions.times import (
    DEFAULT_FLOOR,
    date_of_day_key,
    date_to_day_key,
    hour_key_to_day_key,
    hour_key,
    sold_after,
)
from tillstar.operators.sieve import split_by_candidate_keys
from tillstar.schemas import SALE_FIELDS
from tillstar.sources.workspace import Materializer, MaterializedResult

# A day filter is evaluated for every row, so cap the number of gaps it excludes to keep the predicate small.
MAX_FILTER_GAPS = 32


def deduplicate_sales(landed: DataFrame) -> DataFrame:
    """Return one row per distinct sale, regardless of date. Nulls compare as equal."""
    return landed.select(SALE_FIELDS).distinct()


def distinct_sales(landed: DataFrame, floor: str = DEFAULT_FLOOR) -> DataFrame:
    """Return one row per distinct sale strictly after the date floor."""
    return deduplicate_sales(landed.filter(sold_after(floor)))


def with_star_keys(sales: DataFrame) -> DataFrame:
    """Add ``product_hash`` and ``date_key``."""
    return sales.withColumns({"product_hash": product_key(), "date_key": hour_key()})


def stage_sales(landed: DataFrame, floor: str = DEFAULT_FLOOR) -> DataFrame:
    """Build the staging rows: distinct sales after the date floor, with their dimension keys."""
    return with_star_keys(distinct_sales(landed, floor))


def collect_days() -> Column:
    """Aggregate ``date_key`` into a set of days (yyyymmdd). Its size is bounded by the date range, not row count."""
    return collect_set(hour_key_to_day_key())


def filter_by_day_ranges(df: DataFrame, days: Collection[int]) -> DataFrame:
    """Filter to the given days (yyyymmdd) with pushed-down range predicates. Days in short gaps may be included."""
    if "date_key" in df.columns:
        ranges = [
            f"date_key BETWEEN {date_to_day_key(a)}00 AND {date_to_day_key(b)}23"
            for a, b in _day_ranges(days)
        ]
    else:
        template = "event_time BETWEEN TIMESTAMP_NTZ '{}' AND TIMESTAMP_NTZ '{} 23:59:59.999999'"
        ranges = [template.format(*date_range) for date_range in _day_ranges(days)]
    return df.filter(" OR ".join(ranges) or "false")


def filter_by_iso_day(df: DataFrame, timestamp: str) -> DataFrame:
    """Filter to the day of the given ISO date or timestamp."""
    return filter_by_day_ranges(
        df, [date_to_day_key(datetime.fromisoformat(timestamp))]
    )


def fact_groups(landed: DataFrame) -> DataFrame:
    """Return the distinct ``date_key`` and ``product_id`` pairs of the landed rows."""
    return landed.select(hour_key().alias("date_key"), "product_id").distinct()


def history_for_groups(landed: DataFrame, groups: MaterializedResult) -> DataFrame:
    """Return all landed rows in the given :func:`fact_groups`, which must be materialized with a ``days`` metric.

    Spark knows the size of materialized data and broadcasts small group sets. For large ones, it shuffles only the
    rows that pass a Bloom filter.
    """
    join_condition = (hour_key() == col("its_hour")) & col("product_id").eqNullSafe(
        col("its_product")
    )
    keys = groups.rows.select(
        col("date_key").alias("its_hour"), col("product_id").alias("its_product")
    )
    candidates, _ = split_by_candidate_keys(
        filter_by_day_ranges(landed, groups.metrics["days"]),
        [hour_key(), "product_id"],
        keys,
        groups.row_count,
    )
    return candidates.join(keys, join_condition, "left_semi")


def affected_history(
    landed: DataFrame,
    run_bound: int,
    materialize: Materializer,
    floor: str = DEFAULT_FLOOR,
) -> DataFrame:
    """Return all rows after the date floor for each product and hour where one has an id above ``run_bound``."""
    sales = landed.filter(sold_after(floor))
    return history_for_groups(
        sales,
        materialize(
            fact_groups(sales.filter(col("id") > run_bound)), days=collect_days()
        ),
    )


def sales_affected_by_run(
    landed: DataFrame,
    run_bound: int,
    materialize: Materializer,
    floor: str = DEFAULT_FLOOR,
) -> DataFrame:
    """Return the distinct sales in :func:`affected_history`.

    ``in_run`` flags sales with a landing id above ``run_bound``; ``seen_before`` flags those with one at or below it.
    """
    by_sale = affected_history(landed, run_bound, materialize, floor).groupBy(
        SALE_FIELDS
    )
    return by_sale.agg(
        (F.max("id") > run_bound).alias("in_run"),
        (F.min("id") <= run_bound).alias("seen_before"),
    )


def stage_run(
    landed: DataFrame,
    run_bound: int,
    materialize: Materializer,
    floor: str = DEFAULT_FLOOR,
) -> DataFrame:
    """Build staging rows, with a ``seen_before`` flag, for the run that landed the ids above ``run_bound``."""
    sales = with_star_keys(
        sales_affected_by_run(landed, run_bound, materialize, floor).filter("in_run")
    )
    return sales.select(*SALE_FIELDS, "product_hash", "date_key", "seen_before")


def _day_ranges(days: Collection[int]) -> list[tuple[date, date]]:
    """Group days into inclusive date ranges, splitting at up to ``MAX_FILTER_GAPS`` of the largest gaps."""
    dates = sorted(map(date_of_day_key, days))
    gaps = sorted(
        ((b - a).days, i)
        for i, (a, b) in enumerate(pairwise(dates), 1)
        if (b - a).days > 1
    )
    splits = sorted(i for _, i in gaps[-MAX_FILTER_GAPS:])
    return [
        (dates[start], dates[stop - 1])
        for start, stop in pairwise([0, *splits, len(dates)])
        if start < stop
    ]
