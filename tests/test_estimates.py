"""Tests for sketches and previews, checked against exact results computed in plain Python."""

import json
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, floor, sqrt, when

from tests.support.tables import create_df, make_landed_row
from tillstar.jobs import profiling, star
from tillstar.operators import sketches
from tillstar.operators.profiling import PROFILED_COLUMNS, preview_staged_sales
from tillstar.sources.stored import read_table

parametrize_datasets = pytest.mark.parametrize(
    "data_dir", ["large_sample", "awkward", "empty"], indirect=True
)


def read_landed_rows(spark, data_dir):
    return read_table(spark, data_dir, "raw_sales").toArrow().to_pylist()


@parametrize_datasets
def test_monthly_distinct_counts_are_within_five_percent(spark, data_dir):
    rows_by_period = defaultdict(list, all=[])
    for row in read_landed_rows(spark, data_dir):
        if row["event_time"]:
            rows_by_period[f"{row['event_time']:%Y-%m}"].append(row)
            rows_by_period["all"].append(row)

    estimates = profiling.approx_monthly_distinct_profile(spark, data_dir).collect()
    assert sorted(estimate.period for estimate in estimates) == sorted(rows_by_period)
    for estimate in estimates:
        rows = rows_by_period[estimate.period]
        assert (estimate.row_count, estimate.total_sales) == (
            len(rows),
            sum(row["price"] or 0 for row in rows),
        )
        for name, column in PROFILED_COLUMNS.items():
            exact_count = len({row[column] for row in rows} - {None})
            assert abs(estimate[name] - exact_count) <= 0.05 * exact_count, (
                estimate.period,
                name,
            )


@parametrize_datasets
def test_price_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    prices_by_category = defaultdict(list)
    for row in read_landed_rows(spark, data_dir):
        if row["price"] is not None:
            prices_by_category[row["category_code"]].append(row["price"])

    estimates = profiling.approx_price_quantiles(spark, data_dir).collect()
    assert Counter(estimate.category_code for estimate in estimates) == Counter(
        prices_by_category.keys()
    )
    for estimate in estimates:
        prices = sorted(prices_by_category[estimate.category_code])
        assert (estimate.row_count, estimate.min_price, estimate.max_price) == (
            len(prices),
            prices[0],
            prices[-1],
        )
        assert estimate.p50 <= estimate.p90 <= estimate.p99
        for name, quantile in sketches.QUANTILES.items():
            count_below = bisect_left(prices, estimate[name])
            count_at_or_below = bisect_right(prices, estimate[name])
            assert count_below < count_at_or_below
            assert count_below <= (quantile + 0.005) * len(
                prices
            ) and count_at_or_below >= (quantile - 0.005) * len(prices)


def assert_frequent_products(estimates, exact_counts):
    total = exact_counts.total()
    assert {
        product for product, count in exact_counts.items() if count >= 0.002 * total
    } <= {row.product_id for row in estimates}
    for row in estimates:
        assert row.total_rows == total and exact_counts[row.product_id] >= 0.001 * total
        assert abs(row.estimated_rows - exact_counts[row.product_id]) <= 0.001 * total


@parametrize_datasets
def test_frequent_products(spark, data_dir):
    exact_counts = Counter(
        row["product_id"]
        for row in read_landed_rows(spark, data_dir)
        if row["product_id"] is not None
    )
    assert_frequent_products(
        profiling.approx_frequent_products(spark, data_dir).collect(), exact_counts
    )


def test_frequent_products_when_cardinality_far_exceeds_sketch_capacity(spark):
    row_id = col("id")
    # For 200 products, frequency grows with the product ID and spans both thresholds; all others occur once.
    product_id = when(row_id % 3 == 0, floor(sqrt(row_id * 7919 % 40_000))).otherwise(
        row_id + 1000
    )
    landed_df = spark.range(900_000, numPartitions=20).select(
        product_id.alias("product_id")
    )
    exact_counts = Counter(landed_df.toArrow()["product_id"].to_pylist())
    estimates = sketches.frequent_products(landed_df).collect()
    assert 50 < len(estimates) < 150
    assert_frequent_products(estimates, exact_counts)


@pytest.mark.parametrize("data_dir", ["sample", "awkward", "empty"], indirect=True)
def test_previews_return_distinct_rows_from_source_tables(spark, data_dir):
    tables = {
        name: read_table(spark, data_dir, name) for name in ("dim_date", "dim_products")
    }
    tables["non_duplicate_sales"] = star.stage_distinct_sales(spark, data_dir)
    parsers = {"full_date": date.fromisoformat, "event_time": datetime.fromisoformat}
    previews = profiling.preview_tables(spark, data_dir).collect()

    for name, df in tables.items():
        source_rows = df.toArrow().to_pylist()
        preview_rows = [row for row in previews if row.table_name == name]
        assert sorted(row.row_no for row in preview_rows) == list(
            range(1, min(5, len(source_rows)) + 1)
        )
        assert len({row.row_json for row in preview_rows}) == len(preview_rows)
        for row in preview_rows:
            values = json.loads(row.row_json, parse_float=Decimal)
            assert {
                key: value and parsers.get(key, type(value))(value)
                for key, value in values.items()
            } in source_rows


def test_preview_finds_distinct_sales_after_many_duplicates(spark):
    rows = [make_landed_row(i, order_id=max(i, 5000)) for i in range(5005)]
    sales_df = preview_staged_sales(create_df(spark, rows).coalesce(1), 5)
    assert sorted(sale.order_id for sale in sales_df.collect()) == list(
        range(5000, 5005)
    )
