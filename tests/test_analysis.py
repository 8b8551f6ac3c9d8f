"""Tests for price periods, rankings and the forecast and department models, using brute force or held-out data."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import asc, desc, expr

from tests.support.compare import assert_matches_sql, to_multiset, rows_of
from tests.support.tables import SALE, create_df, make_landed_row, write_tables
from tillstar.jobs import analysis
from tillstar.operators.departments import predict_departments, product_features
from tillstar.operators.forecast import forecast_daily_sales
from tillstar.operators.numbering import with_running_total
from tillstar.operators.price_history import price_periods
from tillstar.schemas import BIGINT, DATE, PRICE, TEXT, schema_of
from tillstar.sources.literals import create_literal_df
from tillstar.sources.stored import read_table


def test_price_periods_match_brute_force(spark):
    rng = random.Random(9)
    rows = [
        make_landed_row(
            number,
            product_id=rng.choice([1, 1, 1, 1, 2, 3, -4]),
            price=Decimal(rng.choice([5] * 8 + [0, -2])),
            event_time=datetime(2021, 1, 1) + timedelta(hours=3 * rng.randrange(400)),
        )
        for number in range(900)
    ]
    price_histories = defaultdict(dict)
    for row in sorted(rows, key=lambda row: row["price"]):
        price_histories[row["product_id"]][row["event_time"]] = row["price"]
    expected = []
    for product_id, prices in price_histories.items():
        periods = [
            (price, list(times)) for price, times in groupby(sorted(prices), prices.get)
        ]
        next_starts = [times[0] for _, times in periods[1:]] + [None]
        for period_number, ((price, times), next_start) in enumerate(
            zip(periods, next_starts), start=1
        ):
            expected.append(
                (
                    product_id,
                    period_number,
                    price,
                    times[0],
                    times[-1],
                    len(times),
                    next_start,
                )
            )

    rows_with_nulls = [
        make_landed_row(0, product_id=1, price=None),
        make_landed_row(0, product_id=None),
        make_landed_row(0, event_time=None),
    ]
    assert rows_of(
        price_periods(create_df(spark, rows + rows_with_nulls))
    ) == to_multiset(expected)


def test_running_totals_accumulate_across_range_partitions(spark, session_settings):
    session_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    rows = [
        (key, Decimal(rng.choice([0, 0, rng.randrange(-500, 9000)])) / 100)
        for key in range(2000)
    ]
    result_df = with_running_total(
        create_literal_df(spark, rows, schema_of(key=BIGINT, amount=PRICE)),
        [desc("amount"), asc("key")],
        "amount",
    )
    rows.sort(key=lambda row: -row[1])
    totals = list(accumulate(amount for _, amount in rows))
    assert rows_of(result_df) == to_multiset(
        (*row, i + 1, totals[i], totals[-1]) for i, row in enumerate(rows)
    )


@pytest.mark.parametrize("data_dir", ["sample", "awkward", "empty"], indirect=True)
def test_forecast_actuals_and_baseline_match_sql(spark, data_dir):
    forecast_df = analysis.forecast_category_daily_sales(spark, data_dir)
    assert_matches_sql(
        forecast_df.drop("predicted_sales"),
        data_dir,
        analysis.ACTUAL_AND_BASELINE_SALES_SQL,
    )
    assert all(0 <= row.predicted_sales < math.inf for row in forecast_df.collect())


@pytest.mark.parametrize("data_dir", ["sample", "large_sample"], indirect=True)
def test_forecast_beats_seasonal_naive_baseline(spark, data_dir):
    rows = analysis.forecast_category_daily_sales(spark, data_dir).collect()
    forecast_sse = sum((row.predicted_sales - row.actual_sales) ** 2 for row in rows)
    baseline_sse = sum((row.baseline_sales - row.actual_sales) ** 2 for row in rows)
    assert forecast_sse <= 0.9 * baseline_sse


def test_forecast_learns_weekly_seasonality_without_future_leakage(spark):
    forecast_start = date(2020, 9, 17)

    def run_forecast(future_sales):
        days = [forecast_start + timedelta(offset) for offset in range(-70, 14)]
        rows = [
            (
                "toys",
                day,
                (
                    future_sales
                    if day >= forecast_start
                    else 300 if day.weekday() == 5 else 100
                ),
            )
            for day in days
        ]
        daily_sales_df = create_literal_df(
            spark,
            rows,
            schema_of(category_code=TEXT, full_date=DATE, sales_count=BIGINT),
        )
        return {
            row.full_date: row.predicted_sales
            for row in forecast_daily_sales(
                daily_sales_df, forecast_start, 14
            ).collect()
        }

    predictions = run_forecast(future_sales=0)
    assert predictions == run_forecast(future_sales=10**6)
    assert predictions == pytest.approx(
        {day: 300 if day.weekday() == 5 else 100 for day in predictions}, rel=0.01
    )


@pytest.mark.parametrize("data_dir", ["sample", "awkward", "empty"], indirect=True)
def test_predicted_departments_come_from_training_labels(spark, data_dir):
    products_df = analysis.predict_missing_department(spark, data_dir)
    assert_matches_sql(
        products_df.drop("predicted_department"),
        data_dir,
        analysis.KNOWN_DEPARTMENTS_SQL,
    )
    rows = products_df.collect()
    training_labels = {
        row.known_department for row in rows if row.data_split == "train"
    }
    assert {row.predicted_department for row in rows} <= training_labels


@pytest.mark.parametrize("data_dir", ["sample", "large_sample"], indirect=True)
def test_department_model_beats_majority_class_baseline_on_test_split(spark, data_dir):
    rows = analysis.predict_missing_department(spark, data_dir).collect()
    [(majority_class, _)] = Counter(
        row.known_department for row in rows if row.data_split == "train"
    ).most_common(1)
    test_rows = [row for row in rows if row.data_split == "test"]
    model_correct = sum(
        row.predicted_department == row.known_department for row in test_rows
    )
    baseline_correct = sum(majority_class == row.known_department for row in test_rows)
    assert (model_correct - baseline_correct) / len(test_rows) >= 0.2


def test_held_out_labels_do_not_leak_into_model(spark, sample_dir):
    extract_df = read_table(spark, sample_dir, "sales_extract")
    relabelled_df = extract_df.withColumn(
        "category_code", expr("if(product_id % 5 = 0, 'leak', category_code)")
    )
    expected_df, actual_df = (
        predict_departments(product_features(df)) for df in (extract_df, relabelled_df)
    )
    columns = ("product_id", "predicted_department")
    assert rows_of(expected_df, *columns) == rows_of(actual_df, *columns)


def test_predictions_are_null_without_training_data(spark, tmp_path):
    extract_rows = [
        {**SALE, "product_id": 5, "price": 1.0},
        {**SALE, "category_code": "", "price": None},
    ]
    products_df = analysis.predict_missing_department(
        spark, write_tables(tmp_path, sales_extract=extract_rows)
    )
    assert rows_of(products_df) == to_multiset(
        [(5, "toaster", "test", None), (123, None, "unlabelled", None)]
    )
