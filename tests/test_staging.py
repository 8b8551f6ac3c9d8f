from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit

from tests.support.compare import rows_of
from tests.support.tables import create_df, make_landed_row
from tillstar.functions.times import date_to_day_key
from tillstar.jobs import star
from tillstar.operators.staging import (
    MAX_FILTER_GAPS,
    filter_by_day_ranges,
    stage_sales,
)
from tillstar.sources.stored import read_table
from tillstar.sources.warehouse import Warehouse


def test_staging_deduplicates_reingested_rows(spark, awkward_dir):
    landed_df = read_table(spark, awkward_dir, "raw_sales")
    duplicates_df = landed_df.withColumns(
        {"id": -col("id"), "mongo_id": lit("sent again")}
    )
    assert rows_of(stage_sales(landed_df.union(duplicates_df))) == rows_of(
        stage_sales(landed_df)
    )


def test_staging_with_new_cutoff_overwrites_table(spark, awkward_dir, tmp_path):
    initial_df = star.stage_distinct_sales(
        spark, awkward_dir, floor="1970-01-01", target=str(tmp_path)
    )
    assert min(rows_of(initial_df, "date_key")) == (1970010100,)
    star.stage_distinct_sales(
        spark, awkward_dir, floor="2020-11-01 01:30:00", target=str(tmp_path)
    )
    assert set(rows_of(Warehouse(spark, str(tmp_path)).staging.read(), "date_key")) == {
        (2021010105,)
    }


@pytest.mark.parametrize("has_hour_key", [False, True])
def test_day_range_filter_keeps_full_days_and_excludes_largest_gaps(
    spark, has_hour_key
):
    day_starts = [datetime(2021, 1, 1) + timedelta(days) for days in range(200)]
    event_times = [
        time
        for start in day_starts
        for time in (start, start + timedelta(1, microseconds=-1))
    ]
    landed_df = create_df(
        spark, [make_landed_row(0, event_time=time) for time in event_times]
    )
    df = stage_sales(landed_df) if has_hour_key else landed_df

    def filter_days(day_offsets):
        rows = filter_by_day_ranges(
            df, [date_to_day_key(day_starts[day]) for day in day_offsets]
        ).collect()
        return sorted((row.event_time - day_starts[0]).days for row in rows)

    assert filter_days([]) == [] and filter_days([30, 31, 33]) == [
        30,
        30,
        31,
        31,
        33,
        33,
    ]
    sparse_days = [*range(0, 4 * MAX_FILTER_GAPS, 2), 199]
    assert (
        set(sparse_days)
        < set(filter_days(sparse_days))
        <= {*range(4 * MAX_FILTER_GAPS), 199}
    )
