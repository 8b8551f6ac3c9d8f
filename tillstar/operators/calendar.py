"""The calendar dimension, with one row per wall-clock hour."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_compact,
    col,
    concat,
    count,
    dayofmonth,
    explode,
    expr,
    greatest,
    hour,
    isnotnull,
    isnull,
    least,
    lit,
    lpad,
    month,
    quarter,
    sequence,
    struct,
    timestamp_add,
    to_date,
    trunc,
    weekofyear,
    when,
    year,
)

from tillstar.functions.measures import total
from tillstar.functions.times import (
    DEFAULT_FLOOR,
    day_key,
    hour_key,
    hour_key_to_timestamp,
    hour_start,
    sold_after,
    weekday_from_sunday,
)
from tillstar.operators.merge import find_new_rows
from tillstar.schemas import DIM_DATE_SCHEMA, DATE, TIMESTAMP_NTZ, schema_of
from tillstar.sources.literals import create_literal_df
from tillstar.sources.workspace import save

SUNDAY, SATURDAY = 0, 6


def day_span(df: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Return the date range as one row of ``first_day`` and ``last_day``; both are null if there are no timestamps."""
    return df.agg(
        to_date(F.min(time_col)).alias("first_day"),
        to_date(F.max(time_col)).alias("last_day"),
    )


def fixed_span(spark: SparkSession, first_day: date, last_day: date) -> DataFrame:
    """Build a date range from explicit dates, in the same format as :func:`day_span`."""
    return create_literal_df(
        spark, [(first_day, last_day)], schema_of(first_day=DATE, last_day=DATE)
    )


def explode_hours(date_range_df: DataFrame) -> DataFrame:
    """Generate an ``hour_start`` row for every hour from 00:00 on the first day to 23:00 on the last.

    One mistyped year can produce millions of hours, so the years are repartitioned across all cores before exploding.
    """
    year_starts = sequence(
        trunc("first_day", "year"), "last_day", expr("INTERVAL 1 YEAR")
    )
    years_df = date_range_df.filter("first_day <= last_day").withColumn(
        "new_year", explode(year_starts)
    )
    partitioned_df = years_df.repartition(
        date_range_df.sparkSession.sparkContext.defaultParallelism, "new_year"
    )
    year_end = F.last_day(add_months("new_year", 11))
    dates_in_year = sequence(
        greatest("new_year", "first_day"), least(year_end, "last_day")
    )
    days_df = partitioned_df.select(explode(dates_in_year).alias("day"))
    hours_df = days_df.withColumn("hour", explode(sequence(lit(0), lit(23))))
    return hours_df.select(
        timestamp_add("HOUR", "hour", col("day").cast(TIMESTAMP_NTZ)).alias(
            "hour_start"
        )
    )


def build_calendar(date_range_df: DataFrame) -> DataFrame:
    """Build the calendar rows for a date range, including the ``hour_start`` column."""
    return with_calendar_columns(explode_hours(date_range_df))


def calendar_rows_for_keys(df: DataFrame) -> DataFrame:
    """Build a calendar row for each distinct ``date_key``, skipping keys that do not encode a valid hour."""
    # Unlike a filter, a generator is not pushed below the distinct, so each key is parsed only once.
    parsed_hour = explode(array_compact(array(hour_key_to_timestamp())))
    hours_df = df.select("date_key").distinct().select(parsed_hour.alias("hour_start"))
    return with_calendar_columns(hours_df).select(DIM_DATE_SCHEMA.names)


def with_calendar_columns(hours_df: DataFrame) -> DataFrame:
    """Add ``date_key`` and the calendar attributes derived from ``hour_start``."""
    hour_col = "hour_start"
    weekday = weekday_from_sunday(hour_col)
    return hours_df.withColumns(
        {
            "date_key": hour_key(hour_col),
            "full_date": to_date(hour_col),
            "year": year(hour_col),
            "quarter": quarter(hour_col),
            "month": month(hour_col),
            "day": dayofmonth(hour_col),
            "weekday": weekday,
            "hour": hour(hour_col),
            "day_of_week": weekday,
            "is_weekend": weekday.isin(SUNDAY, SATURDAY),
        }
    )


def missing_hours(calendar_df: DataFrame, date_range_df: DataFrame) -> DataFrame:
    """Return the rows to append so that the calendar covers the date range."""
    return find_new_rows(
        build_calendar(date_range_df).drop("hour_start"), calendar_df, ["date_key"]
    )


def validate_calendar(
    landed_df: DataFrame, calendar_df: DataFrame, floor: str = DEFAULT_FLOOR
) -> DataFrame:
    """Return the 'missing' or 'wrong' calendar hours in the sales date range, with their landed row counts."""
    attributes = struct(*(name for name in DIM_DATE_SCHEMA.names if name != "date_key"))
    by_hour = landed_df.filter(sold_after(floor)).groupBy(
        hour_start().alias("hour_start")
    )
    hourly_counts_df = save(by_hour.agg(count("*").alias("landed_rows"))).rows
    expected_df = build_calendar(day_span(hourly_counts_df, "hour_start")).withColumn(
        "expected", attributes
    )
    stored_df = calendar_df.select("date_key", attributes.alias("stored"))
    problem = when(isnull("stored"), "missing").when(
        col("stored") != col("expected"), "wrong"
    )
    return (
        expected_df.join(stored_df, "date_key", "left")
        .withColumn("problem", problem)
        .filter(isnotnull("problem"))
        .join(hourly_counts_df, "hour_start", "left")
        .select("date_key", "hour_start", "problem", "landed_rows")
        .fillna(0, "landed_rows")
    )


def sales_per_calendar_hour(sales_df: DataFrame) -> DataFrame:
    """Return zero-filled hourly sales counts and revenue over the sales date range, with the key also as a string."""
    measures = (count("*").alias("sales_count"), total("price").alias("revenue"))
    hourly_sales_df = save(
        sales_df.groupBy(hour_start().alias("hour_start")).agg(*measures)
    ).rows
    hours_df = explode_hours(day_span(hourly_sales_df, "hour_start")).withColumn(
        "date_key", hour_key("hour_start")
    )
    key_text = concat(
        day_key("hour_start").cast("string"),
        lpad(hour("hour_start").cast("string"), 2, "0"),
    )
    return (
        hours_df.withColumn("key_text", key_text)
        .join(hourly_sales_df, "hour_start", "left")
        .fillna(0)
    )


def observed_calendar(landed_df: DataFrame) -> DataFrame:
    """Build the legacy calendar, which contains only the hours present in the data and has ISO week numbers."""
    hour_col = "hour_start"
    hours_df = landed_df.select(hour_start().alias(hour_col)).distinct()
    return hours_df.select(
        to_date(hour_col).alias("full_date"),
        year(hour_col).alias("year"),
        month(hour_col).alias("month"),
        dayofmonth(hour_col).alias("day"),
        hour(hour_col).alias("hour"),
        weekofyear(hour_col).alias("week"),
        quarter(hour_col).alias("quarter"),
    )
