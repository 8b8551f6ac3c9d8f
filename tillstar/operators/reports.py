"""Reports over the star schema.

Facts are aggregated before joining the product dimension, so a hot product contributes only a few rows to the join.
Dimensions have no broadcast hint: Spark broadcasts them automatically while their files are small enough.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc,
    coalesce,
    col,
    count,
    desc,
    grouping,
    isnotnull,
    lag,
    lit,
    row_number,
    trunc,
    try_divide,
    when,
)

from tillstar.functions.measures import sum_counts, total
from tillstar.operators.numbering import with_running_total
from tillstar.schemas import AMOUNT
from tillstar.sources.workspace import save

CALENDAR_LEVELS = ["year", "quarter", "month", "day"]


def with_dimensions(
    facts: DataFrame, calendar: DataFrame, products: DataFrame
) -> DataFrame:
    """Left join facts to the calendar and product dimensions. Dimension columns are null for unmatched keys."""
    return _with_product(facts.join(calendar, "date_key", "left"), products)


def dashboard_rows(
    facts: DataFrame, calendar: DataFrame, products: DataFrame
) -> DataFrame:
    """Denormalize the star schema into one flat table."""
    flat = with_dimensions(facts, calendar, products).withColumnsRenamed(
        {"id": "fact_id", "price": "revenue"}
    )
    calendar_columns = (
        "full_date",
        "year",
        "quarter",
        "month",
        "weekday",
        "hour",
        "is_weekend",
    )
    return flat.select(
        "fact_id",
        "date_key",
        "product_hash",
        *calendar_columns,
        "category_code",
        "brand",
        "sales_count",
        "revenue"
    )


def calendar_totals(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Roll up sales and revenue by day, month, quarter, year and grand total; ``grain`` identifies the level."""
    hourly = _fact_totals(facts, "date_key")
    grouping_sets = [
        CALENDAR_LEVELS[:depth] for depth in range(len(CALENDAR_LEVELS), 0, -1)
    ]
    grain = coalesce(
        *(when(grouping(columns[-1]) == 0, columns[-1]) for columns in grouping_sets)
    )
    grouped = hourly.join(calendar, "date_key", "left").groupingSets(
        grouping_sets, *CALENDAR_LEVELS
    )
    rollup = grouped.agg(grain.alias("grain"), *_totals()).select(
        "grain", *CALENDAR_LEVELS, "sales_count", "revenue"
    )
    # Compute the grand total separately, because a rollup over empty input has no total row.
    return rollup.unionByName(
        hourly.agg(lit("total").alias("grain"), *_totals()), allowMissingColumns=True
    )


def monthly_trend(
    facts: DataFrame, calendar: DataFrame, products: DataFrame
) -> DataFrame:
    """Return monthly totals per category, with month-over-month revenue change and share of the month's revenue."""
    months = calendar.select(
        "date_key", trunc("full_date", "month").alias("month_start")
    ).dropna()
    per_product = _with_product(
        _fact_totals(facts.join(months, "date_key"), "month_start", "product_hash"),
        products,
    )
    per_category = save(
        per_product.groupBy("category_code", "month_start").agg(*_totals())
    ).rows
    per_month = per_category.groupBy("month_start").agg(
        total("revenue").alias("month_revenue")
    )

    category_window = Window.partitionBy("category_code").orderBy("month_start")
    is_consecutive_month = lag("month_start").over(category_window) == add_months(
        "month_start", -1
    )
    change = when(
        is_consecutive_month, col("revenue") - lag("revenue").over(category_window)
    ).cast(AMOUNT)
    trend = per_category.withColumn("revenue_change", change)
    month_share = _ratio("revenue", "month_revenue").alias("month_share")
    return trend.join(per_month, "month_start").select(*trend.columns, month_share)


def top_brands(facts: DataFrame, products: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` brands by revenue in each category."""
    per_product = _with_product(_fact_totals(facts, "product_hash"), products).dropna(
        subset=["category_code", "brand"]
    )
    brands = per_product.groupBy("category_code", "brand").agg(*_totals())
    # Spark applies the rank limit in each task before the shuffle, so no task receives all brands of a category.
    rank = row_number().over(
        Window.partitionBy("category_code").orderBy(desc("revenue"), "brand")
    )
    ranked = brands.select(
        "category_code", "brand", rank.alias("brand_rank"), "sales_count", "revenue"
    )
    return ranked.filter(col("brand_rank") <= limit)


def revenue_ranking(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Rank products by descending revenue and compute their cumulative revenue share."""
    per_product = _with_product(
        _fact_totals(facts.filter(isnotnull("product_hash")), "product_hash"), products
    )
    ranked = with_running_total(
        per_product, [desc("revenue"), asc("product_hash")], "revenue"
    )
    return ranked.select(
        "product_hash",
        "category_code",
        "brand",
        "sales_count",
        "revenue",
        col("position").alias("product_rank"),
        _ratio("running_total", "grand_total").alias("cumulative_share"),
    )


def week_pattern(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Aggregate sales by hour of the week. Calendar hours without facts count towards ``revenue_per_hour``."""
    hourly = calendar.join(_fact_totals(facts, "date_key"), "date_key", "left")
    per_hour_of_week = hourly.groupBy("weekday", "hour", "is_weekend").agg(
        count("*").alias("calendar_hours"),
        count("revenue").alias("hours_with_facts"),
        *_totals()
    )
    return per_hour_of_week.withColumn(
        "revenue_per_hour", _ratio("revenue", "calendar_hours")
    )


def category_daily_sales(
    facts: DataFrame, calendar: DataFrame, products: DataFrame
) -> DataFrame:
    """Sum ``sales_count`` for each non-null category and date that has facts."""
    dates = calendar.filter(isnotnull("full_date")).select("date_key", "full_date")
    per_product = _with_product(
        _fact_totals(facts.join(dates, "date_key"), "full_date", "product_hash"),
        products,
    )
    return (
        per_product.filter(isnotnull("category_code"))
        .groupBy("category_code", "full_date")
        .agg(F.sum("sales_count").alias("sales_count"))
    )


def _totals() -> list[Column]:
    return [
        sum_counts("sales_count").alias("sales_count"),
        total("revenue").alias("revenue"),
    ]


def _fact_totals(facts: DataFrame, *keys: str) -> DataFrame:
    return facts.withColumnRenamed("price", "revenue").groupBy(*keys).agg(*_totals())


def _with_product(df: DataFrame, products: DataFrame) -> DataFrame:
    attributes = products.select(
        col("id").alias("product_hash"), "category_code", "brand"
    )
    return df.join(attributes, "product_hash", "left")


def _ratio(numerator: str, denominator: str) -> Column:
    return try_divide(col(numerator).cast("double"), col(denominator).cast("double"))
