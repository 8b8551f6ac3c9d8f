"""Daily sales forecasts per category, based on a weekly level and day-of-week seasonality.

Daily counts for one category are mostly noise, so the model smooths heavily. The level is an exponentially weighted
mean of the category's weekly sales. Seasonality follows the category's own data at high volumes and shrinks towards
the shop-wide pattern at low volumes. Fitting needs only sums and covers all categories at once.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    expr,
    get,
    greatest,
    lit,
    pmod,
    sequence,
    when,
)

from tillstar.functions.measures import sum_counts
from tillstar.sources.workspace import save

DAYS_PER_WEEK = 7


def forecast_daily_sales(
    daily_sales: DataFrame,
    start_date: date,
    horizon_days: int,
    *,
    half_life_weeks: float = 4.0,
    pattern_prior: float = 2000.0,
) -> DataFrame:
    """Return predicted, baseline and actual daily sales per category for ``horizon_days`` days from ``start_date``.

    ``daily_sales`` has ``sales_count`` per ``category_code`` and ``full_date``. Only days before ``start_date`` are
    used for training, and categories without any are omitted. The baseline repeats the last week. A category's own
    seasonality has the same weight as the shop-wide pattern once it has ``pattern_prior`` sales.
    """
    offset = datediff("full_date", lit(start_date))
    with_offsets = daily_sales.withColumns(
        {"offset": offset, "weekday": pmod(offset, lit(DAYS_PER_WEEK))}
    )
    is_past = col("offset") < 0
    sales = greatest("sales_count", lit(0))
    shop_sales = {
        str(day): sum_counts(when(is_past & (col("weekday") == day), sales))
        for day in range(DAYS_PER_WEEK)
    }
    history = save(with_offsets, **shop_sales)
    shop_seasonality = _normalise_counts([history.metrics[day] for day in shop_sales])

    decay = 0.5 ** (1 / half_life_weeks)
    weeks_ago = expr(f"(-offset - 1) div {DAYS_PER_WEEK}")
    training_set = history.rows.filter(is_past)
    total_weight = (1 - F.pow(decay, F.max(weeks_ago) + 1)) / (1 - decay)
    category_stats = training_set.groupBy("category_code").agg(
        (F.sum(sales * F.pow(decay, weeks_ago)) / total_weight).alias("weekly_level"),
        F.sum(sales).alias("category_sales"),
    )
    weekday_stats = training_set.groupBy("category_code", "weekday").agg(
        F.sum(sales).alias("weekday_sales"),
        F.sum(when(weeks_ago == 0, col("sales_count"))).alias("baseline_sales"),
    )
    actuals = history.rows.filter(~is_past).select(
        "category_code", "offset", col("sales_count").alias("actual_sales")
    )

    horizon = (
        category_stats.withColumn(
            "offset", explode(sequence(lit(0), lit(horizon_days - 1)))
        )
        .withColumn("weekday", pmod("offset", lit(DAYS_PER_WEEK)))
        .join(weekday_stats, ["category_code", "weekday"], "left")
        .join(actuals, ["category_code", "offset"], "left")
        .fillna(0, ["weekday_sales", "baseline_sales", "actual_sales"])
    )
    prior_sales = get(lit(shop_seasonality), "weekday") * pattern_prior
    weekday_share = (col("weekday_sales") + prior_sales) / (
        col("category_sales") + pattern_prior
    )
    return horizon.select(
        "category_code",
        date_add(lit(start_date), "offset").alias("full_date"),
        "actual_sales",
        "baseline_sales",
        F.round(col("weekly_level") * weekday_share, 4).alias("predicted_sales"),
    )


def _normalise_counts(counts: list[int]) -> list[float]:
    """Convert counts to proportions with add-one smoothing. All-zero counts give a uniform distribution."""
    return [(count + 1) / (sum(counts) + len(counts)) for count in counts]
