"""Summaries of load results, computed from the persisted warehouse tables."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from tillstar.functions.measures import sum_counts, total, sum_or_null
from tillstar.functions.times import hour_key_to_day_key, event_date
from tillstar.operators import run_state
from tillstar.operators.facts import FACT_KEY
from tillstar.operators.profiling import daily_counts, union_all
from tillstar.operators.reports import with_dimensions
from tillstar.operators.staging import filter_by_day_ranges
from tillstar.plans.load import LoadReport
from tillstar.schemas import BIGINT, BOOLEAN, DATE, INT, schema_of
from tillstar.sources.literals import create_literal_df
from tillstar.sources.warehouse import Warehouse
from tillstar.sources.workspace import MaterializedResult

_RUNS_SCHEMA = schema_of(
    run_no=INT,
    documents_read=BIGINT,
    valid_documents=BIGINT,
    documents_landed=BIGINT,
    skipped=BOOLEAN,
)
_FLOORS_SCHEMA = schema_of(step_no=INT, date_floor=DATE)

# The column with the most informative min/max range in each table.
_RANGE_COLUMNS = {
    "raw_sales": "mongo_id",
    "dim_products": "id",
    "dim_date": "date_key",
    "fact_sales": "date_key",
    "meta_table": "key_value",
}


def star_rows(warehouse: Warehouse) -> DataFrame:
    """Return every fact joined to its product and date attributes."""
    star = with_dimensions(
        warehouse.facts.read(), warehouse.calendar.read(), warehouse.products.read()
    )
    return star.select(
        "date_key",
        "product_hash",
        "sales_count",
        "price",
        "category_code",
        "brand",
        "full_date",
        "is_weekend",
    )


def table_ranges(warehouse: Warehouse) -> DataFrame:
    """Return the row count and min/max values of the landing, star schema and run state tables."""

    def summarise_table(name: str, column: str) -> DataFrame:
        df = warehouse.tables[name].read()
        return df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            F.min(column).cast("string").alias("min_value"),
            F.max(column).cast("string").alias("max_value"),
        )

    return union_all(
        summarise_table(name, column) for name, column in _RANGE_COLUMNS.items()
    )


def landed_by_date(landed: DataFrame) -> DataFrame:
    """Return the landed row count, distinct product count, total price and document id range per ``event_date``."""
    by_product = landed.groupBy("event_date", "product_id")
    per_product = by_product.agg(
        count("*").alias("rows"),
        F.sum("price").alias("price"),
        F.min("mongo_id").alias("first_id"),
        F.max("mongo_id").alias("last_id"),
    )
    return per_product.groupBy("event_date").agg(
        F.sum("rows").alias("landed_rows"),
        count("product_id").alias("products"),
        sum_or_null("price").alias("price_total"),
        F.min("first_id").alias("first_id"),
        F.max("last_id").alias("last_id"),
    )


def appended_by_date(warehouse: Warehouse, above_id: int) -> DataFrame:
    """Return daily counts of the landed rows up to ``above_id`` and above it, with their combined total price."""
    by_date = warehouse.landing.read().groupBy(event_date())
    return by_date.agg(
        count_if(col("id") <= above_id).alias("stored_rows"),
        count_if(col("id") > above_id).alias("appended_rows"),
        sum_or_null("price").alias("price_total"),
    )


def totals_by_date(warehouse: Warehouse) -> DataFrame:
    """Return the landed row count, fact count and fact totals for each date that has landed rows."""
    return _join_measures_by_date(
        warehouse.landing.read(), _facts_by_date(warehouse.facts.read(), "fact_rows")
    )


def run_by_date(
    warehouse: Warehouse, bound: int, staged: MaterializedResult
) -> DataFrame:
    """Summarise a run's landed rows, staged sales and affected facts for each date with rows above id ``bound``."""
    sales = staged.rows.groupBy(event_date()).agg(
        count("*").alias("staged_sales"), count_if("seen_before").alias("seen_sales")
    )
    stored_facts = filter_by_day_ranges(warehouse.facts.read(), staged.metrics["days"])
    affected_facts = stored_facts.join(
        staged.rows.select(FACT_KEY).distinct(), FACT_KEY, "semi"
    )
    landed = warehouse.landing.read().filter(col("id") > bound)
    return _join_measures_by_date(
        landed, sales, _facts_by_date(affected_facts, "touched_facts")
    )


def run_log(reports: Sequence[LoadReport]) -> DataFrame:
    """Return one row per load with its document counts and the resulting watermark, table row counts and totals."""
    runs = [
        (
            run_no,
            run.landing.documents_read,
            run.landing.valid_documents,
            run.landing.documents_landed,
            run.skipped,
        )
        for run_no, run in enumerate(reports, start=1)
    ]
    snapshots = [run.warehouse for run in reports]
    return _with_warehouse_summary(
        create_literal_df(snapshots[0].spark, runs, _RUNS_SCHEMA), "run_no", snapshots
    )


def floor_log(floors: Sequence[str], snapshots: Sequence[Warehouse]) -> DataFrame:
    """Return one row per date floor with the resulting table row counts and totals."""
    steps = [
        (step_no, datetime.fromisoformat(floor).date())
        for step_no, floor in enumerate(floors, start=1)
    ]
    return _with_warehouse_summary(
        create_literal_df(snapshots[0].spark, steps, _FLOORS_SCHEMA),
        "step_no",
        snapshots,
    ).drop("mark")


def _join_measures_by_date(landed: DataFrame, *measures: DataFrame) -> DataFrame:
    landed_counts = daily_counts(landed).withColumnRenamed("row_count", "landed_rows")
    return reduce(
        lambda acc, df: acc.join(df, "event_date", "left"), measures, landed_counts
    ).fillna(0)


def _facts_by_date(facts: DataFrame, count_column: str) -> DataFrame:
    per_day = facts.groupBy(hour_key_to_day_key().alias("day")).agg(
        count("*").alias(count_column),
        sum_counts("sales_count").alias("sales_count"),
        total("price").alias("revenue"),
    )
    with_date = per_day.withColumn(
        "event_date", expr("make_date(day div 10000, day div 100 % 100, day % 100)")
    )
    return with_date.drop("day")


def _with_warehouse_summary(
    steps: DataFrame, step_column: str, snapshots: Sequence[Warehouse]
) -> DataFrame:
    """Join each step, numbered from 1, to a summary of the warehouse snapshot taken after it."""
    snapshot_dfs = (
        _union_warehouse_tables(snapshot).withColumn(step_column, lit(step_no))
        for step_no, snapshot in enumerate(snapshots, start=1)
    )
    by_step = union_all([steps.select(step_column), *snapshot_dfs]).groupBy(step_column)
    totals = by_step.agg(
        F.max("mark").alias("mark"),
        *(
            count(column).alias(column)
            for column in ("landed_rows", "calendar_rows", "product_rows", "fact_rows")
        ),
        F.min("date_key").alias("first_date_key"),
        sum_counts("sales_count").alias("sales_count"),
        total("price").alias("revenue"),
    )
    return steps.join(totals, step_column)


def _union_warehouse_tables(warehouse: Warehouse) -> DataFrame:
    """Union the warehouse tables, selecting only the columns that the summary aggregates."""
    row_marker = lit(1)
    return union_all(
        [
            run_state.get_entry(warehouse.run_state.read(), run_state.WATERMARK).select(
                col("key_value").alias("mark")
            ),
            warehouse.landing.read().select(row_marker.alias("landed_rows")),
            warehouse.calendar.read().select(row_marker.alias("calendar_rows")),
            warehouse.products.read().select(row_marker.alias("product_rows")),
            warehouse.facts.read().select(
                row_marker.alias("fact_rows"), "date_key", "sales_count", "price"
            ),
        ]
    )
