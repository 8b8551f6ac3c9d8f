"""Jobs that run the end-to-end load, from source documents to facts, and report on the resulting tables."""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillstar.functions.times import DEFAULT_FLOOR
from tillstar.jobs import shared_sql as sql
from tillstar.operators.profiling import union_all
from tillstar.plans import summaries
from tillstar.plans.corrections import apply_date_floor
from tillstar.plans.load import LoadReport, run_load
from tillstar.plans.settings import LoadSettings, LoadStopped, Step, stop_after
from tillstar.plans.star import stage_above_bound
from tillstar.sources.stored import read_documents
from tillstar.sources.warehouse import STORED_TABLES, Warehouse, trial_warehouse
from tillstar.sources.workspace import new_work_path

log = logging.getLogger(__name__)


def warehouse_first_load(
    spark: SparkSession,
    data_dir: str,
    *,
    floor: str = DEFAULT_FLOOR,
    target: str | None = None,
) -> DataFrame:
    """Build a warehouse from all source documents and return the facts joined to their dimensions."""
    report = run_load(
        read_documents(spark, data_dir),
        target or new_work_path(spark, "warehouse"),
        LoadSettings(floor),
    )
    return summaries.star_rows(report.warehouse)


WAREHOUSE_FIRST_LOAD_SQL = f"""
WITH landed AS MATERIALIZED {sql.valid_documents_sql()}
SELECT facts.*, category_code, brand, full_date, is_weekend
FROM {sql.facts("landed")} AS facts
JOIN {sql.products("landed", "mongo_id")} ON id = product_hash JOIN {sql.calendar("landed")} USING (date_key)"""


def warehouse_daily_run(
    spark: SparkSession,
    data_dir: str,
    *,
    floor: str = DEFAULT_FLOOR,
    target: str | None = None,
) -> DataFrame:
    """Run the daily load on a copy of the stored warehouse and return all facts joined to their dimensions."""
    warehouse_copy = trial_warehouse(spark, data_dir, target, *STORED_TABLES)
    report = run_load(
        read_documents(spark, data_dir), warehouse_copy.folder, LoadSettings(floor)
    )
    return summaries.star_rows(report.warehouse).drop("is_weekend")


WAREHOUSE_DAILY_RUN_SQL = f"""
WITH landed AS MATERIALIZED (
    FROM (FROM raw_sales WHERE NOT {sql.IS_FIRST_LOAD}
        UNION ALL
        SELECT (SELECT coalesce(max(id), 0) FROM raw_sales) + row_number() OVER (ORDER BY mongo_id), *
        FROM {sql.newly_landed_sql()})
    WHERE EXISTS (FROM {sql.valid_documents_sql()} WHERE {sql.IS_FIRST_LOAD} OR mongo_id > {sql.WATERMARK})),
hours AS (
    SELECT date_key, full_date FROM dim_date
    UNION ALL SELECT date_key, full_date FROM {sql.calendar("landed")} ANTI JOIN dim_date USING (date_key))
SELECT date_key, product_hash, sales_count, price, category_code, brand, full_date
FROM {sql.merged_facts_sql("landed")}
LEFT JOIN {sql.merged_products_sql("landed")} ON id = product_hash LEFT JOIN hours USING (date_key)"""


def warehouse_successive_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    ids_below: Sequence[str] = ("60a", "60e"),
    floor: str = DEFAULT_FLOOR,
    target: str | None = None,
) -> DataFrame:
    """Run an incremental load for each bound in ``ids_below``, then an unbounded one, and return the run log."""
    run_log_df = summaries.run_log(
        list(_run_incremental_loads(spark, data_dir, ids_below, floor, target))
    )
    return run_log_df.drop(
        "valid_documents", "skipped", "landed_rows", "first_date_key"
    )


def _run_incremental_loads(
    spark: SparkSession,
    data_dir: str,
    ids_below: Sequence[str],
    floor: str,
    target: str | None,
) -> Iterator[LoadReport]:
    documents_df = read_documents(spark, data_dir)
    warehouse_dir = target or new_work_path(spark, "warehouse")
    for source_df in [
        *(documents_df.filter(col("mongo_id") < bound) for bound in ids_below),
        documents_df,
    ]:
        yield run_load(source_df, warehouse_dir, LoadSettings(floor))


def _run_sql(run_no: int, previous_filter: str, current_filter: str) -> str:
    landed_sql = f"(FROM documents WHERE reason IS NULL AND {current_filter})"
    previous_watermark_sql = f"(SELECT max(mongo_id) FROM documents WHERE reason IS NULL AND {previous_filter})"
    return f"""
SELECT {run_no} AS run_no,
    (SELECT count(*) FROM documents WHERE {current_filter} AND coalesce(mongo_id > {previous_watermark_sql}, true)) AS documents_read,
    (SELECT count(*) FROM {landed_sql} WHERE NOT ({previous_filter})) AS documents_landed,
    (SELECT max(mongo_id) FROM {landed_sql}) AS mark, (SELECT count(*) FROM {sql.calendar(landed_sql)}) AS calendar_rows,
    count(DISTINCT product_hash) AS product_rows, count(*) AS fact_rows, {sql.FACT_TOTALS}
FROM {sql.facts(landed_sql)}"""


WAREHOUSE_SUCCESSIVE_RUNS_SQL = f"""
WITH documents AS MATERIALIZED {sql.validated_documents_sql()}
{_run_sql(1, "false", "mongo_id < '60a'")}
UNION ALL {_run_sql(2, "mongo_id < '60a'", "mongo_id < '60e'")}
UNION ALL {_run_sql(3, "mongo_id < '60e'", "true")}"""


def warehouse_run_bounds(
    spark: SparkSession,
    data_dir: str,
    *,
    ids_below: Sequence[str] = ("60e",),
    floor: str = DEFAULT_FLOOR,
    target: str | None = None,
) -> DataFrame:
    """Run incremental loads, stage the rows above each run's reported bound, and summarize each run by date."""
    run_summaries = []
    for run_no, report in enumerate(
        _run_incremental_loads(spark, data_dir, ids_below, floor, target), start=1
    ):
        staged = stage_above_bound(report.warehouse, report.landing.bound, floor)
        summary_df = summaries.run_by_date(
            report.warehouse, report.landing.bound, staged
        )
        run_summaries.append(summary_df.select(lit(run_no).alias("run_no"), "*"))
    return union_all(run_summaries)


def _run_by_date_sql(run_no: int, previous_filter: str, current_filter: str) -> str:
    batch_sql = f"(FROM landed WHERE {current_filter} AND NOT {previous_filter})"
    history_sql = f"(FROM landed WHERE {previous_filter})"
    return f"""
SELECT {run_no} AS run_no, event_date, landed_rows, coalesce(staged_sales, 0) AS staged_sales,
    coalesce(seen_sales, 0) AS seen_sales, count(date_key) AS touched_facts, {sql.FACT_TOTALS}
FROM (SELECT event_time::DATE AS event_date, count(*) AS landed_rows FROM {batch_sql} GROUP BY ALL)
LEFT JOIN (SELECT event_time::DATE AS event_date, count(*) AS staged_sales FROM {sql.staged_sales_sql(batch_sql)} GROUP BY ALL)
    USING (event_date)
LEFT JOIN (SELECT event_time::DATE AS event_date, count(*) AS seen_sales
    FROM ({sql.staged_sales_sql(batch_sql)} INTERSECT {sql.staged_sales_sql(history_sql)}) GROUP BY ALL) USING (event_date)
LEFT JOIN (FROM {sql.facts(f"(FROM landed WHERE {current_filter})")} SEMI JOIN {sql.staged_sales_sql(batch_sql)} USING (date_key, product_hash))
    ON date_key // 100 = strftime(event_date, '%Y%m%d')::BIGINT
GROUP BY ALL"""


WAREHOUSE_RUN_BOUNDS_SQL = f"""
WITH landed AS MATERIALIZED {sql.valid_documents_sql()}
{_run_by_date_sql(1, "false", "mongo_id < '60e'")}
UNION ALL {_run_by_date_sql(2, "mongo_id < '60e'", "true")}"""


def warehouse_change_floor(
    spark: SparkSession,
    data_dir: str,
    *,
    floors: Sequence[str] = (DEFAULT_FLOOR, "1970-01-02", "2021-05-01"),
    target: str | None = None,
) -> DataFrame:
    """Load with the first date floor, apply the others without rereading the source, and summarize each result."""
    warehouse_dir = target or new_work_path(spark, "warehouse")
    snapshots = [
        run_load(
            read_documents(spark, data_dir), warehouse_dir, LoadSettings(floors[0])
        ).warehouse
    ]
    for floor in floors[1:]:
        snapshots.append(Warehouse(spark, warehouse_dir))
        apply_date_floor(snapshots[-1], LoadSettings(floor))
    return summaries.floor_log(floors, snapshots)


def _floor_sql(step_no: int, floor: str) -> str:
    return f"""
SELECT {step_no} AS step_no, DATE '{floor}' AS date_floor, (SELECT count(*) FROM landed) AS landed_rows,
    coalesce(24 * (max(event_time)::DATE - min(event_time)::DATE + 1), 0) AS calendar_rows,
    count(DISTINCT product_id) AS product_rows, count(DISTINCT (product_id, {sql.HOUR_KEY})) AS fact_rows,
    min({sql.HOUR_KEY}) AS first_date_key, count(*) AS sales_count, coalesce(sum(price), 0)::DECIMAL(20, 2) AS revenue
FROM (SELECT DISTINCT {sql.SALE_COLUMNS} FROM landed WHERE event_time > TIMESTAMP '{floor}')"""


WAREHOUSE_CHANGE_FLOOR_SQL = f"""
WITH landed AS MATERIALIZED {sql.valid_documents_sql()}
{_floor_sql(1, DEFAULT_FLOOR)} UNION ALL {_floor_sql(2, "1970-01-02")} UNION ALL {_floor_sql(3, "2021-05-01")}"""


def warehouse_skip_without_new_data(
    spark: SparkSession,
    data_dir: str,
    *,
    floor: str = DEFAULT_FLOOR,
    target: str | None = None,
) -> DataFrame:
    """Load the same source twice and return a run log showing that the second run is a no-op."""
    documents_df = read_documents(spark, data_dir)
    warehouse_dir = target or new_work_path(spark, "warehouse")
    settings = LoadSettings(floor)
    run_log_df = summaries.run_log(
        [run_load(documents_df, warehouse_dir, settings) for _ in range(2)]
    )
    return run_log_df.select(
        "run_no",
        "documents_read",
        "valid_documents",
        "skipped",
        "mark",
        "landed_rows",
        "fact_rows",
    )


WAREHOUSE_SKIP_WITHOUT_NEW_DATA_SQL = f"""
WITH landed AS MATERIALIZED {sql.valid_documents_sql()}
SELECT *, valid_documents = 0 AS skipped, (SELECT max(mongo_id) FROM landed) AS mark,
    (SELECT count(*) FROM landed) AS landed_rows, (SELECT count(*) FROM {sql.facts("landed")}) AS fact_rows
FROM (
    SELECT 1 AS run_no, count(*) AS documents_read, (SELECT count(*) FROM landed) AS valid_documents FROM sale_documents
    UNION ALL
    SELECT 2, count(*), 0 FROM sale_documents WHERE coalesce(mongo_id > (SELECT max(mongo_id) FROM landed), true))"""


def warehouse_rebuild_from_scratch(
    spark: SparkSession,
    data_dir: str,
    *,
    floor: str = DEFAULT_FLOOR,
    target: str | None = None,
) -> DataFrame:
    """Drop the tables in a copy of the stored warehouse, reload all documents, and report the table sizes."""
    warehouse_copy = trial_warehouse(spark, data_dir, target, *STORED_TABLES)
    report = run_load(
        read_documents(spark, data_dir),
        warehouse_copy.folder,
        LoadSettings(floor, start_from_scratch=True),
    )
    return summaries.table_ranges(report.warehouse)


WAREHOUSE_REBUILD_FROM_SCRATCH_SQL = f"""
WITH landed AS MATERIALIZED {sql.valid_documents_sql()}
SELECT 'raw_sales' AS table_name, count(*) AS row_count, min(mongo_id) AS min_value, max(mongo_id) AS max_value
FROM landed
UNION ALL SELECT 'dim_products', count(*), min(id), max(id) FROM {sql.products("landed", "mongo_id")}
UNION ALL SELECT 'dim_date', count(*), min(date_key)::VARCHAR, max(date_key)::VARCHAR FROM {sql.calendar("landed")}
UNION ALL SELECT 'fact_sales', count(*), min(date_key)::VARCHAR, max(date_key)::VARCHAR FROM {sql.facts("landed")}
UNION ALL SELECT 'meta_table', least(count(*), 1), max(mongo_id), max(mongo_id) FROM landed"""


def warehouse_resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    *,
    floor: str = DEFAULT_FLOOR,
    target: str | None = None,
) -> DataFrame:
    """Test recovery: interrupt an initial load mid-landing and again before writing facts, then run to completion."""
    documents_df = read_documents(spark, data_dir)
    warehouse_dir = target or new_work_path(spark, "warehouse")
    settings = LoadSettings(floor)
    for interrupt_settings in (
        replace(settings, landing_slices=2, on_step=stop_after(Step.MARK_STORED)),
        replace(settings, on_step=stop_after(Step.DIMENSIONS_WRITTEN)),
    ):
        try:
            run_load(documents_df, warehouse_dir, interrupt_settings)
        except LoadStopped as exc:
            log.info("%s; starting again", exc)
    return summaries.totals_by_date(
        run_load(documents_df, warehouse_dir, settings).warehouse
    )


WAREHOUSE_RESUME_AFTER_STOP_SQL = f"""
WITH landed AS MATERIALIZED {sql.valid_documents_sql()}
SELECT event_date, landed_rows, count(date_key) AS fact_rows, {sql.FACT_TOTALS}
FROM (SELECT event_time::DATE AS event_date, count(*) AS landed_rows FROM landed GROUP BY ALL)
LEFT JOIN {sql.facts("landed")} ON date_key // 100 = strftime(event_date, '%Y%m%d')::BIGINT
GROUP BY ALL"""
