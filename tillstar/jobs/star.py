"""Jobs for the individual steps between the landing table and the star schema."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit

from tillstar import schemas
from tillstar.functions.times import DEFAULT_FLOOR, sold_after
from tillstar.jobs import shared_sql as sql
from tillstar.operators import calendar, composite_products, facts, staging
from tillstar.operators.merge import with_stored_id
from tillstar.operators.products import observed_products, product_summaries
from tillstar.operators.run_state import read_run_bound
from tillstar.plans.dimensions import upsert_products
from tillstar.plans.facts import upsert_facts
from tillstar.plans.settings import LoadSettings
from tillstar.session import run_concurrently
from tillstar.sources.exports import export_table
from tillstar.sources.stored import read_all_columns, read_table, read_tables
from tillstar.sources.warehouse import AutoIncrementTable, trial_warehouse
from tillstar.sources.workspace import (
    MaterializedResult,
    save,
    saved_briefly,
    scratch_space,
    new_work_path,
)


def stage_distinct_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    floor: str = DEFAULT_FLOOR,
    target: str | None = None,
) -> DataFrame:
    """Rebuild the staging table from deduplicated sales after the event-time floor, with product and hour keys."""
    warehouse = trial_warehouse(spark, data_dir, target)
    return warehouse.staging.replace(
        staging.stage_sales(read_table(spark, data_dir, "raw_sales"), floor)
    ).rows


STAGE_DISTINCT_SALES_SQL = f"SELECT * FROM {sql.staged_sales_sql()}"


def stage_current_run(
    spark: SparkSession,
    data_dir: str,
    *,
    bound: int | None = None,
    floor: str = DEFAULT_FLOOR,
    target: str | None = None,
) -> DataFrame:
    """Stage only the sales landed by the current run, flagging duplicates of sales from earlier runs.

    ``bound`` is the run's exclusive lower id bound, as reported by its load. It defaults to the stored run state's.
    """
    landed_df = read_all_columns(spark, data_dir, "raw_sales")
    warehouse = trial_warehouse(spark, data_dir, target)
    with scratch_space(spark) as materialize:
        staged_df = staging.stage_run(
            landed_df, _resolve_run_bound(spark, data_dir, bound), materialize, floor
        )
        return warehouse.staging.replace(staged_df).rows


STAGE_CURRENT_RUN_SQL = f"""
SELECT {sql.SALE_COLUMNS}, {sql.PRODUCT_KEY} AS product_hash, {sql.HOUR_KEY} AS date_key, seen_before
FROM (SELECT {sql.SALE_COLUMNS}, min(id) <= {sql.RUN_BOUND} AS seen_before FROM raw_sales WHERE {sql.AFTER_FLOOR}
    GROUP BY {sql.SALE_COLUMNS} HAVING max(id) > {sql.RUN_BOUND})"""


def extend_hourly_calendar(
    spark: SparkSession,
    data_dir: str,
    *,
    floor: str = DEFAULT_FLOOR,
    first_day: str | None = None,
    last_day: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Append the missing hours in the sales date range to a copy of the calendar dimension.

    ``first_day`` and ``last_day`` override the range's bounds, so the calendar can be populated in advance.
    """
    table = trial_warehouse(spark, data_dir, target, "dim_date").calendar
    existing_df = table.read()
    range_df = calendar.day_span(
        read_table(spark, data_dir, "raw_sales").filter(sold_after(floor))
    )
    overrides = {"first_day": first_day, "last_day": last_day}
    range_df = range_df.withColumns(
        {name: lit(date.fromisoformat(day)) for name, day in overrides.items() if day}
    )
    inserted_df = table.append(calendar.missing_hours(existing_df, range_df)).rows
    return existing_df.withColumn("inserted", lit(False)).unionByName(
        inserted_df.withColumn("inserted", lit(True))
    )


EXTEND_HOURLY_CALENDAR_SQL = f"""
SELECT *, false AS inserted FROM dim_date
UNION ALL SELECT * EXCLUDE (hour_start), true FROM {sql.calendar()} ANTI JOIN dim_date USING (date_key)"""


def upsert_product_dimension(
    spark: SparkSession,
    data_dir: str,
    *,
    floor: str = DEFAULT_FLOOR,
    strict: bool = False,
    target: str | None = None,
) -> DataFrame:
    """Upsert the sold products into a copy of the dimension, resolving conflicts with the latest landed row.

    Products with conflicting attributes are written to ``product_conflicts``. With ``strict`` the job fails instead.
    """
    landed_df = read_all_columns(spark, data_dir, "raw_sales")
    existing_df = read_table(spark, data_dir, "dim_products")
    settings = LoadSettings(floor=floor, strict_products=strict)
    with saved_briefly(spark, product_summaries(landed_df, floor)) as summaries:
        return upsert_products(
            summaries.rows,
            existing_df,
            trial_warehouse(spark, data_dir, target),
            settings,
        ).rows


UPSERT_PRODUCT_DIMENSION_SQL = f"SELECT * FROM {sql.merged_products_sql()}"


def hourly_product_facts(
    spark: SparkSession, data_dir: str, *, floor: str = DEFAULT_FLOOR
) -> DataFrame:
    """Aggregate the deduplicated sales into a count and total price per product and hour."""
    return facts.hourly_facts(
        staging.distinct_sales(read_table(spark, data_dir, "raw_sales"), floor)
    )


HOURLY_PRODUCT_FACTS_SQL = f"SELECT * FROM {sql.facts()}"


def upsert_hourly_facts(
    spark: SparkSession,
    data_dir: str,
    *,
    floor: str = DEFAULT_FLOOR,
    target: str | None = None,
) -> DataFrame:
    """Upsert the hourly totals of all landed rows into a copy of the fact table, overwriting measures on a match."""
    table = trial_warehouse(spark, data_dir, target).facts
    existing_df = read_table(spark, data_dir, "fact_sales")
    table.reserve_ids_of(existing_df)
    merged_df = facts.merge_facts(
        existing_df, hourly_product_facts(spark, data_dir, floor=floor)
    )
    return with_stored_id(table.replace(merged_df).rows)


UPSERT_HOURLY_FACTS_SQL = f"SELECT * FROM {sql.merged_facts_sql()}"


def refresh_facts_for_late_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    bound: int | None = None,
    floor: str = DEFAULT_FLOOR,
    target: str | None = None,
) -> DataFrame:
    """Recompute only the facts affected by the current run and upsert them into a copy of the fact table.

    See :func:`stage_current_run` for ``bound``.
    """
    landed_df = read_all_columns(spark, data_dir, "raw_sales")
    with scratch_space(spark) as materialize:

        def recompute_facts() -> MaterializedResult:
            recomputed_df = facts.recompute_affected_facts(
                landed_df,
                _resolve_run_bound(spark, data_dir, bound),
                materialize,
                floor,
            )
            return materialize(recomputed_df, days=staging.collect_days())

        affected, warehouse = run_concurrently(
            spark,
            recompute_facts,
            partial(trial_warehouse, spark, data_dir, target, "fact_sales"),
        )
        return save(
            facts.with_stored_row_count(
                affected.rows, upsert_facts(warehouse.facts, affected, materialize)
            )
        ).rows


REFRESH_FACTS_FOR_LATE_ROWS_SQL = f"""
SELECT date_key, product_hash, recount.sales_count, recount.price, coalesce(earlier.sales_count, 0) AS earlier_sales,
    coalesce(stored.row_count, 0) AS stored_rows
FROM {sql.facts()} AS recount
SEMI JOIN {sql.facts(f"(FROM raw_sales WHERE id > {sql.RUN_BOUND})")} USING (date_key, product_hash)
LEFT JOIN {sql.facts(f"(FROM raw_sales WHERE id <= {sql.RUN_BOUND})")} AS earlier USING (date_key, product_hash)
LEFT JOIN (SELECT date_key, product_hash, count(*) AS row_count FROM fact_sales GROUP BY ALL) AS stored
    USING (date_key, product_hash)"""


def upsert_products_by_composite_key(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Upsert the flat extract into a copy of the legacy product dimension, keyed by product and category."""
    extract_df, existing_df = read_tables(
        spark, data_dir, "sales_extract", "dim_products_v1"
    )
    dimension = _open_composite_products_table(spark, target)
    dimension.reserve_ids_of(existing_df)
    merged_df = composite_products.merge_pairs(
        existing_df, composite_products.latest_per_pair(extract_df, "event_time")
    )
    return with_stored_id(dimension.replace(merged_df).rows)


UPSERT_PRODUCTS_BY_COMPOSITE_KEY_SQL = """
WITH new AS (
    FROM sales_extract WHERE product_id IS NOT NULL AND category_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, category_id
        ORDER BY event_time DESC NULLS LAST, category_code DESC NULLS LAST, brand DESC NULLS LAST) = 1)
SELECT old.id AS stored_id, product_id, category_id,
    if(new.product_id IS NULL, old.category_code, new.category_code) AS category_code,
    if(new.product_id IS NULL, old.brand, new.brand) AS brand,
    CASE WHEN old.id IS NULL THEN 'inserted'
        WHEN new.product_id IS NOT NULL AND (new.category_code IS DISTINCT FROM old.category_code
            OR new.brand IS DISTINCT FROM old.brand) THEN 'updated'
        ELSE 'unchanged' END AS outcome
FROM dim_products_v1 AS old FULL JOIN new USING (product_id, category_id)"""


def resolve_product_surrogate_ids(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Look up or create the surrogate key of each landed product-category pair in a copy of the legacy dimension."""
    landed_df, existing_df = read_tables(
        spark, data_dir, "raw_sales", "dim_products_v1"
    )
    pairs_df = composite_products.with_surrogate_id(
        composite_products.latest_per_pair(landed_df, "id"), existing_df, "stored_id"
    )
    dimension = _open_composite_products_table(spark, target)
    saved_pairs, _ = run_concurrently(
        spark, partial(save, pairs_df), partial(dimension.replace, existing_df)
    )
    matched_df = saved_pairs.rows.filter(isnotnull("stored_id")).withColumn(
        "id", col("stored_id")
    )
    inserted_df = dimension.append(saved_pairs.rows.filter(isnull("stored_id"))).rows
    resolved_df = matched_df.unionByName(inserted_df).withColumnRenamed(
        "id", "dimension_id"
    )
    return resolved_df.select(
        *composite_products.COMPOSITE_KEY, "row_count", "stored_id", "dimension_id"
    )


# Omits dimension_id because newly generated ids are non-deterministic.
STORED_SURROGATE_IDS_SQL = """
SELECT product_id, category_id, row_count, min(id) AS stored_id
FROM (SELECT product_id, category_id, count(*) AS row_count FROM raw_sales
    WHERE product_id IS NOT NULL AND category_id IS NOT NULL GROUP BY ALL)
LEFT JOIN dim_products_v1 USING (product_id, category_id) GROUP BY ALL"""


def migrate_product_dimension(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Migrate the legacy product dimension into a copy of the current one and write an old-to-new id mapping.

    Existing products are left unchanged. New products take the attributes of their legacy row with the highest id.
    """
    legacy_df, existing_df = read_tables(
        spark, data_dir, "dim_products_v1", "dim_products"
    )
    warehouse = trial_warehouse(spark, data_dir, target)
    combined_df = existing_df.unionByName(
        composite_products.products_to_migrate(legacy_df, existing_df),
        allowMissingColumns=True,
    )
    id_map_df = composite_products.old_id_map(
        legacy_df, warehouse.products.replace(combined_df).rows
    )
    return export_table(id_map_df, f"{warehouse.folder}/product_id_map")


MIGRATE_PRODUCT_DIMENSION_SQL = f"""
WITH old AS (
    SELECT id AS old_id, product_id, {sql.PRODUCT_KEY} AS product_hash, string_split(category_code, '.')[-1] AS leaf,
        brand AS old_brand, id = max(id) OVER (PARTITION BY product_id) AS is_last
    FROM dim_products_v1),
dimension AS (
    SELECT *, true AS was_stored FROM dim_products
    UNION ALL SELECT product_hash, leaf, old_brand, false FROM old ANTI JOIN dim_products ON id = product_hash
    WHERE is_last)
SELECT old_id, product_id, product_hash,
    CASE WHEN product_hash IS NULL THEN 'no_key' WHEN was_stored THEN 'present' WHEN is_last THEN 'inserted'
        ELSE 'merged' END AS outcome,
    category_code, brand,
    id IS NOT NULL AND (category_code IS DISTINCT FROM leaf OR brand IS DISTINCT FROM old_brand) AS differs
FROM old LEFT JOIN dimension ON id = product_hash"""


def build_observed_calendar(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write the legacy calendar, which has only the hours present in the landed rows and includes week numbers."""
    calendar_df = calendar.observed_calendar(read_table(spark, data_dir, "raw_sales"))
    return export_table(
        calendar_df, f"{target or new_work_path(spark, 'calendar')}/observed_calendar"
    )


BUILD_OBSERVED_CALENDAR_SQL = """
SELECT DISTINCT event_time::DATE AS full_date, year(event_time)::INT AS year, month(event_time)::INT AS month,
    day(event_time)::INT AS day, hour(event_time)::INT AS hour, week(event_time)::INT AS week,
    quarter(event_time)::INT AS quarter
FROM raw_sales"""


def build_observed_products(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write the legacy product list, which has each distinct combination of attributes in the landed rows."""
    products_df = observed_products(read_table(spark, data_dir, "raw_sales"))
    return export_table(
        products_df, f"{target or new_work_path(spark, 'products')}/observed_products"
    )


BUILD_OBSERVED_PRODUCTS_SQL = (
    "SELECT DISTINCT product_id, category_id, category_code, brand FROM raw_sales"
)


def _resolve_run_bound(spark: SparkSession, data_dir: str, given: int | None) -> int:
    return (
        read_run_bound(read_table(spark, data_dir, "meta_table"))
        if given is None
        else int(given)
    )


def _open_composite_products_table(
    spark: SparkSession, target: str | None
) -> AutoIncrementTable:
    folder = target or new_work_path(spark, "products")
    return AutoIncrementTable(
        spark, f"{folder}/dim_products_v1", schemas.COMPOSITE_PRODUCTS_SCHEMA
    )
