"""Jobs that validate source documents and ingest them into the landing table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillstar import schemas
from tillstar.functions.product_key import product_key
from tillstar.functions.times import DEFAULT_FLOOR
from tillstar.jobs import shared_sql as sql
from tillstar.operators import document_reports, run_state
from tillstar.operators.documents import validate_documents, rejected_documents
from tillstar.plans import summaries
from tillstar.plans.landing import (
    append_extract,
    fail_on_bad_value,
    land_out_of_order,
    land_by_date,
    land_documents,
)
from tillstar.plans.settings import LoadSettings
from tillstar.sources.json_lines import read_json_lines, write_json_lines
from tillstar.sources.stored import read_documents, read_table, read_tables
from tillstar.sources.warehouse import trial_warehouse
from tillstar.sources.workspace import scratch_folder, new_work_path


def document_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile document fields by JSON type, including missing required fields."""
    return document_reports.field_profile(read_documents(spark, data_dir))


DOCUMENT_FIELD_PROFILE_SQL = f"""
WITH objects AS (FROM {sql.json_objects_sql()} WHERE object IS NOT NULL),
fields AS (
    SELECT mongo_id, entry.key AS field,
        CASE WHEN entry.type = 'VARCHAR' THEN 'string'
            WHEN entry.type IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(entry.type)
            ELSE 'number' END AS json_type
    FROM objects, json_each(object) AS entry
    UNION ALL
    SELECT mongo_id, unnest(list_filter({schemas.SALE_FIELDS}, lambda key: key NOT IN json_keys(object))), 'absent'
    FROM objects)
SELECT field, json_type, count(*) AS document_count, min(mongo_id) AS first_id, max(mongo_id) AS last_id
FROM fields GROUP BY ALL"""


def quarantine_bad_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    strict: bool = False,
    target: str | None = None,
) -> DataFrame:
    """Write invalid documents to a quarantine table with the rejection reason and offending field.

    With ``strict``, a bad value fails the job after the table is written. Incomplete documents never fail the job.
    """
    warehouse = trial_warehouse(spark, data_dir, target)
    quarantined = warehouse.quarantine.replace(
        rejected_documents(validate_documents(read_documents(spark, data_dir)))
    )
    if strict:
        fail_on_bad_value(quarantined.rows)
    return quarantined.rows.drop("body")


QUARANTINE_BAD_DOCUMENTS_SQL = f"SELECT mongo_id, reason, field FROM {sql.validated_documents_sql()} WHERE reason IS NOT NULL"


def load_loss_breakdown(
    spark: SparkSession, data_dir: str, *, floor: str = DEFAULT_FLOOR
) -> DataFrame:
    """Summarize all documents by received date and outcome: invalid, too old, duplicate, or counted in the facts."""
    return document_reports.document_outcomes(read_documents(spark, data_dir), floor)


LOAD_LOSS_BREAKDOWN_SQL = f"""
SELECT ({sql.RECEIVED_AT})::DATE AS received_date, fate, count(*) AS document_count,
    (sum(price) FILTER (reason IS NULL))::DECIMAL(20, 2) AS price_total
FROM (
    SELECT *, CASE WHEN reason IS NOT NULL THEN reason WHEN NOT {sql.AFTER_FLOOR} THEN 'too_old'
        WHEN row_number() OVER (PARTITION BY reason, {sql.SALE_COLUMNS} ORDER BY mongo_id) > 1 THEN 'repeat'
        ELSE 'counted' END AS fate
    FROM {sql.validated_documents_sql()})
GROUP BY ALL"""


def ingest_run_report(
    spark: SparkSession, data_dir: str, *, source: str | None = None
) -> DataFrame:
    """Report the next load's start watermark, its valid document count, and whether it continues after landing."""
    landed_df, state_df = read_tables(spark, data_dir, "raw_sales", "meta_table")
    return document_reports.preview_next_run(
        read_documents(spark, data_dir, source),
        landed_df,
        run_state.read_watermark(state_df),
    )


INGEST_RUN_REPORT_SQL = f"""
SELECT {sql.WATERMARK} AS start_mark, {sql.IS_FIRST_LOAD} AS first_load,
    if({sql.IS_FIRST_LOAD}, 0, (SELECT max(id) FROM raw_sales)) AS max_id_before_run,
    count(*) AS documents_read,
    count(*) FILTER (reason IS NULL OR reason = 'bad_value') AS complete_documents,
    count(*) FILTER (reason IS NULL) AS valid_documents,
    max(mongo_id) FILTER (reason IS NULL) AS last_valid_id,
    count(*) FILTER (reason IS NULL) > 0 AS will_continue
FROM {sql.validated_documents_sql()} WHERE {sql.IS_FIRST_LOAD} OR mongo_id > {sql.WATERMARK}"""


def land_all_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    strict: bool = False,
    target: str | None = None,
) -> DataFrame:
    """Truncate the landing table, ingest all valid documents as typed rows, and store the watermark."""
    warehouse = trial_warehouse(spark, data_dir, target)
    warehouse.empty_landing()
    land_documents(
        read_documents(spark, data_dir),
        warehouse,
        LoadSettings(strict_documents=strict),
    )
    return _landed_to_documents(warehouse.landing.read())


LAND_ALL_DOCUMENTS_SQL = (
    f"SELECT *, {sql.PRODUCT_KEY} AS product_hash FROM {sql.valid_documents_sql()}"
)


def land_new_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    strict: bool = False,
    target: str | None = None,
) -> DataFrame:
    """Append documents above the watermark to a copy of the landing table, advance the watermark, and return them."""
    warehouse = trial_warehouse(spark, data_dir, target, "raw_sales", "meta_table")
    report = land_documents(
        read_documents(spark, data_dir),
        warehouse,
        LoadSettings(strict_documents=strict),
    )
    return _landed_to_documents(
        warehouse.landing.read().filter(col("id") > report.bound)
    )


LAND_NEW_DOCUMENTS_SQL = (
    f"SELECT *, {sql.PRODUCT_KEY} AS product_hash FROM {sql.newly_landed_sql()}"
)


def land_missed_documents(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Backfill a copy of the landing table with missing valid documents at or below the watermark, and return them.

    Incremental loads only read above the watermark, so missed or later-repaired documents need this backfill.
    The watermark is unchanged, and the next load propagates the rows to the star schema. They are treated as
    out-of-order arrivals, so they never overwrite a product that has a newer document.
    """
    warehouse = trial_warehouse(spark, data_dir, target, "raw_sales")
    watermark = run_state.read_watermark(read_table(spark, data_dir, "meta_table"))
    report = land_out_of_order(
        read_documents(spark, data_dir).filter(col("mongo_id") <= lit(watermark)),
        warehouse,
    )
    return _landed_to_documents(
        warehouse.landing.read().filter(col("id") > report.bound)
    )


LAND_MISSED_DOCUMENTS_SQL = f"""
SELECT *, {sql.PRODUCT_KEY} AS product_hash FROM {sql.valid_documents_sql()} ANTI JOIN raw_sales USING (mongo_id)
WHERE mongo_id <= {sql.WATERMARK}"""


def land_json_line_files(
    spark: SparkSession, data_dir: str, *, files: int = 0, target: str | None = None
) -> DataFrame:
    """Export documents as JSON Lines, ingest them into a table partitioned by event date, and summarize each date.

    ``files`` sets the number of exported files and defaults to the shuffle partition count.
    The export is deleted after ingestion.
    """
    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    with scratch_folder(spark) as scratch_dir:
        write_json_lines(
            read_documents(spark, data_dir).repartition(files, "mongo_id"),
            f"{scratch_dir}/lines",
        )
        landed = land_by_date(
            read_json_lines(spark, f"{scratch_dir}/lines"),
            target or new_work_path(spark, "json-lines"),
        )
    return summaries.landed_by_date(landed)


_LINES = r"""(
    SELECT body ->> '$._id' AS mongo_id, body
    FROM (SELECT regexp_replace(body, '\r\n|[\r\n]', ' ', 'g') AS line, if(json_valid(line), line, NULL) AS body
        FROM sale_documents)
    WHERE json_type(body, '$._id') = 'VARCHAR')"""
LAND_JSON_LINE_FILES_SQL = f"""
SELECT event_time::DATE AS event_date, count(*) AS landed_rows, count(DISTINCT product_id) AS products,
    sum(price)::DECIMAL(20, 2) AS price_total, min(mongo_id) AS first_id, max(mongo_id) AS last_id
FROM {sql.valid_documents_sql(_LINES)} GROUP BY ALL"""


def append_flat_extract(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Append the flat extract, including duplicates, to a copy of the landing table and summarize the table by date."""
    warehouse = trial_warehouse(spark, data_dir, target, "raw_sales")
    last_stored_id = warehouse.landing.max_id
    append_extract(read_table(spark, data_dir, "sales_extract"), warehouse)
    return summaries.appended_by_date(warehouse, above_id=last_stored_id)


APPEND_FLAT_EXTRACT_SQL = """
SELECT event_time::DATE AS event_date, count(*) FILTER (stored) AS stored_rows,
    count(*) FILTER (NOT stored) AS appended_rows, sum(cents)::DECIMAL(20, 2) AS price_total
FROM (
    SELECT event_time, price AS cents, true AS stored FROM raw_sales
    UNION ALL
    SELECT event_time, try_cast(price::VARCHAR AS DECIMAL(20, 2)) AS cents, false FROM sales_extract
    WHERE price IS NULL OR abs(cents) < 100000000)
GROUP BY ALL"""


def advance_run_mark(
    spark: SparkSession,
    data_dir: str,
    *,
    floor: str = DEFAULT_FLOOR,
    target: str | None = None,
) -> DataFrame:
    """Upsert the run state with the date floor and the watermark and run bound derived from the landing table."""
    updates = run_state.derive_entries_from_landing(
        read_table(spark, data_dir, "raw_sales"), floor
    )
    upserted_df = run_state.upsert_entries(
        read_table(spark, data_dir, "meta_table"), updates
    )
    return trial_warehouse(spark, data_dir, target).run_state.replace(upserted_df).rows


ADVANCE_RUN_MARK_SQL = f"""
WITH changes (table_name, key_name, key_value) AS (VALUES
    ('raw_sales', 'last_processed_id', (SELECT max(mongo_id) FROM raw_sales)),
    ('raw_sales', 'max_id_before_current_run', (SELECT coalesce(max(id), 0)::VARCHAR FROM raw_sales)),
    ('raw_sales', 'min_date_for_valid_records', '{DEFAULT_FLOOR}'))
FROM changes UNION ALL FROM meta_table ANTI JOIN changes USING (table_name, key_name)"""


def _landed_to_documents(landed_df: DataFrame) -> DataFrame:
    return landed_df.select(
        "mongo_id", *schemas.SALE_FIELDS, product_key().alias("product_hash")
    )
