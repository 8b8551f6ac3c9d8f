"""Profiling and data quality reports for the schemaless source documents."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    concat,
    ifnull,
    inline,
    isnull,
    lit,
    row_number,
    stack,
    struct,
    to_date,
    transform,
    when,
)

from tillstar.functions.json_values import json_type, json_skeleton, with_object_entries
from tillstar.functions.measures import sum_or_null
from tillstar.functions.times import DEFAULT_FLOOR, hour_start, received_at, sold_after
from tillstar.operators.documents import (
    filter_above_watermark,
    validate_documents,
    is_valid,
    validation_counts,
)
from tillstar.schemas import BIGINT, SALE_FIELDS, TEXT


def field_profile(documents: DataFrame) -> DataFrame:
    """Return the document count and id range per top-level key and JSON type. Missing required keys are 'absent'.

    Documents are grouped by JSON skeleton first, so each distinct structure is parsed only once.
    """
    skeletons = documents.groupBy(json_skeleton("body").alias("outline")).agg(
        F.count("*").alias("document_count"),
        F.min("mongo_id").alias("first_id"),
        F.max("mongo_id").alias("last_id"),
    )
    missing_entries = transform(
        array_except(lit(SALE_FIELDS), col("entries.key")),
        lambda key: struct(key.alias("key"), lit(None).cast(TEXT).alias("value")),
    )
    parsed = with_object_entries(skeletons, "entries", "outline")
    fields = parsed.select(
        "document_count",
        "first_id",
        "last_id",
        inline(concat("entries", missing_entries)),
    )
    return fields.groupBy(
        col("key").alias("field"), json_type(col("value")).alias("json_type")
    ).agg(
        F.sum("document_count").alias("document_count"),
        F.min("first_id").alias("first_id"),
        F.max("last_id").alias("last_id"),
    )


def document_outcomes(documents: DataFrame, floor: str = DEFAULT_FLOOR) -> DataFrame:
    """Total documents and prices by received date and outcome: a rejection reason, 'too_old', 'repeat' or 'counted'."""
    drop_reason = coalesce("reason", when(~sold_after(floor), "too_old"))
    daily_counts = (
        validate_documents(documents)
        .withColumns({field: when(is_valid(), col(field)) for field in SALE_FIELDS})
        .groupBy(
            to_date(received_at()).alias("received_date"),
            drop_reason.alias("loss"),
            *SALE_FIELDS
        )
        .agg(F.count("*").alias("copies"), F.min("mongo_id").alias("first_id"))
    )
    # After aggregation, a sale has at most one row per received date, however many duplicates were sent.
    sale_window = Window.partitionBy("loss", *SALE_FIELDS).orderBy("first_id")
    ranked = daily_counts.withColumn(
        "counted", (isnull("loss") & (row_number().over(sale_window) == 1)).cast(BIGINT)
    )
    dropped_outcome = ifnull("loss", lit("repeat"))
    dropped_count = col("copies") - col("counted")
    outcomes = stack(lit(2), lit("counted"), "counted", dropped_outcome, dropped_count)
    return (
        ranked.select("received_date", "price", outcomes.alias("fate", "documents"))
        .filter(col("documents") > 0)
        .groupBy("received_date", "fate")
        .agg(
            F.sum("documents").alias("document_count"),
            sum_or_null(col("price") * col("documents")).alias("price_total"),
        )
    )


def preview_next_run(
    documents: DataFrame, landed: DataFrame, watermark: str | None
) -> DataFrame:
    """Return a one-row dry-run summary of where the next load would start and what it would read."""
    max_id = landed.agg(F.max("id")).first()[0]
    is_first_load = watermark is None or max_id is None
    pending = filter_above_watermark(
        validate_documents(documents), None if is_first_load else watermark
    )
    counts = validation_counts()
    return pending.agg(
        lit(watermark).cast(TEXT).alias("start_mark"),
        lit(is_first_load).alias("first_load"),
        lit(0 if is_first_load else max_id).cast(BIGINT).alias("max_id_before_run"),
        counts["document_count"].alias("documents_read"),
        (counts["valid_count"] + counts["bad_value_count"]).alias("complete_documents"),
        counts["valid_count"].alias("valid_documents"),
        counts["last_valid_id"].alias("last_valid_id"),
        (counts["valid_count"] > 0).alias("will_continue"),
    )


def validity_by_hour(documents: DataFrame) -> DataFrame:
    """Count valid and invalid documents by received hour."""
    counts = (count.alias(name) for name, count in validation_counts().items())
    return (
        validate_documents(documents)
        .groupBy(hour_start(received_at()).alias("received_hour"))
        .agg(*counts)
    )


def merge_validity_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Combine two :func:`validity_by_hour` results computed over disjoint sets of documents."""
    sums = (F.sum(name).alias(name) for name in left.columns if name.endswith("_count"))
    return (
        left.unionByName(right)
        .groupBy("received_hour")
        .agg(*sums, F.max("last_valid_id").alias("last_valid_id"))
    )
