"""Change detection for documents that were edited after they were landed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, inline, lit, max_by, struct

from tillstar.functions.times import DEFAULT_FLOOR, hour_key, sold_after
from tillstar.operators.documents import validate_documents, is_valid
from tillstar.schemas import SALE_FIELDS


def current_versions(documents: DataFrame, edits: DataFrame) -> DataFrame:
    """Return one validated row per document, using the source body if it still exists and the latest edit otherwise.

    Partial aggregation limits each task's output to one edit per document. Source bodies are not shuffled.
    """
    latest_edits = edits.groupBy("mongo_id").agg(
        max_by("body", "edit_id").alias("body")
    )
    return validate_documents(
        documents.unionByName(
            latest_edits.join(documents.select("mongo_id"), "mongo_id", "anti")
        )
    )


def outdated_rows(landed: DataFrame, current: DataFrame) -> DataFrame:
    """Return the landed rows whose document has changed or is now invalid, with any rejection ``reason``.

    The sale fields hold the current values and ``before`` holds the landed values. The comparison is null-safe.
    """
    previous = landed.withColumn("before", struct(SALE_FIELDS)).drop(*SALE_FIELDS)
    joined = previous.join(
        current.select("mongo_id", *SALE_FIELDS, "reason"), "mongo_id"
    )
    return joined.filter(~is_valid() | (struct(SALE_FIELDS) != col("before")))


def count_moved_rows(edited: DataFrame, floor: str = DEFAULT_FLOOR) -> DataFrame:
    """Count the edited rows contributing to each product and hour, before (``old_rows``) and after (``new_rows``)."""

    def build_version_struct(prefix: str, is_old: bool) -> Column:
        return struct(
            f"{prefix}event_time", f"{prefix}product_id", lit(is_old).alias("is_old")
        )

    versions = edited.select(
        inline(
            array(
                build_version_struct("before.", True), build_version_struct("", False)
            )
        )
    )
    eligible = versions.filter(sold_after(floor) & (col("product_id") >= 0))
    by_fact = eligible.groupBy(hour_key().alias("date_key"), "product_id")
    return by_fact.agg(
        count_if("is_old").alias("old_rows"), count_if(~col("is_old")).alias("new_rows")
    )
