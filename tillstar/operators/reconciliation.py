"""Reconciliation of each warehouse layer against its upstream source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    equal_null,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tillstar.functions.measures import total
from tillstar.functions.times import hour_key_to_day_key
from tillstar.operators.documents import validate_documents, valid_sales
from tillstar.operators.facts import FACT_KEY
from tillstar.schemas import SALE_FIELDS
from tillstar.sources.workspace import save


def reconcile_landing(
    documents: DataFrame, landed: DataFrame, watermark: str | None
) -> DataFrame:
    """Return valid documents at or below the watermark flagged as 'not_landed', 'differs' or 'landed_repeatedly'."""
    payload = struct(*SALE_FIELDS)
    expected_sales = valid_sales(validate_documents(documents)).filter(
        col("mongo_id") <= lit(watermark)
    )
    source = save(
        expected_sales.select("mongo_id", payload.alias("sent")),
        first_id=F.min("mongo_id"),
    )

    # The source retains far less history than the landing table, so this range filter skips most landing files.
    landed_in_range = landed.filter(
        col("mongo_id").between(source.metrics["first_id"], watermark)
    )
    # All duplicates match the document if their min and max do, so the join needs only one row per document.
    landed_summary = landed_in_range.groupBy("mongo_id").agg(
        count("*").alias("landed_rows"),
        F.min(payload).alias("least"),
        F.max(payload).alias("greatest"),
    )
    problem = (
        when(col("landed_rows") == 0, "not_landed")
        .when(
            (col("least") != col("sent")) | (col("greatest") != col("sent")), "differs"
        )
        .when(col("landed_rows") > 1, "landed_repeatedly")
    )
    per_document = source.rows.join(landed_summary, "mongo_id", "left").fillna(
        0, "landed_rows"
    )
    return per_document.select(
        "mongo_id", problem.alias("problem"), "landed_rows"
    ).filter(isnotnull("problem"))


def reconcile_facts(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Return daily counts of equal, different, missing and extra product-hour pairs, with each side's revenue.

    Unioning and grouping the two sides sums duplicate pairs and matches them in a single shuffle.
    """

    def tag_side(facts: DataFrame, name: str) -> DataFrame:
        measures = (
            col("sales_count").alias(f"{name}_count"),
            col("price").alias(f"{name}_price"),
        )
        return facts.select(*FACT_KEY, lit(1).alias(name), *measures)

    tagged = tag_side(stored.dropna(subset=FACT_KEY), "stored").unionByName(
        tag_side(expected, "expected"), True
    )
    pairs = tagged.groupBy(FACT_KEY).agg(
        *(F.sum(name).alias(name) for name in tagged.columns if name not in FACT_KEY)
    )

    on_both_sides = isnotnull("stored") & isnotnull("expected")
    measures_match = equal_null("stored_count", "expected_count") & equal_null(
        "stored_price", "expected_price"
    )
    return pairs.groupBy(hour_key_to_day_key().alias("day_key")).agg(
        count_if(on_both_sides & measures_match).alias("equal_pairs"),
        count_if(on_both_sides & ~measures_match).alias("different_pairs"),
        count_if(isnull("stored")).alias("missing_pairs"),
        count_if(isnull("expected")).alias("extra_pairs"),
        total("stored_price").alias("stored_revenue"),
        total("expected_price").alias("expected_revenue"),
    )
