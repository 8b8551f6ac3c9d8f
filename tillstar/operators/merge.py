"""Join-based upserts, equivalent to ``MERGE`` and ``ON CONFLICT`` in a relational database."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    equal_null,
    isnotnull,
    lit,
    row_number,
    struct,
    when,
)

OUTCOME = "outcome"
INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"


def find_new_rows(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the source rows whose key is not in ``target``. Target keys are deduplicated first to avoid skew."""
    return source.join(target.select(*keys).distinct(), list(keys), "left_anti")


def merge(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    *,
    newer_by: str | None = None,
) -> DataFrame:
    """Upsert ``source`` into ``target`` and return all resulting rows with their ``outcome``.

    ``source`` must have one row per key; rows with a null key column are ignored. Every matching target row takes the
    source values, including nulls. New keys are inserted and other rows are unchanged. With ``newer_by``, a target
    row is also left unchanged if its value in that column is greater than the source's.

    This uses a left join plus an anti join because Spark can split a skewed target key there, but not in a full join.
    Both joins use an identical source plan, so it is computed and shuffled once.
    """
    value_cols = [column for column in source.columns if column not in keys]
    incoming = source.filter(reduce(and_, map(isnotnull, keys))).select(
        *keys, struct(*value_cols).alias("incoming")
    )

    is_unchanged = reduce(
        and_, (equal_null(f"incoming.{name}", name) for name in value_cols)
    )
    should_update = isnotnull("incoming") & ~is_unchanged
    if newer_by:
        should_update &= coalesce(
            col(f"incoming.{newer_by}") >= col(newer_by), lit(True)
        )
    existing = target.join(incoming, list(keys), "left").withColumns(
        {
            OUTCOME: when(should_update, UPDATED).otherwise(UNCHANGED),
            **{
                name: when(should_update, col(f"incoming.{name}")).otherwise(col(name))
                for name in value_cols
            },
        }
    )
    inserted = find_new_rows(incoming, target, keys).select(
        *keys, "incoming.*", lit(INSERTED).alias(OUTCOME)
    )
    return existing.select(*target.columns, OUTCOME).unionByName(
        inserted, allowMissingColumns=True
    )


def overlaid(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace or insert ``changes`` in ``target`` by unique key, adding an ``is_changed`` flag to every row.

    A single shuffle both deduplicates the rows and range-partitions them by key, ready for the files to be rewritten.
    """
    combined = target.withColumn("is_changed", lit(False)).unionByName(
        changes.withColumn("is_changed", lit(True))
    )
    precedence = row_number().over(
        Window.partitionBy(*keys).orderBy(desc("is_changed"))
    )
    ranked = combined.repartitionByRange(*keys).withColumn("precedence", precedence)
    return ranked.filter("precedence = 1").drop("precedence")


def with_stored_id(merged: DataFrame) -> DataFrame:
    """Replace ``id`` with ``stored_id``: the row's id before the merge, or null if it was inserted."""
    stored_id = when(col(OUTCOME) != INSERTED, col("id"))
    return merged.withColumn("id", stored_id).withColumnRenamed("id", "stored_id")
