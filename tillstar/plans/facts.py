"""Copy-on-write updates to the fact table: only files that contain a changed fact are rewritten."""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, lit, struct, when

from tillstar.operators.facts import FACT_KEY, MEASURES
from tillstar.operators.merge import find_new_rows, overlaid
from tillstar.operators.sieve import split_by_candidate_keys
from tillstar.operators.staging import filter_by_day_ranges
from tillstar.sources.table import CommitMetadata, Table
from tillstar.sources.workspace import Materializer, MaterializedResult


class Progress(NamedTuple):
    """Checkpoint of how much of the landing table has been processed, stored in the fact table's commit metadata.

    Attributes:
        floor: The date floor used to aggregate the sales.
        landed_through: The last processed landing id. Rows with a higher id are pending; if None, all rows are.
        sale_days: The first and last day (yyyymmdd) with a sale so far.
        earlier_floors: Floors that the star schema may still partly reflect while a floor change is in progress.
    """

    floor: str | None = None
    landed_through: int | None = None
    sale_days: Sequence[int] = ()
    earlier_floors: Sequence[str] = ()

    @classmethod
    def of(cls, facts: Table) -> "Progress":
        return cls(**facts.notes.get("progress", {}))

    def has_other_floor(self, floor: str) -> bool:
        """Return whether ``floor`` still needs to be applied. A star schema that was never loaded matches any floor."""
        return bool(self.earlier_floors) or datetime.fromisoformat(
            self.floor or floor
        ) != datetime.fromisoformat(floor)

    def as_notes(self) -> CommitMetadata:
        return {"progress": self._asdict()}


def upsert_facts(
    table: Table,
    facts: MaterializedResult,
    materialize: Materializer,
    metadata: CommitMetadata = None,
) -> DataFrame:
    """Update the measures of existing facts, insert new facts, and delete facts that have no sales.

    ``facts`` must be materialized with a ``days`` metric. Only those days are scanned, and only files that contain a
    changed fact are rewritten. Returns the product and hour of every matched stored row.
    """
    updates = facts.rows.select(*FACT_KEY, *MEASURES)
    rows_in_range = filter_by_day_ranges(table.read_with_file(), facts.metrics["days"])
    candidates, _ = split_by_candidate_keys(
        rows_in_range, FACT_KEY, updates.select(FACT_KEY), facts.row_count
    )
    joined = candidates.select(
        "id", *FACT_KEY, "file", struct(MEASURES).alias("before")
    ).join(updates, FACT_KEY)
    has_sales = col("sales_count") > 0
    compared = joined.withColumn(
        "changes", ~has_sales | (struct(MEASURES) != col("before"))
    ).drop("before")
    matched = materialize(
        compared, files=collect_set(when(col("changes"), col("file")))
    )

    inserted = find_new_rows(
        updates.filter(has_sales), matched.rows, FACT_KEY
    ).withColumn("id", lit(None))
    changed = (
        matched.rows.filter("changes").select(table.schema.names).unionByName(inserted)
    )
    files = matched.metrics["files"]
    merged = overlaid(table.read(files), changed, [*FACT_KEY, "id"]).filter(
        has_sales | ~col("is_changed")
    )
    table.replace(merged.drop("is_changed"), metadata, files=files)
    return matched.rows.select(FACT_KEY)


def delete_rows(table: Table, condition: Column) -> None:
    """Delete rows that match ``condition`` by rewriting only the files that contain them."""
    if (
        files := table.read_with_file()
        .filter(condition)
        .agg(collect_set("file"))
        .first()[0]
    ):
        table.replace(
            table.read(files).filter(~condition.eqNullSafe(True)), files=files
        )
