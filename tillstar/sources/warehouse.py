"""Warehouse tables stored under a single root directory."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    monotonically_increasing_id,
)

from tillstar import schemas
from tillstar.functions.times import hour_key
from tillstar.session import run_concurrently
from tillstar.sources.database import Database
from tillstar.sources.files import RETIRED_DIR, HadoopFileSystem
from tillstar.sources.stored import STORED_SCHEMAS, read_all_columns
from tillstar.sources.table import Table
from tillstar.sources.workspace import new_work_path

# The tables that hold a warehouse's data and state.
STORED_TABLES = ("raw_sales", "dim_products", "dim_date", "fact_sales", "meta_table")
# All tables in reverse dependency order (downstream first).
TABLE_SCHEMAS = {
    "meta_table": schemas.RUN_STATE_SCHEMA,
    "fact_sales": schemas.FACT_SALES_SCHEMA,
    "stale_facts": schemas.FACT_GROUPS_SCHEMA,
    "dim_date": schemas.DIM_DATE_SCHEMA,
    "dim_products": schemas.DIM_PRODUCTS_SCHEMA,
    "product_conflicts": schemas.PRODUCT_CONFLICTS_SCHEMA,
    "product_attribute_sets": schemas.ATTRIBUTE_SETS_SCHEMA,
    "non_duplicate_sales": schemas.STAGING_SCHEMA,
    "quarantine": schemas.QUARANTINE,
    "unusable_extract_rows": schemas.SALES_EXTRACT,
    "raw_sales": schemas.WAREHOUSE_LANDING_SCHEMA,
}

# Commit metadata key for the highest id copied in from another landing table.
COPY_WATERMARK_KEY = "copied_through"


class AutoIncrementTable(Table):
    """A table that assigns each row without an ``id`` a unique one, greater than all previously written ids."""

    @property
    def max_id(self) -> int:
        return self.notes.get("max_id", 0)

    def reserve_ids_of(self, df: DataFrame) -> None:
        """Advance ``max_id`` so that generated ids cannot collide with those about to be imported from ``df``."""
        self.note({"max_id": max(self.max_id, df.agg(F.max("id")).first()[0] or 0)})

    def _arranged(self, rows: DataFrame) -> DataFrame:
        existing_id = col("id") if "id" in rows.columns else lit(None)
        # Generate ids in the write task so that retrying an upstream stage cannot produce duplicates.
        generated_id = monotonically_increasing_id() + (self.max_id + 1)
        return super()._arranged(
            rows.withColumn("id", coalesce(existing_id, generated_id))
        )

    def _noted_metrics(self) -> dict[str, Column]:
        return {"max_id": greatest(F.max("id"), lit(self.max_id))}


class DateKeySortedTable(AutoIncrementTable):
    """A table with each file sorted by ``date_key``, so hour filters can skip files and pages via Parquet statistics."""

    def _arranged(self, rows: DataFrame) -> DataFrame:
        return super()._arranged(rows.sortWithinPartitions("date_key"))


class LandingTable(DateKeySortedTable):
    """A table that derives the hourly ``date_key`` from ``event_time`` and defaults ``out_of_turn`` to false."""

    def _arranged(self, rows: DataFrame) -> DataFrame:
        flagged_df = (
            rows
            if "out_of_turn" in rows.columns
            else rows.withColumn("out_of_turn", lit(False))
        )
        return super()._arranged(flagged_df.withColumn("date_key", hour_key()))


class Warehouse:
    """The warehouse in ``folder``, with each table opened at its latest version."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        table_classes = {"raw_sales": LandingTable, "fact_sales": DateKeySortedTable}
        self.tables = {
            name: table_classes.get(name, Table)(spark, f"{folder}/{name}", schema)
            for name, schema in TABLE_SCHEMAS.items()
        }
        self.landing: LandingTable = self.tables["raw_sales"]
        self.facts: DateKeySortedTable = self.tables["fact_sales"]
        self.staging = self.tables["non_duplicate_sales"]
        self.calendar = self.tables["dim_date"]
        self.products = self.tables["dim_products"]
        self.run_state = self.tables["meta_table"]
        self.quarantine = self.tables["quarantine"]
        self.unusable_extract_rows = self.tables["unusable_extract_rows"]
        self.product_conflicts = self.tables["product_conflicts"]
        self.attribute_sets = self.tables["product_attribute_sets"]
        self.stale_facts = self.tables["stale_facts"]

    def create_missing_tables(self) -> None:
        for table in reversed(self.tables.values()):
            table.note()

    def empty_landing(self) -> None:
        """Truncate the derived attribute sets, then the landing table. The id sequence is not reset."""
        self.attribute_sets.truncate()
        self.landing.truncate()

    def copy_from(self, folder: str, *table_names: str) -> "Warehouse":
        """Populate the named tables of a new warehouse from the corresponding tables in ``folder``."""
        copy_steps = (
            partial(self._fill, name, read_all_columns(self.spark, folder, name))
            for name in table_names
        )
        run_concurrently(self.spark, *copy_steps)
        return self

    def copy_from_database(self, database: Database) -> None:
        """Import the landing table, star schema and run state from a relational database.

        Timezone-aware timestamps are converted to local time in the session time zone.
        """
        run_concurrently(
            self.spark,
            *(partial(self._fetch, database, name) for name in STORED_TABLES),
        )

    def unused_paths(self) -> list[str]:
        """List dropped tables and superseded files that a retention job can delete once they have no active readers."""
        fs = HadoopFileSystem(self.spark, self.folder)
        retired_dir = f"{self.folder}/{RETIRED_DIR}"
        paths = [
            f"{retired_dir}/{name}" for name in fs.names_matching(retired_dir, "*")
        ]
        for table in self.tables.values():
            for write_dir in fs.names_matching(table.folder, "[0-9]*-*"):
                if int(write_dir.partition("-")[0]) <= table.version.number:
                    file_names = fs.names_matching(
                        f"{table.folder}/{write_dir}", "*.parquet"
                    )
                    paths += [
                        f"{table.folder}/{write_dir}/{name}"
                        for name in file_names
                        if name not in table.version.files
                    ]
        return paths

    def _fetch(self, database: Database, name: str) -> None:
        df = database.read(
            self.spark,
            name,
            split_by=(
                "id" if isinstance(self.tables[name], AutoIncrementTable) else None
            ),
        )
        self._fill(name, df.select(STORED_SCHEMAS[name].names))

    def _fill(self, name: str, df: DataFrame) -> None:
        table = self.tables[name]
        table.replace(
            df.repartitionByRange("date_key", "id") if table is self.facts else df
        )
        if table is self.landing:
            table.note({COPY_WATERMARK_KEY: self.landing.max_id})


def drop_tables(
    spark: SparkSession, folder: str, table_names: Iterable[str] = TABLE_SCHEMAS
) -> None:
    """Drop warehouse tables, regardless of their contents, by soft-deleting their directories.

    In the default order, an interruption never leaves a watermark ahead of its data or a fact without its dimensions.
    """
    fs = HadoopFileSystem(spark, folder)
    for name in table_names:
        fs.retire(f"{folder}/{name}")


def trial_warehouse(
    spark: SparkSession, data_dir: str, target: str | None, *copied: str
) -> Warehouse:
    """Open the output warehouse for a job that reads ``data_dir``, in ``target`` or a new directory by default.

    Tables named in ``copied`` are initialized as fresh deep copies, independent of the source files.
    """
    warehouse_dir = target or new_work_path(spark, "warehouse")
    if not copied:
        return Warehouse(spark, warehouse_dir)
    if HadoopFileSystem(spark, warehouse_dir).absolute(
        warehouse_dir
    ) == HadoopFileSystem(spark, data_dir).absolute(data_dir):
        raise ValueError(f"{warehouse_dir} cannot be a copy of itself")
    drop_tables(
        spark,
        warehouse_dir,
        ["product_attribute_sets", *copied] if "raw_sales" in copied else copied,
    )
    return Warehouse(spark, warehouse_dir).copy_from(data_dir, *copied)
