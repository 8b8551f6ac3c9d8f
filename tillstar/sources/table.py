"""Versioned Parquet tables with atomic commits.

Spark cannot overwrite a directory it is reading from, and an interrupted overwrite or append leaves partial data.
Each write therefore goes to a new directory and is committed by listing its files in a small version manifest:

    fact_sales/_versions/00000002.json
    fact_sales/00000001-5f0c9a1e/part-...parquet
    fact_sales/00000002-b77d03c4/part-...parquet

Files are immutable, which gives readers snapshot isolation. Concurrent writers to a table are not supported.
"""

import json
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tillstar.schemas import TEXT
from tillstar.sources.files import HadoopFileSystem
from tillstar.sources.literals import no_rows
from tillstar.sources.workspace import MaterializedResult, observed

CommitMetadata = Mapping[str, Any] | None


@dataclass(frozen=True)
class TableVersion:
    """The manifest for one table version.

    Attributes:
        files: Mapping from each data file name to its directory.
        notes: Commit metadata tracking a writer's progress, committed atomically with the data.
        mixed_folders: Directories that also contain superseded files, so their active files must be read by path.
    """

    schema: dict
    number: int = 0
    files: dict[str, str] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    mixed_folders: list[str] = field(default_factory=list)


class Table:
    """The table in ``folder``, opened at its latest version. A new table requires a ``schema`` and starts empty."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType | None = None
    ):
        self.spark = spark
        self.folder = folder
        self._files = HadoopFileSystem(spark, folder)
        latest_manifest = self._files.last_name_matching(
            f"{folder}/_versions", "*.json"
        )
        if latest_manifest:
            self.version = TableVersion(
                **json.loads(
                    self._files.read_text(f"{folder}/_versions/{latest_manifest}")
                )
            )
        elif schema is not None:
            self.version = TableVersion(schema.jsonValue())
        else:
            raise FileNotFoundError(f"no table in {folder}")
        self.schema = StructType.fromJson(self.version.schema)
        if schema is not None and schema.simpleString() != self.schema.simpleString():
            raise ValueError(
                f"{folder} holds {self.schema.simpleString()}, not {schema.simpleString()}"
            )

    @property
    def notes(self) -> dict[str, Any]:
        return self.version.notes

    def is_empty(self) -> bool:
        return not self.version.files

    def read(self, files: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given data files."""
        dir_by_file = self.version.files
        mixed_dirs = set(self.version.mixed_folders)
        if files is not None:
            return self._read(
                {f"{dir_by_file[name]}/{name}" for name in files}, self.schema
            )
        return self._read(
            {
                f"{subdir}/{name}" if subdir in mixed_dirs else subdir
                for name, subdir in dir_by_file.items()
            },
            self.schema,
        )

    def read_with_file(self) -> DataFrame:
        """Read the table with an extra ``file`` column containing each row's source file name."""
        file_name = (
            lit(None).cast(TEXT) if self.is_empty() else col("_metadata.file_name")
        )
        return self.read().withColumn("file", file_name)

    def append(
        self, rows: DataFrame, metadata: CommitMetadata = None, **metrics: Column
    ) -> MaterializedResult:
        """Append rows and return the materialized result."""
        return self.replace(rows, metadata, files=[], **metrics)

    def replace(
        self,
        rows: DataFrame,
        metadata: CommitMetadata = None,
        *,
        files: Collection[str] | None = None,
        **metrics: Column,
    ) -> MaterializedResult:
        """Overwrite the whole table, or only the given data files, and return the newly written rows.

        Columns outside the table schema are also written, but are only visible in the returned result.
        """
        write_dir = f"{self.version.number + 1:08d}-{uuid4().hex[:8]}"
        prepared_df = self._arranged(rows)
        commit_metrics = self._noted_metrics()
        observed_df, observation = observed(prepared_df, **metrics, **commit_metrics)
        observed_df.write.parquet(f"{self.folder}/{write_dir}")

        metric_values = observation.get
        file_names = (
            self._files.names_matching(f"{self.folder}/{write_dir}", "*.parquet")
            if metric_values["row_count"]
            else []
        )
        added_files = dict.fromkeys(file_names, write_dir)
        removed_files = set(self.version.files if files is None else files)
        retained_files = {
            name: subdir
            for name, subdir in self.version.files.items()
            if name not in removed_files
        }
        self._publish(
            retained_files | added_files,
            {
                **(metadata or {}),
                **{name: metric_values[name] for name in commit_metrics},
            },
        )
        return MaterializedResult(
            partial(self._read, set(added_files.values()), prepared_df.schema),
            metric_values,
        )

    def truncate(self) -> None:
        self._publish({}, None)

    def note(self, metadata: CommitMetadata = None) -> None:
        """Commit metadata without changing any data. Creates the table if it does not exist."""
        self._publish(self.version.files, metadata)

    def _arranged(self, rows: DataFrame) -> DataFrame:
        cast_exprs = [
            f"CAST(`{column.name}` AS {column.dataType.simpleString()})"
            for column in self.schema
        ]
        return rows.selectExpr(
            *cast_exprs,
            *(f"`{name}`" for name in rows.columns if name not in self.schema.names),
        )

    def _noted_metrics(self) -> dict[str, Column]:
        return {}

    def _publish(self, files: dict[str, str], metadata: CommitMetadata) -> None:
        previous = self.version
        mixed_dirs = {
            *previous.mixed_folders,
            *(subdir for name, subdir in previous.files.items() if name not in files),
        } & {*files.values()}
        version = TableVersion(
            previous.schema,
            previous.number + 1,
            files,
            {**previous.notes, **(metadata or {})},
            sorted(mixed_dirs),
        )
        if previous.number == 0 or (version.files, version.notes) != (
            previous.files,
            previous.notes,
        ):
            self._files.create_text(
                f"{self.folder}/_versions/{version.number:08d}.json",
                json.dumps(asdict(version)),
            )
            self.version = version

    def _read(self, paths: Collection[str], schema: StructType) -> DataFrame:
        full_paths = [f"{self.folder}/{path}" for path in sorted(paths)]
        return (
            self.spark.read.schema(schema).parquet(*full_paths)
            if paths
            else no_rows(self.spark, schema)
        )
