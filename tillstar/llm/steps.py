"""Shared utilities for multi-step operators: scratch space, size-checked broadcasts and file access from tasks."""

import os
import pickle
import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from urllib.parse import urlparse

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, struct

from tillstar.session import changed_settings
from tillstar.sources.workspace import Materializer, MaterializedResult, scratch_space

MAX_BROADCAST_BYTES = 64 * 2**20
# Estimated size of a row with a few numeric columns in a join's hash table.
ROW_BYTES = 128

# Send text to Python in small Arrow batches, and clean up a step's shuffle files as soon as its output is written.
STEP_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


@contextmanager
def working_space(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a scratch-space materializer for intermediate results, with :data:`STEP_SETTINGS` applied."""
    with changed_settings(spark, STEP_SETTINGS), scratch_space(spark) as materialize:
        yield materialize


def broadcast_if_small(result: MaterializedResult) -> DataFrame:
    """Add a broadcast hint if the estimated size is within the limit; otherwise leave the rows to a shuffle join.

    The estimate assumes narrow rows. A variable-width column's total size must be saved as the ``list_bytes`` metric.
    """
    estimated_bytes = result.row_count * ROW_BYTES + (
        result.metrics.get("list_bytes") or 0
    )
    return (
        broadcast(result.rows)
        if estimated_bytes <= MAX_BROADCAST_BYTES
        else result.rows
    )


def wrap_in_struct(rows: DataFrame) -> DataFrame:
    """Wrap all columns in a struct named ``row`` to avoid name collisions with an operator's own columns."""
    return rows.select(struct("*").alias("row"))


def resolve_file_system(location: str) -> tuple[FileSystem, str]:
    """Resolve a path or URI to an Arrow file system and a path within it. Hadoop's ``s3a`` maps to Arrow's ``s3``."""
    if urlparse(location).scheme:
        return FileSystem.from_uri(re.sub("^s3a:", "s3:", location))
    return LocalFileSystem(), os.path.abspath(location)


class CachedBroadcast:
    """A broadcast value of bounded size that each worker deserializes once and reuses across tasks."""

    def __init__(self, spark: SparkSession, value: Any):
        self._broadcast = spark.sparkContext.broadcast(_PickleByValue(value))

    @property
    def value(self) -> Any:
        return self._broadcast.value


class _PickleByValue:
    """A wrapper that serializes its value with cloudpickle.

    Broadcasts use plain pickle, which would require this package's classes to be importable on the executors.
    """

    def __init__(self, value: Any):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)
