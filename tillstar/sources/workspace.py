"""Materialize intermediate results to the cluster's shared directory so they survive executor loss."""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tillstar.sources.files import HadoopFileSystem
from tillstar.sources.literals import no_rows


@dataclass(frozen=True)
class MaterializedResult:
    """A materialized DataFrame and the metrics collected while writing it."""

    read_back: Callable[[], DataFrame]
    metrics: dict[str, Any]

    @cached_property
    def rows(self) -> DataFrame:
        """The written rows. File listing is deferred until first access."""
        return self.read_back()

    @property
    def row_count(self) -> int:
        return self.metrics["row_count"]


# A callable with the same signature as :func:`save`.
Materializer = Callable[..., MaterializedResult]


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillstar-"))
    return sc.getCheckpointDir()


def new_work_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid4().hex}"


def observed(rows: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects ``row_count`` and the given aggregates during the next write.

    Apply this as the last step before the write so that retried tasks are counted only once.
    """
    observation = Observation()
    metric_cols = (metric.alias(name) for name, metric in metrics.items())
    return (
        rows.observe(observation, count("*").alias("row_count"), *metric_cols),
        observation,
    )


def save(rows: DataFrame, **metrics: Column) -> MaterializedResult:
    """Materialize a DataFrame to Parquet and truncate its lineage.

    Spark has size statistics for the result, so joins broadcast it only when it is small and can otherwise split
    skewed partitions. The files are not deleted, because lazily evaluated results still read from them.
    """
    return _save(
        rows.sparkSession, get_shared_folder(rows.sparkSession), rows, **metrics
    )


def scratch_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Create a temporary directory under the shared directory and delete it on exit."""
    parent = get_shared_folder(spark)
    return HadoopFileSystem(spark, parent).temporary_folder(parent)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer like :func:`save` whose results are read back using ``spark`` and deleted on exit."""
    with scratch_folder(spark) as scratch_dir:
        yield partial(_save, spark, scratch_dir)


@contextmanager
def saved_briefly(
    spark: SparkSession, rows: DataFrame, **metrics: Column
) -> Iterator[MaterializedResult]:
    """Temporarily materialize a DataFrame in a dedicated :func:`scratch_space`."""
    with scratch_space(spark) as materialize:
        yield materialize(rows, **metrics)


def _save(
    spark: SparkSession, parent: str, rows: DataFrame, /, **metrics: Column
) -> MaterializedResult:
    output_dir = f"{parent}/saved-{uuid4().hex}"
    observed_df, observation = observed(rows, **metrics)
    observed_df.write.parquet(output_dir, compression="zstd")
    metric_values = observation.get
    if metric_values["row_count"] == 0:
        return MaterializedResult(partial(no_rows, spark, rows.schema), metric_values)
    return MaterializedResult(
        partial(spark.read.schema(rows.schema).parquet, output_dir), metric_values
    )
