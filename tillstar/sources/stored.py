"""Readers for job input tables."""

from pyspark.sql import DataFrame, SparkSession

from tillstar import schemas
from tillstar.sources.files import HadoopFileSystem
from tillstar.sources.table import Table

STORED_SCHEMAS = {
    "sale_documents": schemas.SALE_DOCUMENTS,
    "document_edits": schemas.DOCUMENT_EDITS,
    "sales_extract": schemas.SALES_EXTRACT,
    "raw_sales": schemas.LANDING_SCHEMA,
    "meta_table": schemas.RUN_STATE_SCHEMA,
    "dim_date": schemas.DIM_DATE_SCHEMA,
    "dim_products": schemas.DIM_PRODUCTS_SCHEMA,
    "dim_products_v1": schemas.COMPOSITE_PRODUCTS_SCHEMA,
    "fact_sales": schemas.NARROW_FACT_SALES_SCHEMA,
}


def table_exists(spark: SparkSession, data_dir: str, name: str) -> bool:
    return HadoopFileSystem(spark, data_dir).exists(
        _resolve_table_path(spark, data_dir, name)
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a directory of ``<name>.parquet`` tables or from a warehouse written by a load."""
    return read_all_columns(spark, data_dir, name).select(STORED_SCHEMAS[name].names)


def read_all_columns(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like :func:`read_table`, but include warehouse-only columns, such as the landing table's hour key."""
    path = _resolve_table_path(spark, data_dir, name)
    if path.endswith(".parquet"):
        return spark.read.schema(STORED_SCHEMAS[name]).parquet(path)
    return Table(spark, path).read()


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_documents(
    spark: SparkSession, data_dir: str, source_path: str | None = None
) -> DataFrame:
    """Read documents from the Parquet files at ``source_path``, defaulting to those in ``data_dir``."""
    return read_document_files(
        spark, source_path or f"{data_dir}/sale_documents.parquet"
    )


def read_document_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``mongo_id`` and ``body`` columns from Parquet files."""
    # Infer the schema to fail fast on missing columns. An explicit schema would make those rows look malformed instead.
    return spark.read.parquet(path).select(schemas.SALE_DOCUMENTS.names)


def read_edit_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the source's edit log (``edit_id``, ``mongo_id`` and ``body``) from Parquet files."""
    return spark.read.parquet(path).select(schemas.DOCUMENT_EDITS.names)


def _resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    parquet_path = f"{data_dir}/{name}.parquet"
    return (
        parquet_path
        if HadoopFileSystem(spark, data_dir).exists(parquet_path)
        else f"{data_dir}/{name}"
    )
