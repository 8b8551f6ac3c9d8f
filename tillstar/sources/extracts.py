"""Readers for flat order-line extracts from other sales channels, with the eight sale fields as columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstar.schemas import SALES_EXTRACT


def read_parquet_extract(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SALES_EXTRACT).parquet(path)


def read_csv_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with one record per line. Columns may be in any order, but all files must have the same header.

    Empty fields are read as null, and timestamps may end in ' UTC'. An unparseable value fails the job that reads it.
    """
    raw_df = spark.read.csv(
        path, header=True, enforceSchema=False, escape='"', mode="FAILFAST"
    )
    return raw_df.select(
        *(col(column.name).cast(column.dataType) for column in SALES_EXTRACT)
    )
