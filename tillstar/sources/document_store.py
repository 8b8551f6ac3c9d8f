"""Read source documents from a MongoDB collection. Requires version 10 of the MongoDB Spark connector."""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillstar.schemas import SALE_DOCUMENTS


def read_collection(
    spark: SparkSession, options: Mapping[str, str], after_id: str | None = None
) -> DataFrame:
    """Read documents as ``mongo_id`` and ``body``, optionally filtered to ids greater than ``after_id``.

    ``options`` holds connector options, such as ``connection.uri``, ``database`` and ``collection``. The ``_id`` filter
    is pushed down to MongoDB, so a daily load uses the index instead of a full collection scan. Reading each document
    into a string column yields JSON text, which preserves the distinction between a missing key and a null.
    """
    filter_stages = (
        [{"$match": {"_id": {"$gt": {"$oid": after_id}}}}] if after_id else []
    )
    project_stage = {"$project": {"mongo_id": {"$toString": "$_id"}, "body": "$$ROOT"}}
    reader = spark.read.format("mongodb").schema(SALE_DOCUMENTS).options(**options)
    return reader.option(
        "aggregation.pipeline", json.dumps([*filter_stages, project_stage])
    ).load()
