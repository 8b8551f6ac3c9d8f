"""Read and write documents as JSON Lines: UTF-8 text files with one JSON object per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace

# Matches the type wrappers around ids and numbers in Extended JSON, MongoDB's export format.
_EXTENDED_JSON_SCALAR_PATTERN = r'\{\s*"\$(?:oid|numberInt|numberLong|numberDouble|numberDecimal)"\s*:\s*("[^"\\]*")\s*\}'


def write_json_lines(documents_df: DataFrame, folder: str) -> None:
    """Write one ``body`` per line to a new directory, one file per task. Line breaks are replaced with spaces."""
    documents_df.select(regexp_replace("body", r"\r\n|[\r\n]", " ")).write.text(folder)


def read_json_lines(
    spark: SparkSession, folder: str, *, extended_json: bool = False
) -> DataFrame:
    """Read each line into a ``body`` column. Lines are left unparsed, so a malformed record cannot affect others.

    Validation later extracts the document id from the ``_id`` key. With ``extended_json``, values such as
    ``{"$oid": "..."}`` and ``{"$numberLong": "..."}`` are unwrapped first.
    """
    lines_df = spark.read.text(folder, recursiveFileLookup=True)
    body = (
        regexp_replace("value", _EXTENDED_JSON_SCALAR_PATTERN, "$1")
        if extended_json
        else col("value")
    )
    return lines_df.select(body.alias("body"))
