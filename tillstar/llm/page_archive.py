"""Write and index WARC archives of web pages, with payload deduplication."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    isnotnull,
    length,
    lit,
    md5,
    regexp_replace,
    sha2,
    when,
)

from tillstar.llm.steps import broadcast_if_small, working_space
from tillstar.llm.warc_source import read_warc, register_warc
from tillstar.sources.files import HadoopFileSystem
from tillstar.sources.workspace import save

# Below this payload size, a revisit record saves no space.
MIN_REVISIT_BYTES = 100

# The standard WARC profile URI for revisit records with an identical payload.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"
HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)


def write_pages(
    pages: DataFrame, path: str, captured_at: datetime | None = None, **options: str
) -> None:
    """Append one WARC record per row of ``page_id``, ``url`` and ``html`` to a directory accessible to all executors.

    The payload is the UTF-8 encoded HTML, or empty for null. Among pages with identical payloads of at least
    :data:`MIN_REVISIT_BYTES`, those with the smallest id (nulls last) become response records and the rest become
    revisit records. The header for a null id or URL is omitted. ``options`` are passed to the ``warc`` data source.
    """
    spark = pages.sparkSession
    register_warc(spark)
    payload = coalesce("html", lit("")).cast("binary")
    hashed_pages = pages.select(
        "page_id", "url", payload.alias("payload"), sha2(payload, 256).alias("digest")
    )
    with working_space(spark) as materialize:
        large_pages = hashed_pages.filter(length("payload") >= MIN_REVISIT_BYTES)
        digests = large_pages.groupBy("digest").agg(
            F.min("page_id").alias("first_id"), count("*").alias("pages")
        )
        duplicate_digests = materialize(digests.filter(col("pages") > 1).drop("pages"))
        is_revisit = isnotnull("first_id") & ~col("page_id").eqNullSafe(col("first_id"))
        records = hashed_pages.join(
            broadcast_if_small(duplicate_digests), "digest", "left"
        ).select(
            when(is_revisit, "revisit").otherwise("response").alias("record_type"),
            _record_id("page_id").alias("record_id"),
            lit(
                f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
            ).alias("date"),
            col("url").alias("target_uri"),
            concat(lit("sha256:"), "digest").alias("payload_digest"),
            when(is_revisit, _record_id("first_id")).alias("refers_to"),
            when(is_revisit, IDENTICAL_PAYLOAD_PROFILE).alias("profile"),
            "page_id",
            lit(HTTP_RESPONSE_CONTENT_TYPE).alias("content_type"),
            format_string(HTTP_HEAD, length("payload"))
            .cast("binary")
            .alias("http_head"),
            when(~is_revisit, col("payload")).alias("payload"),
        )
        records.write.format("warc").options(**options).mode("append").save(
            HadoopFileSystem(spark, path).absolute(path)
        )


def index_pages(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Return one row per record written by :func:`write_pages`, reading only the archives.

    ``payload_bytes`` and the SHA-256 ``payload_digest`` are computed from the stored payload. A revisit uses the payload
    of the response whose ``page_id`` is in ``refers_to``. All three are null if that response is not under ``path``.
    """
    location = HadoopFileSystem(spark, path).absolute(path)

    def read_records(record_type: str, columns: str) -> DataFrame:
        schema = f"page_id long, record_type string, {columns}"
        return read_warc(
            spark, location, col("record_type") == record_type, schema, **options
        )

    metadata = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha2("payload", 256),
    }
    responses = save(
        read_records("response", "record_id string, payload binary")
        .withColumns(metadata)
        .drop("payload")
    ).rows
    originals = responses.select(
        "record_id", col("page_id").alias("original"), *metadata
    ).distinct()
    revisits = read_records("revisit", "refers_to string").withColumnRenamed(
        "refers_to", "record_id"
    )
    resolved = revisits.join(save(originals).rows, "record_id", "left")
    all_records = responses.unionByName(resolved, allowMissingColumns=True)
    return all_records.select(
        "page_id", *metadata, "record_type", col("original").alias("refers_to")
    )


def _record_id(id_column: str) -> Column:
    """Build a name-based UUID, so a revisit can derive its response's record id without a lookup."""
    hex_digest = md5(concat_ws(" ", id_column, "digest"))
    return regexp_replace(
        hex_digest, "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
