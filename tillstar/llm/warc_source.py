"""A Spark data source for WARC archives::

    responses_df = read_warc(spark, folder, where="record_type = 'response' AND target_uri LIKE 'https://%'")
    responses_df.write.format("warc").mode("append").save(other_folder)

Each row is one record. ``http_head`` and ``payload`` come from its content block, ``headers`` maps all its lowercase
header names to their values, and ``file`` is the source file path. Every other column maps to one header: those in
:data:`HEADER_NAMES`, or any string or bigint column of a custom schema, such as ``warc_ip_address`` for
``WARC-IP-Address``. The value is null if the header is missing or, for a bigint column, is not a valid integer.

Filters on header columns are pushed down and evaluated before the block is read, and blocks are never read if the
schema has no block columns. The path can be a file or a folder, and Arrow must resolve it identically on every node.

Read options: ``partition_bytes``, the size limit for packing files into one partition, and ``skip_damaged``, which
keeps the complete records read before any corruption and continues with the next file. Write options: ``compression``
(``gzip`` or ``none``) and ``file_bytes``, the size at which a task rolls over to a new file.
"""

import io
import operator
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from itertools import chain
from typing import Any, BinaryIO
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql.functions import array, inline, struct
from pyspark.sql.types import LongType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tillstar.llm.arrays import Batches
from tillstar.llm.steps import resolve_file_system
from tillstar.llm.warc_records import (
    CorruptArchiveError,
    GzipMemberReader,
    compress_record,
    format_record,
    read_records,
)

# Standard headers included in the default schema, keyed by column name.
HEADER_NAMES = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "content_type": "Content-Type",
}
BLOCK_COLUMNS = ("http_head", "payload")
OTHER_COLUMNS = ("headers", "file", *BLOCK_COLUMNS)
SUFFIXES = {"none": ".warc", "gzip": ".warc.gz"}

DEFAULT_FILE_BYTES = 128 * 2**20
# Estimated cost of opening a file, expressed in bytes read.
OPEN_COST_BYTES = 4 * 2**20
BUFFER_BYTES = 2**18
# Number of bytes to decompress at a time when scanning for headers.
HEADER_BYTES = 1024
BATCH_BYTES, BATCH_ROWS = 8 * 2**20, 4096

COMPARISONS: dict[type, Callable[[Any, Any], bool]] = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}


def register_warc(spark: SparkSession) -> None:
    """Register the ``warc`` format with the session and enable filter pushdown for Python data sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str = "true",
    schema: str | None = None,
    **options: str,
) -> DataFrame:
    """Read the records matching ``where``, pushing header filters down to the source.

    Spark 4.1 reuses the filters it last pushed into a Python source for every other query on the same ``load``, which
    would silently drop rows. The source therefore accepts filters only when the ``pushdown`` option is set. This
    function calls ``load`` each time and ends with a generator expression that blocks pushdown of later filters.
    By default, files are packed into partitions of up to the session's ``spark.sql.files.maxPartitionBytes``.
    """
    register_warc(spark)
    defaults = {
        "pushdown": "true",
        "partition_bytes": spark._jconf.filesMaxPartitionBytes(),
    }
    records_df = spark.read.load(path, "warc", schema, **(defaults | options)).where(
        where
    )
    return records_df.select(inline(array(struct("*"))))


class WarcSource(ds.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        string_fields = ", ".join(
            f"{column} string" for column in ("file", *HEADER_NAMES)
        )
        return f"{string_fields}, content_length long, headers map<string, string>, http_head binary, payload binary"

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("archives are only ever added to; use the mode 'append'")
        return WarcWriter(self.options)


class WarcReader(ds.DataSourceReader):
    def __init__(self, schema: StructType, options: dict[str, str]):
        self._schema = to_arrow_schema(schema)
        self._location = options["path"]
        self._partition_bytes = int(options.get("partition_bytes", DEFAULT_FILE_BYTES))
        self._skip_damaged = options.get("skip_damaged", "false").lower() == "true"
        self._takes_conditions = options.get("pushdown", "false").lower() == "true"
        self._header_of = {
            name: _header_name(name).lower()
            for name in schema.names
            if name not in OTHER_COLUMNS
        }
        self._numeric = {field.name for field in schema if field.dataType == LongType()}
        self._conditions: list[ds.Filter] = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        self._conditions = [
            condition for condition in filters if self._can_decide(condition)
        ]
        return [condition for condition in filters if not self._can_decide(condition)]

    def partitions(self) -> list[ds.InputPartition]:
        """Pack files into partitions, largest first.

        Files are never split, because payload bytes may look like the start of a record.
        """
        file_groups, group_bytes = [[]], 0
        for file in sorted(self._files(), key=lambda file: (-file.size, file.path)):
            if file_groups[-1] and group_bytes + file.size > self._partition_bytes:
                file_groups.append([])
                group_bytes = 0
            file_groups[-1].append(file.path)
            group_bytes += file.size + OPEN_COST_BYTES
        return [ds.InputPartition(paths) for paths in file_groups]

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, payload_bytes = [], 0
        for row in chain.from_iterable(map(self._rows_or_fault, partition.value)):
            rows.append(row)
            payload_bytes += len(row.get("payload", b""))
            if payload_bytes >= BATCH_BYTES or len(rows) >= BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, payload_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _files(self) -> list[FileInfo]:
        fs, path = resolve_file_system(self._location)
        if (path_info := fs.get_file_info(path)).type == FileType.File:
            return [path_info]
        entries = fs.get_file_info(FileSelector(path, recursive=True))
        return [
            file
            for file in entries
            if file.is_file and file.path.endswith(tuple(SUFFIXES.values()))
        ]

    @contextmanager
    def _open(self, path: str) -> Iterator[BinaryIO]:
        fs, _ = resolve_file_system(self._location)
        with io.BufferedReader(fs.open_input_file(path), BUFFER_BYTES) as stream:
            yield (
                io.BufferedReader(GzipMemberReader(stream), HEADER_BYTES)
                if path.endswith(".gz")
                else stream
            )

    def _rows_or_fault(self, path: str) -> Iterator[dict[str, Any]]:
        try:
            yield from self._rows(path)
        except CorruptArchiveError as error:
            if not self._skip_damaged:
                raise CorruptArchiveError(f"{path}: {error}") from error

    def _rows(self, path: str) -> Iterator[dict[str, Any]]:
        needs_block = any(column in self._schema.names for column in BLOCK_COLUMNS)
        with self._open(path) as stream:
            for record in read_records(stream):
                row = {
                    column: record.headers.get(header)
                    for column, header in self._header_of.items()
                }
                row.update(
                    (column, _parse_long(row[column])) for column in self._numeric
                )
                if all(
                    _evaluate_filter(condition, row) for condition in self._conditions
                ):
                    if needs_block:
                        row["http_head"], row["payload"] = record.content()
                    record.finish()
                    yield row | {"headers": record.headers, "file": path}

    def _can_decide(self, condition: ds.Filter) -> bool:
        if isinstance(condition, ds.Not):
            return self._can_decide(condition.child)
        is_supported = isinstance(
            condition, (*COMPARISONS, ds.In, ds.EqualNullSafe, ds.IsNull, ds.IsNotNull)
        )
        return (
            self._takes_conditions
            and is_supported
            and condition.attribute[0] in self._header_of
        )


@dataclass
class PendingFiles(ds.WriterCommitMessage):
    """Temporary files written by one task. Readers ignore them until the commit renames them to their final suffix."""

    paths: list[str]


class WarcWriter(ds.DataSourceArrowWriter):
    """A writer for WARC archives. Each task writes its own files, and only one attempt per task is committed."""

    def __init__(self, options: dict[str, str]):
        self._location = options["path"]
        self._suffix = SUFFIXES[options.get("compression", "gzip")]
        self._file_bytes = int(options.get("file_bytes", DEFAULT_FILE_BYTES))

    def write(self, iterator: Batches) -> PendingFiles:
        fs, folder = resolve_file_system(self._location)
        fs.create_dir(folder)
        slices = (
            batch.slice(start, 256)
            for batch in iterator
            for start in range(0, len(batch), 256)
        )
        records = (
            self._encode(row)
            for batch_slice in slices
            for row in batch_slice.to_pylist()
        )
        temp_paths = []
        for first_record in records:
            temp_paths.append(f"{folder}/part-{uuid4().hex}.open")
            with fs.open_output_stream(temp_paths[-1], buffer_size=2**20) as stream:
                bytes_written = stream.write(first_record)
                while bytes_written < self._file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += stream.write(record)
        return PendingFiles(temp_paths)

    def commit(self, messages: list[PendingFiles]) -> None:
        fs, folder = resolve_file_system(self._location)
        fs.create_dir(folder)
        for temp_path in chain.from_iterable(message.paths for message in messages):
            fs.move(temp_path, temp_path.removesuffix(".open") + self._suffix)

    def abort(self, messages: list[PendingFiles | None]) -> None:
        fs, _ = resolve_file_system(self._location)
        for temp_path in chain.from_iterable(
            message.paths for message in messages if message
        ):
            with suppress(FileNotFoundError):
                fs.delete_file(temp_path)

    def _encode(self, row: dict[str, Any]) -> bytes:
        """Serialize a row. Columns override matching ``headers`` entries, and Content-Length is always recomputed."""
        column_headers = [
            (_header_name(column), value)
            for column, value in row.items()
            if column not in OTHER_COLUMNS
        ]
        headers = {
            name.lower(): (name, value)
            for name, value in [*(row.get("headers") or []), *column_headers]
        }
        headers.pop("content-length", None)
        record = format_record(
            dict(headers.values()), row.get("http_head"), row.get("payload")
        )
        return compress_record(record) if self._suffix.endswith(".gz") else record


def _header_name(column: str) -> str:
    return HEADER_NAMES.get(column) or column.replace("_", "-").title()


def _parse_long(text: str | None) -> int | None:
    is_integer = (
        text is not None and len(text) <= 20 and text.removeprefix("-").isdecimal()
    )
    return int(text) if is_integer and -(2**63) <= int(text) < 2**63 else None


def _evaluate_filter(condition: ds.Filter, row: dict[str, Any]) -> bool | None:
    """Evaluate a filter on a row using SQL three-valued logic, where a comparison with null returns ``None``."""
    if isinstance(condition, ds.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    match condition:
        case ds.IsNull():
            return value is None
        case ds.IsNotNull():
            return value is not None
        case ds.EqualNullSafe():
            return value == condition.value
        case _ if value is None or condition.value is None:
            return None
        case ds.In():
            return value in condition.value or (
                None if None in condition.value else False
            )
    return COMPARISONS[type(condition)](value, condition.value)
