import gzip
import random
from hashlib import sha256

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import datasource as ds

from tests.llm.support import create_partitioned_df, with_conflicting_columns
from tests.support.compare import to_multiset, rows_of
from tillstar.llm.page_archive import index_pages, write_pages
from tillstar.llm.warc_records import (
    CorruptArchiveError,
    GzipMemberReader,
    Record,
    compress_record,
    format_record,
)
from tillstar.llm.warc_source import WarcReader, read_warc
from tillstar.schemas import BIGINT, TEXT, schema_of

PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
HEADER_COLUMNS = {"record_type": TEXT, "target_uri": TEXT, "page_id": BIGINT}

# Hand-written synthetic records that mimic another crawler's output.
CHUNKED_RESPONSE = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n3\r\nabc\r\n2;x=y\r\nde\r\n0\r\n\r\n"
RECORDS = [
    b"WARC/1.0\r\nwarc-type:warcinfo\r\nContent-Length: 4\r\n\r\ninfo\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: https://a.example/\r\nContent-Type: application/http;\r\n"
    b"\tmsgtype=response\r\nPage-Id: 7\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
    % (len(CHUNKED_RESPONSE), CHUNKED_RESPONSE),
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: http://b.example/\r\nPage-Id: x\r\nContent-Length: 0\r\n"
    b"\r\n\r\n\r\n",
]


def read_directly(archive_dir, *filters, payload=True, **options):
    schema = schema_of(**HEADER_COLUMNS)
    options |= {"path": str(archive_dir), "pushdown": "true"}
    reader = WarcReader(schema.add("payload", "binary") if payload else schema, options)
    assert list(reader.pushFilters(list(filters))) == []
    batches = [
        batch for partition in reader.partitions() for batch in reader.read(partition)
    ]
    return [tuple(row.values()) for batch in batches for row in batch.to_pylist()]


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_pages_round_trip_with_deduplicated_payloads(spark, tmp_path, compression):
    warc_like_html = b"".join(RECORDS).decode()
    htmls = [
        None,
        "",
        "é" * 50,
        "é" * 50,
        "y" * 99,
        "y" * 99,
        warc_like_html,
        "z" * 3_000_000,
        "é" * 50,
    ]
    pages = [
        (page_id, f"https://made-up.example/{page_id}\r\nWARC-Type: revisit", html)
        for page_id, html in enumerate(htmls)
    ]
    pages += [pages[2], (None, None, "é" * 50)]
    pages_df = with_conflicting_columns(
        create_partitioned_df(spark, pages, PAGES_SCHEMA),
        "digest",
        "payload",
        "first_id",
    )
    write_pages(pages_df, str(tmp_path), compression=compression, file_bytes="1000")

    def make_expected_row(page_id, html):
        payload = (html or "").encode()
        type_and_ref = ("revisit", 2) if page_id in (3, 8, None) else ("response", None)
        return page_id, len(payload), sha256(payload).hexdigest(), *type_and_ref

    assert rows_of(index_pages(spark, str(tmp_path))) == to_multiset(
        make_expected_row(page_id, html) for page_id, _, html in pages
    )
    assert len(list(tmp_path.iterdir())) > 3
    stored_payloads = {
        page_id: payload for _, _, page_id, payload in read_directly(tmp_path)
    }
    assert (stored_payloads[6], stored_payloads[3]) == (warc_like_html.encode(), b"")


def test_empty_input_writes_no_records(spark, tmp_path):
    write_pages(create_partitioned_df(spark, [], PAGES_SCHEMA), str(tmp_path / "new"))
    assert index_pages(spark, str(tmp_path / "new")).count() == 0


def test_header_filters_are_pushed_down_without_leaking_across_queries(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, RECORDS)))
    filtered_df = read_warc(
        spark,
        str(tmp_path),
        "record_type IN ('response', 'resource') AND NOT target_uri LIKE 'http:%'",
    )
    assert "Filter " not in filtered_df._jdf.queryExecution().executedPlan().toString()
    (row,) = filtered_df.collect()
    assert (row.payload, row.headers["content-type"]) == (
        b"abcde",
        "application/http; msgtype=response",
    )
    for records_df in (
        read_warc(spark, str(tmp_path)),
        spark.read.format("warc").load(str(tmp_path)),
    ):
        assert records_df.filter("record_type = 'resource'").count() == 1
        assert (
            records_df.filter("length(payload) = 4 OR content_length = 0").count() == 2
        )

    (tmp_path / "b.warc").write_bytes(b"made up, and no archive")
    with pytest.raises(PythonException, match="b.warc"):
        spark.read.format("warc").load(str(tmp_path)).collect()


@pytest.mark.parametrize(
    "condition, types",
    [
        (ds.EqualTo(("record_type",), "response"), ["response"]),
        (ds.Not(ds.StringContains(("target_uri",), "a.ex")), ["resource"]),
        (ds.Not(ds.EqualNullSafe(("page_id",), 7)), ["warcinfo", "resource"]),
        (ds.Not(ds.In(("record_type",), ("response", None))), []),
        (ds.GreaterThanOrEqual(("page_id",), 7), ["response"]),
        (ds.IsNull(("target_uri",)), ["warcinfo"]),
    ],
)
def test_decodes_payloads_only_for_matching_records(
    tmp_path, monkeypatch, condition, types
):
    (tmp_path / "a.warc").write_bytes(b"".join(RECORDS))
    decoded_types = []
    original_content = Record.content
    monkeypatch.setattr(
        Record,
        "content",
        lambda self: decoded_types.append(self.headers["warc-type"])
        or original_content(self),
    )
    assert [
        row[0] for row in read_directly(tmp_path, condition, payload=False)
    ] == types
    assert decoded_types == []
    assert (
        [row[0] for row in read_directly(tmp_path, condition)] == decoded_types == types
    )


@pytest.mark.parametrize("compress", [compress_record, gzip.compress])
def test_skipped_payloads_are_decompressed_only_when_member_length_is_unknown(
    tmp_path, monkeypatch, compress
):
    sizes = [*range(900, 1100), 500_000, 0]
    records = [
        format_record({"Page-Id": size}, None, random.Random(size).randbytes(size))
        for size in sizes
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(compress, records)))
    assert gzip.decompress((tmp_path / "a.warc.gz").read_bytes()) == b"".join(records)

    decompressed_sizes = []
    original_readinto = GzipMemberReader.readinto
    monkeypatch.setattr(
        GzipMemberReader,
        "readinto",
        lambda *args: decompressed_sizes.append(original_readinto(*args))
        or decompressed_sizes[-1],
    )
    assert [
        page_id for _, _, page_id in read_directly(tmp_path, payload=False)
    ] == sizes
    assert (sum(decompressed_sizes) < 1100 * len(sizes)) == (
        compress is compress_record
    )


@pytest.mark.parametrize(
    "name, encode",
    [("a.warc", bytes), ("a.warc.gz", gzip.compress), ("b.warc.gz", compress_record)],
)
def test_truncated_file_raises_unless_skip_damaged_is_set(tmp_path, name, encode):
    # The second record is intentionally truncated.
    (tmp_path / name).write_bytes(encode(RECORDS[0]) + encode(RECORDS[1])[:-20])
    with pytest.raises(CorruptArchiveError):
        read_directly(tmp_path)
    assert read_directly(tmp_path, skip_damaged="true") == [
        ("warcinfo", None, None, b"info")
    ]


def test_small_files_share_a_partition_and_in_progress_files_are_skipped(tmp_path):
    for name, size in {
        "a.warc": 1,
        "b.warc": 1,
        "c.warc": 6_000_000,
        "d.open": 1,
    }.items():
        (tmp_path / name).write_bytes(format_record({}, None, bytes(size)))
    reader = WarcReader(
        schema_of(**HEADER_COLUMNS),
        {"path": str(tmp_path), "partition_bytes": "5000000"},
    )
    files_by_partition = [
        [path.rpartition("/")[2] for path in partition.value]
        for partition in reader.partitions()
    ]
    assert files_by_partition == [["c.warc"], ["a.warc", "b.warc"]]
