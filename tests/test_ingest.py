"""Tests for what the landing jobs write as side effects. The malformed lines are synthetic test data."""

import json
from decimal import Decimal

import pytest

from tests.support.compare import to_multiset, rows_of
from tests.support.tables import (
    BODY,
    SALE,
    document,
    document_id,
    create_documents_df,
    write_tables,
)
from tillstar.jobs import ingest
from tillstar.operators.run_state import read_watermark
from tillstar.plans.landing import BadDocumentError, land_out_of_order, land_documents
from tillstar.sources.json_lines import read_json_lines, write_json_lines
from tillstar.sources.stored import read_documents, read_table
from tillstar.sources.table import Table
from tillstar.sources.warehouse import Warehouse


def test_quarantine_preserves_raw_document_body(spark, tmp_path):
    incomplete_doc = document(1, without=["brand"])
    bad_value_doc = document(2, price="on request")
    data_dir = write_tables(
        tmp_path / "data", sale_documents=[incomplete_doc, bad_value_doc, document(3)]
    )
    with pytest.raises(BadDocumentError):
        ingest.quarantine_bad_documents(
            spark, data_dir, strict=True, target=str(tmp_path)
        )
    assert rows_of(Warehouse(spark, str(tmp_path)).quarantine.read()) == to_multiset(
        [
            (*incomplete_doc.values(), "missing_key", "brand"),
            (*bad_value_doc.values(), "bad_value", "price"),
        ]
    )
    incomplete_only_dir = write_tables(
        tmp_path / "other", sale_documents=[incomplete_doc]
    )
    assert (
        ingest.quarantine_bad_documents(spark, incomplete_only_dir, strict=True).count()
        == 1
    )


def test_land_all_documents_truncates_table_first(spark, tmp_path):
    for name, doc_numbers in {"first": [5, 6], "second": [1, 5]}.items():
        data_dir = write_tables(
            tmp_path / name, sale_documents=map(document, doc_numbers)
        )
        landed_df = ingest.land_all_documents(spark, data_dir, target=str(tmp_path))
    assert rows_of(landed_df, "mongo_id") == to_multiset(
        [(document_id(1),), (document_id(5),)]
    )
    assert read_watermark(
        read_table(spark, str(tmp_path), "meta_table")
    ) == document_id(5)


def test_land_new_documents_appends_rows_advances_watermark_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    appended_df = ingest.land_new_documents(spark, awkward_dir, target=str(tmp_path))
    warehouse = Warehouse(spark, str(tmp_path))
    rows_before, rows_after = (
        rows_of(read_table(spark, folder, "raw_sales"))
        for folder in (awkward_dir, str(tmp_path))
    )
    assert (
        rows_before <= rows_after
        and rows_after.total() == rows_before.total() + appended_df.count()
    )
    assert (read_watermark(warehouse.run_state.read()),) == max(
        rows_of(appended_df, "mongo_id")
    )
    assert (
        warehouse.run_state.read().count()
        == read_table(spark, awkward_dir, "meta_table").count()
    )
    assert (
        land_documents(read_documents(spark, awkward_dir), warehouse).documents_landed
        == 0
    )


def test_extract_rows_with_invalid_price_are_quarantined(spark, tmp_path):
    valid_prices = [19.095, -0.005, 99999999.994, None]
    invalid_prices = [99999999.995, float("inf"), float("nan")]
    data_dir = write_tables(
        tmp_path / "data",
        sales_extract=[
            {**SALE, "price": price} for price in valid_prices + invalid_prices
        ],
    )
    ingest.append_flat_extract(spark, data_dir, target=str(tmp_path))
    assert rows_of(
        read_table(spark, str(tmp_path), "raw_sales"), "mongo_id", "price"
    ) == to_multiset(
        (None, rounded_price)
        for rounded_price in [
            Decimal("19.10"),
            Decimal("-0.01"),
            Decimal("99999999.99"),
            None,
        ]
    )
    rejected_table = Table(spark, str(tmp_path / "unusable_extract_rows"))
    assert rows_of(rejected_table.read(), "price") == to_multiset(
        (price,) for price in invalid_prices
    )


def test_malformed_lines_are_isolated_and_duplicate_ids_are_kept(spark, tmp_path):
    valid_line = document(1, brand="霧")["body"]
    other_date_line = document(2, event_time="1970-01-01 00:33:40 UTC")["body"]
    missing_id_line = json.dumps(BODY)
    (tmp_path / "lines" / "nested").mkdir(parents=True)
    (tmp_path / "lines" / "a.jsonl").write_text(
        "\r\n".join([valid_line[:40], valid_line, "", missing_id_line]), newline=""
    )
    (tmp_path / "lines" / "nested" / "b.jsonl").write_text(
        "\n".join([valid_line, other_date_line])
    )

    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    for _ in range(2):
        land_out_of_order(read_json_lines(spark, str(tmp_path / "lines")), warehouse)
    landed_rows = rows_of(warehouse.landing.read(), "mongo_id", "brand")
    assert landed_rows == {(document_id(1), "霧"): 2, (document_id(2), "acme"): 1}
    assert rows_of(warehouse.quarantine.read(), "body", "reason") == to_multiset(
        [
            (valid_line[:40], "malformed"),
            ("", "malformed"),
            (missing_id_line, "missing_key"),
        ]
    )


def test_landed_json_lines_are_partitioned_by_event_date(spark, tmp_path):
    documents = [
        document(1),
        document(2, event_time="1970-01-01 00:33:40 UTC"),
        document(3, price=None),
    ]
    ingest.land_json_line_files(
        spark,
        write_tables(tmp_path / "data", sale_documents=documents),
        target=str(tmp_path),
    )
    assert {path.name for path in tmp_path.glob("landed/*/")} == {
        "event_date=1970-01-01",
        "event_date=2021-05-03",
    }
    assert rows_of(
        spark.read.parquet(str(tmp_path / "quarantine")), "body"
    ) == to_multiset([(documents[2]["body"],)])


def test_export_replaces_line_breaks_with_spaces(spark, tmp_path):
    write_json_lines(
        create_documents_df(spark, [{"mongo_id": "a", "body": '{\r\n"ü":\r1\n}'}]),
        str(tmp_path / "lines"),
    )
    assert rows_of(read_json_lines(spark, str(tmp_path / "lines"))) == {
        ('{ "ü": 1 }',): 1
    }


def test_extended_json_is_unwrapped(spark, tmp_path):
    wrapped_fields = {
        "_id": {"$oid": document_id(1)},
        "product_id": {"$numberLong": "3106517793054471928"},
        "price": {"$numberDouble": "1.005"},
        "brand": '{"$oid": "inside text"}',
    }
    (tmp_path / "export.json").write_text(json.dumps({**BODY, **wrapped_fields}))
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    land_out_of_order(
        read_json_lines(spark, str(tmp_path / "export.json"), extended_json=True),
        warehouse,
    )
    assert rows_of(
        warehouse.landing.read(), "mongo_id", "product_id", "price", "brand"
    ) == {
        (
            document_id(1),
            3106517793054471928,
            Decimal("1.01"),
            wrapped_fields["brand"],
        ): 1
    }
