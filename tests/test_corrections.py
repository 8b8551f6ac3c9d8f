"""Tests for document edits and date floor changes, checked against an initial load of the updated source."""

from datetime import datetime

import pytest

from tests.support.commands import run_cli
from tests.support.compare import to_multiset, rows_of
from tests.support.tables import (
    document,
    create_documents_df,
    make_fact_row,
    create_df,
    make_landed_row,
    write_parquet,
    write_tables,
)
from tests.support.warehouses import assert_equals_first_load, get_table_versions
from tillstar import schemas
from tillstar.jobs import repairs
from tillstar.plans.corrections import apply_date_floor, reland_edits
from tillstar.plans.load import run_load
from tillstar.plans.settings import LoadSettings, LoadStopped, Step, stop_after
from tillstar.sources.stored import read_table
from tillstar.sources.warehouse import Warehouse

SOURCE_DOCUMENTS = [
    document(1, event_time="2019-12-30 08:00:00 UTC", product_id=1),
    document(2, event_time="2020-01-02 10:15:00 UTC", product_id=2),
    document(3, event_time="2020-01-04 10:15:00 UTC"),
    document(4, event_time="2020-01-04 10:45:00 UTC"),
    document(5, event_time="2020-01-05 09:00:00 UTC", product_id=5),
    document(6, event_time="2019-12-31 08:00:00 UTC", brand="sent last"),
]
EDITED_DOCUMENTS = [
    document(1, event_time="2020-01-03 08:00:00 UTC", product_id=1),
    document(2, event_time="2020-01-02 11:15:00 UTC", product_id=2, brand=None),
    document(3, event_time="2020-01-04 10:45:00 UTC"),
    *SOURCE_DOCUMENTS[3:],
]
MID_HOUR_TIME = "2020-01-04 10:15:00"


def load(spark, folder, documents, **settings):
    return run_load(
        create_documents_df(spark, documents), str(folder), LoadSettings(**settings)
    )


def make_edit_log(versions):
    return [{"edit_id": edit_id, **version} for edit_id, version in enumerate(versions)]


def run_reland(spark, folder, **settings):
    """Re-land the edited documents.

    Document 3 is still in the source, in a version newer than its last edit; the others exist only in the edit log.
    """
    edits_df = create_df(
        spark,
        make_edit_log(
            [document(2, price=None), *EDITED_DOCUMENTS[:2], document(3, price=1)]
        ),
        schemas.DOCUMENT_EDITS,
    )
    warehouse = Warehouse(spark, str(folder))
    return reland_edits(
        create_documents_df(spark, EDITED_DOCUMENTS[2:]),
        edits_df,
        warehouse,
        LoadSettings(**settings),
    )


def test_star_schema_matches_initial_load_after_each_date_floor_change(spark, tmp_path):
    load(spark, tmp_path, SOURCE_DOCUMENTS)
    landing_versions = get_table_versions(spark, tmp_path, "raw_sales", "meta_table")
    for floor in ("1970-01-02", MID_HOUR_TIME, "2030-01-01", "2020-01-01"):
        apply_date_floor(Warehouse(spark, str(tmp_path)), LoadSettings(floor))
        assert_equals_first_load(
            spark, tmp_path, SOURCE_DOCUMENTS, datetime.fromisoformat(floor)
        )
    assert (
        get_table_versions(spark, tmp_path, "raw_sales", "meta_table")
        == landing_versions
    )

    final_versions = get_table_versions(spark, tmp_path)
    assert load(spark, tmp_path, SOURCE_DOCUMENTS, floor="2020-01-01T00:00").skipped
    assert get_table_versions(spark, tmp_path) == final_versions


def test_cli_commands_preserve_stored_date_floor(spark, tmp_path):
    source_path = tmp_path / "source.parquet"
    edits_path = tmp_path / "edits.parquet"
    warehouse_dir = tmp_path / "warehouse"
    load(spark, warehouse_dir, SOURCE_DOCUMENTS[:4])
    assert run_cli("set-floor", "--warehouse", warehouse_dir, "2020-01-04") == 0
    write_parquet(source_path, EDITED_DOCUMENTS[3:], schemas.SALE_DOCUMENTS)
    write_parquet(
        edits_path, make_edit_log(EDITED_DOCUMENTS[:3]), schemas.DOCUMENT_EDITS
    )
    assert (
        run_cli(
            "reland",
            "--source",
            source_path,
            "--edits",
            edits_path,
            "--warehouse",
            warehouse_dir,
        )
        == 0
    )
    assert run_cli("load", "--source", source_path, "--warehouse", warehouse_dir) == 0
    assert_equals_first_load(
        spark, warehouse_dir, EDITED_DOCUMENTS, datetime(2020, 1, 4)
    )


def test_reland_moves_sales_between_facts_and_is_idempotent(spark, tmp_path):
    original_ids = rows_of(
        load(spark, tmp_path, SOURCE_DOCUMENTS).warehouse.landing.read(),
        "id",
        "mongo_id",
    )
    assert rows_of(run_reland(spark, tmp_path)) == to_multiset(
        [
            (2020010308, "B", 0, 1, 0, 1, 10),
            (2020010210, "C", 1, 0, 1, 0, None),
            (2020010211, "C", 0, 1, 0, 1, 10),
            (2020010410, "BX", 1, 1, 1, 1, 10),
        ]
    )
    assert_equals_first_load(spark, tmp_path, EDITED_DOCUMENTS)
    assert (
        rows_of(read_table(spark, str(tmp_path), "raw_sales"), "id", "mongo_id")
        == original_ids
    )

    corrected_versions = get_table_versions(spark, tmp_path)
    assert run_reland(spark, tmp_path).isEmpty()
    assert get_table_versions(spark, tmp_path) == corrected_versions


def test_next_load_completes_correction_interrupted_after_landing(spark, tmp_path):
    load(spark, tmp_path, SOURCE_DOCUMENTS)
    with pytest.raises(LoadStopped):
        run_reland(spark, tmp_path, on_step=stop_after(Step.ROWS_LANDED))
    assert not load(spark, tmp_path, EDITED_DOCUMENTS).skipped
    assert_equals_first_load(spark, tmp_path, EDITED_DOCUMENTS)


def test_reland_quarantines_invalid_edit_and_preserves_unaffected_facts(
    spark, tmp_path
):
    invalid_edit = document(2, price="on request")
    never_landed_edit = document(3, price=None)
    data_dir = write_tables(
        tmp_path / "stored",
        raw_sales=[
            make_landed_row(1),
            make_landed_row(2, product_id=2),
            make_landed_row(4, product_id=4),
        ],
        document_edits=make_edit_log(
            [
                document(1, price=12),
                document(2, price=1),
                invalid_edit,
                never_landed_edit,
            ]
        ),
        fact_sales=[
            make_fact_row(fact_id, 2021050314, product_hash, 0, 99)
            for fact_id, product_hash in enumerate(["BX", "BX", "C"])
        ],
    )
    changed_df = repairs.reland_edited_documents(spark, data_dir, target=str(tmp_path))
    assert rows_of(changed_df) == to_multiset([(2021050314, "BX", 1, 1, 2, 1, 12)])

    warehouse = Warehouse(spark, str(tmp_path))
    assert rows_of(warehouse.quarantine.read()) == to_multiset(
        [(*invalid_edit.values(), "bad_value", "price")]
    )
    assert rows_of(warehouse.landing.read(), "id", "price") == to_multiset(
        [(1, 12), (2, 10), (4, 10)]
    )
    assert rows_of(warehouse.facts.read(), "id", "sales_count", "price") == to_multiset(
        [(0, 1, 12), (1, 1, 12), (2, 0, 99)]
    )
    assert rows_of(warehouse.products.read()) == to_multiset(
        [("BX", "toaster", "acme")]
    )
    assert rows_of(warehouse.calendar.read(), "date_key") == to_multiset(
        [(2021050314,)]
    )
