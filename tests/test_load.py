"""End-to-end tests for initial, incremental, skipped and restarted loads, and for full rebuilds."""

from dataclasses import replace
from itertools import count

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import udf

from tests.support.compare import to_multiset, snapshot_file_mtimes, rows_of
from tests.support.tables import (
    document,
    document_id,
    create_documents_df,
    make_landed_row,
    make_state_row,
    write_tables,
)
from tests.support.warehouses import assert_equals_first_load, get_table_versions
from tillstar.jobs import audits, ingest, loads, star, streams
from tillstar.operators.run_state import read_watermark
from tillstar.plans.dimensions import ProductMergeError
from tillstar.plans.landing import (
    BadDocumentError,
    LandingReport,
    land_out_of_order,
    set_watermark,
)
from tillstar.plans.load import run_load
from tillstar.plans.settings import LoadSettings, LoadStopped, Step, stop_after
from tillstar.sources.stored import read_documents
from tillstar.sources.table import Table
from tillstar.sources.warehouse import STORED_TABLES, Warehouse
from tillstar.sources.workspace import observed

INITIAL_DOCUMENTS = [
    document(1),
    document(2, order_id=2, price="1.005"),
    document(3, without=["brand"]),
    document(4, product_id=0, event_time="2021-05-01 23:59:59 UTC"),
    document(5, event_time="2020-01-01 00:00:00 UTC", brand="at the floor"),
    document(6, price=None),
]
INCREMENTAL_DOCUMENTS = [
    document(7),
    document(8, order_id=3, event_time="2021-05-03 14:59:59 UTC", price=99999999.99),
    document(9, order_id=4, event_time="2021-06-02 08:00:00 UTC", brand=None),
    document(10, event_time="1970-01-01 00:33:40 UTC", brand="too old"),
    document(11, without=["user_id"]),
]


def load(spark, folder, documents, **settings):
    return run_load(
        create_documents_df(spark, documents), str(folder), LoadSettings(**settings)
    )


def get_max_landed_id(warehouse):
    return max(row.id for row in warehouse.landing.read().collect())


def get_watermark(warehouse):
    return read_watermark(warehouse.run_state.read())


def test_incremental_load_matches_full_load(spark, tmp_path):
    first_report = load(spark, tmp_path, INITIAL_DOCUMENTS)
    assert first_report.landing == LandingReport(6, 4, 4, document_id(5), bound=0)
    assert_equals_first_load(spark, tmp_path, INITIAL_DOCUMENTS)

    second_report = load(spark, tmp_path, INITIAL_DOCUMENTS + INCREMENTAL_DOCUMENTS)
    assert second_report.landing == LandingReport(
        6, 4, 4, document_id(10), bound=get_max_landed_id(first_report.warehouse)
    )
    assert_equals_first_load(spark, tmp_path, INITIAL_DOCUMENTS + INCREMENTAL_DOCUMENTS)
    assert get_watermark(second_report.warehouse) == document_id(10)
    assert rows_of(second_report.warehouse.product_conflicts.read()) == {(123, 5, 2): 1}

    ids_in_landing_order = [
        row.mongo_id
        for row in second_report.warehouse.landing.read().orderBy("id").collect()
    ]
    assert ids_in_landing_order == sorted(ids_in_landing_order)


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10m"])
def test_incremental_load_stages_only_sales_of_affected_facts(
    spark, tmp_path, session_settings, broadcast_bytes
):
    session_settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    same_hour_doc = document(0, product_id=5)
    warehouse_before = load(
        spark, tmp_path, [same_hour_doc, *INITIAL_DOCUMENTS]
    ).warehouse
    warehouse_after = load(
        spark, tmp_path, [same_hour_doc, *INITIAL_DOCUMENTS, *INCREMENTAL_DOCUMENTS]
    ).warehouse
    assert rows_of(warehouse_before.facts.read(), "id", "date_key") <= rows_of(
        warehouse_after.facts.read(), "id", "date_key"
    )
    assert rows_of(
        warehouse_after.staging.read(), "date_key", "product_id", "order_id"
    ) == to_multiset(
        [
            (2021050314, 123, 1),
            (2021050314, 123, 2),
            (2021050314, 123, 3),
            (2021060208, 123, 4),
        ]
    )


def test_late_sale_rewrites_one_fact_file_and_new_fact_only_appends(
    spark, tmp_path, session_settings
):
    session_settings({"spark.sql.files.maxRecordsPerFile": "10"})
    documents = [document(i, product_id=i) for i in range(200)]
    known_files = set(load(spark, tmp_path, documents).warehouse.facts.version.files)
    for late_doc, max_facts_written in [
        (document(200, product_id=7, order_id=2), 10),
        (document(201, product_id=999), 1),
    ]:
        documents.append(late_doc)
        fact_table = load(spark, tmp_path, documents).warehouse.facts
        assert (
            0
            < fact_table.read(fact_table.version.files.keys() - known_files).count()
            <= max_facts_written
        )
        known_files |= fact_table.version.files.keys()
    assert_equals_first_load(spark, tmp_path, documents)


def test_downstream_jobs_select_current_run_rows_by_id_bound(spark, tmp_path):
    load(spark, tmp_path, INITIAL_DOCUMENTS)
    bound = load(
        spark, tmp_path, INITIAL_DOCUMENTS + INCREMENTAL_DOCUMENTS
    ).landing.bound
    staged_df = star.stage_current_run(spark, str(tmp_path), bound=bound)
    assert rows_of(staged_df, "order_id", "seen_before") == to_multiset(
        [(1, True), (3, False), (4, False)]
    )
    refreshed_df = star.refresh_facts_for_late_rows(spark, str(tmp_path), bound=bound)
    assert rows_of(
        refreshed_df, "date_key", "sales_count", "earlier_sales"
    ) == to_multiset([(2021050314, 3, 2), (2021060208, 1, 0)])


def test_load_without_valid_documents_leaves_tables_unchanged(spark, tmp_path, caplog):
    load(spark, tmp_path, INITIAL_DOCUMENTS)
    mtimes_before = {
        name: snapshot_file_mtimes(tmp_path / name)
        for name in (*STORED_TABLES, "non_duplicate_sales")
    }
    with caplog.at_level("INFO", logger="tillstar"):
        report = load(spark, tmp_path, [*INITIAL_DOCUMENTS, INCREMENTAL_DOCUMENTS[-1]])
    assert report.skipped and report.landing == LandingReport(
        2, 0, 0, None, bound=get_max_landed_id(report.warehouse)
    )
    assert "0 of 2 documents are valid" in caplog.text and "skipped" in caplog.text
    assert {
        name: snapshot_file_mtimes(tmp_path / name) for name in mtimes_before
    } == mtimes_before
    assert_equals_first_load(
        spark, tmp_path, [*INITIAL_DOCUMENTS, INCREMENTAL_DOCUMENTS[-1]]
    )


def test_initial_load_of_empty_source_creates_empty_tables(spark, tmp_path):
    assert load(spark, tmp_path, []).skipped
    assert (
        audits.duplicate_key_audit(spark, str(tmp_path)).filter("row_count = 0").count()
        == 7
    )


def test_restarted_initial_load_ignores_stale_watermark(spark, tmp_path):
    stored_dir = write_tables(
        tmp_path / "stored",
        meta_table=[make_state_row("last_processed_id", document_id(9))],
    )
    warehouse_dir = (
        Warehouse(spark, str(tmp_path / "warehouse"))
        .copy_from(stored_dir, *STORED_TABLES)
        .folder
    )
    with pytest.raises(LoadStopped):
        load(
            spark,
            warehouse_dir,
            INITIAL_DOCUMENTS + INCREMENTAL_DOCUMENTS,
            landing_slices=4,
            on_step=stop_after(Step.ROWS_LANDED),
        )
    load(spark, warehouse_dir, INITIAL_DOCUMENTS + INCREMENTAL_DOCUMENTS)
    assert_equals_first_load(
        spark, warehouse_dir, INITIAL_DOCUMENTS + INCREMENTAL_DOCUMENTS
    )


def test_full_rebuild_removes_old_rows_and_files_from_all_tables(
    spark, tmp_path, awkward_dir
):
    Warehouse(spark, str(tmp_path)).copy_from(awkward_dir, *STORED_TABLES)
    Table(spark, str(tmp_path / "quarantine"), spark.range(1).schema).append(
        spark.range(1)
    )
    old_files = set(tmp_path.rglob("*.parquet"))

    report = load(spark, tmp_path, INITIAL_DOCUMENTS, start_from_scratch=True)
    assert_equals_first_load(spark, tmp_path, INITIAL_DOCUMENTS)
    assert rows_of(report.warehouse.run_state.read()) == {
        ("raw_sales", "last_processed_id", document_id(5)): 1
    }
    assert not any(path.exists() for path in old_files)
    assert (
        spark.read.parquet(
            str(tmp_path / "raw_sales"), recursiveFileLookup=True
        ).count()
        == 4
    )


def test_daily_run_is_idempotent(spark, tmp_path, awkward_dir):
    loads.warehouse_daily_run(spark, awkward_dir, target=str(tmp_path))
    versions = get_table_versions(spark, tmp_path)
    rerun_report = run_load(read_documents(spark, awkward_dir), str(tmp_path))
    assert rerun_report.skipped
    assert get_table_versions(spark, tmp_path) == versions

    recomputed_df = star.hourly_product_facts(spark, str(tmp_path))
    matched_df = rerun_report.warehouse.facts.read().join(
        recomputed_df, ["date_key", "product_hash"], "left_semi"
    )
    assert set(rows_of(matched_df, *recomputed_df.columns)) == set(
        rows_of(recomputed_df)
    )


def test_daily_run_on_fresh_copy_resets_previous_run_state(
    spark, tmp_path, awkward_dir
):
    first_result, second_result = (
        rows_of(loads.warehouse_daily_run(spark, awkward_dir, target=str(tmp_path)))
        for _ in range(2)
    )
    assert first_result == second_result


def test_next_load_propagates_full_reland_to_star_schema(spark, tmp_path):
    warehouse_dir = tmp_path / "warehouse"
    source_dir = write_tables(
        tmp_path / "source", sale_documents=INITIAL_DOCUMENTS + INCREMENTAL_DOCUMENTS
    )
    load(spark, warehouse_dir, INCREMENTAL_DOCUMENTS)
    ingest.land_all_documents(spark, source_dir, target=str(warehouse_dir))
    assert not load(
        spark, warehouse_dir, INITIAL_DOCUMENTS + INCREMENTAL_DOCUMENTS
    ).skipped
    assert_equals_first_load(
        spark, warehouse_dir, INITIAL_DOCUMENTS + INCREMENTAL_DOCUMENTS
    )


def test_next_load_propagates_backfilled_document_to_star_schema(spark, tmp_path):
    warehouse = load(
        spark, tmp_path, INITIAL_DOCUMENTS[:1] + INITIAL_DOCUMENTS[2:]
    ).warehouse
    assert (
        land_out_of_order(
            create_documents_df(spark, INITIAL_DOCUMENTS), warehouse
        ).documents_landed
        == 1
    )
    assert not load(spark, tmp_path, INITIAL_DOCUMENTS).skipped
    assert_equals_first_load(spark, tmp_path, INITIAL_DOCUMENTS)


@pytest.mark.parametrize("by_moving_the_mark", [False, True])
def test_backfill_updates_product_only_from_its_latest_document(
    spark, tmp_path, by_moving_the_mark
):
    landed_docs = [document(1, product_id=5, brand="old"), document(4, brand="new")]
    missed_docs = [document(2, product_id=5, brand="newer"), document(3, brand="old")]
    warehouse = load(spark, tmp_path, landed_docs).warehouse
    if by_moving_the_mark:
        set_watermark(warehouse, "0")
    else:
        land_out_of_order(create_documents_df(spark, missed_docs), warehouse)
    load(spark, tmp_path, landed_docs + missed_docs)
    assert_equals_first_load(spark, tmp_path, landed_docs + missed_docs)


def test_dimension_matches_initial_load_after_land_missed_documents(spark, tmp_path):
    documents = [document(1, brand="old"), document(2, brand="new")]
    warehouse_dir = tmp_path / "warehouse"
    state_rows = [make_state_row("last_processed_id", document_id(2))]
    stored_dir = write_tables(
        tmp_path,
        sale_documents=documents,
        raw_sales=[make_landed_row(2, brand="new")],
        meta_table=state_rows,
    )
    assert rows_of(
        ingest.land_missed_documents(spark, stored_dir, target=str(warehouse_dir)),
        "brand",
    ) == {("old",): 1}
    Warehouse(spark, str(warehouse_dir)).copy_from(stored_dir, "meta_table")
    load(spark, warehouse_dir, documents)
    assert_equals_first_load(spark, warehouse_dir, documents)


def test_date_floor_is_configurable(spark, tmp_path):
    fact_table = load(
        spark, tmp_path, INITIAL_DOCUMENTS, floor="2021-05-01 23:59:59"
    ).warehouse.facts
    assert set(rows_of(fact_table.read(), "date_key")) == {(2021050314,)}


def test_lowering_date_floor_backfills_previously_landed_sales(spark, tmp_path):
    load(spark, tmp_path, INITIAL_DOCUMENTS, floor="2021-05-01 23:59:59")
    load(spark, tmp_path, INITIAL_DOCUMENTS + INCREMENTAL_DOCUMENTS)
    assert_equals_first_load(spark, tmp_path, INITIAL_DOCUMENTS + INCREMENTAL_DOCUMENTS)


def test_metrics_and_tables_are_correct_when_every_write_task_is_retried(
    spark, tmp_path, monkeypatch
):
    @udf("boolean", useArrow=False)
    def fail_first_attempt():
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("the executor is gone")
        return True

    def observe_with_task_failures(rows, **metrics):
        observed_df, observation = observed(rows, **metrics)
        return (
            observed_df.filter(fail_first_attempt.asNondeterministic()()),
            observation,
        )

    for module in ("table", "workspace"):
        monkeypatch.setattr(
            f"tillstar.sources.{module}.observed", observe_with_task_failures
        )
    first_report, second_report = (
        load(spark, tmp_path, documents)
        for documents in (INITIAL_DOCUMENTS, INITIAL_DOCUMENTS + INCREMENTAL_DOCUMENTS)
    )
    assert first_report.landing == LandingReport(6, 4, 4, document_id(5), bound=0)
    assert second_report.landing == LandingReport(
        6, 4, 4, document_id(10), bound=get_max_landed_id(first_report.warehouse)
    )
    assert_equals_first_load(spark, tmp_path, INITIAL_DOCUMENTS + INCREMENTAL_DOCUMENTS)


def test_strict_load_fails_on_bad_value_but_not_on_missing_key(spark, tmp_path):
    with pytest.raises(
        BadDocumentError, match=f"{document_id(6)} has a bad value for price"
    ):
        load(spark, tmp_path, INITIAL_DOCUMENTS, strict_documents=True)
    assert Warehouse(spark, str(tmp_path)).landing.is_empty()
    assert (
        load(
            spark, tmp_path, INITIAL_DOCUMENTS[:-1], strict_documents=True
        ).landing.documents_landed
        == 4
    )


def test_strict_load_fails_on_product_conflict_before_writing_dimension(
    spark, tmp_path
):
    strict_settings = LoadSettings(strict_products=True)
    documents_df = create_documents_df(spark, INITIAL_DOCUMENTS + INCREMENTAL_DOCUMENTS)
    with pytest.raises(
        ProductMergeError, match="product 123 cannot be merged: conflicting"
    ):
        run_load(documents_df, str(tmp_path), strict_settings)
    warehouse = Warehouse(spark, str(tmp_path))
    assert warehouse.products.is_empty() and warehouse.facts.is_empty()

    run_load(
        documents_df, str(tmp_path), replace(strict_settings, strict_products=False)
    )
    assert_equals_first_load(spark, tmp_path, INITIAL_DOCUMENTS + INCREMENTAL_DOCUMENTS)


def test_incremental_and_streaming_loads_report_same_conflicts_as_initial_load(
    spark, sample_dir, tmp_path
):
    documents = read_documents(spark, sample_dir).toArrow().to_pylist()
    for job in (loads.warehouse_successive_runs, streams.stream_warehouse_load):
        job(spark, sample_dir, target=str(tmp_path / job.__name__))
        assert not Warehouse(
            spark, str(tmp_path / job.__name__)
        ).product_conflicts.is_empty()
        assert_equals_first_load(spark, tmp_path / job.__name__, documents)


def test_strict_load_detects_product_conflict_across_runs(spark, tmp_path):
    load(spark, tmp_path, [document(1)], strict_products=True)
    with pytest.raises(
        ProductMergeError, match="product 123 cannot be merged: conflicting"
    ):
        load(
            spark,
            tmp_path,
            [document(1), document(2, brand="other")],
            strict_products=True,
        )
