"""Tests for the merge operator and the upsert jobs that use it."""

from datetime import date

import pytest
from pyspark.sql.functions import equal_null, spark_partition_id

from tests.support.compare import (
    assert_matches_sql,
    to_multiset,
    connect_duckdb,
    rows_of,
)
from tests.support.tables import create_df, make_state_row
from tillstar import schemas
from tillstar.jobs import audits, ingest, star
from tillstar.operators import calendar, composite_products, facts, run_state
from tillstar.operators.merge import merge
from tillstar.operators.staging import collect_days
from tillstar.plans.dimensions import ProductMergeError
from tillstar.plans.facts import upsert_facts
from tillstar.schemas import BIGINT, TEXT, schema_of
from tillstar.sources.literals import create_literal_df
from tillstar.sources.stored import read_table
from tillstar.sources.table import Table
from tillstar.sources.warehouse import Warehouse
from tillstar.sources.workspace import save

VERSIONED_SCHEMA = schema_of(key=TEXT, value=TEXT, version=BIGINT)


def collect_outcomes(merged_df):
    return {row.outcome for row in merged_df.collect()}


def test_merge_marks_rows_as_updated_inserted_or_unchanged(spark):
    target_rows = [
        (1, "a", "x"),
        (2, "a", "y"),
        (3, "b", "x"),
        (4, None, "x"),
        (5, "c", None),
        (6, "d", "x"),
    ]
    source_rows = [("a", "y"), ("b", None), ("c", None), ("A", "z")]
    merged_df = merge(
        create_literal_df(
            spark, target_rows, schema_of(id=BIGINT, key=TEXT, value=TEXT)
        ),
        create_literal_df(spark, source_rows, schema_of(key=TEXT, value=TEXT)),
        ["key"],
    )
    assert rows_of(merged_df) == to_multiset(
        [
            (1, "a", "y", "updated"),
            (2, "a", "y", "unchanged"),
            (3, "b", None, "updated"),
            (4, None, "x", "unchanged"),
            (5, "c", None, "unchanged"),
            (6, "d", "x", "unchanged"),
            (None, "A", "z", "inserted"),
        ]
    )


def test_merge_ignores_stale_source_rows(spark):
    target_df = create_literal_df(
        spark, [("a", "old", 5), ("b", "old", 5), ("c", "old", None)], VERSIONED_SCHEMA
    )
    source_df = create_literal_df(
        spark, [("a", "new", 4), ("b", "new", 6), ("c", "new", 1)], VERSIONED_SCHEMA
    )
    merged_df = merge(target_df, source_df, ["key"], newer_by="version")
    assert rows_of(merged_df.drop("outcome")) == to_multiset(
        [("a", "old", 5), ("b", "new", 6), ("c", "new", 1)]
    )


def test_setting_run_state_preserves_other_entries(spark):
    state_df = create_df(
        spark,
        [
            make_state_row("a", "1"),
            make_state_row("b", None),
            make_state_row("a", "2", "other"),
        ],
        schemas.RUN_STATE_SCHEMA,
    )
    updated_df = run_state.with_values(state_df, {"a": None, "c": "3"})
    assert rows_of(updated_df) == to_multiset(
        [
            ("raw_sales", "a", None),
            ("raw_sales", "b", None),
            ("raw_sales", "c", "3"),
            ("other", "a", "2"),
        ]
    )
    assert [run_state.read_value(state_df, key) for key in "abc"] == ["1", None, None]


@pytest.mark.parametrize(
    ("text", "bound"),
    [
        ("12", 12),
        ("0" * 30 + "7", 7),
        (str(2**63 - 1), 2**63 - 1),
        (str(2**63), 0),
        ("-3", 0),
        ("3\n", 0),
        ("٣", 0),
    ],
)
def test_run_bound_parses_only_ascii_digits(spark, text, bound):
    assert (
        run_state.read_run_bound(
            create_df(
                spark,
                [make_state_row(run_state.RUN_BOUND, text)],
                schemas.RUN_STATE_SCHEMA,
            )
        )
        == bound
    )


def test_advancing_watermark_is_idempotent(spark, awkward_dir):
    state_df = ingest.advance_run_mark(spark, awkward_dir)
    updates_df = run_state.derive_entries_from_landing(
        read_table(spark, awkward_dir, "raw_sales")
    )
    assert rows_of(run_state.upsert_entries(state_df, updates_df)) == rows_of(state_df)


def test_extended_calendar_has_no_missing_hours(spark, awkward_dir):
    calendar_df = star.extend_hourly_calendar(spark, awkward_dir)
    problems_df = calendar.validate_calendar(
        read_table(spark, awkward_dir, "raw_sales"), calendar_df
    )
    assert {row.problem for row in problems_df.collect()} == {"wrong"}


def test_explode_hours_spreads_large_date_range_across_partitions(spark):
    start_date = date(2021, 5, 3)
    end_date = date(9999, 12, 31)
    hours_df = calendar.explode_hours(calendar.fixed_span(spark, start_date, end_date))
    partition_sizes = [
        count for _, count in hours_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 24 * ((end_date - start_date).days + 1)
    assert len(partition_sizes) == spark.sparkContext.defaultParallelism


def test_calendar_can_be_prepopulated(spark, empty_dir):
    january_df = star.extend_hourly_calendar(
        spark, empty_dir, first_day="2020-01-01", last_day="2020-01-31"
    )
    date_keys = rows_of(january_df, "date_key")
    assert (len(date_keys), min(date_keys), max(date_keys)) == (
        31 * 24,
        (2020010100,),
        (2020013123,),
    )
    assert star.extend_hourly_calendar(
        spark, empty_dir, first_day="2020-01-02", last_day="2020-01-01"
    ).isEmpty()


def test_product_upsert_reports_conflicts_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    assert collect_outcomes(
        star.upsert_product_dimension(spark, awkward_dir, target=str(tmp_path))
    ) > {"unchanged"}
    warehouse = Warehouse(spark, str(tmp_path))
    expected_df = audits.product_merge_precheck(spark, awkward_dir).filter(
        "conflicting"
    )
    assert rows_of(warehouse.product_conflicts.read()) == rows_of(
        expected_df, *schemas.PRODUCT_CONFLICTS_SCHEMA.names
    )
    warehouse.copy_from(awkward_dir, "raw_sales")
    assert collect_outcomes(star.upsert_product_dimension(spark, warehouse.folder)) == {
        "unchanged"
    }


@pytest.mark.parametrize(
    "job", [audits.product_merge_precheck, star.upsert_product_dimension]
)
def test_strict_product_jobs_raise_on_failed_precheck(
    spark, awkward_dir, empty_dir, job
):
    with pytest.raises(ProductMergeError, match="no_key"):
        job(spark, awkward_dir, strict=True)
    assert job(spark, empty_dir, strict=True).isEmpty()


@pytest.mark.parametrize(
    "job", [star.upsert_hourly_facts, star.refresh_facts_for_late_rows]
)
def test_inserted_facts_get_unique_ids(spark, awkward_dir, tmp_path, job):
    job(spark, awkward_dir, target=str(tmp_path))
    existing_ids = rows_of(read_table(spark, awkward_dir, "fact_sales"), "id")
    written_ids = rows_of(read_table(spark, str(tmp_path), "fact_sales"), "id")
    assert existing_ids < written_ids and set(written_ids.values()) == {1}


def test_fact_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    star.upsert_hourly_facts(spark, awkward_dir, target=str(tmp_path))
    warehouse = Warehouse(spark, str(tmp_path)).copy_from(awkward_dir, "raw_sales")
    rerun_df = star.upsert_hourly_facts(spark, warehouse.folder)
    assert collect_outcomes(rerun_df) == {"unchanged"}
    assert rows_of(rerun_df.drop("outcome")) == rows_of(warehouse.facts.read())


@pytest.mark.parametrize("data_dir", ["sample", "awkward"], indirect=True)
def test_refresh_writes_only_affected_facts(spark, data_dir, tmp_path):
    affected_df = star.refresh_facts_for_late_rows(
        spark, data_dir, target=str(tmp_path)
    )
    table = Warehouse(spark, str(tmp_path)).facts
    existing_df = read_table(spark, data_dir, "fact_sales")
    written_df = table.read()
    compare_cols = [*facts.FACT_KEY, "sales_count", "price"]

    unaffected_df = existing_df.join(affected_df, facts.FACT_KEY, "anti")
    assert rows_of(written_df.join(affected_df, facts.FACT_KEY, "anti")) == rows_of(
        unaffected_df
    )
    assert rows_of(
        written_df.join(affected_df, facts.FACT_KEY, "semi"), *compare_cols
    ) == {
        tuple(row[name] for name in compare_cols): max(row.stored_rows, 1)
        for row in affected_df.collect()
    }
    version = table.version
    upsert_facts(table, save(affected_df, days=collect_days()), save)
    assert table.version == version


def test_composite_upsert_assigns_unique_ids_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    merged_df = star.upsert_products_by_composite_key(
        spark, awkward_dir, target=str(tmp_path)
    )
    dimension = Table(spark, str(tmp_path / "dim_products_v1"))
    ids = rows_of(dimension.read(), "id")
    assert len(ids) == merged_df.count() and (None,) not in ids
    assert rows_of(read_table(spark, awkward_dir, "dim_products_v1"), "id") < ids

    pairs_df = composite_products.latest_per_pair(
        read_table(spark, awkward_dir, "sales_extract"), "event_time"
    )
    assert collect_outcomes(
        composite_products.merge_pairs(dimension.read(), pairs_df)
    ) == {"unchanged"}


@pytest.mark.parametrize("data_dir", ["sample", "awkward", "empty"], indirect=True)
def test_surrogate_ids_are_found_or_created(spark, data_dir, tmp_path):
    resolved_df = star.resolve_product_surrogate_ids(
        spark, data_dir, target=str(tmp_path)
    )
    assert_matches_sql(
        resolved_df.drop("dimension_id"), data_dir, star.STORED_SURROGATE_IDS_SQL
    )

    [(max_id,)] = (
        connect_duckdb(data_dir).sql("SELECT max(id) FROM dim_products_v1").fetchall()
    )
    rows = resolved_df.collect()
    assert len({row.dimension_id for row in rows}) == len(rows)
    assert all(
        (
            row.dimension_id == row.stored_id
            if row.stored_id
            else row.dimension_id > max_id
        )
        for row in rows
    )

    existing_df, written_df = (
        read_table(spark, folder, "dim_products_v1")
        for folder in (data_dir, str(tmp_path))
    )
    assert rows_of(existing_df) <= rows_of(written_df)
    appended_df = written_df.exceptAll(existing_df).drop("id")
    assert set(rows_of(appended_df)) <= set(
        rows_of(read_table(spark, data_dir, "raw_sales"), *appended_df.columns)
    )
    lookup_df = composite_products.with_surrogate_id(resolved_df, written_df, "found")
    assert lookup_df.filter(~equal_null("found", "dimension_id")).isEmpty()


def test_migration_preserves_existing_products_and_is_idempotent(
    spark, sample_dir, tmp_path
):
    id_map_df = star.migrate_product_dimension(spark, sample_dir, target=str(tmp_path))
    existing_df, written_df = (
        read_table(spark, folder, "dim_products")
        for folder in (sample_dir, str(tmp_path))
    )
    inserted_rows = rows_of(
        id_map_df.filter("outcome = 'inserted'"),
        "product_hash",
        "category_code",
        "brand",
    )
    assert inserted_rows and rows_of(written_df) == rows_of(existing_df) + inserted_rows
    legacy_df = read_table(spark, sample_dir, "dim_products_v1")
    assert composite_products.products_to_migrate(legacy_df, written_df).isEmpty()
