"""Tests for repair jobs, validated against the corresponding audits."""

import pytest

from tests.support.compare import to_multiset, rows_of
from tests.support.tables import make_fact_row, make_landed_row, write_tables
from tillstar.jobs import audits, repairs, star
from tillstar.plans.repair import repair_star
from tillstar.sources.warehouse import STORED_TABLES, Warehouse


def read_star_tables(warehouse):
    return [
        rows_of(table.read())
        for table in (warehouse.calendar, warehouse.products, warehouse.facts)
    ]


@pytest.mark.parametrize("data_dir", ["sample", "awkward"], indirect=True)
def test_repaired_star_schema_passes_audits(spark, data_dir, tmp_path):
    folder = str(tmp_path)
    warehouse = Warehouse(spark, folder).copy_from(data_dir, *STORED_TABLES)
    assert not audits.orphan_facts(spark, folder).isEmpty()

    repair_star(warehouse)
    assert audits.orphan_facts(spark, folder).isEmpty()
    assert audits.calendar_audit(spark, folder).filter("problem = 'wrong'").isEmpty()
    assert (
        audits.duplicate_key_audit(spark, folder)
        .filter("repeated_keys > 0 AND check_name NOT LIKE 'raw%'")
        .isEmpty()
    )

    repaired_tables = read_star_tables(warehouse)
    repair_star(warehouse)
    assert read_star_tables(warehouse) == repaired_tables


def test_collapse_repeated_facts_drops_duplicates_and_sums_partial_aggregates(
    spark, tmp_path
):
    measures = [
        ("A", 2, 20),
        ("A", 2, 20),
        ("B", 1, 5),
        ("B", 2, None),
        ("B", 1, 5),
        (None, 1, 5),
        (None, 1, 5),
    ]
    facts = [
        make_fact_row(fact_id, 2021050314, *values)
        for fact_id, values in enumerate(measures)
    ]
    collapsed_df = repairs.collapse_repeated_facts(
        spark, write_tables(tmp_path, fact_sales=facts)
    )
    assert rows_of(collapsed_df.drop("date_key")) == to_multiset(
        [(0, "A", 2, 20, 2), (2, "B", 3, 5, 3), (5, None, 1, 5, 1), (6, None, 1, 5, 1)]
    )


def test_collapse_repeated_facts_after_upsert_matches_full_recompute(spark, tmp_path):
    facts = [
        make_fact_row(1, 2021050314, "BX", 1, 4),
        make_fact_row(2, 2021050314, "BX", 1, 6),
    ]
    data_dir = write_tables(
        tmp_path / "stored",
        fact_sales=facts,
        raw_sales=[make_landed_row(1), make_landed_row(2, order_id=2)],
    )
    star.upsert_hourly_facts(spark, data_dir, target=str(tmp_path))
    collapsed_df = repairs.collapse_repeated_facts(spark, str(tmp_path))
    assert rows_of(collapsed_df.drop("id", "merged_rows")) == rows_of(
        star.hourly_product_facts(spark, data_dir)
    )


def test_dimension_repairs_backfill_only_derivable_values(spark, tmp_path):
    facts = [
        {"id": 1, "date_key": 2021050314, "product_hash": "BX"},
        {"id": 2, "date_key": 2021023000, "product_hash": "bx"},
        {"id": 3},
    ]
    landed_rows = [make_landed_row(1, brand="earlier"), make_landed_row(2)]
    data_dir = write_tables(
        tmp_path,
        fact_sales=facts,
        raw_sales=landed_rows,
        dim_date=[{"date_key": 7, "hour": 99}],
    )
    assert rows_of(
        repairs.repair_hourly_calendar(spark, data_dir), "date_key", "hour", "outcome"
    ) == to_multiset([(7, 99, "unchanged"), (2021050314, 14, "inserted")])
    added_df = repairs.add_missing_products(spark, data_dir)
    assert rows_of(added_df) == to_multiset(
        [("BX", "toaster", "acme"), ("bx", None, None)]
    )
