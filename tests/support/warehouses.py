"""Helpers for verifying the state of a persisted warehouse."""

from tests.support import model
from tests.support.compare import to_multiset, rows_of
from tillstar.sources.warehouse import Warehouse


def assert_equals_first_load(
    spark, warehouse_dir, documents, date_floor=model.DATE_FLOOR
):
    """Assert that the warehouse matches a single load of the documents and has unique, non-null surrogate keys."""
    warehouse = Warehouse(spark, str(warehouse_dir))
    actual_dfs = {
        "landing": warehouse.landing.read().drop("id", "date_key", "out_of_turn"),
        "quarantine": warehouse.quarantine.read().drop("body"),
        "calendar": warehouse.calendar.read(),
        "products": warehouse.products.read(),
        "conflicts": warehouse.product_conflicts.read(),
        "facts": warehouse.facts.read().drop("id"),
    }
    for name, expected in model.compute_expected_first_load(
        documents, date_floor
    ).items():
        assert rows_of(actual_dfs[name]) == to_multiset(expected), name
    for table in (warehouse.landing, warehouse.facts):
        ids = [row.id for row in table.read().collect()]
        assert None not in ids and len(set(ids)) == len(ids)


def get_table_versions(spark, warehouse_dir, *table_names):
    """Return the versions of the given tables (all by default), so tests can verify that nothing was written."""
    tables = Warehouse(spark, str(warehouse_dir)).tables
    return {name: tables[name].version for name in table_names or tables}
