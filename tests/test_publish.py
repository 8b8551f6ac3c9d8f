"""Tests for publishing to a database and the dashboard directory. The database is embedded in the test JVM."""

import duckdb
import pytest

from tests.support.compare import rows_of
from tillstar.sources.database import Database


def content(spark, database, table):
    return rows_of(database.query(spark, f"SELECT * FROM {table}"))


@pytest.fixture
def repeat_facts(monkeypatch):
    """Return a function that duplicates the rows of the next N fact table writes, simulating a task retry."""
    original_replace = Database.replace

    def inject_duplicates(num_writes):
        written_tables = []

        def replace_with_duplicates(database, table, rows):
            if not rows.isEmpty():
                written_tables.append(table)
            should_duplicate = (
                table == "fact_sales" and written_tables.count(table) <= num_writes
            )
            original_replace(
                database, table, rows.union(rows) if should_duplicate else rows
            )

        monkeypatch.setattr(Database, "replace", replace_with_duplicates)
        return written_tables

    return inject_duplicates


def test_database_repr_hides_credentials():
    # Dummy credentials.
    assert "not-a-secret" not in repr(
        Database("jdbc:none:?password=not-a-secret", {"password": "not-a-secret"})
    )
