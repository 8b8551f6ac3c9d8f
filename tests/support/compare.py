"""Helpers for comparing results as multisets of rows, ignoring order."""

from collections import Counter
from pathlib import Path

import duckdb


def connect_duckdb(data_dir):
    """Return a DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def to_multiset(rows):
    """Count occurrences of each row. Floats are compared to 12 significant digits, all other values exactly."""
    return Counter(
        tuple(
            f"{value + 0:.12g}" if isinstance(value, float) else value for value in row
        )
        for row in rows
    )


def rows_of(frame, *columns):
    return to_multiset((frame.select(*columns) if columns else frame).collect())


def assert_matches_sql(frame, data_dir, query):
    connection = connect_duckdb(data_dir)
    expected = connection.sql(query)
    actual = connection.from_arrow(frame.toArrow())
    assert list(zip(actual.columns, actual.types)) == list(
        zip(expected.columns, expected.types)
    )
    assert to_multiset(actual.fetchall()) == to_multiset(expected.fetchall())


def snapshot_file_mtimes(directory):
    """Map each file to its modification time, so tests can verify that nothing was written."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }
