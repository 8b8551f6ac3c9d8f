"""Run state: a small key-value table, keyed by table name and key name."""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tillstar.functions.times import DEFAULT_FLOOR
from tillstar.operators.merge import OUTCOME, merge
from tillstar.schemas import RUN_STATE_SCHEMA
from tillstar.sources.literals import create_literal_df

# The names under which the landing table's state is stored.
LANDING_TABLE = "raw_sales"
WATERMARK = "last_processed_id"
RUN_BOUND = "max_id_before_current_run"
DATE_FLOOR = "min_date_for_valid_records"

STATE_KEY = ["table_name", "key_name"]


def get_entry(
    state: DataFrame, key_name: str, table_name: str = LANDING_TABLE
) -> DataFrame:
    """Return the state row for the given table and key, if it exists."""
    return state.filter(_is_entry(table_name, [key_name]))


def read_value(
    state: DataFrame, key_name: str, table_name: str = LANDING_TABLE
) -> str | None:
    """Return an entry's value, or None if it is missing or null."""
    row = get_entry(state, key_name, table_name).first()
    return row.key_value if row else None


def read_watermark(state: DataFrame) -> str | None:
    """Return the id up to which all valid documents have been landed, or None if it is not set."""
    return read_value(state, WATERMARK)


def read_run_bound(state: DataFrame) -> int:
    """Return the max landing id before the current run, or 0 unless it is stored as digits that fit in a bigint."""
    match = re.fullmatch(r"0*([0-9]{1,19})", read_value(state, RUN_BOUND) or "")
    return int(match[1]) if match and int(match[1]) < 2**63 else 0


def with_values(
    state: DataFrame, values: Mapping[str, str | None], table_name: str = LANDING_TABLE
) -> DataFrame:
    """Return the run state with the given keys set to the given values."""
    entries = create_literal_df(
        state.sparkSession,
        [(table_name, *entry) for entry in values.items()],
        RUN_STATE_SCHEMA,
    )
    return state.filter(~_is_entry(table_name, values)).unionByName(entries)


def derive_entries_from_landing(
    landed: DataFrame, floor: str = DEFAULT_FLOOR
) -> DataFrame:
    """Build watermark, run bound and date floor entries consistent with the landing table."""
    values = landed.agg(
        F.max("mongo_id").alias(WATERMARK),
        coalesce(F.max("id"), lit(0)).cast("string").alias(RUN_BOUND),
        lit(floor).alias(DATE_FLOOR),
        lit(LANDING_TABLE).alias("table_name"),
    )
    return values.unpivot(
        "table_name", [WATERMARK, RUN_BOUND, DATE_FLOOR], "key_name", "key_value"
    )


def upsert_entries(state: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the run state."""
    return merge(state, updates, STATE_KEY).drop(OUTCOME)


def _is_entry(table_name: str, key_names: Iterable[str]) -> Column:
    return (col("table_name") == table_name) & col("key_name").isin(*key_names)
