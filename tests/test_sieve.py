"""Tests that the key prefilter preserves all rows and excludes unaffected rows from correction shuffles."""

import pytest

from tests.support.compare import to_multiset, rows_of
from tests.support.tables import document, make_fact_row, make_landed_row, write_tables
from tillstar.jobs import repairs
from tillstar.operators import sieve
from tillstar.plans import corrections
from tillstar.sources.warehouse import Warehouse


@pytest.mark.parametrize("max_words", [1, sieve.MAX_WORDS])
def test_prefilter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, max_words
):
    monkeypatch.setattr(sieve, "MAX_WORDS", max_words)
    df = spark.range(2000).selectExpr(
        "nullif(id % 1000, 0) AS number", "nullif(string(id % 8), '4') AS text"
    )
    matching_df = df.filter("number IS NULL OR number % 50 = 0")
    keys_df = matching_df.selectExpr("int(number) AS its_number", "text")
    candidates, non_candidates = map(
        rows_of, sieve.split_by_candidate_keys(df, df.columns, keys_df, 40, always=True)
    )
    assert candidates + non_candidates == rows_of(df)
    assert not rows_of(matching_df) - candidates


def test_unedited_landed_rows_are_excluded_from_shuffles(
    spark, tmp_path, monkeypatch, session_settings
):
    shuffled_row_counts = []

    def wrap_with_row_count(func):
        def wrapper(landed_df, *args):
            shuffled_row_counts.append(landed_df.count())
            return func(landed_df, *args)

        return wrapper

    for name in ("outdated_rows", "overlaid"):
        monkeypatch.setattr(
            corrections, name, wrap_with_row_count(getattr(corrections, name))
        )
    monkeypatch.setattr(sieve, "FEW_KEYS", 0)
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    unedited_ids = range(3, 500)
    data_dir = write_tables(
        tmp_path / "stored",
        raw_sales=[
            make_landed_row(1),
            make_landed_row(2, price=5),
            *(make_landed_row(n, product_id=1000 + n) for n in unedited_ids),
        ],
        document_edits=[{"edit_id": 1, **document(1, price=12)}],
        fact_sales=[
            make_fact_row(fact_id, 2021050314, key, 0, 99)
            for fact_id, key in enumerate(["BX", "C"])
        ],
    )
    changed_df = repairs.reland_edited_documents(spark, data_dir, target=str(tmp_path))
    assert rows_of(changed_df) == to_multiset([(2021050314, "BX", 1, 1, 1, 2, 17)])

    warehouse = Warehouse(spark, str(tmp_path))
    assert rows_of(warehouse.landing.read(), "id", "price") == to_multiset(
        [(1, 12), (2, 5), *((n, 10) for n in unedited_ids)]
    )
    assert rows_of(warehouse.facts.read(), "id", "sales_count", "price") == to_multiset(
        [(0, 2, 17), (1, 0, 99)]
    )
    assert len(shuffled_row_counts) == 2 and max(shuffled_row_counts) < 25
