"""Tests for streaming queries under restarts, batch replays and out-of-order data."""

import os
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.compare import to_multiset, snapshot_file_mtimes, rows_of
from tests.support.tables import DST_GAP_TIME, document, make_landed_row, write_parquet
from tests.support.warehouses import assert_equals_first_load
from tillstar import schemas
from tillstar.plans.settings import LoadSettings, Step, stop_after
from tillstar.sources import workspace
from tillstar.sources.files import HadoopFileSystem
from tillstar.sources.table import Table
from tillstar.streaming.documents import (
    INGEST_COUNTS_SCHEMA,
    stream_to_ingest_counts,
    stream_to_warehouse,
)
from tillstar.streaming.inbox import Inbox
from tillstar.streaming.landed_rows import (
    HOURLY_SALES_SCHEMA,
    SEEN_SALES_SCHEMA,
    stream_to_hourly_sales,
    stream_to_products,
    stream_to_staging,
)


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(
        spark,
        str(tmp_path / "inbox"),
        str(tmp_path / "checkpoint"),
        max_bytes_per_batch=1,
    )


@pytest.fixture
def deliver(tmp_path):
    """Return a function that adds a file to the stream's input directory. Each file forms its own micro-batch."""

    def write_batch(rows, schema=schemas.LANDING_SCHEMA):
        path = tmp_path / "inbox" / f"{len(list(tmp_path.glob('inbox/*')))}.parquet"
        write_parquet(path, rows, schema)
        return path

    return write_batch


def crash_after_first_commit(monkeypatch, run_stream):
    """Run the stream and fail it after a batch is committed to the table but before it is checkpointed."""
    original_create_text = HadoopFileSystem.create_text

    def create_text_then_fail(fs, path, text):
        original_create_text(fs, path, text)
        raise ConnectionError("the process is gone")

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="the process is gone"
    ):
        patched.setattr(HadoopFileSystem, "create_text", create_text_then_fail)
        run_stream()


def test_sales_are_staged_exactly_once_across_restarts_and_replays(
    spark, tmp_path, inbox, deliver, monkeypatch
):
    def open_staging():
        return Table(spark, str(tmp_path / "staging"), schemas.STAGING_SCHEMA)

    deliver(
        [
            make_landed_row(1),
            make_landed_row(2),
            make_landed_row(3, brand=None),
            make_landed_row(4, event_time=None),
        ]
    )
    deliver([make_landed_row(5, brand=None), make_landed_row(6, brand="Acme")])
    assert stream_to_staging(inbox, open_staging()) == 2

    old_mtime = datetime(2001, 1, 1).timestamp()
    os.utime(
        deliver(
            [
                make_landed_row(7),
                make_landed_row(8, brand="late", event_time=DST_GAP_TIME),
            ]
        ),
        (old_mtime, old_mtime),
    )
    crash_after_first_commit(
        monkeypatch, lambda: stream_to_staging(inbox, open_staging())
    )
    deliver([make_landed_row(9, brand="late", event_time=DST_GAP_TIME)])
    assert stream_to_staging(inbox, open_staging()) == 2
    assert rows_of(open_staging().read(), "brand") == to_multiset(
        [("acme",), (None,), ("Acme",), ("late",)]
    )
    assert not (tmp_path / "checkpoint" / "state").exists()


def test_late_sales_update_hourly_totals_without_double_counting_on_replay(
    spark, tmp_path, inbox, deliver, monkeypatch
):
    def open_totals():
        return Table(spark, str(tmp_path / "totals"), HOURLY_SALES_SCHEMA)

    def run_stream():
        return stream_to_hourly_sales(
            inbox,
            Table(spark, str(tmp_path / "seen"), SEEN_SALES_SCHEMA),
            open_totals(),
        )

    past_hour = datetime(2020, 3, 8, 2)
    latest_hour = datetime(2021, 5, 3, 14)
    deliver(
        [
            make_landed_row(1, event_time=DST_GAP_TIME),
            make_landed_row(2, category_code=None, price=None),
        ]
    )
    run_stream()
    assert rows_of(open_totals().read()) == to_multiset(
        [(past_hour, "toaster", 1, 10), (latest_hour, None, 1, 0)]
    )

    deliver(
        [
            make_landed_row(3, event_time=DST_GAP_TIME),
            make_landed_row(4, event_time=DST_GAP_TIME, price=Decimal("0.50")),
        ]
    )
    crash_after_first_commit(monkeypatch, run_stream)
    assert run_stream() == 1
    assert rows_of(open_totals().read()) == to_multiset(
        [(past_hour, "toaster", 2, Decimal("10.50")), (latest_hour, None, 1, 0)]
    )


def test_stream_raises_when_restarted_with_different_checkpoint(
    spark, tmp_path, inbox, deliver
):
    def open_staging():
        return Table(spark, str(tmp_path / "staging"), schemas.STAGING_SCHEMA)

    deliver([make_landed_row(1)])
    stream_to_staging(inbox, open_staging())
    deliver([make_landed_row(2, brand="new")])
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        stream_to_staging(
            Inbox(spark, inbox.folder, str(tmp_path / "new checkpoint")), open_staging()
        )


def test_late_arriving_stale_row_does_not_overwrite_product(
    spark, tmp_path, inbox, deliver
):
    products = Table(
        spark, str(tmp_path / "products"), schemas.PRODUCTS_WITH_SOURCE_ID_SCHEMA
    )
    for rows in (
        [make_landed_row(2, brand="same")],
        [
            make_landed_row(9, brand="same"),
            make_landed_row(10, brand="too old", event_time=datetime(2020, 1, 1)),
        ],
        [
            make_landed_row(5, brand="in between"),
            make_landed_row(6, product_id=0, brand=None),
            make_landed_row(7, product_id=-1),
        ],
    ):
        deliver(rows)
        stream_to_products(inbox, products)
    assert rows_of(products.read(), "id", "brand") == to_multiset(
        [("BX", "same"), ("A", None)]
    )


def test_ingest_counts_are_correct_after_replay(
    spark, tmp_path, inbox, deliver, monkeypatch
):
    def open_counts():
        return Table(spark, str(tmp_path / "counts"), INGEST_COUNTS_SCHEMA)

    deliver([document(2), {"mongo_id": "no time", "body": "{"}], schemas.SALE_DOCUMENTS)
    crash_after_first_commit(
        monkeypatch, lambda: stream_to_ingest_counts(inbox, open_counts())
    )
    deliver([document(1), document(3, price=None)], schemas.SALE_DOCUMENTS)
    stream_to_ingest_counts(inbox, open_counts())
    assert rows_of(open_counts().read()) == to_multiset(
        [
            (datetime(2021, 5, 3, 13), 3, 2, 0, 0, 1, document(2)["mongo_id"]),
            (None, 1, 0, 1, 0, 0, None),
        ]
    )


@pytest.mark.parametrize(
    "last_step", [Step.ROWS_LANDED, Step.DIMENSIONS_WRITTEN, Step.FACTS_WRITTEN]
)
def test_streamed_warehouse_matches_full_load(
    spark, tmp_path, inbox, deliver, last_step
):
    folder = str(tmp_path / "warehouse")
    newer_documents = [
        document(8, brand="newest"),
        document(7),
        document(9, without=["price"]),
    ]
    older_documents = [
        document(1),
        document(2, brand="older", event_time="2021-04-30 00:00:00 UTC"),
        document(3, user_id="guest"),
    ]
    deliver(newer_documents, schemas.SALE_DOCUMENTS)
    stream_to_warehouse(inbox, folder)

    deliver(older_documents, schemas.SALE_DOCUMENTS)
    with pytest.raises(StreamingQueryException, match="stopped after"):
        stream_to_warehouse(inbox, folder, LoadSettings(on_step=stop_after(last_step)))
    assert stream_to_warehouse(inbox, folder) == 1
    assert_equals_first_load(spark, folder, older_documents + newer_documents)

    mtimes_before = snapshot_file_mtimes(folder)
    assert stream_to_warehouse(inbox, folder) == 0
    assert snapshot_file_mtimes(folder) == mtimes_before


def test_batch_materializes_only_redelivered_landed_ids(
    spark, tmp_path, inbox, deliver, monkeypatch
):
    folder = str(tmp_path / "warehouse")
    documents = [document(i, product_id=i) for i in range(50)]
    deliver(documents[1:-1], schemas.SALE_DOCUMENTS)
    stream_to_warehouse(inbox, folder)

    original_save, saved = workspace._save, []
    monkeypatch.setattr(
        workspace,
        "_save",
        lambda *args, **metrics: saved.append(original_save(*args, **metrics))
        or saved[-1],
    )
    deliver([documents[0], documents[20], documents[-1]], schemas.SALE_DOCUMENTS)
    stream_to_warehouse(inbox, folder)
    assert max(result.row_count for result in saved) == 3
    assert_equals_first_load(spark, folder, documents)
