"""Write streaming micro-batches to a table with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillstar.sources.table import CommitMetadata, Table

# Commit metadata keys for sink tables. The query id is stored in the checkpoint, so it is stable across restarts.
STREAM_ID_KEY = "stream_id"
LAST_BATCH_KEY = "last_batch"


def make_idempotent_batch_writer(
    table: Table, write_fn: Callable[[DataFrame, CommitMetadata], object]
) -> Callable[[DataFrame, int], None]:
    """Return a ``foreachBatch`` function that calls ``write_fn(batch_df, metadata)``, skipping committed batches.

    ``write_fn`` must pass the metadata to the table so that the batch id is committed atomically with the data.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if table.notes.get(STREAM_ID_KEY, stream_id) != stream_id:
            raise RuntimeError(
                f"{table.folder} was fed under another checkpoint and would count its rows again"
            )
        if batch_id > table.notes.get(LAST_BATCH_KEY, -1):
            write_fn(batch_df, {STREAM_ID_KEY: stream_id, LAST_BATCH_KEY: batch_id})

    return write_batch
