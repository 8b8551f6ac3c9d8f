"""Streaming source for files arriving in a directory."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tillstar.schemas import SALE_DOCUMENTS, TEXT, schema_of
from tillstar.sources.files import HadoopFileSystem


@dataclass(frozen=True)
class Inbox:
    """A streaming source that reads ``folder`` recursively and tracks processed files in ``checkpoint``.

    Reads Parquet by default, or JSON Lines documents if ``json_lines`` is set.
    """

    spark: SparkSession
    folder: str
    checkpoint: str
    json_lines: bool = False
    max_bytes_per_batch: int = 256 * 2**30

    def read(self, schema: StructType) -> DataFrame:
        """Return a streaming DataFrame over all unprocessed files, regardless of their age."""
        options = {
            "recursiveFileLookup": True,
            "maxFileAge": "36500d",
            "maxBytesPerTrigger": self.max_bytes_per_batch,
        }
        return self.spark.readStream.load(
            self.folder, "text" if self.json_lines else "parquet", schema, **options
        )

    def read_documents(self) -> DataFrame:
        return self.read(schema_of(body=TEXT) if self.json_lines else SALE_DOCUMENTS)

    def drain(
        self, stream_df: DataFrame, write_batch: Callable[[DataFrame, int], None]
    ) -> int:
        """Process all available files for a stream built on :meth:`read`, then stop and return the number of batches.

        An interrupted batch is passed to ``write_batch`` again on restart, with the same batch id.
        """
        batch_ids = []

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            write_batch(batch_df, batch_id)
            batch_ids.append(batch_id)

        writer = stream_df.writeStream.foreachBatch(process_batch).trigger(
            availableNow=True
        )
        query = writer.option("checkpointLocation", self.checkpoint).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return len(batch_ids)

    def replay(self, df: DataFrame, key_col: str, num_buckets: int) -> Iterator[int]:
        """Backfill a stored table by publishing its rows to the source directory in buckets, yielding after each.

        Rows are hash-partitioned on ``key_col``, so each bucket spans the full range of ids and dates. The published
        files are deleted when the generator finishes.
        """
        fs = HadoopFileSystem(self.spark, self.folder)
        with fs.temporary_folder(self.folder) as replay_dir:
            bucket_col = pmod(xxhash64(key_col), lit(num_buckets))
            df.withColumn("delivery", bucket_col).write.partitionBy("delivery").parquet(
                f"{replay_dir}/_waiting"
            )
            for bucket_id in range(num_buckets):
                if fs.exists(
                    partition_dir := f"{replay_dir}/_waiting/delivery={bucket_id}"
                ):
                    fs.move(partition_dir, f"{replay_dir}/{bucket_id}")
                yield bucket_id
