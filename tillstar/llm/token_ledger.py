"""Token totals by source, language and tokenizer version, updated incrementally from batches of changes.

Each batch is stored as signed entries: positive for new counts, negative to reverse earlier counts of the same
documents. The new totals are the previous totals plus these entries, so no text is ever counted twice::

    batches/00000002-5f0c9a1e/entries/    signed entries of batch 2
    batches/00000002-5f0c9a1e/totals/     totals after batch 2
    commits/00000002.json                 manifest of committed batches, by id

The commit file is written last and atomically, so a batch is applied in full or not at all. Use one writer at a time.
"""

import json
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct

from tillstar.llm.arrays import Batches
from tillstar.llm.steps import CachedBroadcast, working_space
from tillstar.llm.tokenizer import Tokenizer
from tillstar.llm.words import text_slices
from tillstar.schemas import BIGINT, TEXT, schema_of
from tillstar.sources.files import HadoopFileSystem
from tillstar.sources.literals import no_rows
from tillstar.sources.workspace import MaterializedResult

GROUP = ["source", "lang", "tokenizer"]
COUNTS = schema_of(doc_id=BIGINT, source=TEXT, lang=TEXT, tokenizer=TEXT, tokens=BIGINT)
ENTRIES = schema_of(
    doc_id=BIGINT,
    source=TEXT,
    lang=TEXT,
    tokenizer=TEXT,
    documents=BIGINT,
    tokens=BIGINT,
)
TOTALS = schema_of(
    source=TEXT, lang=TEXT, tokenizer=TEXT, documents=BIGINT, tokens=BIGINT
)


def count_tokens(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return ``doc_id``, ``source``, ``lang``, ``tokenizer`` version and ``tokens`` (0 if no text) for each row."""
    broadcast_tokenizer = CachedBroadcast(documents.sparkSession, tokenizer)

    def count_partition_tokens(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            _, offsets = broadcast_tokenizer.value.encode(batch["text"])
            yield batch.drop_columns("text").append_column(
                "tokens", pa.array(np.diff(offsets))
            )

    texts = documents.select(col("doc_id").cast("long"), "source", "lang", "text")
    counts = texts.mapInArrow(
        count_partition_tokens, "doc_id long, source string, lang string, tokens long"
    )
    return counts.withColumn("tokenizer", lit(tokenizer.version)).select(COUNTS.names)


class TokenLedger:
    """A token ledger stored in ``folder``. It is empty until the first commit."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._files = HadoopFileSystem(spark, folder)

    def totals(self) -> DataFrame:
        """Return ``documents`` and ``tokens`` per non-empty group. A null source or language forms its own group."""
        paths = [f"{batch_path}/totals" for batch_path in self._batch_folders()]
        return (
            self.spark.read.schema(TOTALS).parquet(paths[-1])
            if paths
            else no_rows(self.spark, TOTALS)
        )

    def entries(self) -> DataFrame:
        """Return the signed entries of all committed batches, which sum to :meth:`totals`."""
        paths = [f"{batch_path}/entries" for batch_path in self._batch_folders()]
        return (
            self.spark.read.schema(ENTRIES).parquet(*paths)
            if paths
            else no_rows(self.spark, ENTRIES)
        )

    def commit(
        self,
        batch_id: str,
        counts: DataFrame | None = None,
        deletes: DataFrame | None = None,
    ) -> bool:
        """Apply a batch and return True, or return False without reading it if ``batch_id`` is already committed.

        ``counts`` (see :func:`count_tokens`) are upserted by document and tokenizer, replacing the count, source and
        language. For duplicate keys the highest count is kept, and a null count is treated as 0.
        ``deletes`` remove each ``doc_id`` for all tokenizers and take precedence over upserts in the same batch.
        Deletes of unknown documents and rows with a null ``doc_id`` are ignored. An empty batch only records its id.
        """
        committed = self._committed()
        if str(batch_id) in committed:
            return False
        batch_name = f"{len(committed) + 1:08d}-{uuid4().hex[:8]}"
        batch_path = f"{self.folder}/batches/{batch_name}"
        empty_counts = no_rows(self.spark, COUNTS)
        id_range = {"least_id": F.min("doc_id"), "greatest_id": F.max("doc_id")}
        with working_space(self.spark) as materialize:
            deleted_ids = materialize(
                (deletes or empty_counts).select("doc_id").distinct(), **id_range
            )
            upserts = materialize(
                _deduplicate_counts(counts or empty_counts).join(
                    deleted_ids.rows, "doc_id", "left_anti"
                ),
                **id_range,
            )
            superseded = self._standing(deleted_ids, "doc_id").union(
                self._standing(upserts, "doc_id", "tokenizer")
            )
            reversals = superseded.withColumns(
                {"documents": -col("documents"), "tokens": -col("tokens")}
            )
            entries = _net_totals(upserts.rows.unionByName(reversals), "doc_id", *GROUP)
            entries.sortWithinPartitions("doc_id").write.parquet(
                f"{batch_path}/entries"
            )
        new_entries = self.spark.read.schema(ENTRIES).parquet(f"{batch_path}/entries")
        _net_totals(
            self.totals().unionByName(new_entries.drop("doc_id")), *GROUP
        ).write.parquet(f"{batch_path}/totals")
        manifest = json.dumps({**committed, str(batch_id): batch_name})
        self._files.create_text(
            f"{self.folder}/commits/{len(committed) + 1:08d}.json", manifest
        )
        return True

    def _standing(self, changes: MaterializedResult, *join_keys: str) -> DataFrame:
        """Return the changed documents' existing entries. The id range filter enables Parquet data skipping."""
        in_range = col("doc_id").between(
            changes.metrics["least_id"], changes.metrics["greatest_id"]
        )
        return (
            self.entries()
            .filter(in_range)
            .join(changes.rows, list(join_keys), "left_semi")
            .select(ENTRIES.names)
        )

    def _committed(self) -> dict[str, str]:
        latest_commit = self._files.last_name_matching(
            f"{self.folder}/commits", "*.json"
        )
        return (
            json.loads(self._files.read_text(f"{self.folder}/commits/{latest_commit}"))
            if latest_commit
            else {}
        )

    def _batch_folders(self) -> list[str]:
        return [
            f"{self.folder}/batches/{batch_name}"
            for batch_name in self._committed().values()
        ]


def _deduplicate_counts(counts: DataFrame) -> DataFrame:
    count_struct = struct(
        coalesce("tokens", lit(0)).cast("long").alias("tokens"), "source", "lang"
    )
    grouped = counts.filter(isnotnull("doc_id")).groupBy(
        col("doc_id").cast("long").alias("doc_id"), "tokenizer"
    )
    max_counts = grouped.agg(F.max(count_struct).alias("count"))
    return max_counts.select(
        "doc_id", "tokenizer", "count.*", lit(1).cast("long").alias("documents")
    )


def _net_totals(entries: DataFrame, *group_keys: str) -> DataFrame:
    sums = entries.groupBy(*group_keys).agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")
    )
    return sums.filter((col("documents") != 0) | (col("tokens") != 0))
