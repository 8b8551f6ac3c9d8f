"""Predefined jobs over a directory containing the ``documents``, ``labels``, ``pages`` and ``embeddings`` tables.

Where a job can be expressed in SQL, the constant below it holds the equivalent DuckDB query, used by the tests.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit

from tillstar.llm import quality
from tillstar.llm.line_templates import report_recurring_lines
from tillstar.llm.mixing import (
    assign_round_robin_weights,
    compute_document_sizes,
    plan_mix,
)
from tillstar.llm.near_duplicates import find_near_duplicate_groups
from tillstar.llm.packing import pack_documents
from tillstar.llm.page_archive import index_pages, write_pages
from tillstar.llm.shingles import Similarity
from tillstar.llm.suffix_tree import train_tree, score_documents
from tillstar.llm.token_ledger import TokenLedger, count_tokens
from tillstar.llm.tokenizer import Tokenizer
from tillstar.llm.top_k import quantise, top_k
from tillstar.llm.training_order import read_shards, write_shards
from tillstar.sources.files import HadoopFileSystem
from tillstar.sources.workspace import new_work_path

# Mixing weights, assigned round-robin to the sources in name order.
SOURCE_WEIGHTS = (1, 2, 3)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Commit token counts to a ledger, once per input directory and tokenizer version, and return its totals."""
    ledger = TokenLedger(spark, target or new_work_path(spark, "token-ledger"))
    tokenizer = Tokenizer.load(folder=tokenizer_dir)
    counts = count_tokens(read_corpus_table(spark, data_dir, "documents"), tokenizer)
    ledger.commit(
        f"{HadoopFileSystem(spark, data_dir).absolute(data_dir)} {tokenizer.version}",
        counts,
    )
    return ledger.totals()


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a suffix tree trained on a 90% split. The rest are flagged as ``held_out``."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 10 == 0
    tree = train_tree(documents.filter(~is_held_out))
    return score_documents(documents, tree).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(tree.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "mean_depth",
    )


def archive_pages(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, storing duplicate payloads as revisit records, and return the archive index."""
    output_dir = target or new_work_path(spark, "archives")
    write_pages(read_corpus_table(spark, data_dir, "pages"), output_dir)
    return index_pages(spark, output_dir)


ARCHIVE_PAGES_SQL = """
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
        if(payload_bytes >= 100, nullif(min(page_id) OVER (PARTITION BY html), page_id), NULL) AS refers_to
    FROM pages)"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against per-language quality thresholds calibrated on the labels."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return quality.evaluate_quality(
        documents,
        quality.calibrate(documents, read_corpus_table(spark, data_dir, "labels")),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a weighted mix of the same size as the corpus."""
    sizes = compute_document_sizes(read_corpus_table(spark, data_dir, "documents"))
    plan = plan_mix(sizes, assign_round_robin_weights(sizes, SOURCE_WEIGHTS))
    n_sampled_words = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "source", "copies"
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines whose template occurs in an earlier document. Return the cleaned texts and dropped line numbers."""
    return report_recurring_lines(read_corpus_table(spark, data_dir, "documents"))


def training_shards(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as shuffled binary sequences, then read them back and return one checksum per slot."""
    output_dir = target or new_work_path(spark, "shards")
    write_shards(
        read_corpus_table(spark, data_dir, "documents"),
        output_dir,
        Tokenizer.load(folder=tokenizer_dir),
    )
    return read_shards(spark, output_dir).select(
        "slot", "shard", "sequence", crc32("ids").alias("ids_crc32")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2048-token sequences, splitting only those that exceed the sequence length."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return pack_documents(
        documents, Tokenizer.load(folder=tokenizer_dir), with_ids=False
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, *, k: int = 5, query_step: int = 50
) -> DataFrame:
    """Return each query's top ``k`` neighbours by integer inner product, excluding the query itself.

    The queries are the vectors whose id is a multiple of ``query_step``.
    """
    vectors = quantise(read_corpus_table(spark, data_dir, "embeddings"))
    return top_k(vectors.filter(col("vec_id") % query_step == 0), vectors, k)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
scores AS (
    SELECT query.vec_id AS query_id, other.vec_id,
        coalesce(list_sum(list_transform(query.vector, lambda x, i: x * other.vector[i])), 0)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id <> other.vec_id WHERE query.vec_id % 50 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked, directly or transitively, by at least 85% Jaccard similarity on 3-word shingles."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), Similarity(words=3, percent=85)
    )


NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct(list_transform(range(1, greatest(len(words) - 2, least(len(words), 1)) + 1),
        lambda start: array_to_string(words[start:start + 2], ' '))) AS shingles
    FROM (SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words FROM documents)),
uses AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id, b.doc_id AS partner FROM uses AS a JOIN uses AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reach AS (SELECT doc_id, doc_id AS origin FROM sets UNION SELECT partner, origin FROM reach JOIN links USING (doc_id))
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(origin) AS component_id FROM reach GROUP BY ALL) USING (doc_id)"""
