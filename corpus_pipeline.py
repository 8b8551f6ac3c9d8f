"""From raw documents to packed training sequences, in five stages.

Each stage takes the Spark session, the previous stage's output, and the input table directory. Its result is
materialized as Parquet, so losing an executor only requires recomputing part of one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillstar.llm import quality
from tillstar.llm.jobs import SOURCE_WEIGHTS, read_corpus_table
from tillstar.llm.line_templates import TemplateSettings, drop_recurring_lines
from tillstar.llm.mixing import (
    apply_mix,
    assign_round_robin_weights,
    compute_document_sizes,
    plan_mix,
)
from tillstar.llm.near_duplicates import drop_near_duplicates
from tillstar.llm.packing import pack_documents
from tillstar.llm.tokenizer import Tokenizer
from tillstar.session import build_session
from tillstar.sources.workspace import scratch_space

# Preserve lines shared by near-duplicates so the next stage can drop whole documents without leaving fragments.
BOILERPLATE_SETTINGS = TemplateSettings(spare_copies=True)


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rule or a per-language threshold calibrated from the labels."""
    return quality.keep_good(
        docs, quality.calibrate(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines matching a recurring template, except in its first document. Drop documents left with no words."""
    cleaned_df = drop_recurring_lines(docs, BOILERPLATE_SETTINGS, drop_emptied=True)
    return cleaned_df.withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their 5-word shingles, keeping the first in each group."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count. Drop documents with no words."""
    sizes_df = compute_document_sizes(docs)
    return apply_mix(
        docs, plan_mix(sizes_df, assign_round_robin_weights(sizes_df, SOURCE_WEIGHTS))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token IDs for each piece of each document copy, with its position in a 2048-token sequence."""
    return pack_documents(docs, Tokenizer.load())


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. The final stage materializes its own output, so intermediates can be deleted."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with scratch_space(spark) as materialize:
        for _, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir)).rows
        return final_stage(spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        help="the folder of documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="the new Parquet folder for the packed pieces"
    )
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
