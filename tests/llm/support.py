"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

import pyarrow as pa

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two WORDS",
    "ÄÖ äö İi joined too \x1cand\x85more 😀 \x00",
    "line\r\nline\r\n\nline\n\n",
    "x" * 70_000,
]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return words((text or "").encode().lower().decode())


def generate_text(seed, length, vocabulary=5000):
    """Generate a text of random words, each with three to seven lowercase letters."""
    rng = random.Random(seed)
    word_ids = (rng.randrange(vocabulary) for _ in range(length))
    return " ".join(
        "".join(chr(97 + (n * 7919 + 1) // 26**i % 26) for i in range(3 + n % 5))
        for n in word_ids
    )


def create_partitioned_df(spark, rows, schema, partitions=3):
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).repartition(
        partitions
    )


def create_corpus_df(spark, rows, partitions=3):
    """Create a documents DataFrame from tuples of ID, text and, optionally, language and source."""
    return create_partitioned_df(spark, rows, DOCUMENTS_SCHEMA, partitions)


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with an operator's internal columns."""
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in ("row", "count", "odd.name", *names))
    )
