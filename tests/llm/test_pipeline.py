import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support.compare import to_multiset, rows_of
from tillstar.llm import steps
from tillstar.llm.packing import assemble_sequences

FOOTER = "All rights reserved by the made-up press"


def write_tables(spark, folder, rows):
    docs_df = with_conflicting_columns(
        create_corpus_df(spark, rows).selectExpr(
            "*", "bigint(length(text)) AS n_chars"
        ),
        "kept",
        "size",
    )
    docs_df.write.parquet(f"{folder}/documents.parquet")
    docs_df.selectExpr("doc_id", "int(text != upper(text)) AS quality").write.parquet(
        f"{folder}/labels.parquet"
    )
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_each_stage_processes_previous_stage_output(
    spark, tmp_path, monkeypatch, session_settings
):
    clean_rows = [
        (n, f"{generate_text(n, 80)}\n{FOOTER}", "en", "a" if n < 80 else None)
        for n in range(100)
    ]
    near_duplicate = (100, f"{generate_text(1, 80)} and more", "en", "a")
    low_quality_rows = [
        (101 + n, text, "en", "a")
        for n, text in enumerate([*EDGE_CASE_TEXTS, generate_text(500, 80).upper()])
    ]
    results = [
        write_tables(spark, tmp_path, [*clean_rows, near_duplicate, *low_quality_rows])
    ]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, results[-1], str(tmp_path)).write.parquet(str(tmp_path / name))
        results.append(spark.read.parquet(str(tmp_path / name)))
    docs_df, filtered_df, cleaned_df, deduplicated_df, mixed_df, packed_df = results

    assert all(df.schema == docs_df.schema for df in results[:-1])
    assert (
        rows_of(filtered_df, "doc_id")
        == rows_of(cleaned_df, "doc_id")
        == to_multiset((n,) for n in range(101))
    )
    assert rows_of(
        cleaned_df.filter(cleaned_df.text.contains(FOOTER)), "doc_id"
    ) == to_multiset([(0,)])
    assert cleaned_df.filter("n_chars != length(text)").count() == 0
    assert rows_of(deduplicated_df, "doc_id") == to_multiset((n,) for n in range(100))
    source_counts = rows_of(mixed_df, "source")
    assert (source_counts["a",], source_counts[None,]) == (pytest.approx(40, abs=1), 60)
    assert rows_of(packed_df.filter("piece = 0"), "doc_id") == rows_of(
        mixed_df, "doc_id"
    )

    # The output must be identical when the corpus is too large for broadcast joins.
    monkeypatch.setattr(steps, "MAX_BROADCAST_BYTES", 0)
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    sequences = [
        assemble_sequences(pieces_df)
        for pieces_df in (packed_df, corpus_pipeline.run(spark, str(tmp_path)))
    ]
    assert sorted(sequences[0].collect()) == sorted(sequences[1].collect())


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_large_near_duplicate_group_reduces_to_one_intact_document(spark):
    lines = [generate_text(n, 30) for n in range(10)]
    copies = [
        "\n".join(lines).replace(
            lines[n % 10], f"{generate_text(n + 50, 1)} {lines[n % 10]}"
        )
        for n in range(40)
    ]
    cleaned_df = corpus_pipeline.remove_boilerplate(
        spark, create_corpus_df(spark, enumerate(copies)), ""
    )
    assert rows_of(
        corpus_pipeline.remove_near_duplicates(spark, cleaned_df, ""), "text"
    ) == to_multiset([(copies[0],)])


def jaccard_similarity(*texts):
    first, second = (
        {*zip(*(words(text)[start:] for start in range(5)))} for text in texts
    )
    return len(first & second) / len(first | second)


def deduplicate_texts(spark, texts):
    cleaned_df = corpus_pipeline.remove_boilerplate(
        spark, create_corpus_df(spark, enumerate(texts)), ""
    )
    return [
        row.text
        for row in corpus_pipeline.remove_near_duplicates(spark, cleaned_df, "")
        .orderBy("doc_id")
        .collect()
    ]


def test_deduplicates_shared_line_in_documents_below_similarity_threshold(spark):
    texts, expected = [], []
    for n in range(0, 15, 3):
        first, second = (
            f"{generate_text(n, 60)}\n{generate_text(n + seed_offset, 15)}"
            for seed_offset in (1, 2)
        )
        assert jaccard_similarity(first, second) == pytest.approx(0.65, abs=0.01)
        texts += [first, second]
        expected += [first, generate_text(n + 2, 15)]
    assert deduplicate_texts(spark, texts) == expected


def test_deduplicates_shared_line_when_boilerplate_removal_drops_similarity_below_threshold(
    spark,
):
    notice = generate_text(0, 200)
    line = generate_text(1, 60)
    unique_lines = [generate_text(2, 900), generate_text(3, 15), generate_text(4, 15)]
    texts = [
        f"{notice}\n{unique_lines[0]}",
        f"{notice}\n{line}\n{unique_lines[1]}",
        f"{notice}\n{line}\n{unique_lines[2]}",
    ]
    assert jaccard_similarity(*texts[1:]) > 0.8
    assert deduplicate_texts(spark, texts) == [
        texts[0],
        f"{line}\n{unique_lines[1]}",
        unique_lines[2],
    ]
