"""Test the built-in jobs against their reference SQL and through the CLI."""

import pytest

from tests.llm.support import create_corpus_df
from tests.support.compare import assert_matches_sql, to_multiset, rows_of
from tillstar.llm import jobs
from tillstar.llm.__main__ import JOBS, main


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(jobs.archive_pages, jobs.ARCHIVE_PAGES_SQL, id="archive_pages"),
        pytest.param(
            jobs.nearest_vectors, jobs.NEAREST_VECTORS_SQL, id="nearest_vectors"
        ),
        pytest.param(
            jobs.near_duplicates, jobs.NEAR_DUPLICATES_SQL, id="near_duplicates"
        ),
    ],
)
def test_job_matches_reference_sql(spark, sample_dir, job, statement):
    assert_matches_sql(job(spark, sample_dir), sample_dir, statement)


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in JOBS)


def test_token_counts_applies_each_batch_to_ledger_exactly_once(
    spark, tmp_path, plain_ids
):
    batches = {
        "monday": [(1, "one text"), (2, "another")],
        "tuesday": [(2, "another, but revised")],
    }
    for name, rows in batches.items():
        create_corpus_df(spark, rows).write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
    for run_index, name in enumerate([*batches, "monday"]):
        output = f"{tmp_path}/totals-{run_index}"
        main(
            [
                "token_counts",
                "--data",
                f"{tmp_path}/{name}",
                "--target",
                f"{tmp_path}/ledger",
                "--output",
                output,
            ]
        )
    expected_tokens = len(plain_ids("one text")) + len(
        plain_ids("another, but revised")
    )
    assert rows_of(spark.read.parquet(output), "documents", "tokens") == to_multiset(
        [(2, expected_tokens)]
    )
