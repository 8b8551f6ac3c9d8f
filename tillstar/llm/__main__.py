"""Command-line entry point for the corpus jobs: ``python -m tillstar.llm JOB --data FOLDER --output FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from tillstar.llm import jobs
from tillstar.session import build_session

JOBS = (
    jobs.token_counts,
    jobs.language_model_scores,
    jobs.archive_pages,
    jobs.quality_verdicts,
    jobs.source_mix,
    jobs.texts_without_boilerplate,
    jobs.training_shards,
    jobs.packed_pieces,
    jobs.nearest_vectors,
    jobs.near_duplicates,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="tillstar.llm", description="Prepare a corpus for language-model training."
    )
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).splitlines()[0].replace("%", "%%")
        )
        job_parser.set_defaults(job=job)
        job_parser.add_argument(
            "--data", required=True, help="a folder of <table>.parquet tables"
        )
        job_parser.add_argument(
            "--output", required=True, help="the new Parquet folder for the result"
        )
        if "target" in inspect.signature(job).parameters:
            job_parser.add_argument(
                "--target",
                required=True,
                help="the folder for the ledger, archives or shards",
            )

    args = parser.parse_args(argv)
    job_kwargs = {"target": args.target} if "target" in args else {}
    args.job(build_session(args.master), args.data, **job_kwargs).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
