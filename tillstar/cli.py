"""Command-line interface: ``python -m tillstar <command>``."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.times import DEFAULT_FLOOR
from tillstar.jobs.catalog import JOBS, Job
from tillstar.jobs.reports import publish_star_to_database
from tillstar.plans.corrections import reland_edits
from tillstar.plans.dimensions import ProductMergeError
from tillstar.plans.facts import Progress
from tillstar.plans.landing import (
    BadDocumentError,
    append_extract,
    set_watermark,
    get_start_watermark,
)
from tillstar.plans.load import run_load
from tillstar.plans.repair import repair_star
from tillstar.plans.settings import LoadSettings
from tillstar.plans.star import refresh_star
from tillstar.plans.views import register_views
from tillstar.session import build_session
from tillstar.sources.database import Database
from tillstar.sources.document_store import read_collection
from tillstar.sources.extracts import read_csv_extract, read_parquet_extract
from tillstar.sources.json_lines import read_json_lines
from tillstar.sources.stored import read_document_files, read_edit_files
from tillstar.sources.warehouse import STORED_TABLES, Warehouse
from tillstar.streaming.documents import stream_to_warehouse
from tillstar.streaming.inbox import Inbox

FILE_READERS = {
    "parquet": read_document_files,
    "json-lines": read_json_lines,
    "extended-json": partial(read_json_lines, extended_json=True),
}
EXTRACT_READERS = {"parquet": read_parquet_extract, "csv": read_csv_extract}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        _list_jobs()
        return 0
    if args.command == "run":
        try:
            args.settings = _parse_job_settings(JOBS[args.job], args.set)
        except ValueError as error:
            parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillstar").setLevel(logging.INFO)
    try:
        args.action(build_session(args.master), args)
    except (
        BadDocumentError,
        ProductMergeError,
        AnalysisException,
        FileNotFoundError,
        FileExistsError,
    ) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.format in FILE_READERS:
        documents_df = FILE_READERS[args.format](spark, args.source)
    else:
        database, _, collection = args.source.partition(".")
        watermark = (
            None
            if args.from_scratch
            else get_start_watermark(Warehouse(spark, args.warehouse))
        )
        documents_df = read_collection(
            spark,
            {
                **_read_connection_options(args),
                "database": database,
                "collection": collection,
            },
            watermark,
        )
    settings = _build_load_settings(
        spark, args, start_from_scratch=args.from_scratch, landing_slices=args.slices
    )
    run_load(documents_df, args.warehouse, settings)


def _append(spark: SparkSession, args: argparse.Namespace) -> None:
    append_extract(
        EXTRACT_READERS[args.format](spark, args.source),
        _open_loaded_warehouse(spark, args),
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    stream_source = Inbox(
        spark,
        args.inbox,
        f"{args.warehouse}/_stream_checkpoint",
        json_lines=args.format == "json-lines",
    )
    print(
        f"{stream_to_warehouse(stream_source, args.warehouse, _build_load_settings(spark, args))} batches loaded"
    )


def _adopt(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, args.warehouse)
    if not all(table.is_empty() for table in warehouse.tables.values()):
        raise FileExistsError(f"{args.warehouse} already holds a warehouse")
    if args.url:
        warehouse.copy_from_database(
            Database(args.url, _read_connection_options(args), args.connections)
        )
    else:
        warehouse.copy_from(args.data, *STORED_TABLES)


def _set_mark(spark: SparkSession, args: argparse.Namespace) -> None:
    set_watermark(_open_loaded_warehouse(spark, args), args.document_id)


def _set_floor(spark: SparkSession, args: argparse.Namespace) -> None:
    refresh_star(_open_loaded_warehouse(spark, args), LoadSettings(args.floor))


def _reland(spark: SparkSession, args: argparse.Namespace) -> None:
    documents_df = read_document_files(spark, args.source)
    edits_df = read_edit_files(spark, args.edits)
    reland_edits(
        documents_df,
        edits_df,
        _open_loaded_warehouse(spark, args),
        LoadSettings(_resolve_floor(spark, args)),
    )


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    repair_star(_open_loaded_warehouse(spark, args), _resolve_floor(spark, args))


def _list_unused(spark: SparkSession, args: argparse.Namespace) -> None:
    for path in _open_loaded_warehouse(spark, args).unused_paths():
        print(path)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    database = Database(args.url, _read_connection_options(args), args.connections)
    publish_star_to_database(
        spark, args.data, database=database, target=args.target
    ).show(truncate=False)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_or_show(JOBS[args.job](spark, args.data, **args.settings), args)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    register_views(spark, args.data, args.floor or DEFAULT_FLOOR)
    _write_or_show(spark.sql(args.statement), args)


def _list_jobs() -> None:
    for name, job in JOBS.items():
        defaults = " ".join(
            f"{setting}={default}"
            for setting, default in _get_job_defaults(job).items()
        )
        print(
            f"{name} {defaults}".rstrip(),
            f"    {inspect.getdoc(job).splitlines()[0]}",
            sep="\n",
        )


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def _open_loaded_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    warehouse = Warehouse(spark, args.warehouse)
    if warehouse.landing.is_empty():
        raise FileNotFoundError(f"{args.warehouse} holds no loaded warehouse")
    return warehouse


def _read_connection_options(args: argparse.Namespace) -> dict[str, str]:
    """Read connection options from a file to keep passwords out of the process list."""
    return json.loads(args.options_file.read_text()) if args.options_file else {}


def _resolve_floor(spark: SparkSession, args: argparse.Namespace) -> str:
    """Return the requested, stored or default cutoff. Omitting ``--floor`` must not change a loaded star schema."""
    if args.floor or getattr(args, "from_scratch", False):
        return args.floor or DEFAULT_FLOOR
    return Progress.of(Warehouse(spark, args.warehouse).facts).floor or DEFAULT_FLOOR


def _build_load_settings(
    spark: SparkSession, args: argparse.Namespace, **kwargs
) -> LoadSettings:
    strict_flags = {
        "strict_documents": args.strict_documents,
        "strict_products": args.strict_products,
    }
    return LoadSettings(_resolve_floor(spark, args), **strict_flags, **kwargs)


def _get_job_defaults(job: Job) -> dict:
    parameters = inspect.signature(job).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    }


def _parse_job_settings(job: Job, assignments: Sequence[str]) -> dict:
    """Parse NAME=VALUE strings into job keyword arguments, converting each value to the type of its default."""
    defaults, settings = _get_job_defaults(job), {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in defaults:
            raise ValueError(
                f"{job.__name__} has no setting {name!r}; it has: {', '.join(defaults) or 'none'}"
            )
        settings[name] = _parse_setting_value(defaults[name], raw_value)
    return settings


def _parse_setting_value(default: object, raw_value: str) -> object:
    if isinstance(default, bool):
        if raw_value.lower() not in ("true", "false"):
            raise ValueError(f"{raw_value!r} is neither true nor false")
        return raw_value.lower() == "true"
    if isinstance(default, tuple):
        return tuple(raw_value.split(","))
    return raw_value if default is None else type(default)(raw_value)


# Options shared by multiple subcommands.
_SHARED_OPTIONS = {
    "--data": {
        "required": True,
        "help": "a warehouse, or a folder of <table>.parquet tables",
    },
    "--warehouse": {"required": True, "help": "the folder of the warehouse"},
    "--floor": {
        "help": f"only sales after this time count; a new warehouse starts with {DEFAULT_FLOOR}"
    },
    "--strict-documents": {
        "action": "store_true",
        "help": "fail on a document with a bad value",
    },
    "--strict-products": {
        "action": "store_true",
        "help": "fail on a product that is in conflict",
    },
    "--options-file": {
        "type": Path,
        "help": "JSON file of connection options, such as user and password",
    },
    "--connections": {
        "type": int,
        "default": Database.connections,
        "help": "connections per table",
    },
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
    "--rows": {"type": int, "default": 20, "help": "how many rows to show"},
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillstar", description="Load, check and report on a sales warehouse."
    )
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    subparsers = parser.add_subparsers(dest="command", required=True)
    load_options = ("--warehouse", "--floor", "--strict-documents", "--strict-products")
    connection_options = ("--options-file", "--connections")
    report_options = ("--data", "--output", "--rows")

    def add_command(
        name: str, action: Callable | None, summary: str, *shared_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        for option in shared_options:
            subparser.add_argument(option, **_SHARED_OPTIONS[option])
        return subparser

    load_parser = add_command(
        "load",
        _load,
        "land new documents and update the star",
        *load_options,
        "--options-file",
    )
    load_parser.add_argument(
        "--source",
        required=True,
        help="a file or folder of documents, or DATABASE.COLLECTION",
    )
    load_parser.add_argument(
        "--format", choices=[*FILE_READERS, "mongodb"], default="parquet"
    )
    load_parser.add_argument(
        "--from-scratch",
        action="store_true",
        help="drop all tables and the run state first",
    )
    load_parser.add_argument(
        "--slices",
        type=int,
        default=1,
        help="land in this many ranges of ids, each with its mark",
    )

    stream_parser = add_command(
        "stream", _stream, "load the unread files of an inbox", *load_options
    )
    stream_parser.add_argument(
        "--inbox", required=True, help="the folder in which files of documents arrive"
    )
    stream_parser.add_argument(
        "--format", choices=["parquet", "json-lines"], default="parquet"
    )

    append_parser = add_command(
        "append",
        _append,
        "land a flat extract, which the next load carries on",
        "--warehouse",
    )
    append_parser.add_argument(
        "--source", required=True, help="a file or folder of flat order lines"
    )
    append_parser.add_argument("--format", choices=EXTRACT_READERS, default="parquet")

    adopt_parser = add_command(
        "adopt",
        _adopt,
        "start a warehouse from existing tables",
        "--warehouse",
        *connection_options,
    )
    source_group = adopt_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--data", help=_SHARED_OPTIONS["--data"]["help"])
    source_group.add_argument(
        "--url", help="the JDBC URL of a database that holds the tables"
    )

    reland_parser = add_command(
        "reland",
        _reland,
        "overwrite the rows and facts of edited documents",
        "--warehouse",
        "--floor",
    )
    reland_parser.add_argument(
        "--source",
        required=True,
        help="Parquet files of the documents that the source still has",
    )
    reland_parser.add_argument(
        "--edits", required=True, help="Parquet files of the source's edit log"
    )

    add_command(
        "set-mark", _set_mark, "have the next load read above this id", "--warehouse"
    ).add_argument("document_id")
    add_command(
        "set-floor",
        _set_floor,
        "bring the star in line with another floor",
        "--warehouse",
    ).add_argument("floor")
    add_command(
        "repair",
        _repair,
        "mend the calendar, missing products and repeated facts",
        "--warehouse",
        "--floor",
    )
    add_command(
        "unused",
        _list_unused,
        "print the files and folders that are no longer in use",
        "--warehouse",
    )

    publish_parser = add_command(
        "publish",
        _publish,
        "deliver the star to a relational database",
        "--data",
        *connection_options,
    )
    publish_parser.add_argument("--url", required=True, help="JDBC URL")
    publish_parser.add_argument(
        "--target", help="where to keep the facts that are held back"
    )

    run_parser = add_command("run", _run, "run one job", *report_options)
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="change a setting of the job",
    )

    add_command(
        "sql", _sql, "run Spark SQL over the tables", *report_options, "--floor"
    ).add_argument("statement")
    add_command("jobs", None, "list the jobs and their settings")
    return parser
