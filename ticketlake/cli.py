"""Command-line interface: ``python -m ticketlake <command>``."""

import argparse
import inspect
import logging
import sys
import tempfile
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ticketlake import catalog
from ticketlake.incremental.sync import sync_landing
from ticketlake.plans import answers, bronze, gold, jobs, silver
from ticketlake.session import session_builder
from ticketlake.sources.archives import DATA_FOLDER
from ticketlake.sources.tables import Lakehouse
from ticketlake.streaming.ingest import watch_ticket_folder
from ticketlake.workspace import set_local_scratch_folder

_OPTIONS = {
    "name": {"help": "the name of the query or table"},
    "--landing": {
        "required": True,
        "help": "flat folder of CSV, XML and JSON batch files",
    },
    "--archives": {"required": True, "help": "folder of zip archives"},
    "--data": {
        "required": True,
        "help": "a table root, or a folder of raw Parquet exports",
    },
    "--tables": {"required": True, "help": "root folder of the stored tables"},
    "--store": {
        "help": "table root under which to keep the tables that the query writes"
    },
    "--inside": {
        "default": DATA_FOLDER,
        "help": "the archives' folder that holds the batch files",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on a broken file or an unreadable value",
    },
    "--every": {"help": "keep running at this interval, such as '5 minutes'"},
}


class UsageError(ValueError):
    """Raised when arguments parse successfully but are invalid or incompatible."""


def _cmd_run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    answers_df = jobs.landing_to_answers(spark, args.landing, args.tables, args.strict)
    Lakehouse(spark, args.tables).read(jobs.LEADERS_TABLE).orderBy(
        "section", "rank"
    ).show(args.rows, truncate=False)
    return answers_df


def _cmd_sync(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return sync_landing(spark, args.landing, args.tables, args.strict).orderBy(
        "section", "rank"
    )


def _cmd_unzip(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return jobs.archives_to_report(
        spark, args.archives, args.tables, args.strict, args.inside
    )


def _cmd_bronze(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return bronze.run_bronze(spark, args.landing, args.tables, args.strict)


def _cmd_silver(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return silver.run_silver(spark, args.tables, args.tables, args.strict)


def _cmd_gold(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return gold.refresh_gold(spark, args.tables)


def _cmd_answers(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return answers.read_answers(spark, args.tables)


def _table(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return Lakehouse(spark, args.tables).read(args.name)


def _cmd_watch(spark: SparkSession, args: argparse.Namespace) -> None:
    watch_ticket_folder(spark, args.landing, args.tables, args.every).awaitTermination()


def _cmd_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    query = catalog.all_queries().get(args.name)
    if query is None:
        raise UsageError(f"there is no query {args.name!r}; 'list' shows them all")
    if args.store is None:
        return query(spark, args.data)
    if "table_root" not in inspect.signature(query).parameters:
        raise UsageError(
            f"{args.name} stores no tables; use --output to keep its result"
        )
    return query(spark, args.data, table_root=args.store)


_COMMANDS = (
    (
        "run",
        _cmd_run,
        "landed files to the report and the three answers",
        "--landing --tables --strict",
    ),
    (
        "unzip",
        _cmd_unzip,
        "the same from zip archives",
        "--archives --tables --inside --strict",
    ),
    (
        "sync",
        _cmd_sync,
        "load only the files that have changed, and give the report",
        "--landing --tables --strict",
    ),
    (
        "bronze",
        _cmd_bronze,
        "refresh only the raw tables",
        "--landing --tables --strict",
    ),
    ("silver", _cmd_silver, "refresh only the cleaned tables", "--tables --strict"),
    ("gold", _cmd_gold, "refresh only the aggregate tables", "--tables"),
    (
        "answers",
        _cmd_answers,
        "the three answers from the stored aggregates",
        "--tables",
    ),
    (
        "watch",
        _cmd_watch,
        "append new ticket files as they land",
        "--landing --tables --every",
    ),
    ("table", _table, "show or export a stored table", "name --tables"),
    (
        "query",
        _cmd_query,
        "run a report, audit or model by name",
        "name --data --store",
    ),
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ticketlake")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe every query")
    for name, action, summary, options in _COMMANDS:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
        if action is not _cmd_watch:
            subparser.add_argument(
                "--rows", type=int, default=100, help="how many rows to print"
            )
            subparser.add_argument(
                "--output", help="write all rows to this new folder instead"
            )
            subparser.add_argument(
                "--format", default="parquet", help="Spark format of the output"
            )
    return parser


def _print_catalog() -> None:
    for area in catalog.AREAS:
        print(area)
        for name, query in catalog.discover_queries(area).items():
            print(f"  {name:<28}{inspect.getdoc(query).splitlines()[0]}")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        _print_catalog()
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ticketlake").setLevel(logging.INFO)
    set_local_scratch_folder(tempfile.gettempdir())
    try:
        result = args.action(spark or session_builder().getOrCreate(), args)
    except (UsageError, bronze.DeliveryError, FileNotFoundError) as error:
        print(f"ticketlake: {error}", file=sys.stderr)
        return 1
    if result is not None and args.output:
        result.write.save(args.output, args.format, header=True)
    elif result is not None:
        result.show(args.rows, truncate=False)
    return 0
