"""Refresh and query a motor insurance warehouse."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from motorlake.insurance.dimensions import DIM_POLICY
from motorlake.insurance.feeds import FEEDS
from motorlake.jobs import retrieval
from motorlake.jobs.bronze import read_typed_bronze
from motorlake.jobs.monitoring import refresh_monitoring_tables
from motorlake.jobs.refresh import refresh, get_row_counts
from motorlake.jobs.warehouse import Warehouse
from motorlake.jobs.withdrawal import withdraw
from motorlake.plans.catalog import discover_queries
from motorlake.plans.inputs import RUN_DATE_SETTING
from motorlake.session import build_session, create_local_df
from motorlake.sources.landing import LandingZone
from motorlake.sources.profile import read_landed_files

MAX_DISPLAY_ROWS = 30
POSITIONAL_ARGS = {
    "landing": {"help": "the folder tree in which files land"},
    "warehouse": {"help": "the root of the stored tables"},
    "data": {"help": "a warehouse, or a folder with one NAME.parquet per input table"},
    "name": {
        "help": "one of the names that list shows",
        "choices": discover_queries(),
        "metavar": "name",
    },
    "feed": {
        "help": "the feed that the files belong to",
        "choices": [feed.name for feed in FEEDS],
    },
    "files": {"help": "one or more paths below the landing folder", "nargs": "+"},
    "statement": {"help": "one SQL query"},
    "questions": {"help": "one or more questions, each in quotes", "nargs": "+"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("motorlake").setLevel(logging.INFO)
    arguments.command(arguments)


def _refresh(arguments: argparse.Namespace) -> None:
    """Ingest files from the landing zone and refresh all warehouse tables."""
    warehouse = _warehouse(arguments)
    refresh(
        warehouse, LandingZone(arguments.landing), arguments.model(), arguments.run_date
    )
    get_row_counts(warehouse).orderBy("layer", "dataset").show(
        MAX_DISPLAY_ROWS, truncate=False
    )


def _monitor(arguments: argparse.Namespace) -> None:
    """After a refresh, update the tables of late policies, distinct listings, issue counts and claim alerts."""
    refresh_monitoring_tables(_warehouse(arguments))


def _withdraw(arguments: argparse.Namespace) -> None:
    """Permanently remove the files' rows from the clean tables, dimensions and facts, and show the changed keys."""
    warehouse = _warehouse(arguments)
    rows = [(arguments.feed, path) for path in arguments.files]
    withdraw(
        warehouse,
        create_local_df(warehouse.spark, rows, "entity string, file_path string"),
    ).show(MAX_DISPLAY_ROWS, 60)


def _list(_: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in discover_queries().items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def _run(arguments: argparse.Namespace) -> None:
    """Run a named query, and show or save its result."""
    query = discover_queries()[arguments.name]
    available_kwargs = {
        "output": arguments.output,
        "model": arguments.model(),
        "encoder": arguments.encoder(),
    }
    query_kwargs = {
        name: value
        for name, value in available_kwargs.items()
        if name in inspect.signature(query).parameters
    }
    result = query(_create_session(arguments), arguments.data, **query_kwargs)
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=60)


def _sql(arguments: argparse.Namespace) -> None:
    """Run Spark SQL on warehouse views such as gold_fact_claims; views such as typed_cars add types to new columns."""
    warehouse = _warehouse(arguments)
    warehouse.create_views()
    for feed in FEEDS:
        if warehouse.bronze(feed.name).exists():
            read_typed_bronze(warehouse, feed).createOrReplaceTempView(
                f"typed_{feed.name}"
            )
    warehouse.spark.sql(arguments.statement).show(MAX_DISPLAY_ROWS, truncate=60)


def _unused(arguments: argparse.Namespace) -> None:
    """Print the files and folders no longer referenced by any table. Nothing is deleted."""
    for table in _warehouse(arguments).tables().values():
        for path in table.unused_paths():
            print(path)


def _index(arguments: argparse.Namespace) -> None:
    """Rebuild the search index from the warehouse's policy dimension."""
    warehouse = _warehouse(arguments)
    retrieval.index_policies(
        warehouse, warehouse.gold(DIM_POLICY.name).read(), arguments.encoder()
    )


def _ask(arguments: argparse.Namespace) -> None:
    """Answer questions about policies from the search index, and log the answers."""
    warehouse = _warehouse(arguments)
    questions = create_local_df(
        warehouse.spark,
        enumerate(arguments.questions, 1),
        "question_id bigint, question string",
    )
    answers = retrieval.ask(warehouse, questions, arguments.encoder())
    answers.orderBy("question_id").show(
        len(arguments.questions), truncate=False, vertical=True
    )


def _archive(arguments: argparse.Namespace) -> None:
    """Copy a landing folder into the landing_files table, for queries that profile files before ingestion."""
    files = read_landed_files(
        _create_session(arguments), LandingZone(arguments.landing)
    )
    files.write.parquet(f"{arguments.data}/landing_files.parquet")


def _create_session(arguments: argparse.Namespace) -> SparkSession:
    return build_session(
        arguments.master, {RUN_DATE_SETTING: arguments.run_date.isoformat()}
    )


def _warehouse(arguments: argparse.Namespace) -> Warehouse:
    return Warehouse(_create_session(arguments), arguments.warehouse)


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    common_parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="default: today",
    )
    for option, default_class in (
        ("--model", "EchoModel"),
        ("--encoder", "HashingEncoder"),
    ):
        common_parser.add_argument(
            option,
            type=pkgutil.resolve_name,
            default=f"motorlake.models:{default_class}",
            metavar="MODULE:CLASS",
            help="default: an offline stand-in",
        )

    parser = argparse.ArgumentParser(prog="motorlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable[[argparse.Namespace], None], *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=[common_parser],
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        for positional in positionals:
            subparser.add_argument(positional, **POSITIONAL_ARGS[positional])
        return subparser

    add_command("refresh", _refresh, "landing", "warehouse")
    add_command("monitor", _monitor, "warehouse")
    add_command("withdraw", _withdraw, "warehouse", "feed", "files")
    add_command("list", _list)
    run_parser = add_command("run", _run, "name", "data")
    run_parser.add_argument(
        "--output", help="the root for the tables that the query keeps between runs"
    )
    run_parser.add_argument("--save", help="a new folder for the result, as Parquet")
    add_command("sql", _sql, "warehouse", "statement")
    add_command("index", _index, "warehouse")
    add_command("ask", _ask, "warehouse", "questions")
    add_command("archive", _archive, "landing", "data")
    add_command("unused", _unused, "warehouse")
    return parser
