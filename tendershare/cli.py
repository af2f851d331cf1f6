"""Command-line interface: ``python -m tendershare <command>``."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tendershare.errors import TenderShareError
from tendershare.operators.contracts import WINDOW_DAYS
from tendershare.operators.registry import ACTIVE_CODES
from tendershare.plans.dated_runs import get_run_folder, read_run_daily_series
from tendershare.plans.refresh import (
    PHASES,
    is_complete,
    refresh,
    summarize_refresh,
    read_run_log,
)
from tendershare.plans.registry import extract_registry_batch
from tendershare.queries import catalog
from tendershare.session import build_session
from tendershare.sources.schemas import SHARD_KINDS
from tendershare.sources.warehouse import Warehouse

log = logging.getLogger("tendershare")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 1 if an input is missing, or if ``status`` finds no complete run."""
    arguments = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.WARNING if arguments.quiet else logging.INFO)
    if arguments.command == "list":
        for name, query in sorted(catalog().items()):
            print(f"{name:<34}{inspect.getdoc(query)}")
        return 0
    try:
        return arguments.run(build_session(arguments.master), arguments) or 0
    except TenderShareError as error:
        log.error("%s", error)
        return 1


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tendershare", description="Micro-entrepreneurs in public procurement."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit sets"
    )
    parser.add_argument(
        "--quiet", action="store_true", help="log warnings and errors only"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    expand_cmd = subparsers.add_parser(
        "expand", help="expand a registry batch's ZIP archives into a landing folder"
    )
    expand_cmd.add_argument(
        "--archives", required=True, help="folder of downloaded archives"
    )
    expand_cmd.add_argument("--registry", required=True, help="landing folder to fill")

    refresh_cmd = subparsers.add_parser(
        "refresh", help="rebuild all tables and report datasets, or resume doing so"
    )
    refresh_cmd.add_argument(
        "--registry", required=True, help="landing folder with the registry's files"
    )
    refresh_cmd.add_argument(
        "--contracts",
        required=True,
        help="portal responses (Parquet or .json), or .jsonl files",
    )
    refresh_cmd.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="run date; today by default",
    )
    refresh_cmd.add_argument(
        "--days-back",
        type=int,
        default=WINDOW_DAYS,
        help="length of the publication window",
    )
    refresh_cmd.add_argument(
        "--status-codes",
        nargs="+",
        default=ACTIVE_CODES,
        help="the codes that mean active",
    )
    refresh_cmd.add_argument(
        "--status-position",
        type=int,
        help="zero-based position of the status, if not the usual one",
    )
    refresh_cmd.add_argument(
        "--stop-after",
        choices=PHASES,
        default=PHASES[-1],
        help="leave later phases for another call",
    )
    refresh_cmd.add_argument(
        "--dated", action="store_true", help="keep this run beside those of other dates"
    )

    series_cmd = subparsers.add_parser(
        "series", help="show or export the daily series of a dated run"
    )
    series_cmd.add_argument(
        "--as-of", type=date.fromisoformat, required=True, help="its run date"
    )
    series_cmd.set_defaults(run=_run_series)
    status_cmd = subparsers.add_parser(
        "status", help="print the log of the latest refresh"
    )
    table_cmd = subparsers.add_parser("table", help="show or export a stored table")
    table_cmd.add_argument("name")
    query_cmd = subparsers.add_parser(
        "query", help="show or export the result of a ready-made query"
    )
    query_cmd.add_argument("name", choices=sorted(catalog()), metavar="name")
    query_cmd.add_argument(
        "--data", required=True, help="folder of input tables, or a refreshed warehouse"
    )
    query_cmd.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="run date; by default that of the latest refresh",
    )
    subparsers.add_parser("list", help="list the ready-made queries")

    for command in (expand_cmd, refresh_cmd, series_cmd, status_cmd, table_cmd):
        command.add_argument(
            "--warehouse", required=True, help="folder of the stored tables"
        )
    for command in (series_cmd, table_cmd, query_cmd):
        command.add_argument(
            "--out",
            help="new folder to write all rows to, instead of showing the first",
        )
        command.add_argument(
            "--format", choices=("parquet", "csv", "json"), default="parquet"
        )
    for command, handler in (
        (expand_cmd, _expand),
        (refresh_cmd, _refresh),
        (status_cmd, _show_status),
        (table_cmd, _read_table),
        (query_cmd, _run_query),
    ):
        command.set_defaults(run=handler)
    return parser


def _expand(spark: SparkSession, arguments: argparse.Namespace) -> None:
    results_df = extract_registry_batch(
        Warehouse(spark, arguments.warehouse), arguments.archives, arguments.registry
    )
    results_df.groupBy("status").count().show()


def _refresh(spark: SparkSession, arguments: argparse.Namespace) -> None:
    position = arguments.status_position
    warehouse = refresh(
        spark,
        arguments.registry,
        arguments.contracts,
        (
            get_run_folder(arguments.warehouse, arguments.as_of)
            if arguments.dated
            else arguments.warehouse
        ),
        arguments.as_of,
        days_back=arguments.days_back,
        codes=arguments.status_codes,
        kinds=(
            SHARD_KINDS
            if position is None
            else [kind.moved("status_code", position) for kind in SHARD_KINDS]
        ),
        stop_after=arguments.stop_after,
    )
    if is_complete(warehouse):
        summarize_refresh(warehouse).show()


def _run_series(spark: SparkSession, arguments: argparse.Namespace) -> None:
    _write_or_show(
        read_run_daily_series(spark, arguments.warehouse, arguments.as_of), arguments
    )


def _show_status(spark: SparkSession, arguments: argparse.Namespace) -> int:
    warehouse = Warehouse(spark, arguments.warehouse)
    for entry in read_run_log(warehouse):
        print(json.dumps(entry))
    return int(not is_complete(warehouse))


def _read_table(spark: SparkSession, arguments: argparse.Namespace) -> None:
    _write_or_show(
        Warehouse(spark, arguments.warehouse).read_table(arguments.name), arguments
    )


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    query = catalog()[arguments.name]
    date_kwargs = {"as_of": arguments.as_of} if arguments.as_of else {}
    if date_kwargs and "as_of" not in inspect.signature(query).parameters:
        raise TenderShareError(f"{arguments.name} does not depend on a run date")
    _write_or_show(query(spark, arguments.data, **date_kwargs), arguments)


def _write_or_show(df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.out:
        df.write.save(arguments.out, arguments.format, header=True)
    else:
        df.show(50, truncate=60)
