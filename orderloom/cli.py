"""Run the warehouse jobs, streams and reports from the command line."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from orderloom.datasets import DATASETS
from orderloom.named_jobs import named_queries, parse_settings
from orderloom.plans.bronze import ingest, ingest_damaged_files
from orderloom.plans.catalog import publish_views
from orderloom.plans.gold import build_gold, build_marts
from orderloom.plans.publish import publish_passing_months
from orderloom.plans.refresh import withdraw_export
from orderloom.plans.run import run_warehouse
from orderloom.plans.silver import build_silver
from orderloom.plans.warehouse import Warehouse
from orderloom.quality.checks import QualityError, enforce, store_gold_checks
from orderloom.session import build_session, configure_shuffle_partitions
from orderloom.sources.csv_files import (
    HeaderError,
    MalformedFileError,
    naming_malformed_files,
)
from orderloom.sources.files import Folder
from orderloom.sources.tables import SchemaConflictError
from orderloom.streaming.launch import STREAMS, open_stream

_DATASETS = {dataset.name: dataset for dataset in DATASETS}
_INPUT_ARGUMENTS = ("landing", "path", "folder", "warehouse")
_DATA_ERRORS = (
    QualityError,
    HeaderError,
    MalformedFileError,
    SchemaConflictError,
    FileNotFoundError,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="orderloom", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.set_defaults(dataset=None, enforce=False, output=None)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, summary: str, *arg_names: str, choices=None
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        if choices:
            subparser.add_argument(
                "name", choices=choices, metavar="name", help=", ".join(choices)
            )
        for arg_name in arg_names:
            subparser.add_argument(arg_name)
        return subparser

    run_cmd = add_command(
        "run", "landing files to checked gold tables", "landing", "warehouse"
    )
    run_cmd.add_argument(
        "--incremental", action="store_true", help="rewrite only what has changed"
    )
    run_cmd.add_argument(
        "--database", help="keep the gold_ views in this database of the catalog"
    )
    ingest_cmd = add_command(
        "ingest", "append new landing files to bronze", "landing", "warehouse"
    )
    ingest_cmd.add_argument("--dataset", action="append", choices=_DATASETS)
    salvage_cmd = add_command(
        "salvage", "load damaged files by line", "path", "warehouse", choices=_DATASETS
    )
    withdraw_cmd = add_command(
        "withdraw", "take an export out of silver and the sales fact", "warehouse"
    )
    withdraw_cmd.add_argument("day", type=date.fromisoformat)
    withdraw_cmd.add_argument("--dataset", action="append", choices=_DATASETS)
    add_command("silver", "build silver from bronze", "warehouse")
    add_command("gold", "build the star schema from silver", "warehouse")
    check_cmd = add_command(
        "check", "run the eight quality checks on gold", "warehouse"
    )
    publish_cmd = add_command(
        "publish", "publish the fact months that pass the gate", "warehouse"
    )
    sql_cmd = add_command(
        "sql", "query the gold_ tables and gold_vw_ views", "warehouse", "statement"
    )
    add_command(
        "unused", "list the folders of superseded and unfinished writes", "warehouse"
    )

    stream_cmd = add_command(
        "stream", "follow the landing files", "landing", "warehouse", choices=STREAMS
    )
    stream_cmd.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    stream_cmd.add_argument(
        "--batch-bytes", type=int, help="read about this much per batch"
    )
    stream_cmd.add_argument(
        "--close-export",
        action="store_true",
        help="overdue_orders: the latest export is complete",
    )

    add_command("list", "show the named jobs")
    query_cmd = add_command(
        "query", "run a named job", "folder", choices=named_queries()
    )
    query_cmd.add_argument(
        "--set", action="append", default=[], metavar="SETTING=VALUE"
    )

    for cmd in (run_cmd, check_cmd):
        cmd.add_argument(
            "--enforce", action="store_true", help="exit with 1 if a check fails"
        )
    for cmd in (
        run_cmd,
        salvage_cmd,
        check_cmd,
        publish_cmd,
        sql_cmd,
        stream_cmd,
        query_cmd,
    ):
        cmd.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        cmd.add_argument("--show", type=int, default=40, help="rows to print otherwise")
    return parser


def _run_streaming_job(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    read_options = {"maxBytesPerTrigger": args.batch_bytes} if args.batch_bytes else {}
    job, stream = open_stream(args.name, args.landing, warehouse, **read_options)
    with naming_malformed_files():
        if args.every:
            job.start(stream, processingTime=args.every).awaitTermination()
        else:
            job.catch_up(stream)
    if args.close_export:
        job.close_export()
    return job.result()


def _run_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    # A stream's shuffle partition count is fixed on its first run, so don't derive it from the
    # current input size.
    if args.command != "stream":
        paths = [path for name, path in vars(args).items() if name in _INPUT_ARGUMENTS]
        configure_shuffle_partitions(
            spark, max(Folder(spark, path).size() for path in paths)
        )
    if args.command == "query":
        return named_queries()[args.name](spark, args.folder, **args.settings)
    warehouse = Warehouse(spark, args.warehouse)
    datasets = [_DATASETS[name] for name in dict.fromkeys(args.dataset or _DATASETS)]
    match args.command:
        case "run":
            report_df = run_warehouse(
                args.landing,
                warehouse,
                args.incremental,
                database=args.database,
                enforce_checks=args.enforce,
            )
            return report_df.orderBy("check_id")
        case "ingest":
            for name, file_count in ingest(args.landing, warehouse, datasets).items():
                print(f"{name}: {file_count} new files")
        case "salvage":
            return ingest_damaged_files(args.path, warehouse, _DATASETS[args.name])
        case "withdraw":
            withdraw_export(warehouse, datasets, args.day)
        case "silver":
            build_silver(warehouse)
        case "gold":
            build_gold(warehouse)
            build_marts(warehouse)
        case "check":
            return store_gold_checks(warehouse).orderBy("check_id")
        case "publish":
            return publish_passing_months(
                warehouse.gold("fact_sales").read(), warehouse
            )
        case "sql":
            publish_views(warehouse)
            return spark.sql(args.statement)
        case "unused":
            for table in warehouse.tables():
                for folder in table.unused_folders():
                    print(folder)
        case "stream":
            return _run_streaming_job(warehouse, args)
    return None


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 1 for data errors and 2 for invalid arguments."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query_fn in sorted(named_queries().items()):
            print(f"{name:32}{inspect.getdoc(query_fn).splitlines()[0]}")
        return 0
    if args.command == "query":
        try:
            args.settings = parse_settings(named_queries()[args.name], args.set)
        except ValueError as error:
            parser.error(str(error))
    if args.command == "stream":
        is_overdue_orders = args.name == "overdue_orders"
        if args.close_export and (args.every or not is_overdue_orders):
            parser.error("--close-export is for overdue_orders without --every")
        if is_overdue_orders and args.every and args.batch_bytes:
            parser.error(
                "a running overdue_orders must take all waiting files: omit --batch-bytes"
            )

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("orderloom").setLevel(logging.INFO)
    try:
        result_df = _run_command(build_session(args.master), args)
        if args.output:
            result_df.write.parquet(args.output)
        elif result_df is not None:
            result_df.show(args.show, truncate=False)
        if args.enforce:
            enforce(result_df)
    except _DATA_ERRORS as error:
        print(f"{type(error).__name__}: {error}", file=sys.stderr)
        return 1
    except AnalysisException as error:
        print(error.getMessage(), file=sys.stderr)
        return 2
    return 0
