"""Command-line interface. See ``python -m shopstrata --help``."""

import argparse
import ast
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shopstrata.plans.bronze import drops_table
from shopstrata.plans.erasure import erase
from shopstrata.plans.gold import export_gold
from shopstrata.plans.incremental import refresh_incrementally
from shopstrata.plans.keys import assign_surrogate_keys
from shopstrata.plans.refresh import refresh, stored_row_counts
from shopstrata.queries import all_queries
from shopstrata.runtime import session_builder
from shopstrata.sources.lakehouse import Lakehouse
from shopstrata.sources.manifest import FILE_DROP_SOURCES, FEED_SCHEMAS
from shopstrata.streaming import dashboards, layers, monitoring
from shopstrata.streaming.feeds import TriggerConfig

STREAMING_JOBS = {
    "files": layers.ingest_files,
    "silver_items": layers.maintain_silver_items,
    "silver_orders": layers.maintain_silver_orders,
    "sales_fact": layers.maintain_sales_fact,
    "daily_sales": dashboards.maintain_daily_sales,
    "review_trend": dashboards.maintain_review_trend,
    "status_counts": monitoring.maintain_status_counts,
    "overdue_orders": monitoring.maintain_overdue_alerts,
}


def _parse_setting(text: str) -> tuple[str, object]:
    """Parse NAME=VALUE, reading the value as a Python literal and falling back to a string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    try:
        return name, ast.literal_eval(value)
    except (ValueError, SyntaxError):
        return name, value


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    refresh(
        spark, args.source_dir, args.lakehouse, dict(args.file), args.single_line
    ).show(100, truncate=False)


def _run_status(spark: SparkSession, args: argparse.Namespace) -> None:
    stored_row_counts(spark, args.lakehouse).show(100, truncate=False)


def _run_locations(spark: SparkSession, args: argparse.Namespace) -> None:
    table = Lakehouse(spark, args.lakehouse).table(args.layer, args.table)
    for folder in (
        table.locations()
        if args.expired is None
        else table.expired_locations(args.expired)
    ):
        print(folder)


def _run_update(spark: SparkSession, args: argparse.Namespace) -> None:
    lake = Lakehouse(spark, args.lakehouse)
    updates = spark.read.schema(FEED_SCHEMAS["order_updates"]).parquet(
        args.order_updates
    )
    landing_dirs = {"order_items": args.item_files, "order_reviews": args.review_files}
    report = refresh_incrementally(
        lake, updates, {name: path for name, path in landing_dirs.items() if path}
    )
    if args.report:
        report.show(100, truncate=False)


def _run_export(spark: SparkSession, args: argparse.Namespace) -> None:
    export_gold(Lakehouse(spark, args.lakehouse), args.export_dir)


def _run_keys(spark: SparkSession, args: argparse.Namespace) -> None:
    assign_surrogate_keys(Lakehouse(spark, args.lakehouse))


def _run_erase(spark: SparkSession, args: argparse.Namespace) -> None:
    _, superseded_paths = erase(
        Lakehouse(spark, args.lakehouse), spark.read.parquet(args.requests)
    )
    print(*superseded_paths, sep="\n")


def _run_compact(spark: SparkSession, args: argparse.Namespace) -> None:
    for source in FILE_DROP_SOURCES:
        table = drops_table(Lakehouse(spark, args.lakehouse), source.name)
        table.compact(args.target_mib << 20)
        print(*table.purge(), sep="\n")


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    job = STREAMING_JOBS[args.job]
    _, *required_params = (
        p.name
        for p in inspect.signature(job).parameters.values()
        if p.default is p.empty
    )
    if len(args.inputs) != len(required_params):
        raise SystemExit(
            f"stream {args.job} takes: lakehouse {' '.join(required_params)}"
        )
    trigger_config = TriggerConfig(args.every, args.max_files)
    job(
        Lakehouse(spark, args.lakehouse), *args.inputs, pace=trigger_config
    ).awaitTermination()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    result = all_queries()[args.name](spark, args.data_dir, **dict(args.set))
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "shopstrata", description="A marketplace lakehouse on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    setting_kwargs = {
        "type": _parse_setting,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }

    def add_command(name: str, handler, help_text: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(run=handler)
        return subparser

    add_arg = add_command(
        "refresh", _run_refresh, "rebuild bronze, silver and gold from CSV"
    ).add_argument
    add_arg("source_dir")
    add_arg("lakehouse")
    add_arg(
        "--file",
        help="the file of a source, if it is not <source>.csv",
        **setting_kwargs,
    )
    add_arg(
        "--single-line",
        action="append",
        default=[],
        metavar="SOURCE",
        help="it has one record per line",
    )

    add_command(
        "status", _run_status, "count the rows of the stored tables"
    ).add_argument("lakehouse")

    add_arg = add_command(
        "locations", _run_locations, "print the Parquet folders of a table"
    ).add_argument
    add_arg("lakehouse")
    add_arg("layer")
    add_arg("table")
    add_arg(
        "--expired",
        type=int,
        metavar="N",
        help="those that the last N versions no longer use",
    )

    add_arg = add_command(
        "update", _run_update, "take changes into all three layers"
    ).add_argument
    add_arg("lakehouse")
    add_arg("order_updates", help="Parquet rows of the order change feed")
    add_arg("item_files", help="a folder of CSV files of order lines")
    add_arg("review_files", nargs="?", help="a folder of CSV files of reviews")
    add_arg(
        "--report",
        action="store_true",
        help="compare each table with its earlier state",
    )

    add_arg = add_command(
        "export", _run_export, "publish the gold tables as plain Parquet datasets"
    ).add_argument
    add_arg("lakehouse")
    add_arg("export_dir")

    add_command(
        "keys", _run_keys, "publish the star schema with stable integer keys"
    ).add_argument("lakehouse")

    add_arg = add_command(
        "erase", _run_erase, "erase buyers, and print the old files that must go too"
    ).add_argument
    add_arg("lakehouse")
    add_arg("requests", help="Parquet rows with a customer_unique_id")

    add_arg = add_command(
        "compact", _run_compact, "merge small bronze files, and print those that can go"
    ).add_argument
    add_arg("lakehouse")
    add_arg("--target-mib", type=int, default=128, help="the file size to aim for")

    add_arg = add_command("stream", _run_stream, "run a streaming job").add_argument
    add_arg("job", choices=STREAMING_JOBS)
    add_arg("lakehouse")
    add_arg(
        "inputs",
        nargs="+",
        help="the inbox; files adds a source name, sales_fact the lines' inbox",
    )
    add_arg("--every", help="keep running, with a trigger interval such as '5 minutes'")
    add_arg(
        "--max-files",
        type=int,
        default=TriggerConfig.max_files,
        help="files per folder and micro-batch",
    )

    add_arg = add_command(
        "query", _run_query, "run a report, check, model or single job"
    ).add_argument
    add_arg("name", choices=all_queries(), metavar="name")
    add_arg("data_dir", help="a lakehouse or a raw Parquet extract")
    add_arg("--set", help="an optional argument of the query", **setting_kwargs)
    add_arg(
        "--save",
        help="write the result to this new Parquet folder instead of showing it",
    )
    add_arg("--rows", type=int, default=20, help="how many rows to show")

    add_command("list", None, "list the queries")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shopstrata").setLevel(logging.INFO)
    args.run(session_builder().getOrCreate(), args)
