"""Command-line interface. Each job runs against one target folder, which has a separate store per stage."""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from importlib import import_module
from pkgutil import walk_packages

from pyspark.sql import DataFrame, SparkSession

import tallystar
from tallystar import plans, streaming
from tallystar.operators.constraints import ConstraintError
from tallystar.operators.star import Flat, Star
from tallystar.plans.dashboard.measures import Slicers
from tallystar.plans.dashboard.pages import (
    geography_page,
    product_page,
    refresh_executive_page,
)
from tallystar.plans.ingest.headers import CsvFormat
from tallystar.plans.ingest.load import REJECTED_LINES, load_csv
from tallystar.plans.quality.diagnostics import diagnose
from tallystar.plans.quality.inventory import audit_layer
from tallystar.plans.quality.validation import (
    CHECKS,
    Expectations,
    ValidationError,
    publish_checks,
    require_passed,
    require_valid,
)
from tallystar.plans.questions.report import control_totals, publish_answers
from tallystar.plans.warehouse.build import (
    build_star,
    compact_fact,
    open_star,
    count_table_rows,
)
from tallystar.plans.warehouse.catalog import register_star
from tallystar.plans.warehouse.feed import merge_feed
from tallystar.plans.warehouse.recovery import RECOVERED_LINES, recover_lines
from tallystar.plans.workflow.run import run_pipeline
from tallystar.retail import LINE_FEED, ORDER_LINES, RETAIL
from tallystar.session import build_session
from tallystar.sources.csv_files import read_csv_folder
from tallystar.sources.store import NotPublishedError, Store
from tallystar.sources.tables import stream_with_declared_schema
from tallystar.streaming.csv_load import watch_csv_folder
from tallystar.streaming.lookup import resolve_dimension_keys
from tallystar.streaming.monitors import alert_on_order_conflicts, check_feed_daily
from tallystar.streaming.revenue import maintain_monthly_revenue

CLI_ARGUMENTS = {
    "csv_folder": {"help": "folder of exported CSV files"},
    "feed": {"help": "Parquet file or folder of change messages"},
    "target": {"help": "folder that holds the warehouse"},
    "place": {"help": "a catalog schema, or the path of a folder of Parquet tables"},
    "stream": {
        "choices": ["feed_checks", "order_alerts", "lookups", "monthly_revenue"],
        "help": "the stage to keep",
    },
    "stage": {"help": "a subfolder of the target, such as raw, star or star_answers"},
    "table": {"help": "a table of that stage"},
    "statement": {"help": "a query on order_lines, fact_sales, dim_customer and so on"},
    "name": {"help": "the name of a query"},
    "data_dir": {"help": "folder of input tables"},
    "--strict": {
        "action": "store_true",
        "help": "fail on any bad line or failed check instead of going on",
    },
    "--encoding": {
        "default": "UTF-8",
        "help": "UTF-8 (the default), ISO-8859-1 or US-ASCII",
    },
    "--date-format": {"help": "a Spark datetime pattern, if dates are not yyyy-MM-dd"},
    "--rename": {
        "nargs": 2,
        "action": "append",
        "metavar": ("HEADER", "COLUMN"),
        "help": "may be given repeatedly",
    },
    "--first-year": {
        "type": int,
        "default": Expectations.first_year,
        "help": "year of the first order",
    },
    "--last-year": {
        "type": int,
        "default": Expectations.last_year,
        "help": "year of the last order",
    },
    "--rows": {"type": int, "help": "number of rows that the raw table must have"},
    "--on": {
        "choices": ["flat", "star"],
        "default": "star",
        "help": "where to take the answers from",
    },
    "--source": {
        "choices": ["raw", "repaired"],
        "default": "raw",
        "help": "the stage to take the lines from",
    },
    "--schema": {
        "help": "a catalog schema, such as dw, whose views are to show the star afterwards"
    },
    "--page": {
        "choices": ["executive", "product", "geography"],
        "default": "executive",
    },
    "--years": {"type": int, "nargs": "+"},
    "--regions": {"nargs": "+"},
    "--segments": {"nargs": "+"},
    "--every": {
        "help": "keep running and look for files at this interval, such as '1 minute'"
    },
    "--output": {"help": "a new folder to write the whole result to, as Parquet"},
}


def _get_stage_store(spark: SparkSession, args: Namespace, stage_name: str) -> Store:
    return Store(spark, args.target).child(stage_name)


def _read_raw_table(spark: SparkSession, args: Namespace) -> DataFrame:
    return _get_stage_store(spark, args, "raw").read(ORDER_LINES.name)


def _open_current_star(spark: SparkSession, args: Namespace) -> Star:
    return open_star(_get_stage_store(spark, args, "star").current(), RETAIL)


def _build_csv_format(args: Namespace) -> CsvFormat:
    return CsvFormat(args.date_format, dict(args.rename or []))


def _build_expectations(args: Namespace) -> Expectations:
    return Expectations(args.first_year, args.last_year, args.rows)


def _save_result(result_df: DataFrame, args: Namespace) -> DataFrame:
    if not args.output:
        return result_df
    result_df.write.parquet(args.output)
    return result_df.sparkSession.read.parquet(args.output)


def _get_published_table_sizes(store: Store, args: Namespace) -> DataFrame:
    if args.schema:
        register_star(store, RETAIL, args.schema)
    return count_table_rows(store.current(), RETAIL)


def _run(spark: SparkSession, args: Namespace) -> DataFrame:
    """run the full pipeline: load, validate, answer, diagnose, build the star schema and answer from it"""
    lines = read_csv_folder(spark, args.csv_folder, args.encoding)
    target_store = Store(spark, args.target)
    run_pipeline(
        lines,
        target_store,
        _build_expectations(args),
        args.strict,
        _build_csv_format(args),
    )
    return control_totals(target_store.child("star_answers").current())


def _load(spark: SparkSession, args: Namespace) -> DataFrame:
    """overwrite the raw table with data from CSV files"""
    lines = read_csv_folder(spark, args.csv_folder, args.encoding)
    raw_snapshot = load_csv(
        lines,
        ORDER_LINES,
        _get_stage_store(spark, args, "raw"),
        args.strict,
        _build_csv_format(args),
    )
    return (
        raw_snapshot.read(REJECTED_LINES.name).groupBy("reason", "column_name").count()
    )


def _watch(spark: SparkSession, args: Namespace) -> None:
    """append CSV files to the raw table as they land"""
    store = _get_stage_store(spark, args, "raw")
    watch_csv_folder(
        args.csv_folder, store, args.every, _build_csv_format(args), args.encoding
    ).awaitTermination()


def _validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """validate the raw table and check the raw layer for unexpected tables; exit with 1 on failure"""
    reports = publish_checks(
        _get_stage_store(spark, args, "raw"),
        _get_stage_store(spark, args, "validation"),
        _build_expectations(args),
    )
    require_valid(reports)
    return reports.read(CHECKS)


def _audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """list the tables in any raw layer; exit with 1 if one is an unexpected import"""
    inventory_df = audit_layer(
        args.place, _get_stage_store(spark, args, "audit"), row_count=args.rows
    )
    require_passed(inventory_df)
    return inventory_df


def _recover(spark: SparkSession, args: Namespace) -> DataFrame:
    """apply unambiguous repairs to a copy of the raw table"""
    return recover_lines(
        _read_raw_table(spark, args), _get_stage_store(spark, args, "repaired")
    ).read(RECOVERED_LINES)


def _diagnose(spark: SparkSession, args: Namespace) -> DataFrame:
    """find data quality issues that would block a star schema build"""
    return diagnose(
        _read_raw_table(spark, args), _get_stage_store(spark, args, "diagnostics")
    ).read("findings")


def _build(spark: SparkSession, args: Namespace) -> DataFrame:
    """rebuild the star schema from the raw table"""
    store = _get_stage_store(spark, args, "star")
    build_star(
        _get_stage_store(spark, args, args.source).read(ORDER_LINES.name),
        RETAIL,
        store,
        args.strict,
    )
    return _get_published_table_sizes(store, args)


def _compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """compact changes from earlier merges into the fact table's base files"""
    store = _get_stage_store(spark, args, "star")
    compact_fact(store, RETAIL)
    return _get_published_table_sizes(store, args)


def _merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """merge a change feed into the star schema"""
    store = _get_stage_store(spark, args, "star")
    merge_feed(spark.read.schema(LINE_FEED.schema).parquet(args.feed), store)
    return count_table_rows(store.current(), RETAIL)


def _follow(spark: SparkSession, args: Namespace) -> None:
    """update a table incrementally from a streaming change feed"""
    feed_df = stream_with_declared_schema(spark, args.feed, LINE_FEED)
    store = _get_stage_store(spark, args, args.stream)
    if args.stream == "feed_checks":
        query = check_feed_daily(feed_df, store, every=args.every)
    elif args.stream == "order_alerts":
        query = alert_on_order_conflicts(feed_df, store, args.every)
    elif args.stream == "lookups":
        query = resolve_dimension_keys(
            feed_df, _open_current_star(spark, args), store, args.every
        )
    else:
        query = maintain_monthly_revenue(
            feed_df, _open_current_star(spark, args), store, args.every
        )
    query.awaitTermination()


def _answer(spark: SparkSession, args: Namespace) -> DataFrame:
    """publish the answers to the eleven business questions"""
    source = (
        Flat(_read_raw_table(spark, args))
        if args.on == "flat"
        else _open_current_star(spark, args)
    )
    return control_totals(
        publish_answers(source, _get_stage_store(spark, args, f"{args.on}_answers"))
    )


def _dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """refresh the tables behind a dashboard page"""
    star = _open_current_star(spark, args)
    slicers = Slicers(args.years, args.regions, args.segments)
    store = _get_stage_store(spark, args, f"{args.page}_page")
    if args.page == "executive":
        return refresh_executive_page(star, store, slicers).read("kpi")
    build_page = product_page if args.page == "product" else geography_page
    return (
        store.publish({"figures": build_page(star, slicers)})
        .read("figures")
        .where("level = 'total'")
    )


def _show(spark: SparkSession, args: Namespace) -> DataFrame:
    """print the first rows of a published table"""
    return _get_stage_store(spark, args, args.stage).read(args.table)


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """run a Spark SQL query on the raw and star schema tables"""
    for stage in ("raw", "star"):
        _get_stage_store(spark, args, stage).current().create_views()
    return _save_result(spark.sql(args.statement), args)


def _unused(spark: SparkSession, args: Namespace) -> None:
    """list the folders of a stage that its latest version no longer references"""
    for folder in _get_stage_store(spark, args, args.stage).unused_folders():
        print(folder)


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """run a named query on a folder of input tables"""
    return _save_result(discover_queries()[args.name](spark, args.data_dir), args)


_CSV_ARGS = ("csv_folder", "target", "--encoding", "--date-format", "--rename")
_EXPECTATION_ARGS = ("--first-year", "--last-year", "--rows")

COMMANDS = {
    "run": (_run, *_CSV_ARGS, *_EXPECTATION_ARGS, "--strict"),
    "load": (_load, *_CSV_ARGS, "--strict"),
    "watch": (_watch, *_CSV_ARGS, "--every"),
    "validate": (_validate, "target", *_EXPECTATION_ARGS),
    "diagnose": (_diagnose, "target"),
    "audit": (_audit, "place", "target", "--rows"),
    "recover": (_recover, "target"),
    "build": (_build, "target", "--source", "--strict", "--schema"),
    "merge": (_merge, "feed", "target"),
    "compact": (_compact, "target", "--schema"),
    "follow": (_follow, "feed", "target", "stream", "--every"),
    "answer": (_answer, "target", "--on"),
    "dashboard": (_dashboard, "target", "--page", "--years", "--regions", "--segments"),
    "show": (_show, "target", "stage", "table"),
    "sql": (_sql, "target", "statement", "--output"),
    "unused": (_unused, "target", "stage"),
    "query": (_query, "name", "data_dir", "--output"),
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the warehouse's ``queries`` modules by name. Each takes ``(spark, data_dir)``."""
    module_infos = [
        info
        for package in (plans, streaming)
        for info in walk_packages(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: function
        for module in (
            import_module(info.name)
            for info in module_infos
            if info.name.endswith(".queries")
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def build_parser() -> ArgumentParser:
    """Build an argument parser with one subcommand per entry in ``COMMANDS``."""
    parser = ArgumentParser(prog="tallystar", description=tallystar.__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (job, *arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for argument in arguments:
            subparser.add_argument(argument, **CLI_ARGUMENTS[argument])
    subparsers.add_parser("queries", help="list the named queries")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status: 1 if the data is rejected or a required input is missing."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "queries":
        for name, function in sorted(discover_queries().items()):
            print(f"{name:32}{function.__doc__}")
        return 0
    if args.command == "query" and args.name not in discover_queries():
        parser.error(f"there is no query {args.name}; 'tallystar queries' lists them")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(tallystar.__name__).setLevel(logging.INFO)
    try:
        result_df = args.job(build_session(), args)
    except (
        ConstraintError,
        ValidationError,
        NotPublishedError,
        FileNotFoundError,
    ) as error:
        print(f"{args.command} refused: {error}", file=sys.stderr)
        return 1
    if result_df is not None:
        result_df.show(50, truncate=False)
    return 0
