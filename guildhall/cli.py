"""Run warehouse jobs from the command line. Dates and times are ISO 8601, in UTC."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from guildhall.catalog import JOBS_BY_AREA, JOBS, Job
from guildhall.marts.reports import CUSTOMER_REPORT, REPORTS
from guildhall.marts.store import ReportMart
from guildhall.marts.summaries import refresh_summaries
from guildhall.plans.erasure import erase_customers, inactive_customers
from guildhall.plans.load import (
    has_unfinished_load,
    load_summary,
    load_warehouse,
    resume_load,
)
from guildhall.plans.nightly import run_nightly
from guildhall.plans.publication import Publisher
from guildhall.plans.refresh import (
    outcomes_to_df,
    rebuild_report,
    refresh_report,
    restate_report,
    resume_refresh,
)
from guildhall.plans.repairs import clean_and_refresh, repair_and_refresh
from guildhall.plans.upkeep import register_views, unused_folders
from guildhall.quality import deliveries, preview
from guildhall.quality.reports import detect_report_drift
from guildhall.quality.warehouse import count_constraint_violations
from guildhall.schemas import DIMENSIONS
from guildhall.session import build_session
from guildhall.sources.database import SourceDatabase, extract_sources
from guildhall.sources.delivery import SOURCES, Delivery
from guildhall.sources.landing import LandingZone, source_snapshot_landing
from guildhall.storage.scratch import scratch_scope
from guildhall.storage.table import PARTITION_ABOVE_BYTES, publish
from guildhall.streaming.monitors import start_daily_sales, start_open_orders
from guildhall.streaming.report import start_report_stream
from guildhall.streaming.runner import Arrivals
from guildhall.streaming.staging import start_staging
from guildhall.streaming.upserts import start_customer_upsert, start_fact_upsert
from guildhall.warehouse.history import record_versions
from guildhall.warehouse.store import Warehouse

type Options = argparse.Namespace
type Action = Callable[[SparkSession, Options], None]

_REPORTS = {report.owner.name: report for report in REPORTS}
_SOURCE_NAMES = [source.name for source in SOURCES]
_STREAM_NAMES = [
    "staging",
    "customers",
    "facts",
    "report",
    "daily-sales",
    "open-orders",
]


def _utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


# Argument definitions shared by the subcommands.
_ARGUMENTS = {
    "job": {"choices": JOBS, "metavar": "job", "help": "see the jobs command"},
    "stream": {"choices": _STREAM_NAMES},
    "data": {"help": "a warehouse, or a folder of <table>.parquet"},
    "sources": {"help": "a folder with the source tables as <table>.parquet"},
    "warehouse": {"help": "the folder of the warehouse and its marts"},
    "zone": {"help": "the folder of the dated snapshots"},
    "database": {
        "type": Path,
        "help": "a JSON file with url and any of tables, properties, readers",
    },
    "first": {"help": "the first period, as yyyy-MM"},
    "last": {"help": "the last period, as yyyy-MM"},
    "statement": {"help": "Spark SQL over the warehouse's tables"},
    "target": {"help": "the folder for the files of the published tables"},
    "--schema": {"default": "dwh", "help": "the catalog schema to publish in"},
    "--inactive-since": {"type": date.fromisoformat, "required": True},
    "--output": {
        "help": "store the result in this folder instead of showing its first rows"
    },
    "--adopt": {
        "metavar": "FOLDER",
        "help": "start from the four <table>.parquet in this folder",
    },
    "--date": {"type": date.fromisoformat, "required": True},
    "--load-time": {
        "type": _utc_time,
        "required": True,
        "help": "stamps the written rows",
    },
    "--snapshot": {
        "type": date.fromisoformat,
        "help": "take sources as a zone, and read this date",
    },
    "--only": {"nargs": "+", "choices": _SOURCE_NAMES, "default": _SOURCE_NAMES},
    "--only-changed": {
        "action": "store_true",
        "help": "don't restamp rows that are merely repeated",
    },
    "--strict": {
        "action": "store_true",
        "help": "refuse conflicting variants of a stored row",
    },
    "--exact": {
        "action": "store_true",
        "help": "refresh from the last reported stamp, not its date",
    },
    "--reports": {"nargs": "+", "choices": _REPORTS, "default": list(_REPORTS)},
    "--interval": {"help": 'keep running, with a batch this often, such as "1 minute"'},
    "--set": {
        "nargs": "+",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "arguments of the job",
    },
    "--keep": {
        "type": int,
        "default": 7,
        "help": "the number of versions that stay readable",
    },
}
_READ_ARGUMENTS = ("sources", "warehouse", "--snapshot", "--only")
_LOAD_ARGUMENTS = (*_READ_ARGUMENTS, "--load-time", "--only-changed", "--strict")

_commands: dict[str, tuple[Action, Sequence[str]]] = {}


def _register_command(name: str, *arguments: str) -> Callable[[Action], Action]:
    """Register a function as a subcommand. The first line of its docstring is the help text."""

    def register(action: Action) -> Action:
        _commands[name] = action, arguments
        return action

    return register


def _read_source_batch(spark: SparkSession, options: Options) -> Delivery:
    if options.snapshot:
        delivery = LandingZone(spark, options.sources).snapshot(options.snapshot)
    else:
        delivery = Delivery.from_folder(spark, options.sources)
    return delivery.only(*(source for source in SOURCES if source.name in options.only))


def _open_warehouse(spark: SparkSession, options: Options) -> Warehouse:
    warehouse = Warehouse(spark, options.warehouse)
    if not warehouse.exists:
        raise SystemExit(
            f"{options.warehouse} is not a warehouse; the init command makes one"
        )
    return warehouse


def _open_consistent_warehouse(spark: SparkSession, options: Options) -> Warehouse:
    """Open the warehouse, or exit if it is partially loaded: a watermark could skip the missing facts."""
    warehouse = _open_warehouse(spark, options)
    if has_unfinished_load(warehouse):
        raise SystemExit(
            f"{options.warehouse} has an unfinished load; the resume command finishes it"
        )
    return warehouse


def _open_marts(spark: SparkSession, options: Options) -> list[ReportMart]:
    return [
        ReportMart(spark, options.warehouse, _REPORTS[name]) for name in options.reports
    ]


def _output_result(df: DataFrame, name: str, options: Options) -> None:
    if options.output:
        publish(df, name, options.output)
    else:
        df.show(50, truncate=40)


@_register_command("init", "warehouse", "--adopt", "--reports")
def _init(spark: SparkSession, options: Options) -> None:
    """Create a warehouse, empty or from existing files, with empty report marts."""
    warehouse = Warehouse(spark, options.warehouse)
    if options.adopt:
        warehouse.adopt(options.adopt)
    warehouse.create()
    for mart in _open_marts(spark, options):
        mart.create()


@_register_command("land", "sources", "zone", "--date")
def _land(spark: SparkSession, options: Options) -> None:
    """Validate the source schemas and write the files to the landing zone as a dated snapshot."""
    source_snapshot_landing(spark, options.sources, options.zone, options.date).show(
        truncate=False
    )


@_register_command("extract", "database", "zone", "--date")
def _extract(spark: SparkSession, options: Options) -> None:
    """Take a consistent, dated snapshot of the source database."""
    database = SourceDatabase(**json.loads(options.database.read_text()))
    landing_zone = LandingZone(spark, options.zone)
    extract_sources(spark, database, landing_zone, options.date).show(truncate=False)


@_register_command("check", *_READ_ARGUMENTS)
def _check(spark: SparkSession, options: Options) -> None:
    """Write the changes and data loss that a load would cause to the warehouse's check_* tables."""
    delivery = _read_source_batch(spark, options)
    star = _open_warehouse(spark, options).star()
    check_results = {
        "check_rejected_orders": deliveries.rejected_orders(delivery),
        "check_key_conflicts": preview.find_key_conflicts(delivery, star.dimensions),
        "check_order_conflicts": preview.find_order_conflicts(delivery, star),
        "check_attribute_changes": preview.find_attribute_changes(
            delivery, star.dimensions
        ),
        "check_status_transitions": preview.count_status_transitions(delivery, star),
    }
    for name, df in check_results.items():
        print(f"{name}: {publish(df, name, options.warehouse).count()} rows")
    deliveries.reconcile_delivery(delivery).show()


@_register_command("load", *_LOAD_ARGUMENTS)
def _load(spark: SparkSession, options: Options) -> None:
    """Load a delivery into the warehouse."""
    delivery = _read_source_batch(spark, options)
    warehouse = _open_warehouse(spark, options)
    load_warehouse(
        delivery, warehouse, options.load_time, options.only_changed, options.strict
    )
    load_summary(warehouse).show()


@_register_command("rebuild", "warehouse", "--date", "--reports")
def _rebuild(spark: SparkSession, options: Options) -> None:
    """Drop report marts and fully rebuild them from the warehouse."""
    star = _open_consistent_warehouse(spark, options).star()
    for mart in _open_marts(spark, options):
        rebuild_report(mart, star, options.date)


@_register_command("refresh", "warehouse", "--date", "--reports", "--exact")
def _refresh(spark: SparkSession, options: Options) -> None:
    """Incrementally refresh report marts with the changes since their watermarks."""
    star = _open_consistent_warehouse(spark, options).star()
    marts = _open_marts(spark, options)
    outcomes = [
        refresh_report(mart, star, options.date, exact=options.exact) for mart in marts
    ]
    outcomes_to_df(spark, outcomes).show()


@_register_command("restate", "warehouse", "first", "last", "--reports")
def _restate(spark: SparkSession, options: Options) -> None:
    """Recompute a range of months in report marts."""
    star = _open_consistent_warehouse(spark, options).star()
    for mart in _open_marts(spark, options):
        restate_report(mart, star, options.first, options.last)


@_register_command("nightly", *_LOAD_ARGUMENTS, "--reports", "--exact")
def _nightly(spark: SparkSession, options: Options) -> None:
    """Load a delivery, then refresh the report marts and the sales summaries."""
    outcomes = run_nightly(
        _read_source_batch(spark, options),
        _open_warehouse(spark, options),
        _open_marts(spark, options),
        options.load_time,
        options.only_changed,
        options.strict,
        options.exact,
    )
    outcomes_to_df(spark, outcomes).show()


@_register_command("resume", "warehouse", "--reports")
def _resume(spark: SparkSession, options: Options) -> None:
    """Resume an interrupted load, and log any refresh interrupted just before writing its log entry."""
    resume_load(_open_warehouse(spark, options))
    for mart in _open_marts(spark, options):
        resume_refresh(mart)


@_register_command("audit", "warehouse", "--reports")
def _audit(spark: SparkSession, options: Options) -> None:
    """Write audit_* tables, and fail on duplicate surrogate keys or reports that differ from a rebuild."""
    folder = options.warehouse
    star = _open_consistent_warehouse(spark, options).star()
    violations = publish(
        count_constraint_violations(star), "audit_constraints", folder
    ).where(col("violations") > 0)
    violations.show(50)
    errors = (
        []
        if violations.where(col("rule") == "duplicate_id").isEmpty()
        else ["a surrogate id repeats"]
    )
    for mart in _open_marts(spark, options):
        drift = detect_report_drift(mart.report, mart.rows(), star)
        if drift_count := publish(
            drift, f"audit_{mart.report.name}_drift", folder
        ).count():
            errors.append(
                f"{drift_count} rows of the {mart.report.owner.name} report differ from a rebuild"
            )
    if errors:
        raise SystemExit("; ".join(errors))


@_register_command("summarise", "warehouse")
def _summarise(spark: SparkSession, options: Options) -> None:
    """Refresh the two sales summary tables."""
    refresh_summaries(
        _open_consistent_warehouse(spark, options).star(), options.warehouse
    )


@_register_command("deduplicate", "warehouse", "--load-time", "--reports")
def _deduplicate(spark: SparkSession, options: Options) -> None:
    """Deduplicate dimensions and facts, keeping an audit trail, then refresh the marts."""
    clean_and_refresh(
        _open_consistent_warehouse(spark, options),
        _open_marts(spark, options),
        options.load_time,
    )


@_register_command("repair", "warehouse", "--load-time", "--reports")
def _repair(spark: SparkSession, options: Options) -> None:
    """Insert placeholder dimension rows for orphaned facts, then refresh the marts."""
    repair_and_refresh(
        _open_consistent_warehouse(spark, options),
        _open_marts(spark, options),
        options.load_time,
    )


@_register_command("history", "warehouse")
def _history(spark: SparkSession, options: Options) -> None:
    """Append the dimension rows changed since the last run to the d_*_history tables."""
    warehouse = _open_consistent_warehouse(spark, options)
    for dimension in DIMENSIONS:
        record_versions(warehouse, dimension)


@_register_command("erase", "warehouse", "--inactive-since")
def _erase(spark: SparkSession, options: Options) -> None:
    """Erase the personal data of inactive customers from the customer dimension and mart."""
    warehouse = _open_consistent_warehouse(spark, options)
    mart = ReportMart(spark, warehouse.folder, CUSTOMER_REPORT)
    erase_customers(
        warehouse, mart, inactive_customers(warehouse, options.inactive_since)
    )


@_register_command("publish", "warehouse", "target", "--schema", "--reports")
def _publish(spark: SparkSession, options: Options) -> None:
    """Publish the warehouse, its marts and the sales summaries as Spark catalog tables."""
    star = _open_consistent_warehouse(spark, options).star()
    publisher = Publisher(spark, options.schema, options.target)
    publisher.publish_warehouse(star)
    publisher.publish_reports(_open_marts(spark, options))


def _start_stream(name: str, source: Arrivals, warehouse: Warehouse) -> StreamingQuery:
    folder = warehouse.folder
    match name:
        case "staging":
            return start_staging(source, folder)
        case "customers":
            return start_customer_upsert(source, warehouse, _now)
        case "facts":
            return start_fact_upsert(source, warehouse, _now)
        case "report":
            mart = ReportMart(
                source.spark, folder, CUSTOMER_REPORT, PARTITION_ABOVE_BYTES
            )
            return start_report_stream(source, mart, folder)
        case "daily-sales":
            return start_daily_sales(source, folder)
        case "open-orders":
            return start_open_orders(source, folder)
    raise ValueError(f"unknown stream {name}")


@_register_command("stream", "stream", "sources", "warehouse", "--interval")
def _stream(spark: SparkSession, options: Options) -> None:
    """Process the files that arrived since the stream last ran."""
    source = Arrivals(spark, options.sources, options.interval)
    _start_stream(
        options.stream, source, _open_warehouse(spark, options)
    ).awaitTermination()


@_register_command("sql", "warehouse", "statement", "--output")
def _sql(spark: SparkSession, options: Options) -> None:
    """Query the warehouse's tables and marts by name."""
    register_views(spark, _open_warehouse(spark, options).folder)
    _output_result(spark.sql(options.statement), "result", options)


@_register_command("unused", "warehouse", "--keep")
def _unused(spark: SparkSession, options: Options) -> None:
    """List the folders referenced only by older table versions. Nothing is deleted."""
    for folder in unused_folders(
        spark, _open_warehouse(spark, options).folder, options.keep
    ):
        print(folder)


def _parse_job_arguments(job: Job, settings: Sequence[str]) -> dict[str, Any]:
    """Parse NAME=VALUE settings into job arguments, converting each to the type of its default."""
    parsers = {
        int: int,
        date: date.fromisoformat,
        datetime: _utc_time,
        tuple: lambda text: [
            date.fromisoformat(date_str) for date_str in text.split(",")
        ],
    }
    parameters = inspect.signature(job).parameters.values()
    defaults = {p.name: p.default for p in parameters if p.default is not p.empty}
    arguments = {}
    for name, _, text in (setting.partition("=") for setting in settings):
        if name not in defaults:
            raise SystemExit(
                f"{job.__name__} takes no {name}; it takes: {', '.join(defaults) or 'nothing'}"
            )
        arguments[name] = parsers.get(type(defaults[name]), str)(text)
    return arguments


@_register_command("run", "job", "data", "--set", "--output")
def _run(spark: SparkSession, options: Options) -> None:
    """Run a standalone job without modifying its input folder."""
    job = JOBS[options.job]
    _output_result(
        job(spark, options.data, **_parse_job_arguments(job, options.set)),
        options.job,
        options,
    )


def _get_doc_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="guildhall", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (action, arguments) in _commands.items():
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(action), description=_get_doc_summary(action)
        )
        subparser.set_defaults(action=action)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    jobs_parser = subparsers.add_parser("jobs", help="List the one-call jobs.")
    jobs_parser.add_argument("--area", choices=JOBS_BY_AREA)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and clean up its scratch data afterwards."""
    options = _build_parser().parse_args(argv)
    if options.command == "jobs":
        for job in JOBS_BY_AREA.get(options.area, JOBS.values()):
            print(f"{job.__name__:33}{_get_doc_summary(job)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("guildhall").setLevel(logging.INFO)
    with scratch_scope():
        options.action(build_session(), options)
