"""Rebuild, incrementally refresh and restate report marts.

A refresh fully recomputes each affected cell (one owner and month) rather than incrementing it,
and writes its load log entry last. It is therefore safe to retry after a failure at any point.
"""

import logging
from collections.abc import Sequence
from dataclasses import astuple, dataclass, fields
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, last_day, lit

from guildhall.defaults import REFRESH_DATES, RUN_DATE, WATERMARK
from guildhall.functions.dates import (
    distinct_periods,
    start_of_day,
    period_range,
    timestamp_literal,
)
from guildhall.marts.delta import prefilter_changed_cells, build_changed_cells
from guildhall.marts.reports import (
    CRAFTSMAN_REPORT,
    CUSTOMER_REPORT,
    KEY_METRICS,
    REPORTS,
    Report,
    cast_to_output_types,
)
from guildhall.marts.store import ReportMart
from guildhall.operators.frames import create_local_df
from guildhall.schemas import DATE, LONG, TEXT, layout
from guildhall.session import run_concurrently
from guildhall.storage.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from guildhall.warehouse.star import Star
from guildhall.warehouse.store import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshOutcome:
    """Watermarks and row counts for a single refresh.

    ``cells_new`` counts the cells with a non-null period that were computed for the first time, and
    ``cells_again`` counts the recomputed ones that already existed in the mart or its quarantine.
    """

    report: str
    run_date: date
    watermark_used: date
    watermark_logged: date
    delta_orders: int = 0
    cells_new: int = 0
    cells_again: int = 0
    rows_inserted: int = 0
    rows_updated: int = 0
    rows_quarantined: int = 0


def outcomes_to_df(
    spark: SparkSession, outcomes: Sequence[RefreshOutcome]
) -> DataFrame:
    """Return a DataFrame with one row per refresh outcome."""
    spark_types = {str: TEXT, date: DATE, int: LONG}
    schema = layout(
        **{field.name: spark_types[field.type] for field in fields(RefreshOutcome)}
    )
    return create_local_df(spark, schema, map(astuple, outcomes))


@scratch_scope()
def rebuild_report(
    mart: ReportMart, star: Star, run_date: date, as_of: date | None = None
) -> None:
    """Rebuild a mart from the full warehouse and reset its load log.

    With ``as_of``, only the facts loaded by then are included and that date is logged, so the next
    refresh continues from there. The existing mart is kept until the new rows pass validation.
    """
    draft = mart.draft_rebuild(
        mart.report.build(star.facts_until(as_of) if as_of else star)
    )
    reported_until = start_of_day(as_of) if as_of else draft.totals["latest_stamp"]
    mart.clear_log()
    mart.cells.publish(
        draft,
        due_entry=None,
        reported_until=reported_until and reported_until.isoformat(),
    )
    mart.log_load(reported_until.date() if reported_until else run_date)


def refresh_report(
    mart: ReportMart,
    star: Star,
    run_date: date,
    including: datetime | None = None,
    exact: bool = False,
) -> RefreshOutcome:
    """Incrementally refresh a mart with the changes since its watermark, and log the load.

    The log records the date of the latest dimension load timestamp among the changed orders, or the
    run date if there are none. The mart and its log are created if absent, and never dropped.

    Args:
        including: Rows loaded at or after this timestamp are read regardless of the watermark.
        exact: Continue from the latest processed load timestamp rather than midnight of the logged date,
            to avoid reprocessing the previous load. Requires strictly increasing load timestamps.
    """
    outcome = update_mart(mart, star, run_date, including, exact)
    mart.log_load(outcome.watermark_logged)
    return outcome


@scratch_scope()
def update_mart(
    mart: ReportMart,
    star: Star,
    run_date: date,
    including: datetime | None = None,
    exact: bool = False,
) -> RefreshOutcome:
    """Recompute and upsert the cells that have a changed order, without writing a load log entry."""
    report = mart.report
    mart.create()
    watermark = mart.exact_watermark() if exact else start_of_day(mart.watermark())
    since = (
        min(watermark, including - timedelta(microseconds=1))
        if including
        else watermark
    )
    _drop_merged_owners(mart, star, since)

    recomputed_df, metrics = materialize_with_metrics(
        build_changed_cells(
            mart.with_stored_ids(prefilter_changed_cells(star, report, since)),
            report,
            since,
        ),
        periods=distinct_periods(),
        dated_cells=count("report_period"),
        orders=F.sum("changed_orders"),
        dimension_stamp=F.max("dimension_stamp"),
        any_stamp=F.max("any_stamp"),
    )
    logger.info(
        "%s: %d orders changed since %s", report.name, metrics["orders"] or 0, since
    )
    if not metrics["orders"]:
        return RefreshOutcome(
            report.name, run_date, watermark.date(), watermark_logged=run_date
        )

    draft = mart.draft_merge(recomputed_df, metrics["periods"])
    next_watermark = metrics["dimension_stamp"].date()
    mart.cells.publish(
        draft,
        due_entry={"id": mart.loads_logged + 1, "date": next_watermark.isoformat()},
        reported_until=metrics["any_stamp"].isoformat(),
    )
    return RefreshOutcome(
        report.name,
        run_date,
        watermark_used=watermark.date(),
        watermark_logged=next_watermark,
        delta_orders=metrics["orders"],
        cells_new=metrics["dated_cells"] - draft.totals["recomputed"],
        cells_again=draft.totals["recomputed"],
        rows_inserted=draft.totals["inserted"],
        rows_updated=draft.totals["updated"],
        rows_quarantined=draft.totals["quarantined"],
    )


def _drop_merged_owners(mart: ReportMart, star: Star, since: datetime) -> None:
    """Delete the cells of owner ids retired by deduplication. Their orders are reported under the surviving id."""
    if (merged_ids_df := star.retired.get(mart.report.owner)) is not None:
        retired_df = merged_ids_df.where(col("load_dttm") > timestamp_literal(since))
        if not retired_df.isEmpty():
            mart.drop_owners(retired_df)


def resume_refresh(mart: ReportMart) -> bool:
    """Write the pending log entry of an interrupted refresh, without recomputing anything.

    Returns whether an entry was pending. A refresh that stopped before committing its rows must be rerun.
    """
    pending_entry = mart.cells.properties.get("due_entry")
    if pending_entry is None or pending_entry["id"] != mart.loads_logged + 1:
        return False
    mart.log_load(date.fromisoformat(pending_entry["date"]))
    return True


@scratch_scope()
def restate_report(mart: ReportMart, star: Star, first: str, last: str) -> None:
    """Recompute the periods from ``first`` to ``last`` (yyyy-MM), leaving other periods and the log unchanged."""
    periods = period_range(first, last)
    # The date filter enables row group skipping even when the facts aren't partitioned by month.
    start, end = (
        lit(f"{period}-01").cast("date") for period in (periods[0], periods[-1])
    )
    filtered_star = star.where(col("order_created_date").between(start, last_day(end)))
    recomputed_df = materialize(
        mart.report.build(mart.with_stored_ids(filtered_star.months(periods)))
    )
    mart.cells.publish(mart.draft_merge(recomputed_df, periods, drop_stale=True))


def open_marts(
    warehouse: Warehouse, run_date: date, reports: Sequence[Report] = REPORTS
) -> list[ReportMart]:
    """Open the marts in a warehouse's folder, building any missing ones from its current snapshot."""
    marts = [
        ReportMart(warehouse.spark, warehouse.folder, report) for report in reports
    ]
    star = warehouse.star()
    missing = (mart for mart in marts if not mart.cells.exists)
    run_concurrently(
        warehouse.spark,
        (partial(rebuild_report, mart, star, run_date) for mart in missing),
    )
    return marts


def refresh_marts(
    marts: Sequence[ReportMart], star: Star, load_time: datetime, exact: bool = False
) -> list[RefreshOutcome]:
    """Refresh marts concurrently, including rows written at ``load_time`` even if a mart's watermark is later."""
    steps = (
        partial(refresh_report, mart, star, load_time.date(), load_time, exact)
        for mart in marts
    )
    return run_concurrently(star.facts.sparkSession, steps)


def _get_or_create_mart(
    star: Star, report: Report, watermark: date, folder: str | None = None
) -> ReportMart:
    """Return the mart in ``folder``, building it as of ``watermark`` if it does not exist."""
    mart = ReportMart.trial(star.facts.sparkSession, report, folder)
    if not mart.cells.exists:
        rebuild_report(mart, star, watermark, as_of=watermark)
    return mart


def _refresh_and_read(mart: ReportMart, star: Star, run_date: date) -> DataFrame:
    start_version = mart.cells.version
    refresh_report(mart, star, run_date)
    return cast_to_output_types(mart.rows_with_actions(since=start_version))


def customer_report_rebuild(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Build the monthly customer mart and its load log from the full warehouse, and return the mart.

    Use this for the initial build, or for a rebuild after the business rules change. Rows missing a
    required value are quarantined.
    """
    mart = ReportMart.trial(spark, CUSTOMER_REPORT, output_dir)
    rebuild_report(mart, Star.read(spark, data_dir), run_date)
    return cast_to_output_types(mart.rows())


def customer_report_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    watermark: date = WATERMARK,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Incrementally refresh the monthly customer mart from its logged watermark, and return it.

    Only the customer months with a changed order are recomputed, but the result matches a full rebuild.
    Each row's ``action`` is 'insert', 'update' or 'keep'. A mart in ``output_dir`` is never dropped;
    if there is none, one is first built from the facts loaded up to ``watermark``.
    """
    star = Star.read(spark, data_dir)
    mart = _get_or_create_mart(star, CUSTOMER_REPORT, watermark, output_dir)
    return _refresh_and_read(mart, star, run_date)


def craftsman_report_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    watermark: date = WATERMARK,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Incrementally refresh the monthly craftsman mart from its logged watermark, and return it.

    Works like ``customer_report_refresh``, with a separate load log. Unlike the customer mart, it
    allows null attributes, because a craftsman's earnings count even if their address is unknown.
    """
    star = Star.read(spark, data_dir)
    mart = _get_or_create_mart(star, CRAFTSMAN_REPORT, watermark, output_dir)
    return _refresh_and_read(mart, star, run_date).drop("id", "load_dttm")


def report_refresh_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    watermark: date = WATERMARK,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Refresh both marts from a watermark, and return one status row per refresh for monitoring.

    Each row has the watermarks used and logged, the delta size, and the written and quarantined row counts.
    """
    star = Star.read(spark, data_dir)

    def refresh(report: Report) -> RefreshOutcome:
        return refresh_report(
            _get_or_create_mart(star, report, watermark, output_dir), star, run_date
        )

    steps = (partial(refresh, report) for report in REPORTS)
    return outcomes_to_df(spark, run_concurrently(spark, steps))


def customer_report_refresh_restart(
    spark: SparkSession, data_dir: str, watermark: date = WATERMARK
) -> DataFrame:
    """Simulate failure recovery: stop a refresh before its log entry, then resume it from persisted state.

    Returns the mart's key metrics, read back from storage. No row is duplicated or changes its id,
    and exactly one log entry is added.
    """
    star = Star.read(spark, data_dir)
    interrupted = _get_or_create_mart(star, CUSTOMER_REPORT, watermark)
    update_mart(interrupted, star, RUN_DATE)

    reopened = ReportMart(spark, interrupted.folder, CUSTOMER_REPORT)
    if not resume_refresh(reopened):
        refresh_report(reopened, star, RUN_DATE)
    return cast_to_output_types(
        reopened.rows().select("id", *CUSTOMER_REPORT.cell, *KEY_METRICS)
    )


def report_load_log_history(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = REFRESH_DATES
) -> DataFrame:
    """Refresh an initially empty customer mart on successive dates, and return the watermark history.

    Each run sees the rows loaded before its date. The log stores dates, not timestamps, so each run
    reprocesses the last loaded day; ``cells_again`` includes those recomputed cells.
    """
    star = Star.read(spark, data_dir)
    mart = ReportMart.trial(spark, CUSTOMER_REPORT)
    outcomes = [
        refresh_report(mart, star.before(run_date), run_date) for run_date in run_dates
    ]
    return outcomes_to_df(spark, outcomes).select(
        "run_date",
        "watermark_used",
        "delta_orders",
        "cells_new",
        "cells_again",
        "watermark_logged",
    )


def report_period_restate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first: str = "2023-10",
    last: str = "2024-03",
    built_on: date = date(2024, 1, 1),
) -> DataFrame:
    """Recompute a range of months in the stored customer mart, and return the full mart.

    This corrects closed months on demand. Other months are left unchanged, even if stale, and so is
    the watermark. ``restated`` flags the rows in the range. If ``output_dir`` has no mart,
    one is first built from the facts loaded up to ``built_on``.
    """
    star = Star.read(spark, data_dir)
    mart = ReportMart.trial(spark, CUSTOMER_REPORT, output_dir, partition_above=0)
    if not mart.cells.exists:
        rebuild_report(mart, star, built_on, as_of=built_on)
    restate_report(mart, star, first, last)
    is_restated = col("report_period").between(first, last).alias("restated")
    return cast_to_output_types(
        mart.rows().select(*CUSTOMER_REPORT.cell, *KEY_METRICS, is_restated)
    )
