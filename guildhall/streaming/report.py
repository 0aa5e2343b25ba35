"""Incremental refresh of a monthly report from a stream of facts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from guildhall.functions.dates import order_period
from guildhall.marts.reports import CUSTOMER_REPORT, cast_to_output_types
from guildhall.marts.store import ReportMart
from guildhall.operators.prefilter import prefilter_by_keys
from guildhall.operators.repeats import split_possible_duplicates
from guildhall.schemas import FACT
from guildhall.session import run_concurrently
from guildhall.storage.scratch import materialize
from guildhall.storage.table import PARTITION_ABOVE_BYTES, Table
from guildhall.streaming.runner import Arrivals, order_periods
from guildhall.warehouse.star import Star, read_dimensions


def start_report_stream(
    source: Arrivals, mart: ReportMart, dimensions_dir: str
) -> StreamingQuery:
    """Start a query that recomputes the report rows affected by each batch of facts, however old their month.

    Medians and modes cannot be updated from a batch alone, so all received facts are stored in a table
    by month. Facts received more than once, through a replay or a status change, are deduplicated by
    latest ``load_dttm``. A quarantined report row enters the mart once a later fact makes it valid.
    """
    spark, report = source.spark, mart.report
    fact_history = Table(
        spark,
        f"{mart.folder}/{report.name}_facts",
        FACT.schema,
        FACT.month_column,
        gather=False,
    )
    mart.create()

    def refresh_report(batch: DataFrame, periods: list[str]) -> None:
        incoming_df = batch.withColumn("report_period", order_period())
        period_star = Star.of(
            fact_history.scan(), read_dimensions(spark, dimensions_dir)
        ).months(periods)
        existing_df = prefilter_by_keys(period_star.facts, incoming_df, report.cell)
        affected_star = period_star.focused_on(
            _get_latest_facts(existing_df.unionByName(incoming_df))
        )
        recomputed_df = materialize(report.build(mart.with_stored_ids(affected_star)))
        tasks = (
            partial(mart.draft_merge, recomputed_df, periods),
            partial(fact_history.append, batch),
        )
        pending_version, _ = run_concurrently(spark, tasks)
        mart.cells.publish(pending_version)

    checkpoint = f"{mart.folder}/_streams/{report.name}"
    facts_df = source.read(FACT.table, FACT.schema)
    return source.start(facts_df, checkpoint, refresh_report, periods=order_periods())


def _get_latest_facts(facts_df: DataFrame) -> DataFrame:
    latest_record = F.max(struct("load_dttm", *FACT.columns, "report_period"))
    possible_duplicates_df, unique_df = split_possible_duplicates(facts_df, [FACT.id])
    return (
        possible_duplicates_df.groupBy(FACT.id)
        .agg(latest_record.alias("latest"))
        .select(FACT.id, "latest.*")
        .unionByName(unique_df)
    )


def stream_customer_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the facts in ``data_dir`` into a customer mart, and return the mart.

    The result matches a full rebuild regardless of arrival order and batch boundaries. Rerunning
    with the same ``output_dir`` resumes from the checkpoint.
    """
    mart = ReportMart.trial(spark, CUSTOMER_REPORT, output_dir, PARTITION_ABOVE_BYTES)
    start_report_stream(Arrivals(spark, data_dir), mart, data_dir).awaitTermination()
    return cast_to_output_types(mart.rows())
