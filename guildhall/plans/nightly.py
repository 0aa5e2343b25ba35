"""Nightly pipeline: load the warehouse, then incrementally refresh the reports."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from guildhall.defaults import LOAD_TIME
from guildhall.functions.money import total
from guildhall.marts.reports import CUSTOMER_REPORT, KEY_METRICS, cast_to_output_types
from guildhall.marts.store import ReportMart
from guildhall.marts.summaries import BY_CATEGORY, BY_MONTH, refresh_summaries
from guildhall.operators.frames import union_all
from guildhall.plans.load import load_warehouse
from guildhall.plans.refresh import RefreshOutcome, open_marts, refresh_marts
from guildhall.schemas import CUSTOMER_COLUMNS
from guildhall.session import run_concurrently
from guildhall.sources.delivery import Delivery
from guildhall.storage.table import Table
from guildhall.warehouse.store import Warehouse


def run_nightly(
    delivery: Delivery,
    warehouse: Warehouse,
    marts: Sequence[ReportMart],
    load_time: datetime,
    only_changed: bool = False,
    strict: bool = False,
    exact: bool = False,
    summaries: bool = True,
) -> list[RefreshOutcome]:
    """Load a delivery, then refresh the marts and the sales ``summaries`` from the same warehouse snapshot.

    After a failure, retry with the same ``load_time``. For the other options, see
    ``load_warehouse`` and ``refresh_report``.
    """
    load_warehouse(delivery, warehouse, load_time, only_changed, strict)
    star = warehouse.star()
    steps = [partial(refresh_marts, marts, star, load_time, exact)]
    if summaries:
        steps.append(partial(refresh_summaries, star, warehouse.folder))
    return run_concurrently(warehouse.spark, steps)[0]


def nightly_load_and_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Load a trial warehouse, then refresh and return its customer report.

    A missing mart is first built from the stored tables to simulate the previous day's run. Only the
    customer months affected by the load are then recomputed, but the result matches a full rebuild.
    """
    warehouse = Warehouse.trial(spark, data_dir, folder=output_dir)
    (mart,) = open_marts(warehouse, load_time.date(), [CUSTOMER_REPORT])
    run_nightly(
        Delivery.from_folder(spark, data_dir),
        warehouse,
        [mart],
        load_time,
        summaries=False,
    )
    return cast_to_output_types(
        mart.rows().select(*CUSTOMER_COLUMNS, "report_period", *KEY_METRICS)
    )


def nightly_load_and_all_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Load a trial warehouse, refresh both marts and both summaries, and return monthly totals for each.

    The totals are read from the four stored reports, so a stale report shows up as a mismatch.
    ``money`` is total sales for a summary, and the owners' share of sales for a mart. Reports missing
    from ``output_dir`` are first built from the stored tables to simulate the previous day's run.
    """
    warehouse = Warehouse.trial(spark, data_dir, folder=output_dir)
    by_month_path, by_category_path = (
        f"{warehouse.folder}/{name}" for name in (BY_MONTH, BY_CATEGORY)
    )
    setup_steps = [partial(open_marts, warehouse, load_time.date())]
    if not Table.open(spark, by_month_path):
        setup_steps.append(
            partial(refresh_summaries, warehouse.star(), warehouse.folder)
        )
    marts = run_concurrently(spark, setup_steps)[0]
    run_nightly(Delivery.from_folder(spark, data_dir), warehouse, marts, load_time)

    reports = {
        "month": Table.open(spark, by_month_path).read(),
        "category": Table.open(spark, by_category_path).read().where("level = 'type'"),
        **{
            mart.report.owner.name: mart.rows().withColumnRenamed(
                mart.report.money, "sales"
            )
            for mart in marts
        },
    }
    combined_df = union_all(
        (df.withColumn("report", lit(name)) for name, df in reports.items()),
        fill_missing=True,
    )
    return combined_df.groupBy("report", "report_period").agg(
        count("*").alias("row_count"),
        F.sum("count_order").alias("count_order"),
        F.sum("count_order_done").alias("count_order_done"),
        total("sales").alias("money"),
    )
