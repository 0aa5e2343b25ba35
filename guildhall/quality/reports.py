"""Audits of the stored reports against the warehouse."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    equal_null,
    lit,
    struct,
    when,
)

from guildhall.defaults import RUN_DATE, WATERMARK
from guildhall.functions.columns import labels_where
from guildhall.functions.money import to_money, narrow_precision, total
from guildhall.marts.reports import (
    CRAFTSMAN_REPORT,
    CUSTOMER_REPORT,
    KEY_METRICS,
    MONEY_PRECISION,
    Report,
    customer_report,
    is_valid_row,
)
from guildhall.marts.store import ReportMart
from guildhall.operators.frames import union_all
from guildhall.plans.refresh import rebuild_report
from guildhall.quality.warehouse import flag_orphaned_facts
from guildhall.warehouse.star import Star


def reconcile_report(mart: ReportMart, star: Star) -> DataFrame:
    """Reconcile the facts against the mart's reported and quarantined rows, by month.

    ``sales`` is the warehouse total minus quarantined sales, while the booked amount comes from the
    mart. Their difference is therefore an independent check, not the mart compared with itself.
    """
    is_orphaned = col("missing") != ""
    facts_df = flag_orphaned_facts(star, "product_price").select(
        "report_period",
        is_orphaned.alias("orphaned"),
        when(~is_orphaned, col("product_price")).alias("sales"),
    )
    quarantined_df = mart.quarantine().select(
        "report_period",
        col("count_order").alias("quarantined"),
        (-col("sales")).alias("sales"),
    )
    reported_df = mart.rows().select(
        "report_period",
        col("count_order").alias("reported"),
        (col("customer_money") + col("platform_money")).alias("booked"),
    )
    return (
        union_all([facts_df, quarantined_df, reported_df], fill_missing=True)
        .groupBy("report_period")
        .agg(
            count("orphaned").alias("facts"),
            count_if("orphaned").alias("orphaned_facts"),
            coalesce(F.sum("quarantined"), lit(0)).alias("quarantined_facts"),
            coalesce(F.sum("reported"), lit(0)).alias("reported_facts"),
            count("reported").alias("mart_rows"),
            total("sales").alias("sales"),
            to_money(total("sales") - total("booked")).alias("rounding_gap"),
        )
    )


def detect_report_drift(
    report: Report, stored_df: DataFrame, star: Star, measures: Sequence[str] = ()
) -> DataFrame:
    """Return the rows where a stored report differs from a rebuild in ``measures`` (default: all).

    ``drift`` is 'missing', 'outdated', or 'surplus' if a rebuild would no longer contain the row.
    Outdated rows list their ``changed_columns``, and every row includes the stored and rebuilt values.
    """
    measures = measures or report.measures

    def pack_measures(name: str, df: DataFrame) -> DataFrame:
        return df.select(*report.cell, struct(*measures).alias(name))

    old, new = col("stored"), col("fresh")
    drift_type = (
        when(old.isNull(), "missing")
        .when(new.isNull(), "surplus")
        .otherwise("outdated")
    )
    changed_columns = labels_where(
        {name: ~equal_null(old[name], new[name]) for name in sorted(measures)}
    )
    return (
        pack_measures("stored", stored_df)
        .join(
            pack_measures("fresh", report.build(star).where(is_valid_row())),
            report.cell,
            "full",
        )
        .where(~equal_null(old, new))
        .select(
            *report.cell,
            drift_type.alias("drift"),
            when(drift_type == "outdated", concat_ws(",", changed_columns)).alias(
                "changed_columns"
            ),
            *(
                col(side)[name].alias(f"{side}_{name}")
                for name in measures
                for side in ("stored", "fresh")
            ),
        )
    )


def _cast_money_columns(drift_df: DataFrame, report: Report) -> DataFrame:
    money_columns = (f"stored_{report.money}", f"fresh_{report.money}")
    return drift_df.withColumns(
        {name: narrow_precision(name, MONEY_PRECISION) for name in money_columns}
    )


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check by month that every fact is reported, quarantined or orphaned, and that amounts reconcile.

    Audits the customer mart in ``data_dir``, or builds a trial mart if none exists. In an up-to-date
    mart, ``rounding_gap`` (sales not included in either money column) is under one unit per row.
    """
    star = Star.read(spark, data_dir)
    mart = ReportMart(spark, data_dir, CUSTOMER_REPORT)
    if not mart.cells.exists:
        mart = ReportMart.trial(spark, CUSTOMER_REPORT)
        rebuild_report(mart, star, RUN_DATE)
    return reconcile_report(mart, star)


def report_drift_audit(
    spark: SparkSession, data_dir: str, watermark: date = WATERMARK
) -> DataFrame:
    """List the customer report rows that a rebuild would add or change.

    Audits the customer mart in ``data_dir``, or the report as of the watermark if no mart exists.
    The result is empty immediately after a refresh.
    """
    star = Star.read(spark, data_dir)
    mart = ReportMart(spark, data_dir, CUSTOMER_REPORT)
    stored_df = (
        mart.rows()
        if mart.cells.exists
        else customer_report(star.facts_until(watermark)).where(is_valid_row())
    )
    drift_df = detect_report_drift(CUSTOMER_REPORT, stored_df, star, KEY_METRICS)
    return _cast_money_columns(drift_df, CUSTOMER_REPORT).drop("changed_columns")


def craftsman_report_drift_audit(
    spark: SparkSession, data_dir: str, watermark: date = WATERMARK
) -> DataFrame:
    """List the craftsman report rows that a rebuild would add or change, with the measures that differ.

    Audits the craftsman mart in ``data_dir``, or builds a trial mart as of the watermark if none exists.
    """
    star = Star.read(spark, data_dir)
    mart = ReportMart(spark, data_dir, CRAFTSMAN_REPORT)
    if not mart.cells.exists:
        mart = ReportMart.trial(spark, CRAFTSMAN_REPORT)
        rebuild_report(mart, star, watermark, as_of=watermark)
    drift_df = _cast_money_columns(
        detect_report_drift(CRAFTSMAN_REPORT, mart.rows(), star), CRAFTSMAN_REPORT
    )
    measure_columns = (
        f"{side}_{name}"
        for name in ("count_order", "craftsman_money")
        for side in ("stored", "fresh")
    )
    return drift_df.select(
        *CRAFTSMAN_REPORT.cell, "drift", "changed_columns", *measure_columns
    )
