"""Repair the warehouse and propagate the changes to both report marts."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from guildhall.defaults import LOAD_TIME
from guildhall.functions.columns import any_of
from guildhall.functions.money import narrow_precision
from guildhall.marts.reports import MONEY_PRECISION
from guildhall.marts.store import ReportMart
from guildhall.operators.frames import union_all
from guildhall.operators.joins import Lookup
from guildhall.operators.prefilter import sparse_join, split_possible_matches_by_any
from guildhall.plans.refresh import open_marts, refresh_marts
from guildhall.schemas import DIMENSIONS
from guildhall.session import run_concurrently
from guildhall.storage.scratch import materialize_if_costly
from guildhall.warehouse.cleanup import deduplicate
from guildhall.warehouse.placeholders import add_placeholders, placeholder_ids
from guildhall.warehouse.store import Warehouse


def clean_and_refresh(
    warehouse: Warehouse, marts: Sequence[ReportMart], load_time: datetime
) -> None:
    """Deduplicate the dimensions and facts, then recompute the affected report rows."""
    deduplicate(warehouse, load_time)
    refresh_marts(marts, warehouse.star(), load_time)


def repair_and_refresh(
    warehouse: Warehouse, marts: Sequence[ReportMart], load_time: datetime
) -> None:
    """Insert a placeholder dimension row for each orphaned foreign key, then recompute the affected report rows."""
    run_concurrently(
        warehouse.spark,
        (partial(add_placeholders, warehouse, d, load_time) for d in DIMENSIONS),
    )
    refresh_marts(marts, warehouse.star(), load_time)


def report_refresh_after_cleanup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Deduplicate a trial warehouse's dimensions and facts, then refresh and return both marts.

    Rows for retired ids are deleted, their orders move to the surviving id, and other rows keep their
    ids. The result matches a full rebuild. Marts missing from ``output_dir`` are built first.
    """
    warehouse = Warehouse.trial(spark, data_dir, folder=output_dir)
    marts = open_marts(warehouse, load_time.date())
    clean_and_refresh(warehouse, marts, load_time)
    columns = (
        "person_address",
        "count_order",
        "count_order_done",
        "money",
        "top_product_category",
    )
    return union_all(
        _normalize_owner_columns(mart, mart.rows(), columns) for mart in marts
    )


def missing_dimension_repair(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Insert placeholders for deleted dimension rows in a trial warehouse, then refresh and return both marts.

    ``recovered_orders`` counts a row's orders that reference a placeholder. A placeholder customer has
    no name, so their monthly rows are quarantined. Marts missing from ``output_dir`` are built first.
    """
    warehouse = Warehouse.trial(spark, data_dir, folder=output_dir)
    marts = open_marts(warehouse, load_time.date())
    repair_and_refresh(warehouse, marts, load_time)

    star = warehouse.star()
    placeholders = {d: placeholder_ids(warehouse, d).read() for d in DIMENSIONS}
    candidates_df, _ = split_possible_matches_by_any(
        star.facts, {d.id: ids for d, ids in placeholders.items()}
    )
    lookups = (
        Lookup(ids.withColumn(f"no_{d.name}", lit(True)), [d.id], "left")
        for d, ids in placeholders.items()
    )
    flagged_df = replace(star, facts=candidates_df).facts_with(*lookups)
    recovered_df = materialize_if_costly(
        flagged_df.where(any_of(col(f"no_{d.name}") for d in DIMENSIONS))
    )

    def add_recovered_order_counts(mart: ReportMart) -> DataFrame:
        counts_df = recovered_df.groupBy(*mart.report.cell).agg(
            count("*").alias("recovered_orders")
        )
        return sparse_join(mart.rows(), counts_df, mart.report.cell, "left").fillna(
            {"recovered_orders": 0}
        )

    columns = ("count_order", "recovered_orders", "money")
    return union_all(
        _normalize_owner_columns(mart, add_recovered_order_counts(mart), columns)
        for mart in marts
    )


def _normalize_owner_columns(
    mart: ReportMart, df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Map a mart's owner-specific columns to a schema shared by both marts."""
    owner = mart.report.owner
    return (
        df.withColumnsRenamed(
            {owner.id: "person_id", f"{owner.name}_address": "person_address"}
        )
        .withColumn("money", narrow_precision(mart.report.money, MONEY_PRECISION))
        .select(lit(owner.name).alias("mart"), "person_id", "report_period", *columns)
    )
