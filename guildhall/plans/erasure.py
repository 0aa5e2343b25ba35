"""Erase the personal data of long-inactive customers while preserving all metrics."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count_if, lit, when

from guildhall.defaults import INACTIVE_SINCE, RUN_DATE
from guildhall.functions.columns import any_of
from guildhall.functions.dates import PLACEHOLDER_DATE, date_literal
from guildhall.marts.reports import CUSTOMER_REPORT
from guildhall.marts.store import ReportMart
from guildhall.operators.frames import union_all
from guildhall.operators.merge import split_merge_candidates
from guildhall.plans.refresh import open_marts
from guildhall.schemas import CUSTOMER, CUSTOMER_COLUMNS, FACT
from guildhall.session import run_concurrently
from guildhall.storage.scratch import materialize
from guildhall.storage.table import Table
from guildhall.warehouse.history import history_table
from guildhall.warehouse.store import Warehouse

logger = logging.getLogger(__name__)


def inactive_customers(warehouse: Warehouse, cutoff_date: date) -> DataFrame:
    """Return the ids of customers last ordering before the cutoff, using ``load_dttm`` if they have no dated order."""
    last_orders_df = (
        warehouse[FACT]
        .read()
        .groupBy(CUSTOMER.id)
        .agg(F.max("order_created_date").alias("last_order"))
    )
    last_activity = coalesce("last_order", col("load_dttm").cast("date"))
    customers_df = warehouse[CUSTOMER].read().join(last_orders_df, CUSTOMER.id, "left")
    return materialize(
        customers_df.where(last_activity < date_literal(cutoff_date)).select(
            CUSTOMER.id
        )
    )


def erase_customers(warehouse: Warehouse, mart: ReportMart, ids: DataFrame) -> None:
    """Mask the given customers' attributes in the dimension, its history, the customer mart and its quarantine.

    Names, addresses and emails become 'erased-<id>', and birthdays become the placeholder date.
    Nulls are preserved, so no report row enters or leaves the quarantine. Load timestamps are also
    preserved, so the next refresh has nothing to recompute.

    Superseded files are deleted if this run wrote them. Files from earlier runs only trigger a warning.
    The retention job must delete those, along with landed extracts and staged or rejected orders.
    """
    tables = (warehouse[CUSTOMER], history_table(warehouse, CUSTOMER), mart.cells)
    run_concurrently(
        warehouse.spark,
        (partial(_erase_from_table, table, ids) for table in tables if table.exists),
    )


def _erase_from_table(table: Table, ids: DataFrame) -> None:
    pseudonym = concat(lit("erased-"), col(CUSTOMER.id).cast("string"))
    mask_values = dict.fromkeys(CUSTOMER.columns, pseudonym) | {
        "customer_birthday": date_literal(PLACEHOLDER_DATE)
    }
    needs_masking = {
        name: col("listed") & (col(name) != value)
        for name, value in mask_values.items()
    }
    masked = {
        name: when(needs_masking[name], value).otherwise(col(name))
        for name, value in mask_values.items()
    }

    candidates_df, untouched_df = split_merge_candidates(
        table.read(), ids, [CUSTOMER.id]
    )
    flagged_df = candidates_df.join(
        ids.withColumn("listed", lit(True)), CUSTOMER.id, "left"
    )
    masked_df = flagged_df.withColumns(
        {"changed": any_of(needs_masking.values()), **masked}
    )
    draft = table.draft(masked_df, None, untouched_df, changed=count_if("changed"))
    if draft.totals["changed"]:
        table.publish(draft)
    table.forget_replaced_writes()
    if stale := table.unused_folders(keep_versions=1):
        logger.warning(
            "%d folders of earlier runs, such as %s, may still hold erased values",
            len(stale),
            stale[0],
        )


def customer_data_erasure(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inactive_since: date = INACTIVE_SINCE,
) -> DataFrame:
    """Mask long-inactive customers in a trial warehouse's customer dimension and mart, and return both.

    The rows are read back from storage, and ``erased`` flags those of inactive customers. If
    ``output_dir`` has no mart, one is built first. The erasure is idempotent.
    """
    warehouse = Warehouse.trial(spark, data_dir, folder=output_dir)
    (mart,) = open_marts(warehouse, RUN_DATE, [CUSTOMER_REPORT])
    inactive_df = inactive_customers(warehouse, inactive_since)
    erase_customers(warehouse, mart, inactive_df)

    tables = {
        CUSTOMER.table: warehouse[CUSTOMER].read(),
        CUSTOMER_REPORT.catalog_name: mart.rows(),
    }
    stored_df = union_all(
        (df.withColumn("table_name", lit(name)) for name, df in tables.items()),
        fill_missing=True,
    )
    flagged_df = stored_df.join(
        inactive_df.withColumn("erased", lit(True)), CUSTOMER.id, "left"
    ).fillna({"erased": False})
    _, *attributes = CUSTOMER_COLUMNS
    return flagged_df.select(
        "table_name", *CUSTOMER_REPORT.cell, *attributes, "count_order", "erased"
    )
