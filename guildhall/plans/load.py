"""Load the warehouse: stage the sources, upsert the dimensions, then upsert the facts.

Spark has no multi-table transactions. Instead, each table commit records the staging table version
it was loaded from, so an interrupted load can determine which steps remain.
"""

import logging
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, count_if, lit, when
from pyspark.sql.types import StructType

from guildhall.defaults import LOAD_TIME
from guildhall.functions.columns import any_null, labels_where
from guildhall.functions.dates import order_period, timestamp_literal
from guildhall.functions.money import total
from guildhall.operators.constraints import have_same_rows
from guildhall.operators.frames import union_all
from guildhall.operators.joins import Lookup, join_lookups
from guildhall.quality.preview import validate_no_merge_conflicts
from guildhall.schemas import (
    CRAFTSMAN,
    CUSTOMER,
    DIMENSION_KEYS,
    DIMENSIONS,
    ENTITIES,
    FACT,
    PRODUCT,
    PROGRESS_COLUMNS,
    STAGED_ORDER_SCHEMA,
    TIMESTAMP,
    TEXT,
    Entity,
    layout,
)
from guildhall.session import run_concurrently
from guildhall.sources.delivery import EXTERNAL, Delivery
from guildhall.sources.staging import staged_orders
from guildhall.storage.scratch import new_scratch_path, scratch_scope
from guildhall.storage.table import Table
from guildhall.warehouse.dimensions import extract_members
from guildhall.warehouse.facts import prepare_facts
from guildhall.warehouse.store import Warehouse

logger = logging.getLogger(__name__)

REJECTED_ORDERS_SCHEMA = StructType(
    [*STAGED_ORDER_SCHEMA, *layout(reasons=TEXT, load_dttm=TIMESTAMP)]
)


def staging_table(warehouse: Warehouse) -> Table:
    """Return the table of orders staged by the latest load. Its properties hold that load's metadata."""
    return warehouse.side_table("load_staging", STAGED_ORDER_SCHEMA)


def rejects_table(warehouse: Warehouse) -> Table:
    """Return the table of staged orders rejected for an incomplete natural key, across all loads."""
    return warehouse.side_table(
        "rejected_orders", REJECTED_ORDERS_SCHEMA, month_column="load_dttm"
    )


def load_warehouse(
    delivery: Delivery,
    warehouse: Warehouse,
    load_time: datetime,
    only_changed: bool = False,
    strict: bool = False,
) -> None:
    """Load a delivery into a warehouse, creating the warehouse if needed.

    A load is identified by its load time and sources. Rerunning the latest load only completes its
    remaining steps, and fails if the orders have changed.

    Args:
        load_time: Load timestamp set on every row that the load writes.
        only_changed: Preserve the load timestamps of rows that are redelivered unchanged.
        strict: Reject a delivery with conflicting source rows for the same target row, as a SQL
            MERGE would, instead of picking one of them.
    """
    resume_load(warehouse)
    if staging_table(warehouse).properties.get("load") == _load_identity(
        delivery, load_time
    ):
        if not have_same_rows(staging_table(warehouse).read(), staged_orders(delivery)):
            raise ValueError(
                f"other orders were loaded at {load_time}; a new delivery needs a later load time"
            )
        logger.info("the load of %s is complete already", load_time)
        return
    stage_delivery(delivery, warehouse, load_time, only_changed, strict)
    load_dimensions(warehouse)
    load_facts(warehouse)


def resume_load(warehouse: Warehouse) -> None:
    """Run any remaining steps of the latest load without rereading the sources."""
    if has_unfinished_load(warehouse):
        logger.info("resuming the load of %s", _load_time(staging_table(warehouse)))
        load_dimensions(warehouse)
        load_facts(warehouse)


def has_unfinished_load(warehouse: Warehouse) -> bool:
    """Return whether a load was staged but not yet committed to all its target tables."""
    tables = [rejects_table(warehouse), *(warehouse[entity] for entity in ENTITIES)]
    return staging_table(warehouse).exists and not all(
        _is_loaded(warehouse, table) for table in tables
    )


@scratch_scope()
def stage_delivery(
    delivery: Delivery,
    warehouse: Warehouse,
    load_time: datetime,
    only_changed: bool = False,
    strict: bool = False,
) -> None:
    """Step 1: write the staged orders, along with the load metadata that the later steps need."""
    staging = staging_table(warehouse)
    if staging.exists and load_time < _load_time(staging):
        raise ValueError(
            f"the last load was at {_load_time(staging)}; reports would miss an earlier one"
        )
    warehouse.create()
    if strict:
        validate_no_merge_conflicts(delivery, warehouse.star())
    staging.replace(
        staged_orders(delivery),
        load=_load_identity(delivery, load_time),
        only_changed=only_changed,
    )


@scratch_scope()
def load_dimensions(warehouse: Warehouse) -> None:
    """Step 2: concurrently upsert the three dimensions and append rejected orders to the rejects table."""
    steps = [partial(_merge_staged, warehouse, dimension) for dimension in DIMENSIONS]
    run_concurrently(warehouse.spark, [*steps, partial(_append_rejects, warehouse)])


@scratch_scope()
def load_facts(warehouse: Warehouse) -> None:
    """Step 3: look up the staged orders' surrogate keys in the updated dimensions, and upsert the facts."""
    if not all(_is_loaded(warehouse, warehouse[dimension]) for dimension in DIMENSIONS):
        raise RuntimeError("the dimensions must be loaded before the facts")
    _merge_staged(warehouse, FACT)


def _load_identity(delivery: Delivery, load_time: datetime) -> dict[str, Any]:
    return {
        "load_time": load_time.isoformat(),
        "sources": [s.name for s in delivery.sources],
    }


def _is_loaded(warehouse: Warehouse, table: Table) -> bool:
    return table.properties.get("staging_version") == staging_table(warehouse).version


def _load_time(staging: Table) -> datetime:
    return datetime.fromisoformat(staging.properties["load"]["load_time"])


def _merge_staged(warehouse: Warehouse, entity: Entity) -> None:
    if _is_loaded(warehouse, warehouse[entity]):
        return
    staging = staging_table(warehouse)
    if entity is FACT:
        source_df = prepare_facts(staging.read(), warehouse.dimensions(), merged=True)
    else:
        source_df = extract_members(staging.read(), entity)
    warehouse.merge(
        entity,
        source_df,
        _load_time(staging),
        only_changed=staging.properties["only_changed"],
        staging_version=staging.version,
    )


def _append_rejects(warehouse: Warehouse) -> None:
    staging = staging_table(warehouse)
    rejects = rejects_table(warehouse)
    if _is_loaded(warehouse, rejects):
        return
    reasons = labels_where({f"null_{d.name}_key": any_null(d.key) for d in DIMENSIONS})
    rejected_df = staging.read().where(any_null(DIMENSION_KEYS))
    annotated_df = rejected_df.withColumns(
        {
            "reasons": concat_ws(",", reasons),
            "load_dttm": timestamp_literal(_load_time(staging)),
        }
    )
    rejects.append(annotated_df, staging_version=staging.version)


def load_summary(warehouse: Warehouse) -> DataFrame:
    """Return each table's before, updated, inserted and after row counts. Call immediately after a load."""

    def summarize_table(entity: Entity) -> DataFrame:
        table = warehouse[entity]
        before_df = (
            table.at(table.version - 1).read().select(lit("before").alias("action"))
        )
        after_df = table.with_actions().select("action")
        action = col("action")
        return before_df.unionByName(after_df).select(
            lit(entity.table).alias("table_name"),
            count_if(action == "before").alias("rows_before"),
            count_if(action == "update").alias("rows_updated"),
            count_if(action == "insert").alias("rows_inserted"),
            count_if(action != "before").alias("rows_after"),
        )

    return union_all(map(summarize_table, ENTITIES))


def load_summary_by_month(warehouse: Warehouse) -> DataFrame:
    """Summarize staged, rejected and upserted rows by order creation month. Call immediately after a load."""
    facts = warehouse[FACT]
    customers = warehouse[CUSTOMER]
    price_lookup = Lookup(
        warehouse[PRODUCT].read().select(PRODUCT.id, "product_price"), [PRODUCT.id]
    )
    upserted_df = facts.with_actions().where(col("action") != "keep")
    priced_df = join_lookups(upserted_df, price_lookup, spread=[FACT.id])
    staged_df = staging_table(warehouse).read()
    staged_df = staged_df.select(
        "order_created_date", any_null(DIMENSION_KEYS).alias("rejected")
    )

    is_insert = col("action") == "insert"
    is_new_customer = col(CUSTOMER.id) > customers.at(customers.version - 1).last_id
    return (
        staged_df.unionByName(priced_df, allowMissingColumns=True)
        .groupBy(order_period().alias("report_period"))
        .agg(
            count("rejected").alias("rows_staged"),
            count_if("rejected").alias("rows_rejected"),
            count_if(col("action") == "update").alias("facts_updated"),
            count_if(is_insert).alias("facts_inserted"),
            count_if(is_new_customer).alias("new_customer_facts"),
            total(when(is_insert, col("product_price"))).alias("amount_added"),
        )
    )


def warehouse_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Load all four sources into a trial copy of the stored warehouse, and return its facts.

    Each fact includes the natural keys of its customer, craftsman and product, which are null
    where it references a deleted row. Rejected orders go to the side table ``rejected_orders``.
    """
    warehouse = Warehouse.trial(spark, data_dir, folder=output_dir)
    load_warehouse(Delivery.from_folder(spark, data_dir), warehouse, load_time)
    star = warehouse.star()
    dimensions = (CUSTOMER, CRAFTSMAN, PRODUCT)
    # Rows stay clustered between the product and craftsman joins, so their strings compress well in that shuffle.
    facts_df = star.facts_with(
        *(
            Lookup(star.dimension(d, d.key), [d.id], "left")
            for d in reversed(dimensions)
        )
    )
    key_columns = (column for dimension in dimensions for column in dimension.key)
    return facts_df.select("order_id", *key_columns, *PROGRESS_COLUMNS, "load_dttm")


def warehouse_first_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Create an empty warehouse, run the initial load from all four sources, and return its orders.

    Each loaded fact is joined to its loaded dimension rows, all with newly assigned surrogate keys.
    """
    warehouse = Warehouse(
        spark, output_dir or new_scratch_path(spark, "warehouse")
    ).create()
    load_warehouse(Delivery.from_folder(spark, data_dir), warehouse, load_time)
    return (
        warehouse.star()
        .orders(*STAGED_ORDER_SCHEMA.names)
        .select(*STAGED_ORDER_SCHEMA.names, "load_dttm")
    )


def external_source_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Load only the external source into a trial warehouse, and summarize the changes by month.

    A new source backfills its full history, so it also changes months that were already reported.
    Rows absent from the delivery are left unchanged.
    """
    warehouse = Warehouse.trial(spark, data_dir, folder=output_dir)
    load_warehouse(
        Delivery.from_folder(spark, data_dir).only(EXTERNAL), warehouse, load_time
    )
    return load_summary_by_month(warehouse)


def warehouse_load_restart(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Simulate failure recovery: stop a load before the fact step, then resume it from persisted state.

    Returns each table's row counts, which match those of an uninterrupted load.
    """
    interrupted = Warehouse.trial(spark, data_dir)
    stage_delivery(Delivery.from_folder(spark, data_dir), interrupted, load_time)
    load_dimensions(interrupted)

    reopened = Warehouse(spark, interrupted.folder)
    resume_load(reopened)
    return load_summary(reopened)
