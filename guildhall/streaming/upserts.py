"""Streaming upserts of orders into the warehouse. Late-arriving stale rows never overwrite newer ones."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_date, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from guildhall.defaults import LOAD_TIME
from guildhall.functions.columns import any_null, all_not_null, min_struct
from guildhall.operators.merge import deduplicate_by_key
from guildhall.operators.prefilter import prefilter_by_keys
from guildhall.schemas import CUSTOMER, FACT, STAGED_ORDER_SCHEMA
from guildhall.session import run_concurrently
from guildhall.sources.delivery import SOURCE_SCHEMAS, SRC1, SRC2
from guildhall.storage.scratch import materialize
from guildhall.storage.table import Table
from guildhall.streaming.runner import Arrivals, append_unseen, order_periods
from guildhall.warehouse.facts import order_version, resolve_ids
from guildhall.warehouse.store import Warehouse

_FACT_VERSION_SCHEMA = StructType([FACT.schema[name] for name in FACT.columns])


def start_customer_upsert(
    arrivals: Arrivals, warehouse: Warehouse, clock: Callable[[], datetime]
) -> StreamingQuery:
    """Start a query that upserts each customer with the address and birthday from their latest order.

    The state store holds the latest record per customer, and each batch merges the affected customers
    with a load timestamp from ``clock``. Ties are broken by the smallest attribute values; orders with
    a null in the customer key are skipped.
    """

    def upsert_customers(batch: DataFrame) -> None:
        warehouse.merge(CUSTOMER, batch, clock())

    orders_df = (
        arrivals.read(SRC2.orders, SOURCE_SCHEMAS[SRC2.orders])
        .where(all_not_null(CUSTOMER.key))
        .withColumn("order_age", -unix_date("order_created_date"))
    )
    latest_customers_df = deduplicate_by_key(
        orders_df, CUSTOMER, min_struct(["order_age", *CUSTOMER.attributes])
    )
    return arrivals.start(
        latest_customers_df, f"{warehouse.folder}/_streams/customers", upsert_customers
    )


def unresolved_orders(warehouse: Warehouse) -> Table:
    """Return the table of streamed orders that produced no fact due to a null date or failed dimension lookup."""
    return warehouse.side_table(
        "unplaced_orders", STAGED_ORDER_SCHEMA, "order_created_date"
    )


def start_fact_upsert(
    arrivals: Arrivals, warehouse: Warehouse, clock: Callable[[], datetime]
) -> StreamingQuery:
    """Start a query that upserts orders into the fact table, skipping versions older than those already streamed."""

    def upsert_facts(batch: DataFrame, periods: list[str]) -> None:
        source_record = struct(*STAGED_ORDER_SCHEMA.names).alias("delivered")
        resolved_df = resolve_ids(
            batch.distinct(), warehouse.dimensions(), [source_record], "left"
        )
        is_unresolved = any_null(FACT.key)
        resolved_df = materialize(
            resolved_df.select(
                *FACT.columns, when(is_unresolved, col("delivered")).alias("unplaced")
            )
        )
        unresolved_df = resolved_df.where(is_unresolved).select("unplaced.*")
        tasks = (
            partial(
                _merge_newer_versions,
                warehouse,
                resolved_df.where(~is_unresolved),
                periods,
                clock(),
            ),
            partial(
                append_unseen,
                unresolved_orders(warehouse),
                unresolved_df,
                unresolved_df,
                periods,
            ),
        )
        run_concurrently(arrivals.spark, tasks)

    checkpoint = f"{warehouse.folder}/_streams/facts"
    orders_df = arrivals.read(SRC1.orders, SOURCE_SCHEMAS[SRC1.orders])
    return arrivals.start(orders_df, checkpoint, upsert_facts, periods=order_periods())


def _merge_newer_versions(
    warehouse: Warehouse, orders: DataFrame, periods: list[str], load_time: datetime
) -> None:
    """Merge the order versions that are newer than any the stream has already merged for the same key.

    Versions are recorded in a tracking table only after the merge. A batch that fails between the two
    steps is merged again, which is safe because the merge is idempotent.
    """
    tracking_table = warehouse.side_table(
        "streamed_versions", _FACT_VERSION_SCHEMA, FACT.month_column
    )
    existing_df = prefilter_by_keys(tracking_table.read(periods), orders, FACT.key)
    incoming_df = orders.select(*FACT.columns).withColumn("merged", lit(False))
    newer_versions_df = materialize(
        incoming_df.unionByName(existing_df.withColumn("merged", lit(True)))
        .groupBy(*FACT.key)
        .agg(F.max(struct(order_version().alias("version"), "merged")).alias("best"))
        .where(~col("best.merged"))
        .select(*FACT.key, "best.version.*")
    )
    warehouse.merge(FACT, newer_versions_df, load_time)
    tracking_table.append(newer_versions_df)


def stream_customer_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Stream source 2 orders into a sandbox copy of the customer dimension, and return it.

    A late-arriving older order never restores a stale address. Each row's ``action`` is relative to
    the dimension before the stream started. Rerunning with the same ``output_dir`` resumes from
    the checkpoint.
    """
    warehouse = Warehouse.trial(spark, data_dir, [CUSTOMER], output_dir)
    start_customer_upsert(
        Arrivals(spark, data_dir), warehouse, lambda: load_time
    ).awaitTermination()
    return warehouse[CUSTOMER].with_actions(since=1)


def stream_fact_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Stream source 1 orders into a sandbox copy of the fact table, and return it.

    Late-arriving stale versions are ignored. Orders with a null creation date or a failed dimension
    lookup go to a side table. Each row's ``action`` is relative to the table before the stream started.
    Rerunning with the same ``output_dir`` resumes from the checkpoint.
    """
    warehouse = Warehouse.trial(spark, data_dir, folder=output_dir)
    start_fact_upsert(
        Arrivals(spark, data_dir), warehouse, lambda: load_time
    ).awaitTermination()
    return warehouse[FACT].with_actions(since=1)
