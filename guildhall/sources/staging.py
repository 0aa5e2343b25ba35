"""Combine sources with different schemas into a single staged orders table."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from guildhall.operators.frames import union_all
from guildhall.operators.joins import Lookup, join_lookups
from guildhall.operators.repeats import deduplicate_wide_rows
from guildhall.operators.sizing import needs_large_shuffle, is_broadcastable
from guildhall.operators.skew import HotKeys
from guildhall.schemas import STAGED_ORDER_SCHEMA
from guildhall.session import run_concurrently
from guildhall.sources.delivery import Delivery, Source
from guildhall.storage.table import publish


def join_order_lookups(orders: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Join raw orders to their lookup tables; each output row represents ``copies`` raw rows.

    Salting cannot distribute exact duplicates across partitions. If an ``order_id`` is a hot key,
    duplicates are therefore pre-aggregated into one row with a count before joining.
    """
    hot_keys = HotKeys(orders)
    if is_broadcastable(orders) or hot_keys.of(["order_id"]) is None:
        orders_with_counts = orders.withColumn("copies", lit(1).cast("bigint"))
        salt_columns = ["order_id"]
    else:
        orders_with_counts = orders.groupBy(*orders.columns).agg(
            count("*").alias("copies")
        )
        salt_columns = orders.columns
    # Run broadcast joins last to keep their string columns out of the other joins' shuffles.
    ordered_lookups = sorted(
        lookups, key=lambda lookup: not needs_large_shuffle(orders, lookup.table)
    )
    return join_lookups(
        orders_with_counts, *ordered_lookups, spread=salt_columns, hot_keys=hot_keys
    )


def source_orders(
    delivery: Delivery, source: Source, columns: Sequence[str]
) -> DataFrame:
    """Return the given staging columns for one source's orders, possibly with duplicates.

    An order with no match in one of its lookup tables is dropped. An order that matches several
    versions of a lookup row appears once per version.
    """
    required_columns = {
        "order_id",
        *columns,
        *(name for join in source.links for name in join.on),
    }

    # Drop unused columns first, so that ``distinct`` can deduplicate rows that differ only in those.
    def read_pruned(table: str) -> DataFrame:
        return delivery[table].drop(*set(delivery[table].columns) - required_columns)

    lookups = [
        Lookup(
            (
                read_pruned(join.table)
                if join.unique_ids
                else read_pruned(join.table).distinct()
            ),
            join.on,
        )
        for join in source.links
    ]
    return join_order_lookups(read_pruned(source.orders), lookups).select(*columns)


def union_per_source(
    delivery: Delivery, build_df: Callable[[Source], DataFrame]
) -> DataFrame:
    """Union one DataFrame per source, building them concurrently because each samples its keys."""
    steps = (partial(build_df, source) for source in delivery.sources)
    return union_all(run_concurrently(delivery.spark, steps))


def delivered_orders(
    delivery: Delivery, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the orders of all sources without deduplication, for steps that aggregate them anyway."""
    return union_per_source(
        delivery,
        partial(source_orders, delivery, columns=columns or STAGED_ORDER_SCHEMA.names),
    )


def staged_orders(delivery: Delivery) -> DataFrame:
    """Return the deduplicated orders of all sources in the 19-column staging schema."""
    return deduplicate_wide_rows(delivered_orders(delivery))


def unify_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the staging table with the distinct orders of all four sources, and return it.

    Each source's tables are joined to match the wide source's schema, so that downstream steps
    handle a single schema. Values are not cleaned: source ids are preserved, and rows that differ
    only in case or whitespace are both kept.
    """
    staged = staged_orders(Delivery.from_folder(spark, data_dir))
    return publish(staged, "staged_orders", output_dir)
