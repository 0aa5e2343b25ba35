"""Build facts from incoming orders by resolving surrogate keys and selecting the latest version."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from guildhall.defaults import LOAD_TIME
from guildhall.functions.columns import all_not_null
from guildhall.operators.joins import Lookup, join_lookups
from guildhall.operators.merge import keyless_identity, deduplicate_by_key
from guildhall.operators.prefilter import prefilter_lookup
from guildhall.operators.sizing import is_broadcast, is_broadcastable
from guildhall.schemas import (
    CRAFTSMAN,
    CUSTOMER,
    DIMENSION_KEYS,
    FACT,
    PRODUCT,
    PROGRESS_COLUMNS,
    STAGED_ORDER_SCHEMA,
    Entity,
)
from guildhall.session import run_concurrently
from guildhall.sources.delivery import Delivery
from guildhall.sources.staging import delivered_orders, staged_orders
from guildhall.storage.scratch import materialize
from guildhall.storage.table import publish
from guildhall.warehouse.dimensions import hash_index, key_hash, build_key_index
from guildhall.warehouse.star import read_dimensions
from guildhall.warehouse.store import Warehouse

# Join products first so their long descriptions are shuffled at most once.
_LOOKUP_ORDER = (PRODUCT, CRAFTSMAN, CUSTOMER)


def order_version() -> Column:
    """Return the sort key for an order's versions: completion date, then status. The greatest is the latest."""
    return struct(*FACT.attributes)


def resolve_ids(
    orders: DataFrame,
    dimensions: Mapping[Entity, DataFrame],
    carry: Sequence[Column | str] = (),
    how: str = "inner",
    costly: bool = True,
) -> DataFrame:
    """Replace the source ids of staged orders with surrogate keys, looked up by natural key.

    A duplicated natural key resolves to its lowest id, which prevents join fan-out. The result has
    ``source_order_id``, the order's dates and status, the three surrogate keys, the number of
    matching dimension rows for each, and the columns in ``carry``. Set ``costly`` to False for
    orders read directly from a table, which do not need materializing.
    """
    source_id = col("order_id").alias("source_order_id")
    projected = orders.select(source_id, *PROGRESS_COLUMNS, *DIMENSION_KEYS, *carry)
    if costly and not all(map(is_broadcast, dimensions.values())):
        projected = materialize(projected)
    lookups = (
        Lookup(
            build_key_index(prefilter_lookup(dimensions[d], projected, d.key), d),
            d.key,
            how,
        )
        for d in _LOOKUP_ORDER
    )
    return join_lookups(
        projected, *lookups, spread=["source_order_id", *PROGRESS_COLUMNS]
    ).drop(*DIMENSION_KEYS)


def resolve_merged_ids(
    orders: DataFrame,
    dimensions: Mapping[Entity, DataFrame],
    carry: Sequence[Column | str] = (),
) -> DataFrame:
    """Like ``resolve_ids``, for materialized orders whose non-null natural keys all exist in the dimensions.

    A collision-free hash then identifies a key exactly, so joining on it avoids shuffling the string
    columns. Falls back to the natural keys on a hash collision. Matching dimension rows are not counted.
    """
    if is_broadcastable(orders) or all(map(is_broadcast, dimensions.values())):
        return resolve_ids(orders, dimensions, carry, costly=False)
    tasks = (
        partial(hash_index, prefilter_lookup(dimensions[d], orders, d.key), d)
        for d in _LOOKUP_ORDER
    )
    indexes = run_concurrently(orders.sparkSession, tasks)
    if any(index is None for index in indexes):
        return resolve_ids(orders, dimensions, carry, costly=False)
    source_id = col("order_id").alias("source_order_id")
    hashes = (key_hash(d).alias(f"{d.name}_hash") for d in _LOOKUP_ORDER)
    projected = orders.where(all_not_null(DIMENSION_KEYS)).select(
        source_id, *PROGRESS_COLUMNS, *hashes, *carry
    )
    lookups = (
        Lookup(index, [f"{d.name}_hash"])
        for d, index in zip(_LOOKUP_ORDER, indexes, strict=True)
    )
    return join_lookups(
        projected, *lookups, spread=["source_order_id", *PROGRESS_COLUMNS]
    )


def prepare_facts(
    orders: DataFrame, dimensions: Mapping[Entity, DataFrame], merged: bool = False
) -> DataFrame:
    """Convert orders in the staging schema to facts ready to upsert, keeping the latest version per key.

    Each distinct undated order becomes a separate fact. Duplicate rows do not affect the result.
    Set ``merged`` if the orders are materialized and have already been merged into the dimensions.
    """
    undated_identity = keyless_identity(
        ["order_created_date"], STAGED_ORDER_SCHEMA.names
    )
    resolved = (resolve_merged_ids if merged else resolve_ids)(
        orders, dimensions, [undated_identity]
    )
    return deduplicate_by_key(resolved, FACT, F.max(order_version()))


def fact_key_lookup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the fact staging table with the staged orders that match all three dimensions.

    Each order gets the lowest matching surrogate keys. ``combinations`` is the number of rows a
    plain join would produce for the order; a value above 1 indicates duplicates in a dimension.
    """
    staged = staged_orders(Delivery.from_folder(spark, data_dir))
    combinations = col("product_rows") * col("craftsman_rows") * col("customer_rows")
    resolved = resolve_ids(staged, read_dimensions(spark, data_dir)).select(
        "source_order_id", *FACT.columns, combinations.alias("combinations")
    )
    return publish(resolved, "staged_facts", output_dir)


def order_fact_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Upsert the orders that match existing dimension rows and return the full fact table.

    The dimensions are not modified, so orders with a new customer, craftsman or product are skipped
    until the next full load. Each row's ``action`` is 'insert', 'update' or 'keep'.
    """
    warehouse = Warehouse.trial(spark, data_dir, [FACT], output_dir)
    orders = delivered_orders(Delivery.from_folder(spark, data_dir))
    warehouse.merge(
        FACT, prepare_facts(orders, read_dimensions(spark, data_dir)), load_time
    )
    return warehouse[FACT].with_actions()
