"""Track the history of dimension rows (SCD Type 2), since the dimensions are overwritten in place.

History tables are append-only: each version is valid from its load timestamp until the next version's.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    equal_null,
    lead,
    max_by,
    row_number,
    struct,
    zeroifnull,
)

from guildhall.defaults import LOAD_TIME
from guildhall.operators.merge import split_merge_candidates
from guildhall.schemas import CUSTOMER, Entity
from guildhall.sources.delivery import Delivery
from guildhall.sources.staging import delivered_orders
from guildhall.storage.table import Table
from guildhall.warehouse.dimensions import extract_members
from guildhall.warehouse.store import Warehouse


def history_table(warehouse: Warehouse, dimension: Entity) -> Table:
    """Return the table holding all recorded versions of a dimension's rows."""
    return warehouse.side_table(
        f"{dimension.table}_history", warehouse[dimension].schema
    )


def record_versions(warehouse: Warehouse, dimension: Entity) -> None:
    """Append rows loaded since the last call to the history, unless only their load metadata changed.

    The first call records all rows. Call it after every load, or intermediate versions are lost.
    """
    table = warehouse[dimension]
    history = history_table(warehouse, dimension)
    newly_loaded = table.read().where(
        zeroifnull("load_no") > history.properties.get("last_load", -1)
    )
    prior_versions, _ = split_merge_candidates(
        history.read(), newly_loaded, [dimension.id]
    )
    values = struct(*dimension.columns)
    latest = prior_versions.groupBy(dimension.id).agg(
        max_by(values, zeroifnull("load_no")).alias("latest")
    )
    changed = newly_loaded.join(latest, dimension.id, "left").where(
        ~equal_null("latest", values)
    )
    history.append(changed, last_load=table.last_load)


def versions(warehouse: Warehouse, dimension: Entity) -> DataFrame:
    """Return each history row with its ``version`` number and ``valid_from`` and ``valid_to`` timestamps.

    An id has at most one version per load, so the window partitions stay small.
    """
    window = Window.partitionBy(dimension.id).orderBy("load_no")
    return (
        history_table(warehouse, dimension)
        .read()
        .select(
            *dimension.schema.names[:-1],
            row_number().over(window).alias("version"),
            col("load_dttm").alias("valid_from"),
            lead("load_dttm").over(window).alias("valid_to"),
        )
    )


def customer_dimension_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Upsert customers from all sources, preserving their history, and return all versions.

    The history shows which address a past order was shipped to. Unchanged customers get no
    new version. ``valid_to`` is null for the current version.
    """
    warehouse = Warehouse.trial(spark, data_dir, [CUSTOMER], output_dir)
    record_versions(warehouse, CUSTOMER)
    orders = delivered_orders(Delivery.from_folder(spark, data_dir), CUSTOMER.columns)
    warehouse.merge(CUSTOMER, extract_members(orders, CUSTOMER), load_time)
    record_versions(warehouse, CUSTOMER)
    return versions(warehouse, CUSTOMER)
