"""Dimension upserts (SCD Type 1): incoming values overwrite existing ones and no history is kept."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, xxhash64

from guildhall.defaults import LOAD_TIME
from guildhall.functions.columns import all_not_null, min_struct
from guildhall.operators.merge import keyless_identity, deduplicate_by_key
from guildhall.operators.numbering import with_running_totals
from guildhall.operators.prefilter import prefilter_by_keys
from guildhall.schemas import CRAFTSMAN, CUSTOMER, FACT, PRODUCT, Entity
from guildhall.sources.delivery import Delivery
from guildhall.sources.staging import delivered_orders
from guildhall.storage.scratch import materialize_with_metrics
from guildhall.warehouse.star import read_table
from guildhall.warehouse.store import Warehouse


def extract_members(orders: DataFrame, dimension: Entity) -> DataFrame:
    """Extract a dimension's members from the orders, with one row per natural key.

    Sources have no change timestamps, so conflicts are resolved deterministically by value: the
    smallest attributes are kept, with nulls sorted last. Distinct rows with a null key column
    cannot be identified as the same member, so they are all kept.
    """
    identity = keyless_identity(dimension.key, dimension.attributes)
    candidates = orders.select(*dimension.columns, identity)
    return deduplicate_by_key(candidates, dimension, min_struct(dimension.attributes))


def build_key_index(rows: DataFrame, dimension: Entity) -> DataFrame:
    """Map each non-null natural key of a dimension to its lowest id and its row count, ``<name>_rows``."""
    return (
        rows.where(all_not_null(dimension.key))
        .groupBy(*dimension.key)
        .agg(
            F.min(dimension.id).alias(dimension.id),
            count("*").alias(f"{dimension.name}_rows"),
        )
    )


def key_hash(dimension: Entity) -> Column:
    """Return a 64-bit hash of a natural key that contains no nulls."""
    return xxhash64(
        *(col(name).cast(dimension.schema[name].dataType) for name in dimension.key)
    )


def hash_index(rows: DataFrame, dimension: Entity) -> DataFrame | None:
    """Map each ``key_hash``, named ``<name>_hash``, to its lowest id. Return None on a hash collision."""
    hash_col = f"{dimension.name}_hash"
    hashed = rows.where(all_not_null(dimension.key)).withColumn(
        hash_col, key_hash(dimension)
    )
    min_ids = hashed.groupBy(hash_col).agg(
        F.min(dimension.id).alias(dimension.id), (count("*") > 1).alias("shared")
    )
    index, metrics = materialize_with_metrics(min_ids, shared=count_if("shared"))
    if metrics["shared"]:
        keys = (
            prefilter_by_keys(hashed, index.where("shared"), [hash_col])
            .select(hash_col, *dimension.key)
            .distinct()
        )
        if not keys.groupBy(hash_col).count().where("count > 1").isEmpty():
            return None
    return index.drop("shared")


def assign_new_product_ids(
    orders: DataFrame, products: DataFrame, max_id: int
) -> DataFrame:
    """Assign consecutive ids after ``max_id`` to new, non-null product keys, in key order."""
    key = PRODUCT.key
    incoming_keys = orders.select(*key, lit(False).alias("stored"))
    new_keys = (
        incoming_keys.unionByName(products.select(*key, lit(True).alias("stored")))
        .where(all_not_null(key))
        .groupBy(*key)
        .agg(bool_or("stored").alias("stored"))
        .where(~col("stored"))
    )
    numbered, _ = with_running_totals(new_keys, key, {"position": lit(1)})
    return numbered.select((max_id + col("position")).alias("product_id"), *key)


def _dry_run_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    dimension: Entity,
    load_time: datetime,
    only_changed: bool = False,
) -> DataFrame:
    warehouse = Warehouse.trial(spark, data_dir, [dimension], output_dir)
    orders = delivered_orders(Delivery.from_folder(spark, data_dir), dimension.columns)
    warehouse.merge(
        dimension, extract_members(orders, dimension), load_time, only_changed
    )
    return warehouse[dimension].with_actions()


def craftsman_dimension_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Upsert craftsmen from all sources and return the full dimension.

    The natural key is name and email; address and birthday are overwritten on a match. Each row's
    ``action`` is 'insert', 'update' or 'keep'.
    """
    return _dry_run_upsert(spark, data_dir, output_dir, CRAFTSMAN, load_time)


def product_dimension_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Upsert products from all sources and return the full dimension.

    The category is overwritten on a match. Price is part of the natural key, so a price change creates
    a new product and existing orders keep their original price. Each row includes its ``action``.
    """
    return _dry_run_upsert(spark, data_dir, output_dir, PRODUCT, load_time)


def customer_dimension_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Upsert customers from all sources and return the full dimension.

    The natural key is name and email; address and birthday are overwritten on a match. Each row's
    ``action`` is 'insert', 'update' or 'keep'.
    """
    return _dry_run_upsert(spark, data_dir, output_dir, CUSTOMER, load_time)


def customer_upsert_changed_only(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Upsert only new or changed customers and return those rows.

    A new load timestamp makes the next refresh recompute a customer's entire history, so skipping
    unchanged customers keeps that refresh small.
    """
    merged = _dry_run_upsert(
        spark, data_dir, output_dir, CUSTOMER, load_time, only_changed=True
    )
    return merged.where(col("action") != "keep")


def new_product_key_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive, deterministic surrogate keys to incoming products not yet in the warehouse.

    Ids are ordered by name, description and price, and start after the highest product id in
    the dimension or the fact table. Use this for systems that expect a gapless sequence.
    """
    products = read_table(spark, data_dir, PRODUCT)
    facts = read_table(spark, data_dir, FACT)
    used_ids = products.select(PRODUCT.id).unionByName(facts.select(PRODUCT.id))
    max_id = used_ids.agg(F.max(PRODUCT.id)).first()[0] or 0
    orders = delivered_orders(Delivery.from_folder(spark, data_dir), PRODUCT.key)
    return assign_new_product_ids(orders, products, max_id)
