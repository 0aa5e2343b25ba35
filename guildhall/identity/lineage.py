"""Recover lineage that the warehouse load discards: source ids and previous addresses."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    equal_null,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    when,
)

from guildhall.functions.columns import any_null, all_not_null
from guildhall.operators.frames import union_all
from guildhall.operators.joins import Lookup, join_lookups
from guildhall.operators.skew import HotKeys
from guildhall.schemas import (
    CUSTOMER,
    CUSTOMER_COLUMNS,
    DIMENSION_KEYS,
    FACT,
    ORDER_COLUMNS,
)
from guildhall.sources.delivery import Delivery, Source
from guildhall.sources.staging import union_per_source, source_orders
from guildhall.storage.table import publish
from guildhall.warehouse.dimensions import build_key_index
from guildhall.warehouse.facts import resolve_ids
from guildhall.warehouse.star import Star, read_table


def get_source_accounts(delivery: Delivery) -> DataFrame:
    """Return all source customer rows with a non-null id, tagged with their ``source`` name."""
    source_dfs = (
        delivery[source.customers].select(
            lit(source.name).alias("source"), *CUSTOMER_COLUMNS
        )
        for source in delivery.sources
    )
    return union_all(source_dfs).where(isnotnull("customer_id"))


def build_customer_crosswalk(delivery: Delivery, customers: DataFrame) -> DataFrame:
    """Map each source id and business key variant to the warehouse customer a load would assign."""
    source_id = col("customer_id").alias("source_customer_id")
    accounts = get_source_accounts(delivery).select("source", source_id, *CUSTOMER.key)
    customer_lookup = Lookup(build_key_index(customers, CUSTOMER), CUSTOMER.key, "left")
    outcome = (
        when(any_null(CUSTOMER.key), "null_key")
        .when(isnull("customer_rows"), "new")
        .when(col("customer_rows") == 1, "matched")
        .otherwise("ambiguous")
    )
    return join_lookups(
        accounts.distinct(), customer_lookup, hot_keys=HotKeys(accounts)
    ).select(
        *accounts.columns,
        col("customer_id").alias("warehouse_customer_id"),
        outcome.alias("outcome"),
    )


def build_order_crosswalk(delivery: Delivery, star: Star) -> DataFrame:
    """Map each source order and fact key to the lowest matching fact id and the number of matches."""

    def get_tagged_orders(source: Source) -> DataFrame:
        orders = source_orders(delivery, source, [*ORDER_COLUMNS, *DIMENSION_KEYS])
        return orders.withColumn("source", lit(source.name))

    resolved_orders = resolve_ids(
        union_per_source(delivery, get_tagged_orders), star.dimensions, carry=["source"]
    )
    order_keys = resolved_orders.select(
        "source", "source_order_id", *FACT.key
    ).distinct()
    fact_lookup = Lookup(build_key_index(star.facts, FACT), FACT.key)
    return join_lookups(
        order_keys, fact_lookup, spread=["source_order_id"], costly=True
    ).select(
        "source",
        "source_order_id",
        col(FACT.id).alias("warehouse_order_id"),
        col("order_rows").alias("stored_copies"),
    )


def build_address_history(delivery: Delivery) -> DataFrame:
    """Build each customer's address history from the sources that record an address on each order.

    Orders are first aggregated by day, so the window sorts at most one row per day for each customer.
    """
    columns = [*CUSTOMER.key, "order_created_date", "customer_address"]
    source_dfs = (
        delivery[s.orders].select(*columns)
        for s in delivery.sources
        if s.customers == s.orders
    )
    daily_addresses = (
        union_all(source_dfs)
        .where(all_not_null(columns))
        .groupBy(*CUSTOMER.key, "order_created_date")
        .agg(F.min("customer_address").alias("customer_address"))
    )
    customer_window = Window.partitionBy(*CUSTOMER.key)
    date_window = customer_window.orderBy("order_created_date")
    address_changed = ~equal_null(
        "customer_address", lag("customer_address").over(date_window)
    )
    versions = (
        daily_addresses.withColumn("moved", address_changed)
        .withColumn("version_no", count_if("moved").over(date_window).cast("int"))
        .groupBy(*CUSTOMER.key, "version_no", "customer_address")
        .agg(
            F.min("order_created_date").alias("valid_from"),
            count("*").alias("order_days"),
        )
    )
    return versions.select(
        *CUSTOMER.key,
        "version_no",
        "customer_address",
        "valid_from",
        lead("valid_from")
        .over(customer_window.orderBy("version_no"))
        .alias("valid_to"),
        "order_days",
    )


def source_customer_crosswalk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the crosswalk from source customer ids to warehouse customer ids.

    ``outcome`` is 'matched' if the business key matches one warehouse row, 'ambiguous' if it
    matches several, 'new' if it matches none, or 'null_key' if any key column is null.
    """
    customers = read_table(spark, data_dir, CUSTOMER)
    crosswalk = build_customer_crosswalk(
        Delivery.from_folder(spark, data_dir), customers
    )
    return publish(crosswalk, "customer_crosswalk", output_dir)


def source_order_crosswalk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the crosswalk from source order ids to warehouse facts.

    The load drops the source order id, although that is the number a customer quotes. Orders are
    excluded if they aren't in the warehouse, or lack a creation date and so cannot be matched.
    """
    crosswalk = build_order_crosswalk(
        Delivery.from_folder(spark, data_dir), Star.read(spark, data_dir)
    )
    return publish(crosswalk, "order_crosswalk", output_dir)


def customer_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct SCD Type 2 address history, which is lost when the dimension is overwritten.

    A version starts on each order date whose address differs from the previous order date's. If a
    date has several addresses, the minimum is used. ``valid_to`` is exclusive, and null for the
    current version.
    """
    return build_address_history(Delivery.from_folder(spark, data_dir))
