"""Delivery checks that need no warehouse data: rejected orders and row count reconciliation."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    isnotnull,
    lit,
    posexplode,
    when,
)

from guildhall.functions.columns import (
    all_of,
    any_null,
    labels_where,
    alias_columns,
    sum_where,
)
from guildhall.functions.money import total
from guildhall.operators.frames import union_all
from guildhall.operators.joins import Lookup
from guildhall.schemas import DIMENSION_KEYS, DIMENSIONS, STAGED_ORDER_SCHEMA
from guildhall.sources.delivery import SOURCE_SCHEMAS, Delivery, SourceJoin, Source
from guildhall.sources.staging import join_order_lookups, union_per_source
from guildhall.storage.table import publish


def rejected_orders(delivery: Delivery) -> DataFrame:
    """Count the raw rows that a load would drop, by source, order id and reason.

    A row is dropped if it has no match in one of its source's lookup tables, or if all lookups
    match but one of the three natural keys contains a null.
    """
    reasons_df = union_per_source(delivery, partial(_rejection_reasons, delivery))
    return reasons_df.groupBy("source", "order_id", "reason").agg(
        F.sum("copies").alias("order_rows")
    )


def _null_key_checks(columns: Collection[str]) -> dict[str, Column]:
    """Return a null check for each natural key in ``columns``, keyed by rejection reason."""
    covered_dimensions = (
        dimension for dimension in DIMENSIONS if set(dimension.key) <= set(columns)
    )
    return {
        f"null_{dimension.name}_key": any_null(dimension.key)
        for dimension in covered_dimensions
    }


def _partner_flags(delivery: Delivery, join: SourceJoin) -> Lookup:
    """Aggregate a lookup table to one row of flags per join key to avoid join fan-out."""
    checks = _null_key_checks(SOURCE_SCHEMAS[join.table].names)
    flags_df = (
        delivery[join.table]
        .groupBy(*join.on)
        .agg(*(bool_or(check).alias(reason) for reason, check in checks.items()))
    )
    return Lookup(
        flags_df.withColumn(f"has_{join.partner}", lit(True)), join.on, "left"
    )


def _rejection_reasons(delivery: Delivery, source: Source) -> DataFrame:
    join_keys = (name for join in source.links for name in join.on)
    order_checks = _null_key_checks(SOURCE_SCHEMAS[source.orders].names)
    orders_df = delivery[source.orders].select(
        "order_id", *join_keys, *alias_columns(order_checks)
    )
    joined_df = join_order_lookups(
        orders_df, [_partner_flags(delivery, join) for join in source.links]
    )

    match_flags = {
        join.partner: isnotnull(f"has_{join.partner}") for join in source.links
    }
    reasons = {
        f"no_{lookup_name}": ~is_matched
        for lookup_name, is_matched in match_flags.items()
    }
    for dimension in DIMENSIONS:
        reason = f"null_{dimension.name}_key"
        reasons[reason] = all_of([col(reason), *match_flags.values()])
    return joined_df.select(
        lit(source.name).alias("source"),
        "order_id",
        explode(labels_where(reasons)).alias("reason"),
        "copies",
    )


def reconcile_delivery(delivery: Delivery) -> DataFrame:
    """Reconcile each source's order row counts, from raw rows to loadable rows.

    A row delivered by several sources is attributed to the first and counted as shared in the rest.
    """
    outcome = col("fate")
    is_joined = ~outcome.isin("raw", "orphan")
    count_dfs = [
        _classify_row_outcomes(delivery),
        union_per_source(delivery, partial(_count_raw_rows, delivery)),
    ]
    return (
        union_all(count_dfs, fill_missing=True)
        .groupBy("source")
        .agg(
            sum_where(outcome == "raw", "rows").alias("raw_rows"),
            sum_where(outcome == "orphan", "rows").alias("orphan_rows"),
            sum_where(is_joined, "rows").alias("joined_rows"),
            count_if(is_joined).alias("distinct_rows"),
            count_if(outcome == "shared").alias("shared_rows"),
            count_if(outcome == "null_key").alias("null_key_rows"),
            count_if(outcome == "loadable").alias("loadable_rows"),
            total(when(outcome == "loadable", col("product_price"))).alias(
                "loadable_amount"
            ),
        )
    )


def _count_raw_rows(delivery: Delivery, source: Source) -> DataFrame:
    return delivery[source.orders].select(
        lit(source.name).alias("source"),
        lit("raw").alias("fate"),
        count("*").alias("rows"),
    )


def _trace_source_orders(delivery: Delivery, source: Source) -> DataFrame:
    """Left-join a source's orders to its lookups, flagging orphans and adding a ``rows`` count.

    Duplicate lookup rows are aggregated before the join, and their counts multiplied to get the fan-out.
    """
    lookups, joined_count = [], col("copies")
    for join in source.links:
        count_column = f"{join.partner}_copies"
        grouped = delivery[join.table].groupBy(*SOURCE_SCHEMAS[join.table].names)
        lookups.append(
            Lookup(grouped.agg(count("*").alias(count_column)), join.on, "left")
        )
        joined_count *= col(count_column)
    return join_order_lookups(delivery[source.orders], lookups).select(
        lit(source.name).alias("source"),
        *STAGED_ORDER_SCHEMA.names,
        joined_count.isNull().alias("orphan"),
        coalesce(joined_count, "copies").alias("rows"),
    )


def _classify_row_outcomes(delivery: Delivery) -> DataFrame:
    """Return the load outcome (``fate``) and occurrence count (``rows``) of each source's distinct rows."""
    source_names = [source.name for source in delivery.sources]
    rows_per_source = array(
        *(sum_where(col("source") == name, "rows") for name in source_names)
    )
    in_earlier_source = array_max(F.slice("counts", 1, col("position"))) > 0
    outcome = (
        when(col("orphan"), "orphan")
        .when(in_earlier_source, "shared")
        .when(any_null(DIMENSION_KEYS), "null_key")
        .otherwise("loadable")
    )
    return (
        union_per_source(delivery, partial(_trace_source_orders, delivery))
        .groupBy("orphan", *STAGED_ORDER_SCHEMA.names)
        .agg(rows_per_source.alias("counts"))
        .select("*", posexplode("counts").alias("position", "rows"))
        .where(col("rows") > 0)
        .select(
            get(lit(source_names), "position").alias("source"),
            outcome.alias("fate"),
            "rows",
            "product_price",
        )
    )


def rejected_source_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return the source orders that a load would silently drop, with rejection reasons.

    The reasons are 'no_listing', 'no_craftsman' and 'no_customer' for an unmatched foreign key within
    the source, and 'null_<entity>_key' for a null in a natural key. The output is intended for the
    owners of the source systems.
    """
    rejected_df = rejected_orders(Delivery.from_folder(spark, data_dir))
    return publish(rejected_df, "rejected_source_orders", output_dir)


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the order row counts delivered by each source.

    Each raw row is either orphaned or joined. Each distinct joined row is shared with an earlier
    source, has a null key, or is loadable.
    """
    return reconcile_delivery(Delivery.from_folder(spark, data_dir))
