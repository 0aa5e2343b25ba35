"""Detect warehouse changes since a report was last refreshed."""

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, isnotnull, when

from guildhall.defaults import WATERMARK
from guildhall.functions.columns import sum_where
from guildhall.functions.dates import distinct_periods, start_of_day, timestamp_literal
from guildhall.marts.reports import CUSTOMER_REPORT, Report
from guildhall.operators.joins import Lookup, join_lookups
from guildhall.operators.prefilter import (
    prefilter_by_keys,
    split_possible_matches_by_any,
)
from guildhall.schemas import CRAFTSMAN, CUSTOMER, FACT, PRODUCT
from guildhall.storage.scratch import materialize_with_metrics, materialize_if_costly
from guildhall.warehouse.star import (
    DIMENSION_TIMESTAMP_COLUMNS,
    Star,
    latest_load_timestamp,
)


def prefilter_changed_cells(star: Star, report: Report, since: datetime) -> Star:
    """Prefilter facts to a superset of the cells with a fact or dimension row loaded after ``since``.

    A predicate spanning four tables cannot be pushed down to any scan, and joining them would shuffle
    every fact. Instead, Bloom filters on the changed ids, and then on the cell keys, filter the facts
    without a shuffle. Their size is fixed, so this works for any number of changed dimension rows.
    If most facts in the affected months changed, filtering would only copy them, so those months are
    returned in full.
    """
    is_changed = col("load_dttm") > timestamp_literal(since)
    changed_members = {
        dimension.id: df.where(is_changed) for dimension, df in star.dimensions.items()
    }
    candidates, _ = split_possible_matches_by_any(
        star.facts, changed_members, is_changed
    )
    cells, metrics = materialize_with_metrics(
        candidates.select(*report.cell), periods=distinct_periods(), facts=count("*")
    )
    pruned_star = star.months(metrics["periods"])
    if 2 * metrics["facts"] >= pruned_star.facts.count():
        return pruned_star
    return star.focused_on(prefilter_by_keys(pruned_star.facts, cells, report.cell))


def build_changed_cells(star: Star, report: Report, since: datetime) -> DataFrame:
    """Build report rows only for cells with an order whose fact or dimension row was loaded after ``since``.

    Each row also includes the number of such orders (``changed_orders``), their latest dimension load
    timestamp (``dimension_stamp``) and their latest load timestamp overall (``any_stamp``). ``star``
    only needs to contain the facts returned by ``prefilter_changed_cells``.
    """
    cutoff = timestamp_literal(since)
    owner_ts = col(report.owner.stamp)
    non_owner_ts = greatest("load_dttm", "partner_stamp")
    # Older fact timestamps do not affect the result, and nulls are cheaper to shuffle.
    facts = star.facts.withColumn(
        "load_dttm", when(col("load_dttm") > cutoff, col("load_dttm"))
    )
    report_df = report.build(
        replace(star, facts=facts),
        count_if(non_owner_ts > cutoff).alias("changed_orders"),
        F.max(when(non_owner_ts > cutoff, col("partner_stamp"))).alias(
            "dimension_stamp"
        ),
        F.max(non_owner_ts).alias("any_stamp"),
    )
    # The owner dimension is joined after aggregation. If an owner changed, all its orders count as changed.
    overrides = {
        "changed_orders": col("count_order"),
        "dimension_stamp": col("load_dttm"),
    }
    columns = {
        name: when(owner_ts > cutoff, value).otherwise(col(name))
        for name, value in overrides.items()
    }
    columns["dimension_stamp"] = greatest(columns["dimension_stamp"], owner_ts)
    columns["any_stamp"] = greatest("any_stamp", owner_ts)
    return report_df.withColumns(columns).where(col("changed_orders") > 0)


def report_delta(
    spark: SparkSession, data_dir: str, watermark: date = WATERMARK
) -> DataFrame:
    """List each order that changed since the watermark, flagging which of its four source rows changed.

    These are the orders the next refresh will process. ``cell_exists`` indicates whether the customer's month
    had orders loaded by the watermark, that is, whether its report row will be updated rather than inserted.
    """
    star = prefilter_changed_cells(
        Star.read(spark, data_dir), CUSTOMER_REPORT, start_of_day(watermark)
    )
    cutoff = timestamp_literal(start_of_day(watermark))
    cell_keys = CUSTOMER_REPORT.cell
    candidate_orders = materialize_if_costly(star.orders(*DIMENSION_TIMESTAMP_COLUMNS))
    reported_orders = candidate_orders.where(
        isnotnull("report_period") & (col("load_dttm") <= cutoff)
    )
    existing_cells = reported_orders.groupBy(*cell_keys).agg(
        count("*").alias("earlier")
    )
    changed_orders = candidate_orders.where(latest_load_timestamp() > cutoff)
    orders = join_lookups(
        changed_orders,
        Lookup(existing_cells, cell_keys, "left"),
        spread=[FACT.id],
        hot_keys=star.hot_keys,
    )
    dimensions = (CUSTOMER, CRAFTSMAN, PRODUCT)
    return orders.select(
        "order_id",
        *(dimension.id for dimension in dimensions),
        "report_period",
        (col("load_dttm") > cutoff).alias("fact_changed"),
        *(
            (col(dimension.stamp) > cutoff).alias(f"{dimension.name}_changed")
            for dimension in dimensions
        ),
        isnotnull("earlier").alias("cell_exists"),
    )


def report_affected_customers(
    spark: SparkSession, data_dir: str, watermark: date = WATERMARK
) -> DataFrame:
    """List the customers with stale report rows and the cost of recomputing them.

    ``orders_in_changed_cells`` counts the orders an incremental refresh reads for a customer; ``all_orders``
    counts those a full recompute would read. ``first_period`` is the customer's oldest stale month.
    """
    star = Star.read(spark, data_dir).dated()
    cutoff = timestamp_literal(start_of_day(watermark))
    cells = star.totals_per(
        CUSTOMER,
        count("*").alias("orders"),
        count_if(greatest("load_dttm", CRAFTSMAN.stamp, PRODUCT.stamp) > cutoff).alias(
            "newer"
        ),
        (F.min("load_dttm") <= cutoff).alias("existed"),
        by=["report_period"],
        columns=DIMENSION_TIMESTAMP_COLUMNS,
    )
    changed_count = (
        when(~col("existed"), 0)
        .when(col(CUSTOMER.stamp) > cutoff, col("orders"))
        .otherwise(col("newer"))
    )
    is_stale = changed_count > 0
    customers = cells.groupBy("customer_id").agg(
        F.sum(changed_count).alias("changed_orders"),
        count_if(is_stale).alias("changed_cells"),
        sum_where(is_stale, "orders").alias("orders_in_changed_cells"),
        F.sum("orders").alias("all_orders"),
        F.min(when(is_stale, col("report_period"))).alias("first_period"),
    )
    return customers.where(col("changed_orders") > 0)
