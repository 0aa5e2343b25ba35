"""Fulfilment analytics: order backlog and completion times."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    percentile,
    posexplode,
    sequence,
    when,
)

from guildhall.functions.columns import sum_where
from guildhall.functions.dates import completion_days, date_literal
from guildhall.operators.joins import Lookup, join_lookups
from guildhall.schemas import CRAFTSMAN, OPEN_STATUSES
from guildhall.storage.scratch import materialize, materialize_with_metrics
from guildhall.warehouse.star import Star, read_facts_with_products


def open_order_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count opened orders, closed orders and the end-of-day backlog per category and calendar day.

    Includes only orders that have an open status or were done on or after their creation date. The
    date range spans their earliest to latest creation date. Each order produces at most two events,
    however long it stays open, and the backlog is the running total of opened minus closed.
    """
    events_df, date_bounds = materialize_with_metrics(
        _count_daily_order_events(
            read_facts_with_products(spark, data_dir, "product_type")
        ),
        first=F.min("calendar_day"),
        last=F.max(when(col("opened") > 0, col("calendar_day"))),
    )
    start = date_literal(date_bounds["first"])
    end = date_literal(date_bounds["last"])
    date_spine_df = (
        events_df.select("product_type")
        .distinct()
        .withColumns(
            {
                "calendar_day": explode(sequence(start, end)),
                "opened": lit(0),
                "closed": lit(0),
            }
        )
    )
    cumulative_window = Window.partitionBy("product_type").orderBy("calendar_day")
    return (
        events_df.where(col("calendar_day") <= end)
        .unionByName(date_spine_df)
        .groupBy("product_type", "calendar_day")
        .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
        .withColumn(
            "open_orders", F.sum(col("opened") - col("closed")).over(cumulative_window)
        )
    )


def _count_daily_order_events(orders_df: DataFrame) -> DataFrame:
    """Count orders ``opened`` and ``closed`` per category and day, omitting days with no events."""
    status = col("order_status")
    is_closed = (status == "done") & (completion_days() >= 0)
    event_dates = array(
        "order_created_date", when(is_closed, col("order_completion_date"))
    )
    is_open_event = col("event") == 0
    return (
        orders_df.where(
            isnotnull("order_created_date") & (status.isin(*OPEN_STATUSES) | is_closed)
        )
        .select("product_type", posexplode(event_dates).alias("event", "calendar_day"))
        .where(isnotnull("calendar_day"))
        .groupBy("product_type", "calendar_day")
        .agg(
            count_if(is_open_event).alias("opened"),
            count_if(~is_open_event).alias("closed"),
        )
    )


def craftsman_completion_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and 90th percentile completion days and the slow order count per craftsman.

    An order is slow if it took longer than its category's median, which avoids penalizing craftsmen
    in categories with long lead times. All percentiles come from one histogram of whole days, so
    they are exact without sorting individual orders.
    """
    completed_star = Star.read(spark, data_dir).where(completion_days() >= 0)
    histogram_df = materialize(
        completed_star.totals_per(
            CRAFTSMAN,
            count("*").alias("orders"),
            by=["product_type", completion_days().alias("days")],
            columns=["product_type"],
        )
    )
    median = percentile("days", 0.5, frequency=col("orders"))
    category_medians_df = histogram_df.groupBy("product_type").agg(
        median.alias("usual_days")
    )
    joined_df = join_lookups(
        histogram_df, Lookup(category_medians_df, ["product_type"], nulls_match=True)
    )
    return joined_df.groupBy("craftsman_id").agg(
        F.sum("orders").alias("completed_orders"),
        median.alias("median_days"),
        percentile("days", 0.9, frequency=col("orders")).alias("p90_days"),
        sum_where(col("days") > col("usual_days"), "orders").alias("slow_orders"),
    )
