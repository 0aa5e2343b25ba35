"""Drill-down queries for the customer report's top category and top craftsman (``top_master``)."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, lead, lit, struct, when

from guildhall.functions.dates import order_month, to_period
from guildhall.schemas import CUSTOMER
from guildhall.warehouse.star import Star


def customer_top_categories_tied(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each customer's most ordered categories of all time, including ties.

    The report selects a single category; ``tied_categories`` shows how many were tied for first.
    Orders are pre-aggregated by category, so each customer's window partition has one row per category.
    """
    category_counts = Star.read(spark, data_dir).totals_per(
        CUSTOMER,
        count("*").alias("count_product"),
        by=["product_type"],
        columns=["product_type"],
    )
    customer_window = Window.partitionBy("customer_id")
    category_stats = category_counts.withColumns(
        {
            "highest": F.max("count_product").over(customer_window),
            "count_order": F.sum("count_product").over(customer_window),
        }
    )
    return category_stats.where(col("count_product") == col("highest")).select(
        "customer_id",
        "product_type",
        "count_product",
        count("*").over(customer_window).alias("tied_categories"),
        "count_order",
    )


def customer_top_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's top craftsman per month, along with the runner-up's order count.

    The report shows only the name; this adds the id, breaking ties by lowest id. Craftsmen with the
    same order count are aggregated into one row before ranking, so a customer with n orders in a
    month has fewer than sqrt(2n) rows in the window partition.
    """
    star = Star.read(spark, data_dir).dated()
    lowest_id_craftsman = F.min(struct("craftsman_id", "craftsman_name"))
    tie_groups = (
        star.orders("craftsman_name", unchecked=CUSTOMER)
        .groupBy(
            "customer_id",
            order_month().alias("month"),
            "craftsman_id",
            "craftsman_name",
        )
        .agg(count("*").alias("orders"))
        .groupBy("customer_id", "month", "orders")
        .agg(lowest_id_craftsman.alias("lowest"), count("*").alias("tied"))
    )
    rank_window = Window.partitionBy("customer_id", "month").orderBy("orders")
    next_lower_count = lag("orders", default=0).over(rank_window)
    ranked = tie_groups.select(
        "customer_id",
        to_period("month").alias("report_period"),
        "lowest.craftsman_id",
        coalesce("lowest.craftsman_name", lit("")).alias("top_master"),
        col("orders").alias("master_orders"),
        when(col("tied") > 1, col("orders"))
        .otherwise(next_lower_count)
        .alias("runner_up_orders"),
        F.sum("tied").over(rank_window).alias("craftsmen"),
        lead("orders").over(rank_window).isNull().alias("is_top"),
    )
    top_craftsmen = ranked.where("is_top").drop("is_top")
    return top_craftsmen.join(star.dimension(CUSTOMER), "customer_id", "left_semi")
