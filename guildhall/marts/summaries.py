"""Marketplace-wide sales summary tables. Each refresh fully overwrites a summary."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    equal_null,
    grouping_id,
    isnull,
    lag,
    try_divide,
    when,
    zeroifnull,
)

from guildhall.functions.dates import completion_days, order_month, to_period
from guildhall.functions.money import platform_fee, share, total
from guildhall.operators.frames import union_all
from guildhall.operators.joins import Lookup
from guildhall.schemas import CRAFTSMAN, CUSTOMER, PRODUCT
from guildhall.session import run_concurrently
from guildhall.storage.table import publish
from guildhall.warehouse.star import Star

BY_MONTH = "sales_by_month"
BY_CATEGORY = "sales_by_category"


def monthly_sales(star: Star) -> DataFrame:
    """Aggregate orders, distinct customers and craftsmen, sales, fees and average completion days by month."""
    return _monthly_sales(_filter_known_customers_and_craftsmen(star))


def category_sales(star: Star) -> DataFrame:
    """Aggregate orders, customers and sales by month and category, with monthly subtotals and a grand total."""
    return _category_sales(_filter_known_customers_and_craftsmen(star))


def build_sales_summaries(star: Star) -> tuple[DataFrame, DataFrame]:
    """Build ``monthly_sales`` and ``category_sales``, checking customer and craftsman foreign keys once."""
    valid_star = _filter_known_customers_and_craftsmen(star)
    return _monthly_sales(valid_star), _category_sales(valid_star)


def _filter_known_customers_and_craftsmen(star: Star) -> Star:
    """Keep the dated facts whose customer and craftsman exist, and add a ``month`` column."""
    valid_star = star.dated().linked_to(CUSTOMER, CRAFTSMAN)
    return replace(
        valid_star, facts=valid_star.facts.withColumn("month", order_month())
    )


def _monthly_sales(star: Star) -> DataFrame:
    # Aggregate each metric by its own key. A combined key would have nearly one group per order.
    orders = star.linked_to(PRODUCT).facts
    status = col("order_status")
    days = completion_days()
    order_metrics = orders.groupBy("month").agg(
        count("*").alias("count_order"),
        count_if(status == "done").alias("count_order_done"),
        count_if(status != "done").alias("count_order_not_done"),
        try_divide(F.sum(days), count(days)).alias("avg_days_to_complete"),
    )
    customers = orders.groupBy("month").agg(
        count_distinct(CUSTOMER.id).alias("customers")
    )
    craftsmen = orders.groupBy("month").agg(
        count_distinct(CRAFTSMAN.id).alias("craftsmen")
    )
    sales = (
        _join_products(star, "product_price")
        .groupBy("month")
        .agg(total().alias("sales"))
    )

    count_columns = (
        "count_order",
        "count_order_done",
        "count_order_not_done",
        "customers",
        "craftsmen",
    )
    monthly_df = (
        union_all([order_metrics, customers, craftsmen, sales], fill_missing=True)
        .groupBy("month")
        .agg(
            *(F.max(name).alias(name) for name in count_columns),
            total("sales").alias("sales"),
            platform_fee(total("sales")).alias("platform_money"),
            F.max("avg_days_to_complete").alias("avg_days_to_complete"),
        )
    )
    return monthly_df.select(to_period("month").alias("report_period"), "*").drop(
        "month"
    )


def _join_products(star: Star, *columns: str) -> DataFrame:
    return star.facts_with(Lookup(star.dimension(PRODUCT, columns), [PRODUCT.id]))


def _category_sales(star: Star) -> DataFrame:
    orders = _join_products(star, "product_type", "product_price")
    group_columns = ["month", "product_type"]
    order_metrics = orders.groupBy(*group_columns).agg(
        count(CUSTOMER.id).alias("orders"), total().alias("sales")
    )
    # One row per customer, month and category. Each subtotal counts only the customer's first row in it.
    purchases = orders.select(CUSTOMER.id, *group_columns).distinct()
    previous_month = lag("month").over(Window.partitionBy(CUSTOMER.id).orderBy("month"))
    customer_counts = (
        purchases.withColumn("before", previous_month)
        .groupBy(*group_columns)
        .agg(
            count("*").alias("of_type"),
            count_if(~equal_null("before", "month")).alias("of_month"),
            count_if(isnull("before")).alias("of_total"),
        )
    )
    # A rollup of empty input has no grand total. An all-null row guarantees one without affecting the metrics.
    placeholder_df = orders.sparkSession.range(1, numPartitions=1).drop("id")
    is_type = grouping_id() == 0
    is_month = grouping_id() == 1
    customers = (
        when(is_type, F.sum("of_type"))
        .when(is_month, F.sum("of_month"))
        .otherwise(F.sum("of_total"))
    )
    rollup_df = (
        union_all([order_metrics, customer_counts, placeholder_df], fill_missing=True)
        .rollup(*group_columns)
        .agg(
            when(is_type, "type")
            .when(is_month, "month")
            .otherwise("total")
            .alias("level"),
            zeroifnull(F.sum("orders")).alias("count_order"),
            zeroifnull(customers).alias("customers"),
            total("sales").alias("sales"),
        )
        .where((col("count_order") > 0) | (col("level") == "total"))
    )
    share_window = Window.partitionBy(
        "level", when(col("level") == "type", col("month"))
    )
    return rollup_df.select(
        "level",
        to_period("month").alias("report_period"),
        "product_type",
        "count_order",
        "customers",
        "sales",
        share(col("sales"), F.sum("sales").over(share_window)).alias("share"),
    )


def refresh_summaries(star: Star, folder: str) -> None:
    """Overwrite both summaries in ``folder`` from the same warehouse snapshot."""
    summaries = dict(
        zip((BY_MONTH, BY_CATEGORY), build_sales_summaries(star), strict=True)
    )
    run_concurrently(
        star.facts.sparkSession,
        (partial(publish, df, name, folder) for name, df in summaries.items()),
    )


def sales_summary_by_month(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh and return the monthly sales summary table.

    It pre-aggregates the most common dashboard metrics to avoid scanning the fact table.
    """
    return publish(monthly_sales(Star.read(spark, data_dir)), BY_MONTH, output_dir)


def sales_summary_by_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh and return the summary table of sales by month and category.

    ``level`` is 'type', 'month' or 'total'. Subtotals are stored because distinct customer counts
    are not additive. ``share`` is a row's share of the sales of its parent row in the rollup.
    """
    return publish(category_sales(Star.read(spark, data_dir)), BY_CATEGORY, output_dir)
