"""Customer analytics: spend trends, cohort retention, RFM scores and sales by age group."""

import math
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    lag,
    lit,
    when,
    year,
)

from guildhall.functions.dates import (
    age_on,
    date_literal,
    month_number,
    order_month,
    to_period,
    nullify_placeholder_birthday,
)
from guildhall.functions.money import to_money, total
from guildhall.operators.numbering import values_at_ranks
from guildhall.schemas import CUSTOMER
from guildhall.storage.scratch import materialize_with_metrics
from guildhall.warehouse.star import Star

# Inclusive lower bound of each age group.
AGE_GROUPS = (0, 25, 35, 45, 55, 65)

_SCORE_LEVELS = 5


def get_monthly_spend(star: Star) -> DataFrame:
    """Return each customer's ``spend`` for every ``month`` in which they ordered.

    There is at most one row per customer and month, so window partitions by customer stay small.
    """
    month = order_month().alias("month")
    return star.dated().totals_per(
        CUSTOMER, total().alias("spend"), by=[month], columns=["product_price"]
    )


def get_rfm_profiles(star: Star) -> tuple[DataFrame, int]:
    """Return recency, order count and spend per customer, along with the customer count.

    Recency is relative to the marketplace's latest order date, not the current date.
    """
    totals_df = star.dated().totals_per(
        CUSTOMER,
        F.max("order_created_date").alias("last_order"),
        count("*").alias("count_order"),
        total().alias("spend"),
        columns=["product_price"],
    )
    customers_df, metrics = materialize_with_metrics(
        totals_df, size=count("*"), latest=F.max("last_order")
    )
    recency = datediff(date_literal(metrics["latest"]), "last_order").alias(
        "recency_days"
    )
    return (
        customers_df.select("customer_id", recency, "count_order", "spend"),
        metrics["size"],
    )


def customer_spend_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly, previous-month, rolling three-month and cumulative spend per customer.

    Only months with an order produce a row. Windows range over calendar months, so a month without
    orders counts as zero, and ``months_since_last`` shows the gaps.
    """
    month_index = col("month_number")
    customer_window = Window.partitionBy("customer_id").orderBy(month_index)

    def sum_spend_between(start: int, end: int) -> Column:
        return to_money(F.sum("spend").over(customer_window.rangeBetween(start, end)))

    monthly_spend_df = get_monthly_spend(Star.read(spark, data_dir))
    return monthly_spend_df.withColumn("month_number", month_number("month")).select(
        "customer_id",
        to_period("month").alias("report_period"),
        "spend",
        sum_spend_between(-1, -1).alias("previous_month_spend"),
        sum_spend_between(-2, 0).alias("spend_3m"),
        sum_spend_between(Window.unboundedPreceding, 0).alias("spend_to_date"),
        (month_index - lag(month_index).over(customer_window)).alias(
            "months_since_last"
        ),
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active customers and sales by cohort (month of first order) and month offset.

    ``retention`` is the share of the cohort that ordered in that month.
    """
    activity_df = (
        get_monthly_spend(Star.read(spark, data_dir))
        .withColumn(
            "first_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("first_month", "month")
        .agg(count("*").alias("active_customers"), total("spend").alias("sales"))
    )
    # The whole cohort is active in its first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("first_month"))
    return activity_df.select(
        to_period("first_month").alias("cohort"),
        (month_number("month") - month_number("first_month")).alias("month_offset"),
        cohort_size.alias("cohort_size"),
        "active_customers",
        (col("active_customers") / cohort_size).alias("retention"),
        "sales",
    )


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer quintile scores from 1 to 5 for recency, frequency and spend (RFM).

    Scores are exact, and ties get equal scores. Comparing customers with the four quintile
    boundaries avoids ranking every row.
    """
    profiles_df, customer_count = get_rfm_profiles(Star.read(spark, data_dir))
    rfm_metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("count_order"),
        "spend_score": col("spend"),
    }
    ranks = [
        math.ceil(customer_count * Fraction(n, _SCORE_LEVELS))
        for n in range(1, _SCORE_LEVELS)
    ]
    boundaries = values_at_ranks(profiles_df, list(rfm_metrics.values()), ranks)
    scores = {
        name: 1 + sum((metric > lit(threshold)).cast("int") for threshold in thresholds)
        for (name, metric), thresholds in zip(
            rfm_metrics.items(), boundaries, strict=True
        )
    }
    return profiles_df.withColumns(scores)


def sales_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, distinct customers and sales by year, category and customer age group.

    Age is calculated as of the order date. The group is 'unknown' if the birthday is null, a
    placeholder, or later than the order date.
    """
    age = col("age")
    age_group = when(age.isNull() | (age < 0), "unknown")
    for start, end in pairwise(AGE_GROUPS):
        age_group = age_group.when(age < end, f"{start}-{end - 1}")
    age_group = age_group.otherwise(f"{AGE_GROUPS[-1]}+").alias("age_group")

    star = Star.read(spark, data_dir).dated()
    return (
        star.orders("product_type", "product_price", "customer_birthday")
        .withColumn(
            "age",
            age_on(
                "order_created_date", nullify_placeholder_birthday("customer_birthday")
            ),
        )
        .groupBy(
            year("order_created_date").alias("order_year"), "product_type", age_group
        )
        .agg(
            count("*").alias("count_order"),
            count_distinct("customer_id").alias("customers"),
            total().alias("sales"),
        )
    )
