"""Product analytics: top craftsmen by category, sales concentration and price history."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    isnotnull,
    lit,
    min_by,
    row_number,
    when,
)

from guildhall.functions.columns import all_not_null
from guildhall.functions.dates import order_month, to_period
from guildhall.functions.money import to_money, share, total
from guildhall.operators.numbering import with_running_totals, with_row_number_and_lag
from guildhall.schemas import FACT, PRODUCT
from guildhall.warehouse.star import Star, read_table

# A product qualifies for a tier if higher-ranked products make up less than this share of total sales.
TIER_A_SHARE = Decimal("0.8")
TIER_B_SHARE = Decimal("0.95")


def top_craftsmen_by_category(
    spark: SparkSession, data_dir: str, places: int = 3
) -> DataFrame:
    """Return the top craftsmen by sales for each month and category, with their sales share.

    The category subtotal is ranked in the same window, ahead of its craftsmen. Spark keeps only the
    top rows in each task before the shuffle, so no task ever holds a whole category.
    """
    category_keys = ["month", "product_type"]
    craftsman_keys = [*category_keys, "craftsman_id", "craftsman_name"]
    star = Star.read(spark, data_dir).dated()
    sales_df = (
        star.orders("product_type", "product_price", "craftsman_name")
        .withColumn("month", order_month())
        .groupingSets([craftsman_keys, category_keys], *craftsman_keys)
        .agg(total().alias("sales"), count("*").alias("count_order"))
    )
    category_window = Window.partitionBy(*category_keys)
    rank_window = category_window.orderBy(
        isnotnull("craftsman_id"), desc("sales"), "craftsman_id"
    )
    ranked_df = sales_df.withColumn("position", row_number().over(rank_window))
    top_n_df = ranked_df.where(col("position") <= places + 1).select(
        to_period("month").alias("report_period"),
        "product_type",
        (col("position") - 1).alias("place"),
        "craftsman_id",
        "craftsman_name",
        "sales",
        "count_order",
        share(col("sales"), min_by("sales", "position").over(category_window)).alias(
            "share"
        ),
    )
    return top_n_df.where(col("place") > 0)


def product_sales_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by sales and assign ABC tiers by cumulative sales share.

    Tier A covers the first 80% of total sales, tier B the next 15%, and tier C the rest.
    """
    star = Star.read(spark, data_dir)
    products_df = star.totals_per(
        PRODUCT, count("*").alias("orders"), columns=["product_price"]
    )
    sales = to_money(col("product_price") * col("orders")).alias("sales")
    ranked_df, totals = with_running_totals(
        products_df.select("product_id", sales),
        order=[desc("sales"), "product_id"],
        amounts={"place": lit(1), "running_sales": col("sales")},
    )
    preceding_sales = col("running_sales") - col("sales")
    total_sales = totals["running_sales"]
    tier = (
        when(preceding_sales < total_sales * TIER_A_SHARE, "A")
        .when(preceding_sales < total_sales * TIER_B_SHARE, "B")
        .otherwise("C")
    )
    return ranked_df.withColumns(
        {"running_sales": to_money("running_sales"), "tier": tier}
    )


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the selling price history for each product name and description.

    Every new price creates a new product row, so the dimension alone doesn't link or order a
    product's versions. Versions are numbered by the date of their first sale.
    """
    order_stats_df = (
        read_table(spark, data_dir, FACT)
        .where(isnotnull("order_created_date"))
        .groupBy("product_id")
        .agg(
            F.min("order_created_date").alias("first_sale"),
            F.max("order_created_date").alias("last_sale"),
            count("*").alias("orders"),
        )
    )
    versions_df = (
        read_table(spark, data_dir, PRODUCT)
        .where(all_not_null(PRODUCT.key))
        .join(order_stats_df, "product_id", "left")
        .groupBy(*PRODUCT.key)
        .agg(
            F.min("product_id").alias("product_id"),
            F.min("first_sale").alias("first_order_date"),
            F.max("last_sale").alias("last_order_date"),
            F.sum("orders").alias("count_order"),
        )
        .where(col("count_order") > 0)
    )
    history_df = with_row_number_and_lag(
        versions_df,
        group=["product_name", "product_description"],
        order=["first_order_date", "product_price"],
        value="product_price",
    )
    return history_df.select(
        "product_id",
        "product_name",
        "product_price",
        col("position").cast("int").alias("version_no"),
        "first_order_date",
        "last_order_date",
        "count_order",
        col("previous").alias("previous_price"),
    )
