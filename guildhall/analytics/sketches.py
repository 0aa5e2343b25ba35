"""Approximate aggregations that scan every row but shuffle only fixed-size sketches."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    array,
    call_function,
    col,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    posexplode,
    spark_partition_id,
    struct,
)

from guildhall.functions.dates import (
    completion_days,
    month_number,
    order_month,
    to_period,
)
from guildhall.schemas import DIMENSIONS, FACT
from guildhall.warehouse.star import read_facts_with_products, read_table

# 2^14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# 2048 counters at a 0.75 load factor keep the count error under 0.2% of the rows.
_MAX_TRACKED_IDS = 1535
# Per-task sketches are first merged into this many groups, so no single task merges them all.
_MERGE_GROUPS = 256

PERCENTILES = (50, 90, 99)
HOT_KEY_MIN_SHARE = 0.0075


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and trailing 12-month distinct customers per category.

    The 12-month estimate unions the monthly HyperLogLog sketches, so the fact table is read once.
    """
    monthly_sketches_df = (
        read_facts_with_products(spark, data_dir, "product_type")
        .where(isnotnull("order_created_date"))
        .groupBy("product_type", order_month().alias("month"))
        .agg(
            count("*").alias("count_order"),
            hll_sketch_agg("customer_id", _HLL_PRECISION).alias("seen"),
        )
    )
    window_12m = (
        Window.partitionBy("product_type")
        .orderBy(month_number("month"))
        .rangeBetween(-11, 0)
    )
    return monthly_sketches_df.select(
        "product_type",
        to_period("month").alias("report_period"),
        "count_order",
        hll_sketch_estimate("seen").alias("customers"),
        hll_sketch_estimate(hll_union_agg("seen").over(window_12m)).alias(
            "customers_12m"
        ),
    )


def approx_order_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of price and completion days per category.

    Each estimate is an observed value with a rank error of at most 0.1 percentage points.
    """
    quantiles = [percent / 100 for percent in PERCENTILES]

    def summarize_measure(measure: str, value: Column) -> Column:
        estimates = approx_percentile(value, quantiles, _QUANTILE_ACCURACY)
        return struct(
            lit(measure).alias("measure"),
            count(value).alias("value_count"),
            estimates.cast("array<decimal(12, 2)>").alias("estimates"),
        )

    summaries = array(
        summarize_measure("price", col("product_price")),
        summarize_measure("days", completion_days()),
    )
    return (
        read_facts_with_products(spark, data_dir, "product_type", "product_price")
        .groupBy("product_type")
        .agg(summaries.alias("summaries"))
        .select("product_type", inline("summaries"))
        .select("*", posexplode("estimates").alias("position", "estimate"))
        .withColumn("percent", get(lit(list(PERCENTILES)), "position"))
        .select("product_type", "measure", "percent", "value_count", "estimate")
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer, craftsman and product ids that account for a large share of the fact rows.

    A change to a hot key makes the next refresh recompute that share of the warehouse. Every id
    with at least 1% of the rows is returned, and none with under 0.5%.
    """
    max_tracked = lit(_MAX_TRACKED_IDS)
    partial_df = (
        read_table(spark, data_dir, FACT)
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .unpivot(
            "merge_group",
            [dimension.id for dimension in DIMENSIONS],
            "column_name",
            "id",
        )
        .groupBy("column_name", "merge_group")
        .agg(
            call_function("approx_top_k_accumulate", "id", max_tracked).alias("sketch"),
            count("*").alias("rows"),
        )
    )
    merged_df = partial_df.groupBy("column_name").agg(
        call_function("approx_top_k_combine", "sketch", max_tracked).alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    top_k = inline(call_function("approx_top_k_estimate", "sketch", max_tracked))
    key_counts_df = merged_df.select(
        "column_name", top_k.alias("hot_id", "estimated_rows"), "total_rows"
    )
    return key_counts_df.where(
        col("estimated_rows") >= HOT_KEY_MIN_SHARE * col("total_rows")
    )
