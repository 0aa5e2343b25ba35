"""Reproduce the output of the legacy refresh to explain the values in legacy marts.

The legacy refresh had bugs that this library's refresh does not:

* It joined a customer's history to one row per changed order, so the sums and counts of updated
  rows were multiplied by the join fan-out, here called the ``factor``.
* It counted categories over all of a customer's changed orders, regardless of month, and inserted a
  row for each category tied for first place. Those duplicate rows then increased later factors.
* It computed new rows from changed orders only.

The fan-out is applied arithmetically here, never by duplicating rows. Undated orders are excluded,
and rows with nulls are kept.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from guildhall.defaults import REFRESH_DATES, WATERMARK
from guildhall.functions.columns import all_not_null
from guildhall.functions.dates import (
    PLACEHOLDER_DATE,
    date_literal,
    start_of_day,
    timestamp_literal,
)
from guildhall.functions.money import mean_price, net_of_fee, platform_fee
from guildhall.marts.reports import (
    CUSTOMER_REPORT,
    STATUS_COUNT_COLUMNS,
    customer_report,
    cast_to_output_types,
    compute_top_masters,
)
from guildhall.operators.frames import union_all
from guildhall.operators.joins import Lookup, join_lookups
from guildhall.schemas import AMOUNT, FACT
from guildhall.storage.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_if_costly,
)
from guildhall.warehouse.star import (
    DIMENSION_TIMESTAMP_COLUMNS,
    Star,
    latest_dimension_timestamp,
)

_CELL_KEY = CUSTOMER_REPORT.cell


def legacy_orders(star: Star) -> DataFrame:
    """Return dated orders with the dimension columns used by the legacy refresh."""
    return (
        star.dated()
        .orders("product_type", "product_price", *DIMENSION_TIMESTAMP_COLUMNS)
        .select(
            *star.facts.columns,
            "product_type",
            "product_price",
            latest_dimension_timestamp().alias("dimension_stamp"),
            all_not_null(["load_dttm", *DIMENSION_TIMESTAMP_COLUMNS]).alias(
                "is_stamped"
            ),
        )
    )


def build_legacy_cells(
    orders: DataFrame, watermark: date, existing_cells: DataFrame | None = None
) -> DataFrame:
    """Aggregate ``legacy_orders`` into all cells of customers with a changed order, for one legacy run.

    ``existing_cells`` lists the mart's cells with their ``mart_rows`` count. If omitted, a cell is assumed
    to have one row if it had orders at the watermark. ``factor`` and ``categories`` are per customer.
    """
    # There is one row per customer, month and category here, so windowing by customer is safe from skew.
    category_counts = _aggregate_by_category(orders, watermark)
    if existing_cells is None:
        cell_existed = bool_or("existed").over(Window.partitionBy(*_CELL_KEY))
        category_counts = category_counts.repartition("customer_id").withColumn(
            "mart_rows", cell_existed.cast("bigint")
        )
    else:
        combined = category_counts.unionByName(
            existing_cells, allowMissingColumns=True
        ).repartition("customer_id")
        existing_row_count = zeroifnull(
            F.max("mart_rows").over(Window.partitionBy(*_CELL_KEY))
        )
        category_counts = combined.withColumn("mart_rows", existing_row_count).where(
            isnotnull("orders")
        )

    customer_window = Window.partitionBy("customer_id")
    category_window = Window.partitionBy("customer_id", "product_type")
    changed_count = col("changed")
    mart_rows = col("mart_rows")
    # Wrapped in a struct because ``collect_set`` would skip the null category.
    top_category = when(col("votes") == col("most_votes"), struct("product_type"))
    top_categories = sort_array(collect_set(top_category).over(customer_window))[
        "product_type"
    ]
    return (
        category_counts.withColumn(
            "votes",
            F.sum(changed_count * greatest(mart_rows, lit(1))).over(category_window),
        )
        .withColumn("most_votes", F.max("votes").over(customer_window))
        .withColumn("factor", F.sum(changed_count * mart_rows).over(customer_window))
        .where(col("most_votes") > 0)
        .withColumn("categories", top_categories)
        .groupBy(*_CELL_KEY, "mart_rows", "factor", "categories")
        .agg(
            F.sum("orders").alias("true_count_order"),
            F.sum("changed").alias("changed_orders"),
            F.sum("sales").cast(AMOUNT).alias("sales"),
            F.sum("priced_orders").alias("priced_orders"),
            F.max("changed_stamp").alias("changed_stamp"),
        )
    )


def simulate_legacy_writes(orders: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Simulate successive legacy runs on an empty mart, returning one row per run and written cell.

    ``categories`` has one entry per mart row of the cell. ``read_since`` is set for inserts, which
    read only orders changed after that time, and is null for updates, which read all orders.
    """
    is_new = col("mart_rows") == 0
    is_written = when(is_new, col("changed_orders")).otherwise(col("factor")) > 0
    # Legacy updates set all rows of a cell to one arbitrary tied category; use the first here.
    updated_categories = array_repeat(
        col("categories")[0], col("mart_rows").cast("int")
    )

    run_writes = []
    existing_cells = None
    watermark = PLACEHOLDER_DATE
    for run_date in run_dates:
        visible_orders = orders.where(
            col("is_stamped")
            & (_latest_load_timestamp() < timestamp_literal(start_of_day(run_date)))
        )
        written_cells, metrics = materialize_with_metrics(
            build_legacy_cells(visible_orders, watermark, existing_cells).where(
                is_written
            ),
            day=F.max("changed_stamp").cast("date"),
        )
        run_writes.append(
            written_cells.select(
                *_CELL_KEY,
                date_literal(run_date).alias("written_on"),
                when(is_new, timestamp_literal(start_of_day(watermark))).alias(
                    "read_since"
                ),
                when(is_new, 1).otherwise(col("factor")).alias("factor"),
                when(is_new, col("categories"))
                .otherwise(updated_categories)
                .alias("categories"),
                "true_count_order",
            )
        )
        inserts = union_all(run_writes).where(isnotnull("read_since"))
        existing_cells = inserts.select(
            *_CELL_KEY, size("categories").alias("mart_rows")
        )
        watermark = max(watermark, metrics["day"] or run_date)
    return union_all(run_writes)


def build_legacy_mart(star: Star, run_dates: Sequence[date]) -> DataFrame:
    """Build the mart's final state after the legacy runs, computing only the last write to each cell."""
    if not run_dates or list(run_dates) != sorted(set(run_dates)):
        raise ValueError("the run dates must rise, and there must be at least one")
    write_struct = struct(
        "written_on", "read_since", "factor", "categories", "true_count_order"
    )
    # Join the star once; load timestamps determine which orders are visible to each run.
    orders = materialize_if_costly(legacy_orders(star))
    latest_per_cell = (
        simulate_legacy_writes(orders, run_dates)
        .groupBy(*_CELL_KEY)
        .agg(F.max(write_struct).alias("write"))
    )
    last_writes = materialize(latest_per_cell.select(*_CELL_KEY, "write.*"))

    write_time_lookup = Lookup(
        last_writes.select(*_CELL_KEY, "written_on", "read_since"), _CELL_KEY
    )
    joined_orders = join_lookups(
        orders, write_time_lookup, spread=[FACT.id], hot_keys=star.hot_keys
    )
    was_visible = _latest_load_timestamp() < col("written_on").cast("timestamp_ntz")
    was_read = was_visible & (
        isnull("read_since") | (_latest_load_timestamp() > col("read_since"))
    )
    filtered_star = replace(
        star,
        facts=materialize_if_costly(
            joined_orders.where(was_read).select(*star.facts.columns)
        ),
    )
    base_report = customer_report(
        CUSTOMER_REPORT.annotate(filtered_star, last_writes)
    ).drop("top_product_category")

    inflated_measures = {
        "customer_money": net_of_fee(_inflated_sales(), precision=30),
        "platform_money": platform_fee(_inflated_sales()),
        **{
            name: col(name) * col("factor")
            for name in ("count_order", *STATUS_COUNT_COLUMNS)
        },
    }
    return (
        base_report.drop("cell_period")
        .select("*", "note.*")
        .withColumns(inflated_measures)
        .select("*", posexplode("categories").alias("position", "top_product_category"))
        .withColumn("copy_no", col("position") + 1)
        .select(
            *CUSTOMER_REPORT.schema.names[1:],
            "copy_no",
            "factor",
            "true_count_order",
            "written_on",
        )
    )


def _inflated_sales() -> Column:
    return (col("sales") * col("factor")).cast("decimal(32, 2)")


def _latest_load_timestamp() -> Column:
    return greatest("load_dttm", "dimension_stamp")


def _aggregate_by_category(orders: DataFrame, watermark: date) -> DataFrame:
    watermark_ts = timestamp_literal(start_of_day(watermark))
    is_changed = _latest_load_timestamp() > watermark_ts
    return orders.groupBy(*_CELL_KEY, "product_type").agg(
        count("*").alias("orders"),
        count_if(is_changed).alias("changed"),
        F.sum("product_price").alias("sales"),
        count("product_price").alias("priced_orders"),
        (F.min("load_dttm") <= watermark_ts).alias("existed"),
        F.max(when(is_changed, col("dimension_stamp"))).alias("changed_stamp"),
    )


def customer_report_refresh_legacy(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = REFRESH_DATES[:3]
) -> DataFrame:
    """Replay legacy refreshes on ``run_dates``, starting from an empty mart, and return the result.

    Each run reads the rows loaded before its date. In addition to the report columns, each row has
    the date of the run that last wrote it, its ``copy_no`` within the cell, its ``factor`` and its
    true order count, which together explain any value in a legacy mart.
    """
    return build_legacy_mart(Star.read(spark, data_dir), run_dates)


def legacy_report_insert_rows(
    spark: SparkSession, data_dir: str, watermark: date = WATERMARK
) -> DataFrame:
    """Return the rows a legacy refresh would insert, one per new cell and tied category.

    Categories are ranked over all of the customer's changed orders, so a category might not occur
    in the cell's month at all.
    """
    star = Star.read(spark, data_dir)
    # All facts of a new cell were loaded after the watermark, so older ones need not be read again.
    incremental_star = star.where(
        col("load_dttm") > timestamp_literal(start_of_day(watermark))
    )
    top_masters = compute_top_masters(incremental_star).withColumnRenamed(
        "cell_period", "report_period"
    )
    new_cells = build_legacy_cells(legacy_orders(star), watermark).where(
        col("mart_rows") == 0
    )
    inserts = new_cells.join(top_masters, _CELL_KEY).select(
        *_CELL_KEY,
        explode("categories").alias("top_product_category"),
        col("true_count_order").alias("count_order"),
        net_of_fee(col("sales")).alias("customer_money"),
        platform_fee(col("sales")).alias("platform_money"),
        "top_master",
    )
    return cast_to_output_types(inserts)


def legacy_report_update_rows(
    spark: SparkSession, data_dir: str, watermark: date = WATERMARK
) -> DataFrame:
    """Return the inflated source rows of a legacy update, along with the true order counts.

    ``count_order`` and ``customer_money`` are inflated by ``factor``. The mean price is unaffected.
    """
    affected_cells = build_legacy_cells(
        legacy_orders(Star.read(spark, data_dir)), watermark
    ).where(col("factor") > 0)
    return cast_to_output_types(
        affected_cells.withColumn(
            "avg_price_order", mean_price("sales", "priced_orders")
        )
    ).select(
        *_CELL_KEY,
        explode("categories").alias("top_product_category"),
        "factor",
        "true_count_order",
        (col("true_count_order") * col("factor")).alias("count_order"),
        net_of_fee(_inflated_sales(), precision=30).alias("customer_money"),
        "avg_price_order",
    )
