"""Live views of daily sales and open orders, computed directly from a source's order stream."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    element_at,
    isnotnull,
    lit,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, IntegerType

from guildhall.functions.dates import date_literal, in_periods, order_period
from guildhall.functions.money import total
from guildhall.schemas import AMOUNT, DATE, LONG, OPEN_STATUSES, PRICE, TEXT, layout
from guildhall.sources.delivery import SOURCE_SCHEMAS, SRC2, SRC3
from guildhall.storage.scratch import new_scratch_path
from guildhall.storage.table import Table
from guildhall.streaming.runner import Arrivals, append_unseen, order_periods

SALE_SCHEMA = layout(
    order_id=LONG, order_created_date=DATE, product_type=TEXT, product_price=PRICE
)
DAILY_SALES_SCHEMA = layout(
    order_created_date=DATE,
    product_type=TEXT,
    count_order=LONG,
    sales=AMOUNT,
    max_price=PRICE,
)
OPEN_ORDERS_SCHEMA = layout(
    order_id=LONG,
    stage=TEXT,
    order_created_date=DATE,
    age_days=IntegerType(),
    overdue=BooleanType(),
)

TERMINAL_STATUSES = ("done", "cancelled")
OVERDUE_AFTER_DAYS = 30


def daily_sales(spark: SparkSession, folder: str) -> Table:
    """Return the table of sales per day and product type."""
    return Table(spark, f"{folder}/daily_sales", DAILY_SALES_SCHEMA)


def open_orders(spark: SparkSession, folder: str) -> Table:
    """Return the table of open orders."""
    return Table(spark, f"{folder}/open_orders", OPEN_ORDERS_SCHEMA)


def start_daily_sales(arrivals: Arrivals, folder: str) -> StreamingQuery:
    """Start a query that maintains daily sales, counting each order once despite late or repeated delivery.

    Deduplicated sales are stored in a table, and the months affected by a batch are re-aggregated
    from it. This avoids double counting, even if a batch is replayed.
    """
    sales_table = Table(
        arrivals.spark, f"{folder}/counted_sales", SALE_SCHEMA, "order_created_date"
    )
    summary_table = daily_sales(arrivals.spark, folder)

    def update_daily_sales(batch: DataFrame, periods: list[str]) -> None:
        append_unseen(sales_table, batch, batch, periods)
        recomputed_df = (
            sales_table.read(periods)
            .groupBy("order_created_date", "product_type")
            .agg(
                count("*").alias("count_order"),
                total().alias("sales"),
                F.max("product_price").alias("max_price"),
            )
        )
        unchanged_df = summary_table.read().where(~in_periods(periods, order_period()))
        summary_table.replace(unchanged_df.unionByName(recomputed_df))

    orders_df = arrivals.read(SRC3.orders, SOURCE_SCHEMAS[SRC3.orders])
    dated_orders_df = orders_df.where(isnotnull("order_created_date")).select(
        *SALE_SCHEMA.names
    )
    return arrivals.start(
        dated_orders_df,
        f"{folder}/_streams/daily_sales",
        update_daily_sales,
        periods=order_periods(),
    )


def start_open_orders(arrivals: Arrivals, folder: str) -> StreamingQuery:
    """Start a query that maintains the open orders table from a stream of order versions.

    An order is open if some version has an open status and no version is done, cancelled or has a
    completion date. Closed orders stay in the state store so that a late-arriving version cannot
    reopen them. Ages are relative to the latest creation date seen in the stream.
    """
    table = open_orders(arrivals.spark, folder)
    stages = lit(list(OPEN_STATUSES))
    status = col("order_status")

    def update_open_orders(batch: DataFrame, latest: date | None) -> None:
        if stored_date := table.properties.get("today"):
            latest = max(date.fromisoformat(stored_date), latest or date.min)
        open_df = batch.where((col("stage_no") > 0) & ~col("closed")).select(
            "order_id",
            element_at(stages, col("stage_no")).alias("stage"),
            "order_created_date",
        )
        unchanged_df = (
            table.read().join(batch, "order_id", "left_anti").select(*open_df.columns)
        )
        age_days = datediff(date_literal(latest), "order_created_date")
        updated_df = unchanged_df.unionByName(open_df).withColumns(
            {
                "age_days": age_days,
                "overdue": coalesce(age_days > OVERDUE_AFTER_DAYS, lit(False)),
            }
        )
        table.replace(updated_df, today=latest and latest.isoformat())

    is_closed = status.isin(*TERMINAL_STATUSES) | isnotnull("order_completion_date")
    order_versions_df = arrivals.read(SRC2.orders, SOURCE_SCHEMAS[SRC2.orders])
    order_state_df = order_versions_df.groupBy("order_id").agg(
        F.max(array_position(stages, status)).cast("int").alias("stage_no"),
        (count_if(is_closed) > 0).alias("closed"),
        F.min("order_created_date").alias("order_created_date"),
        F.max("order_created_date").alias("latest_date"),
    )
    checkpoint = f"{folder}/_streams/open_orders"
    return arrivals.start(
        order_state_df, checkpoint, update_open_orders, latest=F.max("latest_date")
    )


def stream_daily_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream source 3 orders into a sales summary per day and product type, and return it.

    This exposes today's sales without waiting for the nightly load. Rerunning with the same
    ``output_dir`` resumes from the checkpoint.
    """
    folder = output_dir or new_scratch_path(spark, "stream")
    start_daily_sales(Arrivals(spark, data_dir), folder).awaitTermination()
    return daily_sales(spark, folder).read()


def stream_open_order_tracker(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream source 2 orders and return those still open, flagging the overdue ones.

    ``stage`` is the most advanced status seen. Rerunning with the same ``output_dir`` resumes from
    the checkpoint, restoring the state of all orders.
    """
    folder = output_dir or new_scratch_path(spark, "stream")
    start_open_orders(Arrivals(spark, data_dir), folder).awaitTermination()
    return open_orders(spark, folder).read()
