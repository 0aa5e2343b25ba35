"""Streaming ingestion of orders from all four sources into a staging table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from guildhall.operators.frames import conform_to_schema, union_all
from guildhall.schemas import STAGED_ORDER_SCHEMA
from guildhall.sources.delivery import SOURCE_SCHEMAS, SOURCES, Delivery
from guildhall.sources.staging import delivered_orders
from guildhall.storage.scratch import new_scratch_path
from guildhall.storage.table import Table
from guildhall.streaming.runner import Arrivals, append_unseen, order_periods

_STREAMED_TABLES = [source.orders for source in SOURCES]


def arrived_orders(spark: SparkSession, folder: str) -> Table:
    """Return the staging table that the stream writes to."""
    return Table(
        spark,
        f"{folder}/arrived_orders",
        STAGED_ORDER_SCHEMA,
        "order_created_date",
        gather=False,
    )


def start_staging(arrivals: Arrivals, folder: str) -> StreamingQuery:
    """Start a query that enriches orders from their sources' lookup tables and appends them without duplicates.

    The four order tables are unioned into one stream so that the staging table has a single writer.
    The lookup tables are re-read for each batch.
    """
    staging_table = arrived_orders(arrivals.spark, folder)

    def stage_batch(batch: DataFrame, periods: list[str]) -> None:
        static_tables = Delivery.from_folder(arrivals.spark, arrivals.folder)

        def read_table(name: str) -> DataFrame:
            if name not in _STREAMED_TABLES:
                return static_tables[name]
            return conform_to_schema(
                batch.where(col("origin") == name), SOURCE_SCHEMAS[name]
            )

        append_unseen(
            staging_table, delivered_orders(Delivery(read_table)), batch, periods
        )

    streams = (
        arrivals.read(name, SOURCE_SCHEMAS[name]).withColumn("origin", lit(name))
        for name in _STREAMED_TABLES
    )
    orders_df = union_all(streams, fill_missing=True)
    return arrivals.start(
        orders_df, f"{folder}/_streams/staging", stage_batch, periods=order_periods()
    )


def stream_source_staging(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the four order tables into a staging table, and return it.

    The result matches batch staging, however far apart an order's duplicates arrive. Rerunning
    with the same ``output_dir`` resumes from the checkpoint.
    """
    folder = output_dir or new_scratch_path(spark, "stream")
    start_staging(Arrivals(spark, data_dir), folder).awaitTermination()
    return arrived_orders(spark, folder).read()
