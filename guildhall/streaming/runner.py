"""Shared streaming utilities for reading incoming files and running a handler on each micro-batch."""

from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from guildhall.functions.dates import distinct_periods, order_period
from guildhall.operators.joins import join
from guildhall.operators.prefilter import prefilter_by_keys
from guildhall.operators.repeats import deduplicate_wide_rows
from guildhall.sources.delivery import read_validated_parquet
from guildhall.storage.files import Folder
from guildhall.storage.scratch import materialize_with_metrics, scratch_scope
from guildhall.storage.table import Table

# State never expires in these streams, so keep it on disk rather than on the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_query_start_lock = Lock()


@dataclass(frozen=True)
class Arrivals:
    """A landing folder that receives Parquet files under ``<table>.parquet``.

    Without a trigger ``interval`` (such as "1 minute"), a job processes the available files and stops.
    A micro-batch has about ``bytes_per_batch`` of input, or ``files_per_batch`` files if that is set.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None
    bytes_per_batch: int = 64 << 30
    files_per_batch: int | None = None

    def read(self, table: str, schema: StructType) -> DataFrame:
        """Read a table as a stream. The table must exist, and its current files must match the schema."""
        folder = Folder(self.spark, self.folder)
        name = f"{table}.parquet"
        if not folder.has(name):
            raise FileNotFoundError(
                f"{folder.uri} has no {name}; streams read arriving files, not a warehouse"
            )
        if any(not entry.startswith("_") for entry in folder.names(name)):
            read_validated_parquet(self.spark, f"{self.folder}/{name}", schema)
        if self.files_per_batch:
            rate_limit_options = {"maxFilesPerTrigger": self.files_per_batch}
        else:
            rate_limit_options = {"maxBytesPerTrigger": self.bytes_per_batch}
        # By default Spark skips files over a week older than the newest, which can happen after a delayed copy.
        reader = self.spark.readStream.schema(schema).options(
            maxFileAge="36500d", **rate_limit_options
        )
        # A glob pattern lets the name match either a single file or a folder.
        return reader.parquet(f"{self.folder}/{{{name}}}")

    def start(
        self,
        stream_df: DataFrame,
        checkpoint: str,
        batch_handler: Callable[..., None],
        **measures: Column,
    ) -> StreamingQuery:
        """Start a query that calls ``batch_handler(batch, **metrics)`` for each non-empty micro-batch.

        The batch is materialized first so the handler can read it repeatedly, and ``metrics`` holds the
        values of the ``measures`` aggregates, computed in the same pass. Spark replays the batch after
        a failure, so handlers must be idempotent.
        """

        def process_batch(batch: DataFrame, _batch_id: int) -> None:
            with scratch_scope():
                # Read back in the caller's session, because the streaming session has AQE disabled.
                materialized_df, metrics = materialize_with_metrics(
                    batch, self.spark, size=count("*"), **measures
                )
                if metrics.pop("size"):
                    batch_handler(materialized_df, **metrics)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        with _default_state_settings(self.spark):
            return writer.option("checkpointLocation", checkpoint).start()


@contextmanager
def _default_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings, so that a starting query inherits them."""
    with _query_start_lock:
        unset_keys = [
            key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _STATE_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def order_periods() -> Column:
    """Return an aggregate expression that collects the distinct creation months of a batch's orders."""
    return distinct_periods(order_period())


def append_unseen(
    table: Table, rows: DataFrame, batch: DataFrame, periods: Collection[str]
) -> None:
    """Deduplicate rows derived from a batch of orders, and append those not already in the table.

    The table itself is the deduplication state. Only its rows with the batch's months and order ids
    are compared, and unlike a streaming ``dropDuplicates`` this collapses duplicates before the shuffle.
    """
    existing_df = prefilter_by_keys(table.read(periods), batch, ["order_id"])
    table.append(
        join(
            deduplicate_wide_rows(rows),
            existing_df,
            rows.columns,
            "left_anti",
            nulls_match=True,
        )
    )
