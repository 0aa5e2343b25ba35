"""Merge target tables, with a surrogate key sequence and per-load change tracking."""

from collections.abc import Collection
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when
from pyspark.sql.types import StructField, StructType

from guildhall.schemas import LONG
from guildhall.storage.table import PendingVersion, Table


class TrackedTable(Table):
    """A table whose first column is a surrogate key, with an added audit column ``load_no``.

    Loads are numbered per table, and ``load_no`` identifies the load that last wrote a row. The id and
    load counters are committed atomically with the data, so they always stay in sync with it.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, **layout: Any
    ):
        super().__init__(
            spark, path, StructType([*schema, StructField("load_no", LONG)]), **layout
        )
        self.id_column = schema.names[0]

    @property
    def last_id(self) -> int:
        """The highest id ever assigned, even if its row has been deleted."""
        return self.properties.get("last_id", 0)

    @property
    def last_load(self) -> int:
        """The number of the latest load."""
        return self.properties.get("last_load", 0)

    def draft_load(
        self,
        rows: DataFrame,
        scope: Collection[str] | None = None,
        unchanged_df: DataFrame | None = None,
        /,
        **measures: Column,
    ) -> PendingVersion:
        """Write a pending version like ``draft``, for rows with an ``action``: 'keep', 'insert', 'update' or other.

        The pending version's properties record the ``inserted`` and ``updated`` row counts.
        """
        action = col("action")
        load_no = self.last_load + 1
        pending_version = self.draft(
            rows.withColumn(
                "load_no", when(action == "keep", col("load_no")).otherwise(load_no)
            ),
            scope,
            unchanged_df,
            inserted=count_if(action == "insert"),
            updated=count_if(action == "update"),
            highest_id=F.max(self.id_column),
            **measures,
        )
        return pending_version.with_properties(
            last_id=max(self.last_id, pending_version.totals["highest_id"] or 0),
            last_load=load_no,
            inserted=pending_version.totals["inserted"],
            updated=pending_version.totals["updated"],
        )

    def with_actions(self, since: int | None = None) -> DataFrame:
        """Return all rows with an ``action`` column of 'insert', 'update' or 'keep'.

        The action is relative to version ``since``, which defaults to the previous version.
        """
        baseline = self.at(self.version - 1 if since is None else since)
        action = (
            when(col(self.id_column) > baseline.last_id, "insert")
            .when(col("load_no") > baseline.last_load, "update")
            .otherwise("keep")
        )
        return self.read().withColumn("action", action).drop("load_no")
