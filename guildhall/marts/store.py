"""Storage for a report's mart rows, quarantined rows and load log."""

from collections.abc import Collection
from datetime import date, datetime
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, isnotnull, isnull, lit, when
from pyspark.sql.types import StructType

from guildhall.functions.dates import (
    PLACEHOLDER_DATE,
    distinct_periods,
    in_periods,
    start_of_day,
)
from guildhall.functions.money import to_money
from guildhall.marts.reports import Report, is_valid_row
from guildhall.operators.constraints import (
    ConstraintError,
    first_null_column,
    validate_constraints,
)
from guildhall.operators.frames import create_local_df, union_all
from guildhall.operators.joins import join
from guildhall.operators.merge import split_merge_candidates
from guildhall.operators.numbering import with_ids_per_partition, with_new_ids
from guildhall.operators.prefilter import prefilter_by_keys, prefilter_lookup
from guildhall.operators.sizing import is_broadcastable
from guildhall.schemas import AMOUNT, DATE, LONG, TEXT, layout
from guildhall.storage.scratch import materialize, new_scratch_path
from guildhall.storage.table import PendingVersion, Table
from guildhall.storage.tracked import TrackedTable
from guildhall.warehouse.star import Star

LOAD_LOG_SCHEMA = layout(id=LONG, load_dttm=DATE)

# Stored alongside the report columns. ``section`` is 'mart' or 'quarantine'.
_METADATA_SCHEMA = layout(null_columns=TEXT, sales=AMOUNT, section=TEXT)


class ReportMart:
    """A report's mart, quarantine table and load log.

    Each computed cell is either in the mart or in quarantine. The two are separate partitions
    of ``cells``, but are written in one pass and published atomically, so a cell that moves
    between them is always in exactly one.

    Cells are clustered by owner, so repeated owner attributes compress to about one copy.
    Partitioning by month would store them once per cell and rarely let a refresh prune partitions, as
    a changed dimension row affects every month of its orders. If changes are concentrated in a few
    months, set ``partition_above`` to the size threshold in bytes for partitioning by month.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        report: Report,
        partition_above: int | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.report = report
        self.cells = TrackedTable(
            spark,
            f"{folder}/{report.name}",
            StructType([*report.schema, *_METADATA_SCHEMA]),
            month_column="report_period",
            partition_above=partition_above,
            split_by="section",
            gather=False,
        )
        self.log = Table(spark, f"{folder}/{report.name}_load_log", LOAD_LOG_SCHEMA)

    @classmethod
    def trial(
        cls,
        spark: SparkSession,
        report: Report,
        folder: str | None = None,
        partition_above: int | None = None,
    ) -> Self:
        """Return a standalone mart in ``folder``, defaulting to a scratch directory."""
        return cls(
            spark, folder or new_scratch_path(spark, "mart"), report, partition_above
        )

    def create(self) -> None:
        """Create any missing tables as empty tables."""
        for table in (self.log, self.cells):
            if not table.exists:
                table.create()

    def rows(self, periods: Collection[str] | None = None) -> DataFrame:
        """Read the mart rows, optionally filtered to ``periods``."""
        return _select_mart_rows(self.cells.read(periods)).drop("load_no")

    def rows_with_actions(self, since: int) -> DataFrame:
        """Read the mart rows with each row's change action after version ``since`` of ``cells``."""
        return _select_mart_rows(self.cells.with_actions(since))

    def quarantine(self) -> DataFrame:
        """Read the quarantined rows, including ``null_columns`` and ``sales``."""
        rejected = self.cells.read().where(col("section") == "quarantine")
        return rejected.withColumn("sales", to_money("sales")).drop(
            "id", "section", "load_no"
        )

    def watermark(self) -> date:
        """Return the latest load log date. Rows loaded after the start of that day may be unprocessed."""
        latest_entry = self.log.read().orderBy(desc("load_dttm")).first()
        return latest_entry["load_dttm"] if latest_entry else PLACEHOLDER_DATE

    def exact_watermark(self) -> datetime:
        """Return the latest load timestamp known to be processed. It is published atomically with the rows."""
        timestamp = self.cells.properties.get("reported_until")
        return (
            datetime.fromisoformat(timestamp)
            if timestamp
            else start_of_day(PLACEHOLDER_DATE)
        )

    @property
    def loads_logged(self) -> int:
        """The number of entries in the load log."""
        return self.log.properties.get("entries", 0)

    def log_load(self, watermark: date) -> None:
        """Append an entry to the load log."""
        entry_id = self.loads_logged + 1
        self.log.append(
            create_local_df(self.spark, LOAD_LOG_SCHEMA, [(entry_id, watermark)]),
            entries=entry_id,
        )

    def clear_log(self) -> None:
        """Drop and recreate the load log. An empty log triggers a full refresh."""
        self.log.create(entries=0)

    def draft_rebuild(self, source: DataFrame) -> PendingVersion:
        """Stage a full rebuild of the mart from ``source`` and validate that ids are unique."""
        pending_version = self._draft(
            self._numbered(self._content(source)).withColumn("recomputed", lit(False))
        )
        validate_constraints(
            _select_mart_rows(self.cells.at(pending_version).read()), primary_key=["id"]
        )
        return pending_version

    def with_stored_ids(self, star: Star) -> Star:
        """Annotate the star so that report rows carry their existing ids, as ``draft_merge`` requires."""
        periods = (
            star.facts.agg(distinct_periods()).first()[0]
            if self.cells.partitioned
            else None
        )
        existing_ids = self.cells.read(periods).select(*self.report.cell, "id")
        return self.report.annotate(
            star, prefilter_lookup(existing_ids, star.facts, self.report.cell)
        )

    def draft_merge(
        self, source: DataFrame, periods: Collection[str], drop_stale: bool = False
    ) -> PendingVersion:
        """Stage an upsert of ``source``, whose rows must be built via ``with_stored_ids`` and fall within ``periods``.

        Existing ids are preserved. With ``drop_stale``, cells in these periods that are not in ``source`` are deleted.
        ``source`` is read several times. For a large mart, shuffles are mostly limited to the cell keys.
        """
        scope = self.cells.scope_of(periods)
        target = self.cells.read(scope)
        if drop_stale:
            retained = target.limit(0)
            unaffected = target.where(~in_periods(periods))
        else:
            candidates, unaffected = split_merge_candidates(
                target, source, self.report.cell
            )
            retained = self._not_replaced(candidates, source)

        is_recomputed = isnotnull("note") & isnotnull("report_period")
        upserts = self._content(
            source, col("note.id"), is_recomputed.alias("recomputed")
        )
        is_new = is_valid_row() & isnull("id")
        parts = (
            retained.withColumn("action", lit("keep")),
            upserts.where(~is_new).withColumn("action", lit("update")),
            self._numbered(upserts.where(is_new)),
        )
        return self._draft(union_all(parts, fill_missing=True), scope, unaffected)

    def drop_owners(self, owner_ids: DataFrame) -> None:
        """Delete all cells of the given owners."""
        owner_key = [self.report.owner.id]
        candidates, unaffected = split_merge_candidates(
            self.cells.read(), owner_ids, owner_key
        )
        self.cells.publish(
            self.cells.draft(
                candidates.join(owner_ids, owner_key, "left_anti"), None, unaffected
            )
        )

    def _not_replaced(self, candidates: DataFrame, source: DataFrame) -> DataFrame:
        """Return the prefilter's false positives. For large inputs, anti-join the keys before fetching full rows."""
        cell_key = self.report.cell
        if is_broadcastable(candidates):
            return join(
                candidates,
                source.select(*cell_key),
                cell_key,
                "left_anti",
                nulls_match=True,
            )
        unmatched_keys = materialize(
            join(
                candidates.select(*cell_key),
                source.select(*cell_key),
                cell_key,
                "left_anti",
                nulls_match=True,
            )
        )
        unmatched_rows = join(
            prefilter_by_keys(candidates, unmatched_keys, cell_key),
            unmatched_keys,
            cell_key,
            "left_semi",
            nulls_match=True,
        )
        return unmatched_rows.hint("rebalance", "report_period")

    def _content(self, source: DataFrame, *extra_columns: Column) -> DataFrame:
        return source.select(
            *self.report.schema.names[1:],
            "null_columns",
            "sales",
            lit(None).alias("load_no"),
            *extra_columns,
        )

    def _numbered(self, new_rows: DataFrame) -> DataFrame:
        if is_broadcastable(new_rows):
            rows_with_ids = with_new_ids(
                new_rows, "id", self.cells.last_id, self.report.cell
            )
        else:
            rows_with_ids = with_ids_per_partition(new_rows, "id", self.cells.last_id)
        return rows_with_ids.withColumn("action", lit("insert"))

    def _draft(
        self,
        cells: DataFrame,
        scope: Collection[str] | None = None,
        unaffected: DataFrame | None = None,
    ) -> PendingVersion:
        """Route cells to the mart or quarantine, stage the write, and raise on a not-null violation."""
        action = col("action")
        routing_columns = {
            "id": when(is_valid_row(), col("id")),
            "section": when(is_valid_row(), "mart").otherwise("quarantine"),
            "action": when(is_valid_row() | (action == "keep"), action).otherwise(
                "quarantine"
            ),
        }
        pending_version = self.cells.draft_load(
            cells.withColumns(routing_columns),
            scope,
            unaffected,
            quarantined=count_if(action == "quarantine"),
            recomputed=count_if("recomputed"),
            latest_stamp=F.max("load_dttm"),
            null_column=F.max(
                when(col("section") == "mart", first_null_column(self.report.not_null))
            ),
        )
        if null_column := pending_version.totals["null_column"]:
            raise ConstraintError(
                f"{null_column} is null in a row of {self.report.name}"
            )
        return pending_version


def _select_mart_rows(cells: DataFrame) -> DataFrame:
    return cells.where(col("section") == "mart").drop(*_METADATA_SCHEMA.names)
