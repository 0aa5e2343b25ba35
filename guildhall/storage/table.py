"""Versioned Parquet tables with atomic commits, following the write-audit-publish pattern.

Spark writes each change to a new folder, which becomes visible only when a version file lists it.
Readers therefore never see a partial write, a job can overwrite a table that it is reading, and a
failed job leaves the table unchanged. Plain ``mode("overwrite")`` offers none of these guarantees.
"""

import logging
from collections import Counter, defaultdict
from collections.abc import Collection, Mapping, Sequence
from contextlib import nullcontext
from copy import copy
from dataclasses import dataclass, field, replace
from typing import Any, Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StructField, StructType

from guildhall.functions.dates import (
    UNDATED_PERIOD,
    distinct_periods,
    in_periods,
    to_period,
)
from guildhall.operators.frames import conform_to_schema, create_empty_df, union_all
from guildhall.operators.sizing import input_bytes, is_broadcastable
from guildhall.schemas import TEXT
from guildhall.session import configured_jointly
from guildhall.storage.files import Folder, OwnedFolder
from guildhall.storage.scratch import COMPRESSION, new_scratch_path, write_with_metrics
from guildhall.storage.versions import (
    Version,
    latest_version,
    read_version,
    write_version,
)

logger = logging.getLogger(__name__)

# Below this size, partitioning by month or bucket would only produce many small files.
PARTITION_ABOVE_BYTES = 256 << 20

# Appends are compacted when a partition, or an unpartitioned table, has more folders than this.
_MAX_FOLDERS = 32

_KEY_BUCKETS = 64

# With a concurrent writer for each output partition, a task skips the sort before writing and cannot spill.
_UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "4"}

_PERIOD_COLUMN = "report_period"
_BUCKET_COLUMN = "key_bucket"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class PendingVersion:
    """A version that is written but not yet published, with aggregate metrics for its new rows."""

    version: Version
    totals: dict[str, Any] = field(default_factory=dict)

    def with_properties(self, **properties: Any) -> Self:
        """Return a copy with the given table properties added or updated."""
        return replace(
            self,
            version=replace(
                self.version, properties=self.version.properties | properties
            ),
        )


class Table:
    """A table snapshot, taken when opened and advanced by each version published through this instance.

    Args:
        month_column: ``report_period`` or a date column. If set, a table larger than
            ``partition_above`` bytes is partitioned by month, so a change can rewrite only the affected months.
        partition_above: None disables month and bucket partitioning at any size, preserving the input row order.
        split_by: A low-cardinality column whose values are written to separate subfolders.
        bucket_by: Key columns to hash-partition by, for a table without a month column.
        gather: Shuffle new rows by month or bucket to minimize the file count. Otherwise each task writes
            a file per month, which suits rows that are too wide to be worth a shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        month_column: str | None = None,
        partition_above: int | None = PARTITION_ABOVE_BYTES,
        split_by: str | None = None,
        bucket_by: Sequence[str] = (),
        gather: bool = True,
    ):
        self.spark = spark
        self.schema = schema
        self._folder = Folder(spark, path)
        self._month_column = month_column
        self._partition_above = partition_above
        self._split_by = split_by
        self._bucket_by = list(bucket_by)
        self._gather = gather
        self._part = _BUCKET_COLUMN if bucket_by else _PERIOD_COLUMN
        self._own_writes: list[OwnedFolder] = []
        self._move_to(latest_version(self._folder))

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self | None:
        """Open a table with its published layout, or return None if there is no table at the path."""
        if not (layout := latest_version(Folder(spark, path)).layout):
            return None
        return cls(
            spark, path, **layout | {"schema": StructType.fromJson(layout["schema"])}
        )

    @property
    def version(self) -> int:
        """The number of versions published so far."""
        return self._head.number

    @property
    def exists(self) -> bool:
        """Whether the table has been created."""
        return self.version > 0

    @property
    def partitioned(self) -> bool:
        """Whether the table is currently partitioned by month or bucket."""
        return self._head.partitioned

    @property
    def properties(self) -> dict[str, Any]:
        """The metadata published with the data. Each property persists until it is overwritten."""
        return self._head.properties

    @property
    def folders(self) -> list[str]:
        """The Parquet folders that make up the table, for external readers."""
        return [self._locate(name) for name in self._head.folders]

    def at(self, version: int | PendingVersion) -> Self:
        """Return a snapshot of the table at an earlier version (time travel) or at a pending version."""
        snapshot = copy(self)
        snapshot._move_to(
            version.version
            if isinstance(version, PendingVersion)
            else read_version(self._folder, version)
        )
        return snapshot

    def scan(self) -> DataFrame:
        """Read all rows, including ``report_period`` if available; filtering on it prunes partitions."""
        return self._rows_with_parts().drop(_BUCKET_COLUMN)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions (periods or buckets), or the whole table, with the declared schema."""
        df = self._rows_with_parts()
        df = df if partitions is None else df.where(in_periods(partitions, self._part))
        return df if self._part in self.schema.names else df.drop(self._part)

    def parts_touched(self) -> Column:
        """Return an aggregate expression that collects the distinct partition values (periods or buckets)."""
        return distinct_periods(self._part_of_row())

    def create(self, **properties: Any) -> None:
        """Create an empty table, truncating it if it already exists."""
        self.publish(self._draft_of([], partitioned=False), **properties)

    def replace(self, rows: DataFrame, **properties: Any) -> None:
        """Overwrite the table with the given rows."""
        self.publish(self.draft(rows), **properties)

    def append(self, rows: DataFrame, **properties: Any) -> None:
        """Append rows, then compact the table if needed."""
        new_folders, _ = self._write(rows, None, self.partitioned, measures={})
        self.publish(
            self._draft_of(self._head.folders + new_folders, self.partitioned),
            **properties,
        )
        self._tidy()

    def scope_of(self, partitions: Collection[str] | None) -> Collection[str] | None:
        """Return the scope to read and rewrite to change the given partitions; None means the whole table."""
        return partitions if self.partitioned else None

    def draft(
        self,
        rows: DataFrame,
        scope: Collection[str] | None = None,
        unchanged_df: DataFrame | None = None,
        /,
        **measures: Column,
    ) -> PendingVersion:
        """Write the replacement rows for ``scope`` (see ``scope_of``) without publishing them.

        ``unchanged_df`` holds additional rows, read directly from the table, that are rewritten
        without a shuffle. ``measures`` are aggregates over both inputs, computed during the write.
        """
        if scope is None:
            retained_folders = []
            partitioned = self._is_large(rows)
        elif self.partitioned:
            retained_folders = [
                name
                for name in self._head.folders
                if _parse_partition_value(name) not in scope
            ]
            partitioned = True
        else:
            raise ValueError(f"{self._folder.uri} is stored in one piece")
        new_folders, metrics = self._write(rows, unchanged_df, partitioned, measures)
        return replace(
            self._draft_of(retained_folders + new_folders, partitioned), totals=metrics
        )

    def draft_adoption(self, source: "Table | str") -> PendingVersion:
        """Prepare a first version as a shallow clone of a table or Parquet path. No files are copied or modified."""
        if self.exists:
            raise FileExistsError(f"{self._folder.uri} is a table already")
        if isinstance(source, Table):
            return self._draft_of(source.folders, source.partitioned)
        return self._draft_of([Folder(self.spark, source).uri], partitioned=False)

    def publish(self, pending_version: PendingVersion, **properties: Any) -> None:
        """Commit a pending version, raising ``ConcurrentWriteError`` if another was published first."""
        version = pending_version.with_properties(**properties).version
        write_version(self._folder, version)
        self._move_to(version)
        logger.info(
            "published version %d of %s %s",
            version.number,
            self._folder.uri,
            pending_version.totals or "",
        )

    def unused_folders(self, keep_versions: int) -> list[str]:
        """List the data folders not referenced by the last ``keep_versions`` versions, without deleting them."""
        retained_versions = range(
            max(self.version - keep_versions, 0) + 1, self.version + 1
        )
        referenced = {
            name
            for number in retained_versions
            for name in read_version(self._folder, number).folders
        }
        unreferenced = []
        for write_folder in self._folder.names():
            if write_folder.startswith("write=") and write_folder not in referenced:
                partition_folders = set(self._parts_of(write_folder))
                unreferenced += (
                    sorted(partition_folders - referenced)
                    if partition_folders & referenced
                    else [write_folder]
                )
        return [self._locate(name) for name in unreferenced]

    def forget_replaced_writes(self) -> None:
        """Delete the folders written by this instance that the current version does not reference."""
        for write_folder in self._own_writes:
            if not any(folder.startswith(write_folder.uri) for folder in self.folders):
                write_folder.remove()

    def _move_to(self, version: Version) -> None:
        self._head = version
        self._rows: DataFrame | None = None

    def _draft_of(self, folders: list[str], partitioned: bool) -> PendingVersion:
        layout = {
            "schema": self.schema.jsonValue(),
            "month_column": self._month_column,
            "split_by": self._split_by,
            "bucket_by": self._bucket_by,
        }
        return PendingVersion(
            Version(self.version + 1, folders, partitioned, layout, self.properties)
        )

    def _rows_with_parts(self) -> DataFrame:
        # File listing is slow for a large table, so build the DataFrame only once per version.
        if self._rows is None:
            self._rows = self._open_files()
        return self._rows

    def _open_files(self) -> DataFrame:
        if not self.folders:
            return self._with_part(create_empty_df(self.spark, self.schema))
        if not self.partitioned:
            return self._with_part(
                self.spark.read.schema(self.schema).parquet(*self.folders)
            )
        # Shallow-cloned folders are under another table's root, so they need their own basePath.
        schema = self._schema_with_part()
        folders_by_root = defaultdict(list)
        for folder in self.folders:
            folders_by_root[folder.rpartition("/write=")[0]].append(folder)
        dfs = (
            self.spark.read.schema(schema)
            .option("basePath", root)
            .parquet(*folders_by_root[root])
            for root in folders_by_root
        )
        return union_all(df.select(*schema.names) for df in dfs)

    def _write(
        self,
        rows: DataFrame,
        unchanged_df: DataFrame | None,
        partitioned: bool,
        measures: Mapping[str, Column],
    ) -> tuple[list[str], dict[str, Any]]:
        # Use a Hive-style partition name so that Spark reads partitions from several writes as one table.
        target = OwnedFolder(self.spark, self._folder.uri, f"write=v{self.version + 1}")
        self._own_writes.append(target)
        schema = self.schema
        partition_columns = [self._split_by] if self._split_by else []
        if partitioned:
            rows = self._with_part(rows)
            # Rebalancing coalesces small partitions into few files and splits large ones across tasks.
            rows = (
                rows.hint("rebalance", self._part)
                if self._gather or is_broadcastable(rows)
                else rows
            )
            schema, partition_columns = self._schema_with_part(), [
                self._part,
                *partition_columns,
            ]
        if unchanged_df is not None:
            rows = rows.unionByName(
                self._with_part(unchanged_df), allowMissingColumns=True
            )

        def write_parquet(observed_df: DataFrame) -> None:
            # Spark reads the setting at planning time and again at write time. No other thread may reset it in between.
            with (
                configured_jointly(observed_df.sparkSession, _UNSORTED_WRITE_SETTINGS)
                if partition_columns
                else nullcontext()
            ):
                conform_to_schema(observed_df, schema).write.parquet(
                    target.uri, partitionBy=partition_columns, compression=COMPRESSION
                )

        metrics = write_with_metrics(rows, write_parquet, measures)
        write_folder = target.uri.rpartition("/")[2]
        return self._parts_of(write_folder) if partitioned else [write_folder], metrics

    def _tidy(self) -> None:
        """Compact the small files left by repeated appends, and partition the table once it is large."""
        if self.partitioned:
            folder_counts = Counter(map(_parse_partition_value, self._head.folders))
            if fragmented_partitions := [
                partition
                for partition, count in folder_counts.items()
                if count > _MAX_FOLDERS
            ]:
                df = self._with_part(self.read(fragmented_partitions))
                self.publish(
                    self.draft(
                        df if self._gather else df.hint("rebalance", self._part),
                        fragmented_partitions,
                    )
                )
        elif len(self.folders) > _MAX_FOLDERS or self._is_large(self.read()):
            self.replace(self.read().hint("rebalance"))

    def _is_large(self, rows: DataFrame) -> bool:
        if self._partition_above is None or not (self._month_column or self._bucket_by):
            return False
        return input_bytes(rows) >= self._partition_above

    def _parts_of(self, write_folder: str) -> list[str]:
        return [
            f"{write_folder}/{name}"
            for name in self._folder.names(write_folder)
            if name.startswith(f"{self._part}=")
        ]

    def _part_of_row(self) -> Column:
        if self._bucket_by:
            key_columns = (
                col(name).cast(self.schema[name].dataType) for name in self._bucket_by
            )
            return pmod(F.hash(*key_columns), lit(_KEY_BUCKETS)).cast(TEXT)
        return (
            col(_PERIOD_COLUMN)
            if self._month_column == _PERIOD_COLUMN
            else to_period(self._month_column)
        )

    def _with_part(self, rows: DataFrame) -> DataFrame:
        return (
            rows.withColumn(self._part, self._part_of_row())
            if self._month_column or self._bucket_by
            else rows
        )

    def _schema_with_part(self) -> StructType:
        if self._part in self.schema.names:
            return self.schema
        return StructType([*self.schema, StructField(self._part, TEXT)])

    def _locate(self, name: str) -> str:
        """Return a folder's full URI. Shallow-cloned folders are external and already stored as full URIs."""
        return name if ":/" in name else f"{self._folder.uri}/{name}"


def _parse_partition_value(folder: str) -> str:
    value = unquote(folder.rpartition("=")[2])
    return UNDATED_PERIOD if value == _NULL_PARTITION else value


def publish(
    rows: DataFrame, name: str, folder: str | None, by_month: bool = False
) -> DataFrame:
    """Overwrite the table ``name`` in ``folder`` (a scratch folder if None) and read it back."""
    spark = rows.sparkSession
    path = f"{folder or new_scratch_path(spark, 'output')}/{name}"
    table = Table(
        spark,
        path,
        rows.schema,
        _PERIOD_COLUMN if by_month else None,
        partition_above=0,
        gather=False,
    )
    table.replace(rows)
    return table.read()
