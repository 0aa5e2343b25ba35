"""Warehouse storage: table creation, access and upserts."""

from collections.abc import Sequence
from datetime import datetime
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit
from pyspark.sql.types import StructType

from guildhall.operators.frames import union_all
from guildhall.operators.merge import upsert
from guildhall.schemas import (
    DIMENSIONS,
    ENTITIES,
    FACT,
    LONG,
    TIMESTAMP,
    Entity,
    layout,
)
from guildhall.storage.files import Folder
from guildhall.storage.scratch import (
    materialize_with_metrics,
    new_scratch_path,
    scratch_scope,
)
from guildhall.storage.table import PARTITION_ABOVE_BYTES, Table
from guildhall.storage.tracked import TrackedTable
from guildhall.warehouse.star import Star, merged_ids_name, read_table


class Warehouse:
    """A folder holding the four star schema tables and their side tables. Concurrent writes are not supported.

    Index by entity to get its table, e.g. ``warehouse[CUSTOMER]``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        partition_above: int = PARTITION_ABOVE_BYTES,
    ):
        self.spark = spark
        self.folder = folder
        self._partition_above = partition_above
        self._side_tables: dict[str, Table] = {}
        self._tables = {
            entity: TrackedTable(
                spark,
                f"{folder}/{entity.table}",
                entity.schema,
                month_column=entity.month_column,
                partition_above=partition_above,
                bucket_by=() if entity.month_column else entity.key,
            )
            for entity in ENTITIES
        }

    @classmethod
    def trial(
        cls,
        spark: SparkSession,
        data_dir: str,
        entities: Sequence[Entity] = ENTITIES,
        folder: str | None = None,
    ) -> Self:
        """Return a sandbox warehouse seeded from tables in ``data_dir``, leaving the source unchanged.

        It is stored in ``folder``, or in scratch space by default. Existing tables there are kept.
        """
        warehouse = cls(spark, folder or new_scratch_path(spark, "warehouse"))
        missing = [entity for entity in entities if not warehouse[entity].exists]
        return warehouse.adopt(data_dir, missing) if missing else warehouse

    def __getitem__(self, entity: Entity) -> TrackedTable:
        return self._tables[entity]

    @property
    def exists(self) -> bool:
        """Whether all four tables exist."""
        return all(table.exists for table in self._tables.values())

    def side_table(
        self, name: str, schema: StructType, month_column: str | None = None
    ) -> Table:
        """Return an auxiliary table in the warehouse folder, caching the handle by name."""
        if name not in self._side_tables:
            path = f"{self.folder}/{name}"
            table = Table(self.spark, path, schema, month_column, self._partition_above)
            self._side_tables.setdefault(name, table)
        return self._side_tables[name]

    def merged_ids(self, dimension: Entity) -> Table:
        """Return the table that maps the ids of merged duplicates to their surviving ids."""
        schema = layout(**{dimension.id: LONG}, kept_id=LONG, load_dttm=TIMESTAMP)
        return self.side_table(merged_ids_name(dimension), schema)

    def create(self) -> Self:
        """Create an empty table for each entity that doesn't have one yet."""
        for table in self._tables.values():
            if not table.exists:
                table.create()
        return self

    def adopt(self, data_dir: str, entities: Sequence[Entity] = ENTITIES) -> Self:
        """Shallow-clone tables from another warehouse or from ``<table>.parquet``, without copying data.

        Each surrogate key sequence starts above every id ever used in the source or referenced by a
        fact, even if the fact table is not cloned. Facts may reference deleted dimension rows, and
        reusing such an id would attach their orders to an unrelated new member.
        """
        upstream = Warehouse(self.spark, data_dir)
        sources = {
            e: upstream[e] if upstream[e].exists else f"{data_dir}/{e.table}.parquet"
            for e in entities
        }
        drafts = {
            entity: self[entity].draft_adoption(source)
            for entity, source in sources.items()
        }
        dfs = [
            self[FACT].read(),
            *(self[entity].at(draft).read() for entity, draft in drafts.items()),
        ]
        if FACT not in drafts and (
            upstream[FACT].exists
            or Folder(self.spark, data_dir).has(f"{FACT.table}.parquet")
        ):
            dfs.append(read_table(self.spark, data_dir, FACT))
        sequence_columns = ["load_no", *(entity.id for entity in entities)]
        combined_df = union_all(dfs, fill_missing=True)
        max_values = combined_df.agg(
            *(greatest(F.max(c), lit(0)).alias(c) for c in sequence_columns)
        ).first()

        for entity, draft in drafts.items():
            if (
                entity in DIMENSIONS
                and upstream.merged_ids(entity).exists
                and not self.merged_ids(entity).exists
            ):
                self.merged_ids(entity).publish(
                    self.merged_ids(entity).draft_adoption(upstream.merged_ids(entity))
                )
            last_id = max(max_values[entity.id], upstream[entity].last_id)
            self[entity].publish(
                draft, last_id=last_id, last_load=max_values["load_no"]
            )
        return self

    def dimensions(self) -> dict[Entity, DataFrame]:
        """Read the current snapshot of the three dimension tables."""
        return {dimension: self[dimension].read() for dimension in DIMENSIONS}

    def star(self) -> Star:
        """Read the current snapshot of the four star schema tables."""
        return Star.read(self.spark, self.folder)

    @scratch_scope()
    def merge(
        self,
        entity: Entity,
        updates_df: DataFrame,
        load_time: datetime,
        only_changed: bool = False,
        **properties: Any,
    ) -> None:
        """Upsert one row per natural key into a table, and publish it with ``properties``.

        For a large table, only the month partitions or buckets affected by ``updates_df`` are read and
        rewritten, and only the rows that may match an update are shuffled.
        """
        table = self[entity]
        updates_df, metrics = materialize_with_metrics(
            updates_df, parts=table.parts_touched()
        )
        scope = table.scope_of(metrics["parts"])
        upserted_df, unchanged_df = upsert(
            table.read(scope),
            updates_df,
            entity,
            table.last_id,
            load_time,
            only_changed,
        )
        table.publish(table.draft_load(upserted_df, scope, unchanged_df), **properties)
