"""Read the star schema, joining facts to only the dimension columns a job needs."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    lit,
)

from guildhall.functions.dates import (
    completion_days,
    in_periods,
    start_of_day,
    order_period,
    timestamp_literal,
)
from guildhall.operators.frames import conform_to_schema
from guildhall.operators.joins import Lookup, join, join_lookups
from guildhall.operators.prefilter import prefilter_lookup
from guildhall.operators.sizing import needs_large_shuffle
from guildhall.operators.skew import HotKeys
from guildhall.schemas import (
    CRAFTSMAN,
    CUSTOMER,
    DIMENSIONS,
    ENTITIES,
    FACT,
    PRODUCT,
    STAGED_ORDER_SCHEMA,
    Entity,
)
from guildhall.storage.scratch import materialize
from guildhall.storage.table import Table, publish

DIMENSION_TIMESTAMP_COLUMNS = tuple(dimension.stamp for dimension in DIMENSIONS)

# The product join clusters orders by product. Joining craftsmen next preserves most of that clustering,
# so the product columns compress well. Joining customers next would lose it.
_JOIN_CYCLE = (PRODUCT, CRAFTSMAN, CUSTOMER)

_SHUFFLE_KEYS = (
    *([dimension.id] for dimension in DIMENSIONS),
    *([dimension.id, "report_period"] for dimension in (CUSTOMER, CRAFTSMAN)),
)


def latest_dimension_timestamp() -> Column:
    """Return the latest load timestamp across an order's three dimension rows."""
    return greatest(*DIMENSION_TIMESTAMP_COLUMNS)


def latest_load_timestamp() -> Column:
    """Return the latest load timestamp across an order's fact row and three dimension rows."""
    return greatest("load_dttm", *DIMENSION_TIMESTAMP_COLUMNS)


def read_table(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Read a table from a warehouse directory, falling back to a plain ``<table>.parquet`` there.

    Facts include their ``report_period``.
    """
    if table := Table.open(spark, f"{data_dir}/{entity.table}"):
        return table.scan().drop("load_no")
    df = spark.read.schema(entity.schema).parquet(f"{data_dir}/{entity.table}.parquet")
    return df.withColumn("report_period", order_period()) if entity is FACT else df


def read_dimensions(spark: SparkSession, data_dir: str) -> dict[Entity, DataFrame]:
    """Read the three dimension tables from a directory."""
    return {
        dimension: read_table(spark, data_dir, dimension) for dimension in DIMENSIONS
    }


def merged_ids_name(dimension: Entity) -> str:
    """Return the name of the table that maps ids removed by deduplication to the surviving ids."""
    return f"merged_{dimension.name}_ids"


@dataclass(frozen=True)
class Star:
    """A fact table and its dimensions. An *order* is a fact with a matching row in all three dimensions.

    ``hot_keys`` holds the fact table's skewed keys; a filtered star shares them with its parent.
    ``retired`` holds, per dimension, the ids removed by deduplication, with that run's ``load_dttm``.
    """

    facts: DataFrame
    dimensions: Mapping[Entity, DataFrame]
    hot_keys: HotKeys
    retired: Mapping[Entity, DataFrame] = field(default_factory=dict)

    @classmethod
    def of(cls, facts: DataFrame, dimensions: Mapping[Entity, DataFrame]) -> Self:
        """Create a star from the given tables. The facts must have a ``report_period`` column."""
        return cls(facts, dimensions, HotKeys(facts, _SHUFFLE_KEYS))

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Self:
        """Read the fact and dimension tables, and any retired id mappings, from a directory."""
        id_maps = {
            d: Table.open(spark, f"{data_dir}/{merged_ids_name(d)}") for d in DIMENSIONS
        }
        retired = {
            dimension: table.read() for dimension, table in id_maps.items() if table
        }
        return replace(
            cls.of(read_table(spark, data_dir, FACT), read_dimensions(spark, data_dir)),
            retired=retired,
        )

    @classmethod
    def from_catalog(cls, spark: SparkSession, schema: str) -> Self:
        """Read the fact and dimension tables, and any retired id mappings, from a session catalog schema."""
        tables = {
            entity: conform_to_schema(
                spark.table(f"{schema}.{entity.table}"), entity.schema
            )
            for entity in ENTITIES
        }
        id_maps = {
            dimension: f"{schema}.{merged_ids_name(dimension)}"
            for dimension in DIMENSIONS
        }
        retired = {
            d: spark.table(name)
            for d, name in id_maps.items()
            if spark.catalog.tableExists(name)
        }
        return replace(
            cls.of(
                tables.pop(FACT).withColumn("report_period", order_period()), tables
            ),
            retired=retired,
        )

    def where(self, condition: Column) -> Self:
        """Filter the facts by a condition."""
        return replace(self, facts=self.facts.where(condition))

    def dated(self) -> Self:
        """Filter to facts with a non-null creation date."""
        return self.where(isnotnull("order_created_date"))

    def facts_until(self, cutoff_date: date) -> Self:
        """Filter to facts loaded by the start of ``cutoff_date``, keeping the current dimensions."""
        return self.where(
            col("load_dttm") <= timestamp_literal(start_of_day(cutoff_date))
        )

    def before(self, cutoff_date: date) -> Self:
        """Filter the facts and all dimensions to rows last loaded before ``cutoff_date``."""
        is_before_cutoff = col("load_dttm") < timestamp_literal(
            start_of_day(cutoff_date)
        )
        dimensions = {
            entity: df.where(is_before_cutoff) for entity, df in self.dimensions.items()
        }
        return replace(self.where(is_before_cutoff), dimensions=dimensions)

    def months(self, periods: Collection[str]) -> Self:
        """Filter the facts to the given periods. Hot key detection also scans only those periods."""
        facts = self.facts.where(in_periods(periods))
        return replace(self, facts=facts, hot_keys=HotKeys(facts, _SHUFFLE_KEYS))

    def focused_on(self, facts: DataFrame) -> Self:
        """Materialize a small set of facts as a star, prefiltering the dimensions to rows that may match."""
        facts = materialize(facts)
        dimensions = {
            entity: prefilter_lookup(df, facts, [entity.id])
            for entity, df in self.dimensions.items()
        }
        return replace(self.of(facts, dimensions), retired=self.retired)

    def split_hot(self, key: Sequence[str]) -> tuple[Self, Self | None]:
        """Split into non-skewed and skewed stars by ``key``. The second is None if there are no hot keys.

        All facts for a non-skewed key fit comfortably in one task. If the key is a dimension's id,
        the skewed star keeps only the matching rows of that dimension.
        """
        hot_keys = self.hot_keys.of(key)
        if hot_keys is None:
            return self, None
        non_skewed = join(self.facts, hot_keys, key, "left_anti", nulls_match=True)
        skewed = join(self.facts, hot_keys, key, "left_semi", nulls_match=True)
        hot_dims = {
            d: df.join(hot_keys, d.id, "left_semi")
            for d, df in self.dimensions.items()
            if [d.id] == list(key)
        }
        return replace(self, facts=non_skewed), replace(
            self, facts=skewed, dimensions={**self.dimensions, **hot_dims}
        )

    def facts_with(self, *lookups: Lookup) -> DataFrame:
        """Join the facts to lookup tables keyed by fact columns."""
        # Join broadcast tables last so their columns are not shuffled by the other joins.
        ordered = sorted(
            lookups,
            key=lambda lookup: not needs_large_shuffle(self.facts, lookup.table),
        )
        return join_lookups(
            self.facts, *ordered, spread=[FACT.id], hot_keys=self.hot_keys
        )

    def orders(self, *columns: str, unchecked: Entity | None = None) -> DataFrame:
        """Return the orders with all fact columns and the requested dimension columns and load timestamps.

        The ``unchecked`` dimension is skipped; the caller joins it after aggregating.
        """
        start = _JOIN_CYCLE.index(unchecked) if unchecked else 0
        join_order = (
            d for d in _JOIN_CYCLE[start:] + _JOIN_CYCLE[:start] if d is not unchecked
        )
        return self.facts_with(
            *(Lookup(self.dimension(d, columns), [d.id]) for d in join_order)
        )

    def linked_to(self, *dimensions: Entity) -> Self:
        """Apply the equivalent of inner joins to the given dimensions, without adding their columns.

        For a large dimension, only distinct ids are shuffled, to find the missing or duplicated ones.
        A healthy warehouse has few of these, so Spark broadcasts them for the join to the facts.
        """
        star = self
        for dimension in dimensions:
            members = self.dimension(dimension)
            key = [dimension.id]
            if not needs_large_shuffle(self.facts, members):
                star = replace(star, facts=star.facts.join(members, key))
                continue
            ids = self.facts.select(*key, lit(0).alias("_rows")).union(
                members.select(*key, lit(1))
            )
            invalid_ids = materialize(
                ids.groupBy(*key).agg(F.sum("_rows").alias("_rows")).where("_rows != 1")
            )
            joined = star.where(isnotnull(dimension.id)).facts_with(
                Lookup(invalid_ids, key, "left")
            )
            matches = explode(
                array_repeat(lit(0), coalesce("_rows", lit(1)).cast("int"))
            )
            star = replace(
                star, facts=joined.withColumn("_match", matches).drop("_rows", "_match")
            )
        return star

    def totals_per(
        self,
        dimension: Entity,
        *measures: Column,
        by: Sequence[Column | str] = (),
        columns: Sequence[str] = (),
    ) -> DataFrame:
        """Aggregate the orders by a dimension's id and the ``by`` columns.

        That dimension is joined after aggregating, which reduces hot keys to a few rows and avoids
        shuffling its ``columns`` with the facts. The other dimensions' columns are available to the measures.
        """
        totals = (
            self.orders(*columns, unchecked=dimension)
            .groupBy(dimension.id, *by)
            .agg(*measures)
        )
        return totals.join(self.dimension(dimension, columns), dimension.id)

    def dimension(self, entity: Entity, columns: Collection[str] = ()) -> DataFrame:
        """Select a dimension's id and any of ``columns`` it has, which may include its load timestamp (``stamp``)."""
        selected_columns = [
            name for name in (*entity.columns, entity.stamp) if name in columns
        ]
        df = self.dimensions[entity].withColumnRenamed("load_dttm", entity.stamp)
        return df.select(entity.id, *selected_columns)


def read_facts_with_products(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Inner join facts to products, adding the given product columns. Other foreign keys are not checked."""
    products = Lookup(
        read_table(spark, data_dir, PRODUCT).select(PRODUCT.id, *columns), [PRODUCT.id]
    )
    return join_lookups(read_table(spark, data_dir, FACT), products, spread=[FACT.id])


def denormalize_orders(star: Star) -> DataFrame:
    """Return every order with all dimension attributes, its duration and its latest load timestamp."""
    return star.orders(*STAGED_ORDER_SCHEMA.names, *DIMENSION_TIMESTAMP_COLUMNS).select(
        *STAGED_ORDER_SCHEMA.names,
        "report_period",
        completion_days().alias("diff_order_date"),
        latest_load_timestamp().alias("last_load_dttm"),
    )


def order_star_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the warehouse as one denormalized table, partitioned by month, for reporting without joins.

    The table has one row per fact that matches all three dimensions, with its ``report_period``, its
    days to completion (``diff_order_date``) and the latest of its fact and dimension load timestamps.
    """
    return publish(
        denormalize_orders(Star.read(spark, data_dir)),
        "order_star",
        output_dir,
        by_month=True,
    )
