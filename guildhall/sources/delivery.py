"""Schemas, join definitions and readers for the eight raw tables of the four order sources."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from guildhall.operators.constraints import validate_schema
from guildhall.operators.frames import conform_to_schema
from guildhall.schemas import (
    CRAFTSMAN_COLUMNS,
    CUSTOMER_COLUMNS,
    LONG,
    ORDER_COLUMNS,
    PRODUCT_COLUMNS,
    STAGED_ORDER_SCHEMA,
    layout,
)

SOURCE_SCHEMAS = {
    "src1_orders_wide": STAGED_ORDER_SCHEMA,
    "src2_masters_products": layout(**CRAFTSMAN_COLUMNS, **PRODUCT_COLUMNS),
    "src2_orders_customers": layout(
        **ORDER_COLUMNS, craftsman_id=LONG, product_id=LONG, **CUSTOMER_COLUMNS
    ),
    "src3_orders": layout(
        **ORDER_COLUMNS, craftsman_id=LONG, **PRODUCT_COLUMNS, customer_id=LONG
    ),
    "src3_craftsmen": layout(**CRAFTSMAN_COLUMNS),
    "src3_customers": layout(**CUSTOMER_COLUMNS),
    "ext_products_orders": layout(
        **ORDER_COLUMNS, **CRAFTSMAN_COLUMNS, **PRODUCT_COLUMNS, customer_id=LONG
    ),
    "ext_customers": layout(**CUSTOMER_COLUMNS),
}


@dataclass(frozen=True)
class SourceJoin:
    """A lookup join for a source's orders: ``on`` holds the join keys, ``partner`` the entity name."""

    table: str
    on: tuple[str, ...]
    partner: str
    unique_ids: bool


@dataclass(frozen=True)
class Source:
    """A source system: its order table, its lookup joins, and the table holding its customers."""

    name: str
    orders: str
    customers: str
    links: tuple[SourceJoin, ...] = ()


SRC1 = Source("src1", orders="src1_orders_wide", customers="src1_orders_wide")
SRC2 = Source(
    "src2",
    orders="src2_orders_customers",
    customers="src2_orders_customers",
    links=(
        SourceJoin(
            "src2_masters_products", ("product_id", "craftsman_id"), "listing", False
        ),
    ),
)
SRC3 = Source(
    "src3",
    orders="src3_orders",
    customers="src3_customers",
    links=(
        SourceJoin("src3_craftsmen", ("craftsman_id",), "craftsman", True),
        SourceJoin("src3_customers", ("customer_id",), "customer", True),
    ),
)
EXTERNAL = Source(
    "ext",
    orders="ext_products_orders",
    customers="ext_customers",
    links=(SourceJoin("ext_customers", ("customer_id",), "customer", False),),
)
SOURCES = (SRC1, SRC2, SRC3, EXTERNAL)


def read_validated_parquet(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read Parquet files and validate them against the expected schema.

    Reading with an explicit schema alone would return nulls for a renamed column, and a load would
    then overwrite stored values with them.
    """
    df = spark.read.parquet(path, mergeSchema=True)
    validate_schema(df, schema, path)
    return conform_to_schema(df, schema)


class Delivery:
    """An extract from one or more sources. ``delivery[name]`` lazily loads a raw table."""

    def __init__(
        self,
        load_table: Callable[[str], DataFrame],
        sources: Sequence[Source] = SOURCES,
    ):
        self._open = cache(load_table)
        self.sources = tuple(sources)

    def __getitem__(self, table: str) -> DataFrame:
        return self._open(table)

    @property
    def spark(self) -> SparkSession:
        """The Spark session used to read the tables."""
        return self[self.sources[0].orders].sparkSession

    def only(self, *sources: Source) -> Self:
        """Return the same extract, restricted to the given sources."""
        return type(self)(self._open, sources)

    @classmethod
    def from_folder(cls, spark: SparkSession, base_path: str) -> Self:
        """Create a delivery from ``<table>.parquet`` files or directories. Schema mismatches fail on access."""
        return cls(
            lambda name: read_validated_parquet(
                spark, f"{base_path}/{name}.parquet", SOURCE_SCHEMAS[name]
            )
        )

    @classmethod
    def from_catalog(
        cls, spark: SparkSession, name_overrides: Mapping[str, str] | None = None
    ) -> Self:
        """Create a delivery from catalog tables or views; ``name_overrides`` maps raw to catalog names."""
        name_overrides = name_overrides or {}
        return cls(
            lambda name: conform_to_schema(
                spark.table(name_overrides.get(name, name)), SOURCE_SCHEMAS[name]
            )
        )
