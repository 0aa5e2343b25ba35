"""Publish the warehouse and its reports as plain Parquet tables in the Spark catalog.

Each publication writes a table to a new folder before updating its catalog location. Readers
therefore never see a partially written table, and other tools can read it without this library.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull
from pyspark.sql.types import IntegerType

from guildhall.defaults import RUN_DATE, WATERMARK
from guildhall.marts.reports import REPORTS
from guildhall.marts.store import ReportMart
from guildhall.marts.summaries import build_sales_summaries
from guildhall.operators.constraints import validate_schema
from guildhall.operators.frames import conform_to_schema, create_local_df, union_all
from guildhall.plans.refresh import rebuild_report
from guildhall.schemas import ENTITIES, FACT, LONG, TEXT, layout
from guildhall.session import run_concurrently
from guildhall.storage.files import Folder, OwnedFolder
from guildhall.storage.scratch import COMPRESSION, scratch_scope, get_checkpoint_dir
from guildhall.warehouse.star import Star, merged_ids_name

BY_MONTH = "sales_summary_by_month"
BY_CATEGORY = "sales_summary_by_category"

_TABLE_COUNTS_SCHEMA = layout(
    publication=IntegerType(), table_name=TEXT, row_count=LONG, count_order=LONG
)


class Publisher:
    """Publishes tables to a catalog ``schema`` and stores their data files under ``folder``."""

    def __init__(self, spark: SparkSession, schema: str, folder: str):
        self._spark = spark
        self._schema = schema
        self._folder = Folder(spark, folder).uri
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS IDENTIFIER(?) LOCATION {_quote_sql_string(self._folder)}",
            [schema],
        )

    def publish_warehouse(self, star: Star) -> None:
        """Publish the fact table, the three dimensions and any retired-id mapping tables."""
        tables = {
            e.table: conform_to_schema(df, e.schema)
            for e, df in {FACT: star.facts, **star.dimensions}.items()
        }
        self._publish(
            tables
            | {
                merged_ids_name(dimension): ids_df
                for dimension, ids_df in star.retired.items()
            }
        )

    def publish_reports(self, marts: Sequence[ReportMart]) -> None:
        """Publish the given marts as is, plus both sales summaries computed from the published warehouse."""
        star = Star.from_catalog(self._spark, self._schema)
        summaries = dict(
            zip((BY_MONTH, BY_CATEGORY), build_sales_summaries(star), strict=True)
        )
        self._publish(
            {mart.report.catalog_name: mart.rows() for mart in marts} | summaries
        )

    def _publish(self, tables: Mapping[str, DataFrame]) -> None:
        """Write all tables, and update the catalog only after every write has succeeded."""
        catalog = self._spark.catalog

        def write_table(name: str) -> str:
            if catalog.tableExists(f"{self._schema}.{name}"):
                validate_schema(
                    tables[name],
                    self._spark.table(f"{self._schema}.{name}").schema,
                    name,
                )
            location = OwnedFolder(
                self._spark, f"{self._folder}/{name}", "publication"
            ).uri
            tables[name].write.parquet(location, compression=COMPRESSION)
            return location

        locations = run_concurrently(
            self._spark, (partial(write_table, name) for name in tables)
        )
        for (name, df), location in zip(tables.items(), locations, strict=True):
            if catalog.tableExists(full_name := f"{self._schema}.{name}"):
                self._spark.sql(
                    f"ALTER TABLE IDENTIFIER(?) SET LOCATION {_quote_sql_string(location)}",
                    [full_name],
                )
            else:
                catalog.createTable(full_name, location, "parquet", df.schema)


def warehouse_catalog_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schema: str = "dwh",
    first: date = WATERMARK,
) -> DataFrame:
    """Publish the warehouse, both marts and both summaries to the catalog twice, and return their row counts.

    Publication 1 contains the facts loaded up to ``first``, and publication 2 replaces it with all facts.
    Reports are computed from the warehouse's catalog tables. Subtotal rows are not counted. The files
    are retained in ``output_dir`` (by default, the checkpoint directory) as the catalog still references them.
    """
    publisher = Publisher(
        spark,
        schema,
        output_dir
        or OwnedFolder(spark, get_checkpoint_dir(spark), "guildhall-catalog").uri,
    )
    star, counts = Star.read(spark, data_dir), []
    for publication_number, snapshot in enumerate(
        [star.facts_until(first), star], start=1
    ):
        with scratch_scope():
            publisher.publish_warehouse(snapshot)
            catalog_star, marts = Star.from_catalog(spark, schema), [
                ReportMart.trial(spark, r) for r in REPORTS
            ]
            run_concurrently(
                spark,
                (
                    partial(rebuild_report, mart, catalog_star, RUN_DATE)
                    for mart in marts
                ),
            )
            publisher.publish_reports(marts)
        counts += [
            (publication_number, *row)
            for row in _count_published_rows(spark, schema).collect()
        ]
    return create_local_df(spark, _TABLE_COUNTS_SCHEMA, counts)


def _count_published_rows(spark: SparkSession, schema: str) -> DataFrame:
    def count_rows(name: str) -> DataFrame:
        df = spark.table(f"{schema}.{name}")
        detail_df = df.where("level = 'type'") if name == BY_CATEGORY else df
        order_count = (
            zeroifnull(F.sum("count_order"))
            if "count_order" in df.columns
            else lit(None)
        )
        return detail_df.select(lit(name), count("*"), order_count).toDF(
            *_TABLE_COUNTS_SCHEMA.names[1:]
        )

    table_names = [
        *(entity.table for entity in ENTITIES),
        *(report.catalog_name for report in REPORTS),
    ]
    return union_all(map(count_rows, [*table_names, BY_MONTH, BY_CATEGORY]))


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
