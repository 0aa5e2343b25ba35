"""Table discovery, view registration and retention helpers for a warehouse folder."""

from pyspark.sql import SparkSession

from guildhall.marts.reports import REPORTS
from guildhall.marts.store import ReportMart
from guildhall.storage.files import Folder
from guildhall.storage.table import Table


def discover_tables(spark: SparkSession, warehouse_dir: str) -> dict[str, Table]:
    """Open every published table in a folder for reading and return them by name."""
    tables = {
        name: Table.open(spark, f"{warehouse_dir}/{name}")
        for name in Folder(spark, warehouse_dir).names()
    }
    return {name: table for name, table in tables.items() if table is not None}


def register_views(spark: SparkSession, warehouse_dir: str) -> list[str]:
    """Register each table's current snapshot as a temp view and return the view names.

    A mart gets two views: the report under its own name, and ``<name>_quarantine``.
    """
    views = {
        name: table.read()
        for name, table in discover_tables(spark, warehouse_dir).items()
    }
    for report in REPORTS:
        if report.name in views:
            mart = ReportMart(spark, warehouse_dir, report)
            views |= {
                report.name: mart.rows(),
                f"{report.name}_quarantine": mart.quarantine(),
            }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return sorted(views)


def unused_folders(
    spark: SparkSession, warehouse_dir: str, keep_versions: int
) -> list[str]:
    """List the folders not referenced by any table's last ``keep_versions`` versions, for a retention job.

    In-progress writes are reported as unused, so call this only while no job is running. References
    from trial runs based on an older version of this warehouse are also ignored.
    """
    if keep_versions < 1:
        raise ValueError("the current version must be kept")
    tables = discover_tables(spark, warehouse_dir).values()
    return [path for table in tables for path in table.unused_folders(keep_versions)]
