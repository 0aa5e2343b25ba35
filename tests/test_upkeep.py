"""Tests for repair, erasure, publication and the nightly pipeline, with hand-computed expected results."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit, raise_error

from guildhall.cli import main
from guildhall.marts.reports import CUSTOMER_REPORT
from guildhall.marts.store import ReportMart
from guildhall.plans.erasure import customer_data_erasure
from guildhall.plans.nightly import nightly_load_and_all_reports
from guildhall.plans.publication import Publisher
from guildhall.plans.refresh import craftsman_report_refresh, customer_report_refresh
from guildhall.plans.repairs import (
    missing_dimension_repair,
    report_refresh_after_cleanup,
)
from guildhall.schemas import CUSTOMER, PRODUCT
from guildhall.warehouse.cleanup import customer_twin_merge, duplicate_fact_cleanup
from guildhall.warehouse.history import customer_dimension_history, versions
from guildhall.warehouse.star import Star
from guildhall.warehouse.store import Warehouse
from tests.support import (
    OLD_LOAD_TIME,
    craftsman,
    customer,
    make_fact,
    order,
    product,
    values,
    write_tables,
)


@pytest.fixture
def folders(tmp_path):
    """Return a factory that writes input tables (default: one row per dimension) and returns input and output paths."""

    def make_dirs(**tables):
        default_dims = {
            "d_customer": [customer(1)],
            "d_craftsman": [craftsman(1)],
            "d_product": [product(1)],
        }
        return write_tables(tmp_path / "in", **default_dims | tables), str(
            tmp_path / "out"
        )

    return make_dirs


def test_nightly_load_refreshes_all_four_reports(spark, folders):
    orders = [
        order(1, completed="2024-01-12"),
        order(2, customer_name="new", customer_address=None),
    ]
    assert values(
        nightly_load_and_all_reports(
            spark, *folders(f_order=[make_fact(1)], src1_orders_wide=orders)
        )
    ) == [
        ("category", "2024-01", 1, 2, None, Decimal(20)),
        ("craftsman", "2024-01", 1, 2, 1, Decimal(18)),
        ("customer", "2024-01", 1, 1, 1, Decimal(9)),
        ("month", "2024-01", 1, 2, 1, Decimal(20)),
    ]


def test_separate_cleanup_and_refresh_jobs_do_not_double_count_orders(spark, folders):
    facts = [
        make_fact(1),
        make_fact(2, customer_id=2),
        make_fact(3, "2024-01-11", customer_id=2),
    ]
    input_dir, warehouse_dir = folders(
        d_customer=[customer(1), customer(1, customer_id=2)], f_order=facts
    )
    Warehouse(spark, warehouse_dir).adopt(input_dir)
    for job in (
        customer_report_refresh,
        craftsman_report_refresh,
        customer_twin_merge,
        duplicate_fact_cleanup,
    ):
        job(spark, warehouse_dir, warehouse_dir)
    assert values(
        customer_report_refresh(spark, warehouse_dir, warehouse_dir),
        "customer_id",
        "count_order",
    ) == [(1, 2)]
    assert values(
        craftsman_report_refresh(spark, warehouse_dir, warehouse_dir),
        "craftsman_id",
        "count_order",
    ) == [(1, 2)]


def test_cleanup_removes_merged_duplicates_and_releases_quarantined_month(
    spark, folders
):
    input_dir, output_dir = folders(
        d_customer=[
            customer(1, customer_address=None),
            customer(1, customer_id=2, customer_address="newer"),
        ],
        d_craftsman=[craftsman(1), craftsman(1, craftsman_id=5)],
        f_order=[
            make_fact(1),
            make_fact(2, completed="2024-01-11", customer_id=2, craftsman_id=5),
            make_fact(3, "2024-02-01"),
        ],
    )
    assert values(report_refresh_after_cleanup(spark, input_dir, output_dir)) == [
        (mart, 1, period, address, 1, done_count, Decimal(9), "toys")
        for mart, address in [("craftsman", "1 Test Street"), ("customer", "newer")]
        for period, done_count in [("2024-01", 1), ("2024-02", 0)]
    ]
    assert values(ReportMart(spark, output_dir, CUSTOMER_REPORT).quarantine()) == []


def test_placeholder_dimension_rows_restore_orphaned_orders_idempotently(
    spark, folders
):
    input_dir, output_dir = folders(
        f_order=[make_fact(1), make_fact(2, product_id=7), make_fact(3, customer_id=8)]
    )
    expected = [
        ("craftsman", 1, "2024-01", 3, 2, Decimal(18)),
        ("customer", 1, "2024-01", 2, 1, Decimal(9)),
    ]
    assert [
        values(missing_dimension_repair(spark, input_dir, output_dir)) for _ in range(2)
    ] == [expected] * 2
    products_df = Warehouse(spark, output_dir)[PRODUCT].read()
    assert values(products_df, "product_id", "product_name") == [
        (1, "product 1"),
        (7, None),
    ]
    assert values(
        ReportMart(spark, output_dir, CUSTOMER_REPORT).quarantine(), "customer_id"
    ) == [(8,)]


def test_erased_values_are_absent_from_all_output_files(spark, folders):
    customers = [customer(1), customer(2, customer_address=None), customer(3)]
    customers += [customer(4, load_dttm=datetime(2022, 1, 1))]
    facts = [
        make_fact(1, "2022-12-31"),
        make_fact(2, "2022-05-05", customer_id=2),
        make_fact(3, "2023-01-01", customer_id=3),
    ]
    input_dir, output_dir = folders(d_customer=customers, f_order=facts)
    columns = (
        "customer_id",
        "customer_address",
        "customer_birthday",
        "count_order",
        "erased",
    )
    first_run, second_run = (
        values(customer_data_erasure(spark, input_dir, output_dir), *columns)
        for _ in range(2)
    )
    assert (
        first_run
        == second_run
        == [
            (1, "erased-1", date(1900, 1, 1), None, True),
            (1, "erased-1", date(1900, 1, 1), 1, True),
            (2, None, date(1900, 1, 1), None, True),
            (3, "3 Test Street", date(1980, 1, 1), None, False),
            (3, "3 Test Street", date(1980, 1, 1), 1, False),
            (4, "erased-4", date(1900, 1, 1), None, True),
        ]
    )
    stored_rows = [
        row
        for path in Path(output_dir).rglob("*.parquet")
        for row in pq.ParquetFile(path).read().to_pylist()
    ]
    assert {row.get("customer_name") for row in stored_rows} == {
        None,
        "erased-1",
        "erased-2",
        "customer 3",
        "erased-4",
    }


def test_history_tracks_address_changes_and_erasure_covers_all_versions(
    spark, folders, tmp_path
):
    input_dir, warehouse_dir = folders(f_order=[make_fact(1, "2022-01-01")])
    main(["init", warehouse_dir, "--adopt", input_dir])
    load_times = [datetime(2025, 1, day) for day in (1, 2, 3)]
    for load_time, address in zip(load_times, ["moved", "moved", "1 Test Street"]):
        batch_dir = write_tables(
            tmp_path / str(load_time.day),
            src1_orders_wide=[order(1, customer_address=address)],
        )
        history_df = customer_dimension_history(
            spark, batch_dir, warehouse_dir, load_time
        )
    assert values(
        history_df, "version", "customer_address", "valid_from", "valid_to"
    ) == [
        (1, "1 Test Street", OLD_LOAD_TIME, load_times[0]),
        (2, "moved", load_times[0], load_times[2]),
        (3, "1 Test Street", load_times[2], None),
    ]
    main(["history", warehouse_dir])
    main(["erase", warehouse_dir, "--inactive-since", "2023-01-01"])
    assert (
        values(versions(Warehouse(spark, warehouse_dir), CUSTOMER), "customer_address")
        == [("erased-1",)] * 3
    )


def test_catalog_names_resolve_to_latest_successful_publication(
    spark, folders, tmp_path
):
    input_dir, warehouse_dir = folders(
        f_order=[make_fact(1), make_fact(2, product_id=7)]
    )
    publish_args = [
        "publish",
        warehouse_dir,
        str(tmp_path / "it's published"),
        "--schema",
        "shop",
        "--reports",
        "customer",
    ]
    query = """
        SELECT r.count_order, s.count_order
        FROM shop.customer_report_datamart r JOIN shop.sales_summary_by_month s USING (report_period)
    """
    main(["init", warehouse_dir, "--adopt", input_dir])
    main(["refresh", warehouse_dir, "--date", "2024-02-01", "--reports", "customer"])
    main(publish_args)
    assert values(spark.sql(query)) == [(1, 1)]

    main(
        ["repair", warehouse_dir, "--load-time", "2024-03-01", "--reports", "customer"]
    )
    main(publish_args)
    failing_star = Star.read(spark, input_dir).where(
        raise_error(lit("made up for the test")).cast("boolean")
    )
    with pytest.raises(SparkRuntimeException):
        Publisher(spark, "shop", publish_args[2]).publish_warehouse(failing_star)
    assert values(spark.sql(query)) == values(spark.newSession().sql(query)) == [(2, 2)]
    assert spark.table("shop.d_product").count() == 2
    assert not any(
        table.isTemporary for table in spark.newSession().catalog.listTables("shop")
    )
