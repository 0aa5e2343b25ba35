"""Tests for consecutive nightly runs on a warehouse and marts partitioned by month, as large tables are."""

from datetime import date, datetime

from guildhall.marts.reports import CUSTOMER_REPORT
from guildhall.marts.sql import CUSTOMER_MART, REPORT_QUARANTINE
from guildhall.marts.store import ReportMart
from guildhall.plans.nightly import run_nightly
from guildhall.plans.refresh import customer_report_refresh
from guildhall.schemas import ENTITIES, FACT
from guildhall.sources.delivery import EXTERNAL, SRC1, Delivery
from guildhall.warehouse.dimensions import customer_upsert_changed_only
from guildhall.warehouse.store import Warehouse
from tests.hostile import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    craftsman,
    customer,
    connect_duckdb,
    make_fact,
    order,
    product,
    values,
    write_tables,
)


def test_mart_matches_full_rebuild_after_each_nightly_run(spark, hostile_dir, tmp_path):
    leap_day = date(2024, 2, 29)
    leap_day_orders = [
        row
        for row in generate_edge_case_tables()[SRC1.orders]
        if row["order_created_date"] == leap_day
    ]
    runs = [
        (hostile_dir, EXTERNAL, datetime(2027, 1, 31, 3)),
        (
            write_tables(tmp_path / "in", src1_orders_wide=leap_day_orders),
            SRC1,
            datetime(2027, 2, 1),
        ),
    ]
    folder = Warehouse(spark, str(tmp_path / "warehouse")).adopt(hostile_dir).folder

    for input_folder, source, load_time in runs:
        warehouse = Warehouse(spark, folder, partition_above=0)
        mart = ReportMart(spark, folder, CUSTOMER_REPORT, partition_above=0)
        folders_before = warehouse[FACT].folders
        run_nightly(
            Delivery.from_folder(spark, input_folder).only(source),
            warehouse,
            [mart],
            load_time,
        )

        tables = {
            entity.table: warehouse[entity].read().toArrow().to_pylist()
            for entity in ENTITIES
        }
        connection = connect_duckdb(write_tables(tmp_path / source.name, **tables))
        assert_same_rows(
            mart.rows().drop("id").collect(), connection.sql(CUSTOMER_MART).fetchall()
        )
        expected_quarantine = connection.sql(REPORT_QUARANTINE)
        assert_same_rows(
            values(mart.quarantine(), *expected_quarantine.columns),
            expected_quarantine.fetchall(),
        )

    assert [
        name[-7:] for name in warehouse[FACT].folders if name not in folders_before
    ] == ["2024-02"]
    assert values(mart.log.read()) == [(1, date(2027, 1, 31)), (2, date(2027, 2, 1))]


def test_standalone_jobs_resume_from_existing_output(spark, tmp_path):
    load_metadata = {"load_dttm": datetime(2025, 1, 1)}
    output = str(tmp_path / "out")
    folder = write_tables(
        tmp_path / "in",
        d_customer=[customer(1, **load_metadata)],
        d_craftsman=[craftsman(1)],
        d_product=[product(1)],
        f_order=[make_fact(1, **load_metadata)],
        src1_orders_wide=[order(1, customer_address="moved")],
    )
    for job, first_run_actions, second_run_actions in (
        (customer_report_refresh, [("insert",)], [("keep",)]),
        (customer_upsert_changed_only, [("update",)], []),
    ):
        assert values(job(spark, folder, output), "action") == first_run_actions
        assert values(job(spark, folder, output), "action") == second_run_actions
