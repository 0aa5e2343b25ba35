"""End-to-end CLI tests covering warehouse initialization and the first nightly loads."""

from datetime import datetime
from decimal import Decimal

import pytest

from guildhall.catalog import JOBS
from guildhall.cli import main
from guildhall.marts.reports import CRAFTSMAN_REPORT, CUSTOMER_REPORT
from guildhall.marts.store import ReportMart
from guildhall.plans.load import stage_delivery
from guildhall.plans.upkeep import register_views
from guildhall.sources.delivery import Delivery
from guildhall.storage.table import Table
from guildhall.warehouse.store import Warehouse
from tests.support import (
    add_file,
    craftsman,
    customer,
    make_fact,
    order,
    product,
    values,
    write_tables,
)


@pytest.fixture
def stored(tmp_path):
    """Return a data directory whose four warehouse tables contain one order and its dimension rows."""
    dimensions = {
        "d_customer": [customer(1)],
        "d_craftsman": [craftsman(1)],
        "d_product": [product(1)],
    }
    return write_tables(tmp_path / "stored", f_order=[make_fact(1)], **dimensions)


def test_lists_every_job_with_description(capsys):
    main(["jobs"])
    listing = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in listing] == list(JOBS)


def test_rejects_invalid_warehouse_path(spark, tmp_path):
    with pytest.raises(SystemExit, match="not a warehouse"):
        main(["refresh", str(tmp_path), "--date", "2025-01-01"])


def test_refresh_fails_until_incomplete_load_is_resumed(spark, tmp_path):
    source_dir = write_tables(tmp_path / "in", src1_orders_wide=[order(1)])
    warehouse_dir = str(tmp_path / "warehouse")
    stage_delivery(
        Delivery.from_folder(spark, source_dir),
        Warehouse(spark, warehouse_dir),
        datetime(2024, 2, 1),
    )
    refresh_command = [
        "refresh",
        warehouse_dir,
        "--date",
        "2024-02-01",
        "--reports",
        "customer",
    ]
    with pytest.raises(SystemExit, match="unfinished load"):
        main(refresh_command)
    main(["resume", warehouse_dir])
    main(refresh_command)
    assert values(
        ReportMart(spark, warehouse_dir, CUSTOMER_REPORT).rows(), "count_order"
    ) == [(1,)]


def test_job_accepts_date_parameters_from_cli(spark, stored, tmp_path):
    command = ["run", "report_delta", stored, "--output", str(tmp_path)]
    for watermark, expected in (("2023-12-31", [(1,)]), ("2024-01-02", [])):
        main([*command, "--set", f"watermark={watermark}"])
        assert (
            values(Table.open(spark, f"{tmp_path}/report_delta").read(), "order_id")
            == expected
        )
    with pytest.raises(SystemExit, match="it takes: watermark"):
        main([*command, "--set", "cutoff=2024-01-01"])


def test_audit_fails_until_report_is_refreshed(spark, stored, tmp_path):
    warehouse_dir = str(tmp_path / "warehouse")
    main(["init", warehouse_dir, "--adopt", stored])
    with pytest.raises(SystemExit, match="1 rows of the customer report differ"):
        main(["audit", warehouse_dir])
    main(["refresh", warehouse_dir, "--date", "2024-02-01", "--reports", "customer"])
    main(["audit", warehouse_dir, "--reports", "customer"])
    with pytest.raises(SystemExit, match="^1 rows of the craftsman report differ"):
        main(["audit", warehouse_dir])


def test_consecutive_nightly_loads_update_reports(spark, tmp_path, capsys):
    source_dir = write_tables(tmp_path / "in", src1_orders_wide=[order(1)])
    landing_dir = str(tmp_path / "zone")
    warehouse_dir = str(tmp_path / "warehouse")
    main(["init", warehouse_dir])
    main(["land", source_dir, landing_dir, "--date", "2024-01-10"])
    main(
        [
            "nightly",
            landing_dir,
            warehouse_dir,
            "--snapshot",
            "2024-01-10",
            "--load-time",
            "2024-01-11T03:00",
        ]
    )

    add_file(source_dir, "src1_orders_wide", [order(1, completed="2024-01-11")])
    add_file(source_dir, "ext_products_orders", [order(7, "2024-01-11")])
    add_file(source_dir, "ext_customers", [customer(1)])
    main(
        [
            "nightly",
            source_dir,
            warehouse_dir,
            "--load-time",
            "2024-01-12T03:00",
            "--only-changed",
        ]
    )

    for report in (CUSTOMER_REPORT, CRAFTSMAN_REPORT):
        report_df = ReportMart(spark, warehouse_dir, report).rows()
        metrics = values(
            report_df, "count_order", "count_order_done", f"{report.owner.name}_money"
        )
        assert metrics == [(2, 1, Decimal(18))]
    capsys.readouterr()
    main(["run", "report_reconciliation", warehouse_dir])
    assert "|2024-01|2|0|0|2|1|20.00|0.00|" in capsys.readouterr().out.replace(" ", "")


def test_reports_match_rebuild_after_deduplicating_dimensions_and_facts(
    spark, tmp_path, capsys
):
    input_dir = write_tables(
        tmp_path / "in",
        d_customer=[customer(1), customer(1, customer_id=2)],
        d_craftsman=[craftsman(1), craftsman(1, craftsman_id=2)],
        d_product=[product(1), product(1, kind="soap", product_id=2)],
        f_order=[
            make_fact(1),
            make_fact(2, customer_id=2, product_id=2),
            make_fact(3, "2024-02-02", craftsman_id=2),
        ],
    )
    warehouse_dir = str(tmp_path / "warehouse")
    main(["init", warehouse_dir, "--adopt", input_dir])
    main(["rebuild", warehouse_dir, "--date", "2024-03-01"])
    main(["deduplicate", warehouse_dir, "--load-time", "2024-03-02T05:00+02:00"])
    main(["refresh", warehouse_dir, "--date", "2024-03-02"])
    main(["summarise", warehouse_dir])

    views = register_views(spark, warehouse_dir)
    assert {
        "f_order",
        "removed_facts",
        "customer_report_quarantine",
        "sales_by_month",
    } <= set(views)
    for report in (CUSTOMER_REPORT, CRAFTSMAN_REPORT):
        metrics = values(
            spark.table(report.name),
            *report.cell,
            "count_order",
            "top_product_category",
        )
        assert metrics == [(1, "2024-01", 1, "soap"), (1, "2024-02", 1, "soap")]
    capsys.readouterr()
    main(["sql", warehouse_dir, "SELECT max(load_dttm) FROM f_order"])
    assert "2024-03-02 03:00:00" in capsys.readouterr().out
    main(["unused", warehouse_dir, "--keep", "1"])
    unused_paths = capsys.readouterr().out.split()
    assert unused_paths and all(f"{warehouse_dir}/" in path for path in unused_paths)
