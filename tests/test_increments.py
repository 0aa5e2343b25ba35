"""With the large-table plan, an incremental change shuffles few rows, even if it touches every month."""

from datetime import date, datetime

import pytest

from guildhall.marts.reports import CUSTOMER_REPORT
from guildhall.marts.store import ReportMart
from guildhall.plans.load import load_warehouse
from guildhall.plans.refresh import rebuild_report, refresh_report
from guildhall.quality.reports import detect_report_drift
from guildhall.schemas import FACT
from guildhall.sources.delivery import SRC1, Delivery
from guildhall.warehouse.facts import order_fact_upsert
from guildhall.warehouse.star import Star
from guildhall.warehouse.store import Warehouse
from tests.shuffles import measure_shuffle
from tests.support import (
    craftsman,
    customer,
    make_fact,
    order,
    product,
    values,
    write_tables,
)

BUILT = date(2024, 12, 1)
LATER = datetime(2025, 1, 6, 3)
CUSTOMERS, FACTS = 1000, 24_000


def make_fact_history():
    """Return two fact rows per customer per month."""
    order_dates = [
        f"2023-{month:02}-{day:02}" for month in range(1, 13) for day in (1, 2)
    ]
    return [
        make_fact(n, order_dates[n // CUSTOMERS], customer_id=n % CUSTOMERS)
        for n in range(FACTS)
    ]


def write_input_folder(tmp_path, **tables):
    customers = map(customer, range(CUSTOMERS))
    dimensions = {
        "d_customer": customers,
        "d_craftsman": [craftsman(1)],
        "d_product": [product(1)],
    }
    return write_tables(tmp_path / "in", **dimensions | tables)


def test_refresh_shuffles_far_fewer_rows_than_rebuild(cluster_like, tmp_path):
    customers = [
        customer(n, load_dttm=LATER) if n % 50 == 0 else customer(n)
        for n in range(CUSTOMERS)
    ]
    late_facts = [
        make_fact(FACTS + month, f"2023-{month:02}-20", load_dttm=LATER)
        for month in range(1, 13)
    ]
    star = Star.read(
        cluster_like,
        write_input_folder(
            tmp_path, f_order=make_fact_history() + late_facts, d_customer=customers
        ),
    )
    mart = ReportMart(cluster_like, str(tmp_path), CUSTOMER_REPORT, partition_above=0)

    rebuild_shuffle = measure_shuffle(
        cluster_like, lambda: rebuild_report(mart, star, BUILT, as_of=BUILT)
    )
    refresh_shuffle = measure_shuffle(
        cluster_like, lambda: refresh_report(mart, star, LATER.date())
    )
    assert (
        0
        < refresh_shuffle.rows
        < min(rebuild_shuffle.rows / 10, mart.rows().count() / 2)
    )
    assert values(detect_report_drift(CUSTOMER_REPORT, mart.rows(), star)) == []


def test_small_delivery_does_not_shuffle_fact_table(cluster_like, tmp_path):
    orders = [
        order(month, f"2023-{month:02}-0{month % 3 + 1}", "2024-01-01")
        for month in range(1, 13)
    ]
    folder = write_input_folder(
        tmp_path, f_order=make_fact_history(), src1_orders_wide=orders
    )
    warehouse = Warehouse(cluster_like, str(tmp_path), partition_above=0).adopt(folder)
    delivery = Delivery.from_folder(cluster_like, folder).only(SRC1)

    assert (
        0
        < measure_shuffle(
            cluster_like, lambda: load_warehouse(delivery, warehouse, LATER)
        ).rows
        < FACTS / 10
    )
    assert values(warehouse[FACT].with_actions().groupBy("action").count()) == [
        ("insert", 4),
        ("keep", FACTS - 8),
        ("update", 8),
    ]


@pytest.mark.parametrize("session", ["spark", "cluster_like"])
def test_trial_run_reuses_unchanged_source_partitions(request, session, tmp_path):
    spark = request.getfixturevalue(session)
    facts = [make_fact(1), make_fact(2, "2023-05-01"), make_fact(3, None)]
    folder = write_input_folder(
        tmp_path, f_order=facts, src1_orders_wide=[order(1, completed="2024-01-12")]
    )
    source_table = Warehouse(spark, folder, partition_above=0).adopt(folder)[FACT]
    source_table.replace(source_table.read())

    merged_df = order_fact_upsert(spark, folder, str(tmp_path / "out"))
    assert values(merged_df, "order_id", "action") == [
        (1, "update"),
        (2, "keep"),
        (3, "keep"),
    ]
    rewritten_partitions = set(
        Warehouse(spark, str(tmp_path / "out"))[FACT].folders
    ) - set(source_table.folders)
    assert [name[-7:] for name in rewritten_partitions] == ["2024-01"]
