"""Tests for report metrics against hand-computed values, and for the report mart lifecycle."""

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from guildhall.functions.dates import start_of_day
from guildhall.marts.delta import report_delta
from guildhall.marts.reports import CUSTOMER_REPORT, customer_report, report_quarantine
from guildhall.marts.store import ReportMart
from guildhall.operators.constraints import ConstraintError
from guildhall.operators.sizing import is_broadcast, is_broadcastable
from guildhall.plans.refresh import (
    craftsman_report_refresh,
    customer_report_refresh_restart,
    rebuild_report,
    refresh_report,
    restate_report,
    resume_refresh,
    update_mart,
)
from guildhall.quality.reports import (
    craftsman_report_drift_audit,
    detect_report_drift,
    report_drift_audit,
)
from guildhall.schemas import CUSTOMER
from guildhall.warehouse.cleanup import merge_twins
from guildhall.warehouse.star import Star
from guildhall.warehouse.store import Warehouse
from tests.support import craftsman, customer, make_fact, product, values, write_tables

BUILT, TODAY = date(2024, 6, 1), date(2024, 7, 9)
LATER_LOAD_TIME = datetime(2024, 7, 8, 2)


@pytest.fixture
def star_of(spark, tmp_path_factory):
    def make_star(
        facts,
        customers=(customer(1),),
        craftsmen=(craftsman(1),),
        products=(product(1),),
    ):
        tables = {
            "f_order": facts,
            "d_customer": customers,
            "d_craftsman": craftsmen,
            "d_product": products,
        }
        return Star.read(spark, write_tables(tmp_path_factory.mktemp("star"), **tables))

    return make_star


@pytest.fixture
def open_mart(spark, tmp_path):
    return lambda report=CUSTOMER_REPORT: ReportMart(
        spark, str(tmp_path), report, partition_above=0
    )


def test_metrics_match_hand_computed_values(star_of):
    products = [
        product(1, "12.50", "toys"),
        product(2, "12.50", "soap"),
        product(3, None, None),
    ]
    products += [product(4, "0.05"), product(5, "0"), product(6, "9999999999.99")]
    facts = [
        make_fact(1, "2024-01-01", "2024-01-02", craftsman_id=7),
        make_fact(
            2,
            "2024-01-31",
            "2024-02-04",
            craftsman_id=3,
            product_id=2,
            order_status="cancelled",
        ),
        make_fact(3, "2024-01-05", craftsman_id=7, product_id=3, order_status=None),
        make_fact(4, "2024-01-05", craftsman_id=3, product_id=3),
        make_fact(5, "2024-02-01", craftsman_id=7, product_id=4),
        make_fact(6, "2024-02-01", craftsman_id=7, product_id=5),
        make_fact(7, "2024-03-01", craftsman_id=7, product_id=3),
        make_fact(8, "2024-04-01", craftsman_id=7, product_id=6),
    ]
    craftsmen = [craftsman(7), craftsman(3, craftsman_name=None)]
    report_df = customer_report(
        star_of(facts, craftsmen=craftsmen, products=products)
    ).sort("report_period")
    january, february, march, april = report_df.collect()

    assert (january.customer_money, january.platform_money) == (Decimal("22.50"), 3)
    assert (january.avg_price_order, january.median_time_order_completed) == (
        Decimal("12.5"),
        Decimal("2.5"),
    )
    assert (
        january.count_order,
        january.count_order_done,
        january.count_order_not_done,
    ) == (4, 1, 2)
    assert (january.top_product_category, january.top_master, january.null_columns) == (
        "soap",
        "",
        "",
    )
    assert (february.customer_money, february.avg_price_order) == (
        Decimal("0.05"),
        Decimal("0.03"),
    )
    assert (february.top_product_category, february.median_time_order_completed) == (
        "toys",
        None,
    )
    assert march.null_columns == "customer_money,top_product_category"
    assert (april.avg_price_order, april.null_columns) == (Decimal("9999999999.99"), "")


def test_large_order_amount_is_reported_or_raises(spark, tmp_path):
    dimensions = {
        "d_customer": [customer(1)],
        "d_craftsman": [craftsman(1)],
        "d_product": [product(1, "100000000")],
    }
    input_dir = write_tables(
        tmp_path, f_order=[make_fact(1, load_dttm=datetime(2024, 12, 5))], **dimensions
    )
    expected_amounts = [(Decimal(90_000_000),)]
    assert values(report_quarantine(spark, input_dir)) == []
    assert (
        values(customer_report_refresh_restart(spark, input_dir), "customer_money")
        == expected_amounts
    )
    assert (
        values(report_drift_audit(spark, input_dir), "fresh_customer_money")
        == expected_amounts
    )
    with pytest.raises(SparkRuntimeException, match="avg_price_order is 100000000.00"):
        craftsman_report_refresh(spark, input_dir).collect()


def test_craftsman_drift_audit_lists_mismatched_measures(spark, tmp_path):
    late_load = {"load_dttm": datetime(2024, 12, 5)}
    dimensions = {
        "d_customer": [customer(1)],
        "d_craftsman": [craftsman(1)],
        "d_product": [product(1), product(2, None)],
    }
    facts = [make_fact(1), make_fact(2, product_id=2, order_status=None, **late_load)]
    facts += [make_fact(3, "2024-02-01"), make_fact(4, "2024-03-01", **late_load)]
    assert values(
        craftsman_report_drift_audit(
            spark, write_tables(tmp_path, f_order=facts, **dimensions)
        )
    ) == [
        (1, "2024-01", "outdated", "count_order", 1, 2, Decimal(9), Decimal(9)),
        (1, "2024-03", "missing", None, None, 1, None, Decimal(9)),
    ]


def test_refresh_preserves_ids_and_moves_rows_in_and_out_of_quarantine(
    star_of, open_mart
):
    facts = [make_fact(n, customer_id=n) for n in (1, 2, 3)] + [
        make_fact(4, "2023-03-03", customer_id=3)
    ]
    initial_star = star_of(
        facts, [customer(1), customer(2, customer_email=None), customer(3)]
    )
    rebuild_report(open_mart(), initial_star, BUILT, as_of=BUILT)
    initial_mart = open_mart()

    customers = [
        customer(1, customer_address=None, load_dttm=LATER_LOAD_TIME),
        customer(2, load_dttm=LATER_LOAD_TIME),
    ]
    updated_star = star_of(
        [*facts, make_fact(5, customer_id=3, load_dttm=LATER_LOAD_TIME)],
        [*customers, customer(3)],
    )
    result = refresh_report(open_mart(), updated_star, TODAY)

    mart = open_mart()
    assert (result.rows_inserted, result.rows_updated, result.rows_quarantined) == (
        1,
        1,
        1,
    )
    assert values(mart.rows(), "customer_id", "count_order") == [(2, 1), (3, 1), (3, 2)]
    assert values(mart.quarantine(), "customer_id", "null_columns") == [
        (1, "customer_address")
    ]
    ids = [
        values(snapshot.rows().where("customer_id = 3"), "report_period", "id")
        for snapshot in (initial_mart, mart)
    ]
    assert ids[0] == ids[1]
    assert [
        folder[-7:]
        for folder in mart.cells.folders
        if folder in initial_mart.cells.folders
    ] == ["2023-03"]
    assert values(mart.log.read()) == [(1, BUILT), (2, LATER_LOAD_TIME.date())]


@pytest.mark.parametrize("recovery", ["resume", "run again"])
def test_refresh_interrupted_before_logging_is_logged_once(
    star_of, open_mart, recovery
):
    star = star_of(
        [make_fact(1, load_dttm=LATER_LOAD_TIME)],
        [customer(1, load_dttm=LATER_LOAD_TIME)],
    )
    update_mart(open_mart(), star, TODAY)
    written_rows = values(open_mart().rows())
    assert len(written_rows) == 1 and values(open_mart().log.read()) == []

    if recovery == "resume":
        assert resume_refresh(open_mart())
    else:
        refresh_report(open_mart(), star, TODAY)
    assert not resume_refresh(open_mart())
    assert values(open_mart().rows()) == written_rows
    assert values(open_mart().log.read()) == [(1, LATER_LOAD_TIME.date())]


def test_exact_refresh_skips_processed_load_and_picks_up_new_load_after_noop_run(
    star_of, open_mart
):
    star = star_of([make_fact(1), make_fact(2, load_dttm=LATER_LOAD_TIME)])
    rebuild_report(open_mart(), star_of([make_fact(1)]), BUILT)
    assert [
        refresh_report(open_mart(), star, TODAY, exact=True).delta_orders
        for _ in range(2)
    ] == [1, 0]

    # Watermark boundary: the no-op run logged today's date, and this load is timestamped at 00:00 today.
    updated_star = star_of(
        [
            make_fact(1),
            make_fact(2, load_dttm=LATER_LOAD_TIME),
            make_fact(3, load_dttm=start_of_day(TODAY)),
        ]
    )
    assert (
        refresh_report(open_mart(), updated_star, TODAY, exact=True).delta_orders == 1
    )
    assert values(open_mart().rows(), "count_order") == [(3,)]


def test_restatement_deletes_stale_rows_only_within_range(star_of, open_mart):
    facts = [make_fact(month, f"2024-0{month}-01") for month in (1, 2, 3)]
    mart = open_mart()
    march_only_star = star_of(facts[2:])
    rebuild_report(mart, star_of(facts), TODAY)
    march_rows = values(mart.rows(["2024-03"]))
    restate_report(mart, march_only_star, "2024-02", "2024-03")

    assert values(mart.rows(["2024-02", "2024-03"])) == march_rows
    drift_df = detect_report_drift(CUSTOMER_REPORT, mart.rows(), march_only_star)
    assert values(drift_df, "report_period", "drift") == [("2024-01", "surplus")]
    assert values(open_mart().log.read()) == [(1, date(2024, 1, 1))]


def test_rebuild_with_constraint_violation_preserves_existing_mart(star_of, open_mart):
    rebuild_report(open_mart(), star_of([make_fact(1)]), TODAY)
    non_nullable_report = replace(CUSTOMER_REPORT, nullable=())
    with pytest.raises(ConstraintError, match="median_time_order_completed"):
        rebuild_report(
            open_mart(non_nullable_report), star_of([make_fact(1), make_fact(2)]), TODAY
        )
    assert values(open_mart().rows(), "count_order") == [(1,)]


def test_refresh_after_customer_deduplication_does_not_double_count_orders(
    spark, tmp_path, open_mart
):
    input_dir = write_tables(
        tmp_path / "in",
        d_customer=[customer(1), customer(1, customer_id=2)],
        d_craftsman=[craftsman(1)],
        d_product=[product(1)],
        f_order=[make_fact(1), make_fact(2, customer_id=2)],
    )
    warehouse = Warehouse.trial(spark, input_dir)
    mart = open_mart()
    rebuild_report(mart, warehouse.star(), BUILT, as_of=BUILT)
    merge_twins(warehouse, [CUSTOMER], LATER_LOAD_TIME)
    refresh_report(mart, warehouse.star(), TODAY)
    assert values(warehouse.merged_ids(CUSTOMER).read()) == [(2, 1, LATER_LOAD_TIME)]
    assert values(mart.rows(), "customer_id", "count_order") == [(1, 2)]


def test_filtering_by_changed_ids_returns_each_changed_order_once(spark, tmp_path):
    customers = [customer(n) for n in range(1, 3000)] + [
        customer(5000, load_dttm=LATER_LOAD_TIME)
    ]
    facts = [
        make_fact(1),
        make_fact(2, load_dttm=LATER_LOAD_TIME),
        make_fact(3, customer_id=5000),
        make_fact(4, product_id=2),
    ]
    facts += [
        make_fact(5, customer_id=5000, product_id=2, load_dttm=LATER_LOAD_TIME),
        make_fact(6, product_id=2, craftsman_id=9),
    ]
    facts += [make_fact(n, customer_id=n) for n in range(7, 2000)]
    products = [product(1), product(2, load_dttm=LATER_LOAD_TIME)]
    tables = {
        "f_order": facts,
        "d_customer": customers,
        "d_craftsman": [craftsman(1)],
        "d_product": products,
    }
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    input_dir = write_tables(tmp_path, **tables)
    star = Star.read(session, input_dir)

    assert not is_broadcastable(star.facts) and not is_broadcast(
        star.dimension(CUSTOMER)
    )
    assert values(report_delta(session, input_dir, BUILT), "order_id") == [
        (2,),
        (3,),
        (4,),
        (5,),
    ]
