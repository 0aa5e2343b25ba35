"""Compare the legacy refresh replay with a simulation that materializes the join fan-out."""

from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from statistics import median

import pytest

from guildhall.functions.dates import start_of_day
from guildhall.marts.legacy import customer_report_refresh_legacy
from guildhall.marts.reports import STATUS_COUNT_COLUMNS
from guildhall.schemas import CUSTOMER, STATUSES
from guildhall.warehouse.sql import DATED_ORDERS
from tests.support import (
    assert_same_rows,
    craftsman,
    customer,
    connect_duckdb,
    make_fact,
    product,
    values,
    write_tables,
)

METRIC_COLUMNS = (
    "top_product_category",
    "count_order",
    "customer_money",
    "platform_money",
)
OTHER_COLUMNS = (
    *METRIC_COLUMNS[1:],
    "avg_price_order",
    "median_time_order_completed",
    "top_master",
    *STATUS_COUNT_COLUMNS,
    "load_dttm",
    *CUSTOMER.columns,
)


def test_category_tie_duplicates_row_and_doubles_next_fan_out(spark, tmp_path):
    midnight_load = {"load_dttm": datetime(2024, 2, 1)}
    later_load = {"load_dttm": datetime(2024, 3, 5, 2)}
    folder = write_tables(
        tmp_path,
        d_customer=[customer(1, **midnight_load)],
        d_craftsman=[craftsman(1)],
        d_product=[product(1, "100", "toys"), product(2, "50", "soap")],
        f_order=[
            make_fact(1),
            make_fact(2, product_id=2),
            make_fact(3, **later_load),
            make_fact(4, "2024-03-04", product_id=2, **later_load),
            make_fact(5, **later_load),
        ],
    )
    mart_df = customer_report_refresh_legacy(
        spark, folder, [date(2024, 3, 1), date(2024, 4, 1)]
    )
    assert values(
        mart_df,
        "report_period",
        "copy_no",
        "factor",
        "true_count_order",
        *METRIC_COLUMNS
    ) == [
        ("2024-01", 1, 4, 4, "toys", 16, Decimal(1260), 140),
        ("2024-01", 2, 4, 4, "toys", 16, Decimal(1260), 140),
        ("2024-03", 1, 1, 1, "toys", 1, Decimal(45), 5),
    ]


def _compute_metrics(orders: list[dict]) -> tuple:
    """Compute the ``OTHER_COLUMNS`` values for the given orders of one customer and report period."""
    prices = [
        order["product_price"] for order in orders if order["product_price"] is not None
    ]
    days = [order["days"] for order in orders if order["days"] is not None]
    cent = Decimal("0.01")
    amount_specs = ((9, 10, cent), (1, 10, Decimal(1)), (1, len(prices), cent))
    amounts = (
        (sum(prices) * numer / denom).quantize(unit, ROUND_HALF_UP)
        for numer, denom, unit in amount_specs
    )
    status_counts = Counter(order["order_status"] for order in orders)
    craftsman_counts = Counter(
        (order["craftsman_id"], order["craftsman_name"] or "") for order in orders
    )
    return (
        len(orders),
        *(amounts if prices else [None] * len(amount_specs)),
        Decimal(median(days)) if days else None,
        min(craftsman_counts, key=lambda key: (-craftsman_counts[key], key))[1],
        *(status_counts[status] for status in STATUSES),
        len(orders) - status_counts["done"] - status_counts[None],
        max(order["dimension_stamp"] for order in orders),
        *(orders[0][name] for name in CUSTOMER.columns),
    )


def _simulate(orders: list[dict], run_dates: list[date]) -> list[tuple]:
    mart, watermark = {}, date(1900, 1, 1)
    for run_date in run_dates:
        history, changed, joined = (
            defaultdict(list),
            defaultdict(list),
            defaultdict(list),
        )
        for order in (
            order for order in orders if order["any_stamp"] < start_of_day(run_date)
        ):
            key = order["customer_id"], order["report_period"]
            history[key].append(order)
            if order["any_stamp"] > start_of_day(watermark):
                changed[key].append(order)
                joined[key[0]] += [
                    (order["product_type"], row) for row in mart.get(key, [None])
                ]
        for key in history:
            category_counts = Counter(category for category, _ in joined[key[0]])
            tied = [
                category
                for category, count in category_counts.items()
                if count == max(category_counts.values())
            ]
            fanned_out_orders = [
                order for _, row in joined[key[0]] if row for order in history[key]
            ]
            if key in mart and fanned_out_orders:
                top_category = None if None in tied else min(tied)
                mart[key] = [
                    (top_category, *_compute_metrics(fanned_out_orders))
                ] * len(mart[key])
            elif key not in mart and key in changed:
                mart[key] = [
                    (category, *_compute_metrics(changed[key])) for category in tied
                ]
        load_dates = (
            order["dimension_stamp"].date()
            for group in changed.values()
            for order in group
        )
        watermark = max(watermark, max(load_dates, default=run_date))
    return [(*key, *row) for key, rows in mart.items() for row in rows]


@pytest.mark.parametrize("session", ["spark", "cluster_like"])
def test_replay_matches_simulation(request, session, hostile_dir):
    spark = request.getfixturevalue(session)
    run_dates = [date(2024, 1, 2), date(2024, 12, 2), date(2025, 1, 2)]
    relation = connect_duckdb(hostile_dir).sql(DATED_ORDERS)
    orders = [dict(zip(relation.columns, row)) for row in relation.fetchall()]
    mart_df = customer_report_refresh_legacy(spark, hostile_dir, run_dates)
    replayed = values(
        mart_df, "customer_id", "report_period", "top_product_category", *OTHER_COLUMNS
    )
    assert_same_rows(replayed, _simulate(orders, run_dates))
