"""Test that reports aggregate compact order rows, with a task count that scales with the fact table size."""

from datetime import date, timedelta
from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from guildhall.marts.reports import REPORTS
from guildhall.operators.sizing import input_bytes
from guildhall.warehouse.star import Star
from tests.support import craftsman, customer, make_fact, product, values, write_tables

OWNERS, FACTS = 1000, 6000


@pytest.fixture(scope="module")
def stored(tmp_path_factory):
    rng, facts = Random(0), []
    for order_id in range(FACTS):
        created = date(2022, 1, 1) + timedelta(rng.randrange(700))
        completed = (
            str(created + timedelta(rng.randrange(40))) if order_id % 3 else None
        )
        foreign_keys = {
            "customer_id": rng.randrange(OWNERS),
            "craftsman_id": rng.randrange(OWNERS),
        }
        facts.append(make_fact(order_id, str(created), completed, **foreign_keys))
    return write_tables(
        tmp_path_factory.mktemp("stored"),
        f_order=facts,
        d_customer=map(customer, range(OWNERS)),
        d_craftsman=map(craftsman, range(OWNERS)),
        d_product=[product(1)],
    )


@pytest.fixture
def large_star(cluster_like, stored, monkeypatch):
    """Return a star schema whose fact table needs more tasks than the session's default parallelism."""
    star = Star.read(cluster_like, stored)
    num_tasks = max(20, 2 * cluster_like.sparkContext.defaultParallelism)
    monkeypatch.setattr(
        "guildhall.marts.reports._FACT_BYTES_PER_TASK",
        input_bytes(star.facts) // num_tasks,
    )
    return star


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.name)
def test_large_fact_table_is_balanced_across_partitions(large_star, report):
    report_df = report.build(large_star).select(
        spark_partition_id().alias("task"), "count_order"
    )
    orders_per_partition = [
        total for _, total in report_df.groupBy("task").sum("count_order").collect()
    ]
    assert sum(orders_per_partition) == FACTS and max(orders_per_partition) < FACTS / 10


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.name)
def test_aggregates_extreme_dates_and_nulls_into_correct_periods(
    cluster_like, tmp_path, report
):
    facts = [
        make_fact(1, "0001-01-01", "9999-12-31"),
        make_fact(2, "9999-12-31", "0001-01-01", order_status="lost"),
        make_fact(3, None, "2024-01-10", order_status=None),
        make_fact(4, "2024-02-29", "2024-02-29", order_status="created"),
    ]
    dimensions = {
        "d_customer": [customer(1)],
        "d_craftsman": [craftsman(1)],
        "d_product": [product(1)],
    }
    report_df = report.build(
        Star.read(cluster_like, write_tables(tmp_path, f_order=facts, **dimensions))
    )
    max_days = (date.max - date.min).days
    assert values(
        report_df,
        "report_period",
        "median_days",
        "count_order_done",
        "count_order_not_done",
    ) == [
        (None, None, 0, 0),
        ("0001-01", max_days, 1, 0),
        ("2024-02", 0, 0, 1),
        ("9999-12", -max_days, 0, 1),
    ]
