"""Large reports minimize shuffling and storage of owner attributes. All personal data here is synthetic."""

from datetime import date
from hashlib import shake_128

import pytest

from guildhall.marts.reports import REPORTS
from guildhall.marts.store import ReportMart
from guildhall.operators.sizing import input_bytes
from guildhall.plans.refresh import rebuild_report, update_mart
from guildhall.warehouse.star import Star
from tests.shuffles import measure_shuffle
from tests.support import make_fact, person, product, values, write_tables

BUILD_DATE = date(2023, 12, 1)
OWNERS, HOT_FACTS, TEXT_BYTES = 300, 2000, 8192

for_each_report = pytest.mark.parametrize(
    "report", REPORTS, ids=lambda report: report.name
)


@pytest.fixture(scope="module")
def stored(tmp_path_factory):
    """Write owners with poorly compressible addresses. Each has one fact; owner 0 is a hot key with many more."""
    owner_ids = [*range(OWNERS), *[0] * HOT_FACTS]
    addresses = [
        shake_128(str(i).encode()).hexdigest(TEXT_BYTES // 2) for i in range(OWNERS)
    ]
    dimensions = {
        f"d_{role}": [
            person(role, i, **{f"{role}_address": address})
            for i, address in enumerate(addresses)
        ]
        for role in ("customer", "craftsman")
    }
    facts = [
        make_fact(i, customer_id=owner_id, craftsman_id=owner_id)
        for i, owner_id in enumerate(owner_ids)
    ]
    return write_tables(
        tmp_path_factory.mktemp("stored"),
        f_order=facts,
        d_product=[product(1)],
        **dimensions,
    )


@pytest.fixture
def star(cluster_like, stored, monkeypatch):
    """Return a star schema whose facts exceed the per-task size limit at the session's parallelism."""
    star = Star.read(cluster_like, stored)
    task_bytes = int(
        input_bytes(star.facts)
        / (max(cluster_like.sparkContext.defaultParallelism, 3) + 0.1)
    )
    monkeypatch.setattr("guildhall.marts.reports._FACT_BYTES_PER_TASK", task_bytes)
    return star


@for_each_report
def test_hot_key_does_not_shuffle_all_owners_twice(
    cluster_like, star, tmp_path, report
):
    mart = ReportMart(cluster_like, str(tmp_path), report)
    assert star.hot_keys.of([report.owner.id]) is not None
    assert (
        measure_shuffle(
            cluster_like, lambda: rebuild_report(mart, star, BUILD_DATE)
        ).size
        < 1.5 * OWNERS * TEXT_BYTES
    )
    assert values(mart.rows(), "count(*)", "sum(count_order)") == [
        (OWNERS, OWNERS + HOT_FACTS)
    ]


@for_each_report
def test_owners_join_existing_ids_and_orders_in_one_shuffle(
    cluster_like, star, tmp_path, report
):
    mart = ReportMart(cluster_like, str(tmp_path), report)
    rebuild_report(mart, star, BUILD_DATE)
    rows_before = values(mart.rows())

    assert (
        measure_shuffle(cluster_like, lambda: update_mart(mart, star, BUILD_DATE)).size
        < 1.5 * OWNERS * TEXT_BYTES
    )
    assert mart.cells.properties["updated"] == OWNERS
    assert values(mart.rows()) == rows_before
