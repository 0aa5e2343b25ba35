"""Tests that compare sketch-based estimates with exact results."""

from collections import Counter, defaultdict

import pytest

from guildhall.analytics.sketches import (
    approx_active_customers,
    approx_hot_keys,
    approx_order_percentiles,
)
from guildhall.analytics.sql import (
    EXACT_ACTIVE_CUSTOMERS,
    FACT_FOREIGN_KEYS,
    PRICES_AND_DAYS,
)
from tests.support import connect_duckdb


@pytest.fixture(params=["sample", "hostile", "empty"])
def folder(request, data_root, hostile_dir, empty_dir):
    return {
        "sample": str(data_root / "sf0.1"),
        "hostile": hostile_dir,
        "empty": empty_dir,
    }[request.param]


def test_approx_active_customers_are_within_five_percent(spark, folder):
    exact = {
        row[:3]: row[3:]
        for row in connect_duckdb(folder).sql(EXACT_ACTIVE_CUSTOMERS).fetchall()
    }
    estimated = {
        row[:3]: row[3:] for row in approx_active_customers(spark, folder).collect()
    }
    assert estimated.keys() == exact.keys()
    for group, counts in exact.items():
        assert estimated[group] == pytest.approx(counts, rel=0.05)


def test_approx_percentiles_are_observed_values_within_one_percent_rank_error(
    spark, folder
):
    observations = defaultdict(list)
    for category, price, days in connect_duckdb(folder).sql(PRICES_AND_DAYS).fetchall():
        for measure, value in (("price", price), ("days", days)):
            if value is not None:
                observations[category, measure].append(value)

    rows = approx_order_percentiles(spark, folder).collect()
    assert Counter(row[:3] for row in rows) == Counter(
        (*key, p) for key in observations for p in (50, 90, 99)
    )
    for category, measure, percentile, count, estimate in rows:
        sample = observations[category, measure]
        assert count == len(sample) and estimate in sample
        assert (
            100 * sum(value < estimate for value in sample) <= (percentile + 1) * count
        )
        assert (
            100 * sum(value <= estimate for value in sample) >= (percentile - 1) * count
        )


def test_approx_hot_keys_include_all_frequent_keys_and_no_rare_keys(spark, folder):
    facts = connect_duckdb(folder).sql(FACT_FOREIGN_KEYS)
    counts = Counter(key for row in facts.fetchall() for key in zip(facts.columns, row))
    fact_count = counts.total() // 3
    rows = approx_hot_keys(spark, folder).collect()
    assert {row[:2] for row in rows} >= {
        key for key, count in counts.items() if count >= fact_count / 100
    }
    for column, hot_id, estimate, total_rows in rows:
        assert total_rows == fact_count
        assert (
            counts[column, hot_id]
            >= fact_count / 200
            >= abs(estimate - counts[column, hot_id])
        )
