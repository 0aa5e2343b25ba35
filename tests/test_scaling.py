"""Tests for performance and correctness of the core jobs at scale: query plans, hot keys and task retries."""

import re
from collections import Counter
from datetime import datetime
from random import Random
from threading import Barrier
from unittest.mock import patch

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit, udf

from guildhall.analytics.products import top_craftsmen_by_category
from guildhall.learning.recommendations import craftsman_recommendations
from guildhall.marts.reports import CUSTOMER_REPORT, craftsman_report, customer_report
from guildhall.marts.sql import CUSTOMER_MART
from guildhall.operators.merge import upsert
from guildhall.operators.numbering import with_running_totals, with_row_number_and_lag
from guildhall.operators.skew import HotKeys
from guildhall.schemas import CUSTOMER, FACT
from guildhall.session import run_concurrently
from guildhall.sources.delivery import Delivery
from guildhall.sources.staging import delivered_orders
from guildhall.warehouse.dimensions import extract_members
from guildhall.warehouse.star import Star
from guildhall.warehouse.store import Warehouse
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

NOW = datetime(2025, 1, 1, 3)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_report_shuffles_unskewed_orders_once_and_prunes_unused_columns(
    spark, hostile_dir, plan_of
):
    plan = plan_of(customer_report(Star.read(spark, hostile_dir)))
    assert len(re.findall(r"\) Exchange", plan)) == 1
    assert "product_description" not in plan and "craftsman_address" not in plan


def test_large_tables_are_never_broadcast_or_shuffled_to_single_partition(
    cluster_like, hostile_dir, plan_of
):
    star = Star.read(cluster_like, hostile_dir)
    orders_df = delivered_orders(
        Delivery.from_folder(cluster_like, hostile_dir), CUSTOMER.columns
    )
    merged_dfs = upsert(
        star.dimensions[CUSTOMER],
        extract_members(orders_df, CUSTOMER),
        CUSTOMER,
        0,
        NOW,
    )
    for df in (*merged_dfs, customer_report(star), craftsman_report(star)):
        plan = plan_of(df)
        assert not re.search("SinglePartition|Cartesian|NestedLoop|EvalPython", plan)
        # Only hot keys (a local table) and prefilter bitmaps (identified by their column names) may be broadcast.
        for node_id, child_node in re.findall(
            r"BroadcastExchange \((\d+)\)\n[ :]*\+- (\w+)", plan
        ):
            is_prefilter = re.search(
                rf"\({node_id}\) BroadcastExchange\nInput \[2\]: \[_slot#\w+, _bits#",
                plan,
            )
            assert child_node == "LocalTableScan" or is_prefilter


@pytest.mark.parametrize("job", [top_craftsmen_by_category, craftsman_recommendations])
def test_top_n_applies_partial_limit_before_shuffle(spark, hostile_dir, plan_of, job):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(job(spark, hostile_dir)))


def test_global_numbering_uses_one_partition_per_sorted_range(cluster_like, plan_of):
    df = cluster_like.range(900).selectExpr("id", "0 AS team")
    running_totals_df, _ = with_running_totals(df, ["id"], {"place": lit(1)})
    for numbered_df in (
        running_totals_df,
        with_row_number_and_lag(df, ["team"], ["id"], "id"),
    ):
        assert "SinglePartition" not in plan_of(numbered_df)
        partition_sizes = Counter(
            row[-1] for row in values(numbered_df, "*", "spark_partition_id()")
        )
        assert len(partition_sizes) == 3 and max(partition_sizes.values()) < 450


def test_month_filter_prunes_partitions(spark, tmp_path, plan_of):
    input_dir = write_tables(
        tmp_path / "in",
        f_order=[make_fact(1, "2024-01-10"), make_fact(2, "2024-02-10")],
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), partition_above=0).adopt(
        input_dir
    )
    warehouse[FACT].replace(warehouse[FACT].read())
    february_df = warehouse.star().months(["2024-02"]).facts
    assert re.search(r"PartitionFilters: \[.*2024-02", plan_of(february_df))
    assert values(february_df, "order_id") == [(2,)]


def test_only_frequent_keys_are_hot_and_salt_count_grows_with_frequency(cluster_like):
    df = cluster_like.range(60_000).selectExpr(
        "id", "IF(id % 2 = 0, -1, IF(id % 3 = 0, NULL, id)) AS key"
    )
    (null_key, null_salt_count), (hottest_key, hottest_salt_count) = values(
        HotKeys(df).of(["key"])
    )
    assert (null_key, hottest_key) == (
        None,
        -1,
    ) and 1 < null_salt_count < hottest_salt_count
    assert HotKeys(df).of(["id"]) is None


def test_hot_key_detection_runs_once_for_both_reports(cluster_like, hostile_dir):
    star = Star.read(cluster_like, hostile_dir)
    with patch.object(
        HotKeys, "_find", autospec=True, side_effect=HotKeys._find
    ) as find_spy:
        customer_report(star)
        craftsman_report(star)
    assert find_spy.call_count == 1


def test_report_metrics_match_with_and_without_skew_handling(
    spark, cluster_like, tmp_path, plan_of
):
    # Exercise tie-breaking order with frequent ties and craftsman IDs that span the full 64-bit range.
    rng = Random(3)
    craftsman_ids = [-(2**63), -17, -2, 0, 9, 10, 255, 2**63 - 1]
    facts = [
        make_fact(
            order_id,
            completed=f"2024-01-{rng.randint(9, 20):02}",
            customer_id=rng.randint(2, 1500) if order_id % 3 else 1,
            craftsman_id=rng.choice(craftsman_ids),
            product_id=rng.randint(1, 3),
        )
        for order_id in range(12_000)
    ]
    input_dir = write_tables(
        tmp_path,
        f_order=facts,
        d_customer=map(customer, range(1, 1501)),
        d_craftsman=[
            *map(craftsman, craftsman_ids[1:]),
            craftsman(craftsman_ids[0], craftsman_name=None),
        ],
        d_product=[
            product(1, "1.01", "toys"),
            product(2, "20", "soap"),
            product(3, None, None),
        ],
    )
    for session, is_split in ((spark, False), (cluster_like, True)):
        star = Star.read(session, input_dir)
        assert (star.split_hot(CUSTOMER_REPORT.cell)[1] is not None) == is_split
        report_df = (
            customer_report(star)
            .where("null_columns = ''")
            .select(CUSTOMER_REPORT.schema.names[1:])
        )
        assert (
            len(re.findall(r"Location: .*f_order", plan_of(report_df))) == 1 + is_split
        )
        assert_same_rows(
            report_df.collect(), connect_duckdb(input_dir).sql(CUSTOMER_MART).fetchall()
        )


def test_write_with_task_retries_counts_and_stores_each_row_once(spark, tmp_path):
    @udf("string")
    def flaky_action(customer_id):
        if customer_id % 100 == 50 and TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for this test")
        return "insert"

    table = Warehouse(spark, str(tmp_path)).create()[CUSTOMER]
    new_ids_df = spark.range(1, 301, numPartitions=3).toDF(CUSTOMER.id)
    customers_df = table.read().unionByName(new_ids_df, allowMissingColumns=True)
    table.publish(
        table.draft_load(customers_df.withColumn("action", flaky_action(CUSTOMER.id)))
    )
    assert values(table.read(), CUSTOMER.id) == values(new_ids_df)
    assert (table.properties["inserted"], table.last_id) == (300, 300)


def test_concurrent_steps_inherit_isolated_local_properties(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=60)

    def run_step(name):
        inherited_owner = sc.getLocalProperty("owner")
        sc.setLocalProperty("owner", name)
        barrier.wait()
        return inherited_owner, sc.getLocalProperty("owner")

    sc.setLocalProperty("owner", "caller")
    assert run_concurrently(spark, [lambda: run_step("a"), lambda: run_step("b")]) == [
        ("caller", "a"),
        ("caller", "b"),
    ]
