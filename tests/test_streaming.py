"""Test each stream with out-of-order input over two runs, replaying a micro-batch to simulate crash recovery."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from random import Random

import pytest

from guildhall.defaults import LOAD_TIME
from guildhall.marts.reports import CUSTOMER_REPORT
from guildhall.marts.sql import CUSTOMER_MART
from guildhall.marts.store import ReportMart
from guildhall.schemas import CUSTOMER, FACT
from guildhall.sources.delivery import SOURCES
from guildhall.streaming import monitors, report, sql, staging, upserts
from guildhall.streaming.runner import Arrivals
from guildhall.warehouse.store import Warehouse
from tests.hostile import generate_edge_case_tables
from tests.support import (
    add_file,
    assert_same_rows,
    customer,
    connect_duckdb,
    order,
    values,
    write_tables,
)

STREAMED_TABLES = [FACT.table, *(source.orders for source in SOURCES)]


def _make_table_runner(start_stream, open_table):
    def run_stream(arrivals, folder):
        start_stream(arrivals, folder).awaitTermination()
        return open_table(arrivals.spark, folder).read()

    return run_stream


def _make_warehouse_runner(start_stream, entity):
    def run_stream(arrivals, folder):
        start_stream(
            arrivals, Warehouse(arrivals.spark, folder), lambda: LOAD_TIME
        ).awaitTermination()
        return Warehouse(arrivals.spark, folder)[entity].with_actions(since=1)

    return run_stream


def _run_mart_stream(arrivals, folder):
    mart = ReportMart(arrivals.spark, folder, CUSTOMER_REPORT)
    report.start_report_stream(arrivals, mart, folder).awaitTermination()
    return mart.rows()


STREAMS = {
    "staging": _make_table_runner(staging.start_staging, staging.arrived_orders),
    "daily sales": _make_table_runner(monitors.start_daily_sales, monitors.daily_sales),
    "open orders": _make_table_runner(monitors.start_open_orders, monitors.open_orders),
    "customers": _make_warehouse_runner(upserts.start_customer_upsert, CUSTOMER),
    "facts": _make_warehouse_runner(upserts.start_fact_upsert, FACT),
    "report": _run_mart_stream,
}


@pytest.fixture(scope="module")
def runs(spark, hostile_dir, tmp_path_factory):
    """Map each stream name to a future of its output directory, first-run rows and final rows."""
    tables = generate_edge_case_tables()
    shuffled_tables = {
        name: Random(0).sample(tables[name], len(tables[name]))
        for name in STREAMED_TABLES
    }

    def run_with_replay(run_stream, root):
        input_dir = write_tables(
            root / "in",
            **tables | {name: rows[::2] for name, rows in shuffled_tables.items()},
        )
        output_dir = Warehouse(spark, str(root / "out")).adopt(hostile_dir).folder
        stream_source = Arrivals(spark, input_dir, files_per_batch=1)
        first_run_rows = values(run_stream(stream_source, output_dir))

        # Delete the commit marker so Spark treats the micro-batch as uncommitted and replays it.
        commit_markers = list(Path(output_dir).glob("_streams/*/commits/*0*"))
        assert commit_markers
        for marker in commit_markers:
            marker.unlink()
        for name, rows in shuffled_tables.items():
            add_file(input_dir, name, rows[1::2])
        return output_dir, first_run_rows, values(run_stream(stream_source, output_dir))

    with ThreadPoolExecutor(len(STREAMS)) as pool:
        yield {
            name: pool.submit(
                run_with_replay, runner, tmp_path_factory.mktemp("stream")
            )
            for name, runner in STREAMS.items()
        }


@pytest.mark.parametrize(
    ("stream", "expected"),
    [
        ("staging", sql.STREAM_SOURCE_STAGING),
        ("daily sales", sql.STREAM_DAILY_SALES),
        ("open orders", sql.STREAM_OPEN_ORDER_TRACKER),
    ],
    ids=["staging", "daily sales", "open orders"],
)
def test_sink_tables_match_batch_results(runs, hostile_dir, stream, expected):
    _, first_run_rows, final_rows = runs[stream].result()
    assert first_run_rows and first_run_rows != final_rows
    assert_same_rows(final_rows, connect_duckdb(hostile_dir).sql(expected).fetchall())


@pytest.mark.parametrize(
    ("stream", "entity", "expected"),
    [
        ("customers", CUSTOMER, sql.STREAMED_CUSTOMERS),
        ("facts", FACT, sql.STREAMED_FACTS),
    ],
    ids=["customers", "facts"],
)
def test_upserts_match_batch_results_and_preserve_ids(
    runs, hostile_dir, stream, entity, expected
):
    _, first_run_rows, final_rows = runs[stream].result()
    rows_without_new_ids = (
        (None if row[-1] == "insert" else row[0], *row[1:]) for row in final_rows
    )
    assert_same_rows(
        rows_without_new_ids, connect_duckdb(hostile_dir).sql(expected).fetchall()
    )

    key_indices = [entity.schema.names.index(name) for name in entity.key]
    keys_before, keys_after = (
        {row[0]: [row[i] for i in key_indices] for row in rows}
        for rows in (first_run_rows, final_rows)
    )
    assert len(keys_after) == len(final_rows)
    assert keys_after | keys_before == keys_after


def test_unmatched_orders_are_quarantined_once(runs, spark, hostile_dir):
    output_dir, _, _ = runs["facts"].result()
    unmatched_df = upserts.unresolved_orders(Warehouse(spark, output_dir)).read()
    assert_same_rows(
        unmatched_df.collect(),
        connect_duckdb(hostile_dir).sql(sql.UNMATCHED_ORDERS).fetchall(),
    )


def test_streaming_report_matches_full_rebuild_and_preserves_ids(runs, hostile_dir):
    _, first_run_rows, final_rows = runs["report"].result()
    assert_same_rows(
        (row[1:] for row in final_rows),
        connect_duckdb(hostile_dir).sql(CUSTOMER_MART).fetchall(),
    )
    keys_before, keys_after = (
        {row[0]: (row[1], row[-2]) for row in rows}
        for rows in (first_run_rows, final_rows)
    )
    assert len(keys_after) == len(final_rows)
    assert keys_after | keys_before == keys_after


def test_stream_raises_when_source_table_is_missing(spark, hostile_dir, tmp_path):
    warehouse_dir = Warehouse(spark, str(tmp_path)).adopt(hostile_dir).folder
    for job, input_dir in [
        (report.stream_customer_report, warehouse_dir),
        (monitors.stream_daily_sales, f"{tmp_path}/typo"),
    ]:
        with pytest.raises(FileNotFoundError, match="has no"):
            job(spark, input_dir)


def test_single_customer_batch_rewrites_one_bucket_of_large_dimension(spark, tmp_path):
    incoming_orders = [order(1, customer_address="moved")]
    input_dir = write_tables(
        tmp_path / "in",
        d_customer=map(customer, range(1, 500)),
        src2_orders_customers=incoming_orders,
    )
    warehouse = Warehouse(spark, str(tmp_path / "out"), partition_above=0).adopt(
        input_dir
    )
    table = warehouse[CUSTOMER]
    table.replace(table.read())
    folders_before = table.folders

    upserts.start_customer_upsert(
        Arrivals(spark, input_dir), warehouse, lambda: LOAD_TIME
    ).awaitTermination()
    assert (
        len(table.folders) == len(folders_before) > 50
        and len(set(table.folders) - set(folders_before)) == 1
    )
    assert values(table.read().where("customer_address = 'moved'"), "customer_id") == [
        (1,)
    ]
    assert table.read().count() == 499
