"""A large mart costs no more per row to write than a small one. All personal data is synthetic."""

from contextlib import ExitStack
from datetime import date
from hashlib import shake_128

from pyspark.sql.functions import col, when

from guildhall.marts.reports import CRAFTSMAN_REPORT
from guildhall.marts.store import ReportMart
from guildhall.plans.refresh import rebuild_report, refresh_report
from guildhall.session import configured, configured_jointly
from guildhall.storage.table import Table
from guildhall.warehouse.star import Star
from tests.support import craftsman, customer, make_fact, product, values, write_tables

BUILD_DATE = date(2024, 12, 1)
OWNERS, MONTHS, TEXT_BYTES = 50, 12, 8192
MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def test_large_mart_does_not_duplicate_address_storage_per_month(
    cluster_like, tmp_path, monkeypatch
):
    addresses = (
        shake_128(str(i).encode()).hexdigest(TEXT_BYTES // 2) for i in range(OWNERS)
    )
    folder = write_tables(
        tmp_path / "in",
        f_order=[
            make_fact(n, f"2023-{n // OWNERS + 1:02}-01", craftsman_id=n % OWNERS)
            for n in range(OWNERS * MONTHS)
        ],
        d_craftsman=[
            craftsman(i, craftsman_address=address)
            for i, address in enumerate(addresses)
        ],
        d_customer=[customer(1)],
        d_product=[product(1)],
    )
    monkeypatch.setattr("guildhall.storage.table.input_bytes", lambda df: 1 << 40)
    star = Star.read(cluster_like, folder)
    mart = ReportMart(cluster_like, str(tmp_path / "out"), CRAFTSMAN_REPORT)
    rebuild_report(mart, star, BUILD_DATE)
    refresh_report(mart, star, BUILD_DATE)

    assert mart.rows().count() == mart.cells.properties["updated"] == OWNERS * MONTHS
    assert (
        sum(file.stat().st_size for file in (tmp_path / "out").rglob("*.parquet"))
        < 2 * OWNERS * TEXT_BYTES
    )


def test_split_table_is_written_without_sorting(spark, tmp_path):
    df = spark.range(100).withColumn(
        "section", when(col("id") % 10 > 0, "mart").otherwise("quarantine")
    )
    table = Table(spark, str(tmp_path), df.schema, split_by="section")
    table.replace(df)

    spark._jsc.sc().listenerBus().waitUntilEmpty()
    plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert "WriteFiles" in plan and "Sort (" not in plan
    assert values(table.read().groupBy("section").count()) == [
        ("mart", 90),
        ("quarantine", 10),
    ]


def test_overlapping_config_contexts_keep_settings_until_last_exit(spark):
    with configured(spark, {MAX_WRITERS_KEY: "1"}), ExitStack() as first_context:
        first_context.enter_context(configured_jointly(spark, {MAX_WRITERS_KEY: "4"}))
        with configured_jointly(spark, {MAX_WRITERS_KEY: "4"}):
            first_context.close()
            assert spark.conf.get(MAX_WRITERS_KEY) == "4"
        assert spark.conf.get(MAX_WRITERS_KEY) == "1"
