"""Tests for concurrent table writes in one Spark session."""

import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql.functions import udf

from guildhall.schemas import LONG, TEXT, layout
from guildhall.session import configured_jointly
from guildhall.storage.table import _UNSORTED_WRITE_SETTINGS, Table


def test_partitioned_write_succeeds_when_concurrent_unsorted_write_ends_first(
    spark, tmp_path
):
    planned_marker = tmp_path / "planned"
    other_done_marker = tmp_path / "other_ended"

    def wait_for(marker):
        deadline = time.monotonic() + 120
        while not marker.exists():
            if time.monotonic() > deadline:
                raise TimeoutError(marker)
            time.sleep(0.05)

    @udf("string")
    def get_period_blocking(row_id):
        planned_marker.touch()
        wait_for(other_done_marker)
        return f"2024-{row_id % 12 + 1:02}"

    df = spark.range(120, numPartitions=2).withColumn(
        "report_period", get_period_blocking("id")
    )
    table = Table(
        spark,
        str(tmp_path / "table"),
        layout(id=LONG, report_period=TEXT),
        "report_period",
        0,
    )
    with ThreadPoolExecutor(1) as pool:
        with configured_jointly(spark, _UNSORTED_WRITE_SETTINGS):
            write_future = pool.submit(table.replace, df)
            wait_for(planned_marker)
        other_done_marker.touch()
        write_future.result()

    assert sorted(map(tuple, table.read().collect())) == [
        (n, f"2024-{n % 12 + 1:02}") for n in range(120)
    ]
    assert len(table.read().inputFiles()) == 12
