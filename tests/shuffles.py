"""Measure the shuffle writes and disk spill of a callable using a temporary Spark event log."""

import json
from collections.abc import Callable
from pathlib import Path
from tempfile import TemporaryDirectory
from typing import NamedTuple

from pyspark.sql import SparkSession


class ShuffleMetrics(NamedTuple):
    rows: int
    size: int
    spilled: int


def measure_shuffle(
    spark: SparkSession, action: Callable[[], object]
) -> ShuffleMetrics:
    jvm, sc = spark._jvm, spark._jsc.sc()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "work", jvm.scala.Option.empty(), log_uri, conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            action()
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        with Path(log_dir, "work").open() as log_file:
            end_events = [
                json.loads(line)
                for line in log_file
                if line.startswith('{"Event":"SparkListenerTaskEnd"')
            ]
    task_metrics = [
        event["Task Metrics"] for event in end_events if "Task Metrics" in event
    ]
    return ShuffleMetrics(
        rows=sum(
            metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
            for metrics in task_metrics
        ),
        size=sum(
            metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
            for metrics in task_metrics
        ),
        spilled=sum(metrics["Disk Bytes Spilled"] for metrics in task_metrics),
    )
