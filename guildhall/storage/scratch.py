"""Materialize intermediate results to shared storage so that they survive executor loss."""

import atexit
import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from typing import Any

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from guildhall.functions.columns import alias_columns
from guildhall.operators.sizing import is_broadcastable
from guildhall.storage.files import OwnedFolder

# Spark's default codec, Snappy, produces much larger files for ids and text.
COMPRESSION = "zstd"

_scope: ContextVar[list[OwnedFolder] | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="guildhall-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory and register it for cleanup."""
    folder = OwnedFolder(spark, get_checkpoint_dir(spark), f"guildhall-{label}")
    if (scoped_folders := _scope.get()) is not None:
        scoped_folders.append(folder)
    else:
        atexit.register(_remove_at_exit, folder)
    return folder.uri


def _remove_at_exit(folder: OwnedFolder) -> None:
    # The JVM may already have shut down.
    with suppress(Py4JError, ConnectionError):
        folder.remove()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created inside the block when it exits.

    Use this around work that writes its results to published tables. Directories created outside
    any scope are kept until the process exits, because a lazy DataFrame may still read them.
    """
    scoped_folders: list[OwnedFolder] = []
    token = _scope.set(scoped_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scoped_folders:
            folder.remove()


def write_with_metrics(
    rows: DataFrame, write: Callable[[DataFrame], None], measures: Mapping[str, Column]
) -> dict[str, Any]:
    """Write a DataFrame and return aggregate metrics computed in the same pass.

    The metrics are observed in the write stage, where Spark counts a retried task only once.
    """
    if not measures:
        write(rows)
        return {}
    observation = Observation()
    write(rows.observe(observation, *alias_columns(measures)))
    return observation.get


def materialize_with_metrics(
    rows: DataFrame, spark: SparkSession | None = None, /, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also return the named aggregate metrics.

    The result is read back with ``spark`` if given, otherwise with the DataFrame's own session.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark, "step")
    metrics = write_with_metrics(
        rows, lambda df: df.write.parquet(path, compression=COMPRESSION), measures
    )
    return spark.read.schema(rows.schema).parquet(path), metrics


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it to scratch storage.

    Unlike a checkpoint, Parquet allows column pruning in later steps and gives the planner
    accurate size statistics.
    """
    return materialize_with_metrics(rows)[0]


def materialize_if_costly(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame for reuse, unless it is broadcastable and so cheaper to recompute."""
    return rows if is_broadcastable(rows) else materialize(rows)
