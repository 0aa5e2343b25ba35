"""Helpers for configuring a Spark session and running independent steps concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import copy_context
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Lets AQE use a shuffled hash join, avoiding both sorts, if all partitions of one side are this small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # One refresh generates more than the default 100 classes, so streams would recompile every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every Column would double planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Maps (session, settings) to a reference count and the ExitStack that restores the previous values.
_shared_settings_refs: dict[tuple[SparkSession, frozenset], tuple[int, ExitStack]] = {}
_shared_settings_lock = Lock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session with the project defaults. The caller sets master, memory and partition counts."""
    merged = {**SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("guildhall").config(map=merged).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def configured_jointly(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Like ``configured``, but reference-counted across threads: the last exit restores the settings."""
    ref_key = spark, frozenset(settings.items())
    with _shared_settings_lock:
        ref_count, exit_stack = _shared_settings_refs.get(ref_key, (0, ExitStack()))
        if not ref_count:
            exit_stack.enter_context(configured(spark, settings))
        _shared_settings_refs[ref_key] = ref_count + 1, exit_stack
    try:
        yield
    finally:
        with _shared_settings_lock:
            ref_count, exit_stack = _shared_settings_refs.pop(ref_key)
            if ref_count > 1:
                _shared_settings_refs[ref_key] = ref_count - 1, exit_stack
            else:
                exit_stack.close()


def run_concurrently[T](
    spark: SparkSession, steps: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent steps concurrently, so that straggler tasks don't leave the cluster idle.

    All steps finish before the first failure, if any, is raised.
    """
    steps = list(steps)
    if len(steps) < 2:
        return [step() for step in steps]
    # Wrap each step separately: every thread needs its own copy of the caller's job group and pool.
    targets = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(len(targets)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]
