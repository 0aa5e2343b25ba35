"""Detection of hot keys, which have too many rows for a single task.

Hot keys are detected by sampling. The sample only affects how rows are partitioned: results are
always computed from the full data.
"""

import logging
from collections.abc import Iterable, Sequence
from threading import Lock

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, desc

from guildhall.operators.sizing import is_tiny, shuffle_partitions

logger = logging.getLogger(__name__)

_SAMPLE_FRACTION = 0.01
# Lower counts are sampling noise and represent a few hundred rows at most.
_MIN_SAMPLE_HITS = 5
# A key is hot if it has more than 1 / _SLICES_PER_TASK of an average task's rows.
_SLICES_PER_TASK = 8


class HotKeys:
    """Lazily detects and caches the hot keys of a table.

    A key is a list of columns. The ``expected`` keys are checked together with the first requested
    key, so that a single table scan covers them all.
    """

    def __init__(self, rows: DataFrame, expected: Iterable[Sequence[str]] = ()):
        self._rows = rows
        self._expected = set(map(frozenset, expected))
        self._found: dict[frozenset[str], DataFrame | None] = {}
        self._searching = Lock()

    def of(self, key: Sequence[str]) -> DataFrame | None:
        """Return the hot values of ``key`` with their salt counts in ``_salts``, or None if there are none.

        The result is collected and marked for broadcast. This is safe at any table size: the hot key
        threshold limits it to fewer than ``_SLICES_PER_TASK`` rows per shuffle partition.
        """
        return self.of_each([key])[0]

    def of_each(self, keys: Iterable[Sequence[str]]) -> list[DataFrame | None]:
        """Like ``of``, for several keys in at most one table scan."""
        requested_keys = list(map(frozenset, keys))
        with self._searching:
            if not self._found.keys() >= set(requested_keys):
                uncached_keys = (
                    self._expected.union(requested_keys) - self._found.keys()
                )
                self._found |= dict.fromkeys(uncached_keys) | (
                    {} if is_tiny(self._rows) else self._find(uncached_keys)
                )
        return [self._found[key] for key in requested_keys]

    def _find(self, keys: set[frozenset[str]]) -> dict[frozenset[str], DataFrame]:
        spark = self._rows.sparkSession
        num_slices = _SLICES_PER_TASK * shuffle_partitions(spark)
        columns = sorted(frozenset().union(*keys))
        # The empty grouping set gives the total sample size.
        sample_counts = (
            self._rows.select(*columns)
            .sample(_SAMPLE_FRACTION, seed=0)
            .groupingSets([[], *map(sorted, keys)], *columns)
            .agg(F.grouping_id().alias("_left_out"), count("*").alias("_sightings"))
            .where(col("_sightings") >= _MIN_SAMPLE_HITS)
        )
        top_counts = (
            sample_counts.orderBy(desc("_sightings"))
            .limit(1 + num_slices * len(keys))
            .toArrow()
        )
        slice_size = (pc.max(top_counts["_sightings"]).as_py() or 0) / num_slices
        salt_count = ceil(col("_sightings") / slice_size).alias("_salts")
        hot_keys = {}
        for key in keys:
            grouping_id = sum(
                1 << bit
                for bit, name in enumerate(reversed(columns))
                if name not in key
            )
            hot_values = top_counts.filter(
                (pc.field("_left_out") == grouping_id)
                & (pc.field("_sightings") > slice_size)
            )
            if len(hot_values):
                logger.info("%d values of %s are hot", len(hot_values), sorted(key))
                hot_keys[key] = broadcast(
                    spark.createDataFrame(hot_values, sample_counts.schema).select(
                        *sorted(key), salt_count
                    )
                )
        return hot_keys
