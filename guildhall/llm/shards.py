"""Shuffle one small record per token without the overhead of one Spark row per token.

Records are the columns of an int64 matrix. Each task compresses all records for a shard into a
single row, called a *slice*. Spark shuffles the slices, and the shard's task decodes them into one matrix.

With very many shards, each slice would hold only a few records, so the shuffle runs in two stages: a
relay partition merges slices from many map tasks for a group of shards, then repartitions them by shard.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from math import ceil, sqrt
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from guildhall.llm.arrays import find_run_starts
from guildhall.llm.tasks import map_partitions
from guildhall.operators.sizing import (
    input_bytes,
    shuffle_partitions,
    max_partition_bytes,
)
from guildhall.session import configured

SLICES_SCHEMA = pa.schema(
    {"kind": pa.string(), "shard": pa.int32(), "records": pa.binary()}
)

# The records received by one shard, keyed by record kind.
type Shard = dict[str, np.ndarray]
type Batches = Iterator[pa.RecordBatch]

_SHARDS_PER_SPLIT = 4
_SMALLEST_SHARE = 1 << 20
_MOST_DIRECT_SHARDS = 8192
# Spark's upper limit on the number of shuffle partitions.
_MAX_SHARDS = 1 << 24

_RELAY_PREFIX = "relayed "
_LOW_BYTES = 3


@dataclass(frozen=True)
class ShardPartitioner:
    """Partitions records into ``count`` hash ranges, using relays when ``count`` exceeds ``most_direct``."""

    count: int
    most_direct: int = _MOST_DIRECT_SHARDS

    @classmethod
    def for_corpus(cls, docs: DataFrame) -> Self:
        """Create a partitioner sized so that each shard holds a fraction of one file split's tokens."""
        spark = docs.sparkSession
        size_bytes = input_bytes(docs)
        min_shards = ceil(_SHARDS_PER_SPLIT * size_bytes / max_partition_bytes(spark))
        count = max(
            1,
            min_shards,
            min(
                spark.sparkContext.defaultParallelism,
                ceil(size_bytes / _SMALLEST_SHARE),
            ),
        )
        if count > _MAX_SHARDS:
            # Spark reports the maximum possible size for a source whose size it cannot estimate.
            count = shuffle_partitions(spark)
        return cls(count, _MOST_DIRECT_SHARDS)

    def scaled(self, fraction: float) -> Self:
        """Return a partitioner sized for the given fraction of the records."""
        return replace(self, count=ceil(self.count * fraction))

    @property
    def group(self) -> int:
        """The number of consecutive shards per relay group, or 1 if relays are not used."""
        return 1 if self.count <= self.most_direct else ceil(sqrt(self.count))

    def deal(
        self, kind: str, hashes: np.ndarray, records: np.ndarray
    ) -> pa.RecordBatch:
        """Partition records into slices by hash range. Sorted records compress best."""
        shard_ids = ((hashes >> 32) + (1 << 31)) * self.count >> 32
        if self.group == 1 or (shard_ids == shard_ids[:1]).all():
            return _build_slices(kind, shard_ids, records)
        return _build_slices(
            _RELAY_PREFIX + kind,
            shard_ids - shard_ids % self.group,
            np.vstack([records, shard_ids]),
        )

    def gather(
        self,
        slices: DataFrame,
        func: Callable[[Shard], Iterable[pa.RecordBatch]],
        schema: pa.Schema = SLICES_SCHEMA,
    ) -> DataFrame:
        """Shuffle slices to their shards and call ``func`` once per non-empty shard."""

        def process_shard(batches: Batches) -> Batches:
            if records_by_kind := group_by_kind(batches):
                yield from func(records_by_kind)

        if self.group > 1:
            # Derive the relay from the source partition id so that routing is deterministic across task retries.
            relay = (col("shard") + spark_partition_id() % self.group) % self.count
            relay_slices = slices.withColumn("relay", relay).repartitionById(
                self.count, "relay"
            )
            slices = map_partitions(
                relay_slices.drop("relay"), _forward_relayed, SLICES_SCHEMA
            )
        return map_partitions(
            slices.repartitionById(self.count, "shard"), process_shard, schema
        )


def map_slices(
    slices: DataFrame,
    func: Callable[[np.ndarray], Iterable[pa.RecordBatch]],
    schema: pa.Schema = SLICES_SCHEMA,
) -> DataFrame:
    """Apply ``func`` to the records of each slice without shuffling."""

    def process_slices(batches: Batches) -> Batches:
        for batch in batches:
            for payload in batch["records"]:
                yield from func(_unpack([payload.as_py()]))

    return map_partitions(slices, process_slices, schema)


def group_by_kind(batches: Iterable[pa.RecordBatch]) -> Shard:
    """Decode slices into one record matrix per kind."""
    payloads_by_kind = defaultdict(list)
    for batch in batches:
        for kind, payload in zip(
            batch["kind"].to_pylist(), batch["records"].to_pylist(), strict=True
        ):
            payloads_by_kind[kind].append(payload)
    return {kind: _unpack(payloads) for kind, payloads in payloads_by_kind.items()}


def _build_slices(
    kind: str, shard_ids: np.ndarray, records: np.ndarray
) -> pa.RecordBatch:
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    shard_ids, records = shard_ids[order], records.take(order, axis=1)
    starts = find_run_starts(shard_ids[np.newaxis])
    compress = zstandard.ZstdCompressor(level=1).compress
    payloads = [
        compress(_encode(part)) for part in np.split(records, starts, axis=1)[1:]
    ]
    return pa.record_batch(
        [[kind] * len(payloads), shard_ids[starts], payloads], schema=SLICES_SCHEMA
    )


def _forward_relayed(batches: Batches) -> Batches:
    relayed_batches = []
    for batch in batches:
        is_relayed = pc.starts_with(batch["kind"], _RELAY_PREFIX)
        relayed_batches.append(batch.filter(is_relayed))
        yield batch.filter(pc.invert(is_relayed))
    for kind, records in group_by_kind(relayed_batches).items():
        yield _build_slices(kind.removeprefix(_RELAY_PREFIX), records[-1], records[:-1])


def _encode(records: np.ndarray) -> bytes:
    """Serialize a matrix for compression: group bytes by significance and omit unused high bytes."""
    values = records.astype("<i8").ravel()
    value_bytes = values.view(np.uint8).reshape(-1, 8)
    is_wide = values >> 8 * _LOW_BYTES != 0
    byte_planes = (
        value_bytes[:, :_LOW_BYTES].T,
        value_bytes.compress(is_wide, axis=0)[:, _LOW_BYTES:].T,
    )
    return b"".join(
        part.tobytes()
        for part in (np.array(records.shape, "<i4"), np.packbits(is_wide), *byte_planes)
    )


def _decode(encoded: bytes) -> np.ndarray:
    num_fields, num_records = np.frombuffer(encoded, "<i4", 2).tolist()
    size = num_fields * num_records
    data = np.frombuffer(encoded, np.uint8, offset=8)
    wide_indices = np.flatnonzero(np.unpackbits(data, count=size))
    data = data[ceil(size / 8) :]
    value_bytes = np.zeros((size, 8), np.uint8)
    for byte in range(_LOW_BYTES):
        value_bytes[:, byte] = data[byte * size : (byte + 1) * size]
    value_bytes[wide_indices, _LOW_BYTES:] = (
        data[_LOW_BYTES * size :].reshape(8 - _LOW_BYTES, -1).T
    )
    return value_bytes.view("<i8").reshape(num_fields, num_records)


def _unpack(payloads: list[bytes]) -> np.ndarray:
    decompress = zstandard.ZstdDecompressor().decompress
    return np.hstack([_decode(decompress(payload)) for payload in payloads])


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes each write's shuffle files as soon as the write succeeds."""
    return configured(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )
