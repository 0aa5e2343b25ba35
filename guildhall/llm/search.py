"""Exact top-k inner-product search with the threshold algorithm.

See Fagin, Lotem and Naor, "Optimal aggregation algorithms for middleware" (PODS 2001). Vectors are
hash-partitioned into shards and queries into blocks, both of bounded size. Each task sorts one shard by
every dimension and runs one block of queries against those lists; Spark then merges the per-shard results.
Partitioning is by id, so many copies of the same vector do not cause skew.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from guildhall.llm.corpus import read_table
from guildhall.llm.tasks import map_partitions

_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)
_INITIAL_DEPTH = 8
# The inner product of two vectors fits in int64 if both squared norms are below this limit.
_MAX_SQUARED_NORM = 9.2e18


class SortedLists:
    """An index over vectors with unique ids, holding one list per dimension in ascending order of value."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids, self._vectors = ids, vectors
        self._lists = np.argsort(vectors.T, axis=1)

    def top(
        self, query: np.ndarray, k: int, query_id: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top-k ids and scores, excluding ``query_id``, and the number of vectors scored.

        Lists are scanned ascending for negative query components and descending for positive ones, doubling
        the depth each round. The last values read give an upper bound on any unseen vector's score. The search
        stops once the k-th score strictly exceeds that bound, since a smaller id could still win a tie.
        """
        size = len(self._ids)
        if not query.any():
            ids = np.sort(self._ids[self._ids != query_id])[:k]
            return ids, np.zeros_like(ids), 0
        negative_dims = np.flatnonzero(query < 0)
        positive_dims = np.flatnonzero(query > 0)
        dimensions = np.concatenate([negative_dims, positive_dims])
        unseen = self._ids != query_id
        ids = scores = np.empty(0, np.int64)
        depth = n_scored = 0
        while unseen.any():
            step = slice(depth, depth := min(size, max(2 * depth, _INITIAL_DEPTH)))
            candidates = np.vstack(
                [
                    self._lists[negative_dims, step],
                    self._lists[:, ::-1][positive_dims, step],
                ]
            )
            is_candidate = np.zeros(size, bool)
            is_candidate[candidates.ravel()] = True
            new_indices = np.flatnonzero(is_candidate & unseen)
            unseen[new_indices] = False
            n_scored += len(new_indices)
            ids, scores = _top_k(
                np.concatenate([ids, self._ids[new_indices]]),
                np.concatenate(
                    [scores, self._vectors.take(new_indices, axis=0) @ query]
                ),
                k,
            )
            upper_bound = sum(
                (
                    query[dimensions] * self._vectors[candidates[:, -1], dimensions]
                ).tolist()
            )
            if len(scores) == k and int(scores[-1]) > upper_bound:
                break
        return ids, scores, n_scored


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each valid ``embedding`` as floor(scale * x), returning ``vec_id`` and the integer ``vector``.

    A row is dropped if its id, its vector or any component is null, if any component is not
    finite, or if the scaled vector's squared norm would overflow int64.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    valid_embeddings = embeddings.where(
        isnotnull("vec_id") & (squared_norm < _MAX_SQUARED_NORM)
    )
    vector = transform(scaled, lambda x: floor(x))
    return valid_embeddings.select(col("vec_id").cast("long"), vector.alias("vector"))


def threshold_search(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    shard_rows: int = 8192,
    block_rows: int = 16384,
) -> DataFrame:
    """Return each query's top-k vectors by inner product: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs must be in the format returned by ``quantize``. A query never matches its own id, ties
    are broken by smallest id, and all candidates are returned if there are fewer than k. Shorter or
    empty vectors are zero-padded. Rows are deduplicated by id, keeping the lexicographically
    smallest vector. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    n_shards = max(1, ceil(vectors.count() / shard_rows))
    n_blocks = max(1, ceil(queries.count() / block_rows))

    def bucket_id(n_buckets: int) -> Column:
        return pmod(xxhash64("vec_id"), lit(n_buckets)).cast("int")

    def replicate(df: DataFrame, tile_ids: Column, is_query: bool) -> DataFrame:
        return df.select(
            explode(tile_ids).alias("tile"),
            "vec_id",
            "vector",
            lit(is_query).alias("asks"),
        )

    tiles = replicate(
        vectors,
        sequence(bucket_id(n_shards), lit(n_blocks * n_shards - 1), lit(n_shards)),
        False,
    ).union(
        replicate(
            queries,
            sequence(
                bucket_id(n_blocks) * n_shards, (bucket_id(n_blocks) + 1) * n_shards - 1
            ),
            True,
        )
    )
    hits = map_partitions(
        tiles.repartitionById(n_blocks * n_shards, "tile"),
        partial(_search_tile, k),
        _HITS_SCHEMA,
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_stride: int = 50
) -> DataFrame:
    """Find the k nearest neighbors of each embedding whose id is a multiple of ``query_stride``."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"))
    return threshold_search(
        vectors.where(col("vec_id") % query_stride == 0), vectors, k
    )


def _search_tile(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (tile_batches := list(batches)):
        return
    tile = pa.Table.from_batches(tile_batches)
    lengths = pc.list_value_length(tile["vector"]).to_numpy()
    matrix = np.zeros((len(tile), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, np.newaxis]] = pc.list_flatten(
        tile["vector"]
    ).to_numpy()
    ids = tile["vec_id"].to_numpy()
    is_query = tile["asks"].to_numpy()

    index = SortedLists(*_deduplicate_by_id(ids[~is_query], matrix[~is_query]))
    hits = [np.empty((3, 0), np.int64)]
    for query_id, query in zip(
        *_deduplicate_by_id(ids[is_query], matrix[is_query]), strict=True
    ):
        neighbor_ids, scores, _ = index.top(query, k, query_id)
        hits.append(
            np.stack([np.full_like(neighbor_ids, query_id), neighbor_ids, scores])
        )
    yield pa.record_batch(list(np.hstack(hits)), schema=_HITS_SCHEMA)


def _deduplicate_by_id(
    ids: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    unique_rows = np.unique(np.column_stack([ids, vectors]), axis=0)
    ids, first_indices = np.unique(unique_rows[:, 0], return_index=True)
    return ids, unique_rows[first_indices, 1:]


def _top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    if len(scores) > k:
        is_candidate = scores >= np.partition(scores, -k)[-k]
        ids = ids[is_candidate]
        scores = scores[is_candidate]
    order = np.lexsort([ids, -scores])[:k]
    return ids[order], scores[order]
