"""Test top-k search against a brute-force reference."""

from math import floor, inf, nan

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from guildhall.llm.search import (
    SortedLists,
    nearest_embeddings,
    quantize,
    threshold_search,
)
from guildhall.llm.sql import NEAREST_EMBEDDINGS
from tests.llm.support import run_sql, stored
from tests.support import assert_same_rows, values


def create_quantized_vectors(spark, rows):
    return quantize(
        stored(spark, {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}, rows)
    )


def best(query_id, vectors, k):
    scores = [
        (-sum(a * b for a, b in zip(vectors[query_id], vector)), vec_id)
        for vec_id, vector in vectors.items()
        if vec_id != query_id
    ]
    return [
        (query_id, rank, vec_id, -score)
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
    ]


@given(
    st.lists(
        st.lists(st.integers(-3, 3), min_size=3, max_size=3), min_size=1, max_size=60
    ),
    st.integers(1, 7),
)
def test_sorted_lists_match_brute_force_with_ties(rows, k):
    ids = np.arange(len(rows))[::-1]
    neighbor_ids, scores, _ = SortedLists(ids, np.array(rows)).top(
        np.array(rows[0]), k, ids[0]
    )
    assert list(zip(neighbor_ids, scores)) == [
        hit[2:] for hit in best(ids[0], dict(zip(ids, rows)), k)
    ]


def test_score_bound_terminates_search_early():
    vectors = np.random.default_rng(0).integers(-1000, 1000, (20_000, 3))
    neighbor_ids, _, num_scored = SortedLists(np.arange(len(vectors)), vectors).top(
        vectors[0], 5, 0
    )
    assert list(neighbor_ids) == [
        hit[2] for hit in best(0, dict(enumerate(vectors.tolist())), 5)
    ]
    assert num_scored < len(vectors) / 2


def test_handles_duplicate_vectors_across_shards_and_blocks(cluster_like):
    matrix = np.random.default_rng(1).normal(size=(150, 6)).astype(np.float32)
    matrix[::3] = matrix[0]
    quantized = {
        vec_id: [floor(256 * x) for x in row]
        for vec_id, row in enumerate(matrix.tolist())
    }
    vectors_df = create_quantized_vectors(cluster_like, enumerate(matrix.tolist()))
    neighbors_df = threshold_search(
        vectors_df.where("vec_id % 10 = 0"), vectors_df, 4, shard_rows=50, block_rows=8
    )
    assert values(neighbors_df) == [
        hit for query_id in range(0, 150, 10) for hit in best(query_id, quantized, 4)
    ]


def test_handles_ragged_duplicate_and_invalid_vectors(spark):
    valid_rows = [
        (0, [1, 1]),
        (1, [2]),
        (2, []),
        (3, [0, -0.001, 9]),
        (3, [5, 5]),
        (1, [2]),
    ]
    invalid_rows = [
        (4, None),
        (5, [1, None]),
        (6, [nan, 1]),
        (7, [inf, 1]),
        (8, [1e30, 1]),
        (None, [9, 9]),
    ]
    vectors_df = create_quantized_vectors(spark, valid_rows + invalid_rows)
    assert values(
        threshold_search(vectors_df.where("vec_id IN (0, 2)"), vectors_df, 5)
    ) == [
        (0, 1, 1, 131072),
        (0, 2, 2, 0),
        (0, 3, 3, -256),
        (2, 1, 0, 0),
        (2, 2, 1, 0),
        (2, 3, 3, 0),
    ]


def test_returns_no_rows_without_candidates(spark):
    empty_df = create_quantized_vectors(spark, [])
    single_df = create_quantized_vectors(spark, [(0, [1.0])])
    for queries_df, vectors_df in [
        (empty_df, empty_df),
        (single_df, empty_df),
        (single_df, single_df),
    ]:
        assert threshold_search(queries_df, vectors_df, 5).collect() == []


def test_job_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.01"
    assert_same_rows(
        nearest_embeddings(spark, str(data_dir)).collect(),
        run_sql(data_dir, "embeddings", NEAREST_EMBEDDINGS),
    )
