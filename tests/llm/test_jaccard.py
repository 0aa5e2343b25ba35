"""Tests for the Jaccard similarity join against a brute-force pairwise comparison of Python sets."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from guildhall.llm import shingles
from guildhall.llm.jaccard import (
    JaccardJoin,
    build_bitmaps,
    near_duplicate_classes,
    intersection_sizes,
    remove_near_duplicates,
)
from tests.llm.support import create_documents, generate_words, read_table_rows
from tests.shuffles import measure_shuffle
from tests.support import values

HASHES = st.sets(st.integers(-(2**63), 2**63 - 1), max_size=50)


def shingle_set(text, width=5):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def brute_force_similar_pairs(shingle_sets, threshold=Fraction(4, 5)):
    for (left_id, left), (right_id, right) in combinations(
        sorted(shingle_sets.items()), 2
    ):
        if (overlap := len(left & right)) and overlap >= threshold * (
            len(left) + len(right) - overlap
        ):
            yield left_id, right_id, overlap / (len(left) + len(right) - overlap)


def brute_force_clusters(rows):
    shingle_sets = {doc_id: shingle_set(text) for doc_id, text in rows}
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left_id, right_id, _ in brute_force_similar_pairs(shingle_sets):
        if clusters[left_id] is not clusters[right_id]:
            merged = clusters[left_id] | clusters[right_id]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingle_sets[doc_id]), min(clusters[doc_id]))
        for doc_id in sorted(shingle_sets)
    ]


def generate_near_threshold_corpus():
    """Generate variants above and below the similarity threshold: a large cluster, a chain, and a shared passage."""
    rng = random.Random(0)
    base_words = generate_words(0, 120)
    passage = generate_words(1, 60)

    def apply_random_edits(words, num_edits):
        words = list(words)
        for _ in range(num_edits):
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 2)] = [
                rng.choice("xyz")
            ] * rng.randint(0, 2)
        return words

    texts = [apply_random_edits(base_words, rng.randint(0, 5)) for _ in range(200)]
    texts += [generate_words(2, 400)[start : start + 80] for start in range(0, 300, 7)]
    texts += [generate_words(3, 200)[:length] for length in range(5, 200, 9)]
    texts += [
        passage + generate_words(10 + suffix_length, suffix_length)
        for suffix_length in range(40)
    ]
    texts += [generate_words(seed, 9, vocabulary=3) for seed in range(60)]
    rng.shuffle(texts)
    return list(enumerate(map(" ".join, texts), -20))


def generate_near_duplicates(num_copies, seed=0):
    """Generate copies of a text with two words replaced in each. Copies match only if they share an edit position."""
    rng, texts = random.Random(seed), []
    for copy_id in range(num_copies):
        words = [f"s{seed}w{position}" for position in range(150)]
        for position in rng.sample(range(5, 145, 5), 2):
            words[position] = f"c{copy_id}"
        texts.append(" ".join(words))
    return texts


@given(HASHES.filter(bool), HASHES, HASHES)
def test_bitmap_hamming_distance_is_bounded_by_symmetric_difference(
    shared, left, right
):
    left_set = shared | left
    right_set = shared | right
    arrays = [np.array(sorted(hashes)) for hashes in (left_set, right_set)]
    assert np.bitwise_count(np.bitwise_xor(*build_bitmaps(arrays))).sum() <= len(
        left_set ^ right_set
    )
    assert intersection_sizes(arrays[0], arrays).tolist() == [
        len(left_set),
        len(left_set & right_set),
    ]


def test_clusters_match_brute_force_with_small_blocks_and_common_shingles(
    cluster_like, monkeypatch
):
    monkeypatch.setattr(shingles, "_SAMPLE_FRACTION", 0.2)
    rows = generate_near_threshold_corpus()
    assert values(
        JaccardJoin(block_sets=16).classes(create_documents(cluster_like, rows))
    ) == brute_force_clusters(rows)


def test_preserves_components_and_singletons_in_groups_without_hub_document(spark):
    groups = (
        generate_near_duplicates(num_copies, seed)
        for seed, num_copies in enumerate([5, 10, 14, 18, 25, 40, 120] * 2)
    )
    rows = list(enumerate(text for group in groups for text in group))
    assert values(
        JaccardJoin(block_sets=3).classes(create_documents(spark, rows))
    ) == brute_force_clusters(rows)


def test_shuffle_size_scales_roughly_linearly_for_group_without_hub_document(spark):
    def measure_shuffle_size(num_copies):
        docs_df = create_documents(
            spark, enumerate(generate_near_duplicates(num_copies))
        )
        return measure_shuffle(
            spark, lambda: JaccardJoin(block_sets=32).classes(docs_df)
        ).size

    assert measure_shuffle_size(2400) < 5 * measure_shuffle_size(600)


@pytest.mark.parametrize("threshold, width", [("0.8", 5), ("0.5", 2)])
def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, threshold, width):
    rows = generate_near_threshold_corpus()
    shingle_sets = {
        doc_id: frozenset(shingle_set(text, width)) for doc_id, text in rows
    }
    representatives = {
        doc_shingles: doc_id for doc_id, doc_shingles in reversed(shingle_sets.items())
    }
    pairs_df, members_df = JaccardJoin(float(threshold), width, block_sets=50).pairs(
        create_documents(spark, rows)
    )
    assert values(members_df) == [
        (doc_id, len(doc_shingles), representatives[doc_shingles])
        for doc_id, doc_shingles in shingle_sets.items()
    ]
    assert values(pairs_df) == list(
        brute_force_similar_pairs(
            {doc_id: doc_shingles for doc_shingles, doc_id in representatives.items()},
            Fraction(threshold),
        )
    )


def test_handles_edge_case_rows_exact_threshold_and_long_texts(spark):
    words = [f"u{i}" for i in range(14)]
    long_doc = generate_words(7, 300_000)
    texts = [
        None,
        None,
        "",
        " \n",
        "Two words",
        "two\tWORDS ",
        "É",
        "é",
        " ".join(words),
        " ".join(words[:12]),
    ]
    texts += [
        " ".join(words[3:]),
        " ".join(long_doc),
        " ".join(long_doc[20_000:]),
        " ".join(long_doc[:200_000] + generate_words(8, 99_000)),
    ]
    rows = list(enumerate(texts))
    docs_df = create_documents(
        spark,
        [*rows, rows[8], (9, "a smaller set under a used id"), (None, "two words")],
    )
    expected = brute_force_clusters(rows)
    assert [component for *_, component in expected] == [
        0,
        1,
        2,
        3,
        4,
        4,
        6,
        7,
        8,
        8,
        10,
        11,
        11,
        13,
    ]
    assert values(JaccardJoin().classes(docs_df)) == expected


def test_deduplication_keeps_one_document_per_cluster_and_preserves_columns(spark):
    docs_df = create_documents(spark, [(1, "a"), (2, "A"), (3, "b")])
    deduplicated_df = remove_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert values(deduplicated_df, "doc_id", "component_id") == [
        (1, "extra"),
        (3, "extra"),
    ]


def test_deduplication_keeps_one_row_per_cluster_with_null_or_duplicate_ids(
    cluster_like,
):
    unique_rows = [(None, "c"), (1, "a"), (2, "b"), (3, "d"), (3, "e"), (4, None)]
    duplicate_rows = [(None, "a"), (None, "c"), (2, "A"), (4, None), *[(1, "a")] * 500]
    docs_df = create_documents(cluster_like, unique_rows + duplicate_rows)
    deduplicated_df = remove_near_duplicates(docs_df)
    assert (
        deduplicated_df.dtypes == docs_df.dtypes
        and values(deduplicated_df, "doc_id", "text") == unique_rows
    )


def test_handles_empty_input(spark):
    assert JaccardJoin().classes(create_documents(spark, [])).collect() == []


def test_job_matches_brute_force_on_sample_corpus(spark, data_root):
    rows = read_table_rows(data_root / "sf0.001", "documents", "doc_id", "text")
    assert values(
        near_duplicate_classes(spark, str(data_root / "sf0.001"))
    ) == brute_force_clusters(rows)
