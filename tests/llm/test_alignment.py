"""Tests for banded Smith-Waterman alignment against a naive cell-by-cell reference implementation."""

from collections import defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from guildhall.llm.alignment import (
    GAP,
    MATCH,
    MISMATCH,
    Band,
    SeedHits,
    find_candidate_bands,
    find_local_alignments,
)

WORDS = st.lists(st.integers(0, 3), min_size=1, max_size=25)


def reference_alignment_score(pattern, text, low, high):
    scores = defaultdict(int)
    for i, pattern_token in enumerate(pattern):
        for j, text_token in enumerate(text):
            if low <= j - i <= high:
                diagonal_score = scores[i - 1, j - 1] + (
                    MATCH if pattern_token == text_token else MISMATCH
                )
                scores[i, j] = max(
                    0, diagonal_score, scores[i - 1, j] + GAP, scores[i, j - 1] + GAP
                )
    return max(scores.values(), default=0)


@given(WORDS, WORDS, st.integers(-30, 30), st.integers(0, 60))
def test_best_alignment_in_band_matches_reference(pattern, text, low, width):
    alignments = list(
        find_local_alignments(
            np.array(pattern), np.array(text), Band(0, 0, low, low + width, 0, 99), 1
        )
    )
    assert max(
        (alignment.score for alignment in alignments), default=0
    ) == reference_alignment_score(pattern, text, low, low + width)
    for score, start, end, matched in alignments[:1]:
        assert (pattern[matched[0]], pattern[matched[-1]]) == (
            text[start],
            text[end - 1],
        )
        assert (
            reference_alignment_score(
                pattern[matched[0] : matched[-1] + 1], text[start:end], -99, 99
            )
            >= score
        )


def test_finds_multiple_partial_matches_of_pattern():
    pattern = np.array([7, 7, 1, 2, 3])
    text = np.array([1, 2, 3, -1, 1, 2, -1, 3])
    alignments = find_local_alignments(pattern, text, Band(0, 0, -4, 6, 1, 99), 5)
    assert list(alignments) == [(6, 0, 3, [2, 3, 4]), (5, 4, 8, [2, 3, 4])]


def test_candidate_bands_require_minimum_seed_weight():
    seeds = [
        (0, 512, 0, 500, 1),
        (0, 210, 0, 200, 1),
        (0, 90, 0, 0, 1),
        (1, 11, 0, 0, 1),
        (1, 11, 1, 0, 2),
    ]
    bands = find_candidate_bands(
        SeedHits(*np.array(seeds).T), margins=np.array([3, 5]), needed=np.array([2, 2])
    )
    assert list(bands) == [Band(0, 0, 7, 15, 72, 628), Band(1, 1, 6, 16, 0, 128)]
