"""Seed-and-extend alignment of short patterns in long texts: look up seeds, then align around their clusters.

A seed at word i of a pattern and word j of a text lies on diagonal j - i. The seeds of an
approximate match fall on nearby diagonals, so only that band of the alignment matrix is computed.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from guildhall.llm.arrays import sliding_windows

MATCH, MISMATCH, GAP = 2, -1, -1

# Wider seed clusters are split into overlapping bands to limit the matrix size.
_MAX_CLUSTER_WIDTH = 1024
# Number of pattern words by which the seed region extends beyond the outermost seeds.
_EXTENSION = 128


class SeedHits(NamedTuple):
    """Seed matches as parallel arrays: text index and word position, pattern index and word position, and weight."""

    texts: np.ndarray
    text_places: np.ndarray
    patterns: np.ndarray
    pattern_places: np.ndarray
    weights: np.ndarray


class Band(NamedTuple):
    """Diagonals ``low`` to ``high`` of a text-pattern pair, whose seed region is pattern words ``first:last``."""

    text: int
    pattern: int
    low: int
    high: int
    first: int
    last: int


class Alignment(NamedTuple):
    """A local alignment of text words ``start:end``, with the positions of the matched pattern words."""

    score: int
    start: int
    end: int
    matched: list[int]


def find_candidate_bands(
    hits: SeedHits, margins: np.ndarray, needed: np.ndarray
) -> Iterator[Band]:
    """Yield the bands around seed clusters, ordered by text and pattern.

    Args:
        margins: Maximum diagonal drift from a seed due to insertions and deletions, per pattern.
        needed: Minimum total weight of a cluster, per pattern.
    """
    order = np.lexsort(
        [hits.text_places - hits.pattern_places, hits.patterns, hits.texts]
    )
    text_ids, text_positions, pattern_ids, pattern_positions, weights = (
        field[order] for field in hits
    )
    diags = text_positions - pattern_positions
    is_start = np.ones(len(text_ids), bool)
    is_start[1:] = (
        (np.diff(text_ids) != 0)
        | (np.diff(pattern_ids) != 0)
        | (np.diff(diags) > margins[pattern_ids[1:]])
    )
    starts = np.flatnonzero(is_start)
    ends = np.flatnonzero(np.roll(is_start, -1)) + 1
    meets_threshold = np.add.reduceat(weights, starts) >= needed[pattern_ids[starts]]

    for start, end in zip(starts[meets_threshold], ends[meets_threshold], strict=True):
        text_id = int(text_ids[start])
        pattern_id = int(pattern_ids[start])
        max_diag = int(diags[end - 1])
        margin = int(margins[pattern_id])
        seed_positions = pattern_positions[start:end].tolist()
        first = max(min(seed_positions) - _EXTENSION, 0)
        last = max(seed_positions) + _EXTENSION
        for low in range(diags[start], max_diag + 1, _MAX_CLUSTER_WIDTH):
            yield Band(
                text_id,
                pattern_id,
                low - margin,
                min(low + _MAX_CLUSTER_WIDTH, max_diag) + margin,
                first,
                last,
            )


def get_covering_bands(
    text_id: int, pattern_id: int, text_len: int, pattern_len: int, margin: int
) -> Iterator[Band]:
    """Yield overlapping bands that cover every diagonal of a text-pattern pair."""
    for low in range(-pattern_len, text_len, _MAX_CLUSTER_WIDTH):
        yield Band(
            text_id,
            pattern_id,
            low - margin,
            min(low + _MAX_CLUSTER_WIDTH, text_len) + margin,
            0,
            pattern_len,
        )


def find_local_alignments(
    pattern: np.ndarray,
    text: np.ndarray,
    band: Band,
    min_score: int,
    min_seed_score: int | None = None,
) -> Iterator[Alignment]:
    """Yield banded Smith-Waterman alignments, best first, masking the aligned text after each one.

    Pattern words are non-negative IDs; -1 in the text matches nothing. Ties are broken by the
    earliest end in the pattern, then in the text. The seed region alone must score at least
    ``min_seed_score``, which defaults to ``min_score``.
    """
    seed_region = pattern[band.first : band.last]
    width = band.high - band.low + 1
    min_seed_score = min_seed_score or min_score
    # For long patterns, align the seed region first to filter out spurious hits.
    if len(seed_region) == len(pattern) or any(
        _align(seed_region, text, band.first + band.low, width, min_seed_score)
    ):
        yield from _align(pattern, text, band.low, width, min_score)


def _align(
    pattern: np.ndarray, text: np.ndarray, offset: int, width: int, min_score: int
) -> Iterator[Alignment]:
    region = np.full(len(pattern) + width - 1, -1)
    text_slice = text[max(offset, 0) : max(offset + len(region), 0)]
    region[max(-offset, 0) :][: len(text_slice)] = text_slice
    while True:
        is_match = sliding_windows(region, width).T == pattern[:, np.newaxis]
        if MATCH * np.count_nonzero(is_match.any(axis=1)) < max(min_score, 1):
            return
        score, start, end, matched = _trace_back(
            _compute_score_matrix(is_match), is_match
        )
        if score < min_score:
            return
        yield Alignment(score, offset + start, offset + end, matched)
        region[start:end] = -1


def _compute_score_matrix(is_match: np.ndarray) -> np.ndarray:
    """Compute a matrix whose cell (i, d) is the best alignment score ending at pattern word i - 1 on diagonal d."""
    num_rows, width = is_match.shape
    scores = np.zeros((num_rows + 1, width + 1), np.int32)
    gap_penalties = GAP * np.arange(width)
    for prev_row, row, match_scores in zip(
        scores, scores[1:], np.where(is_match, np.int8(MATCH), np.int8(MISMATCH))
    ):
        best_scores = np.maximum(
            np.maximum(prev_row[:-1] + match_scores, prev_row[1:] + GAP), 0
        )
        # Gaps that skip text words move along the row, so a running maximum handles them in one pass.
        row[:-1] = np.maximum.accumulate(best_scores - gap_penalties) + gap_penalties
    return scores


def _trace_back(scores: np.ndarray, is_match: np.ndarray) -> Alignment:
    row, diag = divmod(int(scores.argmax()), scores.shape[1])
    best_score = int(scores[row, diag])
    end = row + diag
    matched = []
    while score := scores[row, diag]:
        if is_match[row - 1, diag] and score == scores[row - 1, diag] + MATCH:
            row -= 1
            matched.append(row)
        elif score == scores[row - 1, diag] + MISMATCH:
            row -= 1
        elif score == scores[row - 1, diag + 1] + GAP:
            row, diag = row - 1, diag + 1
        else:
            diag -= 1
    return Alignment(best_score, row + diag, end, matched[::-1])
