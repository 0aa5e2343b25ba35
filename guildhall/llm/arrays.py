"""Run, window, hash and lookup utilities for the flat arrays that represent a batch of texts in a task."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Fibonacci hashing multiplier: 2 ** 64 divided by the golden ratio, as a signed integer.
_HASH_MULTIPLIER = np.int64(-0x61C8864680B583EB)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the run containing each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def find_run_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal columns."""
    is_start = np.ones(keys.shape[1], bool)
    is_start[1:] = (keys[:, 1:] != keys[:, :-1]).any(axis=0)
    return np.flatnonzero(is_start)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sliding_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Return a view whose column i is ``values[i:i + width]``."""
    if len(values) < width:
        return np.empty((width, 0), values.dtype)
    return np.lib.stride_tricks.sliding_window_view(values, width).T


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and offsets of a string array, which must be newly built (unsliced) and null-free."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8, offsets[-1]), offsets


def hash_columns(matrix: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each column of an integer matrix. The high bits are the best mixed."""
    hashes = np.ones(matrix.shape[1], np.int64)
    for row in matrix:
        hashes += row
        hashes *= _HASH_MULTIPLIER
    return hashes


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers in place. The mapping is collision-free."""
    for _ in range(2):
        values *= _HASH_MULTIPLIER.view(np.uint64)
        values ^= values >> 32
    return values


def find_indices(values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in ``values``, or -1 if it is missing."""
    return pc.index_in(pa.array(targets), pa.array(values)).fill_null(-1).to_numpy()


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct columns of ``keys`` and the sum of the ``values`` columns for each."""
    if len(keys):
        order = _fast_lexsort(keys)
        keys = keys.take(order, axis=1)
        values = values.take(order, axis=1)
    starts = find_run_starts(keys)
    return keys.take(starts, axis=1), np.add.reduceat(values, starts, axis=1)


def _fast_lexsort(keys: np.ndarray) -> np.ndarray:
    """Argsort columns several times faster than ``lexsort``, packing positions into keys to make quicksort stable."""
    order = np.argsort(keys[-1])
    for row in keys[-2::-1]:
        _, ranks = np.unique(row[order], return_inverse=True)
        order = order[np.sort(ranks << 32 | np.arange(len(order))) & 0xFFFFFFFF]
    return order


class InvertedIndex:
    """Maps each 64-bit hash to all of its entries. An entry has one value per field."""

    def __init__(self, hashes: np.ndarray, *fields: np.ndarray):
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._fields = [field[order] for field in fields]
        # A sparse bitmap of hash prefixes rejects most misses without a binary search.
        prefix_bits = max(16, len(hashes).bit_length() + 4)
        self._shift = 64 - prefix_bits
        self._occupied = np.zeros(1 << prefix_bits, bool)
        self._occupied[hashes >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the matching entries as parallel arrays: the index into ``hashes``, then each field."""
        candidates = np.flatnonzero(self._occupied[hashes >> self._shift])
        starts = np.searchsorted(self._hashes, hashes[candidates])
        match_counts = (
            np.searchsorted(self._hashes, hashes[candidates], side="right") - starts
        )
        entry_indices = concat_ranges(starts, match_counts)
        return np.repeat(candidates, match_counts), *(
            field[entry_indices] for field in self._fields
        )
