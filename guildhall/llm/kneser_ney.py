"""Character-level interpolated Kneser-Ney models, stored in sorted hash arrays.

See Chen and Goodman, "An empirical study of smoothing techniques for language modeling" (1998).
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from guildhall.llm.arrays import (
    lengths_to_offsets,
    hash_columns,
    concat_ranges,
    sum_by_key,
    sliding_windows,
)
from guildhall.llm.words import SPACE, code_points, folding

# Unigrams are interpolated with a uniform distribution over all code points.
NUM_CODE_POINTS = 0x110000
_DEFAULT_DISCOUNT = 0.75


@dataclass(frozen=True)
class CharacterGrams:
    """Dictionary-encoded character n-grams for a batch of texts.

    The n-grams of text i are the columns ``codes[bounds[i]:bounds[i + 1]]`` of ``distinct``.
    Texts are normalised to runs of lowercase letters, each followed by a single space.
    """

    distinct: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: list[str], order: int) -> "CharacterGrams":
        """Extract the n-gram ending at each character. ``texts`` must contain at least one text."""
        folding_table = folding("LM")
        padding = np.full(order - 1, SPACE, np.uint32)
        parts = []
        for text in texts:
            characters = folding_table.take(code_points(f" {text} "))
            is_letter = characters != SPACE
            parts += [padding, characters[1:][is_letter[1:] | is_letter[:-1]]]
        lengths = np.array([len(characters) for characters in parts[1::2]])
        offsets = lengths_to_offsets(lengths)
        ngrams = sliding_windows(np.concatenate(parts), order)
        starts = concat_ranges(
            offsets[:-1] + len(padding) * np.arange(len(texts)), lengths
        )

        encoded = pa.array(hash_columns(ngrams)[starts]).dictionary_encode()
        codes = encoded.indices.to_numpy()
        distinct_indices = np.empty(len(encoded.dictionary), np.int64)
        distinct_indices[codes] = starts
        return cls(ngrams[:, distinct_indices], codes, offsets)


class SortedHashLookup:
    """A lookup table from hashes to numeric values, backed by parallel arrays sorted by hash."""

    def __init__(self, hashes: np.ndarray, values: np.ndarray):
        sort_indices = np.argsort(hashes)
        self._hashes = hashes[sort_indices]
        self._values = values[sort_indices]

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        """Return the value for each hash, or ``default`` if it is missing. Sorted input is faster."""
        indices = np.searchsorted(self._hashes, hashes).clip(max=len(self._hashes) - 1)
        return np.where(self._hashes[indices] == hashes, self._values[indices], default)


class KneserNey:
    """An interpolated Kneser-Ney character model.

    P(c | h) = discounted probability(h c) + weight(h) * P(c | h without its first character).

    The highest order discounts raw counts. Lower orders use continuation counts instead: the
    number of distinct characters that precede an n-gram.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray):
        """Estimate a model from distinct n-grams and their counts. Requires at least one n-gram."""
        self.levels: list[tuple[SortedHashLookup, SortedHashLookup]] = []
        while len(ngrams):
            n1 = np.count_nonzero(counts == 1)
            n2 = np.count_nonzero(counts == 2)
            discount = n1 / (n1 + 2 * n2) if n1 and n2 else _DEFAULT_DISCOUNT
            contexts, context_idx, num_successors = np.unique(
                hash_columns(ngrams[:-1]), return_inverse=True, return_counts=True
            )
            totals = np.bincount(context_idx, counts)
            discounted_probs = SortedHashLookup(
                hash_columns(ngrams), (counts - discount) / totals[context_idx]
            )
            self.levels.insert(
                0,
                (
                    discounted_probs,
                    SortedHashLookup(contexts, discount * num_successors / totals),
                ),
            )
            ngrams, (counts,) = sum_by_key(
                ngrams[1:], np.ones((1, len(counts)), np.int64)
            )


def compute_probabilities(
    models: Iterable[KneserNey], ngrams: np.ndarray
) -> Iterable[np.ndarray]:
    """Yield, for each model, the probability of each n-gram's last character given its context."""
    suffixes = [ngrams[-length:] for length in range(1, len(ngrams) + 1)]
    hashed = [
        [
            np.unique(hash_columns(part), return_inverse=True)
            for part in (suffix, suffix[:-1])
        ]
        for suffix in suffixes
    ]
    for model in models:
        probability = 1 / NUM_CODE_POINTS
        for (discounted_probs, weights), (
            (hashes, ngram_idx),
            (contexts, context_idx),
        ) in zip(model.levels, hashed, strict=True):
            probability = (
                discounted_probs.get(hashes, 0)[ngram_idx]
                + weights.get(contexts, 1)[context_idx] * probability
            )
        yield probability


def compute_cross_entropies(
    models: Iterable[KneserNey], ngrams: CharacterGrams
) -> np.ndarray:
    """Return the bits per character of each text (column) under each model (row), or 0 for empty texts."""
    lengths = np.diff(ngrams.bounds)
    is_nonempty, rows = lengths > 0, []
    for probability in compute_probabilities(models, ngrams.distinct):
        bits = np.zeros(len(lengths))
        bits[is_nonempty] = np.add.reduceat(
            (-np.log2(probability)).take(ngrams.codes), ngrams.bounds[:-1][is_nonempty]
        )
        rows.append(bits / np.maximum(lengths, 1))
    return np.reshape(rows, (-1, len(lengths)))
