"""Per-shard training and scoring steps for a Katz backoff model, orchestrated by ``katz``."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa

from guildhall.llm.arrays import (
    hash_columns,
    find_indices,
    concat_ranges,
    find_run_starts,
    sum_by_key,
    sliding_windows,
)
from guildhall.llm.shards import Batches, Shard, ShardPartitioner
from guildhall.llm.words import hash_words

# Word IDs: 0 for a text boundary, the rank for a frequent word, otherwise a hash with the _HASHED bit set.
BOUNDARY = 0
_HASHED = 1 << 62

# Record kinds and their fields. Floats are bit-cast to int64 for the shuffle.
COUNTS = "counts"  # n-gram word IDs, count
CONTEXTS = "contexts"  # context word IDs, total, backoff weight
_SUMS = "sums"  # doc_id or context word IDs, partial sums

# An n-gram's *factor* is its probability if it was observed, otherwise its context's backoff weight.
# Callback that receives resolved queries with their counts and factors.
type Use = Callable[[np.ndarray, np.ndarray, np.ndarray], Batches]
# Maps counts and factors to each token's contributions to its document's totals.
type Measure = Callable[[np.ndarray, np.ndarray], Sequence[np.ndarray]]


def good_turing_discounts(count_of_counts: Sequence[int]) -> np.ndarray:
    """Compute the Katz discount for each count r up to k + 1, given the number of n-grams with each count.

    Falls back to 1 where the frequencies are too irregular to give a discount between 0 and 1.
    """
    n = np.array(count_of_counts, float)
    k = len(count_of_counts) - 2
    r = np.arange(1, k + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        cutoff_correction = (k + 1) * n[k + 1] / n[1]
        discounts = ((r + 1) * n[r + 1] / (r * n[r]) - cutoff_correction) / (
            1 - cutoff_correction
        )
    return np.concatenate(
        [[1], np.where((discounts > 0) & (discounts < 1), discounts, 1), [1]]
    )


class _HashLookup:
    """Maps key columns to value columns by hash, keeping the first entry for duplicate hashes."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        hashes = pd.Index(hash_columns(keys))
        if not hashes.is_unique:
            hashes, values = hashes.unique(), values[:, ~hashes.duplicated()]
        self._index = hashes
        self._values = np.pad(values, [(0, 0), (0, 1)])

    def get(self, keys: np.ndarray, default: np.ndarray | int) -> np.ndarray:
        """Return the values for each key column, or ``default`` if it is missing."""
        indices = self._index.get_indexer(hash_columns(keys))
        values = self._values.take(indices, axis=1, mode="clip")
        np.copyto(values, default, where=indices < 0)
        return values


class Vocabulary:
    """Encodes frequent words by rank, which is far more compact than the hashes used for other words."""

    def __init__(self, unigrams: np.ndarray):
        words, counts = unigrams[:, unigrams[0] != BOUNDARY]
        ranked_words = words[np.lexsort([words, -counts])]
        self._ranks = _HashLookup(
            ranked_words[np.newaxis], np.arange(1, len(ranked_words) + 1)[np.newaxis]
        )

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Map word hashes to word IDs."""
        return self._ranks.get(hashes[np.newaxis], hashes)[0]

    def grams(self, texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram ending at each token, and the token count of each text."""
        hashes, offsets = hash_words(texts)
        lengths = np.diff(offsets)
        starts = offsets[:-1] + order * np.arange(len(texts))
        padded = np.full(len(hashes) + order * len(texts), BOUNDARY)
        padded[concat_ranges(starts + order - 1, lengths)] = self.numbers(
            hashes | _HASHED
        )
        ngram_starts = concat_ranges(starts, lengths + 1)
        return (
            np.stack(
                [words.take(ngram_starts) for words in sliding_windows(padded, order)]
            ),
            lengths + 1,
        )


@dataclass(frozen=True)
class NgramLevel:
    """State for one n-gram order, shared by all tasks and populated incrementally during training."""

    order: int
    shards: ShardPartitioner
    hot_contexts: np.ndarray
    discounts: np.ndarray | None = None
    frequent: Shard = field(default_factory=dict)

    @property
    def question(self) -> str:
        """The record kind for queries, which hold the caller's payload followed by an n-gram of this order."""
        return f"question {self.order}"

    def table(self, shard: Shard, kind: str) -> np.ndarray:
        """Return a shard's counts or contexts table, or an empty table if it has none."""
        return shard.get(kind, np.empty((self.order + 1, 0), np.int64))

    def count(self, ngrams: np.ndarray, counts: np.ndarray) -> Batches:
        """Sum the counts by n-gram and partition the results into shards."""
        ngrams, counts = sum_by_key(ngrams, counts[np.newaxis])
        yield self.route(COUNTS, ngrams, np.vstack([ngrams, counts]))

    def route(
        self, kind: str, ngrams: np.ndarray, records: np.ndarray
    ) -> pa.RecordBatch:
        """Partition records by n-gram context, or by the full n-gram if the context is a hot key."""
        context_hashes = hash_columns(ngrams[:-1])
        is_hot = find_indices(self.hot_contexts, context_hashes) >= 0
        return self.shards.deal(
            kind, np.where(is_hot, hash_columns(ngrams), context_hashes), records
        )

    def deal_table(self, kind: str, records: np.ndarray) -> Batches:
        """Partition stored counts or contexts into the shards where this level looks them up."""
        if kind == COUNTS:
            yield self.route(kind, records[:-1], records)
        else:
            yield self.shards.deal(kind, hash_columns(records[:-2]), records)

    def pick(
        self, kind: str, min_count: float, hashes: np.ndarray, records: np.ndarray
    ) -> Batches:
        """Select and partition the stored counts or contexts that reach ``min_count`` or match ``hashes``."""
        keys, counts = (
            (records[:-1], records[-1])
            if kind == COUNTS
            else (records[:-2], records[-2].view(float))
        )
        return self.deal_table(
            kind,
            records[
                :,
                (counts >= min_count) | (find_indices(hashes, hash_columns(keys)) >= 0),
            ],
        )

    def discounted(self, counts: np.ndarray) -> np.ndarray:
        """Apply Good-Turing discounting to the counts."""
        return counts * self.discounts.take(counts, mode="clip")

    def ask(self, queries: np.ndarray, callback: Use) -> Batches:
        """Resolve frequent n-grams locally and pass them to ``callback``; route other queries to their shards."""
        count_lookup, _ = self._frequent_entries
        (counts,) = count_lookup.get(queries[-self.order :], -1)
        hits = np.flatnonzero(counts >= 0)
        misses = np.flatnonzero(counts < 0)
        resolved = queries.take(hits, axis=1)
        counts = counts[hits]
        yield from callback(resolved, counts, self._factors(resolved, counts))
        yield self.send(
            queries.take(misses[np.argsort(queries[-self.order, misses])], axis=1)
        )

    def send(self, queries: np.ndarray) -> pa.RecordBatch:
        """Route queries to the shards that own their n-grams."""
        return self.route(self.question, queries[-self.order :], queries)

    def answer(self, shard: Shard, callback: Use) -> Batches:
        """Resolve a shard's queries and pass them to ``callback`` with their counts and factors."""
        if (queries := shard.get(self.question)) is not None:
            count_lookup, context_lookup = self._entries(shard)
            (counts,) = count_lookup.get(queries[-self.order :], 0)
            yield from callback(
                queries, counts, self._factors(queries, counts, context_lookup)
            )

    def _factors(
        self,
        queries: np.ndarray,
        counts: np.ndarray,
        shard_lookup: _HashLookup | None = None,
    ) -> np.ndarray:
        starts = find_run_starts(queries[-self.order : -1])
        contexts = queries[-self.order : -1].take(starts, axis=1)
        # A hot context is stored in one shard but needed by all; the frequent entries always include it.
        _, frequent_lookup = self._frequent_entries
        context_stats = frequent_lookup.get(contexts, 1)
        if shard_lookup:
            context_stats = shard_lookup.get(contexts, context_stats)
        totals, weights = np.repeat(
            context_stats, np.diff(starts, append=len(counts)), axis=1
        )
        return np.where(counts > 0, self.discounted(counts) / totals, weights)

    @cached_property
    def _frequent_entries(self) -> tuple[_HashLookup, _HashLookup]:
        return self._entries(self.frequent)

    def _entries(self, shard: Shard) -> tuple[_HashLookup, _HashLookup]:
        counts = self.table(shard, COUNTS)
        contexts = self.table(shard, CONTEXTS)
        return _HashLookup(counts[:-1], counts[-1:]), _HashLookup(
            contexts[:-2], contexts[-2:].view(float)
        )


@dataclass(frozen=True)
class BackoffWeightEstimator:
    """Builds a level's contexts table from its n-gram counts. Unigrams have no ``lower`` level."""

    level: NgramLevel
    lower: NgramLevel | None

    def ask(self, ngram_counts: np.ndarray) -> Batches:
        """Query the lower-order probability of each observed n-gram, with its count prepended as the payload."""
        queries = np.roll(ngram_counts, 1, axis=0)
        if self.lower:
            yield from self.lower.ask(queries, self._context_sums)
        else:
            yield from self._context_sums(queries, *np.zeros((2, queries.shape[1])))

    def answer(self, shard: Shard) -> Batches:
        """Resolve the queries in a lower-order shard and forward its partial sums."""
        if _SUMS in shard:
            yield _partition_sums(
                self.level.shards, *_merge_sums(shard[_SUMS], self.level.order - 1)
            )
        yield from self.lower.answer(shard, self._context_sums)

    def normalise(self, shard: Shard) -> Batches:
        """Compute totals and backoff weights from the partial sums of the contexts this shard owns."""
        contexts, (totals, leftover_mass, lower_probability) = _merge_sums(
            shard[_SUMS], self.level.order - 1
        )
        totals = totals + (leftover_mass == 0)
        leftover_mass = leftover_mass + (leftover_mass == 0)
        context_stats = np.stack(
            [totals, leftover_mass / totals / (1 - lower_probability)]
        )
        return self.level.deal_table(
            CONTEXTS, np.vstack([contexts, context_stats.view(np.int64)])
        )

    def _context_sums(
        self, queries: np.ndarray, _: np.ndarray, lower_probability: np.ndarray
    ) -> Batches:
        counts, contexts = queries[0], queries[1:-1]
        values = np.stack(
            [counts, counts - self.level.discounted(counts), lower_probability]
        )
        yield _partition_sums(self.level.shards, *sum_by_key(contexts, values))


@dataclass(frozen=True)
class BackoffScorer:
    """Scores tokens by backing off from the highest order, summing ``measure`` per document."""

    vocabulary: Vocabulary
    levels: Sequence[NgramLevel]
    measure: Measure

    def start(self, doc_ids: pa.Array, texts: pa.Array) -> Batches:
        """Query the highest order for every token, with its doc_id prepended as the payload."""
        ngrams, lengths = self.vocabulary.grams(texts, len(self.levels))
        queries = np.vstack([np.repeat(doc_ids.to_numpy(), lengths), ngrams])
        return self._ask(len(self.levels), queries)

    def step(self, order: int, shard: Shard) -> Batches:
        """Resolve a shard's queries for one order, forwarding partial sums and lower-order queries."""
        *lower_levels, level = self.levels[:order]
        if _SUMS in shard:
            yield _partition_sums(level.shards, *_merge_sums(shard[_SUMS], 1))
        yield from (
            lower.send(shard[lower.question])
            for lower in lower_levels
            if lower.question in shard
        )
        yield from level.answer(shard, partial(self._use, order))

    @staticmethod
    def finish(schema: pa.Schema, shard: Shard) -> Batches:
        """Merge partial sums into one row for each document this shard owns."""
        doc_ids, sums = _merge_sums(shard[_SUMS], 1)
        yield pa.record_batch([*doc_ids, *sums], schema=schema)

    def _ask(self, order: int, queries: np.ndarray) -> Batches:
        return self.levels[order - 1].ask(queries, partial(self._use, order))

    def _use(
        self, order: int, queries: np.ndarray, counts: np.ndarray, factors: np.ndarray
    ) -> Batches:
        """Apply each token's factor, then recursively back off to the next lower order for unseen n-grams."""
        values = np.stack(self.measure(counts, factors), dtype=float)
        yield _partition_sums(self.levels[0].shards, *sum_by_key(queries[:1], values))
        if order > 1:
            yield from self._ask(
                order - 1, np.delete(queries[:, counts == 0], 1, axis=0)
            )


def _merge_sums(sums: np.ndarray, num_key_fields: int) -> tuple[np.ndarray, np.ndarray]:
    return sum_by_key(sums[:num_key_fields], sums[num_key_fields:].view(float))


def _partition_sums(
    partitioner: ShardPartitioner, keys: np.ndarray, sums: np.ndarray
) -> pa.RecordBatch:
    return partitioner.deal(
        _SUMS, hash_columns(keys), np.vstack([keys, sums.view(np.int64)])
    )
