"""Detect benchmark items in training documents, including edited or partly reworded copies.

Rare n-grams of the items serve as seeds. Wherever seed hits cluster in a document, the passage is aligned
with the item word by word, and the alignment score determines whether it is a leak. Case and punctuation are
ignored. In scripts without spaces, such as Chinese, Japanese and Thai, each character counts as a word.

An n-gram is rare if its words are unlikely to co-occur by chance, given the corpus's unigram frequencies.
Using the frequency of the n-gram itself would hide exactly the items that have leaked most often.

A rare n-gram is a seed regardless of how many items share it. Shared text that makes up a large part of an item,
such as a reading passage with many questions, counts as item content. A smaller part, such as an instruction, is
template text: it adds to a passage's similarity, but is not a leak by itself. Duplicate items are aligned once.

The benchmark is indexed in blocks of bounded size, which are broadcast one at a time. Documents are scanned
twice per block and never shuffled, so duplicates and common passages cannot cause partition skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    xxhash64,
)

from guildhall.llm.alignment import (
    MATCH,
    Alignment,
    Band,
    SeedHits,
    find_candidate_bands,
    get_covering_bands,
    find_local_alignments,
)
from guildhall.llm.arrays import (
    InvertedIndex,
    lengths_to_offsets,
    hash_columns,
    concat_ranges,
    find_run_indices,
    find_run_starts,
    sliding_windows,
)
from guildhall.llm.corpus import nest_rows_by_content, read_table, select_texts, without
from guildhall.llm.tasks import (
    rows_to_batch,
    map_partitions,
    map_texts,
    split_text_batches,
)
from guildhall.llm.words import (
    Words,
    normalize_texts,
    segment_unspaced_scripts,
    segmented_word_spans,
)
from guildhall.operators.frames import union_all
from guildhall.storage.scratch import materialize

_LEAKS_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["doc_id", "item_id", "score", "matched_words"], pa.int64()),
        "similarity": pa.float64(),
        **dict.fromkeys(["start", "end"], pa.int64()),
    }
)
_ITEMS_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})
_WORD_COUNTS_SCHEMA = pa.schema({"word": pa.int64(), "count": pa.int64()})
_NGRAM_COUNTS_SCHEMA = pa.schema({"gram": pa.int64(), "count": pa.int64()})

# Seed weight by n-gram length. A candidate passage needs one trigram or two bigrams.
_SEED_WEIGHTS = {2: 1, 3: 2}
_MIN_SEED_WEIGHT = 2
_NARROWEST_MARGIN, _WIDEST_MARGIN = 16, 256
# A shared passage fans out into many hits and rows, so each task processes them in batches of these sizes.
_HITS_PER_BATCH = 1 << 19
_ROWS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class LeakThresholds:
    """Thresholds for seed selection and leak detection. A matched word scores 2, and any word edit -1.

    Attributes:
        min_similarity: A passage is a leak if it reaches this fraction of a verbatim copy's score.
        excerpt_words: A passage is also a leak if it scores as high as a verbatim excerpt of this many words.
        phrase_words: Maximum length of a stock phrase. A match this short is a leak only if it is a whole item.
        min_words: Minimum item length. Shorter items are inconclusive and are skipped.
        rare_bits: Minimum total surprisal of an n-gram's words for it to count as rare.
        max_uses: An n-gram found in more distinct items than this is template text, and is not an excerpt
            by itself. Items that share ``min_similarity`` of an item's text count as one use.
        min_seeds: Number of each item's rarest n-grams, per length, that are always used as seeds.
    """

    min_similarity: float = 0.45
    excerpt_words: int = 13
    phrase_words: int = 7
    min_words: int = 6
    rare_bits: float = 24.0
    max_uses: int = 10
    min_seeds: int = 4

    def min_score(self, item_length: int, allow_excerpts: bool = True) -> int:
        """Return the minimum leak score for an item of ``item_length`` words, with or without the excerpt rule."""
        required_words = min(
            self.excerpt_words if allow_excerpts else item_length,
            self.min_similarity * item_length,
        )
        return ceil(
            MATCH * max(required_words, min(self.phrase_words + 1, item_length))
        )


class NgramVocabulary:
    """A set of distinct n-grams, with ids assigned in hash order."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        self._index = InvertedIndex(self.hashes, np.arange(len(self.hashes)))

    def find(self, words: Words, length: int) -> np.ndarray:
        """Find n-grams of the given length. Return one column per occurrence: n-gram id, text index and position."""
        starts, ngram_ids = self._index.find(
            hash_columns(sliding_windows(words.codes, length))
        )
        text_indices = find_run_indices(words.bounds, starts)
        # A trigram that starts with an out-of-vocabulary word has the same hash as a bigram.
        is_valid = (starts + length <= words.bounds[text_indices + 1]) & (
            words.codes[starts] >= 0
        )
        return np.stack([ngram_ids, text_indices, starts - words.bounds[text_indices]])[
            :, is_valid
        ]


class BenchmarkIndex:
    """A block of distinct benchmark items, each with all its ids, and an index of their rare n-grams."""

    def __init__(
        self,
        item_ids: list[list[int | None]],
        items: Words,
        seeds: np.ndarray,
        thresholds: LeakThresholds,
    ):
        self._item_ids = item_ids
        self._items = items
        self._rules = thresholds
        self._lengths = np.diff(items.bounds)
        self._margins = np.clip(self._lengths // 2, _NARROWEST_MARGIN, _WIDEST_MARGIN)
        self._grams = NgramVocabulary(seeds[0])
        self._seeds = np.vstack(
            [np.searchsorted(self._grams.hashes, seeds[0]), seeds[1:]], dtype=np.int32
        )

    def leaks(self, doc_ids: pa.Array, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        """Yield batches with each text's best-scoring passage for every item that it leaks."""
        for rows in batched(
            self._rows(doc_ids, normalize_texts(texts)), _ROWS_PER_BATCH
        ):
            yield rows_to_batch(list(rows), _LEAKS_SCHEMA)

    def _rows(self, doc_ids: pa.Array, normalized_texts: pa.Array) -> Iterator[tuple]:
        for text_idx, alignments in groupby(
            self._best_alignments(Words.of(segment_unspaced_scripts(normalized_texts))),
            key=lambda leak: leak[0],
        ):
            doc_id = doc_ids[text_idx].as_py()
            spans = segmented_word_spans(normalized_texts[text_idx].as_py())
            for _, item_idx, best in alignments:
                similarity = best.score / (MATCH * self._lengths[item_idx])
                start = spans[best.start, 0]
                end = spans[best.end - 1, 1]
                for item_id in self._item_ids[item_idx]:
                    yield doc_id, item_id, best.score, len(
                        best.matched
                    ), similarity, start, end

    def _candidates(self, words: Words) -> Iterator[tuple[Band, bool]]:
        """Yield the bands to align, grouped by text and item, and whether each has non-template seeds."""
        occurrences = np.hstack(
            [self._grams.find(words, length) for length in _SEED_WEIGHTS]
        )
        occurrences = occurrences[:, np.argsort(occurrences[0])]
        counts = np.bincount(occurrences[0], minlength=len(self._grams.hashes))
        seeds = self._seeds[:, counts[self._seeds[0]] > 0]
        item_starts = find_run_starts(seeds[1:2])
        batch_ids = lengths_to_offsets(counts[seeds[0]])[item_starts] // _HITS_PER_BATCH
        for start, end in pairwise(
            [*item_starts[find_run_starts(batch_ids[np.newaxis])], seeds.shape[1]]
        ):
            seed_batch = seeds[:-1, start:end]
            is_content = seeds[-1, start:end] == 0
            bands = (
                {}
                if is_content.all()
                else dict.fromkeys(self._bands(words, occurrences, seed_batch), False)
            )
            yield from sorted(
                (
                    bands
                    | dict.fromkeys(
                        self._bands(words, occurrences, seed_batch[:, is_content]), True
                    )
                ).items()
            )

    def _bands(
        self, words: Words, occurrences: np.ndarray, seeds: np.ndarray
    ) -> Iterator[Band]:
        ngram_ids, item_indices = seeds[:2]
        starts = np.searchsorted(occurrences[0], ngram_ids)
        counts = np.searchsorted(occurrences[0], ngram_ids, side="right") - starts
        # A repetitive item hits a repetitive text on every diagonal, so a full alignment is cheaper than listing the hits.
        for item_idx in np.flatnonzero(
            np.bincount(item_indices, counts)
            > max(_HITS_PER_BATCH, occurrences.shape[1])
        ).tolist():
            counts[item_indices == item_idx] = 0
            for text_idx in np.unique(
                occurrences[
                    1, np.isin(occurrences[0], ngram_ids[item_indices == item_idx])
                ]
            ).tolist():
                yield from get_covering_bands(
                    text_idx,
                    item_idx,
                    len(words[text_idx]),
                    self._lengths[item_idx],
                    self._margins[item_idx],
                )
        hits = SeedHits(
            *occurrences[1:, concat_ranges(starts, counts)],
            *np.repeat(seeds[1:], counts, axis=1)
        )
        yield from find_candidate_bands(
            hits, self._margins, np.full_like(self._margins, _MIN_SEED_WEIGHT)
        )

    def _best_alignments(self, words: Words) -> Iterator[tuple[int, int, Alignment]]:
        words = words.coded_like(self._items)
        for (text_idx, item_idx), bands in groupby(
            self._candidates(words),
            key=lambda candidate: (candidate[0].text, candidate[0].pattern),
        ):
            best = None
            min_score = self._rules.min_score(self._lengths[item_idx])
            for band, allow_excerpts in bands:
                required_score = max(
                    best.score + 1 if best else 0,
                    self._rules.min_score(self._lengths[item_idx], allow_excerpts),
                )
                best = next(
                    find_local_alignments(
                        self._items[item_idx],
                        words[text_idx],
                        band,
                        required_score,
                        min_score,
                    ),
                    best,
                )
            if best:
                yield text_idx, item_idx, best


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: LeakThresholds = LeakThresholds(),
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Return one row for each document and each benchmark item (``item_id``, ``text``) that it leaks.

    ``start:end`` are the code point offsets of the best-scoring passage; ties go to the first. Each
    row has the alignment's ``score``, its ``matched_words``, and a ``similarity`` that is 1 for a
    verbatim copy of the whole item. Uncontaminated documents produce no rows.

    Null and empty texts match nothing, on either side, and texts may have any length. Duplicate
    documents are reported once per occurrence, duplicate items only once. Null ids are preserved.
    If either table is empty, so is the result.
    """
    items = materialize(_deduplicate_items(benchmark))
    total_bytes = (
        items.agg(F.sum(octet_length("text") + 8 * size("ids"))).first()[0] or 0
    )
    num_blocks = max(1, ceil(total_bytes / block_bytes))
    block_id = pmod(xxhash64("text"), lit(num_blocks))
    return union_all(
        _find_block_leaks(docs, items, items.where(block_id == i).toArrow(), thresholds)
        for i in range(num_blocks)
    )


def remove_contaminated_docs(
    docs: DataFrame, benchmark: DataFrame, thresholds: LeakThresholds = LeakThresholds()
) -> DataFrame:
    """Return the documents that leak no benchmark item, with their original columns.

    Each row is evaluated on its own text, even if its id is null or duplicated.
    """
    rows = nest_rows_by_content(docs)
    return without(
        rows, find_leaks(rows.select("doc_id", "row.text"), benchmark, thresholds)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the benchmark items that each document contains, verbatim or edited, with their offsets."""
    return find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def _deduplicate_items(benchmark: DataFrame) -> DataFrame:
    """Return each distinct normalized ``text`` in the benchmark, with the ``ids`` of the items that share it."""

    def normalize_items(
        item_ids: pa.Array, texts: pa.Array
    ) -> Iterator[pa.RecordBatch]:
        normalized_texts = [
            " ".join(text.split())
            for text in segment_unspaced_scripts(normalize_texts(texts)).to_pylist()
        ]
        yield pa.record_batch([item_ids, normalized_texts], schema=_ITEMS_SCHEMA)

    items = map_texts(
        benchmark.select(col("item_id").cast("long").alias("doc_id"), "text"),
        normalize_items,
        _ITEMS_SCHEMA,
    )
    # Wrap the ids in a struct so that collect_list doesn't drop nulls.
    ids = collect_list(struct("item_id"))["item_id"]
    return (
        items.where(col("text") != "").distinct().groupBy("text").agg(ids.alias("ids"))
    )


def _find_block_leaks(
    docs: DataFrame, benchmark: DataFrame, block: pa.Table, thresholds: LeakThresholds
) -> DataFrame:
    items = Words.of(block["text"].combine_chunks().cast(pa.large_string()))
    seeds = _seeds(
        items,
        _compute_surprisals(docs, items),
        *_compute_ngram_doc_frequencies(benchmark, items),
        thresholds
    )
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        BenchmarkIndex(block["ids"].to_pylist(), items, seeds, thresholds)
    )
    leaks = materialize(
        map_texts(
            docs,
            lambda doc_ids, texts: broadcast_index.value.leaks(doc_ids, texts),
            _LEAKS_SCHEMA,
        )
    )
    broadcast_index.destroy()
    return leaks


def _seeds(
    items: Words,
    surprisals: np.ndarray,
    ngrams: NgramVocabulary,
    doc_freqs: np.ndarray,
    thresholds: LeakThresholds,
) -> np.ndarray:
    """Return one column per seed, sorted by item: hash, item index, position, weight and template flag."""
    shared_item_counts = _get_shared_item_counts(
        items, ngrams, doc_freqs, thresholds.min_similarity
    )
    seeds = []
    for length, weight in _SEED_WEIGHTS.items():
        ngram_ids, item_indices, positions = ngrams.find(items, length)
        ngram_surprisals = surprisals[
            sliding_windows(items.codes, length)[
                :, items.bounds[item_indices] + positions
            ]
        ].sum(axis=0)
        is_template = (
            doc_freqs[ngram_ids] - shared_item_counts[item_indices] + 1
            > thresholds.max_uses
        )
        is_seed = ngram_surprisals >= thresholds.rare_bits
        # Add each item's rarest n-grams: overall, outside template text, and among those that few items share.
        for is_deprioritized in (
            np.zeros_like(is_seed),
            is_template,
            doc_freqs[ngram_ids] > thresholds.max_uses,
        ):
            is_seed[
                np.lexsort([-ngram_surprisals, is_deprioritized, item_indices])[
                    positions < thresholds.min_seeds
                ]
            ] = True
        is_seed &= np.diff(items.bounds)[item_indices] >= thresholds.min_words
        fields = (
            ngrams.hashes[ngram_ids],
            item_indices,
            positions,
            np.full_like(positions, weight),
            is_template,
        )
        seeds.append(np.stack([field[is_seed] for field in fields]))
    seeds = np.hstack(seeds)
    return seeds[:, np.argsort(seeds[1])]


def _get_shared_item_counts(
    items: Words, ngrams: NgramVocabulary, doc_freqs: np.ndarray, min_coverage: float
) -> np.ndarray:
    """Return, per item, the largest k such that trigrams found in at least k items cover ``min_coverage`` of its words."""
    length = max(_SEED_WEIGHTS)
    item_lengths = np.diff(items.bounds)
    ngram_ids, item_indices, positions = ngrams.find(items, length)
    max_freq_by_word = np.ones(len(items.codes), np.int64)
    for offset in range(length):
        np.maximum.at(
            max_freq_by_word,
            items.bounds[item_indices] + positions + offset,
            doc_freqs[ngram_ids],
        )
    freqs_desc = max_freq_by_word[
        np.lexsort(
            [-max_freq_by_word, np.repeat(np.arange(len(item_lengths)), item_lengths)]
        )
    ]
    return freqs_desc[
        items.bounds[:-1]
        + np.clip(
            np.ceil(min_coverage * item_lengths).astype(np.int64), 1, item_lengths
        )
        - 1
    ]


def _compute_ngram_doc_frequencies(
    benchmark: DataFrame, items: Words
) -> tuple[NgramVocabulary, np.ndarray]:
    """Return the n-grams of a block's items and their document frequencies across the whole benchmark."""
    ngrams = NgramVocabulary(
        np.hstack(
            [
                hash_columns(sliding_windows(items.codes, length))
                for length in _SEED_WEIGHTS
            ]
        )
    )
    broadcast_block = benchmark.sparkSession.sparkContext.broadcast((items, ngrams))
    partial_counts = map_partitions(
        benchmark.select("text"),
        partial(_count_texts_per_ngram, broadcast_block),
        _NGRAM_COUNTS_SCHEMA,
    )
    totals = (
        partial_counts.groupBy("gram")
        .agg(F.sum("count").alias("count"))
        .where(col("count") > 1)
        .toArrow()
    )
    broadcast_block.destroy()
    doc_freqs = np.ones(len(ngrams.hashes), np.int64)
    doc_freqs[totals["gram"].to_numpy()] = totals["count"].to_numpy()
    return ngrams, doc_freqs


def _count_texts_per_ngram(
    block: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the texts in a partition that contain each of a block's n-grams."""
    items, ngrams = block.value
    counts = np.zeros(len(ngrams.hashes), np.int64)
    for (texts,) in split_text_batches(batches):
        words = Words.of(texts.cast(pa.large_string())).coded_like(items)
        for length in _SEED_WEIGHTS:
            ngram_ids, text_indices, _ = ngrams.find(words, length)
            counts += np.bincount(
                np.unique(ngram_ids * len(texts) + text_indices) // len(texts),
                minlength=len(counts),
            )
    seen_ids = np.flatnonzero(counts)
    yield pa.record_batch([seen_ids, counts[seen_ids]], schema=_NGRAM_COUNTS_SCHEMA)


def _compute_surprisals(docs: DataFrame, items: Words) -> np.ndarray:
    """Return -log2 of the smoothed relative corpus frequency of each word in the items' vocabulary."""
    broadcast_items = docs.sparkSession.sparkContext.broadcast(items)
    partial_counts = map_partitions(
        select_texts(docs), partial(_count_words, broadcast_items), _WORD_COUNTS_SCHEMA
    )
    totals = partial_counts.groupBy("word").agg(F.sum("count").alias("count")).toArrow()
    broadcast_items.destroy()
    counts = np.ones(len(items.vocabulary) + 1)
    counts[totals["word"].to_numpy()] += totals["count"].to_numpy()
    return -np.log2(counts[1:] / counts.sum())


def _count_words(
    items: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count occurrences of the items' words in a partition. Word ids start at 1; out-of-vocabulary words map to 0."""
    counts = np.zeros(len(items.value.vocabulary) + 1, np.int64)
    for _, texts in split_text_batches(batches):
        counts += np.bincount(
            Words.of(segment_unspaced_scripts(normalize_texts(texts)))
            .coded_like(items.value)
            .codes
            + 1,
            minlength=len(counts),
        )
    seen_ids = np.flatnonzero(counts)
    yield pa.record_batch([seen_ids, counts[seen_ids]], schema=_WORD_COUNTS_SCHEMA)
