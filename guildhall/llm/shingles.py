"""Shingle sets and exact prefix filtering for similarity joins.

Shingles are globally ordered by ascending document frequency. Two sets with Jaccard similarity t share
at least t * n of either set's n shingles, so in both sets the suffix starting at their first shared
shingle is at least that long
(Chaudhuri, Ganti and Kaushik, "A primitive operator for similarity joins", ICDE 2006).

A shingle's *anchor* is the lowest id of any document known to contain it, and a set's anchors are those
of the shingles in its prefix. Similar sets therefore always share an anchor. Near-duplicates have only
a few anchors regardless of length, and a set with many shingles found nowhere else has none.

Document frequencies are exact, except for shingles that sampling identifies as common. These take their
frequency and anchor from the sample, which avoids shard skew. Any ordering is valid as long as all sets
use the same one, so sampling cannot affect the result.
"""

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc
from xxhash import xxh3_128_digest

from guildhall.llm.arrays import (
    InvertedIndex,
    lengths_to_offsets,
    hash_columns,
    find_run_starts,
    sum_by_key,
    sliding_windows,
)
from guildhall.llm.shards import SLICES_SCHEMA, Batches, Shard, ShardPartitioner
from guildhall.llm.tasks import map_texts
from guildhall.llm.words import hash_words

_SAMPLE_FRACTION = 0.01
_COMMON_MIN_OCCURRENCES = 4
_MAX_COMMON_SHINGLES = 1 << 20
# Counting on truncated hashes reduces shuffle size. Collisions only overestimate a shingle's frequency.
_UNCOUNTED_BITS = 16

# Record kinds and their fields.
_POSTINGS = "postings"  # shingle, doc_id
_SETS = "sets"  # doc_id, size, digest_high, digest_low
_SHARED = "shared"  # doc_id, document frequency, anchor, count of the document's shingles with both values

_OCCURRENCES_SCHEMA = pa.schema({"shingle": pa.int64(), "doc_id": pa.int64()})
_ANCHOR_TYPE = pa.struct({"anchor": pa.int64(), "reach": pa.int64()})
_PROFILES_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            ["doc_id", "n_shingles", "digest_high", "digest_low"], pa.int64()
        ),
        "commonness": pa.float64(),
        "anchors": pa.list_(_ANCHOR_TYPE),
    }
)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``width``-word shingles.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than ``width`` words
    yields a single shingle of all its words, and a text with no words yields none.
    """
    hashes, offsets = hash_words(texts)
    shingles = hash_columns(sliding_windows(hashes, width))
    sets = []
    for start, end in pairwise(offsets.tolist()):
        if end - start >= width:
            sorted_shingles = np.sort(shingles[start : end - width + 1])
            sets.append(
                sorted_shingles[
                    np.concatenate(
                        [[True], sorted_shingles[1:] != sorted_shingles[:-1]]
                    )
                ]
            )
        else:
            sets.append(hash_columns(hashes[start:end, np.newaxis])[: end - start])
    return sets


def digests(sets: list[np.ndarray]) -> np.ndarray:
    """Return each set's 128-bit hash as a column of two 64-bit halves."""
    return (
        np.frombuffer(b"".join(map(xxh3_128_digest, sets)), np.int64).reshape(-1, 2).T
    )


def profile_sets(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Compute ``n_shingles``, the set digest and ``anchors`` for each ``doc_id``, which must be non-null.

    Each anchor has a ``reach``: the size of the largest set that can match through that anchor.
    ``commonness`` is the mean log document frequency of the set's shingles. Duplicate ids are
    resolved by keeping the largest set, with ties broken by the largest digest.
    """
    shards = ShardPartitioner.for_corpus(docs)
    common = docs.sparkSession.sparkContext.broadcast(
        _build_common_shingle_index(docs, width)
    )
    posting_slices = map_texts(
        docs, partial(_emit_postings, width, common, shards), SLICES_SCHEMA
    )
    frequency_slices = shards.gather(
        posting_slices, partial(_count_document_frequencies, shards)
    )
    return shards.gather(
        frequency_slices, partial(_choose_anchors, threshold), _PROFILES_SCHEMA
    )


def _build_common_shingle_index(docs: DataFrame, width: int) -> InvertedIndex:
    """Build a size-limited index from common shingles to their estimated document frequency and anchor."""

    def emit_occurrences(doc_ids: pa.Array, texts: pa.Array) -> Batches:
        sets = shingle_sets(texts, width)
        yield pa.record_batch(
            [np.concatenate(sets), np.repeat(doc_ids, list(map(len, sets)))],
            schema=_OCCURRENCES_SCHEMA,
        )

    top_shingles = (
        map_texts(
            docs.sample(_SAMPLE_FRACTION, seed=0), emit_occurrences, _OCCURRENCES_SCHEMA
        )
        .groupBy("shingle")
        .agg(count("*").alias("sightings"), F.min("doc_id").alias("anchor"))
        .where(col("sightings") >= _COMMON_MIN_OCCURRENCES)
        .orderBy(desc("sightings"), "shingle")
        .limit(_MAX_COMMON_SHINGLES)
        .select("shingle", (col("sightings") / _SAMPLE_FRACTION).cast("long"), "anchor")
    )
    return InvertedIndex(
        *(column.to_numpy() for column in top_shingles.toArrow().columns)
    )


def _partition_by_document(
    shards: ShardPartitioner, kind: str, records: np.ndarray
) -> pa.RecordBatch:
    return shards.deal(kind, hash_columns(records[:1]), records)


def _emit_shared_shingles(
    shards: ShardPartitioner,
    doc_ids: np.ndarray,
    doc_freqs: np.ndarray,
    anchors: np.ndarray,
) -> pa.RecordBatch:
    """Emit shared-shingle counts by document, frequency and anchor, given one entry per shingle."""
    grouped_counts = sum_by_key(
        np.stack([doc_ids, doc_freqs, anchors]), np.ones((1, len(doc_ids)), np.int64)
    )
    return _partition_by_document(shards, _SHARED, np.vstack(grouped_counts))


def _emit_postings(
    width: int,
    common: Broadcast,
    shards: ShardPartitioner,
    doc_ids: pa.Array,
    texts: pa.Array,
) -> Batches:
    sets = shingle_sets(texts, width)
    sizes = list(map(len, sets))
    yield _partition_by_document(
        shards, _SETS, np.vstack([doc_ids, sizes, digests(sets)])
    )

    shingles = np.concatenate(sets)
    shingle_doc_ids = np.repeat(doc_ids, sizes)
    common_indices, doc_freqs, anchors = common.value.find(shingles)
    yield _emit_shared_shingles(
        shards, shingle_doc_ids[common_indices], doc_freqs, anchors
    )

    shingles = np.delete(shingles, common_indices) >> _UNCOUNTED_BITS << _UNCOUNTED_BITS
    postings = np.stack([shingles, np.delete(shingle_doc_ids, common_indices)]).take(
        np.argsort(shingles), axis=1
    )
    yield shards.deal(_POSTINGS, postings[0], postings)


def _count_document_frequencies(shards: ShardPartitioner, shard: Shard) -> Batches:
    if (postings := shard.pop(_POSTINGS, None)) is not None:
        postings = postings.take(np.argsort(postings[0]), axis=1)
        starts = find_run_starts(postings[:1])
        doc_ids = postings[1]
        doc_freqs = np.diff(starts, append=len(doc_ids))
        anchors = np.minimum.reduceat(doc_ids, starts)
        is_shared = doc_freqs > 1
        shared_doc_ids = doc_ids[np.repeat(is_shared, doc_freqs)]
        doc_freqs = doc_freqs[is_shared]
        anchors = anchors[is_shared]
        yield _emit_shared_shingles(
            shards,
            shared_doc_ids,
            np.repeat(doc_freqs, doc_freqs),
            np.repeat(anchors, doc_freqs),
        )
    for kind, records in shard.items():
        yield _partition_by_document(shards, kind, records)


def _choose_anchors(threshold: Fraction, shard: Shard) -> Batches:
    sets = shard[_SETS][:, np.lexsort(shard[_SETS][::-1])]
    is_last_per_id = np.append(sets[0, 1:] != sets[0, :-1], True)
    sets = sets[:, is_last_per_id]
    doc_ids, sizes = sets[:2]

    shared = shard.get(_SHARED, np.empty((4, 0), np.int64))
    (shared_doc_ids, doc_freqs, anchors), (counts,) = sum_by_key(shared[:3], shared[3:])
    doc_indices = np.searchsorted(doc_ids, shared_doc_ids)
    offsets = lengths_to_offsets(counts)
    mean_log_freqs = np.bincount(
        doc_indices, counts * np.log(doc_freqs), len(doc_ids)
    ) / np.maximum(sizes, 1)

    # The overlap of two sets is bounded by the length of the suffix starting at their first shared shingle.
    max_overlap = (
        offsets[np.searchsorted(shared_doc_ids, shared_doc_ids, side="right")]
        - offsets[:-1]
    )
    numerator, denominator = threshold.as_integer_ratio()
    max_match_sizes = (
        max_overlap * (numerator + denominator) // numerator - sizes[doc_indices]
    )
    prefix = np.flatnonzero(denominator * max_overlap >= numerator * sizes[doc_indices])
    prefix = prefix[
        np.lexsort([-max_match_sizes[prefix], anchors[prefix], doc_indices[prefix]])
    ]
    best_indices = prefix[
        find_run_starts(np.stack([doc_indices[prefix], anchors[prefix]]))
    ]

    anchor_offsets = lengths_to_offsets(
        np.bincount(doc_indices[best_indices], minlength=len(doc_ids))
    )
    entries = pa.StructArray.from_arrays(
        [anchors[best_indices], max_match_sizes[best_indices]], type=_ANCHOR_TYPE
    )
    yield pa.record_batch(
        [*sets, mean_log_freqs, pa.ListArray.from_arrays(anchor_offsets, entries)],
        schema=_PROFILES_SCHEMA,
    )
