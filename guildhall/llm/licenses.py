"""License notice detection using winnowing fingerprints and banded alignment.

See Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting" (SIGMOD
2003). Template fingerprints are stored in an inverted index. A passage that shares enough fingerprints
with a template is aligned to it word by word to determine its coverage and position.
The template list is fixed, so documents are scanned within their partitions, without a shuffle.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import groupby
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from guildhall.llm.alignment import (
    MATCH,
    MISMATCH,
    Alignment,
    Band,
    SeedHits,
    find_candidate_bands,
    find_local_alignments,
)
from guildhall.llm.arrays import (
    InvertedIndex,
    hash_columns,
    find_run_indices,
    sliding_windows,
)
from guildhall.llm.corpus import read_table
from guildhall.llm.license_texts import TEMPLATES, LicenseTemplate
from guildhall.llm.tasks import rows_to_batch, map_texts
from guildhall.llm.words import Words, normalize_texts, word_spans

_NGRAM_BYTES = 12
_WINNOW_WINDOW = 6
# Two texts with this many consecutive alphanumeric bytes in common always share a fingerprint.
GUARANTEED_MATCH_BYTES = _NGRAM_BYTES + _WINNOW_WINDOW - 1

# Fraction of the fingerprints in a template's opening that a passage needs to become a candidate.
_MIN_CANDIDATE_SHARE = 0.15
_MIN_BAND_MARGIN = 4

_NOTICES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "license": pa.string(),
        "coverage": pa.float64(),
        **dict.fromkeys(["matched_words", "start", "end"], pa.int64()),
    }
)


def winnow(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the fingerprints of a batch of texts, their byte offsets, and the byte offsets of the words.

    The words of each text are concatenated. In each sliding window of byte n-grams, those with
    the minimum hash are selected as fingerprints.
    """
    stream, word_starts = words.spelled(words.vocabulary)
    if len(stream) < GUARANTEED_MATCH_BYTES:
        return np.empty(0, np.int64), np.empty(0, np.int64), word_starts
    # View each n-gram as two overlapping 64-bit integers.
    ngram_parts = np.ndarray(
        (2, len(stream) - _NGRAM_BYTES + 1),
        "<i8",
        stream,
        strides=(_NGRAM_BYTES - 8, 1),
    )
    hashes = hash_columns(ngram_parts)
    keys = (hashes >> 33).astype(np.int32)
    sentinel = np.iinfo(np.int32).min

    minima = reduce(np.minimum, sliding_windows(keys, _WINNOW_WINDOW))
    boundary_windows = (
        word_starts[words.bounds, np.newaxis] - np.arange(1, GUARANTEED_MATCH_BYTES)
    ).ravel()
    minima[
        boundary_windows[(boundary_windows >= 0) & (boundary_windows < len(minima))]
    ] = sentinel
    shifted_minima = sliding_windows(
        np.pad(minima, _WINNOW_WINDOW - 1, constant_values=sentinel), _WINNOW_WINDOW
    )
    selected_offsets = np.flatnonzero(keys == reduce(np.maximum, shifted_minima))
    return hashes[selected_offsets], selected_offsets, word_starts


class LicenseScanner:
    """Match texts against license templates using an inverted index of template fingerprints."""

    def __init__(self, templates: Sequence[LicenseTemplate], min_coverage: float):
        self._templates = templates
        self._min_coverage = min_coverage
        self._words = Words.of(
            normalize_texts(pa.array([template.text for template in templates]))
        )
        key_words = Words.of(
            normalize_texts(pa.array([template.key_words for template in templates]))
        )
        self._key_words = key_words.coded_like(self._words)
        openings = Words.of(
            normalize_texts(
                pa.array([template.opening or template.text for template in templates])
            )
        )
        self._opening_words = np.diff(openings.bounds)

        hashes, starts, word_starts = winnow(self._words)
        positions = find_run_indices(word_starts, starts)
        template_ids = find_run_indices(self._words.bounds, positions)
        positions -= self._words.bounds[template_ids]
        hash_counts = np.bincount(
            template_ids[positions < self._opening_words[template_ids]],
            minlength=len(templates),
        )
        if not hash_counts.all():
            raise ValueError(
                f"a template needs at least {GUARANTEED_MATCH_BYTES} letters and digits"
            )
        self._index = InvertedIndex(hashes, template_ids, positions)
        self._needed = np.maximum(1, np.floor(_MIN_CANDIDATE_SHARE * hash_counts))
        self._margins = np.maximum(_MIN_BAND_MARGIN, np.diff(self._words.bounds) // 4)

    def scan(self, doc_ids: pa.Array, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        """Yield a record batch of the license notices found in ``texts``."""
        normalized, rows = normalize_texts(texts), []
        words = Words.of(normalized)
        encoded = words.coded_like(self._words)
        for text_idx, bands in groupby(
            self._candidates(words), key=lambda band: band.text
        ):
            if matches := self._without_overlaps(
                self._matches(encoded[text_idx], bands)
            ):
                doc_id = doc_ids[text_idx].as_py()
                spans = word_spans(normalized[text_idx].as_py())
                for template_id, (_, start, end, matched) in matches:
                    name = self._templates[template_id].license
                    coverage = len(matched) / len(self._words[template_id])
                    rows.append(
                        (
                            doc_id,
                            name,
                            coverage,
                            len(matched),
                            spans[start, 0],
                            spans[end - 1, 1],
                        )
                    )
        yield rows_to_batch(rows, _NOTICES_SCHEMA)

    def _candidates(self, words: Words) -> Iterator[Band]:
        hashes, starts, word_starts = winnow(words)
        hit_indices, template_ids, template_pos = self._index.find(hashes)
        positions = find_run_indices(word_starts, starts[hit_indices])
        text_ids = find_run_indices(words.bounds, positions)
        hits = SeedHits(
            text_ids,
            positions - words.bounds[text_ids],
            template_ids,
            template_pos,
            np.ones_like(text_ids),
        )
        return find_candidate_bands(hits, self._margins, self._needed)

    def _matches(
        self, text: np.ndarray, bands: Iterable[Band]
    ) -> Iterator[tuple[int, Alignment]]:
        for band in bands:
            pattern, key_words = self._words[band.pattern], set(
                self._key_words[band.pattern].tolist()
            )
            if not key_words.issubset(
                text[max(band.low, 0) : band.high + len(pattern)].tolist()
            ):
                continue
            opening_length = int(self._opening_words[band.pattern])
            min_matches = {
                length: ceil(self._min_coverage * length)
                for length in (opening_length, len(pattern))
            }
            min_score = min(
                MATCH * count + MISMATCH * (length - count)
                for length, count in min_matches.items()
            )
            for alignment in find_local_alignments(pattern, text, band, min_score):
                covered = any(
                    bisect_left(alignment.matched, length) >= count
                    for length, count in min_matches.items()
                )
                if covered and key_words.issubset(pattern[alignment.matched].tolist()):
                    yield band.pattern, alignment

    def _without_overlaps(
        self, matches: Iterable[tuple[int, Alignment]]
    ) -> list[tuple[int, Alignment]]:
        def sort_key(match: tuple[int, Alignment]) -> tuple[int, ...]:
            template_id, alignment = match
            return (
                -alignment.score,
                len(self._words[template_id]),
                template_id,
                alignment.start,
            )

        used_positions, selected = set(), []
        for template_id, alignment in sorted(matches, key=sort_key):
            if used_positions.isdisjoint(span := range(alignment.start, alignment.end)):
                used_positions.update(span)
                selected.append((template_id, alignment))
        return selected


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Return one row per license notice, with ``doc_id``, ``license`` and code point offsets ``start:end``.

    ``coverage`` is the fraction of the template's words matched in order, and ``matched_words``
    is their count. Case, punctuation and line breaks are ignored. Overlapping matches are
    resolved by highest score, then shortest template, then template order.

    A passage must match at least ``min_coverage`` of a template or of its opening, so a license
    missing its disclaimer is still detected. Coverage is always reported against the full template.

    Documents without a notice, including null and empty texts, produce no rows. Texts are scanned
    in full. Each input row is scanned independently, even if its id is null or duplicated.
    """
    return map_texts(
        docs, LicenseScanner(templates, min_coverage).scan, _NOTICES_SCHEMA
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license notices in the documents table, with their template coverage."""
    return find_licenses(read_table(spark, data_dir, "documents"))
