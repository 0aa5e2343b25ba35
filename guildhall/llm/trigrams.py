"""Trigram index for prefiltering the candidate texts of a regular expression search.

Based on Cox, "Regular expression matching with a trigram index" (2012). The index and queries are
ASCII case-insensitive, so a query may return false positives but never false negatives.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial, reduce
from re import _parser as syntax

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from guildhall.llm.arrays import get_bytes_and_offsets, find_run_indices

# A subpattern that matches more strings than this falls back from an exact set to a trigram query.
_MAX_EXACT_STRINGS = 16
_MAX_CHAR_CLASS_SIZE = 8


@dataclass(frozen=True)
class Query:
    """A boolean query over trigrams and subqueries: AND if ``needs_all`` is true, otherwise OR."""

    needs_all: bool
    terms: frozenset["bytes | Query"]

    def trigrams(self) -> set[bytes]:
        """Return all trigrams referenced by this query and its subqueries."""
        return {
            trigram
            for term in self.terms
            for trigram in (term.trigrams() if isinstance(term, Query) else [term])
        }


MATCH_ALL = Query(True, frozenset())

# Result of analyzing a subpattern: the exact set of matching strings, or a query that every match satisfies.
type _Known = set[bytes] | Query


def build_trigram_query(pattern: str) -> Query:
    """Build a query satisfied by every ``re.ASCII`` match of the pattern, falling back to ``MATCH_ALL``."""
    return _as_query(_analyze_concatenation(syntax.parse(pattern, re.ASCII)))


class TrigramIndex:
    """Inverted index over a batch of texts, mapping each given trigram to a sorted posting list."""

    def __init__(self, texts: pa.Array, trigrams: Iterable[bytes]):
        self._all = np.arange(len(texts))
        data, offsets = get_bytes_and_offsets(pc.ascii_lower(texts))
        data = np.append(data, np.zeros(4, np.uint8))
        codes = np.ndarray(offsets[-1], "<u4", data, strides=(1,)) & 0xFFFFFF

        is_indexed = np.zeros(1 << 24, bool)
        is_indexed[[_encode_trigram(trigram) for trigram in trigrams]] = True
        starts = np.flatnonzero(is_indexed.take(codes))
        row_indices = find_run_indices(offsets, starts)
        entries = codes[starts].astype(np.int64) << 32 | row_indices
        self._entries = np.unique(entries[starts + 3 <= offsets[row_indices + 1]])

    def postings(self, trigram: bytes) -> np.ndarray:
        """Return the row indices of the texts that contain the given indexed trigram."""
        start, end = np.searchsorted(
            self._entries,
            [_encode_trigram(trigram) << 32, (_encode_trigram(trigram) + 1) << 32],
        )
        return self._entries[start:end] & 0xFFFFFFFF

    def candidates(self, query: Query) -> np.ndarray:
        """Return the row indices that satisfy the query, using intersections and unions of posting lists."""
        posting_lists = [
            self.candidates(term) if isinstance(term, Query) else self.postings(term)
            for term in query.terms
        ]
        if query.needs_all:
            return reduce(
                partial(np.intersect1d, assume_unique=True),
                sorted(posting_lists, key=len) or [self._all],
            )
        return reduce(np.union1d, posting_lists)


def _encode_trigram(trigram: bytes) -> int:
    return int.from_bytes(trigram, "little")


def _all_of(queries: Iterable[Query]) -> Query:
    return Query(
        True,
        frozenset(
            term
            for query in queries
            for term in (query.terms if query.needs_all else [query])
        ),
    )


def _any_of(queries: Iterable[Query]) -> Query:
    alternatives = frozenset(queries)
    if MATCH_ALL in alternatives:
        return MATCH_ALL
    return (
        next(iter(alternatives))
        if len(alternatives) == 1
        else Query(False, alternatives)
    )


def _as_query(known: _Known) -> Query:
    if isinstance(known, Query):
        return known
    return _any_of(
        Query(True, frozenset(text[i : i + 3] for i in range(len(text) - 2)))
        for text in known
    )


def _analyze_concatenation(parts: Iterable[tuple]) -> _Known:
    """Expand adjacent subpatterns into Cartesian products up to the size limit, then AND the resulting segments."""
    conjuncts: list[_Known] = []
    exact_strings = {b""}
    for match_info in map(_part, parts):
        if isinstance(match_info, Query):
            conjuncts, exact_strings = [*conjuncts, exact_strings, match_info], {b""}
        elif len(exact_strings) * len(match_info) > _MAX_EXACT_STRINGS:
            conjuncts, exact_strings = [*conjuncts, exact_strings], match_info
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in match_info
            }
    return (
        _all_of(map(_as_query, [*conjuncts, exact_strings]))
        if conjuncts
        else exact_strings
    )


def _analyze_alternation(
    alternatives: list[_Known], max_strings: int = _MAX_EXACT_STRINGS
) -> _Known:
    if (
        all(isinstance(alt, set) for alt in alternatives)
        and len(strings := set().union(*alternatives)) <= max_strings
    ):
        return strings
    return _any_of(map(_as_query, alternatives))


def _part(part: tuple) -> _Known:
    match part:
        case syntax.LITERAL, codepoint:
            return {chr(codepoint).encode(errors="surrogatepass").lower()}
        case syntax.RANGE, (first, last) if last - first < _MAX_CHAR_CLASS_SIZE:
            return _analyze_alternation(
                [
                    _part((syntax.LITERAL, codepoint))
                    for codepoint in range(first, last + 1)
                ]
            )
        case syntax.IN, members:
            return _analyze_alternation(
                [_part(member) for member in members], _MAX_CHAR_CLASS_SIZE
            )
        case syntax.BRANCH, (_, branches):
            return _analyze_alternation(
                [_analyze_concatenation(branch) for branch in branches]
            )
        case syntax.SUBPATTERN, (_, flags, _, group) if not flags & re.UNICODE:
            return _analyze_concatenation(group)
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT, (
            min_count,
            max_count,
            subpattern,
        ):
            if (min_count, max_count) == (0, 1):
                return _analyze_alternation([{b""}, _analyze_concatenation(subpattern)])
            # Unroll at most three repetitions, since further ones add no new trigrams.
            prefix_info = _analyze_concatenation(list(subpattern) * min(min_count, 3))
            return (
                prefix_info if min_count == max_count <= 3 else _as_query(prefix_info)
            )
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _:
            return {b""}
    return MATCH_ALL
