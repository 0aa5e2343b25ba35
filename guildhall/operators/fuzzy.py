"""An exact edit-distance join that avoids comparing all pairs.

Split a string into a few pieces. Two edits can affect at most two of them, so the other pieces appear
in any string within distance two, shifted only by preceding insertions and deletions. The index side
generates a signature for each choice of edited pieces, and the probe side for each way the edits can
shift the remaining pieces. An equi-join on the signatures then finds every matching pair with few false
positives. The number of signatures per string is independent of its length. This extends the
partition filter of Li, Deng, Wang and Feng, "Pass-Join" (PVLDB 2011), to several matching pieces.
"""

from collections.abc import Iterable, Sequence
from itertools import combinations, combinations_with_replacement, product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    char_length,
    col,
    expr,
    inline,
    levenshtein,
    substring,
    xxhash64,
)

from guildhall.operators.joins import Lookup, join_lookups

# More pieces make signatures more selective, but produce more signatures per string.
_MATCHING_PIECES = 3
_PIECE_COLUMNS = [f"_piece{i}" for i in range(_MATCHING_PIECES)]
_SHIFT_COLUMNS = [f"_shift{i}" for i in range(_MATCHING_PIECES)]


class _Alignment(NamedTuple):
    """An alignment with an indexed string: the length difference, the unedited pieces and their shifts."""

    growth: int
    pieces: tuple[int, ...]
    shifts: tuple[int, ...]


def edit_distance_join(
    left: DataFrame,
    right: DataFrame,
    blocking_key: Sequence[str],
    text_columns: tuple[str, str],
    max_distance: int,
) -> DataFrame:
    """Join rows with the same ``blocking_key`` whose strings are at most ``max_distance`` edits apart.

    ``text_columns`` names the column to compare on each side. Each side's rows must be distinct. The
    result has the columns of both sides plus ``distance``, measured in code points.
    """
    piece_count = max_distance + _MATCHING_PIECES
    index_alignments = [
        _Alignment(0, pieces, (0,) * _MATCHING_PIECES)
        for pieces in combinations(range(piece_count), _MATCHING_PIECES)
    ]
    probe_df = _generate_signatures(
        left,
        blocking_key,
        text_columns[0],
        piece_count,
        _enumerate_alignments(piece_count, max_distance),
    )
    # Force a sort-merge join: Spark's size estimates ignore the row explosion, so it would broadcast far too much.
    index_df = _generate_signatures(
        right, blocking_key, text_columns[1], piece_count, index_alignments
    ).hint("merge")
    return (
        join_lookups(probe_df, Lookup(index_df, ["_signature", *blocking_key]))
        .drop("_signature")
        .withColumn("distance", levenshtein(*text_columns, threshold=max_distance))
        .where(col("distance") >= 0)
        .distinct()
    )


def _enumerate_alignments(piece_count: int, max_distance: int) -> list[_Alignment]:
    """List every alignment of the unedited pieces that up to ``max_distance`` edits can produce."""
    alignments = set()
    for edited_pieces in combinations_with_replacement(
        range(piece_count), max_distance
    ):
        unedited_pieces = [
            piece for piece in range(piece_count) if piece not in edited_pieces
        ]
        matching_pieces = tuple(unedited_pieces[:_MATCHING_PIECES])
        for length_deltas in product((-1, 0, 1), repeat=max_distance):
            edits = list(zip(edited_pieces, length_deltas, strict=True))
            shifts = tuple(
                sum(delta for position, delta in edits if position < piece)
                for piece in matching_pieces
            )
            alignments.add(_Alignment(sum(length_deltas), matching_pieces, shifts))
    return sorted(alignments)


def _explode_alignments(alignments: Iterable[_Alignment]) -> Column:
    """Generate one row per alignment, using a single SQL expression to avoid a JVM call per literal."""
    rows = (
        ", ".join(map(str, (length_delta, *pieces, *shifts)))
        for length_delta, pieces, shifts in alignments
    )
    alignment_array = expr("array(" + ", ".join(f"struct({row})" for row in rows) + ")")
    return inline(alignment_array).alias("_growth", *_PIECE_COLUMNS, *_SHIFT_COLUMNS)


def _generate_signatures(
    df: DataFrame,
    blocking_key: Sequence[str],
    text_column: str,
    piece_count: int,
    alignments: Iterable[_Alignment],
) -> DataFrame:
    """Explode each row by alignment and add a ``_signature`` hash of that alignment's pieces."""
    indexed_length = col("_length") - col("_growth")
    hash_inputs = [*blocking_key, indexed_length]
    for piece, shift in zip(_PIECE_COLUMNS, _SHIFT_COLUMNS, strict=True):
        start = (col(piece) * indexed_length / piece_count).cast("int")
        end = ((col(piece) + 1) * indexed_length / piece_count).cast("int")
        hash_inputs += [
            piece,
            substring(text_column, start + col(shift) + 1, end - start),
        ]
    return (
        df.withColumn("_length", char_length(text_column))
        .select("*", _explode_alignments(alignments))
        .where(indexed_length >= 0)
        .select(*df.columns, xxhash64(*hash_inputs).alias("_signature"))
    )
