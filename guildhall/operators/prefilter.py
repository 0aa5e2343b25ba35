"""Bloom filter prefiltering to keep non-matching rows out of a join's shuffle.

The keys of the smaller side go into a blocked Bloom filter: each key sets a few bits of one 64-bit
word. The filter has at most ``_WORDS`` rows regardless of the key count, so it is always safe to
broadcast. More keys only raise the false positive rate; there are no false negatives.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from guildhall.functions.columns import any_of
from guildhall.operators.sizing import (
    input_bytes,
    is_broadcast,
    needs_large_shuffle,
    is_broadcastable,
)

# Gives a false positive rate of about 1 in 30 at 16 million keys.
_WORDS = 1 << 21
_BIT_SHIFTS = (40, 46, 52, 58)


def _flag_possible_matches(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str], flag_column: str
) -> DataFrame:
    """Add a boolean column that is false only if the row's key is definitely not in ``keys_df``."""
    # Cast the keys first, because equal numbers of different types hash differently.
    word_index, mask = _bloom_word_and_mask(
        [col(name).try_cast(df.schema[name].dataType) for name in on]
    )
    # Aggregate a small table in a single partition to avoid a shuffle.
    keys_df = keys_df.coalesce(1) if is_broadcastable(keys_df) else keys_df
    bloom_filter = keys_df.groupBy(word_index.alias("_slot")).agg(
        bit_or(mask).alias("_bits")
    )
    word_index, mask = _bloom_word_and_mask([col(name) for name in on])
    may_match = coalesce(col("_bits").bitwiseAND(mask) == mask, lit(False))
    flagged_df = df.join(
        broadcast(bloom_filter), word_index == col("_slot"), "left"
    ).withColumn(flag_column, may_match)
    return flagged_df.drop("_slot", "_bits")


def split_possible_matches(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in ``keys_df`` and the rest. Neither part is shuffled."""
    flagged_df = _flag_possible_matches(df, keys_df, on, "_possible")
    return flagged_df.where("_possible").drop("_possible"), flagged_df.where(
        "NOT _possible"
    ).drop("_possible")


def split_possible_matches_by_any(
    df: DataFrame, keys_by_column: Mapping[str, DataFrame], *conditions: Column
) -> tuple[DataFrame, DataFrame]:
    """Like ``split_possible_matches``, for rows that may match on any given column or meet any condition."""
    flag_columns = [f"_possible_{name}" for name in keys_by_column]
    for (name, keys_df), flag_column in zip(
        keys_by_column.items(), flag_columns, strict=True
    ):
        df = _flag_possible_matches(df, keys_df, [name], flag_column)
    may_match = any_of([*conditions, *map(col, flag_columns)])
    return df.where(may_match).drop(*flag_columns), df.where(~may_match).drop(
        *flag_columns
    )


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Keep all rows whose key is in ``keys_df``, including nulls, plus all rows of any false positive keys."""
    return split_possible_matches(df, keys_df, on)[0]


def prefilter_lookup(
    lookup_df: DataFrame, df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter a lookup table to rows that may match the materialized ``df``, unless that would save little."""
    return (
        lookup_df
        if is_broadcast(lookup_df) or input_bytes(lookup_df) <= input_bytes(df)
        else prefilter_by_keys(lookup_df, df, on)
    )


def sparse_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join, shuffling only the rows that may match.

    Use this when ``df`` is large or wide and few of its rows match. Both sides are read twice, so
    they should be materialized.
    """
    if not needs_large_shuffle(df, lookup_df):
        return df.join(lookup_df, list(on), how)
    candidates_df, unmatched_df = split_possible_matches(df, lookup_df, on)
    joined_df = candidates_df.join(lookup_df, list(on), how)
    return (
        joined_df
        if how in ("inner", "left_semi")
        else joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    )


def _bloom_word_and_mask(key: Sequence[Column]) -> tuple[Column, Column]:
    """Return a key's Bloom filter word index and its bit mask within that word."""
    key_hash = xxhash64(*key)
    # A 64-bit shift uses only the lowest six bits of the shift amount.
    bits = (
        call_function(
            "shiftleft",
            lit(1).cast("long"),
            shiftrightunsigned(key_hash, shift).cast("int"),
        )
        for shift in _BIT_SHIFTS
    )
    return key_hash.bitwiseAND(_WORDS - 1), reduce(Column.bitwiseOR, bits)
