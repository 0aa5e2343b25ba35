"""Skew-aware joins that salt hot keys.

Spark broadcasts lookup tables below the session's broadcast threshold. Larger tables need a shuffle
join: the rows of each hot key are distributed over several salt values, and the matching lookup rows
are replicated once per salt. Other keys are neither salted nor replicated.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from guildhall.functions.columns import all_of
from guildhall.operators.sizing import is_broadcast, is_broadcastable
from guildhall.operators.skew import HotKeys
from guildhall.storage.scratch import materialize


@dataclass(frozen=True, eq=False)
class Lookup:
    """A table with few rows per join key, and its join type: inner, left, left_semi or left_anti."""

    table: DataFrame
    on: Sequence[str]
    how: str = "inner"
    nulls_match: bool = False


def join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    nulls_match: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti join on shared columns, null-safe if ``nulls_match`` is set."""
    if not nulls_match:
        return left.join(right, list(on), how)
    right_aliases = {name: f"_right_{name}" for name in on}
    condition = all_of(equal_null(name, alias) for name, alias in right_aliases.items())
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def join_lookups(
    df: DataFrame,
    *lookups: Lookup,
    spread: Sequence[str] | None = None,
    hot_keys: HotKeys | None = None,
    costly: bool = False,
) -> DataFrame:
    """Join a possibly skewed DataFrame to each lookup in order.

    Args:
        spread: Columns hashed into the salt, which should vary within a key. Defaults to all columns.
        hot_keys: Hot keys of the upstream table, if it is cheaper to sample than ``df``.
        costly: Materialize ``df`` before sampling to avoid recomputing it.
    """
    shuffle_lookups = (
        []
        if is_broadcastable(df)
        else [lookup for lookup in lookups if not is_broadcast(lookup.table)]
    )
    if shuffle_lookups and costly:
        df = materialize(df)
    hot_keys = hot_keys or HotKeys(df)
    salt_counts = dict(
        zip(
            shuffle_lookups,
            hot_keys.of_each(lookup.on for lookup in shuffle_lookups),
            strict=True,
        )
    )

    for lookup in lookups:
        if salt_counts.get(lookup) is None:
            df = join(df, lookup.table, lookup.on, lookup.how, lookup.nulls_match)
            continue
        salted_df = _add_salt(df, lookup.on, salt_counts[lookup], spread or df.columns)
        replicated_df = _replicate_per_salt(lookup, salt_counts[lookup])
        df = join(
            salted_df,
            replicated_df,
            [*lookup.on, "_salt"],
            lookup.how,
            lookup.nulls_match,
        )
        df = df.drop("_salt", "_salts")
    return df


def _add_salt(
    df: DataFrame, on: Sequence[str], salt_counts: DataFrame, spread: Sequence[str]
) -> DataFrame:
    # Use a hash rather than a random number so that salts are deterministic across task retries.
    salt = coalesce(pmod(xxhash64(*spread), col("_salts")), lit(0))
    return (
        join(df, salt_counts, on, "left", nulls_match=True)
        .withColumn("_salt", salt)
        .drop("_salts")
    )


def _replicate_per_salt(lookup: Lookup, salt_counts: DataFrame) -> DataFrame:
    salts = sequence(lit(0), coalesce("_salts", lit(1)) - 1)
    joined_df = join(lookup.table, salt_counts, lookup.on, "left", lookup.nulls_match)
    return joined_df.withColumn("_salt", explode(salts))
