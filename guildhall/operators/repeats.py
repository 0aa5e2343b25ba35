"""Duplicate detection for large tables without shuffling every full row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from guildhall.operators.prefilter import split_possible_matches
from guildhall.operators.sizing import is_broadcastable
from guildhall.storage.scratch import materialize, materialize_if_costly


def split_possible_duplicates(
    df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be duplicated and rows whose key is definitely unique.

    Only key hashes are shuffled; a collision just adds a row to the first part. ``df`` is read three
    times, so it should be materialized. Keys are compared byte for byte, including nulls.
    """
    if is_broadcastable(df):
        return df, df.limit(0)
    hashed_df = df.withColumn("_hash", xxhash64(*key))
    duplicate_hashes = materialize(
        hashed_df.groupBy("_hash").count().where("count > 1").select("_hash")
    )
    candidates_df, unique_df = split_possible_matches(
        hashed_df, duplicate_hashes, ["_hash"]
    )
    return candidates_df.drop("_hash"), unique_df.drop("_hash")


def deduplicate_wide_rows(df: DataFrame) -> DataFrame:
    """Deduplicate wide rows with few duplicates, for which materializing is cheaper than a full shuffle."""
    candidates_df, unique_df = split_possible_duplicates(
        materialize_if_costly(df), df.columns
    )
    return candidates_df.distinct().unionByName(unique_df)
