"""Helpers for reading a corpus and applying per-document filters to it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    isnotnull,
    isnull,
    lit,
    min_by,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from guildhall.operators.joins import Lookup, join_lookups
from guildhall.operators.prefilter import (
    prefilter_by_keys,
    sparse_join,
    split_possible_matches,
)
from guildhall.operators.sizing import needs_large_shuffle
from guildhall.storage.scratch import materialize

_MIN_SURROGATE_ID = 1 << 62


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, to avoid column name collisions. Null texts become empty strings."""
    return docs.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document belongs to ``fold``, based on the CRC-32 of its id cast to a string."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold


def nest_rows(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a ``row`` struct of all columns, so they cannot collide with an operator's columns."""
    return docs.select(col("doc_id").cast("long"), struct("*").alias("row"))


def nest_rows_by_content(docs: DataFrame) -> DataFrame:
    """Like ``nest_rows``, but ``doc_id`` is a surrogate key shared only by rows with the same id and text."""
    return nest_rows(docs).withColumn("doc_id", _surrogate_id())


def nest_unique_rows(docs: DataFrame) -> DataFrame:
    """Like ``nest_rows``, but deduplicate on id and text and assign a unique, non-null ``doc_id``.

    A row keeps its original id unless that is null or assigned to another text, in which case it gets
    a surrogate id above the normal id range. Only rows with a null or duplicate id are shuffled.
    """
    rows = nest_rows(docs)
    invalid_ids = materialize(
        rows.groupBy("doc_id")
        .count()
        .where("count > 1 OR doc_id IS NULL")
        .select("doc_id")
    )
    if invalid_ids.isEmpty():
        return rows
    rows_with_id = rows.where(isnotnull("doc_id"))
    rows_without_id = rows.where(isnull("doc_id"))
    invalid_id_rows = sparse_join(
        rows_with_id, invalid_ids, ["doc_id"], "left_semi"
    ).union(rows_without_id)
    canonical_row = min_by("row", xxhash64(col("row").cast("string"))).alias("row")
    deduplicated = materialize(
        invalid_id_rows.groupBy("doc_id", _surrogate_id().alias("stand_in")).agg(
            canonical_row
        )
    )
    id_owners = deduplicated.groupBy("doc_id").agg(F.min("stand_in").alias("owner"))
    with_owner = join_lookups(
        deduplicated, Lookup(id_owners, ["doc_id"], "left"), spread=["stand_in"]
    )
    doc_id = when(col("stand_in") == col("owner"), col("doc_id")).otherwise(
        col("stand_in")
    )
    return materialize(
        sparse_join(rows_with_id, invalid_ids, ["doc_id"], "left_anti").union(
            with_owner.select(doc_id, "row")
        )
    )


def without(rows: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join nested rows against ``excluded`` on ``doc_id`` and unnest the result.

    Rows that match the prefilter are checked using only their ids. Little more than the false positives
    is then shuffled, which avoids shuffling the excluded texts and most of the retained ones.
    """
    excluded_ids = materialize(excluded.select("doc_id").distinct())
    if not needs_large_shuffle(rows, excluded_ids):
        return rows.join(excluded_ids, "doc_id", "left_anti").select("row.*")
    candidates, unmatched = split_possible_matches(rows, excluded_ids, ["doc_id"])
    false_positive_ids = materialize(
        candidates.select("doc_id").distinct().join(excluded_ids, "doc_id", "left_anti")
    )
    return (
        prefilter_by_keys(candidates, false_positive_ids, ["doc_id"])
        .join(excluded_ids, "doc_id", "left_anti")
        .unionByName(unmatched)
        .select("row.*")
    )


def _surrogate_id() -> Column:
    return (
        shiftrightunsigned(xxhash64("doc_id", isnull("row.text"), "row.text"), 2)
        + _MIN_SURROGATE_ID
    )
