"""Keyed upserts for tables without a MERGE statement."""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, isnull, lit, struct, when

from guildhall.functions.columns import any_null, all_not_null
from guildhall.functions.dates import timestamp_literal
from guildhall.operators.frames import union_all
from guildhall.operators.joins import Lookup, join_lookups
from guildhall.operators.numbering import id_in_bucket, id_bucket, with_new_ids
from guildhall.operators.prefilter import split_possible_matches
from guildhall.operators.sizing import needs_large_shuffle, is_broadcastable
from guildhall.operators.skew import HotKeys
from guildhall.schemas import Entity


def keyless_identity(key: Sequence[str], columns: Sequence[str]) -> Column:
    """Build a ``_keyless`` fallback key to distinguish rows that have a null in their natural key."""
    return when(any_null(key), struct(*columns)).alias("_keyless")


def deduplicate_by_key(
    df: DataFrame, entity: Entity, attributes_agg: Column
) -> DataFrame:
    """Return one row per natural key, with attributes from the struct aggregate ``attributes_agg``.

    If ``df`` has a ``keyless_identity`` column, rows with an incomplete key are not collapsed
    together: one row is kept per identity.
    """
    identity_columns = _identity_columns(df, entity)
    attributes = (f"best.{name}" for name in entity.attributes)
    return (
        df.groupBy(*identity_columns)
        .agg(attributes_agg.alias("best"))
        .select(*identity_columns, *attributes)
    )


class MergeResult(NamedTuple):
    """The output of a merge: the processed rows with their ``action``, and the rows that bypassed it."""

    touched: DataFrame
    untouched: DataFrame


def split_merge_candidates(
    target: DataFrame, source: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split the target into rows that may match the source and rows that can skip the merge and its shuffles."""
    return (
        (target, target.limit(0))
        if is_broadcastable(target)
        else split_possible_matches(target, source, key)
    )


def upsert(
    target: DataFrame,
    source: DataFrame,
    entity: Entity,
    last_id: int,
    load_time: datetime,
    only_changed: bool = False,
) -> MergeResult:
    """Upsert ``source``, the output of ``deduplicate_by_key``, into ``target``.

    A source row overwrites the attributes of every target row with its key ('update'), or else gets
    an id above ``last_id`` ('insert'). Both are stamped with ``load_time``; other rows are unchanged
    ('keep'). As in SQL, a key containing a null never matches. With ``only_changed``, a source row
    equal to a target row is a no-op, even if its key is incomplete. ``source`` is read several times.
    """
    key = list(entity.key)
    attributes = struct(*entity.attributes)
    load_timestamp = timestamp_literal(load_time)
    keyed_df = source.where(all_not_null(key))
    keyless_df = source.where(any_null(key))
    if only_changed:
        keyless_df = _drop_existing_keyless(keyless_df, target, entity)
    candidates_df, untouched_df = split_merge_candidates(target, keyed_df, key)

    source_lookup = Lookup(
        keyed_df.select(*key, attributes.alias("_delivered")), key, "left"
    )
    hot_keys = HotKeys(target)
    if (
        needs_large_shuffle(candidates_df, source_lookup.table)
        and hot_keys.of(key) is None
    ):
        merged_df = _match_in_buckets(
            candidates_df,
            keyed_df.unionByName(keyless_df) if only_changed else source,
            entity,
            last_id,
        )
    else:
        joined_df = join_lookups(
            candidates_df, source_lookup, spread=[entity.id], hot_keys=hot_keys
        )
        unmatched_df = keyed_df.join(
            candidates_df.select(*key).distinct(), key, "left_anti"
        ).unionByName(keyless_df)
        inserts_df = with_new_ids(
            unmatched_df, entity.id, last_id, _identity_columns(source, entity)
        )
        inserts_df = inserts_df.withColumns(
            {"_delivered": attributes, "_new": lit(True)}
        )
        merged_df = union_all(
            [joined_df.withColumn("_new", lit(False)), inserts_df], fill_missing=True
        )

    incoming = col("_delivered")
    is_new = col("_new")
    should_write = (
        is_new | (incoming.isNotNull() & (incoming != attributes))
        if only_changed
        else incoming.isNotNull()
    )
    new_values = {name: incoming[name] for name in entity.attributes} | {
        "load_dttm": load_timestamp
    }
    columns = {
        name: when(should_write, value).otherwise(col(name))
        for name, value in new_values.items()
    }
    columns["action"] = (
        when(is_new, "insert").when(should_write, "update").otherwise("keep")
    )
    return MergeResult(
        merged_df.withColumns(columns).select(*target.columns, "action"), untouched_df
    )


def _match_in_buckets(
    target: DataFrame, source: DataFrame, entity: Entity, last_id: int
) -> DataFrame:
    """Return target rows and ``_new`` source rows with their ids and any source attributes in ``_delivered``.

    Both sides are shuffled once, into the buckets used for id assignment. A single sort then matches
    the rows, identifies the inserts and numbers them. The target must not have hot keys.
    """
    identity_columns = _identity_columns(source, entity)
    incoming_df = source.select(
        *identity_columns, struct(*entity.attributes).alias("_delivered")
    )
    df = union_all([target, incoming_df], fill_missing=True)
    df = df.withColumn("_lane", id_bucket(df, identity_columns)).repartition("_lane")

    key_window = Window.partitionBy("_lane", *identity_columns)
    is_target = isnull("_delivered")
    has_key = all_not_null(entity.key)
    merged_df = df.withColumns(
        {
            "_stored": is_target,
            "_new": ~is_target & ~(has_key & F.max(is_target).over(key_window)),
            "_delivered": when(
                has_key, first("_delivered", True).over(key_window)
            ).otherwise(col("_delivered")),
        }
    ).where("_stored OR _new")
    running_window = (
        Window.partitionBy("_lane")
        .orderBy(*identity_columns)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    new_id = id_in_bucket(
        df,
        col("_lane"),
        F.sum(col("_new").cast("int")).over(running_window) - 1,
        last_id,
    )
    return merged_df.withColumn(
        entity.id, when(col("_new"), new_id).otherwise(col(entity.id))
    )


def _identity_columns(df: DataFrame, entity: Entity) -> list[str]:
    return [*entity.key, "_keyless"] if "_keyless" in df.columns else list(entity.key)


def _drop_existing_keyless(
    source: DataFrame, target: DataFrame, entity: Entity
) -> DataFrame:
    keyless_df = target.where(any_null(entity.key)).select(*entity.columns)
    existing_lookup = Lookup(
        keyless_df.distinct(), entity.columns, "left_anti", nulls_match=True
    )
    return join_lookups(source, existing_lookup)
