"""Remove the duplicates left in the warehouse by merges without a unique key.

Each cleanup updates the surviving row's load timestamp so the next report refresh picks it up, and
logs the removed rows to an audit table. An interrupted cleanup is safe to rerun.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType

from guildhall.defaults import LOAD_TIME
from guildhall.functions.columns import any_of, all_not_null
from guildhall.functions.dates import distinct_periods, order_period, timestamp_literal
from guildhall.operators.joins import Lookup, join_lookups
from guildhall.operators.merge import MergeResult, split_merge_candidates
from guildhall.operators.prefilter import split_possible_matches_by_any
from guildhall.operators.repeats import split_possible_duplicates
from guildhall.schemas import (
    CRAFTSMAN,
    CUSTOMER,
    DIMENSIONS,
    FACT,
    LONG,
    PRODUCT,
    Entity,
)
from guildhall.session import run_concurrently
from guildhall.storage.scratch import (
    materialize_with_metrics,
    materialize_if_costly,
    scratch_scope,
)
from guildhall.storage.table import PendingVersion, Table
from guildhall.warehouse.store import Warehouse

REMOVED_FACTS_SCHEMA = StructType([*FACT.schema, StructField("kept_id", LONG)])


def removed_facts(warehouse: Warehouse) -> Table:
    """Return the audit table of removed duplicate facts, each with the id of the surviving fact."""
    return warehouse.side_table("removed_facts", REMOVED_FACTS_SCHEMA)


def deduplicate(warehouse: Warehouse, load_time: datetime) -> None:
    """Deduplicate all dimensions and then the facts, including duplicates created by remapping foreign keys."""
    merge_twins(warehouse, DIMENSIONS, load_time)
    remove_duplicate_facts(warehouse, load_time)


@scratch_scope()
def remove_duplicate_facts(warehouse: Warehouse, load_time: datetime) -> None:
    """Keep one fact per natural key: the greatest by completion date and status, then the lowest id."""
    fact_table = warehouse[FACT]
    # Bitwise NOT reverses the sort order of ids and, unlike negation, cannot overflow.
    priority = struct(*FACT.attributes, bitwise_not(FACT.id))
    duplicates, metrics = materialize_with_metrics(
        _find_duplicates(
            fact_table.read(), FACT, max_by(FACT.id, priority).alias("kept_id")
        ),
        periods=distinct_periods(order_period()),
    )
    if not metrics["periods"]:
        return
    scope = fact_table.scope_of(metrics["periods"])
    deduplicated = _collapse_duplicates(
        fact_table.read(scope), duplicates.select(FACT.id, "kept_id"), FACT, load_time
    )
    tasks = (
        partial(
            fact_table.draft_load, deduplicated.touched, scope, deduplicated.untouched
        ),
        partial(_record_removed, removed_facts(warehouse), duplicates, FACT),
    )
    pending_version, _ = run_concurrently(warehouse.spark, tasks)
    fact_table.publish(pending_version)


@scratch_scope()
def merge_twins(
    warehouse: Warehouse, dimensions: Sequence[Entity], load_time: datetime
) -> None:
    """Deduplicate each dimension by natural key and remap the foreign keys in the fact table.

    The lowest id survives, with the attributes of the most recently loaded duplicate. Facts are remapped
    in a single write before the duplicates are deleted, so an interrupted job leaves no orphaned facts.
    """
    spark = warehouse.spark
    fact_table = warehouse[FACT]
    results = run_concurrently(
        spark,
        (partial(_find_duplicate_members, warehouse[d].read(), d) for d in dimensions),
    )
    duplicates = {
        dimension: df
        for dimension, df in zip(dimensions, results, strict=True)
        if df is not None
    }
    if not duplicates:
        return

    def stage_dimension(dimension: Entity) -> PendingVersion:
        table = warehouse[dimension]
        id_map = duplicates[dimension].withColumn(
            "load_dttm", timestamp_literal(load_time)
        )
        _record_removed(warehouse.merged_ids(dimension), id_map, dimension)
        latest_values = {name: col("newest")[name] for name in dimension.attributes}
        deduplicated = _collapse_duplicates(
            table.read(), duplicates[dimension], dimension, load_time, **latest_values
        )
        return table.draft_load(deduplicated.touched, None, deduplicated.untouched)

    remapped = _remap_foreign_keys(fact_table.read(), duplicates, load_time)
    stage_facts = partial(
        fact_table.draft_load, remapped.touched, None, remapped.untouched
    )
    pending = run_concurrently(
        spark,
        [
            stage_facts,
            *(partial(stage_dimension, dimension) for dimension in duplicates),
        ],
    )
    for entity, pending_version in zip([FACT, *duplicates], pending, strict=True):
        warehouse[entity].publish(pending_version)


def _find_duplicate_members(members: DataFrame, dimension: Entity) -> DataFrame | None:
    """Return the ids of duplicate dimension rows with their ``kept_id``, or None if there are no duplicates."""
    latest = F.max(struct("load_dttm", dimension.id, *dimension.attributes)).alias(
        "newest"
    )
    duplicates = _find_duplicates(
        members, dimension, F.min(dimension.id).alias("kept_id"), latest
    )
    # Store the attributes only on the surviving row, to avoid repeating them across a large duplicate group.
    kept_values = when(~_is_removed(dimension), col("newest")).alias("newest")
    id_map, metrics = materialize_with_metrics(
        duplicates.select(dimension.id, "kept_id", kept_values), rows=count("*")
    )
    return id_map if metrics["rows"] else None


def _remap_foreign_keys(
    facts: DataFrame, duplicates: Mapping[Entity, DataFrame], load_time: datetime
) -> MergeResult:
    """Replace removed dimension ids with the surviving ids and update the load timestamp of affected facts."""
    id_maps = {
        d.id: df.where(_is_removed(d)).select(
            d.id, col("kept_id").alias(f"kept_{d.id}")
        )
        for d, df in duplicates.items()
    }
    candidates, untouched = split_possible_matches_by_any(facts, id_maps)
    joined = join_lookups(
        candidates,
        *(Lookup(id_map, [fk], "left") for fk, id_map in id_maps.items()),
        spread=[FACT.id],
    )
    is_remapped = any_of(isnotnull(f"kept_{fk}") for fk in id_maps)
    updates = {fk: coalesce(f"kept_{fk}", fk) for fk in id_maps}
    updates["load_dttm"] = when(is_remapped, timestamp_literal(load_time)).otherwise(
        col("load_dttm")
    )
    updates["action"] = when(is_remapped, "update").otherwise("keep")
    return MergeResult(joined.withColumns(updates), untouched)


def _find_duplicates(df: DataFrame, entity: Entity, *aggs: Column) -> DataFrame:
    """Return the rows that share a non-null natural key, with ``aggs`` computed over each duplicate group."""
    keyed, _ = split_possible_duplicates(df.where(all_not_null(entity.key)), entity.key)
    groups = materialize_if_costly(
        keyed.groupBy(*entity.key)
        .agg(count("*").alias("copies"), *aggs)
        .where("copies > 1")
    )
    candidates, _ = split_merge_candidates(keyed, groups, entity.key)
    return join_lookups(candidates, Lookup(groups, entity.key), spread=[entity.id])


def _is_removed(entity: Entity) -> Column:
    return col(entity.id) != coalesce("kept_id", entity.id)


def _collapse_duplicates(
    target: DataFrame,
    repeated: DataFrame,
    entity: Entity,
    load_time: datetime,
    **values: Column,
) -> MergeResult:
    """Reduce each duplicate group in ``target`` to its surviving row, with ``values`` and a new load timestamp."""
    values["load_dttm"] = timestamp_literal(load_time)
    updates = {
        name: when(isnull("kept_id"), col(name)).otherwise(value)
        for name, value in values.items()
    }
    updates["action"] = when(isnull("kept_id"), "keep").otherwise("update")
    candidates, untouched = split_merge_candidates(target, repeated, [entity.id])
    joined = candidates.join(repeated, entity.id, "left")
    return MergeResult(
        joined.where(~_is_removed(entity)).withColumns(updates), untouched
    )


def _record_removed(table: Table, repeated: DataFrame, entity: Entity) -> None:
    """Append the removed rows to an audit table, skipping any already written by an interrupted run."""
    table.append(
        repeated.where(_is_removed(entity)).join(table.read(), entity.id, "left_anti")
    )


def _count_merged_rows(
    audit_table: Table, entity: Entity, count_column: str
) -> DataFrame:
    """Count the rows merged into each surviving id, including the surviving row itself."""
    kept_id = col("kept_id").alias(entity.id)
    return audit_table.read().groupBy(kept_id).agg((count("*") + 1).alias(count_column))


def duplicate_fact_cleanup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Remove duplicate facts, which cause double counting, and return the deduplicated table.

    ``copies`` is each fact's original row count. Undated facts have no natural key and are all kept.
    """
    warehouse = Warehouse.trial(spark, data_dir, [FACT], output_dir)
    remove_duplicate_facts(warehouse, load_time)
    merged_counts = _count_merged_rows(removed_facts(warehouse), FACT, "copies")
    facts = warehouse[FACT].read().drop("load_no")
    return facts.join(merged_counts, FACT.id, "left").fillna({"copies": 1})


def _dry_run_deduplication(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    dimension: Entity,
    load_time: datetime,
) -> DataFrame:
    warehouse = Warehouse.trial(spark, data_dir, [dimension, FACT], output_dir)
    start_version = warehouse[FACT].version
    merge_twins(warehouse, [dimension], load_time)
    merged_counts = _count_merged_rows(
        warehouse.merged_ids(dimension), dimension, "merged_rows"
    )
    fact_counts = (
        warehouse[FACT]
        .with_actions(since=start_version)
        .groupBy(dimension.id)
        .agg(
            count("*").alias("facts"),
            count_if(col("action") == "update").alias("facts_moved"),
        )
    )
    members = warehouse[dimension].read().drop("load_no")
    with_counts = members.join(merged_counts, dimension.id, "left").join(
        fact_counts, dimension.id, "left"
    )
    return with_counts.fillna({"merged_rows": 1, "facts": 0, "facts_moved": 0})


def customer_twin_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Deduplicate customers by name and email, so the report does not split their spend across ids.

    Returns the deduplicated dimension. ``merged_rows`` is the customer's original row count,
    ``facts`` is their current fact count, and ``facts_moved`` counts the facts remapped from a duplicate.
    """
    return _dry_run_deduplication(spark, data_dir, output_dir, CUSTOMER, load_time)


def craftsman_twin_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Deduplicate craftsmen by name and email, so the report does not split their earnings across ids.

    Returns the deduplicated dimension with the same counts as ``customer_twin_merge``.
    """
    return _dry_run_deduplication(spark, data_dir, output_dir, CRAFTSMAN, load_time)


def product_twin_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Deduplicate products by name, description and price, so each product has a single category.

    Returns the deduplicated dimension with the same counts as ``customer_twin_merge``.
    """
    return _dry_run_deduplication(spark, data_dir, output_dir, PRODUCT, load_time)
