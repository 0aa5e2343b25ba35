"""Compare a delivery with the warehouse to preview what a load would change and what it would miss.

Several checks apply equally to craftsmen, products and customers. They map all three to a common
dimension *member* schema, so that the sources are joined once rather than once per dimension.
"""

from collections.abc import Mapping
from datetime import date
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    equal_null,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from guildhall.defaults import SOURCES_COMPLETE_SINCE
from guildhall.functions.columns import all_not_null, min_struct
from guildhall.functions.dates import date_literal
from guildhall.operators.constraints import ConstraintError
from guildhall.operators.frames import union_all
from guildhall.operators.joins import Lookup, join_lookups
from guildhall.operators.prefilter import prefilter_by_keys
from guildhall.schemas import (
    CRAFTSMAN,
    CUSTOMER,
    DIMENSION_KEYS,
    DIMENSIONS,
    FACT,
    PRODUCT,
    STATUSES,
    Entity,
)
from guildhall.sources.delivery import Delivery, Source
from guildhall.sources.staging import (
    delivered_orders,
    union_per_source,
    source_orders,
    staged_orders,
)
from guildhall.storage.scratch import materialize
from guildhall.warehouse.facts import prepare_facts, order_version, resolve_ids
from guildhall.warehouse.star import Star, read_dimensions

# A dimension's key and attribute columns map to these columns by position; unused ones are null.
_KEY_COLUMN_TYPES = {
    "key_name": "string",
    "key_detail": "string",
    "key_price": "decimal(12, 2)",
}
_ATTRIBUTE_COLUMN_TYPES = {"text_attribute": "string", "date_attribute": "date"}
_MEMBER_KEY = ["table_name", *_KEY_COLUMN_TYPES]
_ORDER_NATURAL_KEY = [*CUSTOMER.key, *CRAFTSMAN.key, *PRODUCT.key, "order_created_date"]
_MEMBER_COLUMNS = [name for dimension in DIMENSIONS for name in dimension.columns]


class _MemberExtractor:
    """Extracts members from orders and dimension tables, skipping those with a null key column."""

    def __init__(self):
        self._structs = {dimension: self._struct(dimension) for dimension in DIMENSIONS}

    @staticmethod
    def _struct(dimension: Entity) -> Column:
        fields = [
            lit(dimension.table).alias("table_name"),
            all_not_null(dimension.key).alias("keyed"),
        ]
        for field_types, columns in (
            (_KEY_COLUMN_TYPES, dimension.key),
            (_ATTRIBUTE_COLUMN_TYPES, dimension.attributes),
        ):
            for field_name, column in zip_longest(field_types, columns):
                value = (
                    col(column) if column else lit(None).cast(field_types[field_name])
                )
                fields.append(value.alias(field_name))
        return struct(*fields)

    def of_orders(self, orders_df: DataFrame) -> DataFrame:
        """Explode each order into its three dimension members."""
        return orders_df.select(inline(array(*self._structs.values()))).where("keyed")

    def stored(self, dimensions: Mapping[Entity, DataFrame]) -> DataFrame:
        """Union the members of all dimension tables, with their surrogate key as ``row_id``."""
        member_dfs = (
            df.select(
                self._structs[dimension].alias("member"),
                col(dimension.id).alias("row_id"),
            )
            for dimension, df in dimensions.items()
        )
        return union_all(member_dfs).select("member.*", "row_id").where("keyed")


def _value_for_table(values: Mapping[Entity, str | list[str]]) -> Column:
    """Look up the value for a member's dimension by its ``table_name``."""
    entries = (
        lit(item)
        for dimension, value in values.items()
        for item in (dimension.table, value)
    )
    return create_map(*entries)[col("table_name")]


def find_key_conflicts(
    delivery: Delivery, dimensions: Mapping[Entity, DataFrame]
) -> DataFrame:
    """Find natural keys delivered with conflicting attributes, and their effect on a plain SQL MERGE."""
    extractor = _MemberExtractor()
    variants_df = extractor.of_orders(
        delivered_orders(delivery, _MEMBER_COLUMNS)
    ).distinct()
    return (
        variants_df.unionByName(extractor.stored(dimensions), allowMissingColumns=True)
        .groupBy(*_MEMBER_KEY)
        .agg(
            count_if(isnull("row_id")).alias("variants"),
            count("row_id").alias("stored_rows"),
        )
        .where(col("variants") > 1)
        .withColumn("effect", _strict_merge_effect("stored_rows"))
    )


def find_order_conflicts(delivery: Delivery, star: Star) -> DataFrame:
    """Find duplicate staged orders, identified by their natural keys and creation date."""
    staged_df = (
        staged_orders(delivery)
        .where(all_not_null(_ORDER_NATURAL_KEY))
        .select(*_ORDER_NATURAL_KEY, "order_id", order_version().alias("version"))
    )
    duplicates_df = staged_df.groupBy(*_ORDER_NATURAL_KEY).agg(
        count("*").alias("staged_rows"),
        count_distinct("order_id").alias("source_order_ids"),
        count_distinct("version").alias("versions"),
    )
    duplicates_df = materialize(duplicates_df.where(col("staged_rows") > 1))

    # Prefilter so the natural key strings are joined only to facts that could match a duplicate order.
    customers_df = prefilter_by_keys(
        star.dimensions[CUSTOMER], duplicates_df, CUSTOMER.key
    )
    products_df = prefilter_by_keys(
        star.dimensions[PRODUCT], duplicates_df, PRODUCT.key
    )
    facts_df = prefilter_by_keys(
        prefilter_by_keys(star.facts, customers_df, [CUSTOMER.id]),
        products_df,
        [PRODUCT.id],
    )
    orders_df = star.focused_on(
        prefilter_by_keys(facts_df, duplicates_df, ["order_created_date"])
    ).orders(*DIMENSION_KEYS)
    stored_counts_df = orders_df.groupBy(*_ORDER_NATURAL_KEY).agg(
        count("*").alias("stored_facts")
    )
    conflicts_df = duplicates_df.join(
        stored_counts_df, _ORDER_NATURAL_KEY, "left"
    ).fillna({"stored_facts": 0})
    return conflicts_df.withColumn("effect", _strict_merge_effect("stored_facts"))


def _strict_merge_effect(stored_count_column: str) -> Column:
    return when(col(stored_count_column) > 0, "merge_error").otherwise(
        "duplicate_insert"
    )


def validate_no_merge_conflicts(delivery: Delivery, star: Star) -> None:
    """Raise ``ConstraintError`` if the delivery has conflicting versions of a stored dimension row or fact."""
    if (
        conflict_count := find_key_conflicts(delivery, star.dimensions)
        .where(col("stored_rows") > 0)
        .count()
    ):
        raise ConstraintError(
            f"{conflict_count} stored keys are delivered with conflicting attributes"
        )
    resolved_df = resolve_ids(delivered_orders(delivery), star.dimensions)
    version_counts_df = (
        resolved_df.select(*FACT.columns).distinct().groupBy(*FACT.key).count()
    )
    conflict_lookup = Lookup(
        version_counts_df.where(col("count") > 1), FACT.key, "left_semi"
    )
    if conflict_count := star.facts_with(conflict_lookup).count():
        raise ConstraintError(
            f"{conflict_count} stored facts are delivered in conflicting versions"
        )


def find_attribute_changes(
    delivery: Delivery, dimensions: Mapping[Entity, DataFrame]
) -> DataFrame:
    """Return the old and new value, as strings, of each dimension attribute that a load would change."""
    extractor = _MemberExtractor()
    delivered_df = extractor.of_orders(delivered_orders(delivery, _MEMBER_COLUMNS))
    deduplicated_df = delivered_df.groupBy(*_MEMBER_KEY).agg(
        min_struct(_ATTRIBUTE_COLUMN_TYPES).alias("winner")
    )
    # ``key_price`` is null for customers and craftsmen, so the join must be null-safe.
    attribute_lookup = Lookup(deduplicated_df, _MEMBER_KEY, nulls_match=True)
    joined_df = join_lookups(
        extractor.stored(dimensions), attribute_lookup, spread=["row_id"]
    )

    value_pairs = (
        struct(
            lit(position).alias("position"),
            col(field_name).cast("string").alias("old_value"),
            col("winner")[field_name].cast("string").alias("new_value"),
        )
        for position, field_name in enumerate(_ATTRIBUTE_COLUMN_TYPES)
    )
    attribute_names = _value_for_table(
        {dimension: list(dimension.attributes) for dimension in DIMENSIONS}
    )
    return (
        joined_df.select("table_name", "row_id", inline(array(*value_pairs)))
        .where(~equal_null("old_value", "new_value"))
        .withColumn("column_name", get(attribute_names, "position"))
        .select("table_name", "row_id", "column_name", "old_value", "new_value")
    )


def count_key_overlap(
    delivery: Delivery, dimensions: Mapping[Entity, DataFrame]
) -> DataFrame:
    """Count each entity's natural keys by the exact set of systems (sources, warehouse) containing them."""
    extractor = _MemberExtractor()

    def tag_keys(system: str, df: DataFrame) -> DataFrame:
        return df.select(*_MEMBER_KEY, lit(system).alias("place"))

    def get_source_keys(source: Source) -> DataFrame:
        orders_df = source_orders(delivery, source, _MEMBER_COLUMNS)
        return tag_keys(source.name, extractor.of_orders(orders_df))

    tagged_keys_df = union_per_source(delivery, get_source_keys).union(
        tag_keys("warehouse", extractor.stored(dimensions))
    )
    flags = {
        f"in_{system}": system
        for system in (*(s.name for s in delivery.sources), "warehouse")
    }
    entity = _value_for_table({dimension: dimension.name for dimension in DIMENSIONS})
    return (
        tagged_keys_df.groupBy(*_MEMBER_KEY)
        .agg(
            *(
                bool_or(col("place") == system).alias(flag)
                for flag, system in flags.items()
            )
        )
        .groupBy(entity.alias("entity"), *flags)
        .agg(count("*").alias("key_count"))
    )


def count_status_transitions(delivery: Delivery, star: Star) -> DataFrame:
    """Count the stored facts that a load would update, by old and new status."""
    dated_orders_df = delivered_orders(delivery).where(isnotnull("order_created_date"))
    updates_df = prepare_facts(dated_orders_df, star.dimensions).withColumnsRenamed(
        {"order_status": "new_status", "order_completion_date": "new_completion"}
    )
    completion_changed = ~equal_null("order_completion_date", "new_completion")
    stages = lit(list(STATUSES))
    old_stage = array_position(stages, col("old_status"))
    new_stage = array_position(stages, col("new_status"))
    return (
        star.facts_with(Lookup(updates_df, FACT.key))
        .groupBy(col("order_status").alias("old_status"), "new_status")
        .agg(
            count("*").alias("facts"),
            count_if(completion_changed).alias("completion_changed"),
        )
        .withColumn(
            "backwards", coalesce(new_stage.between(1, old_stage - 1), lit(False))
        )
    )


def find_orders_missing_from_sources(
    delivery: Delivery, star: Star, since: date
) -> DataFrame:
    """Find stored orders created on or after ``since`` that are no longer in any source.

    Orders are matched on their three natural keys and their creation date. Those with a null key
    column cannot be matched and are excluded.
    """
    date_filter = col("order_created_date") >= date_literal(since)
    period_filter = col("report_period") >= f"{since:%Y-%m}"
    delivered_df = (
        delivered_orders(delivery, _ORDER_NATURAL_KEY).where(date_filter).distinct()
    )
    stored_df = (
        star.where(period_filter & date_filter)
        .orders(*DIMENSION_KEYS)
        .where(all_not_null(_ORDER_NATURAL_KEY))
    )
    anti_lookup = Lookup(delivered_df, _ORDER_NATURAL_KEY, "left_anti")
    missing_df = join_lookups(stored_df, anti_lookup, spread=[FACT.id], costly=True)
    return missing_df.select(
        "order_id", "customer_id", "order_created_date", "order_status", "product_price"
    )


def merge_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the natural keys that the sources deliver with conflicting attributes.

    The load resolves these with a tie-breaking rule, which may pick the wrong variant. ``effect`` is
    what a strict merge would do: fail on an existing key, or insert duplicates of a new one.
    """
    return find_key_conflicts(
        Delivery.from_folder(spark, data_dir), read_dimensions(spark, data_dir)
    )


def fact_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate source orders, whether or not their dimension members are in the warehouse.

    ``versions`` counts their distinct completion date and status pairs, of which the load keeps the
    greatest. ``effect`` is what a strict merge would do: fail on an existing fact, or insert duplicates.
    """
    return find_order_conflicts(
        Delivery.from_folder(spark, data_dir), Star.read(spark, data_dir)
    )


def dimension_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dimension values that the next load will overwrite, with their replacements.

    The dimensions keep no history (SCD Type 1), so this is the only record of the old values.
    """
    return find_attribute_changes(
        Delivery.from_folder(spark, data_dir), read_dimensions(spark, data_dir)
    )


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers, craftsmen and products by their presence in each source and the warehouse.

    This shows how many keys are unique to a source and how many also exist elsewhere.
    """
    return count_key_overlap(
        Delivery.from_folder(spark, data_dir), read_dimensions(spark, data_dir)
    )


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the status transitions that the next load will apply to stored orders.

    A transition is ``backwards`` if it returns to an earlier stage, which suggests a stale extract.
    """
    return count_status_transitions(
        Delivery.from_folder(spark, data_dir), Star.read(spark, data_dir)
    )


def orders_missing_from_sources(
    spark: SparkSession, data_dir: str, since: date = SOURCES_COMPLETE_SINCE
) -> DataFrame:
    """List the stored orders that were deleted at their source. Loads do not detect deletes.

    ``since`` is the date from which the sources are expected to contain every order.
    """
    return find_orders_missing_from_sources(
        Delivery.from_folder(spark, data_dir), Star.read(spark, data_dir), since
    )
