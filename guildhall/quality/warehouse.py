"""Data quality audits of the warehouse star schema."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count_distinct,
    count_if,
    datediff,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from guildhall.functions.columns import any_null, labels_where, sum_where
from guildhall.functions.dates import month_number, order_month, to_period
from guildhall.operators.frames import union_all
from guildhall.operators.joins import Lookup
from guildhall.schemas import DIMENSIONS, FACT, STATUSES, Entity
from guildhall.warehouse.star import Star, read_table


def warehouse_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the unique, not-null and foreign key constraints Parquet doesn't enforce.

    Every table and rule gets a row, even with zero violations, so that a missing row is never
    mistaken for a passed check.
    """
    return count_constraint_violations(Star.read(spark, data_dir))


def count_constraint_violations(star: Star) -> DataFrame:
    """Return the ``rows_checked`` and ``violations`` counts for each table and rule."""
    tables = {**star.dimensions, FACT: star.facts}
    key_violations = [
        _count_key_violations(df, entity) for entity, df in tables.items()
    ]
    table_row_count = F.max("rows_checked").over(Window.partitionBy("table_name"))
    return union_all(
        [*key_violations, _count_foreign_key_violations(star)], fill_missing=True
    ).select("table_name", "rule", table_row_count.alias("rows_checked"), "violations")


def _aggregate_violations(
    df: DataFrame, counts: Mapping[tuple[str, str], Column], *shared_aggs: Column
) -> DataFrame:
    """Compute all violation counts in a single pass and unpivot to one row per table and rule."""
    entries = (
        struct(
            lit(table).alias("table_name"),
            lit(rule).alias("rule"),
            count.alias("violations"),
        )
        for (table, rule), count in counts.items()
    )
    totals = df.agg(array(*entries).alias("entries"), *shared_aggs)
    return totals.select("*", inline("entries")).drop("entries")


def _count_key_violations(df: DataFrame, entity: Entity) -> DataFrame:
    row_count = F.count("*")
    null_key_count = count_if(any_null(entity.key))
    counts = {
        "duplicate_id": row_count - count_distinct(entity.id),
        "null_key": null_key_count,
        "duplicate_key": row_count - null_key_count - count_distinct(*entity.key),
    }
    if entity is not FACT:
        counts["null_attribute"] = count_if(any_null(entity.attributes))
    counts_by_rule = {(entity.table, rule): count for rule, count in counts.items()}
    return _aggregate_violations(df, counts_by_rule, row_count.alias("rows_checked"))


def _count_foreign_key_violations(star: Star) -> DataFrame:
    """Count orphaned facts and unused dimension rows, aggregating a union of ids to avoid joins."""
    foreign_keys = array(*(dimension.id for dimension in DIMENSIONS))
    id_dfs = [
        star.facts.select(
            posexplode(foreign_keys).alias("link", "id"), lit(True).alias("by_fact")
        )
    ]
    for dimension_index, dimension in enumerate(DIMENSIONS):
        dimension_ids = star.dimensions[dimension].select(
            lit(dimension_index), dimension.id, lit(False)
        )
        id_dfs.append(dimension_ids.toDF("link", "id", "by_fact"))
    counts_by_id = (
        union_all(id_dfs)
        .groupBy("link", "id")
        .agg(
            count_if("by_fact").alias("facts"),
            count_if(~col("by_fact")).alias("members"),
        )
    )
    is_unused = col("facts") == 0
    is_orphaned = col("members") == 0
    counts = {}
    for dimension_index, dimension in enumerate(DIMENSIONS):
        matches_dimension = col("link") == dimension_index
        counts[dimension.table, "unused"] = sum_where(
            matches_dimension & is_unused, "members"
        )
        counts[FACT.table, f"missing_{dimension.name}"] = sum_where(
            matches_dimension & is_orphaned, "facts"
        )
    return _aggregate_violations(counts_by_id, counts)


def flag_orphaned_facts(star: Star, *columns: str) -> DataFrame:
    """Left join the given dimension columns to all facts; ``missing`` lists unmatched dimensions."""
    lookups, missing_conditions = [], {}
    for dimension in sorted(DIMENSIONS, key=lambda entity: entity.name):
        match_flag = f"_has_{dimension.name}"
        dimension_df = star.dimension(dimension, columns).withColumn(
            match_flag, lit(True)
        )
        lookups.append(Lookup(dimension_df, [dimension.id], "left"))
        missing_conditions[dimension.name] = isnull(match_flag)
    missing = concat_ws(
        ",",
        *(when(is_missing, name) for name, is_missing in missing_conditions.items()),
    )
    return star.facts_with(*lookups).select(
        *star.facts.columns, *columns, missing.alias("missing")
    )


def orphaned_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List facts that reference a deleted dimension row and are therefore excluded from all reports.

    ``missing`` names the unmatched dimensions, and ``product_price`` is the unreported sale amount
    if the product row still exists.
    """
    facts = flag_orphaned_facts(Star.read(spark, data_dir), "product_price")
    return facts.where(col("missing") != "").select(
        FACT.id, *FACT.key, "order_status", "product_price", "missing"
    )


def order_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List facts with invalid dates or statuses that distort report counts or medians.

    Returns one row per fact and violated ``rule``. Statuses are matched exactly, as in the reports.
    """
    status = col("order_status")
    created = col("order_created_date")
    completed = col("order_completion_date")
    rules = {
        "no_created_date": created.isNull(),
        "unknown_status": status.isNull() | ~status.isin(*STATUSES),
        "done_without_completion": (status == "done") & completed.isNull(),
        "completion_without_done": completed.isNotNull() & ~status.eqNullSafe("done"),
        "completed_before_created": completed < created,
    }
    rule = explode(labels_where(rules)).alias("rule")
    return read_table(spark, data_dir, FACT).select(
        "order_id", rule, status, created, completed
    )


def late_fact_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count facts by report month and by the lag in months from order creation to their last write.

    ``settled_share`` is the cumulative fraction of the month's facts that were final at that lag,
    which shows how long to wait for late-arriving data before trusting a month's figures.
    """
    months_late = month_number("load_dttm") - month_number("order_created_date")
    lag_stats = (
        read_table(spark, data_dir, FACT)
        .where(isnotnull("order_created_date"))
        .groupBy(order_month().alias("month"), months_late.alias("months_late"))
        .agg(
            F.count("*").alias("facts"),
            count_distinct("customer_id").alias("customers"),
            F.max(datediff("load_dttm", "order_created_date")).alias("max_days_late"),
        )
    )
    month_window = Window.partitionBy("month")
    settled_share = F.sum("facts").over(month_window.orderBy("months_late")) / F.sum(
        "facts"
    ).over(month_window)
    return lag_stats.select(
        to_period("month").alias("report_period"),
        "*",
        settled_share.alias("settled_share"),
    ).drop("month")
