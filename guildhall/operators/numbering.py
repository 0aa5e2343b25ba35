"""Surrogate ids, ranks and running totals without a single-partition sort."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from guildhall.functions.columns import alias_columns
from guildhall.operators.frames import create_local_df
from guildhall.operators.sizing import shuffle_partitions
from guildhall.storage.scratch import materialize_with_metrics

_BUCKETS_PER_PARTITION = 8
# The bits of ``monotonically_increasing_id`` that hold the row index within a partition.
_ROW_INDEX_MASK = (1 << 33) - 1


def with_new_ids(
    df: DataFrame, id_column: str, last_id: int, unique_key: Sequence[str]
) -> DataFrame:
    """Assign each row a unique id above ``last_id``. No two rows may have the same ``unique_key``.

    Rows are hashed into n buckets, and bucket i assigns the id offsets i, i + n, i + 2n and so on.
    Buckets are independent, so one pass is enough. The trade-off is gaps: the sequence advances by n
    times the size of the largest bucket. Ids depend on the session's shuffle partition count, which
    sets n, but not on input order or partitioning, so they are deterministic across task retries.
    """
    bucket = id_bucket(df, unique_key)
    row_index = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(*unique_key))
        .cast("bigint")
        - 1
    )
    return df.withColumn(id_column, id_in_bucket(df, bucket, row_index, last_id))


def id_bucket(df: DataFrame, key: Sequence[str]) -> Column:
    """Return the hash bucket used to assign a row's id."""
    return pmod(xxhash64(*key), lit(_bucket_count(df)))


def id_in_bucket(
    df: DataFrame, bucket: Column, row_index: Column, last_id: int
) -> Column:
    """Return the id for a zero-based row index within a bucket."""
    return last_id + 1 + bucket + _bucket_count(df) * row_index


def _bucket_count(df: DataFrame) -> int:
    return _BUCKETS_PER_PARTITION * shuffle_partitions(df.sparkSession)


def with_ids_per_partition(df: DataFrame, id_column: str, last_id: int) -> DataFrame:
    """Assign ids like ``with_new_ids``, but use each partition as a bucket to avoid a shuffle.

    A retried task may assign its ids in a different order. The result must therefore be written
    once, with no shuffle in between, so that a retry replaces all of the task's rows.
    """
    num_buckets = _bucket_count(df)
    row_index = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    return df.coalesce(num_buckets).withColumn(
        id_column, num_buckets * row_index + spark_partition_id() + last_id + 1
    )


def with_running_totals(
    df: DataFrame, order: Sequence[Column | str], amounts: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, int | Decimal]]:
    """Add the running total of each amount in a strict global order; also return the grand totals.

    A constant amount of 1 gives gapless row numbers. Rows are range-partitioned, each range is
    summed, and its running totals are offset by the sum of the preceding ranges. Only one row per
    shuffle partition is collected and broadcast.
    """
    ranged_df, num_ranges = _partition_by_range(df, order)
    range_totals = ranged_df.groupBy("_range").agg(
        *alias_columns({f"_{name}": F.sum(amount) for name, amount in amounts.items()})
    )
    totals, offsets = dict.fromkeys(amounts, 0), []
    for range_id, *subtotals in sorted(range_totals.collect()):
        offsets.append((range_id, *totals.values()))
        for name, subtotal in zip(amounts, subtotals, strict=True):
            totals[name] += subtotal or 0

    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: col(f"_{name}") + F.sum(amount).over(running_window)
        for name, amount in amounts.items()
    }
    offsets_df = broadcast(
        create_local_df(df.sparkSession, range_totals.schema, offsets)
    )
    partitioned_df = ranged_df.repartitionById(num_ranges, "_range")
    return (
        partitioned_df.join(offsets_df, "_range").select(
            *df.columns, *alias_columns(running_totals)
        ),
        totals,
    )


def with_row_number_and_lag(
    df: DataFrame, group: Sequence[str], order: Sequence[str], value: str
) -> DataFrame:
    """Add each row's ``position`` in its group, and the ``previous`` row's value.

    This is ``row_number`` and ``lag`` for groups that may be too large for one task. Group columns
    must not be null. When a group spans several range partitions, its row count and last value are
    carried over from each range to the next.
    """
    ranged_df, num_ranges = _partition_by_range(df, [*group, *order])
    group_window = Window.partitionBy(*group).orderBy("_range")
    carryover_df = (
        ranged_df.groupBy("_range", *group)
        .agg(count("*").alias("size"), max_by(value, struct(*order)).alias("last"))
        .select(
            "_range",
            *group,
            (F.sum("size").over(group_window) - col("size")).alias("_before"),
            lag("last").over(group_window).alias("_last"),
        )
        .where(col("_before") > 0)
    )
    range_window = Window.partitionBy(*group, "_range").orderBy(*order)
    row_number = F.row_number().over(range_window)
    previous = when(row_number == 1, col("_last")).otherwise(
        lag(value).over(range_window)
    )
    partitioned_df = ranged_df.repartitionById(num_ranges, "_range")
    # Safe to broadcast: only a range's first group can carry over, so there is at most one row per partition.
    return partitioned_df.join(
        broadcast(carryover_df), ["_range", *group], "left"
    ).select(
        *df.columns,
        (coalesce("_before", lit(0)) + row_number).alias("position"),
        previous.alias("previous"),
    )


def values_at_ranks(
    df: DataFrame, series: Sequence[Column], ranks: Sequence[int]
) -> list[list[Decimal | None]]:
    """Return the exact values at the given ranks for each non-null numeric series. Rank 1 is the smallest."""
    histogram = (
        df.select(posexplode(array(*series)).alias("series", "value"))
        .groupBy("series", "value")
        .count()
    )
    ranked_df, totals = with_running_totals(
        histogram, ["series", "value"], {"reached": col("count")}
    )
    # All series have the same length and are ranked consecutively, so subtract the preceding series' rows.
    last_rank = col("reached") - col("series").cast("bigint") * (
        totals["reached"] // len(series)
    )
    matched_rows = (
        ranked_df.withColumn("rank", explode(lit(sorted(set(ranks)))))
        .where(col("rank").between(last_rank - col("count") + 1, last_rank))
        .select("series", "rank", "value")
        .collect()
    )
    values_by_rank = {
        (series_index, rank): value for series_index, rank, value in matched_rows
    }
    return [
        [values_by_rank.get((series_index, rank)) for rank in ranks]
        for series_index in range(len(series))
    ]


def _partition_by_range(
    df: DataFrame, order: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Return the rows with a ``_range`` id that increases with ``order``, and the number of ranges.

    Spark resamples range boundaries on each evaluation, so the result is materialized once.
    """
    ranged_df = df.repartitionByRange(*order).withColumn("_range", spark_partition_id())
    materialized_df, metrics = materialize_with_metrics(ranged_df, last=F.max("_range"))
    return materialized_df, (metrics["last"] or 0) + 1
