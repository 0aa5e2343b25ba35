"""Definitions of the monthly customer and craftsman reports.

A report has one row per *cell*: an owner (a customer or a craftsman) and a month of order creation.

Most cells have too few orders to benefit from map-side aggregation, while a hot key may have billions.
The two cases are therefore computed separately, with the same measures: orders of non-skewed owners
are repartitioned in a single shuffle, and those of hot keys are pre-aggregated map-side.
The shuffle key is the owner, so owner attributes are joined without moving the cells, and the wide
output rows are never shuffled. The partition count scales with the fact table size to avoid spills.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_position,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    median,
    mode,
    nullif,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import DecimalType, StructType

from guildhall.functions.columns import commonest_of_sorted, median_of_sorted
from guildhall.functions.dates import (
    UNDATED_PERIOD,
    completion_days,
    month_number,
    month_start,
    period_key,
    to_period,
)
from guildhall.functions.money import (
    to_money,
    mean_price,
    narrow_precision,
    net_of_fee,
    platform_fee,
)
from guildhall.operators.frames import union_all
from guildhall.operators.sizing import estimate_task_count
from guildhall.schemas import (
    AMOUNT,
    CRAFTSMAN,
    CRAFTSMAN_COLUMNS,
    CUSTOMER,
    CUSTOMER_COLUMNS,
    LONG,
    PRICE,
    TIMESTAMP,
    STATUSES,
    TEXT,
    Entity,
    layout,
)
from guildhall.storage.table import publish
from guildhall.warehouse.star import DIMENSION_TIMESTAMP_COLUMNS, Star

_STATUS_BY_COUNT_COLUMN = {
    f"count_order_{status.replace(' ', '_')}": status for status in STATUSES
}
STATUS_COUNT_COLUMNS = (*_STATUS_BY_COUNT_COLUMN, "count_order_not_done")

# Measures used to compare two snapshots of the customer report.
KEY_METRICS = ("count_order", "count_order_done", "customer_money")

# Mart column types fit any sum or mean. Jobs that return rows to consumers narrow them to this precision.
MONEY_PRECISION = 15
_OUTPUT_PRECISION = {
    "customer_money": MONEY_PRECISION,
    "craftsman_money": MONEY_PRECISION,
    "avg_price_order": 10,
}

# Facts expand to about 40x their on-disk size as they are sorted into cells, which are then widened
# and sorted for the write. Spark would size these tasks from the compressed shuffle size alone.
_FACT_BYTES_PER_TASK = 6 << 20

# Bit layout of ``progress``, from the least significant bit: status (3), days-not-null flag (1),
# month (28) and days (32). This fits any date; 0 encodes a null status or month.
_STATUS_MASK = 7
_HAS_DAYS = 8
_MONTH_SHIFT = 4
_DAYS_SHIFT = 32
_MONTH_OFFSET = 1 << 27

_SHARED_COLUMNS = {
    "platform_money": LONG,
    "count_order": LONG,
    "avg_price_order": PRICE,
    "median_time_order_completed": DecimalType(10, 1),
    "top_product_category": TEXT,
}


@dataclass(frozen=True)
class Report:
    """A report's table schema and build function.

    ``build`` returns every column except ``id``, plus ``sales`` and ``null_columns``. The latter
    lists the failed null checks that exclude a row from the mart, and is empty for a valid row.
    Additional aggregates over a cell's orders may be passed after the star.
    """

    name: str
    owner: Entity
    schema: StructType
    nullable: tuple[str, ...]
    build: Callable[..., DataFrame]

    @property
    def cell(self) -> list[str]:
        """The key columns that identify a row."""
        return [self.owner.id, "report_period"]

    @property
    def catalog_name(self) -> str:
        """The mart's catalog name, used by external tools."""
        return f"{self.name}_datamart"

    @property
    def money(self) -> str:
        """The column with the owner's share of the sales."""
        return f"{self.owner.name}_money"

    @property
    def measures(self) -> list[str]:
        """The columns aggregated from a cell's orders."""
        non_measure_columns = {"id", *self.cell, *self.owner.columns, "load_dttm"}
        return [name for name in self.schema.names if name not in non_measure_columns]

    @property
    def not_null(self) -> list[str]:
        """The mart's non-nullable columns."""
        return [name for name in self.schema.names if name not in self.nullable]

    def annotate(self, star: Star, notes: DataFrame) -> Star:
        """Return a star for which ``build`` attaches each cell's ``notes`` row as the ``note`` struct.

        Notes are nested in the owner dimension, one per month, to avoid joining the output on the cell key.
        Notes and owners are co-partitioned with the orders, so neither is shuffled again.
        """
        note = struct(
            period_key().alias("cell_period"), *notes.drop(*self.cell).columns
        )
        notes_by_owner = (
            _repartition_by_owner(notes, star, self.owner)
            .groupBy(self.owner.id)
            .agg(collect_list(note).alias("notes"))
        )
        owners = star.dimensions[self.owner]
        if _owner_partition_count(star):
            owners = _repartition_by_owner(owners, star, self.owner)
        return replace(
            star,
            dimensions={
                **star.dimensions,
                self.owner: owners.join(notes_by_owner, self.owner.id, "left"),
            },
        )


def is_valid_row() -> Column:
    """Return a predicate for report rows that pass the mart's null checks."""
    return col("null_columns") == ""


def cast_to_output_types(df: DataFrame) -> DataFrame:
    """Cast monetary columns to the precision consumers expect. Overflow raises an error."""
    return df.withColumns(
        {
            name: narrow_precision(name, precision)
            for name, precision in _OUTPUT_PRECISION.items()
            if name in df.columns
        }
    )


def customer_report(star: Star, *more_measures: Column) -> DataFrame:
    """Compute spend, order counts, median completion days, top category and top craftsman per customer and month.

    ``customer_money`` is the customer's spend net of the platform fee. ``top_master`` is the name of
    the craftsman with the most orders, with ties broken by lowest id. ``load_dttm`` is the latest
    load timestamp of the joined dimension rows.
    """
    non_skewed, skewed = star.split_hot([CUSTOMER.id])
    parts = [
        _join_owners(
            _aggregate_repartitioned_with_master(non_skewed, *more_measures),
            non_skewed,
            CUSTOMER,
        )
    ]
    if skewed:
        parts.append(
            _join_owners(
                _aggregate_map_side_with_master(skewed, *more_measures),
                skewed,
                CUSTOMER,
            )
        )

    null_checks = {name: isnull(name) for name in (*CUSTOMER.columns, "customer_money")}
    null_checks["top_product_category"] = col("typed_orders") == 0
    return _finalize_report(parts, CUSTOMER, null_checks)


def craftsman_report(star: Star, *more_measures: Column) -> DataFrame:
    """Compute earnings, order counts, median completion days and top category per craftsman and month."""
    non_skewed, skewed = star.split_hot([CRAFTSMAN.id])
    parts = [
        _join_owners(
            _aggregate_repartitioned(non_skewed, CRAFTSMAN, *more_measures),
            non_skewed,
            CRAFTSMAN,
        )
    ]
    if skewed:
        parts.append(
            _join_owners(
                _aggregate_map_side(skewed, CRAFTSMAN, *more_measures),
                skewed,
                CRAFTSMAN,
            )
        )
    return _finalize_report(parts, CRAFTSMAN, faults={})


def compute_top_masters(star: Star) -> DataFrame:
    """Compute ``top_master`` per customer and ``cell_period``, for cells of any size.

    The number of craftsmen per cell is unbounded, so they are counted as rows rather than in an aggregation buffer.
    """
    return (
        _prepare_cell_orders(star, CUSTOMER)
        .groupBy(*_cell_key(CUSTOMER), "craftsman_id", "craftsman_name")
        .count()
        .groupBy(*_cell_key(CUSTOMER))
        .agg(_top_master(col("count")))
    )


def _top_master(order_count: Column) -> Column:
    """Return an aggregate that selects a cell's top craftsman by order count, ignoring null craftsman ids."""
    sort_key = when(
        isnotnull("craftsman_id"),
        struct(-order_count, "craftsman_id", "craftsman_name"),
    )
    return coalesce(F.min(sort_key)["craftsman_name"], lit("")).alias("top_master")


def _cell_key(owner: Entity) -> list[str]:
    # Unlike ``report_period``, ``cell_period`` is never null, so it is safe to use as a join key.
    return [owner.id, "cell_period"]


def _prepare_cell_orders(
    star: Star, owner: Entity, gathered: bool = False
) -> DataFrame:
    """Prepare orders for aggregation, repartitioned by owner if ``gathered``. The owner dimension is not joined yet."""
    other_timestamp_columns = [
        name for name in DIMENSION_TIMESTAMP_COLUMNS if name != owner.stamp
    ]
    columns = (
        "product_price",
        "product_type",
        "craftsman_name",
        *other_timestamp_columns,
    )
    orders = replace(
        star, facts=star.facts.withColumn("progress", _pack_progress())
    ).orders(*columns, unchecked=owner)
    orders = orders.withColumn("partner_stamp", greatest(*other_timestamp_columns))
    if gathered:
        orders = _repartition_by_owner(orders, star, owner)
    return orders.withColumns(_unpack_progress(col("progress")))


def _repartition_by_owner(df: DataFrame, star: Star, owner: Entity) -> DataFrame:
    """Repartition by owner id so that rows are co-partitioned with the owner's orders."""
    num_partitions = _owner_partition_count(star)
    return (
        df.repartition(num_partitions, owner.id)
        if num_partitions
        else df.repartition(owner.id)
    )


def _owner_partition_count(star: Star) -> int | None:
    return estimate_task_count(star.facts, _FACT_BYTES_PER_TASK)


def _pack_progress() -> Column:
    """Bit-pack an order's month, status and days to completion into one long to reduce shuffle size."""
    status = array_position(lit(list(STATUSES)), col("order_status")) + 1
    month = shiftleft(
        month_number("order_created_date").cast("long") + _MONTH_OFFSET, _MONTH_SHIFT
    )
    days = shiftleft(completion_days().cast("long"), _DAYS_SHIFT) + _HAS_DAYS
    return zeroifnull(status) + zeroifnull(month) + zeroifnull(days)


def _unpack_progress(progress: Column) -> dict[str, Column]:
    status = progress.bitwiseAND(_STATUS_MASK)
    month = shiftright(progress, _MONTH_SHIFT).bitwiseAND(2 * _MONTH_OFFSET - 1)
    return {
        "cell_period": period_key(
            when(month > 0, to_period(month_start(month - _MONTH_OFFSET)))
        ),
        "status_no": when(status > 0, status - 1),
        "days": when(
            progress.bitwiseAND(_HAS_DAYS) > 0,
            shiftright(progress, _DAYS_SHIFT).cast("int"),
        ),
    }


def _additive_measures() -> list[Column]:
    has_status = {
        status: col("status_no") == code
        for code, status in enumerate(STATUSES, start=1)
    }
    return [
        count("*").alias("count_order"),
        F.sum("product_price").alias("sales"),
        count("product_price").alias("priced_orders"),
        count("product_type").alias("typed_orders"),
        *(
            count_if(has_status[status]).alias(name)
            for name, status in _STATUS_BY_COUNT_COLUMN.items()
        ),
        # An order with a null status counts neither as done nor as not done.
        count_if(~has_status["done"]).alias("count_order_not_done"),
        F.max("partner_stamp").alias("partner_stamp"),
    ]


def _measures() -> list[Column]:
    return [
        *_additive_measures(),
        # These two aggregates buffer a count per distinct duration or category, not individual orders.
        median("days").alias("median_days"),
        mode("product_type", deterministic=True).alias("top_product_category"),
    ]


def _aggregate_repartitioned(
    star: Star, owner: Entity, *more_measures: Column
) -> DataFrame:
    """Aggregate orders per cell after a single shuffle by owner. The input must have no hot owner keys."""
    # Cells have few orders, so a sorted array is much cheaper than the ``median`` and ``mode`` buffers.
    sorted_arrays = (
        sort_array(collect_list(name)).alias(name) for name in ("days", "product_type")
    )
    orders = _prepare_cell_orders(star, owner, gathered=True)
    return (
        orders.groupBy(*_cell_key(owner))
        .agg(*_additive_measures(), *sorted_arrays, *more_measures)
        .withColumn("median_days", median_of_sorted(col("days")))
        .withColumn("top_product_category", commonest_of_sorted(col("product_type")))
        .drop("days", "product_type")
    )


def _aggregate_repartitioned_with_master(
    star: Star, *more_measures: Column
) -> DataFrame:
    """Run ``_aggregate_repartitioned`` for customers, computing ``top_master`` in the same shuffle."""
    masters = sort_array(collect_list(struct("craftsman_id", "craftsman_name"))).alias(
        "masters"
    )
    top_master = coalesce(
        commonest_of_sorted(col("masters"))["craftsman_name"], lit("")
    )
    return (
        _aggregate_repartitioned(star, CUSTOMER, masters, *more_measures)
        .withColumn("top_master", top_master)
        .drop("masters")
    )


def _aggregate_map_side(star: Star, owner: Entity, *more_measures: Column) -> DataFrame:
    """Compute cell totals with map-side aggregation, so each task shuffles only one row per cell."""
    return (
        _prepare_cell_orders(star, owner)
        .groupBy(*_cell_key(owner))
        .agg(*_measures(), *more_measures)
    )


def _aggregate_map_side_with_master(star: Star, *more_measures: Column) -> DataFrame:
    """Compute the customer results of ``_aggregate_map_side`` and ``compute_top_masters`` in a single pass."""
    cell_key = _cell_key(CUSTOMER)
    cell_master_key = [*cell_key, "craftsman_id", "craftsman_name"]
    cell_totals = any_value(
        when(isnull("craftsman_id"), col("totals")), ignoreNulls=True
    )
    return (
        _prepare_cell_orders(star, CUSTOMER)
        .groupingSets([cell_key, cell_master_key], *cell_master_key)
        .agg(struct(*_measures(), *more_measures).alias("totals"))
        .groupBy(*cell_key)
        .agg(cell_totals.alias("totals"), _top_master(col("totals.count_order")))
        .select(*cell_key, "totals.*", "top_master")
    )


def _join_owners(totals: DataFrame, star: Star, owner: Entity) -> DataFrame:
    """Join the owner's attributes and load timestamp to cell totals, plus ``note`` if the star is annotated."""
    owners = star.dimensions[owner]
    if "notes" not in owners.columns:
        return totals.join(
            star.dimension(owner, [*owner.columns, owner.stamp]), owner.id
        )
    owners = owners.select(
        owner.id, *owner.columns, col("load_dttm").alias(owner.stamp), "notes"
    )
    note_position = array_position("notes.cell_period", col("cell_period")).cast("int")
    return (
        totals.join(owners, owner.id)
        .withColumn("note", get("notes", note_position - 1))
        .drop("notes")
    )


def _finalize_report(
    parts: Sequence[DataFrame], owner: Entity, faults: Mapping[str, Column]
) -> DataFrame:
    """Union the cell totals and add the monetary columns and ``null_columns``.

    Apply ``_join_owners`` to each part first, because the union loses the partitioning by owner.
    """
    money_column = f"{owner.name}_money"
    sales = col("sales")
    cells = union_all(parts).withColumns(
        {
            "report_period": nullif("cell_period", lit(UNDATED_PERIOD)),
            "median_time_order_completed": col("median_days").cast("decimal(10, 1)"),
            money_column: net_of_fee(sales),
            "platform_money": platform_fee(sales),
            "avg_price_order": mean_price("sales", "priced_orders"),
            "load_dttm": greatest("partner_stamp", owner.stamp),
        }
    )
    faults = {"report_period": isnull("report_period"), **faults}
    failed_columns = (when(faults[name], name) for name in sorted(faults))
    return cells.withColumn("null_columns", concat_ws(",", *failed_columns))


CUSTOMER_REPORT = Report(
    name="customer_report",
    owner=CUSTOMER,
    schema=layout(
        id=LONG,
        **CUSTOMER_COLUMNS,
        customer_money=AMOUNT,
        **_SHARED_COLUMNS,
        top_master=TEXT,
        **dict.fromkeys(STATUS_COUNT_COLUMNS, LONG),
        report_period=TEXT,
        load_dttm=TIMESTAMP,
    ),
    nullable=("median_time_order_completed",),
    build=customer_report,
)

CRAFTSMAN_REPORT = Report(
    name="craftsman_report",
    owner=CRAFTSMAN,
    schema=layout(
        id=LONG,
        **CRAFTSMAN_COLUMNS,
        craftsman_money=AMOUNT,
        **_SHARED_COLUMNS,
        **dict.fromkeys(STATUS_COUNT_COLUMNS, LONG),
        report_period=TEXT,
        load_dttm=TIMESTAMP,
    ),
    nullable=(
        *CRAFTSMAN.columns,
        "craftsman_money",
        *(name for name in _SHARED_COLUMNS if name != "count_order"),
    ),
    build=craftsman_report,
)

REPORTS = (CUSTOMER_REPORT, CRAFTSMAN_REPORT)


def report_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return the customer months that the mart would reject, with their failing columns.

    ``count_order`` and ``sales`` show how much each one excludes from the report, which helps
    prioritize the customer and product records to fix.
    """
    rejected = customer_report(Star.read(spark, data_dir)).where(~is_valid_row())
    summary = rejected.select(
        *CUSTOMER_REPORT.cell,
        "null_columns",
        "count_order",
        to_money("sales").alias("sales"),
    )
    return publish(summary, "report_quarantine", output_dir)
