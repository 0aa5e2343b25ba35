"""Column profiling for the source tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, char_length, col, count, posexplode, trim, when
from pyspark.sql.types import BooleanType, IntegerType

from guildhall.operators.frames import create_local_df, union_all
from guildhall.schemas import DATE, TEXT, layout
from guildhall.sources.delivery import SOURCE_SCHEMAS, Delivery

# All source columns, in table order. Shuffled values identify their column by its index in this list.
_COLUMNS = [
    (table, field) for table, schema in SOURCE_SCHEMAS.items() for field in schema
]
_COLUMN_METADATA_SCHEMA = layout(
    column_no=IntegerType(), table_name=TEXT, column_name=TEXT, is_text=BooleanType()
)


def profile_columns(delivery: Delivery) -> DataFrame:
    """Compute exact null and distinct counts for every source column, plus string and date statistics.

    All columns are unpivoted into one DataFrame of values, so each table is read and shuffled once.
    """
    values_df = union_all(
        _unpivot_table(delivery[table], table) for table in SOURCE_SCHEMAS
    )
    stats_df = _compute_column_stats(values_df.groupBy("column_no", "value").count())
    metadata_df = create_local_df(
        delivery.spark,
        _COLUMN_METADATA_SCHEMA,
        (
            (i, table, field.name, field.dataType == TEXT)
            for i, (table, field) in enumerate(_COLUMNS)
        ),
    )
    count_columns = [
        "row_count",
        "null_count",
        "distinct_count",
        "blank_count",
        "padded_count",
    ]
    profile_df = metadata_df.join(stats_df, "column_no", "left").fillna(
        0, count_columns
    )
    string_metrics = ("blank_count", "padded_count", "max_length")
    profile_df = profile_df.withColumns(
        {name: when(col("is_text"), col(name)) for name in string_metrics}
    )
    return profile_df.drop("column_no", "is_text")


def _unpivot_table(df: DataFrame, table: str) -> DataFrame:
    """Unpivot a table into (``column_no``, ``value``) rows, casting every value to a string."""
    schema = SOURCE_SCHEMAS[table]
    column_offset = _COLUMNS.index((table, schema[0]))
    string_df = df.to(layout(**dict.fromkeys(schema.names, TEXT)))
    exploded_df = string_df.select(
        posexplode(array(*schema.names)).alias("position", "value")
    )
    return exploded_df.select(
        (col("position") + column_offset).alias("column_no"), "value"
    )


def _compute_column_stats(value_counts_df: DataFrame) -> DataFrame:
    """Compute per-column statistics from the ``count`` of each distinct value."""

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")))

    value, trimmed = col("value"), trim("value")
    date_column_indices = [
        i for i, (_, field) in enumerate(_COLUMNS) if field.dataType == DATE
    ]
    date_value = when(col("column_no").isin(date_column_indices), value.cast("date"))
    return value_counts_df.groupBy("column_no").agg(
        F.sum("count").alias("row_count"),
        count_rows_where(value.isNull()).alias("null_count"),
        count(value).alias("distinct_count"),
        count_rows_where(trimmed == "").alias("blank_count"),
        count_rows_where((trimmed != "") & (trimmed != value)).alias("padded_count"),
        F.max(char_length(value)).alias("max_length"),
        F.min(date_value).alias("min_date"),
        F.max(date_value).alias("max_date"),
    )


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the eight source tables to assess a delivery before loading it.

    Blank and space-padded strings are counted because keys are matched exactly: each such variant
    would create a separate customer, craftsman or product.
    """
    return profile_columns(Delivery.from_folder(spark, data_dir))
