"""Schema and constraint checks that databases enforce on write but file-based tables don't."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when
from pyspark.sql.types import StructType


class ConstraintError(ValueError):
    """Data violates a declared schema or constraint. None of it has been published."""


def validate_schema(df: DataFrame, schema: StructType, table_name: str) -> None:
    """Raise if the column names or types differ from the schema, ignoring column order."""
    expected = {f"{field.name} {field.dataType.simpleString()}" for field in schema}
    actual = {f"{name} {data_type}" for name, data_type in df.dtypes}
    if actual != expected:
        raise ConstraintError(
            f"{table_name} differs from its declared schema: "
            f"lacks {sorted(expected - actual)}, has {sorted(actual - expected)}"
        )


def first_null_column(columns: Sequence[str]) -> Column:
    """Return the name of the first null column in each row, or null if there is none."""
    return coalesce(*(when(isnull(name), name) for name in columns))


def validate_constraints(
    df: DataFrame, primary_key: Sequence[str], not_null: Sequence[str] = ()
) -> None:
    """Raise on a duplicate primary key, or on a null in a primary key or ``not_null`` column."""
    violation = (
        df.groupBy(
            first_null_column([*primary_key, *not_null]).alias("null_column"),
            *primary_key,
        )
        .count()
        .where(isnotnull("null_column") | (col("count") > 1))
        .agg(F.max(struct("null_column", *primary_key)))
        .first()[0]
    )
    if violation:
        null_column, *key_values = violation
        reason = f"{null_column} is null" if null_column else "the key repeats"
        raise ConstraintError(
            f"{reason} at {dict(zip(primary_key, key_values, strict=True))}"
        )


def have_same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Return whether two DataFrames contain the same rows, including duplicate counts."""
    signed_df = left.withColumn("_sign", lit(1)).unionByName(
        right.withColumn("_sign", lit(-1))
    )
    count_diffs = signed_df.groupBy(*left.columns).agg(F.sum("_sign").alias("_surplus"))
    return count_diffs.where(col("_surplus") != 0).isEmpty()
