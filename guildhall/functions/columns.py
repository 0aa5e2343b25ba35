"""General Column helpers."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    get,
    isnotnull,
    isnull,
    lit,
    sequence,
    shiftright,
    size,
    struct,
    trim,
    when,
)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND."""
    return reduce(and_, conditions)


def any_null(columns: Iterable[str]) -> Column:
    """Check whether any of the columns is null."""
    return any_of(isnull(name) for name in columns)


def all_not_null(columns: Iterable[str]) -> Column:
    """Check whether all the columns are non-null."""
    return all_of(isnotnull(name) for name in columns)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its key, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def min_struct(columns: Iterable[str]) -> Column:
    """Aggregate the columns to their lexicographic minimum, as a struct. Nulls sort last."""
    fields = []
    for name in columns:
        fields += [isnull(name).alias(f"no_{name}"), name]
    return F.min(struct(*fields))


def sum_where(condition: Column, count_col: str) -> Column:
    """Sum a count column over the rows matching a condition, returning 0 if none match."""
    return coalesce(F.sum(when(condition, col(count_col))), lit(0))


def labels_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in the given order."""
    labels = (when(condition, label) for label, condition in conditions.items())
    return array_compact(array(*labels))


def median_of_sorted(numbers: Column) -> Column:
    """Return the interpolated median of a sorted array without nulls, or null if it is empty."""
    lower, upper = (
        get(numbers, shiftright(size(numbers) - offset, 1)) for offset in (1, 0)
    )
    return (lower.cast("double") + upper) / 2


def commonest_of_sorted(values: Column) -> Column:
    """Return the mode of a sorted array without nulls (the first on a tie), or null if it is empty."""

    def update_longest_run(acc: Column, index: Column) -> Column:
        is_longer_run = get(values, index) == get(values, index - acc["length"])
        return when(is_longer_run, make_run(index, acc["length"] + 1)).otherwise(acc)

    def make_run(end: Column, length: Column) -> Column:
        return struct(end.alias("end"), length.alias("length"))

    longest_run = aggregate(
        sequence(lit(1), size(values) - 1), make_run(lit(0), lit(1)), update_longest_run
    )
    return get(values, when(size(values) > 2, longest_run["end"]).otherwise(0))


def normalize_text(column: str) -> Column:
    """Trim and lowercase a text column for identity matching."""
    return F.lower(trim(column))
