"""Report periods, durations and ages. A *period* is a calendar month formatted as yyyy-MM."""

from collections.abc import Iterable
from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    collect_set,
    date_format,
    datediff,
    lit,
    month,
    nullif,
    trunc,
    year,
)

# Sentinel that the sources and the load log use for a missing date.
PLACEHOLDER_DATE = date(1900, 1, 1)

# Sentinel for the null period of undated orders, used in period lists and join keys.
UNDATED_PERIOD = ""


def start_of_day(day: date) -> datetime:
    """Return midnight at the start of a day, for comparing logged dates with load timestamps."""
    return datetime.combine(day, time.min)


def date_literal(day: date | None) -> Column:
    """Return a date literal that keeps its type when it is null."""
    return lit(day and day.isoformat()).cast("date")


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a timestamp_ntz literal. A plain ``lit`` would apply the system and session time zones."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def to_period(date_col: Column | str) -> Column:
    """Format a date as a period."""
    return date_format(date_col, "yyyy-MM")


def order_period() -> Column:
    """Return the period in which an order was created."""
    return to_period("order_created_date")


def order_month() -> Column:
    """Truncate the order's creation date to the month, a cheaper grouping key than the period string."""
    return trunc("order_created_date", "month")


def completion_days() -> Column:
    """Return the days from order creation to completion, or null if either date is null."""
    return datediff("order_completion_date", "order_created_date")


def period_key(period_col: Column | str = "report_period") -> Column:
    """Return the period, replacing null with ``UNDATED_PERIOD``."""
    return coalesce(period_col, lit(UNDATED_PERIOD))


def distinct_periods(period_col: Column | str = "report_period") -> Column:
    """Aggregate the distinct periods into an array. Its size is bounded by the number of months."""
    return collect_set(period_key(period_col))


def in_periods(
    periods: Iterable[str], period_col: Column | str = "report_period"
) -> Column:
    """Check whether a row's period is in ``periods``, which may include ``UNDATED_PERIOD``."""
    return period_key(period_col).isin(sorted(periods))


def period_range(first: str, last: str) -> list[str]:
    """Return all periods from ``first`` to ``last``, inclusive."""
    start, end = (datetime.strptime(period, "%Y-%m") for period in (first, last))
    if start > end:
        raise ValueError(f"period {first} lies after {last}")
    month_indices = range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
    return [f"{index // 12:04}-{index % 12 + 1:02}" for index in month_indices]


def month_number(date_col: Column | str) -> Column:
    """Return a month index that increases by one with each calendar month."""
    return year(date_col) * 12 + month(date_col)


def month_start(month_index: Column) -> Column:
    """Convert a ``month_number`` index to the first day of that month."""
    return add_months(date_literal(date.min), (month_index - 13).cast("int"))


def nullify_placeholder_birthday(birthday_col: str) -> Column:
    """Replace the placeholder birthday with null."""
    return nullif(birthday_col, date_literal(PLACEHOLDER_DATE))


def age_on(as_of: Column | str, birthday_col: Column | str) -> Column:
    """Return the age in completed years. A 29 February birthday falls on 1 March in non-leap years."""
    is_before_birthday = month(as_of) * 100 + F.day(as_of) < month(
        birthday_col
    ) * 100 + F.day(birthday_col)
    return year(as_of) - year(birthday_col) - is_before_birthday.cast("int")
