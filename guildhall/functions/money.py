"""Monetary calculations, using decimal arithmetic and rounding half away from zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    isnotnull,
    lit,
    raise_error,
    try_divide,
    when,
)

from guildhall.schemas import AMOUNT, PRICE

# The platform's commission on each sale.
PLATFORM_FEE_RATE = Decimal("0.1")


def to_money(amount: Column | str) -> Column:
    """Cast an amount to the decimal type shared by all results, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(AMOUNT)


def total(amount: Column | str = "product_price") -> Column:
    """Sum a monetary column, returning 0 if it has no non-null values."""
    return to_money(F.sum(amount))


def net_of_fee(sales: Column, precision: int = AMOUNT.precision) -> Column:
    """Return sales net of the platform fee, rounded to the cent."""
    return (sales * (1 - PLATFORM_FEE_RATE)).cast(f"decimal({precision}, 2)")


def platform_fee(sales: Column) -> Column:
    """Return the platform fee rounded to whole units. A cast alone would truncate 2.5 to 2."""
    return F.round(sales * PLATFORM_FEE_RATE).cast("bigint")


def mean_price(sales_col: str, priced_orders_col: str) -> Column:
    """Return the mean price to the cent, avoiding the intermediate rounding to six places of ``avg``."""
    return try_divide(sales_col, priced_orders_col).cast(PRICE)


def narrow_precision(column: str, precision: int) -> Column:
    """Cast an amount to a lower precision. Overflow raises an error, even outside ANSI mode."""
    narrowed = col(column).try_cast(f"decimal({precision}, 2)")
    error_message = format_string(
        f"{column} is %s, which needs more than {precision} digits", column
    )
    return when(
        narrowed.isNull() & isnotnull(column), raise_error(error_message)
    ).otherwise(narrowed)


def share(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two amounts as a double, or null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
