"""Exact sums of quantities and amounts.

Measures arrive as doubles, whose sums depend on row order: a sale and its refund may leave a floating-point
error that makes an inactive day count as a selling day. Totals are therefore decimals with scale 6, and are
cast back to double only in a report's final projection.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    raise_error,
    rint,
    when,
)

from sellthrough.functions.columns import ColumnLike, as_column

DECIMAL_TYPE = "decimal(38,6)"

_MILLION = 10**6
_BILLION = 10**9


def is_finite(value: ColumnLike) -> Column:
    """Return whether the value is neither NaN nor infinite; null for null input."""
    return F.abs(value) < float("inf")


def is_positive(value: ColumnLike) -> Column:
    """Return whether the value is finite and above 0. ``> 0`` is not enough: Spark orders NaN above every number."""
    return (as_column(value) > 0) & is_finite(value)


def to_decimal(value: ColumnLike) -> Column:
    """Cast to decimal, returning null for NaN or infinity. A value with over 32 integer digits fails the job."""
    value = as_column(value)
    overflow_error = raise_error(
        format_string("%s has over 32 digits and cannot be summed exactly.", value)
    )
    return when(
        is_finite(value), coalesce(value.try_cast(DECIMAL_TYPE), overflow_error)
    )


def decimal_sum_or_null(value: ColumnLike) -> Column:
    """Sum the finite values as decimals; null if there are none. Totals can be re-aggregated with a plain ``sum``.

    `to_decimal` is slow because a double-to-decimal cast goes through a string. Below a billion a double is precise
    to six decimal places, so such values are summed as two integers instead: whole units and millionths.
    """
    number = as_column(value).cast("double")
    in_safe_range = F.abs(number) < _BILLION
    units = F.sum(when(in_safe_range, rint(number).cast("long")))
    micros = F.sum(
        when(in_safe_range, rint((number - rint(number)) * _MILLION).cast("long"))
    )
    small_value_sum = (units + micros * lit(Decimal(1) / _MILLION)).cast(DECIMAL_TYPE)
    large_value_sum = F.sum(when(~in_safe_range, to_decimal(value)))
    return when(units.isNull(), large_value_sum).otherwise(
        small_value_sum + coalesce(large_value_sum, lit(0))
    )


def decimal_sum(value: ColumnLike) -> Column:
    """Sum the finite values as decimals; 0 if there are none."""
    return coalesce(decimal_sum_or_null(value), lit(0).cast(DECIMAL_TYPE))


def round_to_cents(value: ColumnLike) -> Column:
    """Round a decimal total half-up to two places."""
    return F.round(value, 2)


def as_double(name: str) -> Column:
    """Cast a decimal column to double for report output, keeping its name."""
    return col(name).cast("double").alias(name)


def safe_divide(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Divide in double precision, returning null unless the denominator is above 0."""
    denominator = as_column(denominator)
    return when(
        denominator > 0,
        as_column(numerator).cast("double") / denominator.cast("double"),
    )
