"""Helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    when,
    xxhash64,
)

ColumnLike = Column | str

WORD_BITS = 64


def as_column(value: ColumnLike) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def with_pushdown_barrier(expression: Column) -> Column:
    """Wrap an expression to block predicate pushdown, so downstream filters do not re-evaluate it.

    The result is a generator expression, so it can only be used as a top-level column of a projection.
    """
    return explode(array(expression))


def hash_to_unit_interval(*values: ColumnLike) -> Column:
    """Hash the values to a deterministic pseudorandom number from 0 to 1, for reproducible sampling."""
    return xxhash64(*values) / 2.0**64 + 0.5


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Perform integer division, which stays exact where ``/`` would round to a double."""
    return call_function("div", dividend, lit(divisor))


def bit_mask(position: ColumnLike) -> Column:
    """Return a long with one bit set, at ``position`` modulo `WORD_BITS`. Aggregate with ``bit_or`` for a bitset."""
    return call_function(
        "shiftleft", lit(1).cast("long"), as_column(position).cast("int")
    )


def sum_columns(*names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in names]


def sum_if(condition: Column, value: ColumnLike) -> Column:
    """Sum ``value`` over the rows that meet ``condition``; 0 if there are none."""
    return coalesce(F.sum(when(condition, as_column(value))), lit(0))
