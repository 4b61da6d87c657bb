"""Operators for time series with at most one row per key and day.

Rows per key are bounded by the date range regardless of sales volume, so windows partitioned by key are safe here.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    lead,
    lit,
    sequence,
    when,
)

from sellthrough.functions.columns import sum_columns
from sellthrough.functions.dates import calendar_months_between


def latest(df: DataFrame, column: str) -> Column:
    """Return the maximum of a column over all rows, as a scalar subquery."""
    return df.agg(F.max(column)).scalar()


def get_date_bounds(df: DataFrame, date_col: str) -> tuple[Column, Column]:
    """Eagerly compute the minimum and maximum date and return them as literals. Both are null for empty input."""
    # Collect as strings because PySpark cannot create a date literal before the year 1000.
    min_date, max_date = df.agg(
        F.min(date_col).cast("string"), F.max(date_col).cast("string")
    ).first()
    return lit(min_date).cast("date"), lit(max_date).cast("date")


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Set an ordered window's frame to span its first row through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def fill_days(
    df: DataFrame, keys: Sequence[str], date_col: str = "sale_date"
) -> DataFrame:
    """Add rows for missing days between each key's first and last date, filling the other columns with 0."""
    next_date = lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    num_periods = coalesce(datediff(next_date, date_col), lit(1))
    return _fill_gaps(df, keys, date_col, num_periods, date_add(date_col, "_step"))


def fill_months(
    df: DataFrame, keys: Sequence[str], until: Column, month_col: str = "month"
) -> DataFrame:
    """Fill gaps like `fill_days`, but for month start dates, from each key's first month through ``until``."""
    next_month = lead(month_col).over(Window.partitionBy(*keys).orderBy(month_col))
    num_periods = calendar_months_between(
        coalesce(next_month, add_months(until, 1)), month_col
    )
    return _fill_gaps(df, keys, month_col, num_periods, add_months(month_col, "_step"))


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], max_gap_days: int
) -> DataFrame:
    """Merge each key's [``start_date``, ``end_date``] intervals that are at most ``max_gap_days`` apart.

    All other columns are summed. Merging is associative, so earlier results can be merged with new rows.
    """
    measure_cols = [
        name
        for name in intervals.columns
        if name not in (*keys, "start_date", "end_date")
    ]
    window = Window.partitionBy(*keys).orderBy("start_date")
    previous_max_end = F.max("end_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_interval = coalesce(
        datediff("start_date", previous_max_end) > max_gap_days, lit(True)
    )
    return (
        intervals.withColumn("_opening", when(is_new_interval, col("start_date")))
        .withColumn("start_date", F.max("_opening").over(window))
        .groupBy(*keys, "start_date")
        .agg(F.max("end_date").alias("end_date"), *sum_columns(*measure_cols))
    )


def _fill_gaps(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    num_periods: Column,
    date_expr: Column,
) -> DataFrame:
    """Explode each row to fill the gap after it, avoiding a join to a calendar table."""
    measure_cols = [name for name in df.columns if name not in (*keys, date_col)]
    exploded = df.withColumn("_steps", num_periods).withColumn(
        "_step", explode(sequence(lit(0), col("_steps") - 1))
    )
    filled_measures = (
        when(col("_step") == 0, col(name)).otherwise(0).alias(name)
        for name in measure_cols
    )
    return exploded.select(*keys, date_expr.alias(date_col), *filled_measures)
