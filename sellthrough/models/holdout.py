"""Compute the cutoff between training and holdout data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import date_sub

from sellthrough.operators.timeline import get_date_bounds


def cutoff_date(sales: DataFrame, held_out_days: int) -> Column:
    """Return the last date of the training period as a constant column, or null if there are no sales."""
    _, last_date = get_date_bounds(sales, "sale_date")
    return date_sub(last_date, held_out_days)
