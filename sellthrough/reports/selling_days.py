"""Identify each distributor's selling days from daily net quantity and amount."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, lit

from sellthrough.functions.columns import sum_columns
from sellthrough.functions.dates import month_label, days_in_month, month_start
from sellthrough.functions.money import DECIMAL_TYPE, as_double, decimal_sum_or_null
from sellthrough.operators.joins import with_distributor_names
from sellthrough.sources.dataset import Dataset

DAILY_TOTALS = f"distributor_id bigint, sale_date date, quantity {DECIMAL_TYPE}, amount {DECIMAL_TYPE}"
REPORT_KEYS = ["distributor", "year_month"]
REPORT_SCHEMA = "distributor string, year_month string, total_days int, active_days bigint, idle_days bigint"


def daily_totals(
    sales: DataFrame, keys: Sequence[str] = ("distributor_id",)
) -> DataFrame:
    """Sum the exact net ``quantity`` and ``amount`` per key and day. The output can be re-aggregated."""
    return sales.groupBy(*keys, "sale_date").agg(
        decimal_sum_or_null("quantity").alias("quantity"),
        decimal_sum_or_null("amount").alias("amount"),
    )


def is_selling_day() -> Column:
    """Check whether a `daily_totals` row has a positive net quantity or amount. Fully refunded days do not."""
    return coalesce((col("quantity") > 0) | (col("amount") > 0), lit(False))


def daily_activity(sales: DataFrame, distributors: DataFrame) -> DataFrame:
    """Return net totals and an ``active`` flag per distributor name and day.

    ``sales`` may also be the output of `daily_totals`. Names are joined after aggregation rather than to every
    sale, and distributor IDs that share a name are summed before the flag is computed.
    """
    grouped = with_distributor_names(daily_totals(sales), distributors).groupBy(
        "distributor", "sale_date"
    )
    return grouped.agg(*sum_columns("quantity", "amount")).select(
        "distributor",
        "sale_date",
        as_double("quantity"),
        as_double("amount"),
        is_selling_day().alias("active"),
    )


def selling_days(
    sales: DataFrame, distributors: DataFrame, count_unmatched: bool = False
) -> DataFrame:
    """Count total, active and idle days for each distributor name and month with at least one row.

    IDs missing from ``distributors`` are grouped under a null name. That group is not a single distributor,
    so it reports no active days unless ``count_unmatched`` is set.
    """
    counts_as_active = col("active") & (
        col("distributor").isNotNull() | count_unmatched
    )
    grouped = daily_activity(sales, distributors).groupBy("distributor", month_start())
    return grouped.agg(count_if(counts_as_active).alias("active_days")).select(
        "distributor",
        month_label(),
        days_in_month("month").alias("total_days"),
        "active_days",
        (days_in_month("month") - col("active_days")).alias("idle_days"),
    )


def run_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distributor's daily net quantity and amount, with a selling-day flag."""
    dataset = Dataset(spark, data_dir)
    return daily_activity(dataset.sales, dataset.distributors)
