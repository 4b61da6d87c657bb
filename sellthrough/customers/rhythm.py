"""Repurchase interval metrics. Only distinct dates are used, so duplicate sales rows do not affect the results."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    datediff,
    desc,
    get,
    inline,
    product,
    shiftright,
    size,
    sort_array,
    zip_with,
)

from sellthrough.functions.columns import sum_if
from sellthrough.functions.money import safe_divide
from sellthrough.operators.timeline import latest, cumulative_window
from sellthrough.schemas import ACCOUNT_KEYS
from sellthrough.sources.dataset import Dataset
from sellthrough.workspace import materialize


def collect_visit_days(sales: DataFrame) -> DataFrame:
    """Collect each account's distinct sale dates into the array ``days``, sorted ascending.

    The array size is bounded by the date range regardless of the account's row count, and rows are partially
    aggregated map-side before the single shuffle.
    """
    return sales.groupBy(*ACCOUNT_KEYS).agg(
        sort_array(collect_set("sale_date")).alias("days")
    )


def compute_visit_gaps(sales: DataFrame) -> DataFrame:
    """Return one row per account and sale date, with the days until the next visit as ``gap`` (null for the last)."""
    visit_cols = inline(arrays_zip("days", _days_between_visits())).alias(
        "sale_date", "gap"
    )
    return collect_visit_days(sales).select(*ACCOUNT_KEYS, visit_cols)


def compute_repurchase_intervals(
    sales: DataFrame, overdue_multiplier: float = 3
) -> DataFrame:
    """Compute repurchase interval statistics for accounts with at least two purchase days.

    An account is ``overdue`` when the days since its last purchase exceed ``overdue_multiplier`` times its median gap.
    """
    gap_count = size("gaps")
    median_low, median_high = (
        get("gaps", shiftright(n, 1)) for n in (gap_count - 1, gap_count)
    )
    account_stats = materialize(
        collect_visit_days(sales)
        .withColumn("gaps", sort_array(_days_between_visits()))
        .select(
            *ACCOUNT_KEYS,
            size("days").cast("long").alias("purchase_days"),
            safe_divide(
                datediff(array_max("days"), array_min("days")), gap_count
            ).alias("mean_gap"),
            ((median_low + median_high) / 2).alias("median_gap"),
            array_max("gaps").alias("max_gap"),
            array_max("days").alias("last_date"),
        )
    )
    return (
        account_stats.filter(col("purchase_days") > 1)
        .withColumn(
            "days_since_last", datediff(latest(account_stats, "last_date"), "last_date")
        )
        .withColumn(
            "overdue", col("days_since_last") > overdue_multiplier * col("median_gap")
        )
        .drop("last_date")
    )


def compute_second_purchase_curve(sales: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of time to second purchase for each distributor.

    ``still_waiting`` is the estimated share of new accounts that have not yet had a second purchase day. Accounts
    with no repeat purchase are right-censored at the end of the data rather than counted as churned.
    """
    first_gap = datediff(get("days", 1), get("days", 0))
    accounts = collect_visit_days(sales).withColumns(
        {"first_gap": first_gap, "last_date": array_max("days")}
    )
    account_counts = materialize(
        accounts.groupBy("distributor_id", "first_gap", "last_date").count()
    )
    duration = coalesce(
        "first_gap", datediff(latest(account_counts, "last_date"), "last_date")
    )
    duration_counts = (
        account_counts.withColumn("wait_days", duration)
        .groupBy("distributor_id", "wait_days")
        .agg(
            F.sum("count").alias("ending"),
            sum_if(col("first_gap").isNotNull(), "count").alias("repeats"),
        )
    )
    distributor_window = Window.partitionBy("distributor_id")
    survival = product(1 - col("repeats") / col("at_risk")).over(
        cumulative_window(distributor_window.orderBy("wait_days"))
    )
    return (
        duration_counts.withColumn(
            "at_risk",
            F.sum("ending").over(
                cumulative_window(distributor_window.orderBy(desc("wait_days")))
            ),
        )
        .filter(col("repeats") > 0)
        .select(
            "distributor_id",
            "wait_days",
            "at_risk",
            "repeats",
            survival.alias("still_waiting"),
        )
    )


def run_repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report repurchase intervals and overdue status per customer and distributor."""
    return compute_repurchase_intervals(Dataset(spark, data_dir).valid_sales)


def run_second_purchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the time to second purchase for each distributor's new customers."""
    return compute_second_purchase_curve(Dataset(spark, data_dir).valid_sales)


def _days_between_visits() -> Column:
    """Return the gaps in days between consecutive dates in the ``days`` array from `collect_visit_days`."""
    gap_count = size("days") - 1
    return zip_with(
        F.slice("days", 2, gap_count), F.slice("days", 1, gap_count), datediff
    )
