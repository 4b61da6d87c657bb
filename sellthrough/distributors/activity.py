"""Distributor inactivity metrics, including days for which a distributor reported no rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    date_sub,
    datediff,
    greatest,
    last_day,
    lead,
    least,
    lit,
    row_number,
    sequence,
    size,
)

from sellthrough.functions.dates import is_weekday, month_label, month_start
from sellthrough.operators.joins import with_distributor_names
from sellthrough.operators.timeline import get_date_bounds, fill_months, latest
from sellthrough.reports.selling_days import (
    daily_activity,
    daily_totals,
    is_selling_day,
)
from sellthrough.sources.dataset import Dataset
from sellthrough.workspace import materialize


def compute_selling_days_full_calendar(
    sales: DataFrame, distributors: DataFrame
) -> DataFrame:
    """Count selling days for every distributor name and month, limited to the date range of the data.

    Unlike the standard report, this includes months with no rows and distributors with no sales, and it counts
    the active days of unregistered distributor ids.
    """
    daily_sales = materialize(daily_totals(sales))
    min_date, max_date = get_date_bounds(daily_sales, "sale_date")
    names = distributors.select("distributor").union(
        with_distributor_names(daily_sales, distributors).select("distributor")
    )
    seed_rows = names.distinct().select(
        "distributor", min_date.alias("sale_date"), lit(False).alias("active")
    )
    monthly_activity = (
        daily_activity(daily_sales, distributors)
        .unionByName(seed_rows.filter(min_date.isNotNull()), allowMissingColumns=True)
        .groupBy("distributor", month_start())
        .agg(
            count_if("active").alias("active_days"),
            count_if(col("active") & is_weekday("sale_date")).alias("active_weekdays"),
        )
    )
    start_date = greatest("month", min_date)
    total_days = datediff(least(last_day("month"), max_date), start_date) + 1
    total_weekdays = size(
        F.filter(
            sequence(lit(0), total_days - 1),
            lambda offset: is_weekday(date_add(start_date, offset)),
        )
    )
    return fill_months(monthly_activity, ["distributor"], until=max_date).select(
        "distributor",
        month_label(),
        total_days.alias("total_days"),
        "active_days",
        (total_days - col("active_days")).alias("idle_days"),
        (total_weekdays - col("active_weekdays")).alias("idle_weekdays"),
    )


def find_idle_streaks(sales: DataFrame, min_days: int = 3) -> DataFrame:
    """Find streaks of at least ``min_days`` idle days between each distributor's first row and the end of the data.

    A streak starts the day after an active day, or on the distributor's first day if that day is idle. It ends the
    day before the next active day, or is marked ``ongoing`` if there is none.
    """
    daily_status = materialize(
        daily_totals(sales).select(
            "distributor_id", "sale_date", is_selling_day().alias("active")
        )
    )
    distributor_window = Window.partitionBy("distributor_id").orderBy("sale_date")
    boundaries = daily_status.withColumn(
        "opening", row_number().over(distributor_window) == 1
    ).filter(col("active") | col("opening"))
    next_active_date = lead("sale_date").over(distributor_window)
    streaks = boundaries.withColumn(
        "data_end", latest(daily_status, "sale_date")
    ).select(
        "distributor_id",
        date_add("sale_date", col("active").cast("int")).alias("start_date"),
        coalesce(date_sub(next_active_date, 1), "data_end").alias("end_date"),
        next_active_date.isNull().alias("ongoing"),
    )
    streak_length = datediff("end_date", "start_date") + 1
    return streaks.filter(streak_length >= min_days).select(
        "distributor_id",
        "start_date",
        "end_date",
        streak_length.alias("idle_days"),
        "ongoing",
    )


def run_selling_days_full_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report selling days, including months with no rows, distributors with no sales and unregistered ids."""
    dataset = Dataset(spark, data_dir)
    return compute_selling_days_full_calendar(dataset.sales, dataset.distributors)


def run_idle_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each distributor's streaks of three or more idle days, including ongoing streaks."""
    return find_idle_streaks(Dataset(spark, data_dir).sales)
