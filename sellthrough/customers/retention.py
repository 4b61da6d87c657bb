"""Customer acquisition, retention and churn metrics per distributor."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count_if,
    date_add,
    first,
    inline,
    lag,
    lead,
    least,
    lit,
    struct,
)

from sellthrough.customers.rhythm import compute_visit_gaps
from sellthrough.functions.columns import sum_if, sum_columns
from sellthrough.functions.dates import (
    month_label,
    month_start,
    calendar_months_between,
)
from sellthrough.functions.money import as_double, safe_divide, decimal_sum
from sellthrough.operators.timeline import (
    fill_days,
    fill_months,
    latest,
    cumulative_window,
)
from sellthrough.schemas import ACCOUNT_KEYS
from sellthrough.sources.dataset import Dataset
from sellthrough.workspace import materialize


def compute_monthly_customer_flows(sales: DataFrame) -> DataFrame:
    """Count new, retained, reactivated and churned customers per distributor and month.

    The result extends through the last month in the data and is unaffected by duplicate rows in ``sales``.
    """
    month_gap = calendar_months_between(
        "month", lag("month").over(Window.partitionBy(*ACCOUNT_KEYS).orderBy("month"))
    )
    account_months = (
        sales.select(*ACCOUNT_KEYS, month_start())
        .distinct()
        .withColumn("pause", month_gap)
    )
    monthly_counts = materialize(
        account_months.groupBy("distributor_id", "month").agg(
            F.count("*").alias("active"),
            count_if(col("pause").isNull()).alias("new_customers"),
            count_if(col("pause") == 1).alias("retained"),
            count_if(col("pause") > 1).alias("returned"),
        )
    )
    distributor_window = Window.partitionBy("distributor_id").orderBy("month")
    return fill_months(
        monthly_counts, ["distributor_id"], until=latest(monthly_counts, "month")
    ).select(
        "distributor_id",
        month_label(),
        "active",
        "new_customers",
        "retained",
        "returned",
        (lag("active", default=0).over(distributor_window) - col("retained")).alias(
            "lost"
        ),
        F.sum("new_customers")
        .over(cumulative_window(distributor_window))
        .alias("total_customers"),
    )


def compute_revenue_bridge(sales: DataFrame) -> DataFrame:
    """Decompose each distributor's month-over-month revenue change into five components.

    The components sum exactly to ``revenue`` minus ``previous_revenue``: ``won`` (new customers), ``regained``
    (reactivated customers), ``grown`` and ``shrunk`` (expansion and contraction among customers active in both
    months) and ``lost`` (churned customers).
    """
    account_window = Window.partitionBy(*ACCOUNT_KEYS).orderBy("month")
    revenue = col("revenue")
    monthly_revenue = sales.groupBy(*ACCOUNT_KEYS, month_start()).agg(
        decimal_sum("amount").alias("revenue")
    )
    account_months = monthly_revenue.withColumns(
        {
            "pause": calendar_months_between(
                "month", lag("month").over(account_window)
            ),
            "change": revenue - lag(revenue).over(account_window),
            "stays": lead("month")
            .over(account_window)
            .eqNullSafe(add_months("month", 1)),
        }
    )
    month_gap = col("pause")
    revenue_delta = col("change")
    metrics = {
        "won": sum_if(month_gap.isNull(), revenue),
        "regained": sum_if(month_gap > 1, revenue),
        "grown": sum_if((month_gap == 1) & (revenue_delta > 0), revenue_delta),
        "shrunk": sum_if((month_gap == 1) & (revenue_delta < 0), revenue_delta),
        "lost": sum_if(~col("stays"), -revenue),
        "revenue": F.sum(revenue),
    }
    agg_exprs = (expr.alias(name) for name, expr in metrics.items())
    monthly_totals = materialize(
        account_months.groupBy("distributor_id", "month").agg(*agg_exprs)
    )

    def lag_one_month(col_name: str) -> Column:
        return lag(col_name, default=0).over(
            Window.partitionBy("distributor_id").orderBy("month")
        )

    return (
        fill_months(
            monthly_totals, ["distributor_id"], until=latest(monthly_totals, "month")
        )
        .withColumns(
            {
                "previous_revenue": lag_one_month("revenue"),
                "lost": lag_one_month("lost"),
            }
        )
        .select(
            "distributor_id",
            month_label(),
            *map(as_double, ["previous_revenue", *metrics]),
        )
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute retention and revenue by cohort age for each distributor's monthly acquisition cohorts."""
    monthly_revenue = sales.groupBy(*ACCOUNT_KEYS, month_start()).agg(
        decimal_sum("amount").alias("revenue")
    )
    cohort_activity = (
        monthly_revenue.withColumn(
            "cohort", F.min("month").over(Window.partitionBy(*ACCOUNT_KEYS))
        )
        .groupBy(
            "distributor_id",
            "cohort",
            calendar_months_between("month", "cohort").alias("age_months"),
        )
        .agg(F.count("*").alias("active"), F.sum("revenue").alias("revenue"))
    )
    cohort_window = cumulative_window(
        Window.partitionBy("distributor_id", "cohort").orderBy("age_months")
    )
    # Every member is active at age 0, so a cohort's first row gives its size.
    cohort_size = first("active").over(cohort_window)
    return cohort_activity.select(
        "distributor_id",
        month_label("cohort").alias("cohort_month"),
        "age_months",
        cohort_size.alias("cohort_size"),
        "active",
        safe_divide("active", cohort_size).alias("retention"),
        as_double("revenue"),
        safe_divide(F.sum("revenue").over(cohort_window), cohort_size).alias(
            "value_per_customer"
        ),
    )


def rolling_active_customers(
    sales: DataFrame, window_days: Sequence[int] = (1, 30, 90)
) -> DataFrame:
    """Compute exact distinct customer counts over each trailing window, per distributor and day.

    Each visit emits +1 on its date and -1 when it leaves the window or the next visit occurs, whichever is earlier.
    A cumulative sum of these deltas avoids exploding each visit into one row per day in the window. Duplicate
    rows in ``sales`` do not affect the result.
    """
    count_cols = {days: f"customers_{days}d" for days in window_days}
    grouped_visits = compute_visit_gaps(sales).groupBy(
        "distributor_id", "sale_date", least("gap", lit(max(window_days))).alias("gap")
    )
    count = col("count")

    def build_event(event_date: Column, deltas: dict[int, Column]) -> Column:
        return struct(
            event_date.alias("as_of_date"),
            *(
                deltas.get(days, 0 * count).alias(count_cols[days])
                for days in window_days
            ),
        )

    entry_event = build_event(col("sale_date"), dict.fromkeys(window_days, count))
    exit_events = (
        build_event(date_add("sale_date", least("gap", lit(days))), {days: -count})
        for days in window_days
    )
    distributor_window = Window.partitionBy("distributor_id")
    daily_deltas = (
        grouped_visits.count()
        .select("distributor_id", "sale_date", inline(array(entry_event, *exit_events)))
        .groupBy("distributor_id", "as_of_date")
        .agg(F.max("sale_date").alias("last_sale"), *sum_columns(*count_cols.values()))
        .withColumn("last_sale", F.max("last_sale").over(distributor_window))
        .filter(col("as_of_date") <= col("last_sale"))
        .drop("last_sale")
    )
    running_totals = {
        name: F.sum(name).over(
            cumulative_window(distributor_window.orderBy("as_of_date"))
        )
        for name in count_cols.values()
    }
    return fill_days(daily_deltas, ["distributor_id"], "as_of_date").withColumns(
        running_totals
    )


def run_monthly_customer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and churned customers per distributor and month."""
    return compute_monthly_customer_flows(Dataset(spark, data_dir).valid_sales)


def run_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each distributor's monthly revenue change by new, reactivated, retained and churned customers."""
    return compute_revenue_bridge(Dataset(spark, data_dir).sales)


def run_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention for each distributor's monthly acquisition cohorts."""
    return cohort_retention(Dataset(spark, data_dir).sales)


def run_rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active customers over the trailing 1, 30 and 90 days, per distributor and day."""
    return rolling_active_customers(Dataset(spark, data_dir).valid_sales)
