"""Monthly seller performance metrics. Rows without a seller form a separate group."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lit,
    when,
)

from sellthrough.functions.dates import (
    month_label,
    month_start,
    calendar_months_between,
)
from sellthrough.functions.money import as_double, safe_divide, round_to_cents
from sellthrough.operators.joins import full_outer_join_summaries
from sellthrough.operators.ordering import with_rank
from sellthrough.operators.timeline import cumulative_window
from sellthrough.reports.new_customers import first_purchase_dates
from sellthrough.reports.rankings import TOP_TEN, ranking_order, seller_months
from sellthrough.reports.selling_days import daily_totals, is_selling_day
from sellthrough.schemas import ACCOUNT_KEYS, SELLER_KEYS
from sellthrough.sources.dataset import Dataset


def seller_rank_movement(sales: DataFrame) -> DataFrame:
    """Compute each seller's monthly rank across all distributors, month-over-month change and top-ten streak."""
    revenue = seller_months(sales).select(
        "month", *SELLER_KEYS, round_to_cents("amount").alias("revenue")
    )
    ranked = with_rank(revenue, ["month"], ranking_order("distributor_id"))

    seller_window = Window.partitionBy(*SELLER_KEYS).orderBy("month")
    rank = col("rank").cast("int")
    previous_rank = col("previous_rank")
    is_consecutive = lag("month").over(seller_window) == add_months("month", -1)
    was_outside_top_ten = coalesce(previous_rank > TOP_TEN, lit(True))
    streak_start = F.max(when(was_outside_top_ten, col("month"))).over(
        cumulative_window(seller_window)
    )
    return ranked.withColumn(
        "previous_rank", when(is_consecutive, lag(rank).over(seller_window))
    ).select(
        month_label(),
        *SELLER_KEYS,
        as_double("revenue"),
        rank.alias("rank"),
        previous_rank,
        (previous_rank - rank).alias("places_gained"),
        when(rank <= TOP_TEN, calendar_months_between("month", streak_start) + 1)
        .otherwise(0)
        .alias("top_ten_streak"),
    )


def seller_productivity(sales: DataFrame) -> DataFrame:
    """Compute selling days, total and new customer counts, and revenue per seller and month.

    A customer counts as new for every seller they bought from on their first purchase date at that distributor ID.
    """
    daily_by_month = daily_totals(sales, SELLER_KEYS).groupBy(
        *SELLER_KEYS, month_start()
    )
    sales_stats = daily_by_month.agg(
        count_if(is_selling_day()).alias("active_days"),
        F.sum("amount").alias("revenue"),
    )

    seller_customers = sales.groupBy(*SELLER_KEYS, "customer_id", month_start()).agg(
        F.min("sale_date").alias("served_from")
    )
    first_dates = first_purchase_dates(sales).select(
        *ACCOUNT_KEYS, col("first_date").alias("served_from"), lit(1).alias("won")
    )
    customer_counts = (
        seller_customers.join(first_dates, [*ACCOUNT_KEYS, "served_from"], "left")
        .groupBy(*SELLER_KEYS, "month")
        .agg(count("*").alias("customers"), count("won").alias("new_customers"))
    )
    return full_outer_join_summaries(
        [*SELLER_KEYS, "month"], sales_stats.fillna({"revenue": 0}), customer_counts
    ).select(
        *SELLER_KEYS,
        month_label(),
        "active_days",
        "customers",
        "new_customers",
        as_double("revenue"),
        safe_divide("revenue", "active_days").alias("revenue_per_day"),
    )


def run_seller_rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's monthly rank, rank change and top-ten streak."""
    return seller_rank_movement(Dataset(spark, data_dir).sales)


def run_seller_productivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return selling days, new customers and revenue per seller and month."""
    return seller_productivity(Dataset(spark, data_dir).sales)
