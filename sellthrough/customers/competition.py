"""Customer switching and overlap between distributors in the network."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    lag,
    posexplode,
    size,
    sort_array,
    when,
)

from sellthrough.functions.dates import month_label, month_start
from sellthrough.functions.money import as_double, decimal_sum
from sellthrough.schemas import ACCOUNT_KEYS
from sellthrough.sources.dataset import Dataset


def customer_switches(sales: DataFrame) -> DataFrame:
    """Count customers who switched primary distributor, per month and distributor pair.

    The primary distributor has the customer's highest monthly spend, with ties broken by lowest id. It is compared
    with the primary distributor of the customer's previous active month, regardless of the gap. ``revenue`` is
    the amount these customers spent with the new distributor that month.
    """
    monthly_revenue = sales.groupBy(*ACCOUNT_KEYS, month_start()).agg(
        decimal_sum("amount").alias("revenue")
    )
    # Both lag comparisons share one sort. Each customer partition has at most one row per distributor and month.
    customer_window = Window.partitionBy("customer_id").orderBy(
        "month", desc("revenue"), "distributor_id"
    )
    flagged = monthly_revenue.withColumn(
        "runner_up", lag("month").over(customer_window).eqNullSafe(col("month"))
    )
    transitions = flagged.filter(~col("runner_up")).withColumn(
        "from_id", lag("distributor_id").over(customer_window)
    )
    return (
        transitions.filter(col("from_id") != col("distributor_id"))
        .groupBy("month", "from_id", col("distributor_id").alias("to_id"))
        .agg(count("*").alias("customers"), F.sum("revenue").alias("revenue"))
        .select(month_label(), "from_id", "to_id", "customers", as_double("revenue"))
    )


def distributor_overlap(sales: DataFrame) -> DataFrame:
    """Return exact customer counts and Jaccard similarity for each distributor pair that shares a customer.

    Duplicate rows in ``sales`` do not affect the result.
    """
    a = col("distributor_a")
    b = col("distributor_b")
    shared_count = col("shared_customers")
    customer_count = F.max(when(a == b, shared_count))
    pairs = _count_shared_customers(sales).select(
        a,
        b,
        customer_count.over(Window.partitionBy(a)).alias("customers_a"),
        customer_count.over(Window.partitionBy(b)).alias("customers_b"),
        shared_count,
    )
    return pairs.filter(a < b).withColumn(
        "jaccard",
        shared_count / (col("customers_a") + col("customers_b") - shared_count),
    )


def run_customer_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly customer switches between distributors and the associated revenue."""
    return customer_switches(Dataset(spark, data_dir).sales)


def run_distributor_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers shared by each pair of distributors."""
    return distributor_overlap(Dataset(spark, data_dir).valid_sales)


def _count_shared_customers(sales: DataFrame) -> DataFrame:
    """Count shared customers for distributor ids a <= b. The diagonal holds each distributor's customer count.

    A customer with k distributors contributes to k (k + 1) / 2 pairs, with k bounded by the number of distributors.
    Identical distributor lists are pre-aggregated, followed by identical list suffixes. Only the distinct suffixes
    are exploded into pairs, and that work is distributed across many tasks.
    """
    accounts = sales.select(*ACCOUNT_KEYS).distinct()
    distributor_lists = accounts.groupBy("customer_id").agg(
        sort_array(collect_list("distributor_id")).alias("codes")
    )
    suffix_starts = (
        distributor_lists.groupBy("codes").count().select("*", posexplode("codes"))
    )
    suffix = F.slice("codes", col("pos") + 1, size("codes")).alias("tail")
    suffix_counts = suffix_starts.groupBy(suffix).agg(F.sum("count").alias("count"))
    pairs = suffix_counts.select(
        col("tail")[0].alias("distributor_a"),
        explode("tail").alias("distributor_b"),
        "count",
    )
    return pairs.groupBy("distributor_a", "distributor_b").agg(
        F.sum("count").alias("shared_customers")
    )
