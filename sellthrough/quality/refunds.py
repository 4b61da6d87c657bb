"""Match refunds to the sales that they could reverse."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, when, xxhash64

from sellthrough.functions.money import is_finite
from sellthrough.operators.cleaning import deduplicate_sales
from sellthrough.operators.joins import broadcast_if_small
from sellthrough.operators.timeline import cumulative_window
from sellthrough.schemas import ACCOUNT_KEYS
from sellthrough.sources.dataset import Dataset
from sellthrough.workspace import materialize


def refund_matching(sales: DataFrame) -> DataFrame:
    """Match refunds, grouped by account, day and amount, to sales of the opposite amount on or before that day.

    Uses a running count over daily aggregates, since joining refunds to sales would cause a many-to-many row
    explosion for high-volume accounts. ``sales`` may contain duplicates.
    """
    amount = col("amount")
    daily_counts = (
        deduplicate_sales(_prefilter_refund_candidates(sales.filter(is_finite(amount))))
        .groupBy(
            *ACCOUNT_KEYS,
            F.abs(amount).alias("size"),
            col("sale_date").alias("refund_date"),
        )
        .agg(count_if(amount > 0).alias("sold"), count_if(amount < 0).alias("refunds"))
    )
    running_window = cumulative_window(
        Window.partitionBy(*ACCOUNT_KEYS, "size").orderBy("refund_date")
    )
    matches = daily_counts.select(
        *ACCOUNT_KEYS,
        "refund_date",
        (-col("size")).alias("amount"),
        "refunds",
        F.sum("sold").over(running_window).alias("candidates"),
        F.max(when(col("sold") > 0, col("refund_date")))
        .over(running_window)
        .alias("sale_date"),
    )
    return matches.filter(col("refunds") > 0).withColumn(
        "days_after", datediff("refund_date", "sale_date")
    )


def run_refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each refund with the latest sale that it could reverse, if any."""
    return refund_matching(Dataset(spark, data_dir).valid_sales)


def _prefilter_refund_candidates(sales: DataFrame) -> DataFrame:
    """Drop rows with no refund for the same account and absolute amount, which prunes most of the input early.

    Hash collisions are harmless: a false positive passes the filter but matches no refund later.
    """
    hashed_sales = sales.withColumn("mark", xxhash64(*ACCOUNT_KEYS, F.abs("amount")))
    refund_hashes = materialize(
        hashed_sales.filter(col("amount") < 0).select("mark").distinct()
    )
    return hashed_sales.join(broadcast_if_small(refund_hashes), "mark", "left_semi")
