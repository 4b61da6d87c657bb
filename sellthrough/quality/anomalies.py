"""Detect unit price outliers and daily volume anomalies per distributor."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    least,
    try_divide,
    weekday,
    when,
    year,
)

from sellthrough.functions.money import is_positive
from sellthrough.operators.cleaning import deduplicate_sales
from sellthrough.operators.joins import lookup_join
from sellthrough.operators.ordering import exact_median
from sellthrough.operators.timeline import fill_days
from sellthrough.schemas import SALE_COLUMNS
from sellthrough.sources.dataset import Dataset
from sellthrough.workspace import materialize


def find_unit_price_outliers(sales: DataFrame, factor: float = 5) -> DataFrame:
    """Return sales priced more than ``factor`` times above or below the exact median for their distributor and year.

    ``sales`` may contain duplicates. The second pass filters before deduplicating, so only outliers are shuffled.
    """
    group_keys = ["distributor_id", "sale_year"]
    medians = materialize(
        exact_median(
            _with_unit_price(deduplicate_sales(sales)),
            group_keys,
            "unit_price",
            "median_price",
        )
    )
    price = col("unit_price")
    median = col("median_price")
    side = when(price > factor * median, "high").when(median > factor * price, "low")
    with_median = lookup_join(_with_unit_price(sales), medians, group_keys)
    return (
        with_median.filter(side.isNotNull())
        .select(*SALE_COLUMNS, price, median, side.alias("side"))
        .distinct()
    )


def find_daily_volume_anomalies(
    sales: DataFrame, weeks: int = 8, factor: float = 3, min_diff: float = 5
) -> DataFrame:
    """Return days whose sales count deviates from the mean for the same weekday over the previous ``weeks``.

    A day is anomalous if the two differ by a ratio greater than ``factor`` and by at least ``min_diff`` rows.
    Days without rows count as 0, so that missing uploads are detected.
    """
    daily_counts = sales.groupBy("distributor_id", "sale_date").agg(
        count("*").alias("row_count")
    )
    lookback = (
        Window.partitionBy("distributor_id", weekday("sale_date"))
        .orderBy("sale_date")
        .rowsBetween(-weeks, -1)
    )
    baseline = when(count("*").over(lookback) == weeks, avg("row_count").over(lookback))
    with_baseline = fill_days(daily_counts, ["distributor_id"]).withColumn(
        "expected_rows", baseline
    )

    actual = col("row_count")
    expected = col("expected_rows")
    is_anomaly = (greatest(actual, expected) > factor * least(actual, expected)) & (
        F.abs(actual - expected) >= min_diff
    )
    return with_baseline.filter(is_anomaly).withColumn(
        "side", when(actual < expected, "low").otherwise("high")
    )


def run_unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales priced over five times above or below their distributor's median, e.g. from a misplaced decimal."""
    return find_unit_price_outliers(Dataset(spark, data_dir).valid_sales)


def run_daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days on which a distributor reported far fewer or far more sales than usual for that weekday."""
    return find_daily_volume_anomalies(Dataset(spark, data_dir).sales)


def _with_unit_price(sales: DataFrame) -> DataFrame:
    positive_sales = sales.filter(is_positive("quantity") & is_positive("amount"))
    return positive_sales.withColumns(
        {"sale_year": year("sale_date"), "unit_price": try_divide("amount", "quantity")}
    )
