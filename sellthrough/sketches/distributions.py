"""Approximate amount quantiles and frequent customers, each computed in a single pass over the sales."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    percentile_approx,
    year,
)

from sellthrough.functions.money import is_positive
from sellthrough.sources.dataset import Dataset

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_amount_quantiles(sales: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate the median and upper percentiles of positive amounts per distributor ID and year.

    Each estimate is an observed amount whose rank is within ``rank_error`` times the group size of the exact rank.
    """
    estimates = percentile_approx(
        "amount", list(QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        sales.filter(is_positive("amount"))
        .groupBy("distributor_id", year("sale_date").alias("sale_year"))
        .agg(
            count("*").alias("sale_rows"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES))
        )
    )


def approx_frequent_customers(sales: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return all customers with at least ``min_share`` of a year's rows, and none below half that threshold.

    A frequent-items sketch that tracks k customers overestimates a count by at most 2.625 / k of all rows and
    never underestimates it. It is sized for an error below a quarter of ``min_share``, regardless of row order.
    """
    max_items_tracked = math.ceil(11 / min_share)
    top_k = call_function(
        "approx_top_k",
        col("customer_id"),
        lit(math.ceil(2 / min_share)),
        lit(max_items_tracked),
    )
    return (
        sales.groupBy(year("sale_date").alias("sale_year"))
        .agg(count("*").alias("year_rows"), top_k.alias("leaders"))
        .select(
            "sale_year",
            inline("leaders").alias("customer_id", "estimated_rows"),
            "year_rows",
        )
        .filter(col("estimated_rows") >= 0.9 * min_share * col("year_rows"))
    )


def run_approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of sale amounts per distributor and year."""
    return approx_amount_quantiles(Dataset(spark, data_dir).sales)


def run_approx_frequent_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's heavy-hitter customers by row count, such as walk-in and chain accounts."""
    return approx_frequent_customers(Dataset(spark, data_dir).sales)
