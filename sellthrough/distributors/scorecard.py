"""A scorecard of key metrics, with one row per distributor and year."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, struct, when, year

from sellthrough.functions.columns import sum_columns
from sellthrough.functions.money import as_double, decimal_sum
from sellthrough.functions.text import has_name
from sellthrough.operators.joins import (
    with_distributor_names,
    full_outer_join_summaries,
)
from sellthrough.reports.selling_days import is_selling_day
from sellthrough.schemas import ACCOUNT_KEYS, SELLER_KEYS
from sellthrough.sources.dataset import Dataset

_SCORECARD_KEYS = ["distributor", "sale_year"]


def distributor_scorecard(sales: DataFrame, distributors: DataFrame) -> DataFrame:
    """Compute revenue, refunds, customers, selling days and the top named seller per distributor name and year."""
    summaries = (
        summarize(sales, distributors)
        for summarize in (_aggregate_sales_metrics, _count_customers, _find_top_seller)
    )
    return full_outer_join_summaries(_SCORECARD_KEYS, *summaries).select(
        *_SCORECARD_KEYS,
        as_double("revenue"),
        as_double("refunded"),
        "customers",
        "new_customers",
        "active_days",
        col("best.seller").alias("top_seller"),
        col("best.amount").cast("double").alias("top_seller_revenue"),
    )


def run_distributor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue, refunds, new customers, selling days and the top seller for each distributor and year."""
    data = Dataset(spark, data_dir)
    return distributor_scorecard(data.sales, data.distributors)


def _sale_year() -> Column:
    return year("sale_date").alias("sale_year")


def _aggregate_sales_metrics(sales: DataFrame, distributors: DataFrame) -> DataFrame:
    measures = ["quantity", "amount", "refunded"]
    totals_by_id = (
        sales.withColumn("refunded", when(col("amount") < 0, -col("amount")))
        .groupBy("distributor_id", "sale_date")
        .agg(*(decimal_sum(name).alias(name) for name in measures))
    )
    daily = (
        with_distributor_names(totals_by_id, distributors)
        .groupBy("distributor", "sale_date")
        .agg(*sum_columns(*measures))
    )
    return daily.groupBy("distributor", _sale_year()).agg(
        F.sum("amount").alias("revenue"),
        F.sum("refunded").alias("refunded"),
        count_if(is_selling_day()).alias("active_days"),
    )


def _count_customers(sales: DataFrame, distributors: DataFrame) -> DataFrame:
    is_first_year = col("sale_year") == F.min("sale_year").over(
        Window.partitionBy(*ACCOUNT_KEYS)
    )
    accounts = (
        sales.select(*ACCOUNT_KEYS, _sale_year())
        .distinct()
        .withColumn("won", is_first_year)
    )
    customers = (
        with_distributor_names(accounts, distributors)
        .groupBy(*_SCORECARD_KEYS, "customer_id")
        .agg(bool_or("won").alias("won"))
    )
    return customers.groupBy(*_SCORECARD_KEYS).agg(
        count("*").alias("customers"), count_if("won").alias("new_customers")
    )


def _find_top_seller(sales: DataFrame, distributors: DataFrame) -> DataFrame:
    totals_by_id = sales.groupBy(*SELLER_KEYS, _sale_year()).agg(
        decimal_sum("amount").alias("amount")
    )
    sellers = (
        with_distributor_names(totals_by_id, distributors)
        .groupBy(*_SCORECARD_KEYS, "seller")
        .agg(F.sum("amount").alias("amount"))
    )
    # Ignore unnamed sellers here rather than filtering them earlier, so this branch can reuse the sales shuffle.
    sort_key = when(has_name("seller"), struct(-col("amount"), "seller", "amount"))
    return sellers.groupBy(*_SCORECARD_KEYS).agg(F.min(sort_key).alias("best"))
