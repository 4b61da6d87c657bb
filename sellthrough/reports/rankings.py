"""Rank sellers by revenue. A seller who works for multiple distributors is ranked separately for each."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    desc_nulls_last,
    inline,
    lit,
    month,
    quarter,
    struct,
    year,
)

from sellthrough.functions.dates import month_label, month_start
from sellthrough.functions.money import as_double, round_to_cents, decimal_sum_or_null
from sellthrough.operators.joins import with_distributor_names
from sellthrough.operators.ordering import top_n
from sellthrough.schemas import SELLER_KEYS
from sellthrough.sources.dataset import Dataset

TOP_TEN = 10
PERIOD_FUNCTIONS = {"month": month, "quarter": quarter, "year": year}
GRAINS = tuple(PERIOD_FUNCTIONS)


def ranking_order(
    distributor_col: str = "distributor", revenue_col: str = "revenue"
) -> list[Column]:
    """Return the sort order: revenue descending with nulls last, then seller and distributor ascending."""
    return [
        desc_nulls_last(revenue_col),
        asc_nulls_first("seller"),
        asc_nulls_first(distributor_col),
    ]


def seller_months(sales: DataFrame) -> DataFrame:
    """Sum the exact, unrounded ``amount`` per distributor ID, seller and month. All rankings roll up from this."""
    return sales.groupBy(month_start(), *SELLER_KEYS).agg(
        decimal_sum_or_null("amount").alias("amount")
    )


def period_revenue(
    sales: DataFrame,
    distributors: DataFrame,
    grains: Sequence[str] = GRAINS,
    by_year: bool = False,
) -> DataFrame:
    """Return decimal revenue, rounded to cents, per grain, period, distributor name and seller.

    Months (1-12) and quarters (1-4) are aggregated across years unless ``by_year`` adds ``sale_year`` to the
    grouping keys. All grains are computed in a single pass over the sales.
    """
    periods = (
        struct(
            lit(grain).alias("grain"), PERIOD_FUNCTIONS[grain]("month").alias("period")
        )
        for grain in grains
    )
    return (
        with_distributor_names(seller_months(sales), distributors)
        .select("*", year("month").alias("sale_year"), inline(array(*periods)))
        .groupBy(*_period_keys(by_year), "distributor", "seller")
        .agg(round_to_cents(F.sum("amount")).alias("revenue"))
    )


def top_sellers(
    sales: DataFrame,
    distributors: DataFrame,
    grains: Sequence[str] = GRAINS,
    n: int = TOP_TEN,
    by_year: bool = False,
    per_distributor: bool = False,
) -> DataFrame:
    """Return the top ``n`` sellers for each period in `period_revenue`, overall or per distributor."""
    period_keys = _period_keys(by_year)
    partition_keys = [*period_keys, "distributor"] if per_distributor else period_keys
    ranked = top_n(
        period_revenue(sales, distributors, grains, by_year),
        partition_keys,
        ranking_order(),
        n,
    )
    return ranked.select(
        *period_keys, "rank", "distributor", "seller", as_double("revenue")
    )


def top_sellers_by_month(
    monthly_totals: DataFrame,
    distributors: DataFrame,
    n: int = TOP_TEN,
    per_distributor: bool = False,
) -> DataFrame:
    """Return the top ``n`` sellers for each calendar month in `seller_months`, labelled with ``year_month``."""
    grouped = with_distributor_names(monthly_totals, distributors).groupBy(
        "month", "distributor", "seller"
    )
    partition_keys = ["month", "distributor"] if per_distributor else ["month"]
    ranked = top_n(
        grouped.agg(round_to_cents(F.sum("amount")).alias("revenue")),
        partition_keys,
        ranking_order(),
        n,
    )
    return ranked.select(
        month_label(), "rank", "distributor", "seller", as_double("revenue")
    )


def run_period_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every seller's revenue per month, quarter and year, before ranking and top-N filtering."""
    dataset = Dataset(spark, data_dir)
    return period_revenue(dataset.sales, dataset.distributors).withColumn(
        "revenue", as_double("revenue")
    )


def run_top_sellers_per_distributor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sellers per distributor and calendar month."""
    dataset = Dataset(spark, data_dir)
    ranked = top_sellers_by_month(
        seller_months(dataset.sales), dataset.distributors, per_distributor=True
    )
    return ranked.select("distributor", "year_month", "rank", "seller", "revenue")


def _period_keys(by_year: bool) -> list[str]:
    return ["grain", "sale_year", "period"] if by_year else ["grain", "period"]
