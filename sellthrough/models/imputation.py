"""Impute missing sale amounts, which revenue reports silently omit."""

import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, lit, ln, when

from sellthrough.functions.money import is_positive, safe_divide
from sellthrough.models.holdout import cutoff_date
from sellthrough.operators.joins import broadcast_if_small, lookup_join
from sellthrough.schemas import ACCOUNT_KEYS, SALE_COLUMNS
from sellthrough.sources.dataset import Dataset
from sellthrough.workspace import materialize

# Number of sales at which a distributor's or account's own prices have the same weight as the parent-level prior.
CODE_PRIOR_ROWS = 1
ACCOUNT_PRIOR_ROWS = 20


def impute_missing_amounts(sales: DataFrame, held_out_days: int = 90) -> DataFrame:
    """Return an ``estimate`` for sales with a quantity but no amount, and for held-out sales with a known amount.

    The estimate is the quantity times the account's typical unit price. For accounts with few sales, that price is
    shrunk toward the distributor's, which is in turn shrunk toward the network's. Prices are averaged in log space
    to limit the effect of outliers such as misplaced decimal points or tenders.
    """
    is_held_out = col("sale_date") > cutoff_date(sales, held_out_days)
    sales_with_quantity = sales.filter(is_positive("quantity"))
    training = sales_with_quantity.filter(is_positive("amount") & ~is_held_out).groupBy(
        *ACCOUNT_KEYS
    )
    account_stats = materialize(
        training.agg(
            F.count("*").alias("rows"),
            F.sum(ln("amount") - ln("quantity")).alias("logs"),
        )
    )
    distributor_stats = materialize(
        account_stats.groupBy("distributor_id").agg(
            F.sum("rows").alias("code_rows"), F.sum("logs").alias("code_logs")
        )
    )
    network_log_price = distributor_stats.agg(
        safe_divide(F.sum("code_logs"), F.sum("code_rows"))
    ).scalar()
    distributor_log_price = _shrunk_mean(
        "code_logs", "code_rows", network_log_price, CODE_PRIOR_ROWS
    )
    estimate = col("quantity") * exp(
        _shrunk_mean("logs", "rows", distributor_log_price, ACCOUNT_PRIOR_ROWS)
    )

    is_missing = col("amount").isNull()
    return (
        lookup_join(
            sales_with_quantity.filter(
                is_missing | (is_positive("amount") & is_held_out)
            ),
            distributor_stats,
            ["distributor_id"],
            "left",
        )
        .join(broadcast_if_small(account_stats), ACCOUNT_KEYS, "left")
        .select(
            *SALE_COLUMNS,
            when(is_missing, "missing").otherwise("test").alias("kind"),
            estimate.alias("estimate")
        )
        .replace(float("inf"), sys.float_info.max, "estimate")
    )


def run_impute_missing_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate missing sale amounts, plus the amounts of the last 90 days' sales for evaluation."""
    return impute_missing_amounts(Dataset(spark, data_dir).sales)


def _shrunk_mean(
    sum_column: str, count_column: str, prior: Column, prior_rows: int
) -> Column:
    total, count = (coalesce(name, lit(0)) for name in (sum_column, count_column))
    return (total + prior_rows * prior) / (count + prior_rows)
