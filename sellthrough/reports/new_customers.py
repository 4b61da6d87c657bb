"""First purchases per customer and distributor. Every row counts as a purchase, including refunds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count,
    lit,
    min_by,
    struct,
    when,
)

from sellthrough.functions.dates import month_label, month_start
from sellthrough.functions.money import as_double, decimal_sum
from sellthrough.functions.text import has_name
from sellthrough.operators.joins import with_distributor_names
from sellthrough.operators.pivot import presence_pivot
from sellthrough.schemas import ACCOUNT_KEYS
from sellthrough.sources.dataset import Dataset

MATRIX_KEYS = ["distributor", "customer_id"]


def first_purchase_dates(sales: DataFrame) -> DataFrame:
    """Return each account's earliest sale date as ``first_date``. Duplicates in ``sales`` have no effect."""
    return sales.groupBy(*ACCOUNT_KEYS).agg(F.min("sale_date").alias("first_date"))


def new_customer_matrix(
    sales: DataFrame, distributors: DataFrame, months: Sequence[str] | None = None
) -> DataFrame:
    """Pivot to one row per distributor name and customer, flagging each first-purchase month with a 1.

    First purchases are computed per distributor ID, so a name with several IDs can have several flags per row.
    The pivot columns are ``months``, defaulting to all months with a new customer. Duplicates in ``sales``
    have no effect.
    """
    first_months = with_distributor_names(
        first_purchase_dates(sales), distributors
    ).select(*MATRIX_KEYS, month_label("first_date"))
    return presence_pivot(first_months, MATRIX_KEYS, "year_month", months)


def month_columns(matrix: DataFrame) -> list[str]:
    """Return the matrix's month column names in schema order."""
    return [name for name in matrix.columns if name not in MATRIX_KEYS]


def collapse_month_columns(matrix: DataFrame) -> DataFrame:
    """Collapse the month columns into a fixed schema: a string of 0/1 flags and the comma-separated flagged months."""
    months = month_columns(matrix)
    flagged_months = F.filter(
        lit(months).cast("array<string>"), lambda _, index: col("cells")[index] == 1
    )
    return matrix.select(
        *MATRIX_KEYS, array(*months).cast("array<int>").alias("cells")
    ).select(
        *MATRIX_KEYS,
        array_join(col("cells").cast("array<string>"), "").alias("flags"),
        array_join(flagged_months, ",").alias("new_months"),
    )


def first_purchases(sales: DataFrame) -> DataFrame:
    """Return each account's first purchase date and seller, with that calendar month's row count and amount.

    Ties on the first day go to the seller name that sorts first. Rows without a seller name are never credited.
    """
    has_seller = has_name("seller")
    sort_key = struct(
        "sale_date",
        (~has_seller).alias("unnamed"),
        when(has_seller, col("seller")).alias("seller"),
    )
    monthly_stats = sales.groupBy(*ACCOUNT_KEYS, month_start()).agg(
        F.min(sort_key).alias("opening"),
        count("*").alias("first_month_rows"),
        decimal_sum("amount").alias("first_month_amount"),
    )
    metrics = struct("opening", "first_month_rows", "first_month_amount")
    first_month = (
        monthly_stats.groupBy(*ACCOUNT_KEYS)
        .agg(min_by(metrics, "month").alias("first"))
        .select(*ACCOUNT_KEYS, "first.*")
    )
    return first_month.select(
        *ACCOUNT_KEYS,
        col("opening.sale_date").alias("first_date"),
        month_label("opening.sale_date").alias("first_month"),
        "opening.seller",
        "first_month_rows",
        as_double("first_month_amount"),
    )


def run_first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first purchase date, seller and first-month totals per customer and distributor."""
    return first_purchases(Dataset(spark, data_dir).sales)
