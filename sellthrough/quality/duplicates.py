"""Reconcile raw sales with cleaned sales and report duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    ltrim,
    octet_length,
    struct,
    when,
)

from sellthrough.functions.columns import sum_if
from sellthrough.functions.money import to_decimal, decimal_sum
from sellthrough.operators.cleaning import has_keys, normalize_sales, valid_sales
from sellthrough.schemas import SALE_COLUMNS
from sellthrough.sources.dataset import Dataset


def cleaning_reconciliation(raw_sales: DataFrame) -> DataFrame:
    """Count rows kept and rows dropped (invalid date, missing ID or duplicate) per distributor ID, including null."""
    sale_counts = (
        normalize_sales(
            raw_sales.withColumn("day_first", col("sale_date").contains("/"))
        )
        .groupBy(*SALE_COLUMNS)
        .agg(count("*").alias("copies"), count_if("day_first").alias("day_first"))
    )
    has_date = col("sale_date").isNotNull()
    is_valid = has_keys()
    return sale_counts.groupBy("distributor_id").agg(
        F.sum("copies").alias("raw_rows"),
        sum_if(~has_date, "copies").alias("bad_date_rows"),
        sum_if(has_date & ~is_valid, "copies").alias("missing_id_rows"),
        sum_if(is_valid, col("copies") - 1).alias("duplicate_rows"),
        count_if(is_valid).alias("kept_rows"),
        sum_if(has_date, "day_first").alias("day_first_rows"),
        decimal_sum(to_decimal("amount") * col("copies"))
        .cast("double")
        .alias("raw_amount"),
        decimal_sum(when(is_valid, col("amount"))).cast("double").alias("kept_amount"),
    )


def find_duplicate_sales(raw_sales: DataFrame) -> DataFrame:
    """Return duplicated sales with their occurrence count (``copies``) and number of distinct raw formats.

    There is no transaction ID, so some of the duplicates that cleaning removes may be legitimate sales.
    """
    # Duplicates can differ only in date format and padding, so three small values identify each raw format.
    raw_format = struct(
        col("sale_date").contains("/"),
        octet_length("seller"),
        octet_length(ltrim("seller")),
    )
    return (
        valid_sales(raw_sales.withColumn("form", raw_format))
        .groupBy(*SALE_COLUMNS)
        .agg(count("*").alias("copies"), count_distinct("form").alias("raw_forms"))
        .filter(col("copies") > 1)
    )


def run_cleaning_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each distributor's raw sales rows into invalid, duplicate and kept counts."""
    return cleaning_reconciliation(Dataset(spark, data_dir).raw_sales)


def run_duplicate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales that were reported more than once."""
    return find_duplicate_sales(Dataset(spark, data_dir).raw_sales)
