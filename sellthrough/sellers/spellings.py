"""Detect likely duplicate seller names, which split one person's revenue in the rankings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct

from sellthrough.functions.money import as_double, decimal_sum
from sellthrough.functions.text import normalize_name, has_name
from sellthrough.operators.similarity import one_edit_pairs
from sellthrough.schemas import SELLER_KEYS
from sellthrough.sources.dataset import Dataset


def find_seller_spelling_variants(sales: DataFrame) -> DataFrame:
    """Find seller names within a distributor ID that differ only in case, accents or whitespace.

    ``stray_revenue`` is the revenue recorded under spellings other than the most frequent one.
    """
    spellings = (
        sales.filter(has_name("seller"))
        .groupBy(*SELLER_KEYS)
        .agg(count("*").alias("rows"), decimal_sum("amount").alias("revenue"))
        .withColumn("folded", normalize_name("seller"))
    )
    variant_groups = spellings.groupBy("distributor_id", "folded").agg(
        count_if(col("folded") != "").alias("spellings"),
        F.min(struct(-col("rows"), "seller", "revenue")).alias("main"),
        F.sum("revenue").alias("revenue"),
    )
    return variant_groups.filter(col("spellings") > 1).select(
        "distributor_id",
        "folded",
        "spellings",
        col("main.seller").alias("main_spelling"),
        as_double("revenue"),
        (col("revenue") - col("main.revenue")).cast("double").alias("stray_revenue"),
    )


def find_seller_typo_pairs(sales: DataFrame) -> DataFrame:
    """Find all seller name pairs at edit distance 1 within a distributor ID, with each name's sale count."""
    name_counts = (
        sales.filter(has_name("seller"))
        .groupBy(*SELLER_KEYS)
        .agg(count("*").alias("rows"))
    )
    return one_edit_pairs(name_counts, ["distributor_id"], "seller")


def run_seller_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sellers whose revenue is split across spellings that differ only in case, accents or whitespace."""
    return find_seller_spelling_variants(Dataset(spark, data_dir).sales)


def run_seller_typo_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seller name pairs at edit distance 1 within each distributor."""
    return find_seller_typo_pairs(Dataset(spark, data_dir).sales)
