"""Build the clean and enriched sales tables that all reports depend on."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import dayofmonth, month, quarter, year

from sellthrough.functions.dates import month_label, days_in_month, month_start
from sellthrough.operators.cleaning import SALE_KEYS, clean_sales, deduplicate
from sellthrough.operators.joins import with_distributor_names
from sellthrough.schemas import SALE_COLUMNS
from sellthrough.sources.dataset import Dataset
from sellthrough.workspace import new_folder


def enrich_sales(sales: DataFrame, distributors: DataFrame) -> DataFrame:
    """Add distributor names and calendar columns, with one row per matching name or a null name if unmatched."""
    return with_distributor_names(sales, distributors).select(
        *SALE_COLUMNS,
        "distributor",
        year("sale_date").alias("sale_year"),
        quarter("sale_date").alias("sale_quarter"),
        month("sale_date").alias("sale_month"),
        dayofmonth("sale_date").alias("sale_day"),
        month_label("sale_date"),
        month_start().alias("month_start"),
        days_in_month("sale_date").alias("total_days"),
    )


def write_partitioned_by_month(enriched: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with Parquet partitioned by year and month, and read the result back."""
    partition_cols = ["sale_year", "sale_month"]
    writer = enriched.hint("rebalance", *partition_cols).write.option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(path, mode="overwrite", partitionBy=partition_cols)
    return (
        enriched.sparkSession.read.schema(enriched.schema)
        .parquet(path)
        .select(*enriched.columns)
    )


def run_clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the sales history: parse dates, trim seller names, drop rows with missing keys and deduplicate."""
    return clean_sales(Dataset(spark, data_dir).raw_sales)


def run_deduplicate_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep one complete row per distributor, customer and date, with the original row count for that key."""
    return deduplicate(Dataset(spark, data_dir).sales, SALE_KEYS)


def run_enriched_sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enriched sales partitioned by month, and read them back."""
    dataset = Dataset(spark, data_dir)
    return write_partitioned_by_month(
        enrich_sales(dataset.sales, dataset.distributors),
        new_folder(spark, "enriched-sales"),
    )
