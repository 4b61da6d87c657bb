"""Report per-file ingestion metrics and find rejected sales that can be recovered."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, trim

from sellthrough.functions.dates import parse_date
from sellthrough.functions.money import as_double, decimal_sum
from sellthrough.operators.cleaning import (
    clean_sales,
    has_keys,
    normalize_sales,
    valid_sales,
)
from sellthrough.operators.joins import full_outer_join_summaries, unseen
from sellthrough.schemas import SALE_COLUMNS, SALES_CSV_SCHEMA
from sellthrough.sources.csv_files import cast_to_schema
from sellthrough.sources.dataset import Dataset
from sellthrough.sources.line_archive import split_fields
from sellthrough.workspace import materialize

# Nonstandard but unambiguous date formats that distributors send by mistake.
FALLBACK_DATE_FORMATS = (
    "yyyy-M-d[ HH:mm:ss]",
    "d/M/yyyy[ HH:mm:ss]",
    "d/M/yy",
    "d.M.yyyy",
)


def upload_report(lines: DataFrame) -> DataFrame:
    """Count the rejected lines, duplicate lines and new sales in each archived sales file.

    A sale counts as new in the lowest ``file_id`` that contains it, so a re-uploaded file adds no new sales.
    """
    parsed = normalize_sales(
        cast_to_schema(
            split_fields(lines, SALES_CSV_SCHEMA).select("file_id", *SALE_COLUMNS),
            SALES_CSV_SCHEMA,
        )
    )
    line_stats = parsed.groupBy("file_id").agg(
        count("*").alias("data_lines"),
        count_if(~has_keys()).alias("rejected_lines"),
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
    )
    unique_sales = (
        parsed.filter(has_keys())
        .groupBy(*SALE_COLUMNS)
        .agg(F.min("file_id").alias("file_id"))
    )
    new_sale_stats = unique_sales.groupBy("file_id").agg(
        count("*").alias("new_sales"), decimal_sum("amount").alias("new_amount")
    )
    file_stats = full_outer_join_summaries(
        ["file_id"], line_stats, new_sale_stats
    ).fillna(0)
    return file_stats.select(
        "file_id",
        "data_lines",
        "rejected_lines",
        (col("data_lines") - col("rejected_lines") - col("new_sales")).alias(
            "repeated_lines"
        ),
        "new_sales",
        as_double("new_amount"),
        "first_date",
        "last_date",
    )


def find_recoverable_sales(
    raw_sales: DataFrame, date_formats: Sequence[str] = FALLBACK_DATE_FORMATS
) -> DataFrame:
    """Clean and return sales rejected only because the date is space-padded or in one of ``date_formats``.

    Sales also reported with a valid date are excluded, so the result can be appended to the clean sales.
    """
    rejected = raw_sales.filter(parse_date("sale_date").isNull()).withColumn(
        "sale_date", trim("sale_date")
    )
    return unseen(
        materialize(clean_sales(rejected, date_formats)),
        valid_sales(raw_sales),
        SALE_COLUMNS,
    )


def run_upload_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion metrics per sales file to identify broken exports and duplicate uploads."""
    return upload_report(Dataset(spark, data_dir).sales_lines)


def run_recoverable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales excluded from all reports only because of a nonstandard date format."""
    return find_recoverable_sales(Dataset(spark, data_dir).raw_sales)
