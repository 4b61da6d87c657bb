"""Ingest the raw CSV files into the sales and distributors tables."""

from pyspark.sql import DataFrame, SparkSession

from sellthrough.operators.cleaning import clean_distributors, clean_sales
from sellthrough.schemas import DISTRIBUTORS_CSV_SCHEMA, SALES_CSV_SCHEMA
from sellthrough.sources.csv_files import read_csv
from sellthrough.sources.dataset import DISTRIBUTORS_TABLE, SALES_TABLE, Dataset
from sellthrough.sources.line_archive import restore_files
from sellthrough.sources.stores import ParquetStore, TableStore
from sellthrough.workspace import new_folder, scratch_folder, short_lived_results


def ingest_sales(csv_path: str, tables: TableStore) -> None:
    """Overwrite the sales table with the cleaned rows from ``csv_path``. Malformed lines do not fail the job."""
    tables.save(
        SALES_TABLE,
        clean_sales(read_csv(tables.spark, csv_path, SALES_CSV_SCHEMA)),
        "overwrite",
    )


def ingest_distributors(csv_path: str, tables: TableStore) -> None:
    """Overwrite the distributors table with the cleaned (ID, name) pairs from ``csv_path``."""
    distributors = clean_distributors(
        read_csv(tables.spark, csv_path, DISTRIBUTORS_CSV_SCHEMA)
    )
    tables.save(DISTRIBUTORS_TABLE, distributors, "overwrite")


def restore_sales_files(data: Dataset) -> str:
    """Restore a dataset's archived sales files to a scratch folder and return its path."""
    return restore_files(data.sales_lines, scratch_folder(data.spark), SALES_CSV_SCHEMA)


def restore_distributor_files(data: Dataset) -> str:
    """Restore a dataset's archived distributors file to a scratch folder and return its path."""
    return restore_files(
        data.distributor_lines, scratch_folder(data.spark), DISTRIBUTORS_CSV_SCHEMA
    )


def run_csv_scan_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every data line of the sales files with the declared schema. Unparseable fields become null."""
    return read_csv(
        spark, restore_sales_files(Dataset(spark, data_dir)), SALES_CSV_SCHEMA
    )


def run_ingest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the sales files and return the cleaned sales table."""
    tables = ParquetStore(spark, new_folder(spark, "warehouse"))
    with short_lived_results(spark):
        ingest_sales(restore_sales_files(Dataset(spark, data_dir)), tables)
    return tables.read(SALES_TABLE)


def run_ingest_distributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the distributors file and return the cleaned distributors table."""
    tables = ParquetStore(spark, new_folder(spark, "warehouse"))
    with short_lived_results(spark):
        ingest_distributors(restore_distributor_files(Dataset(spark, data_dir)), tables)
    return tables.read(DISTRIBUTORS_TABLE)
