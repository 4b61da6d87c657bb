"""Quarantine sales lines that ingestion rejects or only partially parses, so that they can be repaired."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_overlap, col, concat_ws, lit, split, when
from pyspark.sql.types import StructType

from sellthrough.functions.dates import parse_date
from sellthrough.functions.fields import parse_field
from sellthrough.schemas import ACCOUNT_KEYS, SALES_CSV_SCHEMA
from sellthrough.sources.dataset import Dataset
from sellthrough.sources.line_archive import split_fields
from sellthrough.sources.stores import ParquetStore, TableStore
from sellthrough.workspace import new_folder

QUARANTINE_TABLE = "sales_quarantine"
FATAL_PROBLEMS = ["date", *ACCOUNT_KEYS]


def find_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return invalid archived sales lines with their ``problems`` and whether ingestion ``rejected`` them."""
    is_null = {
        f.name: parse_field(col(f.name), f.dataType).isNull()
        for f in StructType.fromDDL(SALES_CSV_SCHEMA)
    }
    checks = {
        "field_count": col("wrong_width"),
        "date": parse_date("sale_date").isNull(),
        **{name: is_null[name] for name in ACCOUNT_KEYS},
        **{
            name: is_null[name] & col(name).isNotNull()
            for name in ("quantity", "amount")
        },
    }
    failed_checks = concat_ws(
        ",", *(when(failed, name) for name, failed in checks.items())
    )
    is_rejected = arrays_overlap(split("problems", ","), lit(FATAL_PROBLEMS))
    return (
        split_fields(lines, SALES_CSV_SCHEMA)
        .withColumn("problems", failed_checks)
        .filter(col("problems") != "")
        .select(*lines.columns, "problems", is_rejected.alias("rejected"))
    )


def quarantine(lines: DataFrame, tables: TableStore) -> None:
    """Overwrite the quarantine table with the result of `find_invalid_lines`."""
    tables.save(QUARANTINE_TABLE, find_invalid_lines(lines), "overwrite")


def run_csv_reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine each invalid sales line with its source location and failed checks, and read the table back."""
    tables = ParquetStore(spark, new_folder(spark, "warehouse"))
    quarantine(Dataset(spark, data_dir).sales_lines, tables)
    return tables.read(QUARANTINE_TABLE)
