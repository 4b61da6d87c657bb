"""Store sales with source file lineage, so that a faulty upload can be withdrawn."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, pmod

from sellthrough.functions.dates import month_key
from sellthrough.functions.money import as_double, decimal_sum
from sellthrough.operators.cleaning import valid_sales
from sellthrough.operators.joins import (
    null_safe_semi_join,
    full_outer_join_summaries,
    null_safe_anti_join,
)
from sellthrough.reports.new_customers import first_purchase_dates
from sellthrough.schemas import (
    ACCOUNT_KEYS,
    CLEAN_SALES_CSV_SCHEMA,
    SALE_COLUMNS,
    SALES_CSV_SCHEMA,
)
from sellthrough.sources.csv_files import cast_to_schema
from sellthrough.sources.dataset import Dataset
from sellthrough.sources.keyed import KeyedTable
from sellthrough.sources.line_archive import split_fields
from sellthrough.sources.partitioned import PARTITION_COLUMN, PartitionedTable
from sellthrough.workspace import (
    run_concurrently,
    materialize,
    new_folder,
    short_lived_results,
)

FILE_BUCKETS = 1024


class UploadLedger:
    """Deduplicated sales, each assigned to its lowest source ``file_id``, and each account's first purchase date.

    ``shared`` lists every source file of the sales that appear in multiple files. It and ``sales`` are partitioned
    by a hash of ``file_id``, so a withdrawal rewrites one partition of each, however many months the file spans.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        sales_schema = f"{CLEAN_SALES_CSV_SCHEMA}, file_id string"
        bucket = _bucket(col("file_id"))
        self.sales = PartitionedTable(spark, f"{folder}/sales", sales_schema, bucket)
        self.shared = PartitionedTable(
            spark, f"{folder}/shared_sales", sales_schema, bucket
        )
        account_schema = "distributor_id int, customer_id int, first_date date"
        self.firsts = KeyedTable(
            spark,
            f"{folder}/first_purchases",
            account_schema,
            ACCOUNT_KEYS,
            month_key("first_date"),
        )

    def store(self, lines: DataFrame) -> None:
        """Overwrite all tables from the numbered lines of the sales files."""
        fields = split_fields(lines, SALES_CSV_SCHEMA).select(
            col("file_id").cast("string"), *SALE_COLUMNS
        )
        with short_lived_results(self.spark):
            valid_rows = materialize(
                valid_sales(cast_to_schema(fields, SALES_CSV_SCHEMA))
            )
            file_id_aggs = (
                F.min("file_id").alias("file_id"),
                F.max("file_id").alias("last_file_id"),
            )
            sales = materialize(valid_rows.groupBy(*SALE_COLUMNS).agg(*file_id_aggs))
            shared_sales = materialize(
                sales.filter(col("file_id") != col("last_file_id"))
            )
            run_concurrently(
                self.spark,
                partial(self.sales.overwrite, sales),
                partial(
                    self.shared.overwrite,
                    null_safe_semi_join(
                        valid_rows, shared_sales, SALE_COLUMNS
                    ).distinct(),
                ),
                partial(self.firsts.overwrite, first_purchase_dates(sales)),
            )

    def withdraw(self, file_id: int | str) -> None:
        """Remove a file's contribution from all tables. Idempotent: a retry completes a partial run or is a no-op."""
        in_file = col("file_id") == str(file_id)
        in_bucket = col(PARTITION_COLUMN) == _bucket(lit(str(file_id)))
        with short_lived_results(self.spark):
            self.shared.remove(self.shared.recover().read(in_bucket).filter(in_file))
            file_sales = materialize(
                self.sales.recover().read(in_bucket).filter(in_file)
            )
            if file_sales.isEmpty():
                return
            other_sources = null_safe_semi_join(
                self.shared.read(), file_sales, SALE_COLUMNS
            ).groupBy(*SALE_COLUMNS)
            reassigned_sales = materialize(
                other_sources.agg(F.min("file_id").alias("file_id"))
            )
            remaining_sales = (
                self.sales.read().filter(~in_file).unionByName(reassigned_sales)
            )
            # Update the sales table last: while it still has rows for this file, a retry repeats the correction.
            self._correct_firsts(
                null_safe_anti_join(file_sales, reassigned_sales, SALE_COLUMNS),
                remaining_sales,
            )
            self.sales.replace_rows(file_sales, reassigned_sales)

    def _correct_firsts(
        self, deleted_sales: DataFrame, remaining_sales: DataFrame
    ) -> None:
        """Recompute the first purchase date of accounts that have a deleted sale on that date."""
        deleted_keys = deleted_sales.select(
            *ACCOUNT_KEYS, col("sale_date").alias("first_date")
        )
        affected = materialize(
            null_safe_semi_join(
                self.firsts.recover().read(), deleted_keys, deleted_keys.columns
            )
        )
        corrected = first_purchase_dates(
            null_safe_semi_join(remaining_sales, affected, ACCOUNT_KEYS)
        )
        self.firsts.upsert(corrected, self.firsts.next_version(), removed=affected)


def run_withdraw_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all sales files, withdraw the largest twice, and summarize removed and remaining sales per account."""
    lines = Dataset(spark, data_dir).sales_lines
    ledger = UploadLedger(spark, new_folder(spark, "uploads"))
    ledger.store(lines)
    counts = (
        ledger.sales.read()
        .groupBy(*ACCOUNT_KEYS)
        .agg(count("*").alias("previous_rows"))
    )
    dates = ledger.firsts.read().withColumnRenamed("first_date", "previous_date")
    before = materialize(full_outer_join_summaries(ACCOUNT_KEYS, counts, dates))
    for largest_file in (
        lines.groupBy("file_id").count().orderBy(desc("count"), "file_id").take(1) * 2
    ):
        ledger.withdraw(largest_file.file_id)

    after = (
        ledger.sales.read()
        .groupBy(*ACCOUNT_KEYS)
        .agg(count("*").alias("sale_rows"), decimal_sum("amount").alias("revenue"))
    )
    accounts = full_outer_join_summaries(
        ACCOUNT_KEYS, before, after, ledger.firsts.read()
    ).fillna(0, ["sale_rows", "revenue"])
    removed = (col("previous_rows") - col("sale_rows")).alias("removed_rows")
    return accounts.select(
        *ACCOUNT_KEYS,
        removed,
        "sale_rows",
        as_double("revenue"),
        "previous_date",
        "first_date",
    )


def _bucket(file_id: Column) -> Column:
    return pmod(F.hash(file_id), lit(FILE_BUCKETS))
