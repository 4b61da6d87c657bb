"""Compaction of the small files that daily loads add to the sales table."""

from collections.abc import Sized

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    map_from_arrays,
    to_date,
    unix_date,
)

from sellthrough.functions.dates import month_label, month_key, month_start
from sellthrough.functions.money import as_double, decimal_sum
from sellthrough.operators.cleaning import valid_sales
from sellthrough.operators.joins import full_outer_join_summaries
from sellthrough.schemas import SALE_COLUMNS, SALES_SCHEMA
from sellthrough.sources.compaction import (
    TARGET_BYTES,
    compact_files,
    files_by_partition,
    is_small_file,
)
from sellthrough.sources.dataset import Dataset
from sellthrough.sources.partitioned import (
    PartitionedTable,
    month_partitioned_table,
    lot_of,
)
from sellthrough.workspace import materialize, new_folder

_HISTORY_LOAD = -(2**31)


def assign_daily_loads(history: DataFrame, messages: DataFrame) -> DataFrame:
    """Deduplicate sales and tag each with its earliest ``load``: the historical load, or the day first received."""
    history_sales = history.select(*SALE_COLUMNS, lit(_HISTORY_LOAD).alias("load"))
    feed_sales = messages.select(
        *SALE_COLUMNS, unix_date(to_date("received_at")).alias("load")
    )
    return (
        history_sales.unionByName(feed_sales)
        .groupBy(*SALE_COLUMNS)
        .agg(F.min("load").alias("load"))
    )


def store_and_compact(
    loads: DataFrame, table: PartitionedTable, target_bytes: int = TARGET_BYTES
) -> DataFrame:
    """Write each load from `assign_daily_loads` to separate files, compact, and return monthly file and sales metrics."""
    existing_files = files_by_partition(table.spark, table.recover().path)
    table.append(loads, apart_by=col("load"))
    files_before = files_by_partition(table.spark, table.path)
    added_files = {
        month: files_before[month].keys() - existing_files.get(month, {}).keys()
        for month in files_before
    }
    compact_files(table.spark, table.path, target_bytes)
    files_after = files_by_partition(table.spark, table.path)
    small_file_sizes = {
        month: [
            size
            for size in files_after[month].values()
            if is_small_file(size, target_bytes)
        ]
        for month in files_after
    }

    load_counts = _count_loads(loads.sparkSession, added_files)
    sales_metrics = (
        table.read()
        .groupBy(month_start())
        .agg(
            count("*").alias("sale_rows"),
            count_distinct("customer_id").alias("customers"),
            decimal_sum("amount").alias("revenue"),
        )
    )
    report = full_outer_join_summaries(["month"], load_counts, sales_metrics).select(
        month_label(),
        "loads",
        _month_file_count(files_before).alias("files_before"),
        _month_file_count(files_after).alias("files_after"),
        _month_file_count(small_file_sizes).alias("small_files_after"),
        "sale_rows",
        "customers",
        as_double("revenue"),
    )
    return materialize(report)


def run_compact_sales_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history and each day's new sales as separate files, compact them, and return a monthly report."""
    dataset = Dataset(spark, data_dir)
    table = month_partitioned_table(
        spark, new_folder(spark, "daily-sales"), SALES_SCHEMA
    )
    return store_and_compact(
        assign_daily_loads(dataset.valid_sales, valid_sales(dataset.feed)), table
    )


def _count_loads(spark: SparkSession, files_by_month: dict[int, set[str]]) -> DataFrame:
    """Count ``loads`` per ``month`` without opening any files, since each holds one load and is named after it."""
    loads_by_month = {
        month: set(map(lot_of, filenames)) - {None}
        for month, filenames in files_by_month.items()
        if filenames
    }
    month_starts = lit(
        [f"{month // 100:04}-{month % 100:02}-01" for month in loads_by_month]
    ).cast("array<date>")
    return (
        spark.tvf.explode(month_starts)
        .toDF("month")
        .withColumn("loads", _month_file_count(loads_by_month))
    )


def _month_file_count(files_by_month: dict[int, Sized]) -> Column:
    counts = map_from_arrays(
        lit([0, *files_by_month]), lit([0, *map(len, files_by_month.values())])
    )
    return counts[month_key("month")].cast("long")
