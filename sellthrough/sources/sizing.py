"""Partition tuning that keeps task size bounded as the input grows."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from sellthrough.functions.columns import integer_divide
from sellthrough.operators.joins import get_conf_bytes, estimate_size_bytes

# A sale takes about 9 bytes on disk, 40 in a shuffle and 150 in the deduplication hash table.
INPUT_BYTES_PER_TASK = 16 * 1024 * 1024
SHUFFLE_BYTES_PER_TASK = 64 * 1024 * 1024
ROWS_PER_TASK = 2_000_000
BLOCKS_PER_TASK = 256

_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_ADVISORY_PARTITION_BYTES_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def sized_session(
    spark: SparkSession, input_bytes: int, input_rows: int = 0
) -> SparkSession:
    """Return ``spark`` if it splits this input into small enough tasks, otherwise a clone tuned to do so.

    Spark sizes tasks by compressed bytes or a fixed count, but deduplication holds all of a task's rows in memory
    on both sides of the shuffle. Unlike a repartition, tuning the config preserves map-side deduplication and lets
    the optimizer skip the step where duplicates do not affect the result. Finer-grained settings are preserved.
    """
    fractional_tasks = max(
        input_bytes / INPUT_BYTES_PER_TASK, input_rows / ROWS_PER_TASK
    )
    num_tasks = math.ceil(fractional_tasks)
    shuffle_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
    if num_tasks <= min(shuffle_partitions, spark.sparkContext.defaultParallelism):
        return spark
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    session.conf.set(_SHUFFLE_PARTITIONS_KEY, max(shuffle_partitions, num_tasks))
    session.conf.set(
        _MAX_PARTITION_BYTES_KEY,
        min(
            get_conf_bytes(spark, _MAX_PARTITION_BYTES_KEY),
            math.ceil(input_bytes / fractional_tasks),
        ),
    )
    session.conf.set(
        _ADVISORY_PARTITION_BYTES_KEY,
        min(
            get_conf_bytes(spark, _ADVISORY_PARTITION_BYTES_KEY), SHUFFLE_BYTES_PER_TASK
        ),
    )
    return session


def session_for_scan(scan_df: DataFrame) -> SparkSession:
    """Return the `sized_session` for a Parquet scan. Row count matters too, as files may be highly compressed."""
    return sized_session(
        scan_df.sparkSession,
        estimate_size_bytes(scan_df),
        scan_df.count() if _is_large(scan_df) else 0,
    )


def split_row_groups(scan_df: DataFrame) -> DataFrame:
    """Repartition a Parquet scan in its `sized_session` if any task would read more than twice `ROWS_PER_TASK`.

    No Spark setting splits a row group, and one group may hold an entire table. Hashing blocks of rows by file
    position needs no sort, is deterministic across task retries and spreads out large groups of duplicates.
    """
    if not _is_large(scan_df) or _max_rows_per_task(scan_df) <= 2 * ROWS_PER_TASK:
        return scan_df
    block_index = integer_divide(
        col("_metadata.row_index"), math.ceil(ROWS_PER_TASK / BLOCKS_PER_TASK)
    )
    hashed_df = scan_df.withColumn(
        "_block", xxhash64("_metadata.file_path", block_index)
    )
    return hashed_df.repartition(
        int(scan_df.sparkSession.conf.get(_SHUFFLE_PARTITIONS_KEY)), "_block"
    ).drop("_block")


def _is_large(scan_df: DataFrame) -> bool:
    return estimate_size_bytes(scan_df) > INPUT_BYTES_PER_TASK


def _max_rows_per_task(scan_df: DataFrame) -> int:
    """Return the row count of the largest partition. No columns are needed, so only Parquet footers are read."""
    return (
        scan_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        or 0
    )
