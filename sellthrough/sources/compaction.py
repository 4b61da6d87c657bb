"""Compact the small files that repeated loads leave in a partitioned table."""

import math
from collections import defaultdict

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, map_from_arrays, pmod

from sellthrough.sources import files
from sellthrough.sources.exchange import Exchange
from sellthrough.sources.partitioned import PARTITION_COLUMN

TARGET_BYTES = 128 * 1024 * 1024


def is_small_file(size_bytes: int, target_bytes: int = TARGET_BYTES) -> bool:
    """Check whether a file is smaller than a quarter of the target size."""
    return 4 * size_bytes < target_bytes


def files_by_partition(spark: SparkSession, path: str) -> dict[int, dict[str, int]]:
    """Map each partition of a `PartitionedTable` to its data file names and sizes."""
    partitions = defaultdict(dict)
    for name, size in files.list_data_files(spark, path).items():
        partitions[int(name.partition("/")[0].removeprefix(f"{PARTITION_COLUMN}="))][
            name
        ] = size
    return dict(partitions)


def compact_files(
    spark: SparkSession, path: str, target_bytes: int = TARGET_BYTES
) -> None:
    """Compact the table at ``path`` to at most one small file per partition, preserving all rows.

    Only small files are rewritten, sorted by the first column. Merging reduces their total size, so multiple
    passes may be needed.
    """
    exchange = Exchange(spark, path)
    exchange.recover()
    while True:
        retained_files, bucket_counts = [], {}
        for partition, file_sizes in files_by_partition(spark, path).items():
            small_files = {
                name: size
                for name, size in file_sizes.items()
                if is_small_file(size, target_bytes)
            }
            if len(small_files) > 1:
                retained_files += file_sizes.keys() - small_files.keys()
                bucket_counts[partition] = math.ceil(
                    sum(small_files.values()) / target_bytes
                )
        if not bucket_counts:
            return
        table = spark.read.parquet(path)
        df = table.filter(
            col(PARTITION_COLUMN).isin(list(bucket_counts))
            & (4 * col("_metadata.file_size") < target_bytes)
        )
        bucket_count_map = map_from_arrays(
            lit(list(bucket_counts)), lit(list(bucket_counts.values()))
        )
        df = df.withColumn(
            "lot", pmod(F.hash(*table.columns), bucket_count_map[col(PARTITION_COLUMN)])
        )
        df = df.repartition(sum(bucket_counts.values()), PARTITION_COLUMN, "lot")
        writer = df.sortWithinPartitions(
            PARTITION_COLUMN, "lot", table.columns[0]
        ).write.option("maxRecordsPerFile", 0)
        partition_dirs = [
            f"{PARTITION_COLUMN}={partition}" for partition in bucket_counts
        ]
        exchange.commit(
            writer.partitionBy(PARTITION_COLUMN, "lot").parquet,
            table.drop(PARTITION_COLUMN).schema,
            partition_dirs,
            retained_files,
        )
