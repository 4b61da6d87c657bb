"""Deduplication and sorting of rows before a write."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from sellthrough.operators.joins import estimate_size_bytes

# Target compressed input size per task. The data is roughly 50 times larger in memory.
RANGE_PARTITION_BYTES = 8 * 1024 * 1024
SAMPLE_FRACTION = 0.001
DUPLICATE_SKEW_THRESHOLD = 10_000


def sorted_distinct(df: DataFrame, leading_cols: Sequence[str]) -> DataFrame:
    """Return distinct rows, range-partitioned and sorted by ``leading_cols``, then by the remaining columns.

    One shuffle both co-locates duplicates and clusters similar rows for better compression. Range boundaries
    use all columns, so a skewed leading value is spread over many tasks. ``df`` is sampled eagerly.
    """
    sort_cols = [
        *leading_cols,
        *(name for name in df.columns if name not in leading_cols),
    ]
    num_partitions = _num_range_partitions(df)
    if _has_duplicate_skew(df, num_partitions):
        # Range partitioning cannot split identical rows, so deduplicate map-side first, at the cost of a second shuffle.
        df = df.distinct().repartitionByRange(num_partitions, *sort_cols)
    else:
        df = df.repartitionByRange(num_partitions, *sort_cols).distinct()
    return df.sortWithinPartitions(*sort_cols)


def _num_range_partitions(df: DataFrame) -> int:
    """Choose a partition count by size, with at least one per core. It is capped because unknown sizes appear huge."""
    spark = df.sparkSession
    max_partitions = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        spark.sparkContext.defaultParallelism,
        min(math.ceil(estimate_size_bytes(df) / RANGE_PARTITION_BYTES), max_partitions),
    )


def _has_duplicate_skew(df: DataFrame, num_partitions: int) -> bool:
    sample_counts = (
        df.sample(SAMPLE_FRACTION, seed=0).groupBy(xxhash64(*df.columns)).count()
    )
    max_count, sample_size = sample_counts.agg(F.max("count"), F.sum("count")).first()
    return bool(sample_size) and max_count > max(
        sample_size / num_partitions, DUPLICATE_SKEW_THRESHOLD * SAMPLE_FRACTION
    )
