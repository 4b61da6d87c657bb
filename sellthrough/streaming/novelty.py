"""Streaming deduplication of sales, with no limit on how late a duplicate can arrive.

A streaming ``dropDuplicates`` shuffles every duplicate of a row to one task. This module instead uses a streaming
aggregation, which combines duplicates before the shuffle, and tags each row with its micro-batch timestamp.
Timestamps must be distinct but need not be monotonic. They have millisecond precision, and a batch starts only after
the previous one is written, so they can collide only if the clock is set back to exactly an earlier batch's start.
"""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, when

from sellthrough.schemas import SALE_COLUMNS


def group_duplicates(sales: DataFrame) -> GroupedData:
    """Group a stream by the sale columns, tagging each row with a batch timestamp that is stable across replays."""
    return sales.withColumn("_batch_time", current_timestamp()).groupBy(*SALE_COLUMNS)


def first_matched_in_batch(condition: Column) -> Column:
    """Return an aggregate for `group_duplicates`: true if ``condition`` is met in this batch and no earlier one."""
    match_time = when(condition, col("_batch_time"))
    batch_time = current_timestamp()
    return F.min(match_time).eqNullSafe(batch_time) & F.max(match_time).eqNullSafe(
        batch_time
    )


def new_sales(sales: DataFrame) -> DataFrame:
    """Emit each distinct sale once, in the micro-batch where it first appears. Requires the update output mode."""
    flagged_df = group_duplicates(sales).agg(
        first_matched_in_batch(lit(True)).alias("is_new")
    )
    return flagged_df.filter("is_new").drop("is_new")
