"""Ranks, running totals and quantiles within groups that may be too large for one task.

A window sorts each group in a single task. Except for `top_n`, which never needs a whole group, these
operators run a range-partitioned sort, split the result into blocks of bounded size and offset each block
by the totals of the preceding blocks. The results are exact.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exists,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    struct,
    when,
)

from sellthrough.functions.columns import ColumnLike, integer_divide
from sellthrough.operators.joins import broadcast_if_small
from sellthrough.workspace import materialize

BLOCK_BITS = 16


def top_n(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number as ``rank``.

    For small ``n``, Spark applies the group limit in each task before the shuffle. Beyond its window group
    limit threshold it would sort each whole group in one task, so this falls back to `with_rank`.
    """
    if n >= int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = with_rank(rows, keys, order)
    else:
        ranked = rows.withColumn(
            "rank", row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
    return ranked.filter(col("rank") <= n).withColumn("rank", col("rank").cast("int"))


def with_rank(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike]
) -> DataFrame:
    """Add ``rank``, the 1-based row number within each group. ``order`` must break all ties."""
    return _sorted_blocks(rows, keys, order, lit(1)).select(*rows.columns, "rank")


def with_running_total(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike], value_col: str
) -> DataFrame:
    """Add ``rank`` as in `with_rank`, plus the inclusive ``running_total`` and ``group_total`` of ``value_col``."""
    blocks = _sorted_blocks(rows, keys, order, col(value_col))
    return blocks.select(
        *rows.columns,
        "rank",
        _running_total(value_col).alias("running_total"),
        "group_total",
    )


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return discrete quantiles per group: the smallest value whose cumulative share reaches each named fraction."""
    count = col("group_total")
    ranks = {
        name: integer_divide(
            count * quantile.numerator + quantile.denominator - 1, quantile.denominator
        )
        for name, quantile in quantiles.items()
    }
    return _values_at_ranks(rows, keys, value_col, ranks)


def exact_median(
    rows: DataFrame, keys: Sequence[str], value_col: str, name: str
) -> DataFrame:
    """Return the median of each group, averaging the two middle values if the count is even."""
    count = col("group_total")
    ranks = {
        "lower": integer_divide(count + 1, 2),
        "upper": integer_divide(count + 2, 2),
    }
    middle_values = _values_at_ranks(rows, keys, value_col, ranks)
    return middle_values.select(*keys, ((col("lower") + col("upper")) / 2).alias(name))


def _values_at_ranks(
    rows: DataFrame, keys: Sequence[str], value_col: str, ranks: Mapping[str, Column]
) -> DataFrame:
    """Return each group's values at the given 1-based ranks in ascending order, ignoring nulls."""
    value_counts = (
        rows.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_count"))
    )
    offset = col("_total_before")
    block_total = col("_block_total")
    contains_rank = exists(
        array(*ranks.values()),
        lambda rank: (rank > offset) & (rank <= offset + block_total),
    )
    blocks = _sorted_blocks(value_counts, keys, [value_col], col("_count")).filter(
        contains_rank
    )
    return (
        blocks.withColumn("_reach", _running_total("_count"))
        .groupBy(*keys)
        .agg(
            *(
                F.min(when(col("_reach") >= rank, col(value_col))).alias(name)
                for name, rank in ranks.items()
            )
        )
    )


def _sorted_blocks(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike], weight: Column
) -> DataFrame:
    """Add each row's rank and block, plus the total weight of the preceding blocks, its block and its group."""
    # Row ids increase in sort order and are consecutive within a partition. Materialize to keep them
    # stable, since the sort's range boundaries come from a random sample.
    indexed = materialize(
        rows.orderBy(*keys, *order).withColumn("_serial", monotonically_increasing_id())
    )
    with_blocks = indexed.withColumn(
        "_block", struct(*keys, shiftright("_serial", BLOCK_BITS).alias("_no"))
    )

    group_window = Window.partitionBy(*(f"_block.{key}" for key in keys))
    running_window = group_window.orderBy("_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    block_stats = with_blocks.groupBy("_block").agg(
        F.min("_serial").alias("_start"),
        F.count("*").alias("_rows"),
        F.sum(weight).alias("_block_total"),
    )
    offsets = block_stats.select(
        "_block",
        "_block_total",
        (F.sum("_rows").over(running_window) - col("_rows") - col("_start") + 1).alias(
            "_rank_offset"
        ),
        (F.sum("_block_total").over(running_window) - col("_block_total")).alias(
            "_total_before"
        ),
        F.sum("_block_total").over(group_window).alias("group_total"),
    )
    with_offsets = with_blocks.join(broadcast_if_small(materialize(offsets)), "_block")
    return with_offsets.withColumn("rank", col("_serial") + col("_rank_offset"))


def _running_total(value_col: str) -> Column:
    running_window = (
        Window.partitionBy("_block")
        .orderBy("_serial")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return col("_total_before") + F.sum(value_col).over(running_window)
