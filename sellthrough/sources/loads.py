"""Split a backlog into sequential batches."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from sellthrough.functions.columns import hash_to_unit_interval

# Columns that sort feed messages in arrival order.
ARRIVAL_ORDER_COLUMNS = ("received_at", "message_id")
SAMPLE_ROWS = 1000


def split_loads(
    backlog: DataFrame, order_cols: Sequence[str], num_batches: int
) -> list[DataFrame]:
    """Split ``backlog`` into at most ``num_batches`` similarly sized batches by the non-null ``order_cols``.

    Each row belongs to exactly one batch, batches are in arrival order, and tied rows stay in the same batch.
    Boundaries are quantiles of a sample of up to `SAMPLE_ROWS` rows, so they are robust to outliers.
    """
    hashed_df = backlog.select(
        *order_cols, hash_to_unit_interval(*backlog.columns).alias("_lot")
    )
    sample_df = (
        hashed_df.filter(col("_lot") * backlog.count() <= SAMPLE_ROWS)
        .orderBy("_lot")
        .limit(SAMPLE_ROWS)
    )
    sample = (
        sample_df.orderBy(*order_cols)
        .select(*(col(name).cast("string") for name in order_cols))
        .collect()
    )
    if len(set(sample)) < 2:
        return [backlog]
    boundary_rows = (
        sample[max(len(sample) * i // num_batches, sample.count(sample[0]))]
        for i in range(1, num_batches)
    )
    sort_key = struct(*order_cols)
    sort_key_type = backlog.select(sort_key).schema[0].dataType
    boundaries = (
        struct(*map(lit, row)).cast(sort_key_type)
        for row in dict.fromkeys(boundary_rows)
    )
    boundary_predicates = [
        lit(True),
        *(sort_key >= boundary for boundary in boundaries),
        lit(False),
    ]
    return [
        backlog.filter(reached_start & ~reached_end)
        for reached_start, reached_end in pairwise(boundary_predicates)
    ]
