"""Skew-tolerant joins that broadcast only after a size check."""

import operator
import re
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    bit_or,
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from sellthrough.functions.columns import WORD_BITS, ColumnLike, bit_mask
from sellthrough.workspace import materialize

NUM_SALTS = 1024
LOOKUP_REPLICATION_FACTOR = 64

_SIZE_UNITS = ["", "k", "m", "g", "t", "p"]


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for ``df``, based on its source files. An unknown size yields a huge value."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Read a size setting such as ``10m`` and convert it to bytes."""
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(key).strip().lower()
    ).groups()
    return int(number) * 1024 ** _SIZE_UNITS.index(unit)


def is_small(df: DataFrame) -> bool:
    """Whether ``rows`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``, 10 MB by default."""
    return estimate_size_bytes(df) <= get_conf_bytes(
        df.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is within the broadcast threshold.

    Larger inputs use a shuffle join, where adaptive query execution splits skewed partitions.
    Materialize a derived table first so that its size estimate is accurate.
    """
    return broadcast(df) if is_small(df) else df


def lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a much smaller lookup table on low-cardinality, potentially skewed keys.

    The table is broadcast if it passes `is_small`. Otherwise the join is salted: the table is replicated once
    per salt, and each key's rows are distributed across the replicas.
    """
    if not is_small(table):
        # The size may just be unknown, as for a database table. Materialize to get an accurate estimate.
        table = materialize(table)
    if is_small(table):
        return df.join(broadcast(table), list(keys), how)
    replicated = table.withColumn(
        "_copy", explode(sequence(lit(0), lit(LOOKUP_REPLICATION_FACTOR - 1)))
    )
    salted = df.withColumn(
        "_copy", pmod(F.hash(*df.columns), lit(LOOKUP_REPLICATION_FACTOR))
    )
    return salted.join(replicated.hint("merge"), [*keys, "_copy"], how).drop("_copy")


def with_distributor_names(df: DataFrame, distributors: DataFrame) -> DataFrame:
    """Left join the ``distributor`` name, producing one row per matching name, or a null name if unmatched."""
    return lookup_join(df, distributors, ["distributor_id"], "left")


def null_safe_semi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows of ``left`` whose keys occur in ``right``, treating nulls as equal."""
    return _filter_join(left, right, keys, "left_semi")


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows of ``left`` whose keys do not occur in ``right``, treating nulls as equal."""
    return _filter_join(left, right, keys, "left_anti")


def unseen(load: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply `null_safe_anti_join` to a materialized load and a much larger table. Key types must match.

    An anti join cannot broadcast its left side, so it would shuffle the whole table. For a small load, broadcast
    key hashes prefilter the table without a shuffle, and only candidate matches are compared on the full keys.
    """
    if is_small(load):
        hashes = broadcast(load.select(xxhash64(*keys).alias("_hash")))
        existing = existing.join(hashes, xxhash64(*keys) == col("_hash"), "left_semi")
    return null_safe_anti_join(load, existing, keys)


def prefilter_by_keys(
    existing: DataFrame, load: DataFrame, keys: Sequence[str], group: Sequence[str]
) -> DataFrame:
    """Filter ``existing`` to the keys in a materialized load without shuffling it. False positives may remain.

    ``group`` is a subset of the keys with low cardinality even in a large load. A one-word Bloom filter is broadcast
    per group, with two hashed bits set for each load row. An existing row is kept if both of its bits are set.
    """
    first_bit, second_bit = (
        bit_mask(pmod(xxhash64(*keys, lit(seed)), lit(WORD_BITS))) for seed in range(2)
    )
    mask = first_bit.bitwiseOR(second_bit)
    grouped = load.groupBy(*(col(key).alias(f"_other_{key}") for key in group))
    bloom_filters = materialize(grouped.agg(bit_or(mask).alias("_word")))
    if not is_small(bloom_filters):
        return existing
    return existing.join(
        broadcast(bloom_filters),
        _null_safe_join_condition(group) & (col("_word").bitwiseAND(mask) == mask),
        "left_semi",
    )


def full_outer_join_summaries(keys: Sequence[str], *summaries: DataFrame) -> DataFrame:
    """Perform a null-safe full outer join in a single shuffle. Each summary must have one row per key."""
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), summaries
    )
    agg_exprs = (
        any_value(name, True).alias(name)
        for name in unioned.columns
        if name not in keys
    )
    return unioned.groupBy(*keys).agg(*agg_exprs)


def with_group_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    agg_func: Callable[..., Column],
    **columns: ColumnLike,
) -> DataFrame:
    """Add each group's aggregate (min, max or sum) of ``columns`` to its rows. Keys must not be null.

    A window over the keys would put a whole group in one task. Instead, groups are salted on ``salt_by``, which
    should vary within a group, so the window combines at most `NUM_SALTS` partial aggregates per group.
    """
    salted = df.withColumn("_salt", pmod(xxhash64(salt_by), lit(NUM_SALTS)))
    partial_aggs = salted.groupBy(*keys, "_salt").agg(
        *(agg_func(value).alias(name) for name, value in columns.items())
    )
    group_aggs = partial_aggs.withColumns(
        {name: agg_func(name).over(Window.partitionBy(*keys)) for name in columns}
    )
    return salted.join(group_aggs, [*keys, "_salt"]).drop("_salt")


def _filter_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    right_keys = right.select(*(col(key).alias(f"_other_{key}") for key in keys))
    return left.join(
        broadcast_if_small(right_keys), _null_safe_join_condition(keys), how
    )


def _null_safe_join_condition(keys: Sequence[str]) -> Column:
    return reduce(
        operator.and_, (col(key).eqNullSafe(col(f"_other_{key}")) for key in keys)
    )
