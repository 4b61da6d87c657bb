"""Find all string pairs at edit distance 1 without an all-pairs comparison."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    encode,
    length,
    lit,
    monotonically_increasing_id,
    overlay,
    posexplode,
    shiftright,
    when,
)

from sellthrough.workspace import materialize

_HASH_BASE = 0x9E3779B97F4A7C15


def one_edit_pairs(
    df: DataFrame, group_keys: Sequence[str], text_col: str
) -> DataFrame:
    """Return row pairs within each group whose strings differ by one inserted, deleted or replaced code point.

    Strings must be non-empty and unique within a group. Every non-key column appears twice, with the suffix
    ``_a`` for the string that sorts first and ``_b`` for the other.

    Two strings are one edit apart if and only if they share a single-wildcard pattern, such as ``An_a`` for
    ``Ana`` and ``Anna``. Joining on hashed patterns therefore yields very few false positives, and the
    cost is linear in string length.
    """
    indexed = materialize(df.withColumn("_id", monotonically_increasing_id()))
    patterns = indexed.select(
        *group_keys,
        "_id",
        posexplode(_pattern_hashes(text_col)).alias("_index", "_pattern"),
    )
    patterns = patterns.withColumn("_blank", shiftright("_index", 1) + 1).drop("_index")
    # Spark underestimates the size of an explode, so force a sort-merge join to avoid broadcasting the patterns.
    matches = patterns.withColumnRenamed("_id", "_id_a").join(
        patterns.withColumnRenamed("_id", "_id_b").hint("merge"),
        [*group_keys, "_blank", "_pattern"],
    )
    candidates = matches.filter(col("_id_a") < col("_id_b"))

    value_cols = [name for name in df.columns if name not in group_keys]
    for side in "ab":
        side_df = indexed.select(
            *(col(name).alias(f"{name}_{side}") for name in ["_id", *value_cols])
        )
        candidates = candidates.join(side_df, f"_id_{side}")
    a = col(f"{text_col}_a")
    b = col(f"{text_col}_b")
    ordered_cols = (
        when(a < b, col(f"{name}_{side}"))
        .otherwise(col(f"{name}_{other_side}"))
        .alias(f"{name}_{side}")
        for name in value_cols
        for side, other_side in ("ab", "ba")
    )
    return (
        candidates.filter(_remove_wildcard_char(a, b) == _remove_wildcard_char(b, a))
        .select(*group_keys, *ordered_cols)
        .distinct()
    )


def _remove_wildcard_char(text: Column, other_text: Column) -> Column:
    """Remove the character at the wildcard position, unless ``text`` is the shorter string and has none there."""
    return when(length(text) < length(other_text), text).otherwise(
        overlay(text, lit(""), "_blank", 1)
    )


def _pattern_hashes(text_col: str) -> Column:
    """Compute polynomial hashes of the string with a wildcard inserted before, then replacing, each character.

    Hashing is vectorized over one array of code points per batch. A trailing space is appended to each string
    as a sentinel for the position after its last character.
    """

    @arrow_udf("array<bigint>")
    def hash_patterns(encoded: pa.Array) -> pa.Array:
        lengths = pc.binary_length(encoded).to_numpy().astype(np.int64) // 4
        ends = np.cumsum(lengths)
        row_indices = np.repeat(np.arange(len(encoded)), lengths)
        starts = (ends - lengths)[row_indices]
        concatenated = pc.binary_join(
            pa.ListArray.from_arrays([0, len(encoded)], encoded),
            pa.scalar(b"", encoded.type),
        )
        powers = np.cumprod(np.full(lengths.max(initial=0), _HASH_BASE, np.uint64))
        terms = (
            np.frombuffer(concatenated[0].as_buffer(), ">u4") + np.uint64(1)
        ) * powers[np.arange(len(row_indices)) - starts]
        prefix_sums = np.cumsum(terms) - terms
        prefix_hashes = prefix_sums - prefix_sums[starts]
        full_hashes = prefix_hashes[ends - 1][row_indices]
        hashes = np.column_stack(
            [
                prefix_hashes + (full_hashes - prefix_hashes) * np.uint64(_HASH_BASE),
                full_hashes - terms,
            ]
        )
        offsets = np.append(0, np.cumsum(2 * lengths - 1)).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, np.delete(hashes.ravel(), 2 * ends - 1).view(np.int64)
        )

    return hash_patterns(encode(concat(text_col, lit(" ")), "UTF-32"))
