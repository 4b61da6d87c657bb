"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    sha2,
    shiftright,
    substring,
    unhex,
    xxhash64,
)

from sellthrough.functions.columns import ColumnLike, as_column, bit_mask
from sellthrough.llm.words import iter_slices
from sellthrough.operators.joins import is_small
from sellthrough.workspace import materialize

BLOOM_FILTER_WORDS = 1 << 20
COPIES_PER_PART = 1 << 14
SALTED_DIGESTS = 1 << 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a directory on any file system that Spark supports."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_digest(text: Column) -> Column:
    """Return the SHA-256 hash of the text, truncated to 128 bits. Null is treated as an empty string."""
    return unhex(substring(sha2(coalesce(text, lit("")), 256), 1, 32))


def sanitize_utf8(text: ColumnLike) -> Column:
    """Replace invalid UTF-8 byte sequences with U+FFFD so that Python can decode the text."""
    return make_valid_utf8(as_column(text).cast("string"))


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: ColumnLike
) -> Column:
    """Apply ``func`` as an Arrow UDF in size-limited batches, without splitting individual texts."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(batch) for batch in iter_slices(texts)])

    # Mark the UDF nondeterministic so that a filter on its result does not evaluate it a second time.
    return arrow_udf(apply, return_type).asNondeterministic()(sanitize_utf8(text))


def with_bloom_match(probe_df: DataFrame, build_df: DataFrame, key: str) -> DataFrame:
    """Add a ``possible`` column flagging rows whose key matches a Bloom filter built from ``build_df``.

    There are no false negatives, so a selective join can drop most rows before the shuffle. The broadcast bit set
    is capped at `BLOOM_FILTER_WORDS` words regardless of the size of ``build_df``; as it fills up, only the false
    positive rate increases.
    """
    word = pmod(shiftright(xxhash64(key), 6), lit(BLOOM_FILTER_WORDS))
    mask = bit_mask(xxhash64(key) % 64)
    bloom_df = build_df.groupBy(word.alias("_word")).agg(bit_or(mask).alias("_bits"))
    joined_df = probe_df.join(broadcast(bloom_df), word == col("_word"), "left")
    return joined_df.select(
        *probe_df.columns,
        (coalesce("_bits", lit(0)).bitwiseAND(mask) != 0).alias("possible"),
    )


def apply_bloom_filter(probe_df: DataFrame, build_df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose key may occur in ``build_df``, according to `with_bloom_match`."""
    return with_bloom_match(probe_df, build_df, key).filter("possible").drop("possible")


def join_by_digest(df: DataFrame, table: DataFrame, id_col: str) -> DataFrame:
    """Left-join ``df`` to a materialized table with one row per ``digest``, salting skewed keys if needed.

    The table's ``copies`` column holds the number of rows in ``df`` per digest and is dropped from the result.

    Adaptive query execution sizes partitions by compressed bytes, so it misses skew from exact duplicates, which
    compress very well. Unless the table can be broadcast, large groups are therefore salted by a hash of ``id_col``
    into buckets of about `COPIES_PER_PART` rows. The list of skewed keys is broadcast and limited to the
    `SALTED_DIGESTS` largest groups; the rest are joined unsalted.
    """
    if is_small(table):
        return df.join(broadcast(table.drop("copies")), "digest", "left")
    sizes = table.select(
        "digest", ceil(col("copies") / COPIES_PER_PART).alias("_parts")
    )
    hot_keys = materialize(
        sizes.filter(col("_parts") > 1)
        .orderBy(desc("_parts"), "digest")
        .limit(SALTED_DIGESTS)
    )
    num_buckets = coalesce("_parts", lit(1))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        return (
            side_df.join(broadcast(hot_keys), "digest", "left")
            .withColumn("_part", salt)
            .drop("_parts")
        )

    salted_df = add_salt(df, pmod(xxhash64(id_col), num_buckets))
    replicated_df = add_salt(
        table.drop("copies"), explode(sequence(lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_df, ["digest", "_part"], "left").drop("_part")
