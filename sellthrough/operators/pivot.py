"""Pivot categorical values into 0/1 indicator columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, bit_get, bit_or, col, lit, when

from sellthrough.functions.columns import WORD_BITS, bit_mask, integer_divide
from sellthrough.workspace import materialize


def presence_pivot(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    labels: Sequence[str] | None = None,
) -> DataFrame:
    """Return one row per key and one integer column per label: 1 if the key has a row with that label, else 0.

    ``labels`` defaults to the distinct labels in the data, in ascending order, whose count must not exceed
    ``spark.sql.pivotMaxValues``. Labels are packed into bitmaps for the shuffle and unpacked afterwards.
    """
    if labels is None:
        df = materialize(df.select(*keys, label_col))
        labels = _distinct_labels(df, label_col)
    indexed = df.withColumn(
        "_place",
        array_position(lit(list(labels)).cast("array<string>"), col(label_col)) - 1,
    )
    word_index = when(col("_place") >= 0, integer_divide(col("_place"), WORD_BITS))
    bitmaps = (
        bit_or(when(word_index == i, bit_mask("_place")).otherwise(0)).alias(
            f"_word_{i}"
        )
        for i in range(len(labels) // WORD_BITS + 1)
    )
    indicator_cols = (
        bit_get(f"_word_{label_index // WORD_BITS}", lit(label_index % WORD_BITS))
        .cast("int")
        .alias(name)
        for label_index, name in enumerate(labels)
    )
    return indexed.groupBy(*keys).agg(*bitmaps).select(*keys, *indicator_cols)


def _distinct_labels(df: DataFrame, label_col: str) -> list[str]:
    max_values = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    label_rows = (
        df.select(label_col).dropna().distinct().orderBy(label_col).take(max_values + 1)
    )
    if len(label_rows) > max_values:
        raise ValueError(
            f"The pivot needs more than {max_values} columns; raise spark.sql.pivotMaxValues to allow it."
        )
    return [row[label_col] for row in label_rows]
