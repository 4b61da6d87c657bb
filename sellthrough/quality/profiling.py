"""Column-level data profiling for incoming tables."""

from collections.abc import Mapping
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
    trim,
    when,
)
from pyspark.sql.types import FractionalType, IntegralType, StructField

from sellthrough.functions.columns import sum_if
from sellthrough.functions.money import is_finite
from sellthrough.sources.dataset import Dataset

# Integers use a separate field because distinct large values can become equal when cast to double.
_VALUE_FIELD_TYPES = {"text": "string", "whole": "bigint", "real": "double"}


def column_profile(df: DataFrame) -> DataFrame:
    """Profile each column: null and exact distinct counts, plus padding and length for text or range for numbers.

    The input is scanned once. Value counts are pre-aggregated before the shuffle, and all metrics derive from them.
    """
    text = col("text")
    number = coalesce("whole", "real")
    is_not_null = text.isNotNull() | number.isNotNull()
    finite_value = when(is_finite(number), number)
    is_text = lit([_value_field_name(field) == "text" for field in df.schema])[
        col("index")
    ]
    profile = (
        _value_counts(df)
        .groupBy("index")
        .agg(
            lit(df.columns)[col("index")].alias("column_name"),
            F.sum("times").alias("row_count"),
            sum_if(~is_not_null, "times").alias("null_count"),
            count_if(is_not_null).alias("distinct_count"),
            when(is_text, sum_if(trim(text) == "", "times")).alias("blank_count"),
            when(
                is_text, sum_if((trim(text) != "") & (trim(text) != text), "times")
            ).alias("padded_count"),
            F.max(length(text)).alias("max_length"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            when(~is_text, sum_if(finite_value < 0, "times")).alias("negative_count"),
        )
    )
    return profile.drop("index")


def profile_column_completeness(outputs: Mapping[str, DataFrame]) -> DataFrame:
    """Return each output column's position, row count, and total and distinct counts of non-null, non-empty values."""
    columns = [
        (name, *indexed_col)
        for name, df in outputs.items()
        for indexed_col in enumerate(df.columns, 1)
    ]
    labels = zip(("output_name", "column_no", "column_name"), zip(*columns))
    is_populated = (col("text") != "") | coalesce("whole", "real").isNotNull()
    counts_by_column = _value_counts(*outputs.values()).groupBy("index")
    return counts_by_column.agg(
        *(lit(list(values))[col("index")].alias(label) for label, values in labels),
        F.sum("times").alias("row_count"),
        sum_if(is_populated, "times").alias("filled_count"),
        count_if(is_populated).alias("distinct_count"),
    ).drop("index")


def run_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values, padding, lengths and ranges for every column of the raw sales."""
    return column_profile(Dataset(spark, data_dir).raw_sales)


def _value_counts(*dfs: DataFrame) -> DataFrame:
    """Count each value's occurrences (``times``) by global column ``index``. Empty columns get a zero-count row."""
    offsets = [0, *accumulate(len(df.columns) for df in dfs)]
    unpivoted_dfs = (
        df.select(
            inline(
                array(
                    *(
                        _to_value_struct(index, field)
                        for index, field in enumerate(df.schema, offset)
                    )
                )
            )
        )
        for df, offset in zip(dfs, offsets)
    )
    counts = (
        reduce(DataFrame.union, unpivoted_dfs)
        .groupBy("index", *_VALUE_FIELD_TYPES)
        .agg(count("*").alias("times"))
    )
    zero_counts = (
        dfs[0]
        .sparkSession.range(offsets[-1])
        .selectExpr("CAST(id AS INT) AS index", "0 AS times")
    )
    return counts.unionByName(zero_counts, allowMissingColumns=True)


def _value_field_name(field: StructField) -> str:
    if isinstance(field.dataType, IntegralType):
        return "whole"
    return "real" if isinstance(field.dataType, FractionalType) else "text"


def _to_value_struct(index: int, field: StructField) -> Column:
    values = {
        name: col(field.name) if name == _value_field_name(field) else lit(None)
        for name in _VALUE_FIELD_TYPES
    }
    value_fields = (
        values[name].cast(data_type).alias(name)
        for name, data_type in _VALUE_FIELD_TYPES.items()
    )
    return struct(lit(index).alias("index"), *value_fields)
