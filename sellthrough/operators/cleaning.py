"""Source-independent cleaning of sales and distributors, built from reusable steps."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, trim
from pyspark.sql.types import StringType

from sellthrough.functions.columns import with_pushdown_barrier
from sellthrough.functions.dates import parse_date
from sellthrough.operators.distinct import sorted_distinct
from sellthrough.schemas import DISTRIBUTOR_COLUMNS, SALE_COLUMNS

SALE_KEYS = ["sale_date", "distributor_id", "customer_id"]


def trim_strings(df: DataFrame) -> DataFrame:
    """Trim leading and trailing spaces from every string column. Tabs and non-breaking spaces are preserved."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns({name: trim(df[name]) for name in string_cols})


def has_keys(keys: Sequence[str] = SALE_KEYS) -> Column:
    """Return a predicate checking that all ``keys`` are non-null, in a form that supports predicate pushdown."""
    return reduce(operator.and_, (col(key).isNotNull() for key in keys))


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``keys``."""
    return df.filter(has_keys(keys))


def deduplicate(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one whole row per key and add ``row_count``, the number of input rows with that key.

    The row that sorts first is kept, so the result is deterministic across input orders and task retries.
    """
    value_cols = [name for name in df.columns if name not in keys]
    deduplicated = df.groupBy(*keys).agg(
        F.min(struct(*value_cols)).alias("kept"), count("*").alias("row_count")
    )
    return deduplicated.select(*keys, "kept.*", "row_count").select(
        *df.columns, "row_count"
    )


def normalize_sales(
    raw_df: DataFrame, extra_date_formats: Sequence[str] = ()
) -> DataFrame:
    """Parse the date, then trim strings. No rows are dropped, and padded dates are not trimmed before parsing."""
    parsed_date = with_pushdown_barrier(
        parse_date(col("sale_date").cast("string"), extra_date_formats)
    )
    return trim_strings(raw_df.withColumn("sale_date", parsed_date))


def valid_sales(raw_df: DataFrame, extra_date_formats: Sequence[str] = ()) -> DataFrame:
    """Return normalized rows that have a date and both ids, keeping duplicates and extra columns.

    This needs no shuffle, so prefer it wherever duplicates cannot affect the result.
    """
    return drop_null_keys(normalize_sales(raw_df, extra_date_formats), SALE_KEYS)


def deduplicate_sales(sales: DataFrame, order: Sequence[str] = ()) -> DataFrame:
    """Deduplicate on all six sales columns, since there is no transaction id.

    If ``order`` is given, the same shuffle also sorts the result for writing.
    """
    sales = sales.select(*SALE_COLUMNS)
    return sorted_distinct(sales, order) if order else sales.distinct()


def clean_sales(
    raw_df: DataFrame, extra_date_formats: Sequence[str] = (), order: Sequence[str] = ()
) -> DataFrame:
    """Return valid, deduplicated sales. Refunds and rows with null sellers or measures are kept."""
    return deduplicate_sales(valid_sales(raw_df, extra_date_formats), order)


def clean_distributors(raw_df: DataFrame) -> DataFrame:
    """Return distinct, non-null pairs of code and trimmed name. The mapping may be many-to-many."""
    return drop_null_keys(
        trim_strings(raw_df.select(*DISTRIBUTOR_COLUMNS)), DISTRIBUTOR_COLUMNS
    ).distinct()
