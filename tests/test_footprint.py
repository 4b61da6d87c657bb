"""Tests that jobs storing sales avoid unnecessary shuffles and writes."""

import datetime
import math
import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import least, lit, sign, spark_partition_id

from sellthrough.operators import joins
from sellthrough.operators.distinct import sorted_distinct
from sellthrough.plans import incremental
from sellthrough.schemas import SALE_COLUMNS, SALES_SCHEMA
from sellthrough.workspace import materialize
from tests.support import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    stopped_at,
    written_plans,
)

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def test_history_is_cleaned_and_partitioned_by_month_in_one_shuffle(spark, awkward):
    with written_plans() as plans, stopped_at(incremental, "split_loads"):
        incremental.run_merge_feed_sales(spark, awkward)
    assert [plan.count("Exchange ") for plan in plans] == [1]


def test_prefilter_prunes_most_stored_sales_with_same_date_and_distributor(monkeypatch):
    monkeypatch.setattr(joins, "is_small", lambda df: True)
    day = datetime.date(2024, 1, 5)
    stored_df = make_df(
        SALES_SCHEMA,
        [
            (day, distributor_id, n, None, math.nan, 0.0)
            for distributor_id in (1, None)
            for n in range(1000)
        ],
    )
    batch_df = make_df(
        SALES_SCHEMA,
        [(day, 1, 7, None, math.nan, -0.0), (day, None, 8, None, math.nan, 0.0)],
    )
    candidates = joins.prefilter_by_keys(
        stored_df, batch_df, SALE_COLUMNS, SALE_COLUMNS[:2]
    ).collect()
    assert {(1, 7), (None, 8)} <= {
        (row.distributor_id, row.customer_id) for row in candidates
    } and len(candidates) < 20


def test_sorted_distinct_matches_builtin_distinct():
    values = [None, math.nan, -math.nan, 0.0, -0.0, math.inf, 1.5]
    df = make_df(
        "value double, name string",
        [(value, name) for value in values for name in (None, "", "a")] * 3,
    )
    assert_same_rows(sorted_distinct(df, ["name"]), df.distinct())
    assert sorted_distinct(df.limit(0), ["name"]).isEmpty()


def test_skewed_leading_key_is_spread_across_range_partitions(spark):
    df = sorted_distinct(spark.range(40_000).withColumn("code", sign("id")), ["code"])
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    assert (
        sum(sizes) == 40_000
        and max(sizes) < 2 * 40_000 / spark.sparkContext.defaultParallelism
    )


def test_duplicates_are_partially_aggregated_before_shuffle(spark):
    df = sorted_distinct(
        spark.range(100_000).select(least("id", lit(9)).alias("id")), ["id"]
    )
    assert (
        re.findall("HashAggregate|Exchange", get_physical_plan(df))[-1]
        == "HashAggregate"
    )
    assert [row.id for row in df.collect()] == list(range(10))
