"""Test that the rows of a hot key are distributed across multiple tasks."""

import datetime

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_sub,
    explode,
    lit,
    md5,
    spark_partition_id,
    when,
    xxhash64,
)

from sellthrough.models.imputation import impute_missing_amounts
from sellthrough.operators import joins, ordering, pagerank
from sellthrough.quality.refunds import refund_matching
from sellthrough.reports.base_tables import enrich_sales, write_partitioned_by_month
from sellthrough.schemas import DISTRIBUTORS_SCHEMA
from sellthrough.workspace import materialize
from tests.support import data_file_mtimes, make_df, get_physical_plan, settings

NUM_ROWS = 40_000


@pytest.fixture(scope="module")
def sales(spark) -> DataFrame:
    """Return skewed sales and refunds, where 75% of rows share the same account, date and absolute amount."""
    row_id = col("id")
    skewed_key = when(row_id % 4 == 0, row_id).otherwise(1)
    df = spark.range(NUM_ROWS, numPartitions=8).select(
        date_sub(lit(datetime.date(2024, 3, 20)), (skewed_key % 400).cast("int")).alias(
            "sale_date"
        ),
        (skewed_key % 1000).alias("distributor_id"),
        skewed_key.alias("customer_id"),
        md5(row_id.cast("string")).alias("seller"),
        lit(1.0).alias("quantity"),
        when(row_id % 5 == 0, -8.0).otherwise(8.0).alias("amount"),
    )
    return materialize(df)


@pytest.fixture(autouse=True)
def scaled_down(spark, monkeypatch, as_on_a_cluster):
    """Lower the size thresholds so that the small test dataset is treated as a large table."""
    monkeypatch.setattr(ordering, "BLOCK_BITS", 8)
    conf_keys = [
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    ]
    with settings(spark, {f"spark.sql.adaptive.{key}": "100k" for key in conf_keys}):
        yield


def max_partition_fraction(df: DataFrame) -> float:
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return partition_ids.to_pandas().value_counts().max() / NUM_ROWS


def test_distributor_name_join_balances_partitions_without_broadcast(sales):
    assert (
        max_partition_fraction(
            joins.with_distributor_names(
                sales, make_df(DISTRIBUTORS_SCHEMA, [(1, "North")])
            )
        )
        < 0.25
    )


def test_group_aggregate_join_balances_partitions(sales):
    assert (
        max_partition_fraction(
            joins.with_group_aggregate(
                sales, ["customer_id"], "seller", F.min, low="amount"
            )
        )
        < 0.25
    )


def test_running_total_balances_partitions(sales):
    assert (
        max_partition_fraction(
            ordering.with_running_total(sales, ["distributor_id"], ["seller"], "amount")
        )
        < 0.25
    )


def test_skewed_month_partition_is_written_by_multiple_tasks(sales, tmp_path):
    write_partitioned_by_month(
        enrich_sales(sales, make_df(DISTRIBUTORS_SCHEMA, [])), str(tmp_path)
    )
    assert len(data_file_mtimes(tmp_path / "sale_year=2024" / "sale_month=3")) >= 4


@pytest.mark.parametrize("job", [refund_matching, impute_missing_amounts])
def test_account_joins_trigger_aqe_skew_optimization(sales, job):
    result = job(sales)
    result.collect()
    assert "skew=true" in get_physical_plan(result)


def test_hub_edge_join_triggers_aqe_skew_optimization(sales):
    edges = sales.select(
        col("customer_id").alias("source"),
        xxhash64("seller").alias("target"),
        "quantity",
    )
    edges = materialize(edges.withColumnRenamed("quantity", "weight"))
    endpoints = edges.select(
        explode(array("source", "target")).alias("node")
    ).distinct()
    nodes = materialize(
        endpoints.selectExpr("node", "node AS id", "1 AS shards", "1.0 AS weight_out")
    )
    transition_weights = pagerank._compute_transition_weights(nodes, edges, 0.85)
    transition_weights.collect()
    assert "skew=true" in get_physical_plan(transition_weights)
