"""Test that larger inputs increase task count rather than task size, regardless of the caller's session config."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from sellthrough import catalog
from sellthrough.operators.joins import get_conf_bytes, estimate_size_bytes
from sellthrough.sources import sizing
from sellthrough.sources.dataset import Dataset
from tests.support import assert_same_rows, get_physical_plan, settings, written_plans

NUM_TASKS = 20
QUERIES = [
    "approx_customer_counts",
    "approx_frequent_customers",
    "clean_sales",
    "incremental_selling_days",
    "approx_amount_quantiles",
    "impute_missing_amounts",
]
TASK_ROW_LIMIT = 3000
ROW_GROUP_QUERIES = [
    "approx_frequent_customers",
    "clean_sales",
    "approx_amount_quantiles",
    "impute_missing_amounts",
]


@pytest.fixture(scope="module")
def one_row_group(busy, tmp_path_factory) -> str:
    """Write one row group of synthetic sales: `busy` remapped to 500 customers, plus 19,000 duplicates of one row."""
    data_dir = tmp_path_factory.mktemp("one_row_group")
    sales = pq.read_table(f"{busy}/raw_sales.parquet")
    sales = sales.set_column(
        2, "customer_id", pa.array(sales["customer_id"].to_numpy() % 500)
    )
    sales = pa.concat_tables([sales, sales.take([0] * 19_000)])
    pq.write_table(sales, data_dir / "raw_sales.parquet", row_group_size=len(sales))
    return str(data_dir)


def limit_rows_per_task(spark, monkeypatch, data_dir: str) -> None:
    """Lower the per-task limits to `TASK_ROW_LIMIT` rows and one byte less than the estimated size of the sales."""
    monkeypatch.setattr(
        sizing,
        "INPUT_BYTES_PER_TASK",
        estimate_size_bytes(Dataset(spark, data_dir).raw_sales) - 1,
    )
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", TASK_ROW_LIMIT)


def partition_row_counts(df: DataFrame) -> list[int]:
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


def treat_as_large(spark, monkeypatch, data_dir: str) -> None:
    """Lower the per-task byte limit so that the sales in `data_dir` require `NUM_TASKS` tasks."""
    monkeypatch.setattr(
        sizing,
        "INPUT_BYTES_PER_TASK",
        estimate_size_bytes(Dataset(spark, data_dir).raw_sales) // NUM_TASKS,
    )


def test_large_table_uses_more_scan_tasks_without_modifying_caller_session(
    spark, busy, monkeypatch
):
    original_conf = spark.conf.getAll
    assert Dataset(spark, busy).raw_sales.sparkSession is spark
    treat_as_large(spark, monkeypatch, busy)
    data = Dataset(spark, busy)
    assert (
        data.raw_sales.rdd.getNumPartitions() >= NUM_TASKS
        and data.sales.count() == 40_000
    )
    assert re.findall("HashAggregate|Exchange", get_physical_plan(data.sales)) == [
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]
    assert (
        data.spark.conf.get("spark.sql.session.timeZone")
        == original_conf["spark.sql.session.timeZone"]
    )
    assert spark.conf.getAll == original_conf


def test_sized_session_preserves_finer_partition_settings(spark):
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "20000",
            "spark.sql.files.maxPartitionBytes": "1m",
        },
    ):
        session = sizing.sized_session(spark, 1000 * sizing.INPUT_BYTES_PER_TASK)
    assert session.conf.get("spark.sql.shuffle.partitions") == "20000"
    assert get_conf_bytes(session, "spark.sql.files.maxPartitionBytes") == 1024 * 1024


@pytest.mark.parametrize("name", QUERIES)
def test_deduplication_partition_count_scales_with_input_size(
    spark, awkward, monkeypatch, name
):
    query = catalog.discover_queries()[name]
    expected = query(spark, awkward).collect()
    treat_as_large(spark, monkeypatch, awkward)
    with written_plans() as plans:
        result = query(spark, awkward)
    dedup_shuffle_pattern = r"hashpartitioning\([^)]*quantity#[^)]*, (\d+)\)"
    partition_counts = re.findall(
        dedup_shuffle_pattern, "".join([*plans, get_physical_plan(result)])
    )
    assert partition_counts and min(map(int, partition_counts)) >= NUM_TASKS
    assert_same_rows(result, expected)


def test_large_row_group_is_repartitioned_evenly_and_keeps_duplicates(
    spark, one_row_group, monkeypatch
):
    expected = Dataset(spark, one_row_group).raw_sales
    limit_rows_per_task(spark, monkeypatch, one_row_group)
    raw_sales = Dataset(spark, one_row_group).raw_sales
    assert (
        max(partition_row_counts(raw_sales)) <= 2 * TASK_ROW_LIMIT
        and raw_sales.schema == expected.schema
    )
    assert_same_rows(raw_sales, expected)


def test_highly_compressed_files_are_split_by_row_count_without_extra_shuffle(
    spark, busy, monkeypatch, as_on_a_cluster
):
    limit_rows_per_task(spark, monkeypatch, busy)
    data = Dataset(spark, busy)
    assert (
        max(partition_row_counts(data.raw_sales)) <= 1.5 * TASK_ROW_LIMIT
        and max(partition_row_counts(data.sales)) <= 1.5 * TASK_ROW_LIMIT
    )
    assert get_physical_plan(data.sales).count("Exchange ") == 1


def test_sorted_sales_shuffles_once_even_with_large_row_group(
    spark, busy, tmp_path, monkeypatch
):
    pq.write_table(
        pq.read_table(f"{busy}/raw_sales.parquet"), tmp_path / "raw_sales.parquet"
    )
    limit_rows_per_task(spark, monkeypatch, str(tmp_path))
    assert (
        get_physical_plan(
            Dataset(spark, str(tmp_path)).sorted_sales(["sale_date"])
        ).count("Exchange ")
        == 1
    )


@pytest.mark.parametrize("name", ROW_GROUP_QUERIES)
def test_large_row_group_is_repartitioned_before_deduplication(
    spark, one_row_group, monkeypatch, name
):
    query = catalog.discover_queries()[name]
    expected = query(spark, one_row_group).collect()
    limit_rows_per_task(spark, monkeypatch, one_row_group)
    with written_plans() as plans:
        result = query(spark, one_row_group)
    shuffle_key_pattern = r"Exchange hashpartitioning\([^)]*(quantity|_block)#"
    shuffle_keys = re.findall(
        shuffle_key_pattern, "".join([*plans, get_physical_plan(result)])
    )
    assert shuffle_keys and shuffle_keys == ["quantity", "_block"] * shuffle_keys.count(
        "quantity"
    )
    assert expected
    assert_same_rows(result, expected)
