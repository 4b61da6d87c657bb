"""Fixtures for the shared Spark session and the input data directories."""

import datetime
import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_data import generate_edge_case_tables, write_tables
from tests.support import settings

# The tests run thousands of tiny jobs. These settings reduce per-job overhead without affecting results.
LOW_OVERHEAD_SETTINGS = {
    "spark.buffer.pageSize": "1m",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms3g -XX:ReservedCodeCacheSize=768m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.shuffle.checksum.enabled": "false",
    "spark.shuffle.sort.bypassMergeThreshold": "1",
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "10",
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "20",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session", autouse=True)
def spark():
    """Create a session in a time zone with midnight DST transitions, since results must not depend on the zone."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Santiago",
        "spark.driver.memory": "6g",
        "spark.ui.enabled": "false",
        **LOW_OVERHEAD_SETTINGS,
    }
    return SparkSession.builder.master("local[*]").config(map=conf).getOrCreate()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def busy(tmp_path_factory) -> str:
    """Write synthetic sales for 2,000 accounts, each with its own seller. The first 1,000 sales are duplicated."""
    days = [
        str(datetime.date(2023, 6, 1) + datetime.timedelta(day)) for day in range(401)
    ]
    sales = [
        (days[n % 401], n % 5, n % 2000, f"Seller {n % 2000}", 1.0 + n % 3, 1.0 + n % 7)
        for n in range(40_000)
    ]
    return write_tables(tmp_path_factory.mktemp("busy"), raw_sales=sales + sales[:1000])


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_on_a_cluster(spark):
    """Disable automatic broadcast joins and shuffle partition coalescing to mimic cluster-scale query plans."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf):
        yield
