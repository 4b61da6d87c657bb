"""Working storage in the cluster's shared folder, ``spark.checkpoint.dir``.

Intermediate results are written there as Parquet tables. Unlike cached blocks they outlive any executor,
they cut the lineage of iterative jobs, and their size is known when a later join is planned.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from sellthrough.sources import files

MAX_CONCURRENT_ACTIONS = 16

_scoped_folder: ContextVar[str | None] = ContextVar("scoped_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be left unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return _local_temp_folder()


@cache
def _local_temp_folder() -> str:
    return f"file:{tempfile.mkdtemp(prefix='sellthrough-')}"


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty, uniquely named directory under the shared directory."""
    directory = f"{shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    files.make_folder(spark, directory)
    return directory


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique temporary path, deleted when the application or an enclosing `short_lived_results` exits."""
    parent_dir = _scoped_folder.get()
    if parent_dir is None:
        parent_dir = new_folder(spark, "intermediate")
        file_system, path = files.get_fs_and_path(spark, parent_dir)
        file_system.deleteOnExit(path)
    return f"{parent_dir}/{uuid.uuid4().hex}"


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read them back using ``spark``, which defaults to the DataFrame's session.

    The result has the same lifetime as a `scratch_folder`.
    """
    spark = spark or rows.sparkSession
    path = scratch_folder(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def short_lived_results(spark: SparkSession) -> Iterator[None]:
    """Store results materialized within the context in a temporary directory that is deleted on exit."""
    temp_dir = new_folder(spark, "intermediate")
    token = _scoped_folder.set(temp_dir)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        file_system, path = files.get_fs_and_path(spark, temp_dir)
        file_system.delete(path, True)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before raising the first failure, so no write continues in the background.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
