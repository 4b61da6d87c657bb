"""Base class and helpers for streaming jobs: startup, checkpoint recovery and backlog replay."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sellthrough.operators.cleaning import valid_sales
from sellthrough.operators.joins import estimate_size_bytes
from sellthrough.schemas import SALES_FEED_SCHEMA
from sellthrough.sources import files
from sellthrough.sources.keyed import KeyedTable
from sellthrough.sources.loads import ARRIVAL_ORDER_COLUMNS, split_loads
from sellthrough.sources.partitioned import PartitionedTable
from sellthrough.workspace import materialize, scratch_folder, short_lived_results

REPLAY_LOADS = 3
BYTES_PER_STATE_PARTITION = 128 * 1024 * 1024

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state store's row count would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_stream_start_lock = threading.Lock()


class StreamJob(ABC):
    """A streaming job that reads an input directory and stores ``table`` and its checkpoint under ``base_dir``.

    A job restarted with the same ``base_dir`` resumes from its checkpoint. Spark may then replay the
    last micro-batch, so `store` must be idempotent.
    """

    table: PartitionedTable | KeyedTable

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self._progress = f"{base_dir}/progress"

    def has_started(self) -> bool:
        """Return whether a checkpoint from a previous run exists."""
        return files.exists(self.spark, self._progress)

    def source(self, input_dir: str, files_per_batch: int) -> DataFrame:
        """Return the raw input stream. Reads feed messages from Parquet files by default."""
        return (
            self.spark.readStream.schema(SALES_FEED_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(input_dir)
        )

    @abstractmethod
    def changes(self, sales: DataFrame) -> DataFrame:
        """Transform the stream of valid sales, including duplicates, into the rows passed to `store`."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the target tables."""

    def start(
        self,
        input_dir: str,
        every: str | None = None,
        files_per_batch: int = 1000,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Process the available files and stop, or keep running with ``every`` as the trigger interval.

        ``state_partitions`` defaults to the session's shuffle partitions and cannot change after the first run.
        """
        conf = dict(_STATE_SETTINGS)
        if state_partitions:
            conf["spark.sql.shuffle.partitions"] = str(state_partitions)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        self.table.recover()
        writer = self.changes(
            valid_sales(self.source(input_dir, files_per_batch))
        ).writeStream
        writer = (
            writer.outputMode("update").trigger(**trigger).foreachBatch(self._on_batch)
        )
        with _stream_start_lock, _temporary_conf(self.spark, conf):
            return writer.start(checkpointLocation=self._progress)

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Adaptive query execution is disabled in the stream's session, so process the batch in the job's session.
        with short_lived_results(self.spark):
            self.store(materialize(batch_df, self.spark), batch_id)


def replay_feed(
    job: StreamJob, feed: DataFrame, num_loads: int = REPLAY_LOADS
) -> DataFrame:
    """Replay stored messages through a new job in arrival order and return the resulting table.

    The job stops after each load and resumes from its checkpoint for the next one.
    """
    spark = job.spark
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        estimate_size_bytes(feed) // BYTES_PER_STATE_PARTITION,
    )
    with short_lived_results(spark):
        input_dir = scratch_folder(spark)
        for load_df in split_loads(feed, ARRIVAL_ORDER_COLUMNS, num_loads):
            load_df.write.parquet(input_dir, mode="append")
            job.start(input_dir, state_partitions=num_partitions).awaitTermination()
    return job.table.read()


@contextmanager
def _temporary_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. A stream copies them at startup, so they can be restored right after."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
