"""Incremental ingestion of sales CSV files as they arrive."""

from pyspark.sql import DataFrame, SparkSession

from sellthrough.operators.cleaning import deduplicate_sales
from sellthrough.schemas import CLEAN_SALES_CSV_SCHEMA, SALES_CSV_SCHEMA
from sellthrough.sources.csv_files import stream_csv
from sellthrough.sources.dataset import Dataset
from sellthrough.sources.line_archive import restore_files
from sellthrough.sources.loads import split_loads
from sellthrough.sources.partitioned import month_partitioned_table
from sellthrough.streaming.job import REPLAY_LOADS, StreamJob
from sellthrough.workspace import new_folder, scratch_folder, short_lived_results


class FileIngestion(StreamJob):
    """Ingest each cleaned sale exactly once, across files and restarts.

    Batches are deduplicated against the target table, so the stream needs no separate deduplication state.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self.table = month_partitioned_table(
            spark, f"{base_dir}/sales", CLEAN_SALES_CSV_SCHEMA
        )

    def source(self, input_dir: str, files_per_batch: int) -> DataFrame:
        return stream_csv(self.spark, input_dir, SALES_CSV_SCHEMA, files_per_batch)

    def changes(self, sales: DataFrame) -> DataFrame:
        return sales

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.append_unseen(deduplicate_sales(batch_df))


def run_stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived sales files as incremental loads, restarting the job for each, and return its table."""
    job = FileIngestion(spark, new_folder(spark, "file-ingestion"))
    with short_lived_results(spark):
        input_dir = scratch_folder(spark)
        for load_df in split_loads(
            Dataset(spark, data_dir).sales_lines, ["file_id"], REPLAY_LOADS
        ):
            restore_files(load_df, input_dir, SALES_CSV_SCHEMA)
            job.start(input_dir).awaitTermination()
    return job.table.read()
