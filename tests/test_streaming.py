"""Streaming jobs produce the expected result despite out-of-order messages and a replayed micro-batch."""

import datetime
import random
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from sellthrough.schemas import SALES_FEED_SCHEMA
from sellthrough.sources.dataset import Dataset
from sellthrough.streaming import accounts, daily_close, live_reports
from sellthrough.streaming.file_ingestion import FileIngestion
from sellthrough.streaming.job import StreamJob
from tests.support import assert_same_rows, make_df, query_clean_inputs

# Maps each job class to the query that defines its output table and the lookup tables it reads.
JOBS = {
    accounts.NewCustomers: (accounts.run_stream_new_customers, ["valid_sales"]),
    accounts.BuyingSpells: (accounts.run_stream_buying_spells, []),
    accounts.RefundAlerts: (accounts.run_stream_refund_pairs, []),
    daily_close.DailyClose: (daily_close.run_stream_daily_close, []),
    live_reports.LiveSellingDays: (
        live_reports.run_stream_selling_days,
        ["distributors"],
    ),
    live_reports.LiveTopSellers: (
        live_reports.run_stream_top_sellers,
        ["distributors"],
    ),
}


def crash_before_commit(job: StreamJob, input_dir: str, fatal_batch: int) -> None:
    """Run the job and inject a failure after `fatal_batch` is written but before it is committed."""
    original_store = job.store

    def store_and_fail(changes, batch_id):
        original_store(changes, batch_id)
        if batch_id == fatal_batch:
            raise ConnectionError("planned crash")

    job.store = store_and_fail
    with pytest.raises(StreamingQueryException, match="planned crash"):
        job.start(input_dir, files_per_batch=1, state_partitions=2).awaitTermination()


@pytest.fixture(scope="module")
def survivors(spark, awkward, tmp_path_factory):
    """Yield a future per job that processes the shuffled feed in three batches, crashes in the second and restarts."""
    input_dir = tmp_path_factory.mktemp("inbox")
    dataset = Dataset(spark, awkward)
    feed = pq.read_table(f"{awkward}/sales_feed.parquet")
    shuffled_indices = random.Random(2).sample(range(len(feed)), len(feed))
    for part in range(3):
        pq.write_table(
            feed.take(shuffled_indices[part::3]), input_dir / f"{part}.parquet"
        )

    def crash_and_restart(job_class: type, job_dir: str) -> StreamJob:
        job_args = [
            spark,
            job_dir,
            *(getattr(dataset, name) for name in JOBS[job_class][1]),
        ]
        crash_before_commit(job_class(*job_args), str(input_dir), fatal_batch=1)
        restarted_job = job_class(*job_args)
        query = restarted_job.start(str(input_dir), files_per_batch=1)
        query.awaitTermination()
        assert [progress.batchId for progress in query.recentProgress] == [1, 2]
        return restarted_job

    with ThreadPoolExecutor(len(JOBS)) as pool:
        yield {
            job: pool.submit(
                crash_and_restart, job, str(tmp_path_factory.mktemp("job"))
            )
            for job in JOBS
        }


def test_adjustments_match_sales_whose_first_message_arrived_late(survivors, awkward):
    late_sql = """
        SELECT sale_date, distributor_id, customer_id, seller, quantity, amount FROM messages
        GROUP BY ALL HAVING min(received_at)::DATE - sale_date > 7
    """
    assert_same_rows(
        survivors[daily_close.DailyClose].result().adjustments.read(),
        query_clean_inputs(late_sql, awkward),
    )


def test_running_job_merges_buying_spells_when_late_sale_fills_gap(spark, tmp_path):
    first, middle, last = (
        datetime.date(2024, 1, 1) + datetime.timedelta(days) for days in (0, 30, 60)
    )
    input_dir = str(tmp_path / "inbox")
    job = accounts.BuyingSpells(spark, str(tmp_path / "job"))

    def write_messages(*days: datetime.date) -> None:
        messages = [
            (
                day.toordinal(),
                datetime.datetime(2025, 1, 1),
                str(day),
                1,
                9,
                "Ana",
                1.0,
                2.0,
            )
            for day in days
        ]
        make_df(SALES_FEED_SCHEMA, messages).coalesce(1).write.parquet(
            input_dir, mode="append"
        )

    write_messages(first, last)
    query = job.start(input_dir, every="200 milliseconds", state_partitions=2)
    try:
        query.processAllAvailable()
        assert_same_rows(
            job.table.read(), [(1, 9, first, first, 1, 2), (1, 9, last, last, 1, 2)]
        )
        write_messages(middle)
        query.processAllAvailable()
        assert_same_rows(job.table.read(), [(1, 9, first, last, 3, 6)])
    finally:
        query.stop()


def test_file_ingestion_is_exactly_once_despite_duplicates_and_crash(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    job_dir = str(tmp_path / "job")
    input_dir.mkdir()
    files = [
        "2024-01-05;1;7;;;",
        "05/01/2024;1;007\n2024-02-01;1;8;Ana;1;2\nno sale",
        "01/02/2024;1;8; Ana;1.0;2",
    ]
    for index, lines in enumerate(files):
        (input_dir / f"{index}.csv").write_text(f"header\n{lines}\n")
    crash_before_commit(FileIngestion(spark, job_dir), str(input_dir), fatal_batch=1)
    job = FileIngestion(spark, job_dir)
    job.start(str(input_dir), files_per_batch=1).awaitTermination()
    expected = [
        (datetime.date(2024, 1, 5), 1, 7, None, None, None),
        (datetime.date(2024, 2, 1), 1, 8, "Ana", 1.0, 2.0),
    ]
    assert_same_rows(job.table.read(), expected)
