"""Close each distributor's daily totals after a one-week grace period and record late sales as adjustments."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, to_date, year

from sellthrough.functions.money import DECIMAL_TYPE, as_double, decimal_sum
from sellthrough.quality.lateness import GRACE_DAYS
from sellthrough.schemas import SALES_SCHEMA
from sellthrough.sources.dataset import Dataset
from sellthrough.sources.partitioned import PartitionedTable, month_partitioned_table
from sellthrough.streaming.job import StreamJob, replay_feed
from sellthrough.streaming.novelty import first_matched_in_batch, group_duplicates
from sellthrough.workspace import run_concurrently, new_folder

_DAY_KEYS = ["distributor_id", "sale_date"]


class DailyClose(StreamJob):
    """Maintains on-time and late totals per distributor and date, plus an adjustments table of late sales.

    A sale is on time if it or any duplicate was received within `GRACE_DAYS` of the sale date. This uses the message
    timestamp rather than a watermark, so the result is independent of batching: if an on-time duplicate is
    processed after a late one, the sale is removed from the adjustments.
    """

    TOTALS = (
        "distributor_id bigint, sale_date date, "
        f"on_time_rows bigint, on_time_amount {DECIMAL_TYPE}, late_rows bigint, late_amount {DECIMAL_TYPE}"
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = PartitionedTable(
            spark, f"{folder}/daily_totals", self.TOTALS, year("sale_date")
        )
        self.adjustments = month_partitioned_table(
            spark, f"{folder}/adjustments", SALES_SCHEMA
        )

    def changes(self, sales: DataFrame) -> DataFrame:
        """Return each sale with this batch's deltas to the on-time count (0 or 1) and late count (-1, 0 or 1)."""
        is_on_time = datediff(to_date("received_at"), "sale_date") <= GRACE_DAYS
        on_time_delta = first_matched_in_batch(is_on_time).cast("int")
        late_delta = first_matched_in_batch(lit(True)).cast("int") - on_time_delta
        return group_duplicates(sales).agg(
            on_time_delta.alias("on_time"), late_delta.alias("late")
        )

    def store(self, changes: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            partial(self._add_up, changes, batch_id),
            partial(self._set_aside, changes),
        )

    def _add_up(self, changes: DataFrame, batch_id: int) -> None:
        increments = changes.groupBy(*_DAY_KEYS).agg(
            F.sum("on_time").alias("on_time_rows"),
            decimal_sum(col("on_time") * col("amount")).alias("on_time_amount"),
            F.sum("late").alias("late_rows"),
            decimal_sum(col("late") * col("amount")).alias("late_amount"),
        )
        self.table.accumulate(increments, _DAY_KEYS, batch_id)

    def _set_aside(self, changes: DataFrame) -> None:
        self.adjustments.recover().append_unseen(changes.filter(col("late") > 0))
        self.adjustments.remove(changes.filter(col("late") < 0))


def run_stream_daily_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed through `DailyClose` and return the daily on-time and late totals."""
    totals = replay_feed(
        DailyClose(spark, new_folder(spark, "daily-close")),
        Dataset(spark, data_dir).feed,
    )
    return totals.withColumns(
        {name: as_double(name) for name in ("on_time_amount", "late_amount")}
    )
