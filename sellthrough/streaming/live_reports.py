"""The selling-days report and the monthly top ten, kept current from the feed.

Both add each batch's new sales to stored totals and derive the affected part of the report from these, so a
late refund can turn a day idle or let another seller back into the top ten.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year

from sellthrough.functions.dates import parse_month_label, month_key
from sellthrough.functions.money import DECIMAL_TYPE
from sellthrough.reports.rankings import top_sellers_by_month, seller_months
from sellthrough.reports.selling_days import (
    DAILY_TOTALS,
    REPORT_SCHEMA,
    daily_totals,
    selling_days,
)
from sellthrough.schemas import SELLER_KEYS
from sellthrough.sources.dataset import Dataset
from sellthrough.sources.partitioned import PartitionedTable
from sellthrough.streaming.job import StreamJob, replay_feed
from sellthrough.streaming.novelty import new_sales
from sellthrough.workspace import new_folder


class LiveSellingDays(StreamJob):
    """Maintain active and idle day counts per distributor name and month."""

    def __init__(self, spark: SparkSession, base_dir: str, distributors: DataFrame):
        super().__init__(spark, base_dir)
        self.distributors = distributors
        self.totals = PartitionedTable(
            spark, f"{base_dir}/daily_totals", DAILY_TOTALS, year("sale_date")
        )
        self.table = PartitionedTable(
            spark, f"{base_dir}/selling_days", REPORT_SCHEMA, year(parse_month_label())
        )

    def changes(self, sales: DataFrame) -> DataFrame:
        return new_sales(sales)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        years = self.totals.recover().accumulate(
            daily_totals(batch_df), ["distributor_id", "sale_date"], batch_id
        )
        self.table.replace_partitions(
            selling_days(self.totals.read(years), self.distributors), years
        )


class LiveTopSellers(StreamJob):
    """Maintain the top ten sellers across all distributors for each calendar month."""

    TOTALS = f"month date, distributor_id bigint, seller string, amount {DECIMAL_TYPE}"
    RANKING = (
        "year_month string, rank int, distributor string, seller string, revenue double"
    )

    def __init__(self, spark: SparkSession, base_dir: str, distributors: DataFrame):
        super().__init__(spark, base_dir)
        self.distributors = distributors
        self.totals = PartitionedTable(
            spark, f"{base_dir}/seller_months", self.TOTALS, month_key("month")
        )
        self.table = PartitionedTable(
            spark,
            f"{base_dir}/top_sellers",
            self.RANKING,
            month_key(parse_month_label()),
        )

    def changes(self, sales: DataFrame) -> DataFrame:
        return new_sales(sales)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        months = self.totals.recover().accumulate(
            seller_months(batch_df), ["month", *SELLER_KEYS], batch_id
        )
        self.table.replace_partitions(
            top_sellers_by_month(self.totals.read(months), self.distributors), months
        )


def run_stream_selling_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into a live selling-days report, and read the report back."""
    data = Dataset(spark, data_dir)
    return replay_feed(
        LiveSellingDays(
            spark, new_folder(spark, "live-selling-days"), data.distributors
        ),
        data.feed,
    )


def run_stream_top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed through the streaming top-sellers job and return the top ten per calendar month."""
    data = Dataset(spark, data_dir)
    return replay_feed(
        LiveTopSellers(spark, new_folder(spark, "live-top-sellers"), data.distributors),
        data.feed,
    )
