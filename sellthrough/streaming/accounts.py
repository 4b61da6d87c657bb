"""Streaming jobs that track new customers, buying spells and refunds per (distributor, customer) account."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    last_day,
    lit,
    min_by,
    struct,
    when,
)

from sellthrough.functions.dates import month_label, month_key
from sellthrough.functions.money import DECIMAL_TYPE, as_double, is_finite, decimal_sum
from sellthrough.operators.joins import broadcast_if_small
from sellthrough.operators.timeline import merge_intervals
from sellthrough.schemas import ACCOUNT_KEYS
from sellthrough.sources.dataset import Dataset
from sellthrough.sources.keyed import KeyedTable
from sellthrough.sources.partitioned import PARTITION_COLUMN, PartitionedTable
from sellthrough.streaming.job import StreamJob, replay_feed
from sellthrough.streaming.novelty import new_sales
from sellthrough.workspace import materialize, new_folder

MAX_GAP_DAYS = 30
REVERSAL_DAYS = 30

_ACCOUNT_SCHEMA = "distributor_id bigint, customer_id bigint"


class NewCustomers(StreamJob):
    """Tracks accounts absent from the sales history, with their first sale date and first received message.

    Historical accounts are written once and bootstrap the streaming state in the first batch. Later batches
    and restarts look up only their own accounts and never rescan the history.
    """

    SCHEMA = (
        f"{_ACCOUNT_SCHEMA}, first_date date, first_month string, message_id bigint"
    )

    def __init__(self, spark: SparkSession, folder: str, history: DataFrame):
        super().__init__(spark, folder)
        self.table = KeyedTable(
            spark,
            f"{folder}/new_customers",
            self.SCHEMA,
            ACCOUNT_KEYS,
            month_key("first_date"),
        )
        self._known_accounts = f"{folder}/known_accounts"
        if not self.has_started():
            history.select(*ACCOUNT_KEYS).distinct().write.parquet(
                self._known_accounts, mode="overwrite"
            )

    def changes(self, sales: DataFrame) -> DataFrame:
        known_accounts = self.spark.readStream.schema(_ACCOUNT_SCHEMA).parquet(
            self._known_accounts
        )
        accounts = sales.unionByName(
            known_accounts.withColumn("known", lit(True)), allowMissingColumns=True
        )
        first_seen_df = accounts.groupBy(*ACCOUNT_KEYS).agg(
            bool_or("known").alias("known"),
            F.min("sale_date").alias("first_date"),
            min_by("message_id", struct("received_at", "message_id")).alias(
                "message_id"
            ),
        )
        return first_seen_df.filter(col("known").isNull())

    def store(self, changes: DataFrame, batch_id: int) -> None:
        self.table.upsert(
            changes.withColumn("first_month", month_label("first_date")), batch_id
        )


class BuyingSpells(StreamJob):
    """Sessionizes each account's sales into buying spells.

    A gap of more than `MAX_GAP_DAYS` ends a spell. Each batch's daily totals are merged with stored spells within
    that gap, so a late-arriving sale can extend a spell or merge two. Spells that ended earlier are not read.
    """

    SCHEMA = f"{_ACCOUNT_SCHEMA}, start_date date, end_date date, sale_rows bigint, revenue {DECIMAL_TYPE}"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        keys = [*ACCOUNT_KEYS, "start_date"]
        self.table = KeyedTable(
            spark, f"{folder}/spells", self.SCHEMA, keys, month_key("end_date")
        )

    def changes(self, sales: DataFrame) -> DataFrame:
        return new_sales(sales)

    def store(self, changes: DataFrame, batch_id: int) -> None:
        daily_totals = changes.groupBy(
            *ACCOUNT_KEYS, col("sale_date").alias("start_date")
        ).agg(
            F.max("sale_date").alias("end_date"),
            count("*").alias("sale_rows"),
            decimal_sum("amount").alias("revenue"),
        )
        date_bounds = changes.groupBy(*ACCOUNT_KEYS).agg(
            date_sub(F.min("sale_date"), MAX_GAP_DAYS).alias("earliest"),
            date_add(F.max("sale_date"), MAX_GAP_DAYS).alias("latest"),
        )
        (first_month,) = date_bounds.agg(month_key(F.min("earliest"))).first()
        candidate_spells = materialize(
            self.table.read(col(PARTITION_COLUMN) >= first_month)
            .join(broadcast_if_small(date_bounds), ACCOUNT_KEYS)
            .filter(
                (col("end_date") >= col("earliest"))
                & (col("start_date") <= col("latest"))
            )
            .drop("earliest", "latest")
        )
        self.table.upsert(
            merge_intervals(
                candidate_spells.unionByName(daily_totals), ACCOUNT_KEYS, MAX_GAP_DAYS
            ),
            batch_id,
            removed=candidate_spells,
        )


class RefundAlerts(StreamJob):
    """Detects sales reversed by a refund of the same absolute amount.

    The refund must be dated within `REVERSAL_DAYS` after the sale, but either row may arrive first. State holds sets
    of sale and refund dates per account and amount. The sets drop duplicates and are bounded by the date range.
    """

    SCHEMA = f"{_ACCOUNT_SCHEMA}, amount double, sale_date date, refund_date date, crosses_month boolean"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        date_col = "refund_date"
        self.table = PartitionedTable(
            spark, f"{folder}/refund_alerts", self.SCHEMA, month_key(date_col), date_col
        )

    def changes(self, sales: DataFrame) -> DataFrame:
        amount = col("amount")
        sale_date = col("sale_date")
        dates_by_amount = (
            sales.filter(is_finite(amount) & (amount != 0))
            .groupBy(*ACCOUNT_KEYS, F.abs(amount).alias("amount"))
            .agg(
                collect_set(when(amount > 0, sale_date)).alias("sold"),
                collect_set(when(amount < 0, sale_date)).alias("refunded"),
            )
        )
        matching_dates = F.filter(
            "sold", lambda date: datediff("refund_date", date).between(0, REVERSAL_DAYS)
        )
        return (
            dates_by_amount.withColumn("refund_date", explode("refunded"))
            .select(
                *ACCOUNT_KEYS,
                "amount",
                explode(matching_dates).alias("sale_date"),
                "refund_date",
            )
            .withColumn("crosses_month", col("refund_date") > last_day("sale_date"))
        )

    def store(self, changes: DataFrame, batch_id: int) -> None:
        self.table.append_unseen(changes)


def run_stream_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed through `NewCustomers` and return each distributor's new customers."""
    dataset = Dataset(spark, data_dir)
    return replay_feed(
        NewCustomers(spark, new_folder(spark, "new-customers"), dataset.valid_sales),
        dataset.feed,
    )


def run_stream_buying_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed through `BuyingSpells` and return each account's buying spells."""
    spells = replay_feed(
        BuyingSpells(spark, new_folder(spark, "buying-spells")),
        Dataset(spark, data_dir).feed,
    )
    return spells.withColumn("revenue", as_double("revenue"))


def run_stream_refund_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed through `RefundAlerts` and return the sales that were reversed within 30 days."""
    return replay_feed(
        RefundAlerts(spark, new_folder(spark, "refund-alerts")),
        Dataset(spark, data_dir).feed,
    )
