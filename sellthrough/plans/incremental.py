"""Incremental table updates from loads of the sales feed.

Late-arriving sales are always accepted, and every update is idempotent, so it is safe to retry after a failure.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, struct, when, year

from sellthrough.functions.dates import parse_month_label, month_label, month_key
from sellthrough.operators.cleaning import clean_sales, valid_sales
from sellthrough.operators.joins import with_distributor_names, null_safe_semi_join
from sellthrough.reports.new_customers import first_purchase_dates
from sellthrough.reports.selling_days import (
    DAILY_TOTALS,
    REPORT_KEYS,
    REPORT_SCHEMA,
    daily_totals,
    selling_days,
)
from sellthrough.schemas import ACCOUNT_KEYS, SALE_COLUMNS, SALES_SCHEMA
from sellthrough.sources.dataset import Dataset
from sellthrough.sources.keyed import KeyedTable
from sellthrough.sources.loads import ARRIVAL_ORDER_COLUMNS, split_loads
from sellthrough.sources.partitioned import PartitionedTable, month_partitioned_table
from sellthrough.workspace import materialize, new_folder


class SalesLedger:
    """Deduplicated clean sales, partitioned by month, each with the id of its first feed message, if any."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = month_partitioned_table(
            spark, path, f"{SALES_SCHEMA}, message_id bigint"
        )

    def store_history(self, sales: DataFrame, sorted_by_day: bool = False) -> None:
        """Overwrite the table with clean sales, skipping the shuffle if they are ``sorted_by_day``."""
        self.table.overwrite(
            sales.withColumn("message_id", lit(None)), gathered=sorted_by_day
        )

    def apply(self, load: DataFrame) -> None:
        """Append the new sales from a load of raw messages. Loads must be applied in arrival order."""
        first_message_id = min_by("message_id", struct(*ARRIVAL_ORDER_COLUMNS)).alias(
            "message_id"
        )
        sales = valid_sales(load).groupBy(*SALE_COLUMNS).agg(first_message_id)
        self.table.recover().append_unseen(sales, SALE_COLUMNS)


class FirstPurchaseTable:
    """Each account's first purchase date, its previous value from the historical load, and how the two compare."""

    SCHEMA = "distributor_id bigint, customer_id bigint, first_date date, previous_date date, outcome string"

    def __init__(self, spark: SparkSession, path: str):
        self.table = _EarliestDates(
            spark, path, self.SCHEMA, ACCOUNT_KEYS, month_key("first_date")
        )

    def store_history(self, sales: DataFrame) -> None:
        """Rebuild the table from valid sales."""
        self.table.overwrite(
            _with_outcome(
                first_purchase_dates(sales).withColumn(
                    "previous_date", col("first_date")
                )
            )
        )

    def apply(self, load: DataFrame) -> None:
        """Upsert new accounts and earlier first purchase dates from a load. Only the load is read."""
        updates = first_purchase_dates(valid_sales(load)).withColumn(
            "previous_date", lit(None)
        )
        self.table.recover().upsert(_with_outcome(updates))


class _EarliestDates(KeyedTable):
    """A keyed table that keeps each account's earliest dates, making loads idempotent and order-independent."""

    def merge(self, versions: DataFrame) -> DataFrame:
        min_dates = (
            F.min(name).alias(name) for name in ("first_date", "previous_date")
        )
        return _with_outcome(versions.groupBy(*self.keys).agg(*min_dates))


def _with_outcome(accounts: DataFrame) -> DataFrame:
    previous_date = col("previous_date")
    outcome = (
        when(previous_date.isNull(), "new")
        .when(col("first_date") < previous_date, "earlier")
        .otherwise("same")
    )
    return accounts.withColumn("outcome", outcome)


class SellingDaysTable:
    """The selling-days report, marked ``revised`` where the feed added a sale, and the sales and totals behind it."""

    def __init__(self, spark: SparkSession, folder: str, distributors: DataFrame):
        self.distributors = distributors
        self.sales = month_partitioned_table(spark, f"{folder}/sales", SALES_SCHEMA)
        self.totals = PartitionedTable(
            spark, f"{folder}/daily_totals", DAILY_TOTALS, year("sale_date")
        )
        self.table = PartitionedTable(
            spark,
            f"{folder}/selling_days",
            f"{REPORT_SCHEMA}, revised boolean",
            year(parse_month_label()),
        )

    def store_history(self, sales: DataFrame, sorted_by_day: bool = False) -> None:
        """Rebuild all tables from clean sales, which are written without a shuffle if they are ``sorted_by_day``."""
        self.sales.overwrite(sales, gathered=sorted_by_day)
        self.totals.overwrite(daily_totals(self.sales.read()))
        self.table.overwrite(
            selling_days(self.totals.read(), self.distributors).withColumn(
                "revised", lit(False)
            )
        )

    def apply(self, load: DataFrame) -> None:
        """Add the new sales from a load of raw messages to the daily totals, and recompute the affected months."""
        new_sales = materialize(self.sales.recover().unseen(clean_sales(load)))
        daily_deltas = materialize(daily_totals(new_sales))
        affected_months = self.sales.partitions_of(daily_deltas)
        if not affected_months:
            return
        change_id = self._begin_update()
        self.totals.accumulate(daily_deltas, ["distributor_id", "sale_date"], change_id)
        recomputed = selling_days(
            self.totals.read().filter(month_key("sale_date").isin(affected_months)),
            self.distributors,
        )
        affected_keys = with_distributor_names(daily_deltas, self.distributors).select(
            "distributor", month_label("sale_date")
        )
        revised = materialize(
            null_safe_semi_join(recomputed, affected_keys, REPORT_KEYS).withColumn(
                "revised", lit(True)
            )
        )
        self.table.recover().upsert(revised, REPORT_KEYS)
        # Write the sales last: until they are committed, a retry still treats them as new and produces the same report.
        self.sales.append(new_sales, change_id)

    def _begin_update(self) -> int:
        """Reconcile the totals with the stored sales and return the next change id for both tables.

        Their last change ids differ if an update failed between the two writes. Only then are the totals rebuilt.
        """
        last_changes = (
            table.recover().exchange.last_change()
            for table in (self.totals, self.sales)
        )
        totals_change_id, sales_change_id = (
            (change and change.id) or 0 for change in last_changes
        )
        if totals_change_id != sales_change_id:
            self.totals.overwrite(daily_totals(self.sales.read()))
        return max(totals_change_id, sales_change_id) + 1


def run_merge_feed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the stored sales in two loads, replay the last to simulate a retry, and return the table."""
    dataset = Dataset(spark, data_dir)
    ledger = SalesLedger(spark, new_folder(spark, "sales-ledger"))
    ledger.store_history(dataset.sorted_sales(["sale_date"]), sorted_by_day=True)
    loads = split_loads(dataset.feed, ARRIVAL_ORDER_COLUMNS, 2)
    for load in [*loads, loads[-1]]:
        ledger.apply(load)
    return ledger.table.read()


def run_incremental_first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored first purchases from the feed, replay the update, and return the table."""
    dataset = Dataset(spark, data_dir)
    first_purchases = FirstPurchaseTable(spark, new_folder(spark, "first-purchases"))
    first_purchases.store_history(dataset.valid_sales)
    for _ in range(2):
        first_purchases.apply(dataset.feed)
    return first_purchases.table.read()


def run_incremental_selling_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored selling-days report from the feed, repeat the update, and read the report back."""
    dataset = Dataset(spark, data_dir)
    report = SellingDaysTable(
        spark, new_folder(spark, "selling-days"), dataset.distributors
    )
    report.store_history(dataset.sorted_sales(["sale_date"]), sorted_by_day=True)
    for _ in range(2):
        report.apply(dataset.feed)
    return report.table.read()
