"""The distributor register: current names by distributor ID, and their history.

Updates can arrive out of order. The latest ``effective_date`` takes precedence, with ties broken by the
highest ``update_id``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    equal_null,
    lag,
    lead,
    lit,
    max_by,
    struct,
    trim,
    when,
)

from sellthrough.functions.dates import month_label
from sellthrough.functions.money import decimal_sum
from sellthrough.operators.joins import broadcast_if_small, null_safe_semi_join
from sellthrough.schemas import DISTRIBUTOR_UPDATES_SCHEMA, DISTRIBUTORS_SCHEMA
from sellthrough.sources.dataset import Dataset
from sellthrough.sources.loads import split_loads
from sellthrough.sources.partitioned import PartitionedTable
from sellthrough.sources.stores import ParquetStore
from sellthrough.workspace import new_folder

HISTORY_TABLE = "distributor_name_history"


class Register:
    """A persisted table of current distributor names, backed by a change log.

    The log retains deletes as tombstones, so a backdated rename cannot restore a deleted distributor.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        schema = f"{DISTRIBUTORS_SCHEMA}, update_id bigint, effective_date date"
        self.table = PartitionedTable(spark, f"{base_dir}/distributors", schema)
        self.log = PartitionedTable(
            spark, f"{base_dir}/updates", DISTRIBUTOR_UPDATES_SCHEMA
        )

    def store_history(self, distributors: DataFrame) -> None:
        """Clear the change log and overwrite the table with already cleaned (ID, name) pairs."""
        self.log.overwrite(self.log.recover().read().limit(0))
        self.table.overwrite(
            distributors.withColumns(
                {"update_id": lit(None), "effective_date": lit(None)}
            )
        )

    def apply(self, updates: DataFrame) -> None:
        """Apply a batch of upserts and deletes. Idempotent: replaying a batch has no effect."""
        updates = clean_updates(updates)
        keys = ["distributor_id"]
        self.log.recover().append_unseen(updates)
        latest_updates = deduplicate_updates(
            null_safe_semi_join(self.log.read(), updates, keys), keys
        )
        self.table.replace_rows(
            null_safe_semi_join(self.table.recover().read(), updates, keys),
            latest_updates.filter(~col("removed")),
        )


def clean_updates(updates: DataFrame) -> DataFrame:
    """Keep updates that have an ID and either a name or a delete flag. Trim names, and null them for deletes."""
    normalized = updates.withColumn(
        "distributor", when(~col("removed"), trim("distributor"))
    )
    return normalized.filter(
        col("distributor_id").isNotNull()
        & (col("removed") | col("distributor").isNotNull())
    )


def deduplicate_updates(updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest update per key, by ``effective_date`` and then ``update_id``."""
    latest_update = max_by(
        struct(*updates.columns), struct("effective_date", "update_id")
    )
    return updates.groupBy(*keys).agg(latest_update.alias("last")).select("last.*")


def build_name_history(distributors: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 name history per distributor ID, with intervals ``[valid_from, valid_to)``.

    A null bound is open-ended. An ID with several names in the register starts with the one that sorts first.
    """
    initial_names = distributors.groupBy("distributor_id").agg(
        F.min("distributor").alias("distributor")
    )
    changes = deduplicate_updates(
        clean_updates(updates), ["distributor_id", "effective_date"]
    )
    events = initial_names.unionByName(
        changes, allowMissingColumns=True
    ).withColumnRenamed("effective_date", "valid_from")
    window = Window.partitionBy("distributor_id").orderBy(asc_nulls_first("valid_from"))
    return (
        events.withColumn(
            "repeated", equal_null("distributor", lag("distributor").over(window))
        )
        .filter(~col("repeated"))
        .select(
            "distributor_id",
            "valid_from",
            lead("valid_from").over(window).alias("valid_to"),
            "distributor",
        )
        .filter(col("distributor").isNotNull())
    )


def revenue_by_name_at_sale(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Aggregate monthly sales and revenue by the `build_name_history` name as of the sale date (null if none)."""
    daily_sales = sales.groupBy(col("distributor_id").alias("code"), "sale_date").agg(
        count("*").alias("sale_rows"), decimal_sum("amount").alias("revenue")
    )
    join_conditions = [
        col("code") == col("distributor_id"),
        col("valid_from").isNull() | (col("valid_from") <= col("sale_date")),
        col("valid_to").isNull() | (col("sale_date") < col("valid_to")),
    ]
    return (
        daily_sales.join(broadcast_if_small(history), join_conditions, "left")
        .groupBy("distributor", month_label("sale_date"))
        .agg(
            F.sum("sale_rows").alias("sale_rows"),
            F.sum("revenue").cast("double").alias("revenue"),
        )
    )


def run_upsert_distributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the updates to the stored register in two batches, replay the first, and read the table back."""
    data = Dataset(spark, data_dir)
    register = Register(spark, new_folder(spark, "register"))
    register.store_history(data.distributors)
    batches = split_loads(data.distributor_updates, ["update_id"], 2)
    for batch in [*batches, batches[0]]:
        register.apply(batch)
    return register.table.read()


def run_distributor_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each distributor's names with their validity intervals, and read the table back."""
    data = Dataset(spark, data_dir)
    store = ParquetStore(spark, new_folder(spark, "warehouse"))
    store.save(
        HISTORY_TABLE,
        build_name_history(data.distributors, data.distributor_updates),
        "overwrite",
    )
    return store.read(HISTORY_TABLE)


def run_revenue_by_name_at_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue by distributor name as of the sale date."""
    data = Dataset(spark, data_dir)
    return revenue_by_name_at_sale(
        data.sales, build_name_history(data.distributors, data.distributor_updates)
    )
