"""Partitioned Parquet tables whose incremental update cost scales with the size of the change, not the table."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_date
from pyspark.sql.types import StructType

from sellthrough.functions.columns import sum_columns
from sellthrough.functions.dates import month_key
from sellthrough.operators.joins import (
    is_small,
    prefilter_by_keys,
    unseen,
    null_safe_anti_join,
)
from sellthrough.sources import files
from sellthrough.sources.exchange import Exchange
from sellthrough.workspace import materialize

PARTITION_COLUMN = "partition_key"


class PartitionedTable:
    """A Parquet table partitioned by ``partition``, an integer expression such as a month key.

    Any Parquet reader can query it, but only one job may write at a time. Writers call `recover` first to
    complete any interrupted commit. The optional date column ``day`` must determine the partition. When it is
    set, files are sorted by it and lookups read only the relevant dates.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition: Column | None = None,
        day: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.exchange = Exchange(spark, path)
        self._stored_schema = f"{schema}, {PARTITION_COLUMN} int"
        self._partition = (lit(0) if partition is None else partition).alias(
            PARTITION_COLUMN
        )
        self._day = day

    def recover(self) -> "PartitionedTable":
        """Prepare for writing by creating the directory and completing any interrupted commit."""
        files.make_folder(self.spark, self.path)
        self.exchange.recover()
        return self

    def read(self, partitions: Sequence[int] | Column | None = None) -> DataFrame:
        """Return the current rows, optionally filtered by a partition list or a predicate on `PARTITION_COLUMN`."""
        df = self.spark.read.schema(self._stored_schema).parquet(self.path)
        if partitions is not None:
            df = df.filter(
                partitions
                if isinstance(partitions, Column)
                else col(PARTITION_COLUMN).isin(list(partitions))
            )
        return df.drop(PARTITION_COLUMN)

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Return the sorted, distinct partition values of ``df``."""
        return sorted(
            row[PARTITION_COLUMN]
            for row in df.select(self._partition).distinct().collect()
        )

    def near(self, df: DataFrame) -> DataFrame:
        """Read only the partitions and dates present in ``df``. The date range bounds the size of both lists."""
        if not self._day:
            return self.read(self.partitions_of(df))
        partition_days = (
            df.select(self._partition, unix_date(self._day)).distinct().collect()
        )
        dates_sql = (
            ", ".join(f"date_from_unix_date({day})" for _, day in partition_days)
            or "NULL"
        )
        return self.read(sorted({partition for partition, _ in partition_days})).filter(
            f"`{self._day}` IN ({dates_sql})"
        )

    def overwrite(self, df: DataFrame, gathered: bool = False) -> None:
        """Replace the whole table after ``df`` has been fully computed.

        Set ``gathered`` to skip the shuffle when rows are already clustered by partition, e.g. sorted by date.
        """
        existing_folders = {
            name.partition("/")[0]
            for name in files.list_data_files(self.spark, self.recover().path)
        }
        self.exchange.commit(
            self._writer(df, gathered=gathered).parquet,
            self.schema,
            sorted(existing_folders),
        )

    def append(
        self,
        df: DataFrame,
        change_id: int | None = None,
        apart_by: Column | None = None,
    ) -> None:
        """Append ``df`` in an all-or-nothing commit, writing separate files for each value of ``apart_by``.

        A change that repeats the last ``change_id`` is skipped as a replay.
        """
        self.exchange.commit(
            self._writer(df, apart_by).parquet, self.schema, change_id=change_id
        )

    def unseen(self, df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
        """Return rows whose keys (default: all columns) are not in the table. The keys must determine the partition."""
        batch_df = materialize(self.conform(df))
        keys = keys or self.schema.names
        existing_df = self.near(batch_df)
        if self._day and "distributor_id" in keys and not is_small(batch_df):
            # Even a large batch has few (date, distributor) pairs, and its late-arriving sales are sparse across them.
            existing_df = prefilter_by_keys(
                existing_df, batch_df, keys, [self._day, "distributor_id"]
            )
        return unseen(batch_df, existing_df, keys)

    def append_unseen(self, df: DataFrame, keys: Sequence[str] | None = None) -> None:
        """Append the `unseen` rows. This is idempotent and does not rewrite existing files."""
        self.append(self.unseen(df, keys))

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df`` by ``keys`` within the partitions it touches. ``df`` is evaluated more than once."""
        partitions = self.partitions_of(df)
        self.replace_partitions(
            null_safe_anti_join(self.read(partitions), df, keys).unionByName(
                self.conform(df)
            ),
            partitions,
        )

    def remove(self, df: DataFrame) -> None:
        """Delete the rows that match a row of ``df`` on all table columns."""
        partitions = self.partitions_of(df)
        self.replace_partitions(
            null_safe_anti_join(self.read(partitions), df, self.schema.names),
            partitions,
        )

    def accumulate(
        self, increments: DataFrame, keys: Sequence[str], change_id: int
    ) -> list[int]:
        """Add ``increments`` to the totals with matching keys and return the affected partitions."""
        partitions = self.partitions_of(increments)
        measures = (name for name in self.schema.names if name not in keys)
        totals = (
            self.read(partitions)
            .unionByName(self.conform(increments))
            .groupBy(*keys)
            .agg(*sum_columns(*measures))
        )
        self.replace_partitions(totals, partitions, change_id)
        return partitions

    def replace_rows(self, old_df: DataFrame, new_df: DataFrame) -> None:
        """Replace the stored rows ``old_df`` with ``new_df``, rewriting only partitions with changed or deleted rows."""
        signed_df = self.conform(old_df).withColumn("_sign", lit(-1))
        signed_df = signed_df.unionByName(
            self.conform(new_df).withColumn("_sign", lit(1))
        )
        net_counts = signed_df.groupBy(*self.schema.names).agg(
            F.sum("_sign").alias("_sign")
        )
        changes = materialize(net_counts.filter(col("_sign") != 0))
        deletes = changes.filter(col("_sign") < 0)
        inserts = changes.filter(col("_sign") > 0).drop("_sign")
        partitions = self.partitions_of(deletes)
        output_df = null_safe_anti_join(
            self.read(partitions), deletes, self.schema.names
        ).unionByName(inserts)
        self.exchange.commit(
            self._writer(output_df).parquet, self.schema, _partition_folders(partitions)
        )

    def replace_partitions(
        self, df: DataFrame, partitions: Sequence[int], change_id: int | None = None
    ) -> None:
        """Overwrite ``partitions`` with ``df``. A replayed ``change_id`` is skipped, as in `append`."""
        if partitions:
            self.exchange.commit(
                self._writer(df).parquet,
                self.schema,
                _partition_folders(partitions),
                change_id=change_id,
            )

    def conform(self, df: DataFrame, *extra_cols: Column) -> DataFrame:
        """Select and cast the columns of ``df`` to match the table schema, followed by any ``extra_cols``."""
        return df.select(
            *(col(field.name).cast(field.dataType) for field in self.schema),
            *extra_cols,
        )

    def _writer(
        self, df: DataFrame, apart_by: Column | None = None, gathered: bool = False
    ) -> DataFrameWriter:
        """Cluster rows by partition to avoid small files. Rebalancing still splits large partitions across tasks."""
        partition_cols = (
            [PARTITION_COLUMN] if apart_by is None else [PARTITION_COLUMN, "lot"]
        )
        df = (
            self.conform(df)
            if apart_by is None
            else self.conform(df, apart_by.alias("lot"))
        )
        df = df.select("*", self._partition)
        df = df if gathered else df.hint("rebalance", *partition_cols)
        if self._day:
            # Sorting by the remaining columns groups similar rows, which improves compression.
            df = df.sortWithinPartitions(
                *dict.fromkeys([*partition_cols, self._day, *self.schema.names])
            )
        return df.write.partitionBy(*partition_cols)


def month_partitioned_table(
    spark: SparkSession, path: str, schema: str
) -> PartitionedTable:
    """Return a sales table partitioned by month."""
    return PartitionedTable(
        spark, path, schema, month_key("sale_date"), day="sale_date"
    )


def lot_of(file_name: str) -> str | None:
    """Parse the ``apart_by`` value from the name of a file written by `PartitionedTable.append`; None if null."""
    value = re.search(r"-lot-(.+)\.c\d+\.", file_name)[1]
    return None if value == "__HIVE_DEFAULT_PARTITION__" else value


def _partition_folders(partitions: Sequence[int]) -> list[str]:
    return [f"{PARTITION_COLUMN}={partition}" for partition in partitions]
