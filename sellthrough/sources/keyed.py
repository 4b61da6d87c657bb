"""Merge-on-read tables for upserts where each batch touches a few rows across many partitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct

from sellthrough.operators.joins import null_safe_semi_join, null_safe_anti_join
from sellthrough.sources import files
from sellthrough.sources.partitioned import PARTITION_COLUMN, PartitionedTable

# Compact once the log exceeds this fraction of the base table's size, to amortize each rewrite over many changes.
LOG_SHARE = 0.25


class KeyedTable:
    """A partitioned ``base`` table with one row per key, plus a change log in its ``_changes`` subdirectory.

    Upserts append to the log without reading existing rows. `read` merges the log with the base, whereas a plain
    Parquet reader sees the table as of the last `compact`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        partition: Column,
    ):
        self.spark = spark
        self.keys = list(keys)
        self.base = PartitionedTable(spark, path, schema, partition)
        self.log = PartitionedTable(
            spark, f"{path}/_changes", f"{schema}, version bigint, removed boolean"
        )
        self._partition = partition

    def recover(self) -> "KeyedTable":
        """Prepare for writing by creating the directories and completing any interrupted commit."""
        self.base.recover()
        self.log.recover()
        return self

    def read(self, partition_filter: Column | None = None) -> DataFrame:
        """Return the current rows, optionally filtered by a predicate on `PARTITION_COLUMN`.

        Partition filtering is only correct if a key's merged row depends solely on its latest version.
        """
        base_df = self.base.read(partition_filter)
        log_df = self.log.read()
        if not self._bytes(self.log):
            return base_df
        merged_df = self._merged(
            null_safe_semi_join(base_df, log_df, self.keys), log_df
        )
        if partition_filter is not None:
            merged_df = (
                merged_df.withColumn(PARTITION_COLUMN, self._partition)
                .filter(partition_filter)
                .drop(PARTITION_COLUMN)
            )
        return null_safe_anti_join(base_df, log_df, self.keys).unionByName(merged_df)

    def overwrite(self, df: DataFrame) -> None:
        """Replace the whole table."""
        self.recover().base.overwrite(df)
        self._clear_log()

    def next_version(self) -> int:
        """Return a version number greater than all previous ones."""
        last_change = self.log.exchange.last_change()
        return ((last_change and last_change.id) or 0) + 1

    def upsert(
        self,
        df: DataFrame,
        version: int | None = None,
        removed: DataFrame | None = None,
    ) -> None:
        """Upsert ``df`` at ``version`` and delete the keys in ``removed`` that are not also in ``df``.

        Versions must increase. A call that repeats the last version is skipped as a replay.
        """
        entries = self.base.conform(df, lit(False).alias("removed"))
        if removed is not None:
            entries = entries.unionByName(
                self.base.conform(removed, lit(True).alias("removed"))
            )
        self.log.append(entries.withColumn("version", lit(version or 0)), version)
        if self._bytes(self.log) > LOG_SHARE * self._bytes(self.base):
            self.compact()

    def compact(self) -> None:
        """Merge the log into the base table, then clear it. The merge is idempotent, so an interruption is safe."""
        log_df = self.recover().log.read()
        existing_df = null_safe_semi_join(self.base.read(), log_df, self.keys)
        self.base.replace_rows(existing_df, self._merged(existing_df, log_df))
        self._clear_log()

    def merge(self, versions: DataFrame) -> DataFrame:
        """Return at most one row per key. By default, keep the latest version unless it is a tombstone."""
        latest = max_by(struct(*versions.columns), struct("version", ~col("removed")))
        return (
            versions.groupBy(*self.keys)
            .agg(latest.alias("newest"))
            .select("newest.*")
            .filter(~col("removed"))
        )

    def _merged(self, existing_df: DataFrame, log_df: DataFrame) -> DataFrame:
        base_versions = existing_df.withColumns(
            {"version": lit(-1), "removed": lit(False)}
        )
        return self.base.conform(self.merge(base_versions.unionByName(log_df)))

    def _clear_log(self) -> None:
        if self._bytes(self.log):
            self.log.overwrite(self.log.read().limit(0))

    def _bytes(self, table: PartitionedTable) -> int:
        return sum(files.list_data_files(self.spark, table.path).values())
