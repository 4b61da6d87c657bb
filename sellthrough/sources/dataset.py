"""Access to the input tables read by the ``run_*`` functions."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sellthrough import schemas
from sellthrough.operators import cleaning
from sellthrough.sources.sizing import session_for_scan, split_row_groups
from sellthrough.sources.stores import TableStore

SALES_TABLE = "sales"
DISTRIBUTORS_TABLE = "distributors"

_ingested_store: ContextVar[TableStore | None] = ContextVar("ingested", default=None)


@contextmanager
def ingested_tables(tables: TableStore | None) -> Iterator[None]:
    """Within this context, read clean sales and distributors from ``tables`` instead of re-cleaning the raw data."""
    token = _ingested_store.set(tables)
    try:
        yield
    finally:
        _ingested_store.reset(token)


@dataclass
class Dataset:
    """A directory with one Parquet table, ``<name>.parquet``, per input. Only the tables used need to exist.

    Reading a large table rebinds ``spark`` to the result of `session_for_scan`. The original session is not modified.
    """

    spark: SparkSession
    folder: str | None

    @property
    def raw_sales(self) -> DataFrame:
        """The sales history, typed but not cleaned, in partitions small enough to fit in memory."""
        return split_row_groups(self._table("raw_sales", schemas.RAW_SALES_SCHEMA))

    @property
    def valid_sales(self) -> DataFrame:
        """The validated sales history, which may contain duplicates."""
        return (
            self.sales
            if _ingested_store.get()
            else cleaning.valid_sales(self.raw_sales)
        )

    @property
    def sales(self) -> DataFrame:
        """The cleaned, deduplicated sales history."""
        return _read_ingested_table(
            SALES_TABLE, schemas.SALES_SCHEMA
        ) or cleaning.clean_sales(self.raw_sales)

    def sorted_sales(self, sort_cols: Sequence[str]) -> DataFrame:
        """Return the clean sales, range-partitioned and sorted by ``sort_cols``, for jobs that write them."""
        if ingested := _read_ingested_table(SALES_TABLE, schemas.SALES_SCHEMA):
            return cleaning.deduplicate_sales(ingested, sort_cols)
        # Range partitioning already splits large row groups.
        return cleaning.clean_sales(
            self._table("raw_sales", schemas.RAW_SALES_SCHEMA), order=sort_cols
        )

    @property
    def distributors(self) -> DataFrame:
        """The cleaned lookup table of distributor IDs and names."""
        ingested = _read_ingested_table(DISTRIBUTORS_TABLE, schemas.DISTRIBUTORS_SCHEMA)
        return ingested or cleaning.clean_distributors(
            self._table("raw_distributors", schemas.DISTRIBUTORS_SCHEMA)
        )

    @property
    def distributor_updates(self) -> DataFrame:
        """Renames, inserts and deletes not yet applied to the distributors table."""
        return self._table("distributor_updates", schemas.DISTRIBUTOR_UPDATES_SCHEMA)

    @property
    def feed(self) -> DataFrame:
        """Raw sales messages that were received after the history was exported."""
        return self._table("sales_feed", schemas.SALES_FEED_SCHEMA)

    @property
    def sales_lines(self) -> DataFrame:
        """Archived lines of sales CSV files."""
        return self._table("sales_csv_lines", schemas.ARCHIVED_LINES_SCHEMA)

    @property
    def distributor_lines(self) -> DataFrame:
        """Archived lines of the distributors CSV file."""
        return self._table("distributor_csv_lines", schemas.ARCHIVED_LINES_SCHEMA)

    def _table(self, name: str, schema: str) -> DataFrame:
        if self.folder is None:
            raise ValueError(
                f"This job reads {name}, so it needs the folder of raw tables."
            )
        path = f"{self.folder}/{name}.parquet"
        df = self.spark.read.schema(schema).parquet(path)
        scan_session = session_for_scan(df)
        if scan_session is df.sparkSession:
            return df
        self.spark = scan_session
        return scan_session.read.schema(schema).parquet(path)


def _read_ingested_table(name: str, schema: str) -> DataFrame | None:
    store = _ingested_store.get()
    return store and store.read(name).to(StructType.fromDDL(schema))
