"""Storage backends for named tables, with consistent save mode semantics."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from sellthrough.sources import files
from sellthrough.sources.exchange import Exchange

SAVE_MODES = ("append", "overwrite", "ignore", "error")


class TableExistsError(RuntimeError):
    """Raised when saving to an existing table in ``error`` mode."""

    def __init__(self, name: str):
        super().__init__(f"Table {name} exists already.")


class ColumnMismatchError(RuntimeError):
    """Raised when the columns being saved do not match those of the existing table."""


@dataclass(frozen=True)
class SchemaDiff:
    """Columns added and removed relative to an existing table. Falsy if there are no differences."""

    added: tuple[str, ...] = ()
    removed: tuple[str, ...] = ()

    def __bool__(self) -> bool:
        return bool(self.added or self.removed)


class TableStore(ABC):
    """Base class for backends that read and write tables by name."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def save(
        self, name: str, df: DataFrame, mode: str = "error", redefine: bool = False
    ) -> SchemaDiff:
        """Save ``df`` as the table ``name``. Every mode creates the table if it is missing.

        If it exists, ``append`` adds the rows, ``overwrite`` replaces its contents, ``ignore`` does nothing
        and ``error`` raises `TableExistsError`. Columns are validated before any data is modified. They may
        change only in an overwrite with ``redefine``, which returns the schema diff.
        """
        if mode not in SAVE_MODES:
            raise ValueError(
                f"Unknown save mode {mode!r}; use one of {', '.join(SAVE_MODES)}."
            )
        schema_diff = (
            self._column_change(name, df)
            if mode in ("append", "overwrite")
            else SchemaDiff()
        )
        if schema_diff and not (redefine and mode == "overwrite"):
            raise ColumnMismatchError(
                f"The rows do not fit table {name}: {schema_diff}."
            )
        if schema_diff:
            self._redefine(name, df)
        else:
            self._write(name, df, mode)
        return schema_diff

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Read the whole table with its stored column types."""

    @abstractmethod
    def _target_columns(self, name: str, df: DataFrame) -> list[str]:
        """Return the table's columns, or those of ``df`` if the table did not exist."""

    @abstractmethod
    def _write(self, name: str, df: DataFrame, mode: str) -> None:
        """Write ``df`` without changing an existing table's columns."""

    @abstractmethod
    def _redefine(self, name: str, df: DataFrame) -> None:
        """Overwrite both the table's schema and its data."""

    def _column_change(self, name: str, df: DataFrame) -> SchemaDiff:
        target_columns = self._target_columns(name, df)
        return SchemaDiff(
            added=tuple(
                column for column in df.columns if column not in target_columns
            ),
            removed=tuple(
                column for column in target_columns if column not in df.columns
            ),
        )


class ParquetStore(TableStore):
    """Stores tables as Parquet directories under one root. Overwrites stage new data before modifying the table."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark)
        self.root = root

    def read(self, name: str) -> DataFrame:
        if (change := self._exchange(name).last_change()) and not change.complete:
            raise RuntimeError(
                f"Table {name} is being replaced. If that was interrupted, recover or save it."
            )
        return self.spark.read.parquet(f"{self.root}/{name}")

    def recover(self, name: str) -> None:
        """Complete an overwrite that was interrupted after its data was staged. Runs before every save."""
        self._exchange(name).recover()

    def _target_columns(self, name: str, df: DataFrame) -> list[str]:
        self.recover(name)
        return self._stored_or(name, df).columns

    def _write(self, name: str, df: DataFrame, mode: str) -> None:
        self.recover(name)
        table_path = f"{self.root}/{name}"
        if not files.exists(self.spark, table_path):
            df.write.parquet(table_path)
        elif mode == "overwrite":
            self._exchange(name).commit(
                df.write.parquet, df.schema, replaced_folders=[""]
            )
        elif mode == "append":
            if type_mismatches := sorted(
                set(df.dtypes) - set(self._stored_or(name, df).dtypes)
            ):
                raise ColumnMismatchError(
                    f"Table {name} stores these columns under other types: {type_mismatches}."
                )
            df.write.parquet(table_path, mode="append")
        elif mode == "error":
            raise TableExistsError(name)

    def _redefine(self, name: str, df: DataFrame) -> None:
        self._write(name, df, "overwrite")

    def _stored_or(self, name: str, default_df: DataFrame) -> DataFrame:
        """Read the table, or return ``default_df`` if it does not exist."""
        try:
            return (
                self.read(name)
                if files.exists(self.spark, f"{self.root}/{name}")
                else default_df
            )
        except AnalysisException as error:
            # An interrupted write leaves a directory with no data files, which must not block a rerun.
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                return default_df
            raise

    def _exchange(self, name: str) -> Exchange:
        return Exchange(
            self.spark, f"{self.root}/{name}", f"{self.root}/_pending/{name}"
        )


@dataclass(frozen=True)
class TableMapping:
    """Physical names for a table and its leading columns. Unmapped columns keep their names."""

    table: str
    columns: Mapping[str, str]


class RenamedStore(TableStore):
    """Wraps another store, mapping logical table and column names to the physical names its readers expect."""

    def __init__(self, store: TableStore, mappings: Mapping[str, TableMapping]):
        super().__init__(store.spark)
        self.store = store
        self.names = mappings

    def read(self, name: str) -> DataFrame:
        df = self.store.read(self._stored_as(name).table)
        return df.toDF(*self._own_names(name, df.columns))

    def _target_columns(self, name: str, df: DataFrame) -> list[str]:
        return self._own_names(
            name, self.store._target_columns(*self._translated(name, df))
        )

    def _write(self, name: str, df: DataFrame, mode: str) -> None:
        self.store._write(*self._translated(name, df), mode)

    def _redefine(self, name: str, df: DataFrame) -> None:
        self.store._redefine(*self._translated(name, df))

    def _stored_as(self, name: str) -> TableMapping:
        return self.names.get(name, TableMapping(name, {}))

    def _translated(self, name: str, df: DataFrame) -> tuple[str, DataFrame]:
        mapping = self._stored_as(name)
        mapped_cols = (
            df[logical].alias(physical) for logical, physical in mapping.columns.items()
        )
        return mapping.table, df.select(
            *mapped_cols, *(col for col in df.columns if col not in mapping.columns)
        )

    def _own_names(self, name: str, physical_columns: list[str]) -> list[str]:
        physical_to_logical = {
            physical: logical
            for logical, physical in self._stored_as(name).columns.items()
        }
        return [physical_to_logical.get(column, column) for column in physical_columns]
