"""Test helpers for building DataFrames, comparing results, and running the reference SQL in DuckDB."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sellthrough import catalog


def make_df(schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from the given rows. Uses Arrow to avoid starting Python workers in each test."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return SparkSession.active().createDataFrame(
        pa.Table.from_pylist(records, arrow_schema), StructType.fromDDL(schema)
    )


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def stopped_at(target: object, method: str) -> Iterator[None]:
    """Simulate a crash by patching a method to raise ``InterruptedError``, and assert that the block raises it."""
    with mock.patch.object(target, method, side_effect=InterruptedError), pytest.raises(
        InterruptedError
    ):
        yield


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every Parquet write in the block."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", capture_and_write):
        yield plans


@contextmanager
def files_read_by_writes() -> Iterator[list[str]]:
    """Capture the input files of every Parquet write in the block. A file is listed once per write that reads it."""
    input_files = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        input_files.extend(writer._df.inputFiles())
        original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", capture_and_write):
        yield input_files


def data_file_mtimes(directory) -> dict[Path, int]:
    """Map each data file under a directory to its modification time, excluding pending files."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("part-*")
        if "_pending" not in path.parts
    }


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with one view per Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection


def query_clean_inputs(sql: str, data_dir) -> list[tuple]:
    """Run a DuckDB query against the cleaned inputs, such as ``sales``, and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(catalog.with_clean_input_ctes(sql)).fetchall()


def assert_matches_definition(
    result: DataFrame, query: catalog.Query, data_dir
) -> None:
    """Assert that a separately computed result matches the query's reference SQL."""
    assert_matches_sql(result, catalog.get_reference_sql(query), data_dir)


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir) -> None:
    """Assert that the result has the same column names, types and rows as the SQL query, ignoring row order."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a relative tolerance."""
    actual = sorted(
        map(tuple, actual.collect() if isinstance(actual, DataFrame) else actual),
        key=_sort_key,
    )
    expected = sorted(
        map(tuple, expected.collect() if isinstance(expected, DataFrame) else expected),
        key=_sort_key,
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_same_value, got, wanted)
        ), f"{got} is not {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> list[tuple]:
    return [
        (
            (0,)
            if v is None
            else (1,) if v != v else (2, round(v, 7) if isinstance(v, float) else v)
        )
        for v in row
    ]


def _same_value(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
