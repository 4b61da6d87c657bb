"""Test save modes on Parquet directories and on an embedded, in-process SQL database."""

import datetime
import math
import sys

import pytest
from pyspark.sql.functions import lit

from sellthrough.operators.joins import lookup_join
from sellthrough.schemas import SALES_SCHEMA
from sellthrough.sources.exchange import Exchange
from sellthrough.sources.stores import ColumnMismatchError, ParquetStore
from tests.support import assert_same_rows, make_df, stopped_at

OLD, NEW = [(1, "old"), (2, None)], [(3, "new")]


def table(rows: list[tuple]):
    return make_df("id int, name string", rows).coalesce(1)


def test_temp_directory_from_interrupted_write_does_not_block_rerun(spark, tmp_path):
    (tmp_path / "sales" / "_temporary").mkdir(parents=True)
    store = ParquetStore(spark, str(tmp_path))
    store.save("sales", table(NEW), "overwrite")
    assert_same_rows(store.read("sales"), NEW)


def test_interrupted_overwrite_is_detected_and_recoverable(spark, tmp_path):
    store = ParquetStore(spark, str(tmp_path))
    store.save("kept", table(OLD))
    with stopped_at(Exchange, "_overwrite_with_no_rows"):
        store.save("kept", table(NEW), "overwrite")
    with pytest.raises(RuntimeError, match="being replaced"):
        store.read("kept")
    store.recover("kept")
    assert_same_rows(store.read("kept"), NEW)


def test_parquet_table_can_be_overwritten_from_itself(spark, tmp_path):
    store = ParquetStore(spark, str(tmp_path))
    store.save("kept", table(OLD))
    store.save("kept", store.read("kept").filter("id = 1"), "overwrite")
    assert_same_rows(store.read("kept"), OLD[:1])
    assert len(list(tmp_path.rglob("part-*"))) == 1


def test_append_rejects_mismatched_column_types(spark, tmp_path):
    store = ParquetStore(spark, str(tmp_path))
    store.save("kept", table(OLD))
    with pytest.raises(ColumnMismatchError):
        store.save("kept", table(NEW).withColumn("id", lit("three")), "append")
    assert_same_rows(store.read("kept"), OLD)
