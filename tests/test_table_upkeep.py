"""Releases, compaction and withdrawals produce exactly the expected rows, even when interrupted."""

import datetime

import pytest
from pyspark.sql.functions import col, floor, least, lit, sign, xxhash64

from sellthrough import catalog
from sellthrough.plans import housekeeping
from sellthrough.plans.releases import ReleaseStore
from sellthrough.plans.withdrawal import UploadLedger
from sellthrough.schemas import ARCHIVED_LINES_SCHEMA, DISTRIBUTORS_SCHEMA, SALES_SCHEMA
from sellthrough.sources import exchange
from sellthrough.sources.compaction import (
    compact_files,
    files_by_partition,
    is_small_file,
)
from sellthrough.sources.partitioned import PartitionedTable, month_partitioned_table
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    data_file_mtimes,
    make_df,
    query_clean_inputs,
    settings,
    stopped_at,
    written_plans,
)


def test_compaction_preserves_all_sales(spark, awkward):
    expected_sql = """
        SELECT year_month, count(DISTINCT arrival), count(*), count(DISTINCT customer_id),
            coalesce(sum(exact_amount), 0)::DOUBLE
        FROM (
            SELECT sale_date, distributor_id, customer_id, seller, quantity, amount, exact_amount,
                strftime(sale_date, '%Y|%m') AS year_month,
                min(coalesce(received_at::DATE, DATE '0001-01-01')) AS arrival
            FROM valid_rows WHERE origin <> 'files' GROUP BY ALL
        )
        GROUP BY year_month
    """
    monthly_stats = housekeeping.run_compact_sales_table(spark, awkward).collect()
    assert_same_rows(
        [row[:2] + row[5:] for row in monthly_stats],
        query_clean_inputs(expected_sql, awkward),
    )
    assert all(
        row.files_before >= row.loads and row.files_after == row.small_files_after == 1
        for row in monthly_stats
    )


def test_loads_are_stored_without_intermediate_write(spark, awkward):
    with written_plans() as plans, stopped_at(exchange.Exchange, "_complete"):
        housekeeping.run_compact_sales_table(spark, awkward)
    assert len(plans) == 1


def test_report_counts_distinct_input_loads_regardless_of_file_count(spark, tmp_path):
    table = month_partitioned_table(spark, str(tmp_path), SALES_SCHEMA)
    schema = f"{SALES_SCHEMA}, load int"
    year_224, january, february, march = datetime.date(224, 1, 5), *(
        datetime.date(2024, n, 5) for n in (1, 2, 3)
    )
    table.append(
        make_df(schema, [(day, 1, 8, "Ana", 1.0, 2.0, 7) for day in (january, march)]),
        apart_by=col("load"),
    )
    date_load_pairs = [(january, load) for load in (-(2**31), -5, 5, 5, 5, None)] + [
        (february, None),
        (year_224, 0),
    ]
    loads_df = make_df(
        schema, [(day, 1, 9, None, None, 1.0, load) for day, load in date_load_pairs]
    )
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
        report = housekeeping.store_and_compact(loads_df, table)
    expected = [
        ("0224|01", 1, 1, 1, 1, 1, 1, 1.0),
        ("2024|01", 3, 7, 1, 1, 7, 2, 8.0),
        ("2024|02", 0, 1, 1, 1, 1, 1, 1.0),
        ("2024|03", None, 1, 1, 1, 1, 1, 2.0),
    ]
    assert_same_rows(report, expected)


@pytest.mark.parametrize(
    "step", [(exchange.Exchange, "_overwrite_with_no_rows"), (exchange, "_flattened")]
)
def test_interrupted_compaction_preserves_rows_and_skips_large_files(
    spark, tmp_path, step
):
    table = PartitionedTable(
        spark, str(tmp_path), "id bigint, n bigint", sign("id").cast("int")
    )
    target_bytes = 12_000
    df = spark.range(-5, 3000).withColumn("n", xxhash64("id"))
    table.append(df, apart_by=least(floor(col("id") / 50), lit(40)))
    before = files_by_partition(spark, str(tmp_path))
    with stopped_at(*step):
        compact_files(spark, str(tmp_path), target_bytes)
    compact_files(spark, str(tmp_path), target_bytes)
    after = files_by_partition(spark, str(tmp_path))
    compacted_mtimes = data_file_mtimes(tmp_path)
    assert_same_rows(table.read(), df)
    assert after[-1] == before[-1] and after[1].keys() & before[1].keys() == {
        max(before[1], key=before[1].get)
    }
    assert sum(is_small_file(size, target_bytes) for size in after[1].values()) <= 1
    assert all(
        size <= 2 * target_bytes
        for name, size in after[1].items()
        if name not in before[1]
    )
    compact_files(spark, str(tmp_path), target_bytes)
    assert data_file_mtimes(tmp_path) == compacted_mtimes


def test_sale_is_retained_until_all_its_source_files_are_withdrawn(spark, tmp_path):
    files = {
        1: ["2024-01-01;1;7", "2024-01-01;1;7", "2024-02-02;1;7", "2024-01-01;1;8"],
        2: ["02/02/2024;1;7"],
    }
    files[3] = ["2024-03-03;1;7"]
    ledger = UploadLedger(spark, str(tmp_path))
    ledger.store(
        make_df(
            ARCHIVED_LINES_SCHEMA,
            [(file, *line) for file in files for line in enumerate(files[file], 2)],
        )
    )
    mtimes_before = data_file_mtimes(tmp_path / "sales")
    with stopped_at(ledger.sales, "replace_rows"):
        ledger.withdraw(1)
    for file, remaining_months in [(1, [2, 3]), (1, [2, 3]), (2, [3])]:
        ledger.withdraw(file)
        expected_dates = [
            datetime.date(2024, month, month) for month in remaining_months
        ]
        assert_same_rows(ledger.sales.read().select("sale_date"), zip(expected_dates))
        assert_same_rows(ledger.firsts.read(), [(1, 7, expected_dates[0])])
    assert data_file_mtimes(tmp_path / "sales").items() < mtimes_before.items()


@pytest.mark.parametrize(
    "name, rows", [("compact_sales_table", 0), ("legacy_layout_refresh", 37)]
)
def test_empty_inputs_are_handled(spark, empty, name, rows):
    assert catalog.discover_queries()[name](spark, empty).count() == rows
