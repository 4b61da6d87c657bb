"""Tests that incremental tables match a full rebuild regardless of how batches are split, replayed or interrupted."""

import datetime
import math

import pytest
from pyspark.sql.functions import col

from sellthrough.distributors.register import Register
from sellthrough.plans import incremental
from sellthrough.schemas import (
    DISTRIBUTOR_UPDATES_SCHEMA,
    DISTRIBUTORS_SCHEMA,
    SALES_SCHEMA,
    SALES_FEED_SCHEMA,
)
from sellthrough.sources import exchange, keyed
from sellthrough.sources.dataset import Dataset
from sellthrough.sources.loads import ARRIVAL_ORDER_COLUMNS, split_loads
from sellthrough.sources.partitioned import (
    PARTITION_COLUMN,
    PartitionedTable,
    month_partitioned_table,
)
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    data_file_mtimes,
    files_read_by_writes,
    make_df,
    get_physical_plan,
    stopped_at,
)

COUNTS_SCHEMA = "id int, n bigint"


@pytest.fixture
def counts(spark, tmp_path) -> PartitionedTable:
    """Create a table partitioned by the last digit of the id."""
    table = PartitionedTable(spark, str(tmp_path), COUNTS_SCHEMA, col("id") % 10)
    table.overwrite(make_df(COUNTS_SCHEMA, [(1, 1), (11, 1), (2, 1), (3, 1)]))
    return table


def test_replace_rows_rewrites_only_changed_partitions_and_can_empty_one(
    counts, tmp_path
):
    mtimes_before = data_file_mtimes(tmp_path / "partition_key=3")
    counts.replace_rows(
        make_df(COUNTS_SCHEMA, [(1, 1), (2, 1), (3, 1)]),
        make_df(COUNTS_SCHEMA, [(1, 5), (3, 1), (4, None)]),
    )
    assert_same_rows(counts.read(), [(1, 5), (11, 1), (3, 1), (4, None)])
    assert mtimes_before and mtimes_before == data_file_mtimes(
        tmp_path / "partition_key=3"
    )


@pytest.mark.parametrize(
    "step", [(exchange.Exchange, "_complete"), (exchange, "_flattened")]
)
def test_interrupted_change_is_recovered_and_replay_is_skipped(counts, step):
    increments_df = make_df(COUNTS_SCHEMA, [(1, 10), (5, 10)])
    with stopped_at(*step):
        counts.accumulate(increments_df, ["id"], change_id=7)
    counts.recover().accumulate(increments_df, ["id"], change_id=7)
    assert_same_rows(counts.read(), [(1, 11), (11, 1), (2, 1), (3, 1), (5, 10)])


def test_batches_contain_every_row_once_in_order():
    arrivals = [-(2**63), -5, 0, 0, 0, 7, 2**63 - 1]
    batches = split_loads(make_df("arrival bigint", zip(arrivals)), ["arrival"], 4)
    assert [
        value for batch_df in batches for (value,) in batch_df.collect()
    ] == arrivals


@pytest.mark.parametrize("outliers", [0, 1])
def test_batches_are_balanced_with_skewed_arrival_times(outliers):
    timestamps = [datetime.datetime(224, 1, 1)] * outliers + [
        datetime.datetime(2025, 1, 1)
    ] * (90 - outliers)
    feed_df = make_df(
        "received_at timestamp_ntz, message_id bigint", zip(timestamps, range(90))
    )
    assert [
        batch_df.count() for batch_df in split_loads(feed_df, ARRIVAL_ORDER_COLUMNS, 3)
    ] == [30, 30, 30]


def test_batch_is_compared_only_with_stored_sales_on_matching_dates(
    spark, tmp_path, as_on_a_cluster
):
    sales = [
        (datetime.date(2024, 1, 1 + n % 30), 1, n, "Ana", 1.0, 2.0) for n in range(300)
    ]
    table = month_partitioned_table(spark, str(tmp_path), SALES_SCHEMA)
    batch_df = make_df(SALES_SCHEMA, [sales[4], (*sales[4][:5], 9.0)])
    table.overwrite(make_df(SALES_SCHEMA, sales))
    assert table.near(batch_df).count() == 10 and [
        row.amount for row in table.unseen(batch_df).collect()
    ] == [9.0]
    assert "EqualTo(sale_date,2024-01-05)" in get_physical_plan(
        table.unseen(batch_df), "formatted"
    )


def test_upsert_does_not_touch_base_table_until_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "LOG_SHARE", 100)
    table = keyed.KeyedTable(
        spark, str(tmp_path), COUNTS_SCHEMA, ["id"], col("n").cast("int")
    )
    table.overwrite(make_df(COUNTS_SCHEMA, [(1, 1), (2, 1), (3, 3)]))
    with monkeypatch.context() as patch:
        patch.setattr(table.base, "read", None)
        table.upsert(
            make_df(COUNTS_SCHEMA, [(1, 5), (4, 1)]),
            1,
            removed=make_df(COUNTS_SCHEMA, [(1, 1), (2, 1)]),
        )
        table.upsert(make_df(COUNTS_SCHEMA, [(4, 2)]), 2)
    expected = [(1, 5), (3, 3), (4, 2)]
    assert_same_rows(table.base.read(), [(1, 1), (2, 1), (3, 3)])
    assert_same_rows(table.read(), expected)
    assert_same_rows(table.read(col(PARTITION_COLUMN) <= 3), expected[1:])
    with stopped_at(table, "_clear_log"):
        table.compact()
    table.compact()
    table.upsert(make_df(COUNTS_SCHEMA, [(4, 99)]), 2)
    assert_same_rows(table.base.read(), expected)
    assert table.log.read().isEmpty() and not list(tmp_path.rglob("draft-*"))


def test_merge_is_append_only_across_split_and_replayed_batches(
    spark, awkward, tmp_path
):
    dataset = Dataset(spark, awkward)
    ledger = incremental.SalesLedger(spark, str(tmp_path))
    ledger.store_history(dataset.sales)
    mtimes_before = data_file_mtimes(tmp_path)
    first_df, second_df, third_df = split_loads(dataset.feed, ARRIVAL_ORDER_COLUMNS, 3)
    for batch_df in (first_df, second_df, first_df, third_df):
        ledger.apply(batch_df)
    assert mtimes_before.items() < data_file_mtimes(tmp_path).items()
    assert_matches_definition(
        ledger.table.read(), incremental.run_merge_feed_sales, awkward
    )


def test_first_purchases_are_independent_of_batch_order(spark, awkward, tmp_path):
    dataset = Dataset(spark, awkward)
    first_purchases = incremental.FirstPurchaseTable(spark, str(tmp_path))
    first_purchases.store_history(dataset.valid_sales)
    for batch_df in reversed(split_loads(dataset.feed, ["message_id"], 2)):
        first_purchases.apply(batch_df)
    assert_matches_definition(
        first_purchases.table.read(),
        incremental.run_incremental_first_purchase,
        awkward,
    )


def test_late_refund_marks_day_inactive_after_interrupted_update_is_retried(
    spark, tmp_path
):
    report = incremental.SellingDaysTable(
        spark, str(tmp_path), make_df(DISTRIBUTORS_SCHEMA, [(1, "North")])
    )
    report.store_history(
        make_df(
            SALES_SCHEMA,
            [
                (datetime.date(2024, month, 5), 1, 9, "Ana", 1.0, 8.0)
                for month in (1, 2)
            ],
        )
    )
    received_at = datetime.datetime(2025, 1, 1)
    messages = [
        (1, received_at, "05/02/2024", 1, 9, "Ana", -1.0, -8.0),
        (2, received_at, "05/01/2024", 1, 9, "Ana", 1.0, 8.0),
    ]
    with stopped_at(report.sales, "append"):
        report.apply(make_df(SALES_FEED_SCHEMA, messages))
    report.apply(make_df(SALES_FEED_SCHEMA, messages))
    expected = [
        ("North", "2024|01", 31, 1, 30, False),
        ("North", "2024|02", 29, 0, 29, True),
    ]
    assert_same_rows(report.table.read(), expected)
    assert report.sales.read().count() == 3


def test_selling_days_update_reads_stored_sales_once(spark, tmp_path):
    report = incremental.SellingDaysTable(
        spark, str(tmp_path), make_df(DISTRIBUTORS_SCHEMA, [(1, "North")])
    )
    report.store_history(
        make_df(SALES_SCHEMA, [(datetime.date(2024, 1, 5), 1, 9, "Ana", 2.0, 8.0)])
    )
    (history_file,) = report.sales.read().inputFiles()
    for message_id, refund, active_days in [(1, -3.0, 1), (2, -5.0, 0)]:
        message = (
            message_id,
            datetime.datetime(2025, 1, message_id),
            "2024-01-05",
            1,
            9,
            "Ana",
            -1.0,
            refund,
        )
        with files_read_by_writes() as input_files:
            report.apply(make_df(SALES_FEED_SCHEMA, [message]))
        assert input_files.count(history_file) == 1
        assert_same_rows(
            report.table.read(),
            [("North", "2024|01", 31, active_days, 31 - active_days, True)],
        )


def test_edge_case_sales_are_aggregated_once_when_another_batch_precedes_retry(
    spark, tmp_path
):
    report = incremental.SellingDaysTable(
        spark, str(tmp_path), make_df(DISTRIBUTORS_SCHEMA, [(1, "North")])
    )
    days = [datetime.date(2024, 1, day) for day in (5, 6, 7)]
    received_at = datetime.datetime(2025, 1, 1)
    report.store_history(
        make_df(
            SALES_SCHEMA,
            [(days[0], 1, 9, None, None, 0.1), (days[1], 1, 9, "", math.nan, None)],
        )
    )
    # Synthetic messages: a duplicate, an already stored sale, missing measures, and unknown and null distributor IDs.
    interrupted_batch = [
        *[(1, received_at, "2024-01-05", 1, 9, None, None, 0.2)] * 2,
        (2, received_at, "05/01/2024", 1, 9, None, None, 0.1),
        (3, received_at, "2024-01-06", 1, 9, "", 1.0, math.inf),
        (4, received_at, "2024-01-07", 2, 9, "Ana", 1.0, 2e9),
        (5, received_at, "2024-01-07", None, 9, "Ana", 1.0, 1.0),
    ]
    with stopped_at(report.sales, "append"):
        report.apply(make_df(SALES_FEED_SCHEMA, interrupted_batch))
    for messages in (
        [(6, received_at, "2024-01-05", 1, 9, None, None, -0.3)],
        interrupted_batch,
        [],
    ):
        report.apply(make_df(SALES_FEED_SCHEMA, messages))
    assert_same_rows(
        report.totals.read(),
        [(1, days[0], None, 0), (1, days[1], 1, None), (2, days[2], 1, 2 * 10**9)],
    )
    assert_same_rows(
        report.table.read(),
        [("North", "2024|01", 31, 1, 30, True), (None, "2024|01", 31, 0, 31, True)],
    )


def test_backdated_update_does_not_override_later_rename_or_delete(spark, tmp_path):
    early = datetime.date(2023, 1, 1)
    late = datetime.date(2024, 1, 1)
    register = Register(spark, str(tmp_path))
    register.store_history(
        make_df(
            DISTRIBUTORS_SCHEMA, [(1, "One"), (2, "Two"), (2, "Deux"), (3, "Three")]
        )
    )
    register.apply(
        make_df(
            DISTRIBUTOR_UPDATES_SCHEMA,
            [(1, late, 1, None, True), (2, late, 2, " Second ", False)],
        )
    )
    register.apply(
        make_df(
            DISTRIBUTOR_UPDATES_SCHEMA,
            [
                (2 + distributor_id, early, distributor_id, "Old", False)
                for distributor_id in (1, 2, 4)
            ],
        )
    )
    assert_same_rows(
        register.table.read(),
        [(2, "Second", 2, late), (3, "Three", None, None), (4, "Old", 6, early)],
    )
