"""Tests of analyses on small synthetic inputs with manually calculated expected results."""

import datetime

from sellthrough.customers.retention import compute_revenue_bridge
from sellthrough.quality.lateness import ranking_restatement
from sellthrough.quality.uploads import find_recoverable_sales, upload_report
from sellthrough.schemas import ARCHIVED_LINES_SCHEMA, RAW_SALES_SCHEMA, SALES_SCHEMA
from tests.support import assert_same_rows, make_df, get_physical_plan


def day(month: int, day_of_month: int = 5) -> datetime.date:
    return datetime.date(2024, month, day_of_month)


def test_revenue_bridge_reconciles_consecutive_months():
    spending = {1: {1: 10.0, 2: 14.0, 3: 9.0}, 2: {1: 20.0, 3: 6.0}, 3: {2: 3.0}}
    sales = [
        (day(month), 1, customer, None, 1.0, amount)
        for customer in spending
        for month, amount in spending[customer].items()
    ]
    # Measures: previous revenue, new, reactivation, expansion, contraction, churn and current revenue.
    expected = [
        (1, "2024|01", 0.0, 30.0, 0.0, 0.0, 0.0, 0.0, 30.0),
        (1, "2024|02", 30.0, 3.0, 0.0, 4.0, 0.0, -20.0, 17.0),
        (1, "2024|03", 17.0, 0.0, 6.0, 0.0, -5.0, -3.0, 15.0),
    ]
    assert_same_rows(compute_revenue_bridge(make_df(SALES_SCHEMA, sales)), expected)


def test_upload_report_classifies_lines_as_rejected_duplicate_or_new():
    files = {
        1: [
            "header",
            "2024-01-05;1;7;Ana;1;10",
            "05/01/2024;1;7; Ana;1;10.0",
            "",
            "page 2",
            "2024-02-05;1;7;Ana;1;4",
        ],
        2: ["header", "2024-02-05;1;7;Ana;1;4"],
    }
    lines_df = make_df(
        ARCHIVED_LINES_SCHEMA,
        [(file, *line) for file in files for line in enumerate(files[file], 1)],
    )
    expected = [
        (1, 4, 1, 1, 2, 14.0, day(1), day(2)),
        (2, 1, 0, 1, 0, 0.0, day(2), day(2)),
    ]
    assert_same_rows(upload_report(lines_df), expected)


def test_recoverable_sales_are_deduplicated_and_exclude_existing_sales():
    dates = [
        "2024-01-05",
        " 2024-01-05",
        "2024-2-5",
        "05.02.2024",
        "05/03/24",
        "31/02/2024",
        None,
    ]
    raw_df = make_df(
        RAW_SALES_SCHEMA,
        [
            (date, 1, customer, "Ana ", 1.0, 2.0)
            for date in dates
            for customer in (7, None)
        ],
    )
    assert_same_rows(
        find_recoverable_sales(raw_df),
        [(day(month), 1, 7, "Ana", 1.0, 2.0) for month in (2, 3)],
    )


def test_restatement_reports_ranks_beyond_top_n_without_global_sort():
    history = [
        (day(1), 1, 9, seller, 1.0, amount)
        for seller, amount in zip("ABCD", [40.0, 30.0, 20.0, None])
    ]
    feed = [
        history[0],
        (day(1, 6), 1, 9, "B", 1.0, -35.0),
        (day(1), 1, 9, "E", 1.0, 20.0),
    ]
    feed.append((day(2), 1, 9, "A", 1.0, 1.0))
    changes_df = ranking_restatement(
        make_df(SALES_SCHEMA, history), make_df(SALES_SCHEMA, feed), n=2
    )
    assert "rangepartitioning" not in get_physical_plan(changes_df)
    assert_same_rows(
        changes_df,
        [("2024|01", 1, "B", 2, 4, 30.0, -5.0), ("2024|01", 1, "C", 3, 2, 20.0, 20.0)],
    )
