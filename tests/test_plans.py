"""Test physical plan properties that affect performance at scale but are not visible in query results."""

import re

import pytest

from sellthrough import catalog
from sellthrough.reports.new_customers import first_purchase_dates, new_customer_matrix
from sellthrough.reports.rankings import top_sellers
from sellthrough.reports.selling_days import selling_days
from sellthrough.sources.dataset import Dataset
from tests.support import get_physical_plan


@pytest.fixture
def data(spark, small) -> Dataset:
    return Dataset(spark, small)


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def test_first_purchase_dates_prunes_columns_pushes_down_filters_and_shuffles_once(
    data,
):
    plan = get_physical_plan(first_purchase_dates(data.sales), "formatted")
    assert (
        "ReadSchema: struct<sale_date:string,distributor_id:bigint,customer_id:bigint>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(distributor_id), IsNotNull(customer_id)]" in plan
    assert count_shuffles(get_physical_plan(first_purchase_dates(data.sales))) == 1


def test_cleaning_parses_dates_once_and_partially_deduplicates_before_shuffle(data):
    plan = get_physical_plan(data.sales)
    assert plan.count("octet_length") == 1
    assert re.findall("HashAggregate|Exchange", plan) == [
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]


@pytest.mark.parametrize(
    "report",
    [selling_days, top_sellers, lambda *tables: new_customer_matrix(*tables, ["x"])],
)
def test_standard_reports_scan_sales_once_and_use_jvm_hash_aggregation(data, report):
    plan = get_physical_plan(report(data.sales, data.distributors), "formatted")
    assert plan.count("raw_sales.parquet") == 1
    assert not re.search("Python|SortAggregate|ObjectHashAggregate|SortMergeJoin", plan)


def test_rankings_apply_window_group_limit_before_shuffle(data):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial",
        get_physical_plan(top_sellers(data.sales, data.distributors)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "cohort_retention",
        "column_profile",
        "customer_switches",
        "distributor_overlap",
        "distributor_scorecard",
        "revenue_by_name_at_sale",
        "revenue_rollup",
        "rolling_active_customers",
        "seller_productivity",
        "seller_rank_movement",
    ],
)
def test_no_cross_join_and_no_single_partition(spark, small, as_on_a_cluster, name):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition",
        get_physical_plan(catalog.discover_queries()[name](spark, small)),
    )
