"""Tests of sketches, sampling and PageRank, which have no reference SQL, against exact non-Spark results."""

import bisect
import datetime
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import add_months, col, desc, lit, when

from sellthrough.quality.sampling import draw_audit_sample, run_audit_sample
from sellthrough.schemas import SALE_COLUMNS
from sellthrough.sellers.network import run_seller_pull_rank
from sellthrough.sketches import customer_counts, distributions
from sellthrough.sources.dataset import Dataset
from tests.brute_force import reference_page_rank
from tests.support import assert_same_rows, query_clean_inputs


@pytest.fixture(params=["awkward", "empty", "medium"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def test_customer_counts_are_within_tolerance_and_row_counts_are_exact(spark, tables):
    exact_sql = """
        SELECT distributor_id, period, count(*), count(DISTINCT customer_id)
        FROM (SELECT *, unnest([year_month, sale_year::VARCHAR, 'all']) AS period FROM sales)
        GROUP BY GROUPING SETS ((distributor_id, period), (period))
    """
    expected = {
        tuple(group): customers
        for *group, customers in query_clean_inputs(exact_sql, tables)
    }
    estimates = customer_counts.run_approx_customer_counts(spark, tables).collect()
    assert_same_rows([row[:3] for row in estimates], expected)
    assert all(
        abs(row.customers - expected[row[:3]]) <= max(2, 0.05 * expected[row[:3]])
        for row in estimates
    )


def test_high_cardinality_sketches_are_bounded_in_size_and_mergeable(spark):
    sales_df = spark.range(600_000).select(
        lit(1).alias("distributor_id"),
        (col("id") % 250_000).alias("customer_id"),
        add_months(
            lit(datetime.date(2024, 1, 1)), (col("id") / 200_000).cast("int")
        ).alias("sale_date"),
    )
    sketches_df = customer_counts.customer_sketches(sales_df)
    assert all(len(row.sketch) < 2**14 + 100 for row in sketches_df.collect())
    estimates = dict(
        customer_counts.approx_customer_counts(sketches_df)
        .select("period", "customers")
        .collect()
    )
    monthly_counts = dict.fromkeys(["2024|01", "2024|02", "2024|03"], 200_000)
    assert estimates == pytest.approx(
        {**monthly_counts, "2024": 250_000, "all": 250_000}, rel=0.03
    )


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, tables):
    exact_sql = """
        SELECT distributor_id, sale_year, count(*), list(amount ORDER BY amount)
        FROM sales WHERE exact_amount > 0 GROUP BY ALL
    """
    amounts_by_group = {
        tuple(group): amounts
        for *group, amounts in query_clean_inputs(exact_sql, tables)
    }
    estimates = distributions.run_approx_amount_quantiles(spark, tables).collect()
    assert_same_rows([row[:3] for row in estimates], amounts_by_group)
    for row in estimates:
        amounts = amounts_by_group[row[:3]]
        for name, quantile in distributions.QUANTILES.items():
            ranks = range(
                bisect.bisect_left(amounts, row[name]) + 1,
                bisect.bisect_right(amounts, row[name]) + 1,
            )
            assert any(
                abs(rank - quantile * len(amounts)) <= 0.002 * len(amounts) + 1
                for rank in ranks
            )


def assert_frequent_customers(actual: list, counts: dict[tuple[int, int], int]) -> None:
    totals_by_year = Counter()
    for (year, _), count in counts.items():
        totals_by_year[year] += count
    actual_keys = [row[:2] for row in actual]
    assert len(set(actual_keys)) == len(actual_keys)
    assert {
        key for key, count in counts.items() if count >= 0.001 * totals_by_year[key[0]]
    } <= set(actual_keys)
    for year, customer, estimate, year_total in actual:
        assert year_total == totals_by_year[year]
        assert (
            counts[year, customer]
            >= 0.0005 * year_total
            >= abs(estimate - counts[year, customer])
        )


def test_finds_all_frequent_customers(spark, tables):
    counts = query_clean_inputs(
        "SELECT sale_year, customer_id, count(*) FROM sales GROUP BY ALL", tables
    )
    actual = distributions.run_approx_frequent_customers(spark, tables).collect()
    assert_frequent_customers(
        actual, {(year, customer): count for year, customer, count in counts}
    )


def test_finds_frequent_customers_when_cardinality_exceeds_sketch_capacity(spark):
    customer = (
        when(col("id") % 1000 == 0, -1)
        .when(col("id") % 2100 == 1, -2)
        .when(col("id") < 400, -3)
    )
    sales_df = spark.range(300_000, numPartitions=5).select(
        lit(datetime.date(2024, 1, 1)).alias("sale_date"),
        customer.otherwise(col("id")).alias("customer_id"),
    )
    counts = Counter(
        (2024, customer) for customer in sales_df.toArrow()["customer_id"].to_pylist()
    )
    assert_frequent_customers(
        distributions.approx_frequent_customers(sales_df).collect(), counts
    )


def test_sample_draws_up_to_twenty_sales_per_distributor_without_date_bias(
    spark, tables
):
    sales = query_clean_inputs(
        f"SELECT {', '.join(SALE_COLUMNS)} FROM sales ORDER BY sale_date", tables
    )
    dates = defaultdict(list)
    for day, distributor_id, *_ in sales:
        dates[distributor_id].append(day)
    sample_df = run_audit_sample(spark, tables)
    sample_rows = sample_df.collect()
    sizes = {
        distributor_id: min(20, len(days)) for distributor_id, days in dates.items()
    }
    expected = [
        (distributor_id, i + 1, len(dates[distributor_id]) / size)
        for distributor_id, size in sizes.items()
        for i in range(size)
    ]
    assert_same_rows(
        [(row.distributor_id, row.draw_no, row.weight) for row in sample_rows], expected
    )
    assert (
        sample_df.select(*SALE_COLUMNS)
        .exceptAll(Dataset(spark, tables).sales)
        .isEmpty()
    )

    def get_percentile_rank(row) -> float:
        days = dates[row.distributor_id]
        return (
            (
                bisect.bisect_left(days, row.sale_date)
                + bisect.bisect_right(days, row.sale_date)
            )
            / 2
            / len(days)
        )

    assert (
        len(sample_rows) < 1000
        or 0.47 < statistics.mean(map(get_percentile_rank, sample_rows)) < 0.53
    )


def test_sample_depends_on_seed_but_not_row_order(spark, awkward):
    sales_df = Dataset(spark, awkward).sales
    sample_rows = draw_audit_sample(sales_df).collect()
    assert_same_rows(
        draw_audit_sample(sales_df.repartition(5).sortWithinPartitions(desc("amount"))),
        sample_rows,
    )
    assert {row[:4] for row in draw_audit_sample(sales_df, seed=1).collect()} != {
        row[:4] for row in sample_rows
    }


def test_seller_pull_rank_matches_reference_page_rank(spark, tables):
    edges_sql = """
        WITH main AS (
            SELECT customer_id, month_start, (distributor_id, seller) AS node
            FROM sales WHERE seller <> '' GROUP BY customer_id, month_start, distributor_id, seller
            QUALIFY row_number() OVER (PARTITION BY customer_id, month_start ORDER BY count(*) DESC, node) = 1
        )
        SELECT lag(node) OVER (PARTITION BY customer_id ORDER BY month_start) AS previous, node
        FROM main QUALIFY previous <> node
    """
    edges = query_clean_inputs(edges_sql, tables)
    nodes = query_clean_inputs(
        "SELECT DISTINCT distributor_id, seller FROM sales WHERE seller <> ''", tables
    )
    out_degree, in_degree = (
        Counter(edge[endpoint] for edge in edges) for endpoint in (0, 1)
    )
    scores = reference_page_rank(nodes, Counter(edges), 20)
    expected = [
        (*node, in_degree[node], out_degree[node], scores[node]) for node in nodes
    ]
    assert_same_rows(run_seller_pull_rank(spark, tables), expected)
