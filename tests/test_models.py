"""Test that models beat simple baselines on holdout data, avoid leakage, and handle edge-case and empty inputs."""

import datetime
import itertools
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, when

from sellthrough.models import (
    churn,
    forecast,
    identity,
    imputation,
    recommendations,
    segments,
)
from sellthrough.schemas import SALE_COLUMNS, SALES_SCHEMA
from sellthrough.sources.dataset import Dataset
from tests.brute_force import area_under_roc, within_cluster_sum_of_squares
from tests.support import assert_same_rows, make_df, query_clean_inputs

LAST_DAY_SQL = "(SELECT max(sale_date) FROM sales)"


@pytest.fixture(scope="module")
def odd_sales(awkward) -> DataFrame:
    return make_df(
        SALES_SCHEMA,
        query_clean_inputs(f"SELECT {', '.join(SALE_COLUMNS)} FROM sales", awkward),
    )


def perturb_holdout_sales(sales: DataFrame, days: int) -> DataFrame:
    """Alter the customer, distributor and amount of sales in the last ``days`` days."""
    in_holdout = (
        datediff(lit(sales.agg(F.max("sale_date")).first()[0]), "sale_date") < days
    )
    overrides = {
        "customer_id": col("customer_id") % 3,
        "distributor_id": lit(2),
        "amount": col("amount") * 7,
    }
    return sales.withColumns(
        {
            name: when(in_holdout, value).otherwise(col(name))
            for name, value in overrides.items()
        }
    )


@pytest.mark.parametrize(
    "query",
    [
        churn.run_churn_scores,
        forecast.run_revenue_forecast,
        identity.run_seller_identity_resolution,
        imputation.run_impute_missing_amounts,
        recommendations.run_distributor_recommendations,
        segments.run_customer_segments,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, query):
    assert query(spark, empty).collect() == []


def test_segments_have_lower_inertia_than_single_feature_quartiles(spark, medium):
    customers = segments.run_customer_segments(spark, medium).toPandas()
    log_features = np.log1p(customers[segments.FEATURES].to_numpy())
    labels = customers.segment.to_numpy()
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(4)]
    )
    assert (
        np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1) == labels
    ).mean() >= 0.95
    quartile_splits = (
        feature.argsort().argsort() * 4 // len(points) for feature in points.T
    )
    assert within_cluster_sum_of_squares(points, labels) <= 0.9 * min(
        within_cluster_sum_of_squares(points, split) for split in quartile_splits
    )


def test_segments_use_exact_rfm_features_and_ignore_row_order(odd_sales, awkward):
    features_sql = f"""
        SELECT customer_id, {LAST_DAY_SQL} - max(sale_date), count(DISTINCT sale_date),
            greatest(sum(exact_amount), 0)::DOUBLE
        FROM sales GROUP BY customer_id
    """
    segment_rows = segments.segment_customers(odd_sales).collect()
    assert_same_rows(
        [row[:4] for row in segment_rows], query_clean_inputs(features_sql, awkward)
    )
    assert_same_rows(segments.segment_customers(odd_sales.repartition(5)), segment_rows)


def test_identical_customers_form_one_segment():
    sales = make_df(
        SALES_SCHEMA,
        [
            (datetime.date(2024, 1, 1), 1, customer, None, None, None)
            for customer in range(3)
        ],
    )
    assert_same_rows(
        segments.segment_customers(sales),
        [(customer, 0, 1, 0.0, 0) for customer in range(3)],
    )


def test_churn_scores_meet_recency_auc_and_beat_constant_baseline(spark, medium):
    scores = churn.run_churn_scores(spark, medium).toPandas()
    assert area_under_roc(scores.probability, scores.churned) >= area_under_roc(
        scores.recency_days, scores.churned
    )
    assert ((scores.probability - scores.churned) ** 2).mean() < scores.churned.var(
        ddof=0
    )


def test_churn_scores_meet_baselines_with_under_six_months_of_history(spark, large):
    scores = churn.predict_churn(
        Dataset(spark, large).valid_sales.where("sale_date >= '2024-07-01'")
    ).toPandas()
    assert area_under_roc(scores.probability, scores.churned) >= area_under_roc(
        scores.recency_days, scores.churned
    )
    assert ((scores.probability - scores.churned) ** 2).mean() < scores.churned.var(
        ddof=0
    )


def test_churn_scores_cover_recently_active_customers(odd_sales, awkward):
    recent_customers_sql = f"""
        SELECT customer_id, min(age) FILTER (age >= 0) AS recency_days, min(age) >= 0
        FROM (SELECT customer_id, {LAST_DAY_SQL} - 90 - sale_date AS age FROM sales)
        GROUP BY customer_id HAVING recency_days < 365
    """
    scores = churn.predict_churn(odd_sales).collect()
    assert_same_rows(
        [row[:3] for row in scores], query_clean_inputs(recent_customers_sql, awkward)
    )
    assert all(0 <= row.probability <= 1 for row in scores)


def test_fitted_churn_model_has_no_holdout_leakage():
    start = datetime.date(2023, 1, 1)
    purchases = [
        (customer, day)
        for customer in range(150)
        for day in range(customer % 9, 5 * customer, 20 + customer % 7)
    ]
    sales = make_df(
        SALES_SCHEMA,
        [
            (start + datetime.timedelta(day), 1, customer, None, None, 1.0)
            for customer, day in purchases
        ],
    )
    scores = churn.predict_churn(sales).drop("churned").collect()
    assert len({row.probability for row in scores}) > 10
    assert_same_rows(
        churn.predict_churn(perturb_holdout_sales(sales, 90)).drop("churned"), scores
    )


def test_forecast_beats_prior_year_mean_baseline(spark, large):
    forecasts = forecast.run_revenue_forecast(spark, large).toPandas()
    assert (forecasts.forecast - forecasts.actual).abs().sum() < (
        forecasts.baseline - forecasts.actual
    ).abs().sum()


def test_forecast_covers_prior_year_distributors_without_holdout_leakage(
    odd_sales, awkward
):
    expected_sql = f"""
        SELECT distributor_id, strftime(origin + to_months(step), '%Y|%m'),
            coalesce(sum(exact_amount) FILTER (age = step), 0)::DOUBLE,
            coalesce(sum(exact_amount) FILTER (age BETWEEN -12 AND -1), 0)::DOUBLE / 12
        FROM (
            SELECT *, date_diff('month', origin, month_start) AS age, unnest([0, 1, 2]) AS step
            FROM (SELECT *, date_trunc('month', {LAST_DAY_SQL}) - to_months(3) AS origin FROM sales)
        )
        GROUP BY distributor_id, origin, step HAVING bool_or(age BETWEEN -12 AND -1)
    """
    forecasts = forecast.forecast_revenue(odd_sales).collect()
    assert_same_rows(
        [row[:4] for row in forecasts], query_clean_inputs(expected_sql, awkward)
    )
    assert all(0 <= row.forecast < float("inf") for row in forecasts)
    perturbed_forecasts = forecast.forecast_revenue(
        perturb_holdout_sales(odd_sales, 90)
    ).drop("actual", "baseline")
    assert_same_rows(
        perturbed_forecasts,
        [(row.distributor_id, row.year_month, row.forecast) for row in forecasts],
    )


def test_forecast_uses_older_history_and_is_robust_to_mistyped_year():
    def compute_forecasts(sale_dates: list[datetime.date]) -> np.ndarray:
        sales = make_df(
            SALES_SCHEMA,
            [
                (sale_date, 1, customer, None, 1.0, 10.0)
                for customer, sale_date in enumerate(sale_dates)
            ],
        )
        return (
            forecast.forecast_revenue(sales)
            .orderBy("year_month")
            .toPandas()
            .forecast.to_numpy()
        )

    baseline_dates = [
        datetime.date(year, month, 5)
        for year in range(2019, 2025)
        for month in range(1, 13)
    ] * 10
    assert compute_forecasts(baseline_dates) == pytest.approx(100)
    assert compute_forecasts(
        [*baseline_dates, datetime.date(224, 1, 5)]
    ) == pytest.approx(100, rel=1e-3)
    september, october, _ = compute_forecasts(
        baseline_dates + [datetime.date(year, 10, 5) for year in (2019, 2020)] * 20
    )
    assert october > 1.2 * september


def split_accounts_by_cutoff(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Split accounts by first sale date: on or before the cutoff (180 days before the last sale), and after it."""
    accounts_sql = f"SELECT customer_id, distributor_id, min(sale_date) <= {LAST_DAY_SQL} - 180 FROM sales GROUP BY 1, 2"
    accounts = pd.DataFrame(
        query_clean_inputs(accounts_sql, data_dir),
        columns=["customer_id", "distributor_id", "known"],
    )
    return accounts[accounts.known], accounts[~accounts.known]


def test_recommendation_hit_rate_beats_popularity_baseline(spark, large):
    train, holdout = split_accounts_by_cutoff(large)
    popular_ids = (
        train.groupby("distributor_id")
        .size()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    train_ids, holdout_ids = (
        accounts.groupby("customer_id").distributor_id.agg(set)
        for accounts in (train, holdout)
    )
    baseline_hits = sum(
        bool(
            distributor_ids.intersection(
                [
                    distributor_id
                    for distributor_id in popular_ids
                    if distributor_id not in train_ids[customer]
                ][:3]
            )
        )
        for customer, distributor_ids in holdout_ids.items()
        if customer in train_ids
    )
    recommended = recommendations.run_distributor_recommendations(
        spark, large
    ).toPandas()
    assert recommended.merge(holdout).customer_id.nunique() >= 1.5 * baseline_hits > 0


def test_recommendations_exclude_existing_accounts_without_holdout_leakage(
    odd_sales, awkward
):
    train, _ = split_accounts_by_cutoff(awkward)
    rows = recommendations.recommend_distributors(odd_sales).collect()
    for customer, distributor_ids in train.groupby("customer_id").distributor_id:
        eligible = set(train.distributor_id) - set(distributor_ids)
        ranks = {
            row.distributor_id: row.rank for row in rows if row.customer_id == customer
        }
        assert (
            ranks.keys() <= eligible
            and sorted(ranks.values()) == [1, 2, 3][: len(eligible)]
        )
    assert_same_rows(
        recommendations.recommend_distributors(perturb_holdout_sales(odd_sales, 180)),
        rows,
    )


def test_imputed_amounts_beat_global_mean_price_baseline(spark, medium):
    mean_price_sql = f"""
        SELECT sum(amount) / sum(quantity) FROM sales
        WHERE exact_quantity > 0 AND exact_amount > 0 AND sale_date <= {LAST_DAY_SQL} - 90
    """
    ((mean_price,),) = query_clean_inputs(mean_price_sql, medium)
    holdout = (
        imputation.run_impute_missing_amounts(spark, medium)
        .where("kind = 'test'")
        .toPandas()
    )
    errors = [
        (prediction - holdout.amount).abs().sum()
        for prediction in (holdout.estimate, holdout.quantity * mean_price)
    ]
    assert errors[0] <= 0.85 * errors[1]


def test_imputation_covers_missing_and_holdout_rows_without_target_leakage(
    odd_sales, awkward
):
    expected_sql = f"""
        SELECT {", ".join(SALE_COLUMNS)}, if(amount IS NULL, 'missing', 'test') FROM sales
        WHERE exact_quantity > 0 AND (amount IS NULL OR exact_amount > 0 AND sale_date > {LAST_DAY_SQL} - 90)
    """
    imputed = imputation.impute_missing_amounts(odd_sales)
    rows = imputed.collect()
    assert_same_rows(
        [row[:-1] for row in rows], query_clean_inputs(expected_sql, awkward)
    )
    assert all(0 <= row.estimate < float("inf") for row in rows)
    cutoff = min(row.sale_date for row in rows if row.kind == "test")
    perturbed_sales = odd_sales.withColumn(
        "amount", col("amount") * when(col("sale_date") >= cutoff, 7).otherwise(1)
    )
    assert_same_rows(
        imputation.impute_missing_amounts(perturbed_sales).drop("amount"),
        imputed.drop("amount"),
    )


def test_identity_resolution_merges_typos_but_not_similarly_named_colleagues():
    # Synthetic names and misspellings, each mapped to (distributor ID, customer IDs, number of active days).
    spellings = {
        "Mário Reis": (1, range(10), 6),
        "MARIO  REIS": (1, range(3), 1),
        "Mário Reis obs: call first": (1, [4], 1),
        "Mário Ries": (2, range(10), 1),
        "Mário Res": (1, [5, 6], 1),
        "Maria Reis": (1, range(20, 30), 4),
        "maria reis\t": (1, [21], 1),
        "Zeca Lima": (1, range(40, 50), 7),
        "": (1, range(10), 1),
        None: (1, range(10), 1),
    }
    sales = [
        (datetime.date(2024, 1, 1 + day), distributor_id, customer, seller, None, 1.0)
        for seller, (distributor_id, customers, active_days) in spellings.items()
        for customer in customers
        for day in range(active_days)
    ]
    people = identity.rank_people(
        identity.resolve_sellers(make_df(SALES_SCHEMA, sales))
    )
    mario_spellings = [
        "Mário Reis",
        "MARIO  REIS",
        "Mário Reis obs: call first",
        "Mário Res",
    ]
    assert_same_rows(
        people.select("seller", "person", "person_revenue", "person_rank"),
        [
            ("Zeca Lima", "Zeca Lima", 70.0, 1),
            *((seller, "Mário Reis", 66.0, 2) for seller in mario_spellings),
            *(
                (seller, "Maria Reis", 41.0, 3)
                for seller in ("Maria Reis", "maria reis\t")
            ),
            ("Mário Ries", "Mário Ries", 10.0, 4),
        ],
    )


def test_identity_resolution_has_high_precision_and_recall():
    # All names, misspellings and notes are synthetic. Every tenth person has a colleague at edit distance 1.
    rng = random.Random(1)
    ground_truth = {}
    sales = []
    names = ["".join(rng.choices("abcdefgh", k=9)) for _ in range(150)]
    names += [f"{name}a" for name in names[::10]] + [
        "Loja Norte: Ana",
        "Loja Sul: Bruno",
        f"{names[1]} obs: another",
    ]
    for person_id, name in enumerate(names):
        customers = rng.sample(range(600), 12)
        hire_day = rng.randrange(700)
        variants = [
            name.upper(),
            f"{name[:4]}x{name[5:]}",
            name[1:],
            f"{name} obs: call first",
        ]
        for spelling in [name, *rng.sample(variants, rng.randrange(4))]:
            ground_truth[spelling] = person_id
            for _ in range(60 if spelling == name else rng.randint(1, 3)):
                sale_date = datetime.date(2022, 1, 1) + datetime.timedelta(
                    hire_day + rng.randrange(300)
                )
                sales.append((sale_date, 1, rng.choice(customers), spelling, 1.0, 1.0))
    predicted = dict(
        identity.resolve_sellers(make_df(SALES_SCHEMA, sales))
        .select("seller", "person")
        .collect()
    )
    true_pairs, predicted_pairs = (
        {
            (a, b)
            for a, b in itertools.combinations(ground_truth, 2)
            if labels[a] == labels[b]
        }
        for labels in (ground_truth, predicted)
    )
    assert len(true_pairs & predicted_pairs) >= 0.99 * len(predicted_pairs) and len(
        true_pairs & predicted_pairs
    ) >= 0.95 * len(true_pairs)
    assert len({predicted[name] for name in [names[1], *names[-3:]]}) == 4


def test_every_spelling_resolves_to_exactly_one_person(odd_sales, awkward):
    spelling_totals_sql = """
        SELECT distributor_id, seller, count(*), coalesce(sum(exact_amount), 0) FROM sales
        WHERE seller <> '' GROUP BY ALL
    """
    resolved = identity.resolve_sellers(odd_sales).collect()
    totals = [(*row[:2], row.sale_rows, row.revenue) for row in resolved]
    assert_same_rows(totals, query_clean_inputs(spelling_totals_sql, awkward))
    person_by_seller = {row[:2]: row.person for row in resolved}
    assert all(
        person_by_seller[distributor_id, name] == name
        for (distributor_id, _), name in person_by_seller.items()
    )
