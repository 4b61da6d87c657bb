"""Predict the churn probability of each recently active customer."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    posexplode,
    struct,
    when,
)

from sellthrough.operators.timeline import get_date_bounds
from sellthrough.sources.dataset import Dataset
from sellthrough.workspace import materialize

HORIZON_DAYS = 90
RECENT_DAYS = 365
# Priors for the gap between visits and the odds of permanent attrition after a visit.
PRIOR_GAP_DAYS = 30
PRIOR_ATTRITION_ODDS = 0.1
# Strength of the L2 regularization that shrinks the weights toward the prior.
PRIOR_STRENGTH = 10.0
NEWTON_STEPS = 12


def predict_churn(sales: DataFrame, held_out_days: int = HORIZON_DAYS) -> DataFrame:
    """Predict the ``probability`` that a customer makes no purchase in the 90 days after the cutoff.

    Only customers active in the year before the cutoff are scored. The cutoff is ``held_out_days`` before the end
    of the data, and ``churned`` is the observed outcome. The model is trained on an earlier snapshot whose label
    window ends at the cutoff. That snapshot has the same horizon-to-history ratio as the scoring snapshot, so it
    exists for a history of any length. Duplicate rows in ``sales`` do not affect the result.
    """
    first_date, last_date = get_date_bounds(sales, "sale_date")
    cutoff = date_sub(last_date, held_out_days)
    history_days = greatest(datediff(cutoff, first_date), lit(1))
    training_horizon = ceil(
        history_days * HORIZON_DAYS / (history_days + HORIZON_DAYS)
    ).cast("int")
    visits = sales.select("customer_id", "sale_date").distinct().groupBy("customer_id")
    earlier = _customer_snapshot(date_sub(cutoff, training_horizon), training_horizon)
    current = _customer_snapshot(cutoff, lit(HORIZON_DAYS))
    customers = materialize(
        visits.agg(earlier.alias("earlier"), current.alias("current"))
    )
    training, scoring = (
        customers.select("customer_id", f"{snapshot}.*").filter(
            col("recency_days") < RECENT_DAYS
        )
        for snapshot in ("earlier", "current")
    )
    return scoring.select(
        "customer_id",
        "recency_days",
        "churned",
        _fit_logistic_regression(training).alias("probability"),
    )


def run_churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recent customer's 90-day churn probability and the observed outcome in the holdout period."""
    return predict_churn(Dataset(spark, data_dir).valid_sales)


def _customer_snapshot(as_of_date: Column, horizon: Column) -> Column:
    """Aggregate a customer's visit dates into features as of ``as_of_date`` and a churn label over ``horizon``."""
    age_days = datediff(as_of_date, "sale_date")
    past_age_days = when(age_days >= 0, age_days)
    return struct(
        F.min(past_age_days).alias("recency_days"),
        F.max(past_age_days).alias("tenure_days"),
        count(past_age_days).alias("visits"),
        count_if(past_age_days < RECENT_DAYS).alias("visits_in_year"),
        count_if(past_age_days < HORIZON_DAYS).alias("visits_in_quarter"),
        horizon.alias("horizon_days"),
        (count_if(age_days.between(-horizon, -1)) == 0).alias("churned"),
    )


def _prior_logit() -> Column:
    """Return the prior log-odds of churn: the customer has either left permanently or has no visit in the horizon.

    Visits are modeled as random arrivals at a rate estimated from the customer's own history. The odds of
    attrition increase with the time since the last visit, relative to the typical gap between visits.
    """
    shape = col("visits") - 0.5
    span = col("tenure_days") + PRIOR_GAP_DAYS
    p_active = 1 / (
        1
        + PRIOR_ATTRITION_ODDS
        * exp(least(shape * log(span / (span - col("recency_days"))), lit(30)))
    )
    p_return = p_active * (1 - F.pow(span / (span + col("horizon_days")), shape))
    return log((1.001 - p_return) / (0.001 + p_return))


def _features() -> list[Column]:
    recency = col("recency_days")
    mean_gap = (col("tenure_days") - recency + PRIOR_GAP_DAYS) / col("visits")
    skewed_features = [
        recency,
        recency / mean_gap,
        "tenure_days",
        "visits_in_year",
        "visits_in_quarter",
    ]
    return [
        _prior_logit(),
        lit(1.0),
        recency / HORIZON_DAYS,
        *map(log1p, skewed_features),
    ]


def _predict_probability(weights: np.ndarray, features: list[Column]) -> Column:
    return 1 / (
        1
        + exp(
            -sum(
                weight * feature for weight, feature in zip(weights.tolist(), features)
            )
        )
    )


def _fit_logistic_regression(training: DataFrame) -> Column:
    """Fit a logistic regression regularized toward the prior and return its probability as a column expression.

    Each Newton step runs one aggregation over all examples. With no examples, the result is the prior.
    """
    features = [col("x")[index] for index in range(len(_features()))]
    examples = materialize(training.select(array(*_features()).alias("x"), "churned"))
    weights = prior = np.eye(len(features))[0]
    for _ in range(NEWTON_STEPS):
        scored = examples.withColumn("p", _predict_probability(weights, features))
        residual, variance = col("churned").cast("double") - col("p"), col("p") * (
            1 - col("p")
        )
        by_feature = scored.select(
            "*", posexplode("x").alias("place", "feature")
        ).groupBy("place")
        moments = np.zeros((len(features), 1 + len(features)))
        factors = [residual, *(variance * feature for feature in features)]
        for index, *sums in by_feature.agg(
            *(F.sum(col("feature") * factor) for factor in factors)
        ).collect():
            moments[index] = sums
        gradient = moments[:, 0] - PRIOR_STRENGTH * (weights - prior)
        step = np.linalg.solve(
            moments[:, 1:] + PRIOR_STRENGTH * np.eye(len(features)), gradient
        )
        weights = weights + step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-3:
            break
    return _predict_probability(weights, _features())
