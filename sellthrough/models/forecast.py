"""Forecast each distributor's monthly revenue.

Revenue is forecast as the sale count times a typical sale amount, because a single very large tender distorts
a month's revenue but not its count. The sale count is the product of network-wide seasonality and growth,
the distributor's own yearly seasonality, and its recent level.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    ceil,
    coalesce,
    col,
    cos,
    exp,
    greatest,
    least,
    lit,
    median,
    percentile,
    pmod,
    sin,
    tanh,
    when,
)

from sellthrough.functions.dates import (
    month_label,
    month_start,
    calendar_months_between,
)
from sellthrough.functions.money import safe_divide, decimal_sum
from sellthrough.operators.timeline import get_date_bounds, fill_months
from sellthrough.sources.dataset import Dataset
from sellthrough.workspace import materialize

HORIZON_MONTHS = 3
# Monthly weight decay factor for growth and seasonality, which are fitted on the full history.
HISTORY_DECAY = 0.99
# Weight of the prior (no growth, no seasonality), in months of observations.
PRIOR_MONTHS = 0.25
# The trend saturates this far from the forecast origin, so a date with a mistyped century cannot make it diverge.
TREND_MONTHS = 120
# Monthly weight decay factor for the level estimate.
LEVEL_DECAY = 0.7
# Prior scale of a distributor's seasonal amplitude; noisy estimates are shrunk toward 0 accordingly.
CYCLE_PRIOR = 0.1


def forecast_revenue(
    sales: DataFrame, held_out_months: int = HORIZON_MONTHS
) -> DataFrame:
    """Return three months of ``forecast``, ``actual`` and ``baseline`` per distributor active in the preceding year.

    The forecast starts ``held_out_months`` before the last, incomplete month of data, and only earlier sales
    are used for training. The baseline is the mean revenue of the preceding twelve months.
    """
    by_month = sales.groupBy("distributor_id", month_start())
    monthly_totals = materialize(
        by_month.agg(F.count("*").alias("rows"), decimal_sum("amount").alias("revenue"))
    )
    _, last_month = get_date_bounds(monthly_totals, "month")
    origin = add_months(last_month, -held_out_months)
    end_month = greatest(last_month, add_months(origin, HORIZON_MONTHS - 1))
    step = calendar_months_between("month", origin)
    series = fill_months(monthly_totals, ["distributor_id"], end_month).withColumn(
        "step", step
    )
    series = series.filter(col("step") < HORIZON_MONTHS)
    series = _with_yearly_seasonality(
        series.withColumn(
            "network", _fit_network_index(monthly_totals.withColumn("step", step))
        )
    )

    window = Window.partitionBy("distributor_id")
    is_training = col("step") < 0
    weight = when(is_training, F.pow(lit(LEVEL_DECAY), -1 - col("step")))
    volume_index = col("network") * col("cycle")
    level = safe_divide(
        F.sum(weight * col("rows")).over(window),
        F.sum(weight * volume_index).over(window),
    )
    frequency = coalesce(ceil(100 * weight * col("rows")), lit(0))
    typical_amount = percentile(safe_divide("revenue", "rows"), 0.5, frequency).over(
        window
    )
    forecasts = series.withColumn(
        "forecast", greatest(level * volume_index * typical_amount, lit(0.0))
    ).filter(~is_training)

    last_year = monthly_totals.filter(step.between(-12, -1)).groupBy("distributor_id")
    baselines = last_year.agg((F.sum("revenue").cast("double") / 12).alias("baseline"))
    return forecasts.join(baselines, "distributor_id").select(
        "distributor_id",
        month_label(),
        col("revenue").cast("double").alias("actual"),
        "baseline",
        "forecast",
    )


def run_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distributor's forecast and actual revenue for three held-out months."""
    return forecast_revenue(Dataset(spark, data_dir).sales)


def _fit_network_index(monthly_totals: DataFrame) -> Column:
    """Estimate the network's relative volume at each ``step`` from its monthly totals before step 0.

    Growth and seasonality are shrunk toward zero, with less shrinkage as the total observation weight increases.
    """
    totals = dict(
        monthly_totals.filter(col("step") < 0)
        .groupBy("step")
        .agg(F.sum("rows"))
        .orderBy("step")
        .collect()
    )
    steps = np.array(list(totals), int)
    counts = np.array(list(totals.values()), float)
    # Downweight months with very few sales, which are not representative of the network.
    weights = HISTORY_DECAY ** (-1.0 - steps) * np.minimum(
        4 * counts / counts.max(initial=1), 1
    )

    has_prev_year = np.isin(steps - 12, steps)
    has_next_year = np.isin(steps + 12, steps)
    yoy_weights = weights[has_prev_year] * weights[has_next_year]
    growth = float(
        yoy_weights
        @ np.log(counts[has_prev_year] / counts[has_next_year])
        / (yoy_weights.sum() + PRIOR_MONTHS)
        / 12
    )

    detrended = np.log(counts) - growth * TREND_MONTHS * np.tanh(steps / TREND_MONTHS)
    residuals = detrended - weights @ detrended / max(weights.sum(), 1e-300)
    shrinkage_factor = yoy_weights.sum() / (yoy_weights.sum() + PRIOR_MONTHS)
    seasonality = (
        shrinkage_factor
        * np.bincount(steps % 12, weights * residuals, 12)
        / (np.bincount(steps % 12, weights, 12) + 1e-2)
    )
    trend = growth * TREND_MONTHS * tanh(col("step") / TREND_MONTHS)
    return exp(lit(seasonality.tolist())[pmod("step", lit(12))] + trend)


def _with_yearly_seasonality(series: DataFrame) -> DataFrame:
    """Add ``cycle``, a yearly harmonic per distributor, fitted after removing the network index and a linear trend."""
    window = Window.partitionBy("distributor_id")
    step = col("step")
    weight = col("trust")
    count = when((step < 0) & (col("rows") > 0), col("rows"))
    # Downweight months in which a distributor was partly closed, as they are less informative about seasonality.
    activity_weight = least(2 * count / median(count).over(window), lit(1.0)) ** 4
    series = series.withColumns(
        {
            "volume": count / col("network"),
            "trust": when(count > 0, activity_weight * F.pow(HISTORY_DECAY, -1 - step)),
        }
    )
    total_weight = F.sum(weight).over(window)
    volume = col("volume")

    def weighted_mean(value: Column) -> Column:
        return safe_divide(F.sum(weight * value).over(window), total_weight)

    series = series.withColumns(
        {
            "time": step - weighted_mean(step),
            "deviation": safe_divide(volume, weighted_mean(volume)) - 1,
        }
    )
    time = col("time")
    deviation = col("deviation")
    residual = col("swing")
    series = series.withColumn(
        "swing",
        deviation
        - time * weighted_mean(time * deviation) / (weighted_mean(time * time) + 1),
    )

    # With less than a year of data, seasonality cannot be distinguished from the trend.
    damping = (
        total_weight / 2
        + weighted_mean(residual * residual) / CYCLE_PRIOR**2
        + safe_divide(lit(12), total_weight)
    )
    fourier_terms = [cos(step * math.pi / 6), sin(step * math.pi / 6)]
    cycle = sum(
        (
            term * F.sum(weight * residual * term).over(window) / damping
            for term in fourier_terms
        ),
        lit(1.0),
    )
    return series.withColumn("cycle", greatest(coalesce(cycle, lit(1.0)), lit(0.2)))
