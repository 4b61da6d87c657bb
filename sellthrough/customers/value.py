"""Customer value segmentation: RFM scoring and ABC classification."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    datediff,
    desc,
    floor,
    lit,
    unix_date,
    when,
    year,
)

from sellthrough.functions.columns import WORD_BITS, bit_mask
from sellthrough.functions.money import (
    DECIMAL_TYPE,
    as_double,
    safe_divide,
    round_to_cents,
    decimal_sum,
)
from sellthrough.operators.ordering import exact_quantiles, with_running_total
from sellthrough.operators.timeline import latest
from sellthrough.sources.dataset import Dataset
from sellthrough.workspace import materialize

_QUINTILES = {f"fifth_{k}": Fraction(k, 5) for k in range(1, 5)}


def build_customer_profiles(sales: DataFrame) -> DataFrame:
    """Compute recency, frequency and monetary value for each customer.

    ``recency_days`` is measured at the last date in the data, ``frequency`` counts distinct purchase days and
    ``monetary`` is the exact total amount. Distinct days are counted with bitmaps, so each customer needs about
    one intermediate row per two months rather than one per day.
    """
    epoch_day = unix_date("sale_date")
    day_bitmaps = sales.groupBy("customer_id", floor(epoch_day / WORD_BITS)).agg(
        F.max("sale_date").alias("last_date"),
        bit_or(bit_mask(epoch_day)).alias("days"),
        decimal_sum("amount").alias("amount"),
    )
    customers = materialize(
        day_bitmaps.groupBy("customer_id").agg(
            F.max("last_date").alias("last_date"),
            F.sum(bit_count("days")).alias("frequency"),
            F.sum("amount").alias("monetary"),
        )
    )
    recency = datediff(latest(customers, "last_date"), "last_date")
    return customers.select(
        "customer_id", recency.alias("recency_days"), "frequency", "monetary"
    )


def compute_rfm_scores(sales: DataFrame) -> DataFrame:
    """Assign each customer quintile scores from 1 to 5 for recency, frequency and monetary value.

    A score starts at 1 and increases by 1 for each full 20% of customers who are strictly worse on the metric.
    This is equivalent to counting the exact quintile boundaries exceeded, which avoids ranking every customer.
    """
    profiles = build_customer_profiles(sales).withColumn(
        "monetary", round_to_cents("monetary")
    )
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    metric_values = profiles.select(
        *(metric.cast(DECIMAL_TYPE).alias(name) for name, metric in metrics.items())
    )
    quintiles = exact_quantiles(
        metric_values.unpivot([], list(metrics), "score", "merit"),
        ["score"],
        "merit",
        _QUINTILES,
    )
    boundaries = {name: values for name, *values in quintiles.collect()}
    scores = {
        name: sum(
            ((metric > boundary).cast("int") for boundary in boundaries.get(name, [])),
            lit(1),
        )
        for name, metric in metrics.items()
    }
    return profiles.withColumns({**scores, "monetary": as_double("monetary")})


def classify_customers_abc(
    sales: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank customers with positive revenue per distributor and year, and assign ABC classes.

    The class is based on the cumulative revenue share of higher-ranked customers, excluding the current row.
    """
    partition_cols = ["distributor_id", "sale_year"]
    customers = (
        sales.groupBy(
            "distributor_id", year("sale_date").alias("sale_year"), "customer_id"
        )
        .agg(round_to_cents(decimal_sum("amount")).alias("revenue"))
        .filter(col("revenue") > 0)
    )
    ranked = with_running_total(
        customers, partition_cols, [desc("revenue"), "customer_id"], "revenue"
    )
    scaled_preceding_total = 100 * (col("running_total") - col("revenue"))
    group_total = col("group_total")
    abc_class = (
        when(scaled_preceding_total < a_percent * group_total, "A")
        .when(scaled_preceding_total < b_percent * group_total, "B")
        .otherwise("C")
    )
    return ranked.select(
        *partition_cols,
        "customer_id",
        as_double("revenue"),
        col("rank").cast("int"),
        safe_divide("running_total", group_total).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def run_customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return compute_rfm_scores(Dataset(spark, data_dir).sales)


def run_customer_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each distributor's customers as A, B or C by cumulative share of annual revenue."""
    return classify_customers_abc(Dataset(spark, data_dir).sales)
