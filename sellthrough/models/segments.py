"""K-means customer segmentation on recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from sellthrough.customers.value import build_customer_profiles
from sellthrough.sources.dataset import Dataset

FEATURES = ["recency_days", "frequency", "monetary"]
CUSTOMERS_PER_TASK = 250_000
MIN_TASKS = 4


def segment_customers(
    sales: DataFrame, num_segments: int = 4, seed: int = 42
) -> DataFrame:
    """Return each customer's profile and ``segment``, clustering on log-transformed, standardized RFM features."""
    profiles = build_customer_profiles(sales).withColumn(
        "monetary", greatest(col("monetary").cast("double"), lit(0.0))
    )
    log_features = [log1p(name) for name in FEATURES]
    num_customers, *feature_stats = profiles.agg(
        count("*"), *(array(avg(x), stddev_pop(x)) for x in log_features)
    ).first()
    if not num_customers:
        return profiles.withColumn("segment", lit(0))

    standardized = (
        (x - mean) / stddev if stddev > 1e-12 else lit(0.0)
        for x, (mean, stddev) in zip(log_features, feature_stats)
    )
    features_df = profiles.withColumn("features", array_to_vector(array(*standardized)))
    # Initial centroids are sampled per partition. Partitioning and sorting by customer keeps results
    # reproducible regardless of input order and Spark cluster size.
    num_partitions = max(MIN_TASKS, num_customers // CUSTOMERS_PER_TASK)
    training_df = features_df.repartition(
        num_partitions, "customer_id"
    ).sortWithinPartitions("customer_id")
    model = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=0.005, predictionCol="segment"
    ).fit(training_df)
    return model.transform(features_df).drop("features")


def run_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four segments by recency, frequency and monetary value."""
    return segment_customers(Dataset(spark, data_dir).sales)
