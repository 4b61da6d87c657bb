"""Sample sales for manual auditing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, least, lit, xxhash64

from sellthrough.operators.ordering import top_n
from sellthrough.schemas import SALE_COLUMNS
from sellthrough.sources.dataset import Dataset


def draw_audit_sample(
    sales: DataFrame, sample_size: int = 20, seed: int = 42
) -> DataFrame:
    """Uniformly sample up to ``sample_size`` sales per distributor ID, each with its sampling ``weight``.

    Rows are ranked by a seeded hash of their values, so the sample is independent of row order and partitioning.
    """
    # xxhash64 skips nulls, so without the null flag a (quantity, amount) of (x, null) would collide with (null, x).
    row_hash = xxhash64(lit(seed), *SALE_COLUMNS, col("quantity").isNull())
    sampled = top_n(
        sales.withColumn("lot", row_hash),
        ["distributor_id"],
        ["lot", *SALE_COLUMNS],
        sample_size,
    )
    population = sales.groupBy("distributor_id").agg(count("*").alias("population"))
    return sampled.join(population, "distributor_id").select(
        "distributor_id",
        col("rank").alias("draw_no"),
        *(name for name in SALE_COLUMNS if name != "distributor_id"),
        (col("population") / least("population", lit(sample_size))).alias("weight"),
    )


def run_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible stratified sample of up to 20 sales from every distributor."""
    return draw_audit_sample(Dataset(spark, data_dir).sales)
