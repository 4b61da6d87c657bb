"""Estimate distinct customers from stored HyperLogLog sketches, which are mergeable, unlike distinct counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from sellthrough.functions.dates import month_label, month_start
from sellthrough.sources.dataset import Dataset
from sellthrough.sources.stores import ParquetStore
from sellthrough.workspace import new_folder

SKETCH_TABLE = "customer_sketches"


def customer_sketches(sales: DataFrame, precision: int = 14) -> DataFrame:
    """Build an HLL sketch of customer IDs per distributor ID and month, with the exact sale count.

    A sketch takes at most about 2 ** ``precision`` bytes. The default has a standard error of 0.8%.
    """
    return sales.groupBy("distributor_id", month_start()).agg(
        count("*").alias("sale_rows"),
        hll_sketch_agg("customer_id", precision).alias("sketch"),
    )


def approx_customer_counts(sketches: DataFrame) -> DataFrame:
    """Estimate monthly, yearly and all-time distinct customers, per distributor ID and overall (null ID)."""
    periods = explode(array(month_label(), date_format("month", "yyyy"), lit("all")))
    return (
        sketches.withColumn("period", periods)
        .groupingSets(
            [["distributor_id", "period"], ["period"]], "distributor_id", "period"
        )
        .agg(
            F.sum("sale_rows").alias("sale_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("customers"),
        )
    )


def run_approx_customer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per distributor and month, and estimate all customer counts from the stored sketches."""
    store = ParquetStore(spark, new_folder(spark, "warehouse"))
    store.save(
        SKETCH_TABLE, customer_sketches(Dataset(spark, data_dir).sales), "overwrite"
    )
    return approx_customer_counts(store.read(SKETCH_TABLE))
