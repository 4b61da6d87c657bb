"""Graph analysis of sellers linked by shared customers. Rows without a seller name are excluded."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lit, min_by, struct

from sellthrough.functions.columns import sum_if
from sellthrough.functions.dates import month_start
from sellthrough.functions.text import has_name
from sellthrough.operators.components import with_component
from sellthrough.operators.joins import with_group_aggregate
from sellthrough.operators.pagerank import page_rank
from sellthrough.schemas import ACCOUNT_KEYS, SELLER_KEYS
from sellthrough.sources.dataset import Dataset
from sellthrough.workspace import materialize


def seller_territories(sales: DataFrame) -> DataFrame:
    """Assign each seller a territory: a connected component of their distributor ID's shared-customer graph.

    A customer's sellers are linked to the one whose name sorts first, rather than pairwise, which yields the
    same components with one edge each. The customer is counted once, under that seller. Duplicates in
    ``sales`` have no effect.
    """
    account_sellers = (
        sales.filter(has_name("seller")).select(*ACCOUNT_KEYS, "seller").distinct()
    )
    with_min_seller = with_group_aggregate(
        account_sellers, ACCOUNT_KEYS, "seller", F.min, other="seller"
    )
    edges = materialize(with_min_seller.groupBy(*SELLER_KEYS, "other").count())
    nodes = edges.groupBy(*SELLER_KEYS).agg(
        sum_if(col("seller") == col("other"), "count").alias("counted")
    )
    components = with_component(nodes, edges, ["distributor_id"], "seller", "territory")
    with_sizes = with_group_aggregate(
        components,
        ["distributor_id", "territory"],
        "seller",
        F.sum,
        sellers=lit(1),
        customers="counted",
    )
    return with_sizes.select(*SELLER_KEYS, "territory", "sellers", "customers")


def seller_page_rank(sales: DataFrame) -> DataFrame:
    """Compute seller PageRank over customer transitions between monthly primary sellers.

    The primary seller has the most rows for that customer and month. Ties go to the lowest distributor ID,
    then seller name.
    """
    sales_with_seller = sales.filter(has_name("seller"))
    monthly_counts = sales_with_seller.groupBy(
        "customer_id", month_start(), *SELLER_KEYS
    ).count()
    primary_sellers = monthly_counts.groupBy("customer_id", "month").agg(
        min_by(struct(*SELLER_KEYS), struct(-col("count"), *SELLER_KEYS)).alias(
            "target"
        )
    )
    transitions = (
        primary_sellers.withColumn(
            "source",
            lag("target").over(Window.partitionBy("customer_id").orderBy("month")),
        )
        .filter(col("source") != col("target"))
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )
    nodes = (
        sales_with_seller.select(*SELLER_KEYS)
        .distinct()
        .select(struct(*SELLER_KEYS).alias("node"))
    )
    return page_rank(nodes, transitions).select(
        "node.*",
        col("weight_in").alias("moves_in"),
        col("weight_out").alias("moves_out"),
        "score",
    )


def run_seller_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each distributor's sellers into territories connected by shared customers."""
    return seller_territories(Dataset(spark, data_dir).valid_sales)


def run_seller_pull_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use PageRank to score how strongly each seller attracts customers from others, directly or indirectly."""
    return seller_page_rank(Dataset(spark, data_dir).sales)
