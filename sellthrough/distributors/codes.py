"""Detect distributor ids and names that do not map one-to-one, so reports by name merge or double-count revenue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, greatest, lit, when

from sellthrough.distributors.register import clean_updates
from sellthrough.functions.money import as_double, decimal_sum
from sellthrough.functions.text import has_name
from sellthrough.operators.components import with_component
from sellthrough.operators.joins import with_group_aggregate
from sellthrough.schemas import DISTRIBUTOR_COLUMNS
from sellthrough.sources.dataset import Dataset
from sellthrough.workspace import materialize


def audit_distributor_codes(sales: DataFrame, distributors: DataFrame) -> DataFrame:
    """Return the mapping ``status`` of every distributor id found in sales or the register.

    ``overcounted`` is the revenue duplicated by join fan-out when an id has multiple names.
    """
    name_mappings = with_group_aggregate(
        distributors, ["distributor"], "distributor_id", F.sum, bearers=lit(1)
    )
    name_stats = name_mappings.groupBy("distributor_id").agg(
        count("*").alias("name_count"), bool_or(col("bearers") > 1).alias("shares_name")
    )
    sales_stats = sales.groupBy("distributor_id").agg(
        count("*").alias("sale_rows"), decimal_sum("amount").alias("revenue")
    )
    name_count = col("name_count")
    status = (
        when(name_count == 0, "unknown")
        .when(name_count > 1, "ambiguous")
        .when(col("shares_name"), "shared")
        .when(col("sale_rows") == 0, "idle")
        .otherwise("ok")
    )
    distributor_stats = (
        name_stats.join(sales_stats, "distributor_id", "full").fillna(0).fillna(False)
    )
    return distributor_stats.select(
        "distributor_id",
        name_count,
        "shares_name",
        "sale_rows",
        as_double("revenue"),
        (col("revenue") * greatest(name_count - 1, lit(0)))
        .cast("double")
        .alias("overcounted"),
        status.alias("status"),
    )


def build_distributor_groups(
    sales: DataFrame, distributors: DataFrame, updates: DataFrame
) -> DataFrame:
    """Build company groups as connected components of distributor ids that share a current or historical name.

    Each sale is counted once in the group's revenue.
    """
    name_history = distributors.unionByName(
        clean_updates(updates).select(*DISTRIBUTOR_COLUMNS)
    )
    name_mappings = name_history.filter(has_name("distributor"))
    edges = with_group_aggregate(
        name_mappings, ["distributor"], "distributor_id", F.min, other="distributor_id"
    )
    sales_and_names = sales.select("distributor_id", "amount").unionByName(
        name_mappings, allowMissingColumns=True
    )
    vertices = materialize(
        sales_and_names.groupBy("distributor_id").agg(
            decimal_sum("amount").alias("revenue")
        )
    )
    components = with_component(vertices, edges, [], "distributor_id", "group_id")
    with_group_totals = with_group_aggregate(
        components,
        ["group_id"],
        "distributor_id",
        F.sum,
        group_size=lit(1),
        group_revenue="revenue",
    )
    return with_group_totals.select(
        "distributor_id", "group_id", "group_size", as_double("group_revenue")
    )


def run_distributor_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag distributor ids that are unknown, ambiguous or unused, or that share a name with another id."""
    dataset = Dataset(spark, data_dir)
    return audit_distributor_codes(dataset.sales, dataset.distributors)


def run_distributor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster distributor ids that ever shared a name into company groups and report each group's revenue."""
    dataset = Dataset(spark, data_dir)
    return build_distributor_groups(
        dataset.sales, dataset.distributors, dataset.distributor_updates
    )
