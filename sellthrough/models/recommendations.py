"""Recommend the distributors where each customer is most likely to open an account next."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    concat,
    count,
    explode,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
)

from sellthrough.functions.money import decimal_sum
from sellthrough.models.holdout import cutoff_date
from sellthrough.operators.joins import lookup_join
from sellthrough.reports.new_customers import first_purchase_dates
from sellthrough.sources.dataset import Dataset
from sellthrough.workspace import materialize


def recommend_distributors(
    sales: DataFrame, top_k: int = 3, held_out_days: int = 180
) -> DataFrame:
    """Return the ``top_k`` most likely new distributors per customer, excluding the holdout period from training.

    Customers with the same first distributor (``home``) tend to go on to buy from the same few others. Distributors
    are ranked by co-occurrence with the customer's ``home``, then by overall popularity. Each customer's weight
    is split evenly across their distributors, so chain accounts that buy everywhere do not dominate.
    Duplicate rows in ``sales`` do not affect the result.
    """
    accounts = first_purchase_dates(
        sales.filter(col("sale_date") <= cutoff_date(sales, held_out_days))
    )
    first_distributor = min_by(
        "distributor_id", struct("first_date", "distributor_id")
    ).alias("home")
    customers = materialize(
        accounts.groupBy("customer_id").agg(
            first_distributor, collect_list("distributor_id").alias("codes")
        )
    )
    cooccurrences = materialize(
        customers.withColumn("distributor_id", explode("codes"))
        .groupBy("home", "distributor_id")
        .agg(
            decimal_sum(1 / size("codes")).alias("votes"), count("*").alias("customers")
        )
    )
    rankings_by_home = cooccurrences.groupBy("home").agg(
        _collect_ranked_codes("votes").alias("favourites")
    )
    global_ranking = (
        cooccurrences.groupBy("distributor_id")
        .agg(F.sum("customers").alias("customers"))
        .agg(_collect_ranked_codes("customers"))
    )

    # Only a customer's existing distributors are excluded, so entries beyond this rank can never be selected.
    max_rank = size("codes") + top_k
    candidates = concat(
        F.slice("favourites", 1, max_rank),
        F.slice(global_ranking.scalar(), 1, max_rank),
    )
    return (
        lookup_join(customers, rankings_by_home, ["home"])
        .withColumn("chosen", F.slice(array_except(candidates, "codes"), 1, top_k))
        .select("customer_id", posexplode("chosen").alias("index", "distributor_id"))
        .select("customer_id", (col("index") + 1).alias("rank"), "distributor_id")
    )


def run_distributor_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three distributors where each customer is most likely to open a new account."""
    return recommend_distributors(Dataset(spark, data_dir).valid_sales)


def _collect_ranked_codes(score_column: str) -> Column:
    """Collect a group's distributor ids by descending score. The array has at most one entry per distributor."""
    return sort_array(collect_list(struct(-col(score_column), "distributor_id")))[
        "distributor_id"
    ]
