"""Measure late-arriving sales in the feed and their impact on published rankings."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    equal_null,
    last_day,
    lit,
    struct,
    to_date,
    when,
)

from sellthrough.functions.columns import sum_if
from sellthrough.functions.dates import month_label, month_start
from sellthrough.functions.money import as_double, round_to_cents, decimal_sum_or_null
from sellthrough.operators.cleaning import valid_sales
from sellthrough.operators.joins import lookup_join, null_safe_semi_join
from sellthrough.operators.ordering import top_n
from sellthrough.operators.timeline import cumulative_window
from sellthrough.reports.rankings import TOP_TEN, ranking_order
from sellthrough.schemas import SALE_COLUMNS, SELLER_KEYS
from sellthrough.sources.dataset import Dataset
from sellthrough.workspace import materialize

GRACE_DAYS = 7

_VERSIONS = ["old", "new"]


def feed_lateness(messages: DataFrame) -> DataFrame:
    """Count valid messages received early, late or after month end per distributor, with exact delay percentiles.

    Redelivered messages are deduplicated; a sale that is resent as a new message is counted again.
    """
    received_date = to_date("received_at").alias("received")
    deliveries = messages.select(
        "message_id", "distributor_id", "sale_date", received_date
    ).distinct()
    histogram = deliveries.groupBy(
        "distributor_id", datediff("received", "sale_date").alias("delay")
    ).agg(
        count("*").alias("times"),
        count_if(col("received") > last_day("sale_date")).alias("after_month_end"),
    )
    window = Window.partitionBy("distributor_id")
    delay = col("delay")
    cumulative = histogram.withColumns(
        {
            "up_to": F.sum("times").over(cumulative_window(window.orderBy(delay))),
            "all": F.sum("times").over(window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(when(100 * col("up_to") >= percent * col("all"), delay))

    return cumulative.groupBy("distributor_id").agg(
        F.sum("times").alias("messages"),
        sum_if(delay < 0, "times").alias("early"),
        sum_if(delay > GRACE_DAYS, "times").alias("late"),
        F.sum("after_month_end").alias("after_month_end"),
        percentile(50).alias("median_delay"),
        percentile(95).alias("p95_delay"),
        F.max(delay).alias("max_delay"),
    )


def ranking_restatement(
    history: DataFrame, feed: DataFrame, n: int = TOP_TEN
) -> DataFrame:
    """Return sellers in a published month's old or new top ``n`` whose rank or revenue is changed by the feed.

    Both inputs must be valid sales; duplicates within or across them count once. A month has at most ``2 * n``
    candidates, so ranks are computed by counting higher-ranked sellers, which avoids sorting all sellers.
    """
    monthly_revenue = materialize(_monthly_revenue_by_version(history, feed))
    top_sellers = top_n(
        monthly_revenue, ["month", "version"], ranking_order("distributor_id"), n
    )
    revenue_aggs = (
        F.max(when(col("version") == v, col("revenue"))).alias(f"{v}_revenue")
        for v in _VERSIONS
    )
    candidates = materialize(
        null_safe_semi_join(
            monthly_revenue, materialize(top_sellers), ["month", *SELLER_KEYS]
        )
        .groupBy("month", *SELLER_KEYS)
        .agg(bool_or(col("version") == "old").alias("published"), *revenue_aggs)
        .withColumn(
            "month_published", bool_or("published").over(Window.partitionBy("month"))
        )
        .filter("month_published")
        .select(
            "month",
            struct(*SELLER_KEYS, "published", "old_revenue", "new_revenue").alias(
                "own"
            ),
        )
    )

    def rank(version: str) -> Column:
        candidate_key = _ranking_sort_key(
            f"own.{version}_revenue", "own.seller", "own.distributor_id"
        )
        ranks_higher = (col("version") == version) & (
            _ranking_sort_key("revenue", "seller", "distributor_id") < candidate_key
        )
        return (count_if(ranks_higher) + 1).cast("int").alias(f"{version}_rank")

    ranked = (
        lookup_join(monthly_revenue, candidates, ["month"])
        .groupBy("month", "own")
        .agg(*map(rank, _VERSIONS))
    )
    comparison = ranked.select("*", "own.*").withColumn(
        "old_rank", when(col("published"), col("old_rank"))
    )
    is_unchanged = equal_null("old_rank", "new_rank") & equal_null(
        "old_revenue", "new_revenue"
    )
    return comparison.filter(~is_unchanged).select(
        month_label(),
        *SELLER_KEYS,
        "old_rank",
        "new_rank",
        as_double("old_revenue"),
        as_double("new_revenue"),
    )


def run_feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return arrival delay statistics per distributor, which indicate when a month's reports can be trusted."""
    return feed_lateness(valid_sales(Dataset(spark, data_dir).feed))


def run_ranking_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes that late-arriving sales make to published monthly top-ten rankings."""
    data = Dataset(spark, data_dir)
    return ranking_restatement(data.valid_sales, valid_sales(data.feed))


def _ranking_sort_key(
    revenue_col: str, seller_col: str, distributor_col: str
) -> Column:
    """Build a struct sort key equivalent to `ranking_order`."""
    sort_exprs = [
        col(revenue_col).isNull(),
        -col(revenue_col),
        col(seller_col),
        col(distributor_col),
    ]
    return struct(*(expr.alias(f"by_{index}") for index, expr in enumerate(sort_exprs)))


def _monthly_revenue_by_version(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Return each seller's monthly revenue from all sales (version ``new``) and from history only, if any (``old``)."""
    flagged = history.select(*SALE_COLUMNS, lit(True).alias("published"))
    flagged = flagged.unionByName(
        feed.select(*SALE_COLUMNS, lit(False).alias("published"))
    )
    sales = flagged.groupBy(*SALE_COLUMNS).agg(bool_or("published").alias("published"))
    monthly_revenue = sales.groupBy(month_start(), *SELLER_KEYS).agg(
        bool_or("published").alias("published"),
        round_to_cents(
            decimal_sum_or_null(when(col("published"), col("amount")))
        ).alias("old"),
        round_to_cents(decimal_sum_or_null("amount")).alias("new"),
    )
    unpivoted = monthly_revenue.unpivot(
        ["month", *SELLER_KEYS, "published"], _VERSIONS, "version", "revenue"
    )
    return unpivoted.filter(col("published") | (col("version") == "new")).drop(
        "published"
    )
