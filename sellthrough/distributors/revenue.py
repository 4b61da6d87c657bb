"""Rolling revenue, revenue growth and rollups by organisation level."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    grouping,
    inline,
    lag,
    last_day,
    lit,
    lpad,
    struct,
    when,
)

from sellthrough.functions.columns import bit_mask, integer_divide
from sellthrough.functions.dates import month_label, month_start
from sellthrough.functions.money import (
    as_double,
    safe_divide,
    round_to_cents,
    decimal_sum,
    decimal_sum_or_null,
)
from sellthrough.operators.joins import full_outer_join_summaries
from sellthrough.operators.timeline import (
    fill_days,
    fill_months,
    latest,
    cumulative_window,
)
from sellthrough.schemas import SELLER_KEYS
from sellthrough.sources.dataset import Dataset
from sellthrough.workspace import materialize

# Grouping sets for the rollup. Columns omitted from a level or grain are null in its rows.
_ORG_LEVELS = [SELLER_KEYS, SELLER_KEYS[:1], []]
_TIME_GRAINS = [["year", "month"], ["year", "quarter"], ["year"], []]
_ROLLUP_KEYS = [*SELLER_KEYS, "year", "quarter", "month"]


def compute_rolling_revenue(sales: DataFrame) -> DataFrame:
    """Compute daily, trailing and month-to-date revenue per distributor ID for every day from first to last sale."""
    grouped = sales.groupBy("distributor_id", col("sale_date").alias("as_of_date"))
    daily = fill_days(
        grouped.agg(decimal_sum("amount").alias("revenue")),
        ["distributor_id"],
        "as_of_date",
    )
    window = Window.partitionBy("distributor_id").orderBy("as_of_date")
    frames = {
        "revenue_7d": window.rowsBetween(-6, 0),
        "revenue_30d": window.rowsBetween(-29, 0),
        "month_to_date": cumulative_window(
            Window.partitionBy("distributor_id", last_day("as_of_date")).orderBy(
                "as_of_date"
            )
        ),
    }
    rolling_sums = (
        F.sum("revenue").over(frame).cast("double").alias(name)
        for name, frame in frames.items()
    )
    return daily.select(
        "distributor_id", "as_of_date", as_double("revenue"), *rolling_sums
    )


def compute_revenue_growth(sales: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year revenue ratios per distributor ID, through the data's last month."""
    monthly = materialize(
        sales.groupBy("distributor_id", month_start()).agg(
            decimal_sum("amount").alias("revenue")
        )
    )
    window = Window.partitionBy("distributor_id").orderBy("month")
    ytd_window = cumulative_window(
        Window.partitionBy("distributor_id", F.year("month")).orderBy("month")
    )
    return fill_months(
        monthly, ["distributor_id"], until=latest(monthly, "month")
    ).select(
        "distributor_id",
        month_label(),
        as_double("revenue"),
        safe_divide("revenue", lag("revenue", 1).over(window)).alias("month_ratio"),
        safe_divide("revenue", lag("revenue", 12).over(window)).alias("year_ratio"),
        F.sum("revenue").over(ytd_window).cast("double").alias("year_to_date"),
    )


def revenue_rollup(sales: DataFrame) -> DataFrame:
    """Roll up sales, exact distinct customers and revenue per seller, distributor ID and network.

    The time grains are month, quarter, year and all time. Row counts and revenue are summed from monthly seller
    totals. Distinct customer counts are not additive, so they are computed separately.
    """
    rollup = full_outer_join_summaries(
        ["org_level", *_ROLLUP_KEYS], _roll_up_totals(sales), _roll_up_customers(sales)
    )
    grain = coalesce(
        *(when(col(name).isNotNull(), name) for name in ("month", "quarter", "year")),
        lit("all"),
    )
    year, quarter, month = (
        col(name).cast("string") for name in ("year", "quarter", "month")
    )
    period_parts = [
        coalesce(lpad(year, 4, "0"), lit("all")),
        concat(lit("Q"), quarter),
        lpad(month, 2, "0"),
    ]
    return rollup.select(
        grain.alias("grain"),
        concat_ws("|", *period_parts).alias("period"),
        "org_level",
        *SELLER_KEYS,
        "sale_rows",
        "customers",
        "revenue",
    )


def run_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each distributor's daily revenue with trailing 7-day, 30-day and month-to-date totals."""
    return compute_rolling_revenue(Dataset(spark, data_dir).sales)


def run_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each distributor's monthly revenue with month-over-month and year-over-year ratios."""
    return compute_revenue_growth(Dataset(spark, data_dir).sales)


def run_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue and customers for every seller, distributor and the network, at four time grains."""
    return revenue_rollup(Dataset(spark, data_dir).sales)


def _org_level() -> Column:
    level = when(grouping("seller") == 0, "seller").when(
        grouping("distributor_id") == 0, "distributor"
    )
    return level.otherwise("network").alias("org_level")


def _roll_up_totals(sales: DataFrame) -> DataFrame:
    date_parts = {"year": F.year("sale_date"), "month": F.month("sale_date")}
    return (
        sales.withColumns(date_parts)
        .groupBy(*SELLER_KEYS, *date_parts)
        .agg(
            count("*").alias("sale_rows"), decimal_sum_or_null("amount").alias("amount")
        )
        .withColumn("quarter", integer_divide(col("month") + 2, 3).cast("int"))
        .groupingSets(
            [[*level, *grain] for level in _ORG_LEVELS for grain in _TIME_GRAINS],
            *_ROLLUP_KEYS,
        )
        .agg(
            _org_level(),
            F.sum("sale_rows").alias("sale_rows"),
            round_to_cents(F.sum("amount")).cast("double").alias("revenue"),
        )
    )


def _roll_up_customers(sales: DataFrame) -> DataFrame:
    """Count distinct customers using one month bitmask per customer and year instead of a row per active period."""
    by_customer_year = sales.groupBy(
        *SELLER_KEYS, "customer_id", F.year("sale_date").alias("year")
    )
    grouping_sets = [
        ["customer_id", *level, *grain]
        for level in _ORG_LEVELS
        for grain in (["year"], [])
    ]
    customer_activity = (
        by_customer_year.agg(bit_or(bit_mask(F.month("sale_date") - 1)).alias("months"))
        .groupingSets(grouping_sets, "customer_id", *SELLER_KEYS, "year")
        .agg(_org_level(), bit_or("months").alias("months"))
    )

    def count_customers(
        month_mask: int, quarter: int | None = None, month: int | None = None
    ) -> Column:
        customer_count = F.sum((col("months").bitwiseAND(month_mask) != 0).cast("int"))
        return struct(
            lit(quarter).alias("quarter"),
            lit(month).alias("month"),
            customer_count.alias("customers"),
        )

    counts = array(
        *(count_customers(0b1 << index, month=index + 1) for index in range(12)),
        *(count_customers(0b111 << 3 * index, quarter=index + 1) for index in range(4)),
        count_customers(0b111_111_111_111),
    )
    is_valid_period = col("year").isNotNull() | coalesce("quarter", "month").isNull()
    return (
        customer_activity.groupBy("org_level", *SELLER_KEYS, "year")
        .agg(counts.alias("counts"))
        .select("org_level", *SELLER_KEYS, "year", inline("counts"))
        .filter(is_valid_period & (col("customers") > 0))
    )
