"""Read-only checks on loaded data: base table previews and sales date coverage."""

import logging
from dataclasses import dataclass
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, month, posexplode, sort_array, year

from sellthrough.functions.dates import month_start
from sellthrough.sources.dataset import Dataset
from sellthrough.workspace import run_concurrently, materialize

PREVIEW_ROWS = 20

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Coverage:
    """Result of `check_coverage`: three previews for display and a DataFrame of all covered months."""

    sales_preview: list[Row]
    distributors_preview: list[Row]
    first_months: list[Row]
    months: DataFrame

    def __str__(self) -> str:
        sections = {
            "Sales": self.sales_preview,
            "Distributors": self.distributors_preview,
            "First months covered": self.first_months,
        }
        return "\n\n".join(
            f"{title}\n{_format_table(rows)}" for title, rows in sections.items()
        )


def preview(table: DataFrame, size: int = PREVIEW_ROWS) -> list[Row]:
    """Return up to ``size`` arbitrary distinct rows.

    The first rows usually suffice. Fall back to a full scan only if they contain too few distinct rows.
    """
    rows = table.limit(50 * size).distinct().take(size)
    return rows if len(rows) == size else table.distinct().take(size)


def months_covered(sales: DataFrame) -> DataFrame:
    """Return the calendar months with sales, numbered chronologically, each with the overall date range."""
    monthly_ranges = sales.groupBy(month_start()).agg(
        F.min("sale_date").alias("first"), F.max("sale_date").alias("last")
    )
    overall_range = monthly_ranges.agg(
        sort_array(collect_list("month")).alias("months"),
        F.min("first").alias("min_date"),
        F.max("last").alias("max_date"),
    )
    return overall_range.select(
        "*", posexplode("months").alias("index", "month")
    ).select(
        year("month").alias("sale_year"),
        month("month").alias("sale_month"),
        (col("index") + 1).alias("month_no"),
        "min_date",
        "max_date",
    )


def check_coverage(sales: DataFrame, distributors: DataFrame) -> Coverage:
    """Preview both tables, list the covered months and log the result. Duplicates in ``sales`` have no effect."""
    months, *previews = run_concurrently(
        sales.sparkSession,
        partial(materialize, months_covered(sales)),
        partial(preview, sales),
        partial(preview, distributors),
    )
    coverage = Coverage(
        *previews, months.orderBy("month_no").take(PREVIEW_ROWS), months
    )
    log.info("Coverage check\n\n%s", coverage)
    return coverage


def run_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log previews of the clean tables, and return the months and date range that the sales cover."""
    dataset = Dataset(spark, data_dir)
    return check_coverage(dataset.valid_sales, dataset.distributors).months


def _format_table(rows: list[Row]) -> str:
    if not rows:
        return "(no rows)"
    return pd.DataFrame([row.asDict() for row in rows]).to_string(
        index=False, max_colwidth=40
    )
