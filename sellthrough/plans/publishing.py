"""Publish the standard reports. Each report is computed once and reused for all of its tables and exports."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sellthrough.reports.new_customers import (
    collapse_month_columns,
    new_customer_matrix,
)
from sellthrough.reports.rankings import GRAINS, top_sellers
from sellthrough.reports.selling_days import REPORT_KEYS, selling_days
from sellthrough.sources.csv_files import export_csv, read_export_records
from sellthrough.sources.dataset import Dataset
from sellthrough.sources.portuguese import PORTUGUESE_NAMES
from sellthrough.sources.stores import (
    ParquetStore,
    RenamedStore,
    TableMapping,
    TableStore,
)
from sellthrough.workspace import run_concurrently, materialize, new_folder

NEW_CUSTOMERS_TABLE = "new_customers"
SELLING_DAYS_TABLE = "selling_days"
RANKING_TABLES = {grain: f"ranking_{grain}" for grain in GRAINS}
REPORT_TABLES = [NEW_CUSTOMERS_TABLE, SELLING_DAYS_TABLE, *RANKING_TABLES.values()]

# The column headers that spreadsheet users see in the selling-days file.
SELLING_DAYS_HEADERS = {
    "distributor": "Distribuidor",
    "year_month": "Ano|Mês",
    "total_days": "Dias Totais",
    "active_days": "Dias com Venda",
    "idle_days": "Dias sem Venda",
}


@dataclass(frozen=True)
class ExportLayout:
    """Folder names for the two exports, and the matrix key column aliases that downstream consumers expect."""

    matrix: str = "new_customers_parquet"
    selling_days: str = "selling_days_csv"
    matrix_columns: Mapping[str, str] = field(default_factory=dict)


# Legacy Portuguese export layout expected by the head office's existing consumers.
PORTUGUESE_EXPORTS = ExportLayout(
    "q1_novos_clientes_pivot",
    "q2_dias_vendas_distribuidores",
    PORTUGUESE_NAMES[NEW_CUSTOMERS_TABLE].columns,
)


@dataclass(frozen=True)
class Destination:
    """Output location for reports: a table store and an optional folder for file exports."""

    tables: TableStore
    exports: str | None
    layout: ExportLayout = ExportLayout()

    @classmethod
    def in_new_folder(cls, spark: SparkSession) -> "Destination":
        """Create an empty destination inside the shared folder."""
        root = new_folder(spark, "reports")
        return cls(ParquetStore(spark, f"{root}/tables"), f"{root}/exports")

    def in_portuguese(self) -> "Destination":
        """Return a destination at the same location that uses the Portuguese table, folder and column names."""
        return Destination(
            RenamedStore(self.tables, PORTUGUESE_NAMES),
            self.exports,
            PORTUGUESE_EXPORTS,
        )

    @property
    def matrix_export(self) -> TableStore:
        """A store whose new-customers table is the Parquet export."""
        mapping = TableMapping(self.layout.matrix, self.layout.matrix_columns)
        return RenamedStore(
            ParquetStore(self.tables.spark, self.exports),
            {NEW_CUSTOMERS_TABLE: mapping},
        )

    @property
    def matrix_folder(self) -> str:
        """Path to the Parquet export of the new-customer matrix."""
        return f"{self.exports}/{self.layout.matrix}"

    @property
    def selling_days_folder(self) -> str:
        """The CSV export of the selling-days report."""
        return f"{self.exports}/{self.layout.selling_days}"


def publish_new_customers(
    sales: DataFrame,
    distributors: DataFrame,
    destination: Destination,
    matrix: DataFrame | None = None,
) -> None:
    """Overwrite the matrix's Parquet export, then its table from that export. The schema grows with each new month.

    Pass a precomputed `new_customer_matrix` as ``matrix`` to avoid reading ``sales``.
    """
    if matrix is None:
        matrix = new_customer_matrix(sales, distributors)
    if destination.exports:
        destination.matrix_export.save(
            NEW_CUSTOMERS_TABLE, matrix, "overwrite", redefine=True
        )
        matrix = destination.matrix_export.read(NEW_CUSTOMERS_TABLE)
    destination.tables.save(NEW_CUSTOMERS_TABLE, matrix, "overwrite", redefine=True)


def export_selling_days(report: DataFrame, folder: str) -> None:
    """Write the report as a single CSV file. It has one row per distributor name and month, so it stays small."""
    export_csv(report, folder, SELLING_DAYS_HEADERS, order=REPORT_KEYS)


def publish_selling_days(
    sales: DataFrame, distributors: DataFrame, destination: Destination
) -> None:
    """Replace the selling-days CSV export, then its table."""
    report = selling_days(sales, distributors)
    if destination.exports:
        report = materialize(report)
        export_selling_days(report, destination.selling_days_folder)
    destination.tables.save(SELLING_DAYS_TABLE, report, "overwrite")


def publish_rankings(
    sales: DataFrame, distributors: DataFrame, destination: Destination
) -> None:
    """Overwrite the monthly, quarterly and yearly ranking tables."""
    rankings = materialize(top_sellers(sales, distributors))

    def save_ranking(grain: str) -> None:
        ranking = rankings.filter(col("grain") == grain).drop("grain")
        destination.tables.save(RANKING_TABLES[grain], ranking, "overwrite")

    run_concurrently(
        sales.sparkSession, *(partial(save_ranking, grain) for grain in GRAINS)
    )


REPORTS = {
    "new-customers": publish_new_customers,
    "selling-days": publish_selling_days,
    "rankings": publish_rankings,
}


def read_rankings(tables: TableStore) -> DataFrame:
    """Union the three ranking tables, adding a ``grain`` column that identifies the source table."""
    rankings = (
        tables.read(name).select(lit(grain).alias("grain"), "*")
        for grain, name in RANKING_TABLES.items()
    )
    return reduce(DataFrame.unionByName, rankings)


def run_new_customer_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the matrix of first-purchase months, and read it back with its month columns collapsed."""
    data = Dataset(spark, data_dir)
    destination = Destination.in_new_folder(spark)
    publish_new_customers(data.valid_sales, data.distributors, destination)
    return collapse_month_columns(destination.tables.read(NEW_CUSTOMERS_TABLE))


def run_selling_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the active and idle days per distributor and month, and read the table back."""
    data = Dataset(spark, data_dir)
    destination = Destination.in_new_folder(spark)
    publish_selling_days(data.sales, data.distributors, destination)
    return destination.tables.read(SELLING_DAYS_TABLE)


def run_selling_days_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the selling-days report for spreadsheets, and return the file's records as text."""
    data = Dataset(spark, data_dir)
    folder = new_folder(spark, "selling-days-csv")
    export_selling_days(selling_days(data.sales, data.distributors), folder)
    header = ";".join(f'"{title}"' for title in SELLING_DAYS_HEADERS.values())
    return read_export_records(spark, folder).select(
        (col("line_text") == header).alias("is_header"), "line_text"
    )


def run_top_seller_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the top ten sellers per month, quarter and year, and read the three tables back."""
    data = Dataset(spark, data_dir)
    destination = Destination.in_new_folder(spark)
    publish_rankings(data.sales, data.distributors, destination)
    return read_rankings(destination.tables)
