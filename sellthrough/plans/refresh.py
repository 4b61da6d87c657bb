"""Full refresh pipeline: rebuild seven tables and two file exports from raw CSV, then run the coverage check."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, field
from functools import cache, partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, array, count, lit

from sellthrough.functions.money import decimal_sum
from sellthrough.plans import ingestion, publishing
from sellthrough.plans.publishing import (
    NEW_CUSTOMERS_TABLE,
    RANKING_TABLES,
    REPORT_TABLES,
    SELLING_DAYS_TABLE,
    Destination,
)
from sellthrough.quality.profiling import profile_column_completeness
from sellthrough.reports.coverage import check_coverage
from sellthrough.reports.new_customers import month_columns
from sellthrough.reports.selling_days import REPORT_SCHEMA
from sellthrough.sources import files
from sellthrough.sources.csv_files import read_export
from sellthrough.sources.dataset import DISTRIBUTORS_TABLE, SALES_TABLE, Dataset
from sellthrough.sources.portuguese import PORTUGUESE_NAMES
from sellthrough.workspace import run_concurrently, short_lived_results

MATRIX_EXPORT = "new_customers_parquet"
SELLING_DAYS_EXPORT = "selling_days_csv"

_CONTROL_TOTAL_COLUMNS = {
    SALES_TABLE: "amount",
    DISTRIBUTORS_TABLE: "distributor_id",
    **dict.fromkeys((SELLING_DAYS_TABLE, SELLING_DAYS_EXPORT), "active_days"),
    **dict.fromkeys(RANKING_TABLES.values(), "revenue"),
}

log = logging.getLogger(__name__)


class RefreshError(RuntimeError):
    """Raised when a refresh stage fails. Later stages are not run."""

    def __init__(self, stage: str):
        super().__init__(
            f"The refresh stopped in stage '{stage}'; it can be resumed from there."
        )
        self.stage = stage


@dataclass(frozen=True)
class Stage:
    """An idempotent pipeline step. It overwrites all of its outputs, so it is always safe to retry."""

    name: str
    outputs: tuple[str, ...]
    run: Callable[[], object]


@dataclass
class Progress:
    """Checkpoint state needed to resume a refresh, stored alongside the exports."""

    sales_csv: str
    distributors_csv: str
    attempt: int = 0
    finished_stages: list[str] = field(default_factory=list)
    written_in_attempt: dict[str, int] = field(default_factory=dict)

    @classmethod
    def load(cls, destination: Destination) -> "Progress":
        """Load the checkpoint of the destination's latest refresh."""
        record = files.read_json_record(
            destination.tables.spark, cls._location(destination)
        )
        if record is None:
            raise FileNotFoundError(
                f"No refresh has been started in {destination.exports}."
            )
        return cls(**record)

    def save(self, destination: Destination) -> None:
        """Overwrite the stored checkpoint."""
        files.write_json_record(
            destination.tables.spark, self._location(destination), asdict(self)
        )

    @staticmethod
    def _location(destination: Destination) -> str:
        return f"{destination.exports}/refresh_progress.json"


def refresh(sales_csv: str, distributors_csv: str, destination: Destination) -> None:
    """Rebuild every output from the CSV files, raising `RefreshError` on the first stage that fails."""
    _run_pending_stages(Progress(sales_csv, distributors_csv), destination)


def resume_refresh(destination: Destination) -> None:
    """Resume the destination's latest refresh, skipping finished stages and rerunning the incomplete one in full."""
    _run_pending_stages(Progress.load(destination), destination)


def control_totals(destination: Destination) -> DataFrame:
    """Read all nine outputs back and summarize them with `compute_control_totals`."""
    spark = destination.tables.spark
    readers = {
        name: partial(destination.tables.read, name)
        for name in (SALES_TABLE, DISTRIBUTORS_TABLE, *REPORT_TABLES)
    }
    readers[MATRIX_EXPORT] = partial(
        destination.matrix_export.read, NEW_CUSTOMERS_TABLE
    )
    readers[SELLING_DAYS_EXPORT] = partial(
        read_export, spark, destination.selling_days_folder, REPORT_SCHEMA
    )
    return compute_control_totals(
        dict(zip(readers, run_concurrently(spark, *readers.values())))
    )


def compute_control_totals(outputs: Mapping[str, DataFrame]) -> DataFrame:
    """Return each output's row count and the sum of its control column, or of all month columns for a matrix."""
    totals = (
        df.select(
            lit(name).alias("output_name"),
            count("*").alias("row_count"),
            decimal_sum(_CONTROL_TOTAL_COLUMNS.get(name) or _cell_sum(df))
            .cast("double")
            .alias("control_total"),
        )
        for name, df in outputs.items()
    )
    return reduce(DataFrame.unionByName, totals)


def refresh_from_archive(data: Dataset, destination: Destination) -> None:
    """Restore a dataset's archived CSV files to temporary storage and run `refresh` on them."""
    restore_fns = (ingestion.restore_sales_files, ingestion.restore_distributor_files)
    with short_lived_results(data.spark):
        refresh(
            *run_concurrently(
                data.spark, *(partial(restore, data) for restore in restore_fns)
            ),
            destination,
        )


def run_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all tables and exports from the CSV files, and return a control total for each."""
    destination = Destination.in_new_folder(spark)
    refresh_from_archive(Dataset(spark, data_dir), destination)
    return control_totals(destination)


def run_legacy_layout_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all outputs under the Portuguese names, and profile each column as legacy consumers read it."""
    base_destination = Destination.in_new_folder(spark)
    destination = base_destination.in_portuguese()
    refresh_from_archive(Dataset(spark, data_dir), destination)
    outputs = {
        mapping.table: base_destination.tables.read(mapping.table)
        for mapping in PORTUGUESE_NAMES.values()
    }
    outputs[destination.layout.matrix] = spark.read.parquet(destination.matrix_folder)
    outputs[destination.layout.selling_days] = read_export(
        spark, destination.selling_days_folder
    )
    return profile_column_completeness(outputs)


def _run_pending_stages(progress: Progress, destination: Destination) -> None:
    progress.attempt += 1
    progress.save(destination)
    for stage in _build_stages(progress, destination):
        if stage.name in progress.finished_stages:
            log.info("Stage '%s' was finished by an earlier attempt", stage.name)
            continue
        log.info("Running stage '%s'", stage.name)
        try:
            with short_lived_results(destination.tables.spark):
                stage.run()
        except Exception as error:
            raise RefreshError(stage.name) from error
        progress.finished_stages.append(stage.name)
        progress.written_in_attempt.update(
            dict.fromkeys(stage.outputs, progress.attempt)
        )
        progress.save(destination)


def _build_stages(progress: Progress, destination: Destination) -> list[Stage]:
    tables = destination.tables

    def ingest() -> None:
        run_concurrently(
            tables.spark,
            partial(ingestion.ingest_sales, progress.sales_csv, tables),
            partial(ingestion.ingest_distributors, progress.distributors_csv, tables),
        )

    @cache
    def read_base_tables() -> tuple[DataFrame, DataFrame]:
        return tables.read(SALES_TABLE), tables.read(DISTRIBUTORS_TABLE)

    def bind_base_tables(job: Callable, *args: object) -> Callable[[], object]:
        return lambda: job(*read_base_tables(), *args)

    return [
        Stage("ingestion", (SALES_TABLE, DISTRIBUTORS_TABLE), ingest),
        Stage(
            "new customers",
            (MATRIX_EXPORT, NEW_CUSTOMERS_TABLE),
            bind_base_tables(publishing.publish_new_customers, destination),
        ),
        Stage(
            "selling days",
            (SELLING_DAYS_EXPORT, SELLING_DAYS_TABLE),
            bind_base_tables(publishing.publish_selling_days, destination),
        ),
        Stage(
            "rankings",
            tuple(RANKING_TABLES.values()),
            bind_base_tables(publishing.publish_rankings, destination),
        ),
        Stage("coverage check", (), bind_base_tables(check_coverage)),
    ]


def _cell_sum(matrix: DataFrame) -> Column:
    return aggregate(
        array(lit(0), *month_columns(matrix)), lit(0), lambda acc, cell: acc + cell
    )
