"""The command line. Every job runs alone, on the locations that it is given."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from sellthrough import catalog
from sellthrough.distributors.register import Register
from sellthrough.plans import ingestion, refresh
from sellthrough.plans.incremental import (
    FirstPurchaseTable,
    SalesLedger,
    SellingDaysTable,
)
from sellthrough.plans.publishing import (
    PORTUGUESE_EXPORTS,
    REPORTS,
    Destination,
    ExportLayout,
)
from sellthrough.plans.releases import ReleaseStore
from sellthrough.plans.withdrawal import UploadLedger
from sellthrough.quality.quarantine import quarantine
from sellthrough.reports.coverage import check_coverage
from sellthrough.schemas import DISTRIBUTOR_UPDATES_SCHEMA, SALES_FEED_SCHEMA
from sellthrough.session import start_session
from sellthrough.sources import files
from sellthrough.sources.compaction import TARGET_BYTES, compact_files
from sellthrough.sources.dataset import (
    DISTRIBUTORS_TABLE,
    SALES_TABLE,
    Dataset,
    ingested_tables,
)
from sellthrough.sources.jdbc import CONNECTIONS, JdbcStore, configured_url
from sellthrough.sources.line_archive import read_numbered_lines
from sellthrough.sources.portuguese import PORTUGUESE_NAMES
from sellthrough.sources.stores import ParquetStore, RenamedStore, TableStore
from sellthrough.streaming.accounts import BuyingSpells, NewCustomers, RefundAlerts
from sellthrough.streaming.daily_close import DailyClose
from sellthrough.streaming.file_ingestion import FileIngestion
from sellthrough.streaming.live_reports import LiveSellingDays, LiveTopSellers

INCREMENTAL_TABLES = {
    "sales": SalesLedger,
    "first-purchases": FirstPurchaseTable,
    "selling-days": SellingDaysTable,
    "register": Register,
}
STREAMS = {
    "ingest-files": FileIngestion,
    "new-customers": NewCustomers,
    "selling-days": LiveSellingDays,
    "top-sellers": LiveTopSellers,
    "daily-close": DailyClose,
    "buying-spells": BuyingSpells,
    "refund-alerts": RefundAlerts,
}

OPTIONS = {
    "sales": "a sales CSV file, or a folder of them",
    "distributors": "the register's CSV file",
    "warehouse": "the folder of the stored tables, or a JDBC URL (default: the environment's database)",
    "exports": "the folder for the Parquet and CSV exports",
    "matrix-export": "another name for the new-customer matrix's folder in --exports",
    "days-export": "another name for the selling-days report's folder in --exports",
    "file": "the path under which the file was stored",
    "table": "the folder of a table that an incremental or streaming job keeps",
    "target-mb": "the size of merged files (default: 128)",
    "data": "the folder of raw Parquet input tables",
    "load": "Parquet files of feed messages, or of register updates",
    "inbox": "the folder in which new files land",
    "output": "the folder for the result",
    "every": "keep running and look for files this often, such as '1 minute'",
}


@dataclass(frozen=True)
class Invocation:
    """A session and a command's options, and the tables that these lead to."""

    spark: SparkSession
    options: argparse.Namespace

    @property
    def warehouse(self) -> TableStore:
        """The store in ``--warehouse``, or else the database that the environment names."""
        location = self.options.warehouse or configured_url()
        if not location:
            raise SystemExit(
                f"sellthrough {self.options.command}: this job needs --warehouse"
            )
        if location.startswith("jdbc:"):
            store = JdbcStore.from_environment(
                self.spark, location, self.options.connections
            )
        else:
            store = ParquetStore(self.spark, location)
        return (
            RenamedStore(store, PORTUGUESE_NAMES) if self.options.portuguese else store
        )

    @property
    def destination(self) -> Destination:
        """Where reports are published."""
        usual = PORTUGUESE_EXPORTS if self.options.portuguese else ExportLayout()
        folders = {
            "matrix": self.options.matrix_export,
            "selling_days": self.options.days_export,
        }
        layout = replace(
            usual, **{export: folder for export, folder in folders.items() if folder}
        )
        return Destination(self.warehouse, self.options.exports, layout)

    @property
    def sales(self) -> DataFrame:
        """The clean sales: from ``--data`` if that is given, or else as they were ingested."""
        data = self.options.data
        return (
            Dataset(self.spark, data).sales
            if data
            else self.warehouse.read(SALES_TABLE)
        )

    @property
    def distributors(self) -> DataFrame:
        """The clean register, from the same place as `sales`."""
        data = self.options.data
        return (
            Dataset(self.spark, data).distributors
            if data
            else self.warehouse.read(DISTRIBUTORS_TABLE)
        )

    def in_output_folder(self, job: type):
        """An incremental table or streaming job in ``--output``, given the base table it consults, if any."""
        if job is NewCustomers:
            return job(self.spark, self.options.output, self.sales)
        if job in (SellingDaysTable, LiveSellingDays, LiveTopSellers):
            return job(self.spark, self.options.output, self.distributors)
        return job(self.spark, self.options.output)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``. A failing job raises, so the process ends with an error."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or start_session(
        f"sellthrough {options.command}"
    )
    options.handler(Invocation(spark, options))


def _refresh(call: Invocation) -> None:
    """Ingest both inputs, publish all standard reports and check the coverage."""
    refresh.refresh(call.options.sales, call.options.distributors, call.destination)
    refresh.control_totals(call.destination).show(truncate=False)


def _resume(call: Invocation) -> None:
    """Continue a refresh that stopped midway."""
    refresh.resume_refresh(call.destination)
    refresh.control_totals(call.destination).show(truncate=False)


def _ingest_sales(call: Invocation) -> None:
    """Load sales CSV files into the clean sales table."""
    ingestion.ingest_sales(call.options.sales, call.warehouse)


def _ingest_distributors(call: Invocation) -> None:
    """Load the register's CSV file into the clean distributors table."""
    ingestion.ingest_distributors(call.options.distributors, call.warehouse)


def _quarantine(call: Invocation) -> None:
    """Store the lines of sales CSV files that ingestion drops or reads only in part."""
    quarantine(read_numbered_lines(call.spark, call.options.sales), call.warehouse)


def _publish(call: Invocation) -> None:
    """Publish one standard report from the ingested tables, or from --data."""
    REPORTS[call.options.name](call.sales, call.distributors, call.destination)


def _release(call: Invocation) -> None:
    """Make all report tables current at once as a new release in --output, from --warehouse or --data."""
    print(
        f"Release {ReleaseStore(call.spark, call.options.output).publish(call.sales, call.distributors)} is current."
    )


def _roll_back(call: Invocation) -> None:
    """Make the previous release in --output current again."""
    print(
        f"Release {ReleaseStore(call.spark, call.options.output).roll_back()} is current."
    )


def _store_uploads(call: Invocation) -> None:
    """Store sales CSV files in --output so that each can be withdrawn later."""
    UploadLedger(call.spark, call.options.output).store(
        read_numbered_lines(call.spark, call.options.sales)
    )


def _withdraw(call: Invocation) -> None:
    """Withdraw one of the files stored in --output, and correct the first purchases that rested on it."""
    UploadLedger(call.spark, call.options.output).withdraw(
        files.full_uri(call.spark, call.options.file)
    )


def _compact(call: Invocation) -> None:
    """Merge the small files of a partitioned table."""
    megabytes = call.options.target_mb
    compact_files(
        call.spark,
        call.options.table,
        int(megabytes) * 2**20 if megabytes else TARGET_BYTES,
    )


def _coverage(call: Invocation) -> None:
    """Show previews, the date range and the months covered, from --warehouse or --data."""
    check_coverage(call.sales, call.distributors)


def _rebuild(call: Invocation) -> None:
    """Build an incremental table in --output afresh, from --warehouse or --data."""
    job = INCREMENTAL_TABLES[call.options.name]
    call.in_output_folder(job).store_history(
        call.distributors if job is Register else call.sales
    )


def _update(call: Invocation) -> None:
    """Apply one load to the incremental table in --output. Repeating a load has no effect."""
    job = INCREMENTAL_TABLES[call.options.name]
    reader = call.spark.read.schema(
        DISTRIBUTOR_UPDATES_SCHEMA if job is Register else SALES_FEED_SCHEMA
    )
    call.in_output_folder(job).apply(reader.parquet(call.options.load))


def _stream(call: Invocation) -> None:
    """Start a streaming job, or resume the one that has its tables and progress in --output."""
    call.in_output_folder(STREAMS[call.options.name]).start(
        call.options.inbox, call.options.every
    ).awaitTermination()


def _query(call: Invocation) -> None:
    """Run a ready-made query on --warehouse, --data or both; write a new Parquet folder, or show the first rows."""
    with ingested_tables(
        call.warehouse if call.options.warehouse or not call.options.data else None
    ):
        result = catalog.discover_queries()[call.options.name](
            call.spark, call.options.data
        )
    if call.options.output:
        result.write.parquet(call.options.output)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sellthrough", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add(
        handler: Callable,
        required: Sequence[str],
        optional: Sequence[str],
        jobs: dict | None = None,
    ) -> None:
        command = commands.add_parser(
            handler.__name__.strip("_").replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
            epilog="\n".join(
                f"{name:30}{inspect.getdoc(job).splitlines()[0]}"
                for name, job in (jobs or {}).items()
            ),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        command.set_defaults(handler=handler)
        if jobs:
            command.add_argument(
                "name", choices=jobs, metavar="NAME", help="one of those listed below"
            )
        for option in (*required, *optional):
            command.add_argument(
                f"--{option}", required=option in required, help=OPTIONS[option]
            )
        if "warehouse" in optional:
            command.add_argument(
                "--portuguese",
                action="store_true",
                help="use Portuguese table and column names",
            )
            command.add_argument(
                "--connections",
                type=int,
                default=CONNECTIONS,
                help="per database read or write",
            )

    destination = ["warehouse", "matrix-export", "days-export"]
    add(_refresh, ["sales", "distributors", "exports"], destination)
    add(_resume, ["exports"], destination)
    add(_ingest_sales, ["sales"], ["warehouse"])
    add(_ingest_distributors, ["distributors"], ["warehouse"])
    add(_quarantine, ["sales"], ["warehouse"])
    add(_publish, ["exports"], [*destination, "data"], REPORTS)
    add(_release, ["output"], ["warehouse", "data"])
    add(_roll_back, ["output"], [])
    add(_store_uploads, ["sales", "output"], [])
    add(_withdraw, ["file", "output"], [])
    add(_compact, ["table"], ["target-mb"])
    add(_coverage, [], ["warehouse", "data"])
    add(_rebuild, ["output"], ["warehouse", "data"], INCREMENTAL_TABLES)
    add(_update, ["load", "output"], ["warehouse", "data"], INCREMENTAL_TABLES)
    add(_stream, ["inbox", "output"], ["warehouse", "data", "every"], STREAMS)
    add(_query, [], ["warehouse", "data", "output"], catalog.discover_queries())
    return parser
