"""Publish the five report tables as one atomic release, so that readers never see a mix of old and new data."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sellthrough.plans import publishing
from sellthrough.plans.publishing import Destination
from sellthrough.sources import files
from sellthrough.sources.stores import ParquetStore, TableStore
from sellthrough.workspace import short_lived_results


class ReleaseStore:
    """Numbered releases under ``folder``, each in a subfolder that is immutable once complete.

    A small manifest lists the completed releases and the order in which they became current. It is replaced by a
    rename, which is the only step visible to readers. Only one job at a time may publish or roll back.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._location = f"{folder}/releases.json"

    def current(self) -> int:
        """Return the current release number."""
        history = self._record()["history"]
        if not history:
            raise FileNotFoundError(f"Nothing has been released in {self.folder}.")
        return history[-1]

    def tables(self, release_number: int | None = None) -> TableStore:
        """Return the tables of a release (default: current) as a snapshot that later releases do not affect."""
        subfolder = self._record()["subfolders"].get(
            str(self.current() if release_number is None else release_number)
        )
        if subfolder is None:
            raise FileNotFoundError(
                f"There is no release {release_number} in {self.folder}."
            )
        return ParquetStore(self.spark, f"{self.folder}/{subfolder}")

    def publish(
        self,
        sales: DataFrame,
        distributors: DataFrame,
        store_factory: Callable[[SparkSession, str], TableStore] = ParquetStore,
        matrix: DataFrame | None = None,
    ) -> int:
        """Write all reports to a new store, commit it as the current release and return the release number.

        Each attempt writes to its own subfolder, so partial output from a failed attempt is never released.
        Each starts with `new_customer_matrix`; pass a precomputed ``matrix`` to reuse it across retries.
        """
        manifest = self._record()
        release_number = len(manifest["subfolders"]) + 1
        subfolder = f"release-{release_number}-{uuid.uuid4().hex}"
        destination = Destination(
            store_factory(self.spark, f"{self.folder}/{subfolder}"), exports=None
        )
        try:
            with short_lived_results(self.spark):
                publishing.publish_new_customers(
                    sales, distributors, destination, matrix
                )
                publishing.publish_selling_days(sales, distributors, destination)
                publishing.publish_rankings(sales, distributors, destination)
        except Exception:
            file_system, attempt_path = files.get_fs_and_path(
                self.spark, f"{self.folder}/{subfolder}"
            )
            file_system.delete(attempt_path, True)
            raise
        manifest["subfolders"][str(release_number)] = subfolder
        manifest["history"].append(release_number)
        files.write_json_record(self.spark, self._location, manifest)
        return release_number

    def roll_back(self) -> int:
        """Roll back to the previously current release and return its number. Only the manifest is updated."""
        manifest = self._record()
        if len(manifest["history"]) < 2:
            raise RuntimeError(
                f"There is no earlier release in {self.folder} to return to."
            )
        manifest["history"].pop()
        files.write_json_record(self.spark, self._location, manifest)
        return manifest["history"][-1]

    def _record(self) -> dict:
        return files.read_json_record(self.spark, self._location) or {
            "subfolders": {},
            "history": [],
        }
