"""Crash-safe commits for Parquet tables.

New rows are written once, to a staging directory. The change is recorded and applied only after staging succeeds,
so nothing needs to be recomputed: replaced directories are overwritten with empty data, and the staged files are
renamed into place. The next writer completes any interrupted commit.
"""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from sellthrough.sources import files
from sellthrough.workspace import run_concurrently


@dataclass
class StagedChange:
    """Commit metadata for the data staged in ``draft``. Replaced folders and kept files are relative to the table."""

    id: int | None
    draft: str
    schema: dict
    replaced_folders: list[str]
    kept_files: list[str]
    emptied: bool = False
    complete: bool = False


class Exchange:
    """Commits changes to ``table``, staging and recording them in ``workplace``. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, table: str, workplace: str | None = None):
        self.spark = spark
        self.table = table
        self._workplace = workplace or f"{table}/_pending"
        self._record = f"{self._workplace}/exchange.json"

    def last_change(self) -> StagedChange | None:
        """Return the latest recorded change, whether or not it completed."""
        record = files.read_json_record(self.spark, self._record)
        return record and StagedChange(**record)

    def recover(self) -> None:
        """Complete a previous writer's interrupted commit, if any."""
        change = self.last_change()
        if change and not change.complete:
            self._complete(change)

    def commit(
        self,
        write_fn: Callable[[str], object],
        schema: StructType,
        replaced_folders: Sequence[str] = (),
        kept_files: Sequence[str] = (),
        change_id: int | None = None,
    ) -> None:
        """Call ``write_fn`` with a staging path and commit its output, replacing the data in ``replaced_folders``.

        Top-level staging subdirectories map to the table's; deeper levels only split the output into separate files.
        ``kept_files`` are preserved. A change that repeats the last ``change_id`` is skipped as a replay.
        """
        self.recover()
        last_id = last_change.id if (last_change := self.last_change()) else None
        if change_id is not None and change_id == last_id:
            return
        name = f"draft-{uuid.uuid4().hex}"
        staging_dir = f"{self._workplace}/{name}"
        fs, staging_path = files.get_fs_and_path(self.spark, staging_dir)
        try:
            write_fn(staging_dir)
        except Exception:
            fs.delete(staging_path, True)
            raise
        effective_id = last_id if change_id is None else change_id
        change = StagedChange(
            effective_id,
            name,
            schema.jsonValue(),
            list(replaced_folders),
            list(kept_files),
        )
        self._save(change)
        self._complete(change)
        fs.delete(staging_path, True)

    def _complete(self, change: StagedChange) -> None:
        staging_dir = f"{self._workplace}/{change.draft}"
        placeholders = []
        if change.replaced_folders and not change.emptied:
            existing_files = [
                name
                for name in change.kept_files
                if files.exists(self.spark, f"{self.table}/{name}")
            ]
            files.move_files(
                self.spark,
                self.table,
                staging_dir,
                {name: name for name in existing_files},
            )
            schema = StructType.fromJson(change.schema)
            truncations = (
                partial(self._overwrite_with_no_rows, folder, schema)
                for folder in change.replaced_folders
            )
            placeholders = [
                name
                for written in run_concurrently(self.spark, *truncations)
                for name in written
            ]
            change.emptied = True
            self._save(change)
        staged_files = files.list_data_files(self.spark, staging_dir)
        files.move_files(
            self.spark,
            staging_dir,
            self.table,
            {name: _flattened(name) for name in staged_files},
        )
        change.complete = True
        self._save(change)
        for placeholder in placeholders:
            fs, placeholder_path = files.get_fs_and_path(self.spark, placeholder)
            fs.delete(placeholder_path, False)

    def _overwrite_with_no_rows(self, folder: str, schema: StructType) -> list[str]:
        """Truncate ``folder`` and return a list containing the single schema-only file written."""
        target_dir = f"{self.table}/{folder}".rstrip("/")
        columns = (lit(None).cast(field.dataType).alias(field.name) for field in schema)
        self.spark.range(0).select(*columns).limit(0).write.parquet(
            target_dir, mode="overwrite"
        )
        return [
            f"{target_dir}/{name}"
            for name in files.list_data_files(self.spark, target_dir)
        ]

    def _save(self, change: StagedChange) -> None:
        files.write_json_record(self.spark, self._record, asdict(change))


def _flattened(name: str) -> str:
    """Flatten nested directories into the file name: ``a/b=1/part.parquet`` becomes ``a/part-b-1.parquet``."""
    *folders, file_name = name.split("/")
    stem, _, extension = file_name.partition(".")
    return "/".join(
        [
            *folders[:1],
            "-".join([stem, *folders[1:]]).replace("=", "-") + f".{extension}",
        ]
    )
