"""Versioned tables for streaming jobs and incremental loads."""

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass
from json import JSONDecodeError

from pyspark.sql import DataFrame, SparkSession

from outcomelens.errors import MissingInputError
from outcomelens.functions.sql import aggregate, identifier
from outcomelens.sources import files
from outcomelens.sources.tables import write_table

_MANIFEST_FILE = "_live.json"


@dataclass(frozen=True)
class VersionedTable:
    """A folder of Parquet tables named ``<version>-snapshot``, ``<version>-changes`` or ``<version>-since-<first>``.

    A manifest lists the folders that make up the table. It is updated only after a folder is fully
    written, so an interrupted write leaves the table unchanged and rewriting a version is
    idempotent. Cleanup of unreferenced folders is left to the storage retention policy.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    location: str
    keys: Sequence[str] = ()
    snapshot_interval: int = 16

    def next_version(self) -> int:
        """Return the last committed version plus one, or 0 for a new table."""
        folders = self.live_folders()
        return _parse_last_version(folders[-1]) + 1 if folders else 0

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to version ``before``."""
        folders = self.live_folders(before)
        if not folders:
            raise MissingInputError(f"Nothing has been written to {self.location} yet")
        if not self.keys or len(folders) == 1:
            return self._read_folders(folders)
        snapshot = self._read_folders(folders[:1])
        row = f"struct({', '.join(map(identifier, snapshot.columns))})"
        latest = aggregate(
            self._read_folders(folders[1:]),
            self.keys,
            latest=f"max_by({row}, _metadata.file_path)",
        )
        return self.overlay(snapshot, latest.select("latest.*"))

    def append(self, version: int, rows: DataFrame) -> DataFrame:
        """Append rows to a table without keys and return them as read back from storage.

        Whenever ``snapshot_interval`` folders with similar version spans accumulate, they are compacted into one.
        Both the number of live folders and write amplification therefore grow logarithmically with the version count.
        """
        previous_folders = self.live_folders(version)
        folder = f"{version:012d}-changes"
        written_df = write_table(rows, files.join(self.location, folder))
        retained = list(previous_folders)
        to_compact = [folder]
        tier_size = max(self.snapshot_interval - 1, 1)
        while len(retained) >= tier_size and _get_version_span(
            retained[-tier_size]
        ) <= version - _parse_first_version(to_compact[0]):
            retained, to_compact = (
                retained[:-tier_size],
                retained[-tier_size:] + to_compact,
            )
        if len(to_compact) > 1:
            folder = f"{version:012d}-since-{_parse_first_version(to_compact[0])}"
            write_table(
                self._read_folders(to_compact), files.join(self.location, folder)
            )
        self._point_to([*retained, folder], previous_folders)
        return written_df

    def replace(self, version: int, rows: DataFrame) -> DataFrame:
        """Replace the table with a snapshot of ``rows`` and return it as read back from storage."""
        previous_folders = self.live_folders(version)
        folder = f"{version:012d}-snapshot"
        written_df = write_table(rows, files.join(self.location, folder))
        self._point_to([folder], previous_folders)
        return written_df

    def upsert(self, version: int, rows: DataFrame) -> DataFrame:
        """Upsert rows by key and return the written changes, or the full table if a snapshot was due."""
        previous_folders = self.live_folders(version)
        folder = f"{version:012d}-changes"
        if not previous_folders:
            return self.replace(version, rows)
        if len(previous_folders) >= self.snapshot_interval:
            return self.replace(version, self.overlay(self.read(version), rows))
        written_df = write_table(rows, files.join(self.location, folder))
        self._point_to([*previous_folders, folder], previous_folders)
        return written_df

    def overlay(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Return all updates, plus the existing rows whose key has no update."""
        return updates_df.unionByName(
            existing_df.join(
                updates_df.select(*self.keys), list(self.keys), "left_anti"
            )
        )

    def live_folders(self, before: int | None = None) -> list[str]:
        """Return the names of the folders that make up the table, oldest first.

        The manifest stores the last two table states. A directory listing is needed only for an
        older state, or if the manifest was truncated by an interrupted write.
        """
        with suppress(JSONDecodeError):
            for folders in (
                files.read_document(
                    self.spark, files.join(self.location, _MANIFEST_FILE)
                )
                or ()
            ):
                if not folders or self._counts(folders[-1], before):
                    return folders
        folders = []
        pattern = files.join(self.location, "*-{snapshot,changes,since-*}", "_SUCCESS")
        for marker in files.matching(self.spark, pattern):
            folder = marker.split("/")[-2]
            if before is None or _parse_last_version(folder) < before:
                folders.append(folder)
                before = _parse_first_version(folder)
        return folders[::-1]

    def _counts(self, folder: str, before: int | None) -> bool:
        is_before_cutoff = before is None or _parse_last_version(folder) < before
        return is_before_cutoff and files.exists(
            self.spark, files.join(self.location, folder, "_SUCCESS")
        )

    def _point_to(self, folders: list[str], previous_folders: list[str]) -> None:
        files.write_document(
            self.spark,
            files.join(self.location, _MANIFEST_FILE),
            [folders, previous_folders],
        )

    def _read_folders(self, folders: Sequence[str]) -> DataFrame:
        return self.spark.read.parquet(
            *(files.join(self.location, folder) for folder in folders)
        )


def _parse_last_version(folder: str) -> int:
    return int(folder.partition("-")[0])


def _parse_first_version(folder: str) -> int:
    """Return the earliest version covered by the folder."""
    last, kind, *first = folder.split("-")
    return 0 if kind == "snapshot" else int(first[0] if first else last)


def _get_version_span(folder: str) -> int:
    return _parse_last_version(folder) - _parse_first_version(folder)
