"""Marker-file logs that hide interrupted writes from readers and allow them to be recovered."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import TypeVar
from uuid import uuid4

from pyspark.sql import SparkSession

from coinstrata.sources import files

Result = TypeVar("Result")

_READY_MARKER = "_READY"
_APPLIED_MARKER = "_APPLIED"


@dataclass(frozen=True)
class WriteAheadLog:
    """A log that fully stages each change in its own subdirectory before applying it.

    Applying a staged change must be idempotent.
    """

    spark: SparkSession
    path: str

    def run(
        self, save: Callable[[str], object], apply: Callable[[str], Result]
    ) -> Result:
        """Call ``save`` then ``apply`` on a new staging directory, deleting it if both succeed."""
        with files.staging_folder(self.spark, self.path) as staging_dir:
            save(staging_dir)
            files.create_marker(self.spark, f"{staging_dir}/{_READY_MARKER}")
            return self._applied(staging_dir, apply)

    def recover(self, apply: Callable[[str], Result]) -> list[Result]:
        """Replay changes that were fully staged but not marked as applied."""
        results = []
        for name in files.list_dir(self.spark, self.path):
            markers = files.list_dir(self.spark, f"{self.path}/{name}")
            if _READY_MARKER in markers and _APPLIED_MARKER not in markers:
                results.append(self._applied(f"{self.path}/{name}", apply))
        return results

    def _applied(self, staging_dir: str, apply: Callable[[str], Result]) -> Result:
        result = apply(staging_dir)
        files.create_marker(self.spark, f"{staging_dir}/{_APPLIED_MARKER}")
        return result


@dataclass(frozen=True)
class AppendLog:
    """A commit log with one file per append, moved from unfinished to new to processed."""

    spark: SparkSession
    path: str

    def begin(self, write_id: str) -> None:
        """Mark ``write_id`` as uncommitted so that readers skip the files named after it."""
        files.create_marker(self.spark, f"{self.path}/unfinished/{write_id}")

    def unfinished(self) -> list[str]:
        """Return the write IDs of in-progress or interrupted appends."""
        return files.list_dir(self.spark, f"{self.path}/unfinished")

    def finish(self, write_id: str, partitions: Iterable[str]) -> None:
        """Atomically commit an append, exposing its files and recording its ``partitions``."""
        entry_path = f"{self.path}/unfinished/{write_id}"
        if content := "\n".join(partitions):
            files.write_text(self.spark, entry_path, content)
        files.move(self.spark, entry_path, f"{self.path}/new/{uuid4().hex}")

    def new(self) -> dict[str, list[str]]:
        """Return the partitions of each committed, unprocessed append, keyed by log entry name."""
        new_dir = f"{self.path}/new"
        entries = files.list_dir(self.spark, new_dir)
        return {
            name: files.read_text(self.spark, f"{new_dir}/{name}").split()
            for name in entries
        }

    def mark_processed(self, entries: Iterable[str]) -> None:
        """Move the given log entries from new to processed."""
        for name in entries:
            files.move(
                self.spark, f"{self.path}/new/{name}", f"{self.path}/processed/{name}"
            )
