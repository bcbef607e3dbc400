"""A commit log that tracks the data directories of each table.

Spark's Parquet writes are not atomic, so an interrupted job can leave a partially written table.
Here each write goes to a new directory and is visible only once a commit file references it.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from playmart.files import FileSystem
from playmart.warehouse.table import Table


@dataclass(frozen=True)
class Commit:
    """A snapshot of a table's metadata at one version.

    Attributes:
        table: The table definition, or None if the table was dropped or never created.
        folders: The data directories, relative to the table's root directory.
        next_id: A value greater than every ID the identity column has held.
        writers: The last committed sequence number for each named writer.
        generation: The number of times a table with this name has been dropped.
    """

    version: int = 0
    table: Table | None = None
    buckets: int = 0
    folders: Sequence[str] = ()
    next_id: int = 0
    writers: Mapping[str, int] = field(default_factory=dict)
    generation: int = 0


class CommitLog:
    """Reads and appends commits for the tables under `location`."""

    def __init__(self, filesystem: FileSystem, location: str):
        self._files = filesystem
        self._location = location
        self._known: dict[str, Commit] = {}

    def latest(self, table_name: str) -> Commit:
        commit = self._known.get(table_name, Commit())
        version = self._last_version(table_name, commit.version)
        if version > commit.version:
            metadata = json.loads(
                self._files.read_text(self._path(table_name, version))
            )
            table_fields = metadata.pop("table")
            commit = self._known[table_name] = Commit(
                table=table_fields and Table(**table_fields), **metadata
            )
        return commit

    def add(self, table_name: str, pending_commit: Commit) -> Commit:
        """Write `pending_commit` as the next version after the one it was derived from.

        Raises FileExistsError if a concurrent writer has already committed that version.
        """
        commit = replace(pending_commit, version=pending_commit.version + 1)
        self._files.create_text(
            self._path(table_name, commit.version), json.dumps(asdict(commit))
        )
        self._known[table_name] = commit
        return commit

    def _last_version(self, table_name: str, version: int) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""
        step = 1
        while step:
            if self._files.exists(self._path(table_name, version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def _path(self, table_name: str, version: int) -> str:
        return f"{self._location}/{table_name}/_commits/{version:010d}.json"
