"""A directory of Parquet tables with atomic commits."""

import copy
import hashlib
import logging
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.files import FileSystem
from playmart.session import create_scratch_folder, side_by_side
from playmart.warehouse.commits import Commit, CommitLog
from playmart.warehouse.layout import (
    ACCEPTED_COLUMN,
    get_partition_columns,
    is_skewed,
    write_files,
)
from playmart.warehouse.table import Table

log = logging.getLogger(__name__)

# Maximum Parquet size to broadcast. The data takes over ten times as much memory on each executor.
MAX_BROADCAST_BYTES = 16 * 2**20
# Bucket count for new tables. The initial load increases it to suit the data size.
DEFAULT_BUCKETS = 8


class MissingTableError(LookupError):
    """Raised when a table does not exist in the warehouse."""


@dataclass(frozen=True)
class Draft:
    """A staged write: rows stored in the table's layout but invisible to readers until published.

    Attributes:
        base: The table state at the time the rows were written.
        folders: Locations of the accepted rows, relative to the table directory.
        refused: The rejected rows, readable until publishing; None if all rows were accepted.
    """

    table: Table
    base: Commit
    batch: str
    folders: Sequence[str]
    next_id: int
    refused: DataFrame | None

    @property
    def partitions(self) -> set[str]:
        """The partition values of the accepted rows."""
        return {_get_partition_value(folder) for folder in self.folders}


class Warehouse:
    """Manages the tables under `location`, which may be on any file system Spark can write to.

    Each table supports one writer at a time and any number of readers. Reads are snapshot
    isolated: a DataFrame always returns the rows that were committed when `read` was called.
    `buckets` applies only to newly created tables.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int | None = None):
        self.spark = spark
        self.files = FileSystem(spark, location)
        self.location = self.files.qualified(location)
        self._buckets = buckets or DEFAULT_BUCKETS
        self._commits = CommitLog(self.files, self.location)
        self._writer: tuple[str, int] | None = None
        self._own_batches: set[str] = set()

    @classmethod
    def open(cls, spark: SparkSession, location: str | None = None) -> "Warehouse":
        """Open the warehouse at `location`, or a temporary one that is removed when Spark exits."""
        return cls(spark, location or create_scratch_folder(spark, "warehouse"))

    def once(self, writer: str, sequence: int = 0) -> "Warehouse":
        """Return a view of this warehouse with idempotent writes, for jobs retried after a crash.

        Writes through the view are skipped for any table to which `writer` has already
        committed this or a later `sequence` number.
        """
        view = copy.copy(self)
        view._writer = (writer, sequence)
        return view

    def already_wrote(self, table: Table) -> bool:
        """Return whether the `once` writer has committed this or a later sequence to `table`."""
        if self._writer is None:
            return False
        writer, sequence = self._writer
        return self._commits.latest(table.name).writers.get(writer, -1) >= sequence

    def tables(self) -> dict[str, Table]:
        """Return the stored definitions of all tables, keyed by name."""
        commits = (
            self._commits.latest(name) for name in self.files.names(self.location)
        )
        return {commit.table.name: commit.table for commit in commits if commit.table}

    def exists(self, table: Table) -> bool:
        return self._commits.latest(table.name).table is not None

    def is_filled(self, table: Table) -> bool:
        """Return whether any data has been written to `table` since it was created."""
        return bool(self._commits.latest(table.name).folders)

    def generation(self, table: Table) -> int:
        """Return a counter incremented on each drop, used to scope records of a table's history."""
        return self._commits.latest(table.name).generation

    def create(self, table: Table) -> None:
        """Create an empty `table` if it does not exist."""
        if not self.exists(table):
            self._commits.add(table.name, self._base_for_write(table))

    def drop(self, table: Table) -> None:
        """Drop `table` if it exists. Its files remain until they are purged."""
        latest = self._commits.latest(table.name)
        if latest.table:
            self._commits.add(
                table.name, Commit(latest.version, generation=latest.generation + 1)
            )

    def buckets(self, table: Table) -> int:
        return self._current(table).buckets

    def raise_buckets(self, table: Table, buckets: int) -> None:
        """Increase the bucket count to at least `buckets`, if `table` is still empty."""
        base = self._base_for_write(table)
        if not base.folders and base.buckets < buckets:
            self._commits.add(table.name, replace(base, buckets=buckets))

    def folders(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> list[str]:
        """Return the table's current data folders, optionally limited to `partitions`."""
        return [
            self._path(table, folder)
            for folder in self._current(table).folders
            if partitions is None or _get_partition_value(folder) in partitions
        ]

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the committed rows, optionally limited to `partitions`, split into tasks by size."""
        return self._scan(table, self.folders(table, partitions))

    def read_or_empty(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Like `read`, but return an empty DataFrame if the table does not exist."""
        return (
            self.read(table, partitions)
            if self.exists(table)
            else table.empty(self.spark)
        )

    def read_for_join(
        self, table: Table, max_bytes: int = MAX_BROADCAST_BYTES
    ) -> DataFrame:
        """Read the committed rows so that joins can take advantage of the table's distribution.

        A replicated table is broadcast if it fits in `max_bytes`. A key-distributed table is read
        by bucket, unless a bucket is so skewed that it is better to shuffle and split it.
        """
        if table.replicated and self.size(table) <= max_bytes:
            return F.broadcast(self.read(table))
        return (
            self.read_buckets(table)
            if self.has_even_buckets(table)
            else self.read(table)
        )

    def has_even_buckets(self, table: Table) -> bool:
        """Return whether `table` is bucketed and no table with its distribution key is skewed.

        All such tables are checked because Spark cannot split a skewed join with a bucketed side.
        """
        key = table.distribute_by
        return bool(key) and not any(
            is_skewed(self.read(other), self.buckets(other), self.size(other))
            for other in self.tables().values()
            if other.distribute_by == key
        )

    def size(self, table: Table) -> int:
        """Return the total size of the table's current files, in bytes."""
        return sum(map(self.files.size, self.folders(table)))

    def read_buckets(self, table: Table) -> DataFrame:
        """Read the committed rows, one task per bucket, to avoid a distribution key shuffle."""
        folders = {
            f"part_{index}": path for index, path in enumerate(self.folders(table))
        }
        # Each snapshot gets its own catalog entry, so earlier reads stay valid.
        snapshot = repr((self._path(table), table.ddl, self.buckets(table), folders))
        catalog_table = f"playmart_{table.name}_{hashlib.sha256(snapshot.encode()).hexdigest()[:16]}"
        if not self.spark.catalog.tableExists(catalog_table):
            self.spark.sql(
                f"CREATE TABLE {catalog_table} ({table.ddl}, batch string) USING parquet"
                f" PARTITIONED BY (batch) CLUSTERED BY ({table.distribute_by})"
                f" INTO {self.buckets(table)} BUCKETS LOCATION :folder",
                args={"folder": self._path(table)},
            )
            partition_specs = " ".join(
                f"PARTITION (batch = '{name}') LOCATION :{name}" for name in folders
            )
            if partition_specs:
                self.spark.sql(
                    f"ALTER TABLE {catalog_table} ADD {partition_specs}", args=folders
                )
        return self.spark.table(catalog_table).select(*table.columns)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append `df`, matching columns by name. Like all writes, this creates a missing table."""
        if not self.already_wrote(table):
            self.publish(self.draft(table, df))

    def append_all(self, *writes: tuple[Table, DataFrame]) -> None:
        """Write to several tables concurrently, then commit them one by one in the given order."""
        pending = [(table, df) for table, df in writes if not self.already_wrote(table)]
        with side_by_side(
            self.spark, lambda write: self.draft(*write), pending
        ) as drafts:
            self.publish(*drafts)

    def overwrite(
        self, table: Table, df: DataFrame, partitions: Collection[str] | None = None
    ) -> None:
        """Overwrite the whole table, or only the given `partitions`, with `df`."""
        if self.already_wrote(table):
            return
        draft = self.draft(table, df)
        existing_folders = [] if partitions is None else draft.base.folders
        retained_folders = [
            folder
            for folder in existing_folders
            if _get_partition_value(folder) not in partitions
        ]
        self._commit(draft, replace(draft.base, folders=retained_folders))

    def rewrite(
        self,
        table: Table,
        folders: Collection[str],
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Rewrite the given `folders` as a single batch, applying `transform` to their rows.

        `transform` must preserve row ids, because the new files are not scanned for the maximum id.
        """
        current = self._current(table)
        df = transform(self._scan(current.table, list(folders)))
        draft = self.draft(replace(current.table, identity=None), df)
        retained_folders = [
            folder
            for folder in current.folders
            if self._path(table, folder) not in folders
        ]
        self._commit(draft, replace(current, folders=retained_folders))

    def draft(self, table: Table, df: DataFrame, accept: Column | None = None) -> Draft:
        """Stage `df` without committing it, so that it can be audited before `publish`.

        Rows that fail `accept` are written separately in the same pass, with all their columns.
        """
        base = self._base_for_write(table)
        batch = f"batch=v{base.version + 1:06d}-{uuid.uuid4().hex[:12]}"
        self._own_batches.add(batch)
        if accept is None:
            df = table.conform(df)
        else:
            df = table.conform(
                df.withColumn(ACCEPTED_COLUMN, accept.eqNullSafe(True)), keep_rest=True
            )
        write_files(table, df, self._path(table, batch), base.buckets, base.next_id)

        leaf_folders = self._leaf_folders(
            table, batch, depth=len(get_partition_columns(table, df))
        )
        accepted_folders = [
            leaf
            for leaf in leaf_folders
            if not leaf.startswith(_get_rejected_dir(batch))
        ]
        rejected_df = None
        if accepted_folders != leaf_folders:
            reader = self.spark.read.schema(df.drop(ACCEPTED_COLUMN).schema)
            rejected_df = reader.parquet(self._path(table, _get_rejected_dir(batch)))
        next_id = max(base.next_id, self._id_above(table, accepted_folders))
        return Draft(table, base, batch, accepted_folders, next_id, rejected_df)

    def read_draft(self, draft: Draft) -> DataFrame:
        """Read the accepted rows of a draft, whether or not it has been published."""
        return self._scan(
            draft.table, [self._path(draft.table, f) for f in draft.folders]
        )

    def publish(self, *drafts: Draft) -> None:
        """Append the drafts to their tables in order, with one commit per draft."""
        for draft in drafts:
            table = draft.table
            # Generated ids and bucket assignments are valid only for the draft's base commit.
            depends_on_base = table.identity or table.distribute_by
            if not self.already_wrote(table):
                self._commit(
                    draft,
                    draft.base if depends_on_base else self._base_for_write(table),
                )

    def unused_folders(self, table: Table) -> list[str]:
        """Return the batch folders whose rows were dropped, replaced or never published."""
        active_batches = {
            _get_batch_dir(folder)
            for folder in self._commits.latest(table.name).folders
        }
        batches = self.files.names(self._path(table))
        return [
            self._path(table, batch) for batch in batches if batch not in active_batches
        ]

    def purge(self, table: Table) -> None:
        """Delete the unused folders written by this instance.

        Folders from other runs are left to an operator or a retention policy, because they may
        still have active readers or writers.
        """
        for folder in self.unused_folders(table):
            if folder.rpartition("/")[2] in self._own_batches:
                self.files.remove(folder)

    def _commit(self, draft: Draft, base: Commit) -> None:
        table = draft.table
        if draft.refused is not None and draft.batch in self._own_batches:
            self.files.remove(self._path(table, _get_rejected_dir(draft.batch)))
        folders = [*base.folders, *draft.folders]
        writers = dict(base.writers)
        if self._writer:
            writers.update([self._writer])
        new_state = replace(
            base, folders=folders, next_id=draft.next_id, writers=writers
        )
        commit = self._commits.add(table.name, new_state)
        log.info("%s: committed version %d", table.name, commit.version)

    def _base_for_write(self, table: Table) -> Commit:
        """Return the latest commit, with `table` created or its new columns added to the schema."""
        latest = self._commits.latest(table.name)
        if latest.table is None:
            return Commit(
                latest.version, table, self._buckets, generation=latest.generation
            )
        columns = {**latest.table.columns, **table.columns}
        if any(columns[name] != dtype for name, dtype in latest.table.columns.items()):
            raise ValueError(f"{table.name} is stored with other column types")
        return replace(latest, table=replace(latest.table, columns=columns))

    def _scan(self, table: Table, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return table.empty(self.spark)
        reader = self.spark.read.schema(table.ddl)
        if table.partition_by:
            reader = reader.option("basePath", self._path(table))
        return reader.parquet(*paths).selectExpr(*table.columns)

    def _leaf_folders(self, table: Table, batch: str, depth: int) -> list[str]:
        folders = [batch]
        for _ in range(depth):
            folders = [
                f"{folder}/{name}"
                for folder in folders
                for name in self.files.names(self._path(table, folder))
            ]
        return folders

    def _id_above(self, table: Table, folders: Sequence[str]) -> int:
        if not table.identity:
            return 0
        written_df = self._scan(
            table, [self._path(table, folder) for folder in folders]
        )
        return written_df.agg(F.max(table.identity) + 1).first()[0] or 0

    def _current(self, table: Table) -> Commit:
        latest = self._commits.latest(table.name)
        if latest.table is None:
            raise MissingTableError(f"no table {table.name} in {self.location}")
        return latest

    def _path(self, table: Table, folder: str = "") -> str:
        return f"{self.location}/{table.name}/{folder}".rstrip("/")


def _get_batch_dir(folder: str) -> str:
    return folder.partition("/")[0]


def _get_rejected_dir(batch: str) -> str:
    return f"{batch}/{ACCEPTED_COLUMN}=false"


def _get_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]
