"""Upsert, delete and compaction operations that read and rewrite only the affected partitions."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import lookup_join, split_by_membership
from playmart.session import cached, fits_broadcast, scratch_scope, materialize
from playmart.warehouse.store import Warehouse
from playmart.warehouse.table import Table

# The directory name Spark uses for null partition values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

SMALL_FILE_BYTES = 16 * 2**20


def collect_partition_values(df: DataFrame, *cols: Column | str) -> set[str]:
    """Return the distinct partition values found in any of `cols`.

    Partition values are dates or shard numbers, so the result is small regardless of row count.
    """
    values_df = df.select(F.explode(F.array(*cols).cast("array<string>"))).distinct()
    return {value or NULL_PARTITION for (value,) in values_df.collect()}


def populate_if_empty(
    warehouse: Warehouse, build_df: Callable[[Table], DataFrame], *tables: Table
) -> None:
    """Populate each missing or empty table from `build_df`, leaving the others unchanged."""
    warehouse.append_all(
        *((t, build_df(t)) for t in tables if not warehouse.is_filled(t))
    )


def reset_ledgers_after_drop(
    warehouse: Warehouse, table: Table, *ledgers: Table
) -> None:
    """Truncate the ingestion `ledgers` of `table`, once after each drop of that table."""
    if generation := warehouse.generation(table):
        for ledger in ledgers:
            idempotent_warehouse = warehouse.once(f"drop of {table.name}", generation)
            idempotent_warehouse.overwrite(ledger, ledger.empty(warehouse.spark))


def read_candidate_rows(
    warehouse: Warehouse, table: Table, keys_df: DataFrame
) -> DataFrame:
    """Read the rows of a non-empty table that may match `keys_df`, adding their source `folder`."""
    stored_df = warehouse.read(table)
    with_path_df = stored_df.withColumn(
        "_file", stored_df.metadataColumn("_metadata")["file_path"]
    )
    folder = F.regexp_extract("_file", ".*(/batch=.*)/", 1)
    return (
        split_by_membership(with_path_df, keys_df)[0]
        .withColumn("folder", folder)
        .drop("_file")
    )


def collect_folders(warehouse: Warehouse, table: Table, df: DataFrame) -> list[str]:
    """Return the full paths for the `folder` values in `df`, as set by `read_candidate_rows`."""
    suffixes = tuple(
        unquote(row.folder) for row in df.select("folder").distinct().collect()
    )
    return [folder for folder in warehouse.folders(table) if folder.endswith(suffixes)]


def find_folders_with_matches(
    warehouse: Warehouse, table: Table, keys_df: DataFrame
) -> list[str]:
    """Return the folders containing a row that matches `keys_df`, scanning only the key columns."""
    key = F.struct(*keys_df.columns).alias("key")
    key_folders_df = read_candidate_rows(warehouse, table, keys_df).select(
        key, "folder"
    )
    # An outer join is not pushed below the aggregate, so a hot key is joined only once per folder.
    joined_df = key_folders_df.distinct().join(
        keys_df.select(key, F.lit(True).alias("found")), "key", "left"
    )
    matched_df = (
        joined_df.groupBy("folder").agg(F.max("found").alias("found")).where("found")
    )
    return collect_folders(warehouse, table, matched_df)


def delete_rows(
    warehouse: Warehouse,
    table: Table,
    keys_df: DataFrame,
    folders: Sequence[str] | None = None,
) -> None:
    """Delete the rows matching `keys_df` under null-safe equality. `keys_df` must be distinct.

    Only the `folders` containing a match are rewritten; if they are not given, the table is
    scanned to find them. The remaining rows keep their ids.
    """
    key = F.struct(*keys_df.columns).alias("_key")

    def anti_join_keys(df: DataFrame) -> DataFrame:
        return lookup_join(
            df.select("*", key), keys_df.select(key), ["_key"], "left_anti"
        )

    def remove_matches(df: DataFrame) -> DataFrame:
        if fits_broadcast(keys_df):
            return anti_join_keys(df)
        candidates_df, unmatched_df = split_by_membership(df, keys_df)
        return unmatched_df.unionByName(
            anti_join_keys(materialize(candidates_df)).drop("_key")
        )

    if folders is None and warehouse.is_filled(table):
        folders = find_folders_with_matches(warehouse, table, keys_df)
    if folders:
        # Copies of deleted rows must not remain in scratch storage.
        with scratch_scope(warehouse.spark):
            warehouse.rewrite(table, folders, remove_matches)


def upsert(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    keys: Sequence[str],
    moving: bool = False,
) -> None:
    """Upsert `df` into `table`, matching on `keys` with null-safe equality.

    In a partitioned table the keys must determine a row's partition, unless `moving` is set. In
    that case rows may change partition, and the stored keys are scanned to find the old ones.
    """
    # Purging before the write gives readers of the current version time to finish.
    warehouse.purge(table)
    with cached(table.conform(df)) as updates_df:
        partitions = (
            collect_partition_values(updates_df, *table.partition_by)
            if table.partition_by
            else None
        )
        if moving and warehouse.is_filled(table):
            old_folders = find_folders_with_matches(
                warehouse, table, updates_df.select(*keys)
            )
            partitions |= {folder.rpartition("=")[2] for folder in old_folders}
        stored_df = warehouse.read_or_empty(table, partitions)
        update_keys_df = updates_df.select(F.struct(*keys).alias("_key"))
        unchanged_df = stored_df.join(
            update_keys_df, F.struct(*keys) == F.col("_key"), "left_anti"
        )
        warehouse.overwrite(table, unchanged_df.unionByName(updates_df), partitions)


def compact(
    warehouse: Warehouse,
    table: Table,
    max_writes: int = 1,
    small_bytes: int = SMALL_FILE_BYTES,
) -> None:
    """Compact each partition that has small files from more than `max_writes` appends.

    Rows and ids are preserved. Folders of large files are never rewritten, so the cost scales
    with the recent appends rather than the table size.
    """
    small_by_partition = defaultdict(list)
    for folder in warehouse.folders(table):
        if warehouse.files.mean_file_size(folder) < small_bytes:
            _, *partition = folder.rsplit("/", len(table.partition_by))
            small_by_partition[tuple(partition)].append(folder)
    to_compact = {
        folder
        for group in small_by_partition.values()
        if len(group) > max_writes
        for folder in group
    }
    if to_compact:
        warehouse.rewrite(table, to_compact)
