"""Deduplicate events across batches. Logs have no event id, so all fields are fingerprinted."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.clock import date_of
from playmart.functions.values import FINGERPRINT_COLUMNS, fingerprint
from playmart.operators.joins import (
    with_membership_flag,
    split_by_membership,
    anti_join_aggregated,
)
from playmart.session import materialize_with_updates, materialize
from playmart.warehouse import Table, Warehouse
from playmart.warehouse.merging import collect_partition_values
from playmart.warehouse.schema import STAGING_EVENTS


def define_event_ledger(name: str, columns: Mapping[str, str] | None = None) -> Table:
    """Define a table with one row per event: its `ledger_key_columns` and any extra `columns`."""
    key_schema = {**dict.fromkeys(FINGERPRINT_COLUMNS, "bigint"), "event_date": "date"}
    return Table(
        name,
        {**(columns or {}), **key_schema},
        key=FINGERPRINT_COLUMNS,
        partition_by=["event_date"],
    )


def ledger_key_columns() -> list[Column]:
    """Return the columns that identify an event in a ledger: its fingerprint and event date."""
    return [*fingerprint(STAGING_EVENTS.columns), date_of("ts").alias("event_date")]


def filter_new_events(
    warehouse: Warehouse,
    ledger: Table,
    keyed_events: DataFrame,
    earliest: str | None = None,
    stored: bool = False,
) -> DataFrame:
    """Deduplicate `keyed_events` and return those not yet in `ledger`.

    Duplicates may differ in the column named by `earliest`, whose minimum is kept. They share a
    timestamp, so only the ledger partitions for the batch's dates are read. Fingerprints are
    counted first, so full rows are shuffled only for potential duplicates.

    Set `stored` to materialize the result in a scratch table if it will be read several times. The
    scan that writes it also separates out the potential duplicates.
    """
    warehouse.create(ledger)
    event_dates = (
        collect_partition_values(keyed_events, "event_date")
        if warehouse.folders(ledger)
        else ()
    )
    loaded_events, hash_column = (
        warehouse.read(ledger, event_dates),
        FINGERPRINT_COLUMNS[0],
    )
    hash_counts = (
        keyed_events.select(hash_column)
        .union(loaded_events.select(hash_column))
        .groupBy(hash_column)
        .count()
    )
    duplicate_hashes = materialize(hash_counts.where("count > 1").select(hash_column))
    loaded_events, _ = split_by_membership(loaded_events, duplicate_hashes)

    def deduplicate(df: DataFrame) -> DataFrame:
        if earliest:
            grouped = df.groupBy(*df.drop(earliest).columns)
            distinct_events = grouped.agg(F.min(earliest).alias(earliest))
        else:
            distinct_events = df.distinct()
        return anti_join_aggregated(distinct_events, loaded_events, FINGERPRINT_COLUMNS)

    if stored:
        return materialize_with_updates(
            with_membership_flag(keyed_events, duplicate_hashes, "repeated"),
            "repeated",
            deduplicate,
        )
    potential_duplicates, unique_events = split_by_membership(
        keyed_events, duplicate_hashes
    )
    return unique_events.unionByName(materialize(deduplicate(potential_duplicates)))
