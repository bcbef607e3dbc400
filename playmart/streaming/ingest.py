"""Append-only streaming jobs: log ingestion, fact table loading and event deduplication."""

from dataclasses import replace

from pyspark.sql import DataFrame

from playmart.maintenance.erasure import exclude_erased_users
from playmart.maintenance.resends import (
    define_event_ledger,
    ledger_key_columns,
    filter_new_events,
)
from playmart.plans.staging import stage_valid_records
from playmart.session import materialize
from playmart.sources.field_map import FieldMap
from playmart.sources.json_files import resolve_line_numbers, with_line_positions
from playmart.sources.records import decode_events
from playmart.star.rows import match_plays_to_catalog, play_rows
from playmart.streaming.job import StreamJob
from playmart.warehouse import Warehouse
from playmart.warehouse.constraints import append_validated
from playmart.warehouse.schema import SONGPLAYS, STAGING_EVENTS

# The event staging table, with each row's source file and line number.
EVENTS_WITH_POSITIONS = replace(
    STAGING_EVENTS,
    columns={"file_path": "string", "line_no": "bigint", **STAGING_EVENTS.columns},
)

UNIQUE_EVENTS = define_event_ledger("unique_events", STAGING_EVENTS.columns)


def create_log_ingest_job(field_map: FieldMap) -> StreamJob:
    """Create a job that loads log lines into event staging and invalid lines into the reject table.

    The input stream must either have a `line_no` column or come from `stream_log_files`.
    """

    def store(warehouse: Warehouse, lines: DataFrame) -> None:
        if "line_no" not in lines.columns:
            line_positions = materialize(with_line_positions(lines))
            lines = resolve_line_numbers(line_positions, line_positions)
        decoded = exclude_erased_users(warehouse, decode_events(lines, field_map))
        stage_valid_records(warehouse, EVENTS_WITH_POSITIONS, decoded)

    return StreamJob("load_logs", EVENTS_WITH_POSITIONS, lambda lines: lines, store)


def create_fact_load_job(catalog: DataFrame) -> StreamJob:
    """Create a job that loads the fact table by joining play events to a static `catalog`."""

    def store(warehouse: Warehouse, plays: DataFrame) -> None:
        append_validated(warehouse, SONGPLAYS, match_plays_to_catalog(plays, catalog))

    return StreamJob("songplays", SONGPLAYS, play_rows, store)


def create_deduplication_job() -> StreamJob:
    """Create a job that deduplicates events, regardless of how late a duplicate arrives."""

    def prepare(events: DataFrame) -> DataFrame:
        return events.select(*STAGING_EVENTS.columns, *ledger_key_columns())

    def store(warehouse: Warehouse, keyed_events: DataFrame) -> None:
        warehouse.append(
            UNIQUE_EVENTS, filter_new_events(warehouse, UNIQUE_EVENTS, keyed_events)
        )

    return StreamJob("unique_events", UNIQUE_EVENTS, prepare, store)
