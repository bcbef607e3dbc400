"""Incrementally load the fact table from new log batches and backfill plays of late-arriving songs."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.maintenance.resends import (
    define_event_ledger,
    ledger_key_columns,
    filter_new_events,
)
from playmart.operators.joins import lookup_join, skew_join
from playmart.session import materialize
from playmart.star.rows import (
    SONG_MATCH_COLUMNS,
    is_complete_play,
    match_plays_to_catalog,
    play_rows,
)
from playmart.warehouse import Table, Warehouse
from playmart.warehouse.constraints import append_validated, filter_complete_rows
from playmart.warehouse.merging import reset_ledgers_after_drop
from playmart.warehouse.schema import SONGPLAYS

# Both refer to the fact table itself, extended with lineage columns.
DELIVERED_PLAYS = replace(SONGPLAYS, columns={**SONGPLAYS.columns, "load_no": "int"})
RECOVERED_PLAYS = replace(
    SONGPLAYS,
    columns={**SONGPLAYS.columns, "resolved_on": "date", "days_waited": "int"},
)

PENDING_PLAYS = Table(
    "pending_plays",
    {
        "title": "string",
        "artist_name": "string",
        "start_time": "timestamp_ntz",
        "user_id": "bigint",
        "level": "string",
        "session_id": "bigint",
        "location": "string",
        "user_agent": "string",
        "file_date": "date",
    },
)

LOADED_PLAYS = define_event_ledger("loaded_plays")


def append_delivery(
    warehouse: Warehouse, events: DataFrame, catalog: DataFrame, load_no: int
) -> None:
    """Append the plays not loaded before, assigning ids greater than all existing ones.

    Plays with no match in `catalog` are dropped. The ledger of loaded plays is committed last, so
    an interrupted load can be completed by rerunning it with the same `load_no`.
    """
    reset_ledgers_after_drop(warehouse, SONGPLAYS, LOADED_PLAYS)
    writer = _idempotent_load(warehouse, load_no)
    new_plays = filter_new_events(
        warehouse, LOADED_PLAYS, play_rows(events, *ledger_key_columns()), stored=True
    )
    fact_rows = match_plays_to_catalog(new_plays, catalog).withColumn(
        "load_no", F.lit(load_no)
    )
    append_validated(writer, DELIVERED_PLAYS, fact_rows)
    writer.append(LOADED_PLAYS, new_plays)


def settle_delivery(
    warehouse: Warehouse, events: DataFrame, catalog: DataFrame, load_no: int
) -> None:
    """Like `append_delivery`, but keep unmatched plays in `PENDING_PLAYS` for later loads.

    `catalog` must contain all records so far. A play joins to the matching records that arrived on
    or before its `file_date` or, if there are none, to those with the earliest arrival date. The
    result is therefore independent of how days are batched into loads.
    """
    reset_ledgers_after_drop(warehouse, SONGPLAYS, LOADED_PLAYS, PENDING_PLAYS)
    writer = _idempotent_load(warehouse, load_no)
    incoming_plays = play_rows(events, "file_date", *ledger_key_columns())
    new_plays = filter_new_events(
        warehouse, LOADED_PLAYS, incoming_plays, earliest="file_date"
    )
    plays_to_match = PENDING_PLAYS.conform(new_plays).union(
        warehouse.read_or_empty(PENDING_PLAYS)
    )
    joined = _join_catalog(plays_to_match, catalog)
    append_validated(writer, RECOVERED_PLAYS, _build_matched_facts(joined))
    writer.overwrite(
        PENDING_PLAYS, filter_complete_rows(SONGPLAYS, _filter_unmatched(joined))
    )
    writer.append(LOADED_PLAYS, new_plays)


def store_unmatched_plays(
    warehouse: Warehouse, events: DataFrame, catalog: DataFrame
) -> None:
    """Store the plays that the fact load drops because their song had not arrived by `file_date`."""
    plays = play_rows(events.where(is_complete_play()), "file_date")
    joined = lookup_join(
        plays, _get_first_arrival_dates(catalog), SONG_MATCH_COLUMNS, "left"
    )
    warehouse.append(
        PENDING_PLAYS, joined.where("resolved_on IS NULL OR resolved_on > file_date")
    )


def recover_pending_plays(
    warehouse: Warehouse, catalog: DataFrame, run_id: str
) -> None:
    """Move the pending plays whose song has arrived into the fact table.

    A play joins to the catalog records from its song's earliest arrival date. Retry an interrupted
    run with the same `run_id`.
    """
    writer = warehouse.once(f"recovery {run_id}")
    pending_plays = warehouse.read(PENDING_PLAYS)
    joined = _join_catalog(pending_plays, catalog)
    writer.append(RECOVERED_PLAYS, _build_matched_facts(joined))
    writer.overwrite(PENDING_PLAYS, _filter_unmatched(joined))


def _idempotent_load(warehouse: Warehouse, load_no: int) -> Warehouse:
    return warehouse.once(f"plays of load {load_no}", warehouse.generation(SONGPLAYS))


def _join_catalog(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left join plays to the catalog as of `file_date`, or the song's first arrival if later."""
    records = catalog.selectExpr(
        *SONG_MATCH_COLUMNS, "song_id", "artist_id", "file_date AS arrived"
    )
    records = materialize(
        skew_join(records, _get_first_arrival_dates(catalog), SONG_MATCH_COLUMNS)
    )
    joined = lookup_join(
        plays, records.withColumn("matched", F.lit(True)), SONG_MATCH_COLUMNS, "left"
    )
    is_unmatched = F.isnull("matched")
    arrived_in_time = F.col("arrived") <= F.greatest("file_date", "resolved_on")
    # Null out the title and artist name of matched plays; only pending plays still need the join keys.
    masked_join_keys = {
        name: F.when(is_unmatched, F.col(name)) for name in SONG_MATCH_COLUMNS
    }
    return materialize(
        joined.where(is_unmatched | arrived_in_time)
        .withColumns(masked_join_keys)
        .drop("arrived")
    )


def _build_matched_facts(joined: DataFrame) -> DataFrame:
    """Build fact rows from matched plays. Only late matches have `resolved_on` and `days_waited`."""
    resolved = joined.withColumn(
        "resolved_on", F.expr("IF(resolved_on > file_date, resolved_on, NULL)")
    )
    return resolved.where("matched").withColumn(
        "days_waited", F.datediff("resolved_on", "file_date")
    )


def _filter_unmatched(joined: DataFrame) -> DataFrame:
    return joined.where("matched IS NULL")


def _get_first_arrival_dates(catalog: DataFrame) -> DataFrame:
    return catalog.groupBy(*SONG_MATCH_COLUMNS).agg(
        F.min("file_date").alias("resolved_on")
    )
