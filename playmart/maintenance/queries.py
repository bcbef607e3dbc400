"""Run the maintenance jobs on a dataset folder.

Tables are written to the warehouse at `location`, or to a temporary warehouse if it is omitted.
Incremental jobs load two batches: the records that arrived before `cutoff`, followed by the
remaining records.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.maintenance import (
    daily_plays,
    dimensions,
    erasure,
    levels,
    plays,
    withdrawal,
)
from playmart.plans.census import count_rows_by_table, distinct_keys, stored_rows
from playmart.sources.datasets import read_catalog, read_events
from playmart.star import StagedStar
from playmart.warehouse import Warehouse
from playmart.warehouse.schema import SONGPLAYS, STAR_TABLES, USERS

LOG_CUTOFF = date(2025, 1, 1)
CATALOG_CUTOFF = date(2024, 12, 1)


def append_new_plays(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    cutoff: date = LOG_CUTOFF,
) -> DataFrame:
    """Return the fact table after two loads that skip duplicate events and continue the id sequence."""
    warehouse = Warehouse.open(spark, location)
    catalog = read_catalog(spark, data_dir)
    for load_no, events in enumerate(
        _split_at_cutoff(read_events(spark, data_dir), cutoff), start=1
    ):
        plays.append_delivery(warehouse, events, catalog, load_no)
    songplays = warehouse.read(plays.DELIVERED_PLAYS)
    return songplays.select("songplay_id", "load_no", *SONGPLAYS.given_columns)


def backfill_late_songs(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Backfill and return the fact rows for plays with late-arriving song metadata."""
    warehouse = Warehouse.open(spark, location)
    catalog = read_catalog(spark, data_dir)
    plays.store_unmatched_plays(warehouse, read_events(spark, data_dir), catalog)
    plays.recover_pending_plays(warehouse, catalog, run_id="backfill")
    return warehouse.read(plays.RECOVERED_PLAYS).select(
        "start_time",
        "user_id",
        "session_id",
        "song_id",
        "artist_id",
        "resolved_on",
        "days_waited",
    )


def upsert_users(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    cutoff: date = LOG_CUTOFF,
) -> DataFrame:
    """Upsert two batches and return each user's current row, flagging users new in the second."""
    warehouse = Warehouse.open(spark, location)
    for load_no, events in enumerate(
        _split_at_cutoff(read_events(spark, data_dir), cutoff), start=1
    ):
        dimensions.merge_users(warehouse, events, load_no)
    current_users = warehouse.read(dimensions.CURRENT_USERS)
    return current_users.selectExpr(
        *USERS.columns, "first_ts", "last_ts", "first_load > 1 AS is_new"
    )


def upsert_songs(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    cutoff: date = CATALOG_CUTOFF,
) -> DataFrame:
    """Upsert two batches and return one row per song id, with the second batch's `action`."""
    warehouse = Warehouse.open(spark, location)
    first_batch, second_batch = _split_at_cutoff(read_catalog(spark, data_dir), cutoff)
    dimensions.merge_songs(warehouse, first_batch)
    return dimensions.merge_songs(warehouse, second_batch)


def consolidate_artists(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write and return one row per artist id, resolving conflicts with the most frequent value."""
    warehouse = Warehouse.open(spark, location)
    artists = dimensions.consolidated_artists(read_catalog(spark, data_dir))
    warehouse.overwrite(dimensions.CONSOLIDATED_ARTISTS, artists)
    return warehouse.read(dimensions.CONSOLIDATED_ARTISTS)


def extend_time(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    cutoff: date = LOG_CUTOFF,
) -> DataFrame:
    """Return the rows that the second batch inserts into the time dimension."""
    warehouse = Warehouse.open(spark, location)
    first_batch, second_batch = _split_at_cutoff(read_events(spark, data_dir), cutoff)
    dimensions.extend_time_dimension(warehouse, first_batch)
    return dimensions.extend_time_dimension(warehouse, second_batch)


def user_level_history(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    cutoff: date = LOG_CUTOFF,
) -> DataFrame:
    """Return each user's subscription periods after two batches, corrected for late events."""
    warehouse = Warehouse.open(spark, location)
    for load_no, events in enumerate(
        _split_at_cutoff(read_events(spark, data_dir), cutoff), start=1
    ):
        levels.update_level_history(warehouse, events, load_no)
    return warehouse.read(levels.LEVEL_HISTORY)


def refresh_daily_plays(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    cutoff: date = LOG_CUTOFF,
) -> DataFrame:
    """Return the daily summary after two batches, with the second batch's `action` for each day."""
    warehouse = Warehouse.open(spark, location)
    first_batch, second_batch = _split_at_cutoff(read_events(spark, data_dir), cutoff)
    daily_plays.refresh_days(warehouse, first_batch, load_no=1)
    before = warehouse.read(daily_plays.DAILY_PLAYS)
    daily_plays.refresh_days(warehouse, second_batch, load_no=2)
    return daily_plays.diff_daily_summaries(
        before, warehouse.read(daily_plays.DAILY_PLAYS)
    )


def erase_closed_accounts(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Erase closed accounts from the fact and user tables and return the audit records."""
    star = StagedStar.from_folder(spark, data_dir)
    warehouse = star.stored(location, SONGPLAYS, USERS)
    erasure.erase_users(warehouse, erasure.find_closed_accounts(star.events))
    return warehouse.read(erasure.ERASURES)


def withdraw_delivery(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    day: date = date(2024, 12, 11),
) -> DataFrame:
    """Roll back the batch that arrived on `day` and count the rows removed from each star table."""
    star = StagedStar.from_folder(spark, data_dir)
    warehouse = star.stored(location, *STAR_TABLES)
    before = stored_rows(warehouse, STAR_TABLES)
    withdrawal.roll_back_delivery(warehouse, star, day)
    after = stored_rows(warehouse, STAR_TABLES)
    counts = count_rows_by_table(
        rows_before=before, rows_after=after, keys_after=distinct_keys(warehouse)
    )
    rows_removed = F.expr("rows_before - rows_after AS rows_removed")
    return counts.select(
        "table_name", "rows_before", rows_removed, "rows_after", "keys_after"
    )


def _split_at_cutoff(df: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = F.col("file_date") < F.lit(cutoff.isoformat()).cast("date")
    return df.where(is_before_cutoff), df.where(~is_before_cutoff)
