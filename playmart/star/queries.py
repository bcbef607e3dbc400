"""Build and query star schema tables from a dataset folder.

Tables are written to the warehouse at `location`, or to a temporary warehouse by default. The
`build_` jobs append. The others populate a table only if it is missing or empty, and otherwise use
the existing data.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from playmart.star import export, ranges
from playmart.star.details import PLAY_DETAILS, build_play_details
from playmart.star.rows import assign_songplay_ids
from playmart.star.views import StagedStar, StoredStar
from playmart.warehouse import Table, Warehouse
from playmart.warehouse.constraints import append_validated
from playmart.warehouse.merging import populate_if_empty
from playmart.warehouse.schema import (
    ARTISTS,
    SONGPLAYS,
    SONGS,
    STAR_TABLES,
    TIME,
    USERS,
)


def build_songplays(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build the fact table by joining play events to song metadata on title and artist name."""
    return _build_table(spark, data_dir, location, SONGPLAYS)


def build_users(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build the user dimension from all events, regardless of page."""
    return _build_table(spark, data_dir, location, USERS)


def build_songs(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build the song dimension from the song metadata."""
    return _build_table(spark, data_dir, location, SONGS)


def build_artists(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build the artist dimension from the song metadata."""
    return _build_table(spark, data_dir, location, ARTISTS)


def build_time(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build the time dimension, with calendar fields for every second that has an event."""
    warehouse = Warehouse.open(spark, location)
    warehouse.append(TIME, StagedStar.from_folder(spark, data_dir).read(TIME))
    return warehouse.read(TIME)


def number_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows with consecutive, deterministic ids in time order, starting at 0."""
    return assign_songplay_ids(StagedStar.from_folder(spark, data_dir).read(SONGPLAYS))


def colocated_song_totals(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Count plays and listeners per song, using identically bucketed fact and song tables."""
    star = StagedStar.from_folder(spark, data_dir)
    return ranges.compute_song_totals(star.stored(location, SONGPLAYS, SONGS))


def plays_in_time_range(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    start: datetime = datetime(2024, 12, 30),
    end: datetime = datetime(2025, 1, 2),
) -> DataFrame:
    """Return the plays in a time range, from a fact table sorted by time."""
    star = StagedStar.from_folder(spark, data_dir)
    warehouse = Warehouse.open(spark, location)
    # Prefer an existing fact table: its buckets are sorted by time, and a copy would go stale.
    table = SONGPLAYS if warehouse.is_filled(SONGPLAYS) else ranges.SONGPLAYS_BY_TIME
    populate_if_empty(warehouse, lambda _: star.read(SONGPLAYS), table)
    return ranges.get_plays_in_time_range(warehouse.read(table), start, end)


def songs_in_year_range(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    first_year: int = 1990,
    last_year: int = 1999,
) -> DataFrame:
    """Return songs in a release year range with their play counts, from a table sorted by year."""
    star = StagedStar.from_folder(spark, data_dir)
    songs = star.stored(location, SONGS).read(SONGS)
    return ranges.get_songs_in_year_range(songs, star, first_year, last_year)


def artists_in_name_range(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    start: str = "D",
    end: str = "G",
) -> DataFrame:
    """Return artists in a name range with their song counts, from a table sorted by name."""
    star = StagedStar.from_folder(spark, data_dir)
    artists = star.stored(location, ARTISTS).read(ARTISTS)
    return ranges.get_artists_in_name_range(artists, star.catalog, start, end)


def export_monthly_folders(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Export the fact table partitioned by year and month, and return the export manifest."""
    warehouse = Warehouse.open(spark, location)
    fact = StagedStar.from_folder(spark, data_dir).read(SONGPLAYS)
    folder = f"{warehouse.location}/songplays_by_month"
    export.export_by_month(fact, folder)
    return export.build_export_manifest(spark, folder)


def publish_play_details(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Overwrite and return the denormalized table of stored plays and their four dimensions."""
    warehouse = StagedStar.from_folder(spark, data_dir).stored(location, *STAR_TABLES)
    warehouse.overwrite(PLAY_DETAILS, build_play_details(StoredStar(warehouse)))
    return warehouse.read(PLAY_DETAILS)


def _build_table(
    spark: SparkSession, data_dir: str, location: str | None, table: Table
) -> DataFrame:
    warehouse = Warehouse.open(spark, location)
    append_validated(
        warehouse, table, StagedStar.from_folder(spark, data_dir).candidates(table)
    )
    return warehouse.read(table)
