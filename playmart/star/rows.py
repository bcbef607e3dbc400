"""Build candidate rows for each star schema table, before NOT NULL validation.

`events` has the schema of the event staging table, and `catalog` that of the song staging table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.clock import calendar_fields, is_valid_timestamp, second_of
from playmart.functions.values import is_play, all_not_null, whole_seconds
from playmart.operators.joins import lookup_join
from playmart.operators.rows import with_row_numbers
from playmart.warehouse.schema import SONGPLAYS

# Logs have no song ID, so title and artist name are the join keys (named as in the catalog).
SONG_MATCH_COLUMNS = ["title", "artist_name"]


def is_complete_play() -> Column:
    """Return a predicate for plays with the valid timestamp and user ID a fact row requires."""
    return is_play() & is_valid_timestamp() & all_not_null("userid")


def play_rows(events: DataFrame, *extra: Column | str) -> DataFrame:
    """Select play events with the fact table's column names and the catalog join keys."""
    return events.where(is_play()).select(
        F.col("song").alias("title"),
        F.col("artist").alias("artist_name"),
        second_of("ts").alias("start_time"),
        F.col("userid").alias("user_id"),
        "level",
        F.col("sessionid").alias("session_id"),
        "location",
        F.col("useragent").alias("user_agent"),
        *extra,
    )


def match_plays_to_catalog(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Inner join the output of `play_rows` to the catalog on exact title and artist name.

    Unmatched plays are dropped, and duplicate keys on either side fan out.
    """
    songs = catalog.select(*SONG_MATCH_COLUMNS, "song_id", "artist_id")
    return lookup_join(plays, songs, SONG_MATCH_COLUMNS).select(
        *SONGPLAYS.given_columns
    )


def build_songplay_rows(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build fact rows by joining play events to the catalog."""
    return match_plays_to_catalog(play_rows(events), catalog)


def user_rows(events: DataFrame) -> DataFrame:
    """Return distinct user records. A subscription level change produces a second row."""
    users = events.where(all_not_null("userid")).selectExpr(
        "userid AS user_id",
        "firstname AS first_name",
        "lastname AS last_name",
        "gender",
        "level",
    )
    return users.distinct()


def song_rows(catalog: DataFrame) -> DataFrame:
    """Return the distinct records for each song ID, with durations in whole seconds."""
    duration = whole_seconds("duration").alias("duration")
    songs = catalog.where(all_not_null("song_id"))
    return songs.select("song_id", "title", "artist_id", "year", duration).distinct()


def build_artist_rows(catalog: DataFrame) -> DataFrame:
    """Return the distinct name and location records for each artist ID."""
    attribute_columns = ["name", "location", "latitude", "longitude"]
    alias_exprs = [f"artist_{name} AS {name}" for name in attribute_columns]
    return (
        catalog.where(all_not_null("artist_id"))
        .selectExpr("artist_id", *alias_exprs)
        .distinct()
    )


def get_distinct_start_times(events: DataFrame) -> DataFrame:
    """Return the distinct event timestamps, truncated to the second, as `start_time`."""
    return (
        events.where(is_valid_timestamp())
        .select(second_of("ts").alias("start_time"))
        .distinct()
    )


def build_time_rows(start_times: DataFrame) -> DataFrame:
    """Add calendar fields. Runs after `get_distinct_start_times` to shuffle only one column."""
    return start_times.withColumns(calendar_fields("start_time"))


def assign_songplay_ids(songplays: DataFrame) -> DataFrame:
    """Assign deterministic IDs from 0 to n-1 to fact rows, in time order."""
    columns = list(SONGPLAYS.given_columns)
    sort_order = [F.asc_nulls_last(name) for name in columns]
    return with_row_numbers(songplays.select(*columns), sort_order, "songplay_id")
