"""Queries that exploit the storage layout: bucketed joins and range scans on sort keys."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import skew_join
from playmart.star.views import Star, count_plays
from playmart.warehouse import Warehouse
from playmart.warehouse.layout import bucket_id, file_bucket_id, find_oversized_buckets
from playmart.warehouse.schema import ARTISTS, SONGPLAYS, SONGS

# The fact table, globally sorted across its files, for queries that filter only by time.
SONGPLAYS_BY_TIME = replace(SONGPLAYS, name="songplays_by_time", distribute_by=None)


def compute_song_totals(warehouse: Warehouse, hot_factor: float = 2.0) -> DataFrame:
    """Return play and listener counts for every stored song, including songs with no plays.

    The fact and songs tables are co-bucketed, so each task aggregates and joins one bucket without
    a shuffle. That would put a hot key on a single task, so buckets above `hot_factor` times an
    even share of the rows are read as file splits and pre-aggregated instead.
    """
    num_buckets = warehouse.buckets(SONGPLAYS)
    songplays = warehouse.read_buckets(SONGPLAYS)
    songs = warehouse.read_buckets(SONGS)
    hot_buckets = list(
        find_oversized_buckets(warehouse.read(SONGPLAYS), num_buckets, hot_factor)
    )
    if not hot_buckets:
        return _aggregate_song_totals(songplays, songs)
    in_hot_file = file_bucket_id().isin(hot_buckets)
    in_hot_bucket = bucket_id("song_id", num_buckets).isin(hot_buckets)
    bucketed_totals = _aggregate_song_totals(
        songplays.where(~in_hot_file), songs.where(~in_hot_bucket)
    )
    hot_totals = _aggregate_song_totals(
        warehouse.read(SONGPLAYS).where(in_hot_file), songs.where(in_hot_bucket)
    )
    return bucketed_totals.union(hot_totals)


def get_plays_in_time_range(
    songplays: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return fact rows with a start time in [`start`, `end`). Both bounds are naive UTC times."""
    start_time = F.col("start_time")
    in_range = (start_time >= _timestamp_ntz_literal(start)) & (
        start_time < _timestamp_ntz_literal(end)
    )
    return songplays.where(in_range).select(*SONGPLAYS.given_columns)


def get_songs_in_year_range(
    songs: DataFrame, star: Star, first_year: int, last_year: int
) -> DataFrame:
    """Return song rows in an inclusive year range, with the play count for each song ID."""
    songs_in_range = songs.where(F.col("year").between(first_year, last_year))
    with_counts = skew_join(
        songs_in_range, count_plays(star, "song_id"), ["song_id"], "left"
    )
    return with_counts.fillna({"play_count": 0})


def get_artists_in_name_range(
    artists: DataFrame, catalog: DataFrame, start: str, end: str
) -> DataFrame:
    """Return artist rows with a name in [`start`, `end`), with the song count for each artist ID."""
    artists_in_range = artists.where((F.col("name") >= start) & (F.col("name") < end))
    song_counts = catalog.groupBy("artist_id").agg(
        F.count_distinct("song_id").alias("song_count")
    )
    with_counts = skew_join(
        artists_in_range, song_counts, ["artist_id"], "left"
    ).fillna({"song_count": 0})
    return with_counts.select(*ARTISTS.columns, "song_count")


def _aggregate_song_totals(songplays: DataFrame, songs: DataFrame) -> DataFrame:
    titles = songs.groupBy("song_id").agg(F.min("title").alias("title"))
    totals = songplays.groupBy("song_id").agg(
        F.count("*").alias("play_count"), F.count_distinct("user_id").alias("listeners")
    )
    joined = titles.join(totals.hint("merge"), "song_id", "left")
    return joined.fillna({"play_count": 0, "listeners": 0})


def _timestamp_ntz_literal(timestamp: datetime) -> Column:
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")
