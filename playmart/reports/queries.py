"""Report entry points, computed directly from the records in a dataset folder."""

from pyspark.sql import DataFrame, SparkSession

from playmart.reports import artists, everyday, periods, profiles
from playmart.star import StagedStar


def report_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played song titles."""
    return everyday.top_songs(StagedStar.from_folder(spark, data_dir))


def report_daily_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of song plays per day."""
    return everyday.daily_plays(StagedStar.from_folder(spark, data_dir))


def report_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten users with the most song plays."""
    return everyday.active_users(StagedStar.from_folder(spark, data_dir))


def report_user_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every song played by each user, sorted by user and title."""
    return everyday.user_songs(StagedStar.from_folder(spark, data_dir))


def top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most played artists, with their listener and song counts."""
    return artists.most_played(StagedStar.from_folder(spark, data_dir))


def top_artists_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most played artists per listener location, with their lift there."""
    return artists.favourites_by_location(StagedStar.from_folder(spark, data_dir))


def plays_by_artist_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays by artist location on a five-degree latitude/longitude grid."""
    return artists.plays_by_origin(StagedStar.from_folder(spark, data_dir))


def artist_listening_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's monthly share of paid listening, pooled and per listener."""
    return artists.paid_listening_share(StagedStar.from_folder(spark, data_dir))


def plays_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count free and paid plays by weekday and hour."""
    return periods.plays_by_hour_of_week(StagedStar.from_folder(spark, data_dir))


def plays_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays, listeners and songs by year, month and level, with subtotals."""
    return periods.calendar_rollup(StagedStar.from_folder(spark, data_dir))


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly top ten songs, with their previous position and weeks on the chart."""
    return periods.weekly_chart(StagedStar.from_folder(spark, data_dir))


def user_listening_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's play count, distinct songs, top artist and longest daily streak."""
    return profiles.build_listening_profiles(StagedStar.from_folder(spark, data_dir))
