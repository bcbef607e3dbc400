"""Per-user listening profiles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.clock import date_of
from playmart.functions.values import all_not_null, sum_where
from playmart.operators.rows import top_n_per_group
from playmart.session import materialize
from playmart.star.views import StagedStar


def build_listening_profiles(star: StagedStar) -> DataFrame:
    """Return each user's play and song counts, top artist, longest streak and median song year.

    Requires staged records, because the year comes from the specific catalog row a play matched.
    """
    plays = materialize(
        star.weighted_plays(
            "user_id", "level", "song_id", "artist_id", "year", day=date_of("ts")
        )
    )
    known_year = F.when(F.col("year") > 0, F.col("year"))
    totals = plays.groupBy("user_id").agg(
        F.sum("plays").alias("play_count"),
        (sum_where(F.col("level") == "paid", "plays") / F.sum("plays")).alias(
            "paid_share"
        ),
        # An exact percentile is cheap here: it buffers one counter per distinct year, not the rows.
        F.percentile(known_year, 0.5, F.col("plays")).alias("median_year"),
    )
    song_counts = plays.groupBy("user_id").agg(
        F.count_distinct("song_id").alias("songs_played")
    )
    return (
        totals.join(song_counts, "user_id")
        .join(_compute_longest_streaks(plays), "user_id")
        .join(_get_favourite_artists(plays), "user_id", "left")
        .select(
            "user_id",
            "play_count",
            "songs_played",
            "paid_share",
            "active_days",
            "longest_streak",
            "top_artist_id",
            "median_year",
        )
    )


def _compute_longest_streaks(plays: DataFrame) -> DataFrame:
    """Return each user's number of active days and longest run of consecutive days.

    Uses gaps and islands: the date minus its row number is constant within a streak. Each window
    partition stays small, with at most one row per day.
    """
    active_days = plays.select("user_id", "day").distinct()
    row_num = F.row_number().over(Window.partitionBy("user_id").orderBy("day"))
    streak_days = active_days.withColumn("streak", F.date_sub("day", row_num))
    streaks = streak_days.groupBy("user_id", "streak").count()
    return streaks.groupBy("user_id").agg(
        F.sum("count").cast("int").alias("active_days"),
        F.max("count").cast("int").alias("longest_streak"),
    )


def _get_favourite_artists(plays: DataFrame) -> DataFrame:
    by_artist = plays.where(all_not_null("artist_id")).groupBy("user_id", "artist_id")
    play_counts = by_artist.agg(F.sum("plays").alias("plays"))
    top_artists = top_n_per_group(
        play_counts, ["user_id"], [F.desc("plays"), "artist_id"], 1
    )
    return top_artists.selectExpr("user_id", "artist_id AS top_artist_id")
