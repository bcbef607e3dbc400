"""The four standard reports.

Results match a plain fact-to-dimension join, including fan-out: dimension keys are not unique, so
a play counts once per matching user or song row. Plays are pre-aggregated and multiplied by the
dimension row counts, which avoids joining individual fact rows.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import skew_join
from playmart.operators.rows import repeat_rows_sorted
from playmart.star.views import Star, count_plays
from playmart.warehouse.schema import SONGS, USERS

_USER_COLUMNS = ["user_id", "first_name", "last_name"]


def top_songs(star: Star, limit: int = 10) -> DataFrame:
    """Return the most played titles. Identical titles by different artists are counted together."""
    song_plays = star.join_songs(count_plays(star, "song_id"), _count_song_rows(star))
    title_totals = song_plays.groupBy("title").agg(
        F.expr("sum(play_count * song_rows) AS play_count")
    )
    return title_totals.orderBy(F.desc("play_count"), "title").limit(limit)


def daily_plays(star: Star) -> DataFrame:
    """Count plays per day, sorted by date. The fact table has the timestamp, so no join is needed."""
    return count_plays(star, play_date=F.to_date("start_time")).orderBy("play_date")


def active_users(star: Star, limit: int = 10) -> DataFrame:
    """Return the users with the most plays."""
    user_plays = skew_join(
        _count_user_rows(star), count_plays(star, "user_id"), ["user_id"]
    )
    user_totals = user_plays.selectExpr(
        *_USER_COLUMNS, "play_count * user_rows AS play_count"
    )
    return user_totals.orderBy(F.desc("play_count"), *_USER_COLUMNS).limit(limit)


def user_songs(star: Star) -> DataFrame:
    """Return one row per song play with the user's name, sorted by user and title."""
    plays_with_titles = star.join_songs(
        count_plays(star, "user_id", "song_id"), _count_song_rows(star)
    )
    plays_with_users = skew_join(plays_with_titles, _count_user_rows(star), ["user_id"])
    play_counts = plays_with_users.selectExpr(
        *_USER_COLUMNS, "title", "play_count * song_rows * user_rows AS times"
    )
    return repeat_rows_sorted(play_counts, "times", ["user_id", "title"])


def union_all_reports(star: Star) -> DataFrame:
    """Union the four reports, tagging rows with their `report` name. Missing columns are null."""
    reports = (top_songs, daily_plays, active_users, user_songs)
    report_dfs = (
        report(star).withColumn("report", F.lit(report.__name__)) for report in reports
    )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), report_dfs
    )
    return combined_df.select(
        "report", "title", "play_date", *_USER_COLUMNS, "play_count"
    )


def _count_song_rows(star: Star) -> DataFrame:
    return (
        star.read(SONGS)
        .groupBy("song_id", "title")
        .agg(F.count("*").alias("song_rows"))
    )


def _count_user_rows(star: Star) -> DataFrame:
    return star.read(USERS).groupBy(*_USER_COLUMNS).agg(F.count("*").alias("user_rows"))
