"""Audit the fact table for orphan rows, join fan-out and key skew."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.clock import date_of
from playmart.functions.values import is_play, all_not_null, sum_where
from playmart.operators.joins import skew_join, anti_join_aggregated
from playmart.operators.rows import top_n_per_group
from playmart.session import checkpoint_df, materialize
from playmart.star.rows import is_complete_play
from playmart.star.views import Star
from playmart.warehouse import Table
from playmart.warehouse.schema import DIMENSION_TABLES

CANDIDATE_KEYS = ("song_id", "artist_id", "user_id", "session_id")

_SONG_KEY = ["artist", "song"]


def join_outcomes(star: Star) -> DataFrame:
    """For each dimension, count the fact rows with no match and those with multiple matches."""
    fact_df = materialize(
        star.weighted_plays(*(key for table in DIMENSION_TABLES for key in table.key))
    )
    return reduce(
        DataFrame.union,
        (_summarize_join_outcome(fact_df, star, table) for table in DIMENSION_TABLES),
    )


def heaviest_key_values(
    star: Star, keys: tuple[str, ...] = CANDIDATE_KEYS, limit: int = 10
) -> DataFrame:
    """Return the most frequent values of each candidate distribution key in the fact table."""
    value_counts = checkpoint_df(_count_rows_per_key_value(star, keys))
    totals = value_counts.groupBy("key_name").agg(
        F.sum("row_count").alias("fact_rows"), F.count("*").alias("distinct_values")
    )
    order_by = [F.desc("row_count"), F.asc_nulls_last("key_value")]
    top_values = top_n_per_group(value_counts, ["key_name"], order_by, limit)
    return top_values.join(totals, "key_name").selectExpr(
        "key_name",
        "position",
        "key_value",
        "row_count",
        "row_count / fact_rows AS row_share",
        "distinct_values",
    )


def reconcile_plays(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Reconcile logged plays with fact row counts for each day.

    Each play is classified as invalid (no timestamp or user), unmatched, single or multiplied
    (multiple catalog rows match). Plays without a timestamp are grouped under a null date.
    """
    play_counts = (
        events.where(is_play())
        .groupBy(
            *_SONG_KEY,
            date_of("ts").alias("play_date"),
            is_complete_play().alias("complete"),
        )
        .agg(F.count("*").alias("plays"))
    )
    catalog_counts = (
        _select_catalog_songs(catalog)
        .groupBy(*_SONG_KEY)
        .agg(F.count("*").alias("copies"))
    )
    match_count = F.when(F.col("complete"), F.coalesce("copies", F.lit(0)))
    by_day = skew_join(play_counts, catalog_counts, _SONG_KEY, "left").groupBy(
        "play_date"
    )
    return by_day.agg(
        F.sum("plays").alias("logged_plays"),
        sum_where(match_count.isNull(), "plays").alias("invalid_plays"),
        sum_where(match_count == 0, "plays").alias("unmatched_plays"),
        sum_where(match_count == 1, "plays").alias("single_plays"),
        sum_where(match_count > 1, "plays").alias("multiplied_plays"),
        sum_where(match_count > 0, match_count * F.col("plays")).alias("fact_rows"),
    )


def find_songs_missing_from_catalog(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return played songs with no exact catalog match, flagging matches on artist or title only."""
    catalog_songs = _select_catalog_songs(catalog)
    played_songs = (
        events.where(is_play() & all_not_null(*_SONG_KEY))
        .groupBy(*_SONG_KEY)
        .agg(
            F.count("*").alias("play_count"),
            F.count_distinct("userid").alias("listeners"),
        )
    )
    unmatched_df = anti_join_aggregated(
        played_songs, catalog_songs.distinct(), _SONG_KEY
    )
    for column, flag_column in (("artist", "artist_known"), ("song", "title_known")):
        lookup_df = (
            catalog_songs.select(column).distinct().withColumn(flag_column, F.lit(True))
        )
        unmatched_df = skew_join(unmatched_df, lookup_df, [column], "left")
    return unmatched_df.fillna(False).select(
        *played_songs.columns, "artist_known", "title_known"
    )


def _select_catalog_songs(catalog: DataFrame) -> DataFrame:
    return catalog.selectExpr("artist_name AS artist", "title AS song")


def _summarize_join_outcome(
    fact_df: DataFrame, star: Star, dimension: Table
) -> DataFrame:
    """Summarize one dimension join, pre-aggregating both sides so that join keys are unique."""
    dimension_counts = (
        star.read(dimension).groupBy(*dimension.key).agg(F.count("*").alias("partners"))
    )
    fact_counts = fact_df.groupBy(*dimension.key).agg(
        F.sum("plays").alias("play_count")
    )
    joined_df = fact_counts.join(dimension_counts, list(dimension.key), "left")
    return joined_df.select(
        F.lit(dimension.name).alias("dimension"),
        F.zeroifnull(F.sum("play_count")).alias("fact_rows"),
        sum_where(F.isnull("partners"), "play_count").alias("orphan_rows"),
        sum_where(F.col("partners") > 1, "play_count").alias("multiplied_rows"),
        F.zeroifnull(F.sum(F.col("play_count") * F.col("partners"))).alias(
            "joined_rows"
        ),
    )


def _count_rows_per_key_value(star: Star, keys: tuple[str, ...]) -> DataFrame:
    """Count fact rows per value of each column in `keys`, in one pass."""
    cast_exprs = [f"string({key}) AS {key}" for key in keys]
    plays = star.weighted_plays(*keys).selectExpr("plays", *cast_exprs)
    unpivoted_df = plays.unpivot("plays", list(keys), "key_name", "key_value")
    return unpivoted_df.groupBy("key_name", "key_value").agg(
        F.sum("plays").alias("row_count")
    )
