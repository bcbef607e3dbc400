"""Time-based play reports: by hour of the week, by month and year, and as a weekly chart."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.clock import (
    date_of,
    trunc_to_month,
    timestamp_of,
    week_of,
    day_of_week,
)
from playmart.functions.values import all_not_null, sum_where
from playmart.operators.joins import broadcast_if_small, skew_join
from playmart.operators.rows import top_n_per_group
from playmart.session import checkpoint_df, materialize
from playmart.star.views import Star, count_plays


def plays_by_hour_of_week(star: Star) -> DataFrame:
    """Count total, free and paid plays and distinct listeners for all 168 hours of the week."""
    plays = star.weighted_plays(
        "level",
        "user_id",
        weekday=day_of_week(date_of("ts")),
        hour=F.hour(timestamp_of("ts")),
    )
    totals = plays.groupBy("weekday", "hour").agg(
        F.sum("plays").alias("play_count"),
        sum_where(F.col("level") == "free", "plays").alias("free_plays"),
        sum_where(F.col("level") == "paid", "plays").alias("paid_plays"),
        F.count_distinct("user_id").alias("listeners"),
    )
    hours = plays.sparkSession.range(7 * 24, numPartitions=1)
    hour_grid = hours.selectExpr("int(id div 24) AS weekday", "int(id % 24) AS hour")
    return hour_grid.join(totals, ["weekday", "hour"], "left").fillna(0)


def calendar_rollup(star: Star) -> DataFrame:
    """Count plays, listeners and songs by year, month and level, with subtotals and a grand total.

    A rollup with two distinct counts expands each input row twelve times, so the plays are first
    pre-aggregated to one row per user and one per song for each month and level.
    """
    plays = star.weighted_plays(
        "level", "user_id", "song_id", month_start=trunc_to_month("ts")
    )
    base_keys = ["month_start", "level"]
    grouping_sets = [[*base_keys, "user_id"], [*base_keys, "song_id"]]
    grouped = plays.groupingSets(grouping_sets, *base_keys, "user_id", "song_id")
    pre_agg = grouped.agg(F.sum("plays").alias("plays"))
    monthly = pre_agg.withColumns(
        {"year": F.year("month_start"), "month": F.month("month_start")}
    )
    grain = (
        F.when(F.grouping("year") == 1, "total")
        .when(F.grouping("month") == 1, "year")
        .when(F.grouping("level") == 1, "month")
        .otherwise("level")
    )
    totals = monthly.rollup("year", "month", "level").agg(
        grain.alias("grain"),
        sum_where(all_not_null("user_id"), "plays").alias("play_count"),
        F.count_distinct("user_id").alias("listeners"),
        F.count_distinct("song_id").alias("songs_played"),
    )
    return totals.select("grain", *totals.drop("grain").columns)


def weekly_chart(star: Star, limit: int = 10) -> DataFrame:
    """Return each week's top songs, with their previous position and weeks on the chart."""
    weekly = count_plays(star, "song_id", week_start=week_of("ts")).where(
        all_not_null("song_id")
    )
    weekly = checkpoint_df(weekly)
    order_by = [F.desc("play_count"), "song_id"]
    chart = materialize(top_n_per_group(weekly, ["week_start"], order_by, limit))
    weeks_on_chart = F.row_number().over(
        Window.partitionBy("song_id").orderBy("week_start")
    )
    return chart.join(
        _get_previous_positions(weekly, chart), ["week_start", "song_id"], "left"
    ).select(
        "week_start",
        "position",
        "song_id",
        "play_count",
        "previous_position",
        weeks_on_chart.alias("weeks_on_chart"),
    )


def _get_previous_positions(weekly: DataFrame, chart: DataFrame) -> DataFrame:
    """Return each charted song's rank in the previous week, even if it was outside the chart.

    Ranking a whole week would sort all its songs in one task. Only a few ranks are needed, so
    each is computed by counting the songs that rank at or above the charted song.
    """
    lookup_keys = chart.select(
        F.date_sub("week_start", 7).alias("week_start"), "song_id"
    )
    thresholds = weekly.join(lookup_keys, ["week_start", "song_id"]).selectExpr(
        "week_start", "song_id AS charted_id", "play_count AS charted_plays"
    )
    ranks_at_or_above = F.expr(
        "play_count > charted_plays OR (play_count = charted_plays AND song_id <= charted_id)"
    )
    return (
        skew_join(
            weekly,
            broadcast_if_small(checkpoint_df(thresholds), 1_000_000),
            ["week_start"],
        )
        .where(ranks_at_or_above)
        .groupBy(
            F.date_add("week_start", 7).alias("week_start"),
            F.expr("charted_id AS song_id"),
        )
        .agg(F.count("*").cast("int").alias("previous_position"))
    )
