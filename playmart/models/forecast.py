"""Forecast next week's hourly plays from daily and weekly seasonality.

Plays are aggregated by hour first, so window functions see one row per hour regardless of log size.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.clock import HOUR_MS, epoch_millis, time_bucket, timestamp_of
from playmart.functions.values import is_play, sum_where
from playmart.models.scores import report_score
from playmart.session import checkpoint_df
from playmart.warehouse import Warehouse

_WEEK_HOURS = 7 * 24

# Weight of each week relative to the following one. Volume drifts faster than seasonality.
_VOLUME_DECAY = 0.4
_SEASONALITY_DECAY = 0.9

_SPIKE_FACTOR = 2


def forecast_week(
    warehouse: Warehouse, events: DataFrame, start: datetime, training_weeks: int = 12
) -> DataFrame:
    """Forecast plays for the 168 hours from `start`, using the preceding `training_weeks`.

    The forecast is the recent weekly volume times each hour's seasonal share of the week. That
    share averages two estimates: the hour's own share, and the lower-variance product of its
    day-of-week and hour-of-day shares. The mean absolute error is reported against a seasonal
    naive baseline that repeats the previous week.
    """
    hourly_stats = _aggregate_by_hour_of_week(
        events, epoch_millis(start), training_weeks
    )

    def sum_over(column: str, *partition_cols: Column) -> Column:
        return F.sum(column).over(Window.partitionBy(*partition_cols))

    weekday = F.expr("hour div 24")
    hour_of_day = F.col("hour") % 24
    pooled = F.try_divide(
        sum_over("rhythm", weekday) * sum_over("rhythm", hour_of_day),
        sum_over("rhythm"),
    )
    seasonal_share = F.try_divide((F.col("rhythm") + pooled) / 2, sum_over("rhythm"))
    forecast = checkpoint_df(
        hourly_stats.select(
            timestamp_of(F.col("hour") * HOUR_MS + epoch_millis(start)).alias(
                "hour_start"
            ),
            "actual_plays",
            "baseline_plays",
            F.zeroifnull(sum_over("volume") * seasonal_share).alias("forecast_plays"),
        )
    )
    errors = forecast.selectExpr(
        "avg(abs(forecast_plays - actual_plays))",
        "avg(abs(baseline_plays - actual_plays))",
    )
    report_score(warehouse, "hourly_forecast", "mean absolute error", *errors.first())
    return forecast


def _aggregate_by_hour_of_week(
    events: DataFrame, start_ms: int, training_weeks: int
) -> DataFrame:
    """Aggregate plays by hour of week. Week 0 is the forecast week and week 1 the one before it."""
    week_ms = _WEEK_HOURS * HOUR_MS
    in_range = F.col("ts").between(
        start_ms - training_weeks * week_ms, start_ms + week_ms - 1
    )
    offset = time_bucket(F.col("ts") - start_ms, HOUR_MS).alias("offset")
    counts = events.where(is_play() & in_range).groupBy(offset).count()
    hour_spine = events.sparkSession.range(-training_weeks * _WEEK_HOURS, _WEEK_HOURS)
    hourly_counts = hour_spine.join(
        counts, F.col("id") == F.col("offset"), "left"
    ).select(
        (-F.floor(F.col("id") / _WEEK_HOURS)).alias("week"),
        F.pmod("id", F.lit(_WEEK_HOURS)).alias("hour"),
        F.zeroifnull("count").alias("count"),
    )
    week = F.col("week")

    def weighted_mean(decay: float) -> Column:
        weight = F.pow(decay, week) / sum(
            decay**n for n in range(1, training_weeks + 1)
        )
        return sum_where(week > 0, weight * F.least("count", "ceiling"))

    by_hour = hourly_counts.withColumn("ceiling", _spike_cap()).groupBy("hour")
    return by_hour.agg(
        sum_where(week == 0, "count").alias("actual_plays"),
        sum_where(week == 1, "count").alias("baseline_plays"),
        weighted_mean(_VOLUME_DECAY).alias("volume"),
        weighted_mean(_SEASONALITY_DECAY).alias("rhythm"),
    )


def _spike_cap() -> Column:
    """Return the cap on hourly training counts, so that spikes aren't mistaken for seasonality."""
    training_count = F.when(F.col("week") > 0, F.col("count"))
    hourly_p75 = F.percentile(training_count, 0.75).over(Window.partitionBy("hour"))
    global_median = F.percentile(training_count, 0.5).over(Window.partitionBy())
    return (hourly_p75 + global_median + 1) * _SPIKE_FACTOR
