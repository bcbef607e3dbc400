"""Service metrics: peak concurrency and client error rates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.clock import (
    HOUR_MS,
    SECOND_MS,
    is_valid_timestamp,
    time_bucket,
    timestamp_of,
)
from playmart.functions.values import is_play

_MAX_PLAY_SECONDS = 86_400
_MIN_ERROR_STATUS = 400


def compute_hourly_peak_concurrency(events: DataFrame) -> DataFrame:
    """Return each hour's peak concurrency, measured at play starts, and when it first occurred.

    Uses a sweep line: concurrency is the running sum of +1 per start and -1 per end. Plays are
    split at hour boundaries, so the window is partitioned by hour, with one row per distinct
    millisecond.
    """
    is_valid_play = (
        is_play() & is_valid_timestamp() & F.col("length").between(1, _MAX_PLAY_SECONDS)
    )
    end_ts = F.col("ts") + F.floor("length") * SECOND_MS
    hours = F.sequence(time_bucket("ts", HOUR_MS), time_bucket(end_ts - 1, HOUR_MS))
    segments = events.where(is_valid_play).select(
        "ts", end_ts.alias("end"), F.explode(hours).alias("hour")
    )
    hour_start = F.col("hour") * HOUR_MS
    start_event = F.struct(
        F.greatest("ts", hour_start).alias("instant"),
        F.lit(1).alias("change"),
        (F.col("ts") >= hour_start).alias("starts"),
    )
    end_event = F.struct(
        F.least("end", hour_start + HOUR_MS).alias("instant"),
        F.lit(-1).alias("change"),
        F.lit(False).alias("starts"),
    )
    deltas = (
        segments.select("hour", F.inline(F.array(start_event, end_event)))
        .groupBy("hour", "instant")
        .agg(F.sum("change").alias("change"), F.count_if("starts").alias("started"))
    )
    concurrency = F.sum("change").over(Window.partitionBy("hour").orderBy("instant"))
    concurrency_at_starts = deltas.withColumn("running", concurrency).where(
        "started > 0"
    )
    peak = F.max(F.struct("running", (-F.col("instant")).alias("earliness")))
    hourly_stats = concurrency_at_starts.groupBy("hour").agg(
        F.sum("started").alias("plays_started"), peak.alias("peak")
    )
    return hourly_stats.select(
        timestamp_of(hour_start).alias("hour_start"),
        "plays_started",
        F.col("peak.running").alias("peak_plays"),
        timestamp_of(-F.col("peak.earliness")).alias("peak_time"),
    )


def compute_client_error_rates(events: DataFrame) -> DataFrame:
    """Compute error rates per app and version, parsed from `App/version ...` user agents."""
    is_error = F.col("status") >= _MIN_ERROR_STATUS
    # User agents repeat heavily, so pre-aggregate to reduce the number of strings to parse.
    agent_counts = events.groupBy(
        "useragent", F.when(is_error, F.col("userid")).alias("affected")
    ).agg(F.count("*").alias("events"), F.count_if(is_error).alias("errors"))
    agent_parts = F.when(F.col("useragent").contains("/"), F.split("useragent", "/", 2))
    version = F.substring_index(agent_parts[1], " ", 1)
    return agent_counts.groupBy(
        agent_parts[0].alias("app"), version.alias("app_version")
    ).agg(
        F.sum("events").alias("event_count"),
        F.sum("errors").alias("error_count"),
        (F.sum("errors") / F.sum("events")).alias("error_rate"),
        F.count_distinct("affected").alias("affected_users"),
    )
