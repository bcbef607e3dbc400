"""Streaming jobs that maintain windowed aggregates, updating past windows when late data arrives.

Each micro-batch appends its partial aggregates to a detail table. The affected periods are then
recomputed from that table, which makes the update idempotent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.clock import (
    HOUR_MS,
    date_of,
    is_valid_timestamp,
    hour_of,
    time_bucket,
    timestamp_of,
)
from playmart.functions.values import is_play, all_not_null, sum_where
from playmart.operators.rows import top_n_per_group
from playmart.streaming.job import StreamJob
from playmart.warehouse import Table, Warehouse
from playmart.warehouse.merging import collect_partition_values, upsert

HOURLY_PLAYS = Table(
    "hourly_plays",
    {
        "hour_start": "timestamp_ntz",
        "level": "string",
        "play_count": "bigint",
        "listeners": "bigint",
        "song_seconds": "double",
    },
    key=["hour_start", "level"],
)

HOURLY_LISTENING = Table(
    "hourly_listening",
    {
        "hour_start": "timestamp_ntz",
        "level": "string",
        "userid": "bigint",
        "plays": "bigint",
        "seconds": "double",
        "play_date": "date",
    },
    partition_by=["play_date"],
)

TRENDING_SONGS = Table(
    "trending_songs",
    {
        "window_start": "timestamp_ntz",
        "position": "int",
        "artist": "string",
        "song": "string",
        "play_count": "bigint",
    },
    key=["window_start", "position"],
)

# Plays are pre-aggregated into six-hour blocks; each sliding window sums four consecutive blocks.
BLOCK_PLAYS = Table(
    "block_plays",
    {
        "block": "bigint",
        "artist": "string",
        "song": "string",
        "plays": "bigint",
        "play_date": "date",
    },
    partition_by=["play_date"],
)

_BLOCK_MS = 6 * HOUR_MS
_WINDOW_BLOCKS = 4
_CHART_SIZE = 10

# A day has at most 24 periods, so this bounds the broadcast size regardless of batch size.
_MAX_BROADCAST_DAYS = 10_000


def create_hourly_totals_job() -> StreamJob:
    """Create a job that totals plays, exact listeners and song seconds per hour and level."""

    def prepare(events: DataFrame) -> DataFrame:
        return events.where(is_play() & is_valid_timestamp()).select(
            "ts", "level", "userid", "length"
        )

    return StreamJob("hourly_plays", HOURLY_PLAYS, prepare, _upsert_hourly_totals)


def create_trending_chart_job() -> StreamJob:
    """Create a job that ranks the ten most played songs per 24-hour window, sliding by six hours."""

    def prepare(events: DataFrame) -> DataFrame:
        plays = events.where(
            is_play() & is_valid_timestamp() & all_not_null("artist", "song")
        )
        return plays.select(
            time_bucket("ts", _BLOCK_MS).alias("block"), "artist", "song"
        )

    return StreamJob("trending_songs", TRENDING_SONGS, prepare, _upsert_trending_charts)


def _upsert_hourly_totals(warehouse: Warehouse, plays: DataFrame) -> None:
    time_columns = [hour_of("ts").alias("hour_start"), date_of("ts").alias("play_date")]
    counts = plays.groupBy(*time_columns, "level", "userid").agg(
        F.count("*").alias("plays"),
        sum_where(F.col("length") > 0, "length").alias("seconds"),
    )
    draft = warehouse.draft(HOURLY_LISTENING, counts)
    warehouse.publish(draft)

    batch_counts = warehouse.read_draft(draft)
    detail = warehouse.read(draft.table, draft.partitions)
    affected_rows = _filter_to_batch_periods(
        batch_counts, detail, "hour_start", draft.partitions
    )
    totals = affected_rows.groupBy(*HOURLY_PLAYS.key).agg(
        F.sum("plays").alias("play_count"),
        F.count_distinct("userid").alias("listeners"),
        F.sum("seconds").alias("song_seconds"),
    )
    upsert(warehouse, HOURLY_PLAYS, totals, HOURLY_PLAYS.key)


def _upsert_trending_charts(warehouse: Warehouse, plays: DataFrame) -> None:
    counts = plays.groupBy(*plays.columns).agg(F.count("*").alias("plays"))
    draft = warehouse.draft(
        BLOCK_PLAYS, counts.withColumn("play_date", _date_of_block(0))
    )
    warehouse.publish(draft)

    batch_blocks = warehouse.read_draft(draft).select("block").distinct()
    max_offset = _WINDOW_BLOCKS - 1
    partition_dates = collect_partition_values(
        batch_blocks, *map(_date_of_block, (-max_offset, 0, max_offset))
    )
    window = F.explode(F.sequence(F.col("block") - max_offset, "block"))
    detail = warehouse.read(BLOCK_PLAYS, partition_dates).withColumn("window", window)
    totals = (
        _filter_to_batch_periods(
            batch_blocks.withColumn("window", window), detail, "window", partition_dates
        )
        .groupBy("window", "artist", "song")
        .agg(F.sum("plays").alias("play_count"))
    )
    sort_order = [F.desc("play_count"), "artist", "song"]
    top_songs = top_n_per_group(totals, ["window"], sort_order, _CHART_SIZE)
    updates = top_songs.withColumn(
        "window_start", timestamp_of(F.col("window") * _BLOCK_MS)
    )
    upsert(warehouse, TRENDING_SONGS, updates, ["window_start"])


def _filter_to_batch_periods(
    batch: DataFrame, detail: DataFrame, period_column: str, partition_dates: set[str]
) -> DataFrame:
    """Filter `detail` to the periods in `batch`, which must all fall within `partition_dates`."""
    periods = batch.select(period_column).distinct()
    if len(partition_dates) <= _MAX_BROADCAST_DAYS:
        periods = F.broadcast(periods)
    return detail.join(periods, period_column, "left_semi")


def _date_of_block(shift: int) -> Column:
    return date_of((F.col("block") + shift) * _BLOCK_MS)
