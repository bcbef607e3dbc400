"""Daily summary table of play and listener counts, refreshed incrementally per batch."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.clock import date_of, is_valid_timestamp, trunc_to_week
from playmart.functions.values import is_play
from playmart.warehouse import Table, Warehouse
from playmart.warehouse.merging import collect_partition_values

DAILY_PLAYS = Table(
    "daily_plays",
    {"play_date": "date", "play_count": "bigint", "listeners": "bigint"},
    key=["play_date"],
    partition_by=["play_date"],
)

# Distinct listener counts are not additive, so each batch's plays are also stored per day and user.
DAILY_LISTENING = Table(
    "daily_listening",
    {"play_date": "date", "user_id": "bigint", "plays": "bigint", "week_start": "date"},
    partition_by=["week_start"],
)


def refresh_days(warehouse: Warehouse, events: DataFrame, load_no: int) -> None:
    """Overwrite only the summary partitions for the days on which `events` has plays.

    Idempotent per `load_no`: a load that was already applied is not counted again.
    """
    batch_counts = (
        events.where(is_play() & is_valid_timestamp())
        .groupBy(date_of("ts").alias("play_date"), F.col("userid").alias("user_id"))
        .agg(F.count("*").alias("plays"))
        .withColumn("week_start", trunc_to_week("play_date"))
    )
    draft = warehouse.draft(DAILY_LISTENING, batch_counts)
    warehouse.once(f"plays of load {load_no}").publish(draft)

    days = collect_partition_values(warehouse.read_draft(draft), "play_date")
    # Filter on epoch days: date literals go through the legacy calendar, which skips ten days of 1582.
    epoch_days = [
        (date.fromisoformat(day) - date(1970, 1, 1)).days for day in sorted(days)
    ]
    totals = (
        warehouse.read(DAILY_LISTENING, draft.partitions)
        .where(F.unix_date("play_date").isin(epoch_days))
        .groupBy("play_date")
        .agg(
            F.sum("plays").alias("play_count"),
            F.count_distinct("user_id").alias("listeners"),
        )
    )
    warehouse.overwrite(DAILY_PLAYS, totals, days)


def diff_daily_summaries(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the summary `after` a refresh, with each day's `plays_before` and the `action` taken."""
    action = (
        F.when(F.col("earlier").isNull(), "inserted")
        .when(F.col("earlier") != F.col("play_count"), "replaced")
        .otherwise("kept")
    )
    previous_counts = before.selectExpr("play_date", "play_count AS earlier")
    return after.join(previous_counts, "play_date", "left").select(
        "play_date",
        F.zeroifnull("earlier").alias("plays_before"),
        "play_count",
        "listeners",
        action.alias("action"),
    )
