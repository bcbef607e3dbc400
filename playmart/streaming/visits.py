"""Sessionize each user's events into visits, using a 30-minute inactivity gap."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.clock import (
    DAY_MS,
    MINUTE_MS,
    date_of,
    is_valid_timestamp,
    timestamp_to_millis,
    time_bucket,
    timestamp_of,
)
from playmart.functions.values import is_play, all_not_null
from playmart.session import cached
from playmart.streaming.job import StreamJob
from playmart.warehouse import Table, Warehouse
from playmart.warehouse.merging import NULL_PARTITION, collect_partition_values

INACTIVITY_GAP_MS = 30 * MINUTE_MS

# Partitioned by start date, with the few visits longer than a day in the null partition. An event
# can therefore only affect visits in nearby date partitions or in the null partition.
VISITS = Table(
    "visits",
    {
        "user_id": "bigint",
        "visit_start": "timestamp_ntz",
        "visit_end": "timestamp_ntz",
        "event_count": "bigint",
        "play_count": "bigint",
        "start_date": "date",
    },
    key=["user_id", "visit_start"],
    partition_by=["start_date"],
)


def create_visit_tracking_job() -> StreamJob:
    """Create a job that maintains the visits table. A late event can extend or merge visits."""

    def prepare(events: DataFrame) -> DataFrame:
        return events.where(all_not_null("userid") & is_valid_timestamp()).select(
            F.col("userid").alias("user_id"),
            F.col("ts").alias("first_ts"),
            F.col("ts").alias("last_ts"),
            F.lit(1).alias("event_count"),
            F.when(is_play(), 1).otherwise(0).alias("play_count"),
        )

    return StreamJob("visits", VISITS, prepare, _upsert_visits)


def _upsert_visits(warehouse: Warehouse, events: DataFrame) -> None:
    # Events in the same half hour always share a visit, so pre-aggregate to at most 48 rows per
    # user per day.
    with cached(
        _aggregate_visits(events, time_bucket("first_ts", INACTIVITY_GAP_MS))
    ) as partial_visits:
        _merge_partial_visits(warehouse, partial_visits)


def _merge_partial_visits(warehouse: Warehouse, partial_visits: DataFrame) -> None:
    earliest = F.col("first_ts") - INACTIVITY_GAP_MS - DAY_MS
    latest = F.col("last_ts") + INACTIVITY_GAP_MS
    date_exprs = (date_of(earliest), date_of(earliest + DAY_MS), date_of(latest))
    partitions = collect_partition_values(partial_visits, *date_exprs) | {
        NULL_PARTITION
    }
    existing = warehouse.read(VISITS, partitions).withColumns(
        {
            "first_ts": timestamp_to_millis("visit_start"),
            "last_ts": timestamp_to_millis("visit_end"),
        }
    )
    active_users = partial_visits.select("user_id").distinct()
    affected, unaffected = (
        existing.join(active_users, "user_id", how).select(*partial_visits.columns)
        for how in ("semi", "anti")
    )
    visits = _merge_adjacent_visits(affected.union(partial_visits)).union(unaffected)
    is_short = F.col("last_ts") - F.col("first_ts") <= DAY_MS
    updated_visits = visits.withColumns(
        {
            "visit_start": timestamp_of("first_ts"),
            "visit_end": timestamp_of("last_ts"),
            "start_date": F.when(is_short, date_of("first_ts")),
        }
    )
    warehouse.purge(VISITS)
    warehouse.overwrite(VISITS, updated_visits, partitions)


def _merge_adjacent_visits(partial_visits: DataFrame) -> DataFrame:
    user_window = Window.partitionBy("user_id").orderBy("first_ts")
    max_previous_end = F.max("last_ts").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flag = partial_visits.withColumn(
        "after_pause", F.col("first_ts") - max_previous_end > INACTIVITY_GAP_MS
    )
    return _aggregate_visits(with_gap_flag, F.count_if("after_pause").over(user_window))


def _aggregate_visits(partial_visits: DataFrame, group_key: Column) -> DataFrame:
    grouped = partial_visits.withColumn("group", group_key).groupBy("user_id", "group")
    aggregated = grouped.agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("event_count").alias("event_count"),
        F.sum("play_count").alias("play_count"),
    )
    return aggregated.drop("group")
