"""Track each user's current subscription level, last song and running play count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.clock import is_valid_timestamp, week_of
from playmart.functions.values import is_play, all_not_null
from playmart.streaming.job import StreamJob
from playmart.warehouse import Table, Warehouse
from playmart.warehouse.merging import upsert

# Partitioned by the week of each user's last event, so batches avoid rewriting inactive users.
USER_STATE = Table(
    "user_state",
    {
        "user_id": "bigint",
        "last_ts": "bigint",
        "play_count": "bigint",
        "level": "string",
        "last_artist": "string",
        "last_song": "string",
        "week_start": "date",
    },
    key=["user_id"],
    partition_by=["week_start"],
)


def create_user_state_job() -> StreamJob:
    """Create a streaming aggregation that keeps one small state row per user and upserts changes.

    The latest values are chosen by event time, so the result is independent of arrival order.
    """
    return StreamJob(
        "user_state",
        USER_STATE,
        _aggregate_user_state,
        _upsert_user_state,
        output_mode="update",
    )


def _aggregate_user_state(events: DataFrame) -> DataFrame:
    by_user = events.where(all_not_null("userid") & is_valid_timestamp()).groupBy(
        F.expr("userid AS user_id")
    )
    last_play = _latest_by_event_time(
        is_play() & all_not_null("artist", "song"), "artist", "song"
    )
    return by_user.agg(
        F.max("ts").alias("last_ts"),
        F.count_if(is_play()).alias("play_count"),
        _latest_by_event_time(all_not_null("level"), "level")["level"].alias("level"),
        last_play["artist"].alias("last_artist"),
        last_play["song"].alias("last_song"),
    )


def _latest_by_event_time(condition: Column, *columns: str) -> Column:
    return F.max(F.when(condition, F.struct("ts", "iteminsession", *columns)))


def _upsert_user_state(warehouse: Warehouse, changed: DataFrame) -> None:
    updates = changed.withColumn("week_start", week_of("last_ts"))
    upsert(warehouse, USER_STATE, updates, USER_STATE.key, moving=True)
