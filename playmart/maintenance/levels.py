"""Track each user's subscription level as a type 2 slowly changing dimension (SCD2)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.clock import (
    is_valid_timestamp,
    timestamp_to_millis,
    timestamp_of,
    week_of,
)
from playmart.functions.values import all_not_null
from playmart.operators.joins import lookup_join, split_by_membership, skew_join
from playmart.operators.sequences import SlicedWindow, with_time_slices
from playmart.session import checkpoint_df, materialize
from playmart.warehouse import Table, Warehouse

LEVEL_HISTORY = Table(
    "level_history",
    {
        "user_id": "bigint",
        "version": "int",
        "level": "string",
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
        "is_current": "boolean",
    },
    key=["user_id", "version"],
)

# When a late-arriving row splits a period, the raw observations show when the old level resumed.
LEVEL_OBSERVATIONS = Table(
    "level_sightings",
    {
        "user_id": "bigint",
        "ts": "bigint",
        "item": "int",
        "level": "string",
        "week_start": "date",
    },
    partition_by=["week_start"],
)
# Each user's first observation per week. With the stored periods, it summarizes the whole week.
WEEK_OPENING_LEVELS = Table(
    "level_week_openings",
    {"user_id": "bigint", "ts": "bigint", "level": "string", "week_start": "date"},
    partition_by=["week_start"],
)


def update_level_history(warehouse: Warehouse, events: DataFrame, load_no: int) -> None:
    """Merge a batch into the level history, so that it reflects all events loaded so far.

    Users absent from the batch are unchanged. Existing observations are read only for the weeks
    that the batch covers. Rerunning a `load_no` does not append its observations again.
    """
    draft = warehouse.draft(
        LEVEL_OBSERVATIONS, _with_week_start(_extract_observations(events))
    )
    warehouse.once(f"levels of load {load_no}").publish(draft)
    affected_weeks = draft.partitions
    batch = warehouse.read_draft(draft)
    affected_users = materialize(batch.select("user_id").distinct())
    observations = materialize(
        _compact_observations(warehouse.read(LEVEL_OBSERVATIONS, affected_weeks))
    )
    first_observation = F.min(F.struct("ts", "level")).alias("opening")
    opening_levels = (
        _with_week_start(observations)
        .groupBy("user_id", "week_start")
        .agg(first_observation)
    )
    warehouse.overwrite(
        WEEK_OPENING_LEVELS, opening_levels.select("*", "opening.*"), affected_weeks
    )

    history = warehouse.read_or_empty(LEVEL_HISTORY)
    period_starts = _with_week_start(
        history.select(
            "user_id", timestamp_to_millis("valid_from").alias("ts"), "level"
        )
    )
    summary_levels = period_starts.union(warehouse.read(WEEK_OPENING_LEVELS))
    other_week_levels = summary_levels.where(
        ~F.col("week_start").cast("string").isin(sorted(affected_weeks))
    )
    levels = observations.unionByName(other_week_levels.drop("week_start").distinct())
    rebuilt_periods = _build_level_periods(
        lookup_join(levels, affected_users, ["user_id"])
    )
    unchanged_periods = skew_join(history, affected_users, ["user_id"], "left_anti")
    warehouse.overwrite(LEVEL_HISTORY, unchanged_periods.unionByName(rebuilt_periods))
    warehouse.purge(LEVEL_OBSERVATIONS)


def detect_level_changes(events: DataFrame) -> DataFrame:
    """Return each user's initial `level` and every change to it, with `ts` and `previous_level`."""
    return _filter_level_changes(
        _deduplicate_by_timestamp(_extract_observations(events))
    )


def _build_level_periods(levels: DataFrame) -> DataFrame:
    """Collapse runs of one `level` into validity periods. Rows must be unique on `user_id`, `ts`."""
    versioned = _user_timeline_window().with_row_number(
        checkpoint_df(_filter_level_changes(levels)), "version"
    )
    return (
        _user_timeline_window()
        .with_next(versioned, ["ts"])
        .select(
            "user_id",
            F.col("version").cast("int"),
            "level",
            timestamp_of("ts").alias("valid_from"),
            timestamp_of("next.ts").alias("valid_to"),
            F.isnull("next").alias("is_current"),
        )
    )


def _filter_level_changes(levels: DataFrame) -> DataFrame:
    sliced = with_time_slices(levels, ["user_id"])
    changes = (
        _user_timeline_window()
        .with_previous(sliced, ["level"])
        .where("NOT previous.level <=> level")
    )
    return changes.selectExpr(
        "user_id", "slice", "ts", "level", "previous.level AS previous_level"
    )


def _user_timeline_window() -> SlicedWindow:
    return SlicedWindow(["user_id"], ["ts"], F.col("slice"))


def _extract_observations(events: DataFrame) -> DataFrame:
    return events.where(
        all_not_null("userid", "level") & is_valid_timestamp()
    ).selectExpr("userid AS user_id", "ts", "iteminsession AS item", "level")


def _with_week_start(df: DataFrame) -> DataFrame:
    return df.withColumn("week_start", week_of("ts"))


def _compact_observations(observations: DataFrame) -> DataFrame:
    """Deduplicate by user and timestamp, keeping only the first row of a single-level week."""
    week_key = ["user_id", "week_start"]
    first_seen = materialize(
        observations.groupBy(*week_key, "level").agg(F.min("ts").alias("ts"))
    )
    multi_level_weeks = (
        first_seen.groupBy(*week_key).count().where("count > 1").select(*week_key)
    )
    (multi_level_rows, _), (_, single_level_rows) = split_by_membership(
        observations, multi_level_weeks
    ), split_by_membership(first_seen, multi_level_weeks)
    return _deduplicate_by_timestamp(multi_level_rows).unionByName(
        single_level_rows.drop("week_start")
    )


def _deduplicate_by_timestamp(observations: DataFrame) -> DataFrame:
    latest_level = F.max(F.struct("item", "level"))["level"]
    return observations.groupBy("user_id", "ts").agg(latest_level.alias("level"))
