"""Subscription change metrics and shared-account detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.clock import HOUR_MS, is_valid_timestamp, week_of
from playmart.functions.values import is_account_closure
from playmart.maintenance.levels import detect_level_changes
from playmart.operators.joins import lookup_join
from playmart.operators.sequences import SlicedWindow, with_time_slices
from playmart.quality.anomalies import normalize_timestamps
from playmart.session import materialize
from playmart.star.rows import is_complete_play

_CLOSED_LEVEL = "(closed)"


def compute_weekly_subscription_changes(events: DataFrame) -> DataFrame:
    """Compute paid-user gains and losses for each week with a new or changed subscription level.

    Gains are `first_seen_paid` users and upgrades; losses are downgrades and account closures.
    A user's events after closure are ignored. `paid_users` is the running total at the end of the
    week. Timestamps in epoch seconds are converted to milliseconds first.
    """
    events = normalize_timestamps(events).where(is_valid_timestamp())
    closures = (
        events.where(is_account_closure())
        .groupBy("userid")
        .agg(F.min("ts").alias("closed_at"))
    )
    closures = materialize(closures)
    pre_closure_events = lookup_join(events, closures, ["userid"], "left").where(
        "closed_at IS NULL OR ts < closed_at"
    )
    closure_events = closures.selectExpr(
        "userid", "closed_at ts", "0 iteminsession", f"'{_CLOSED_LEVEL}' level"
    )
    level_changes = detect_level_changes(
        pre_closure_events.select(*closure_events.columns).union(closure_events)
    )
    weekly_changes = level_changes.groupBy(week_of("ts").alias("week_start")).agg(
        F.expr(
            "count_if(level = 'paid' AND previous_level IS NULL) AS first_seen_paid"
        ),
        F.expr("count_if(level = 'paid' AND previous_level != 'paid') AS upgrades"),
        F.expr(
            f"count_if(previous_level = 'paid' AND level != '{_CLOSED_LEVEL}') AS downgrades"
        ),
        F.expr(
            f"count_if(previous_level = 'paid' AND level = '{_CLOSED_LEVEL}') AS closings"
        ),
    )
    # The unpartitioned window is safe because its input has only one row per week.
    net_change = F.expr("first_seen_paid + upgrades - downgrades - closings")
    return weekly_changes.withColumn(
        "paid_users", F.sum(net_change).over(Window.orderBy("week_start"))
    )


def detect_shared_accounts(events: DataFrame, within_ms: int = HOUR_MS) -> DataFrame:
    """Return accounts with two plays from different locations at most `within_ms` apart.

    `located_plays` counts the account's distinct plays that have a location. `quick_moves` counts
    location changes between consecutive plays within that threshold, and `shortest_gap_ms` is the
    minimum gap across those changes.
    """
    located_plays = normalize_timestamps(events).where(
        is_complete_play() & (F.col("location") != "")
    )
    plays = with_time_slices(
        located_plays.selectExpr("userid user_id", "ts", "location"), ["user_id"]
    )
    user_window = SlicedWindow(["user_id"], ["ts", "location"], F.col("slice"))
    gap_ms = F.expr("IF(location != previous.location, ts - previous.ts, NULL)")
    by_user = user_window.with_previous(plays.distinct(), ["ts", "location"]).groupBy(
        "user_id"
    )
    account_stats = by_user.agg(
        F.count("*").alias("located_plays"),
        F.count_if(gap_ms <= within_ms).alias("quick_moves"),
        F.min(gap_ms).alias("shortest_gap_ms"),
    )
    return account_stats.where("quick_moves > 0")
