"""Session analytics. Session ids are not unique across users, so the key is (userid, sessionid)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.clock import (
    SECOND_MS,
    is_valid_timestamp,
    timestamp_of,
    week_of,
)
from playmart.functions.values import fingerprint, is_play, all_not_null
from playmart.operators.joins import skew_join
from playmart.operators.sequences import SlicedWindow, with_time_slices
from playmart.session import checkpoint_df
from playmart.warehouse.schema import STAGING_EVENTS

SESSION_KEY = ["userid", "sessionid"]
SONG_KEY = ["artist", "song"]


def filter_session_events(events: DataFrame) -> DataFrame:
    """Return events with a non-null session key and a valid timestamp."""
    return events.where(all_not_null(*SESSION_KEY) & is_valid_timestamp())


def build_session_steps(events: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return deduplicated session steps, with the next step's `ts` and `columns` in a `next` struct.

    Steps are ordered by `ts`, then `iteminsession`, then `columns`.
    """
    sliced_events = with_time_slices(
        filter_session_events(events).where(all_not_null(*columns)), SESSION_KEY
    )
    steps = sliced_events.select(
        *SESSION_KEY, "slice", "ts", "iteminsession", *columns
    ).distinct()
    order_by = ["ts", F.asc_nulls_last("iteminsession"), *columns]
    return SlicedWindow(SESSION_KEY, order_by, F.col("slice")).with_next(
        steps, ["ts", *columns]
    )


def compute_skip_rates(events: DataFrame, within_ms: int = 30 * SECOND_MS) -> DataFrame:
    """Compute each song's skip rate. A play is skipped if the next starts in under `within_ms`.

    A session's last play is excluded from the rate because the log doesn't record when it ended.
    """
    by_song = build_session_steps(events.where(is_play()), SONG_KEY).groupBy(*SONG_KEY)
    song_counts = by_song.agg(
        F.count("*").alias("play_count"),
        F.count("next").alias("judged_plays"),
        F.count_if(F.col("next.ts") - F.col("ts") < within_ms).alias("skipped_plays"),
    )
    return song_counts.withColumn(
        "skip_rate", F.try_divide("skipped_plays", "judged_plays")
    )


def count_page_transitions(events: DataFrame) -> DataFrame:
    """Compute page transition counts and probabilities. A null `to_page` marks a session exit."""
    transitions = build_session_steps(events, ["page"]).selectExpr(
        "page AS from_page", "next.page AS to_page"
    )
    counts = checkpoint_df(
        transitions.groupBy(*transitions.columns).agg(
            F.count("*").alias("transition_count")
        )
    )
    outgoing_totals = counts.groupBy("from_page").agg(
        F.sum("transition_count").alias("leaving")
    )
    return skew_join(counts, outgoing_totals, ["from_page"]).selectExpr(
        *counts.columns, "transition_count / leaving AS probability"
    )


def summarize_sessions(events: DataFrame) -> DataFrame:
    """Return each session's time range, event and play counts, entry/exit pages and missing items.

    Uses only plain aggregations, so no task has to hold an entire session in memory.
    """
    required_cols = [*SESSION_KEY, "ts", "iteminsession", "page"]
    other_cols = [name for name in STAGING_EVENTS.columns if name not in required_cols]
    deduped_events = (
        filter_session_events(events)
        .select(*required_cols, *fingerprint(other_cols))
        .distinct()
    )
    nulls_last_key = F.expr(
        "struct(ts, isnull(iteminsession), iteminsession, isnull(page), page)"
    )
    expected_items = F.max("iteminsession").cast("bigint") - F.min("iteminsession") + 1
    by_session = deduped_events.groupBy(
        F.expr("userid AS user_id"), F.expr("sessionid AS session_id")
    )
    return by_session.agg(
        timestamp_of(F.min("ts")).alias("start_time"),
        timestamp_of(F.max("ts")).alias("end_time"),
        F.count("*").alias("event_count"),
        F.count_if(is_play()).alias("play_count"),
        F.min(nulls_last_key)["page"].alias("entry_page"),
        F.max(nulls_last_key)["page"].alias("exit_page"),
        F.zeroifnull(expected_items - F.count_distinct("iteminsession")).alias(
            "missing_items"
        ),
    )


def compute_weekly_upgrade_funnel(events: DataFrame) -> DataFrame:
    """Count free-user sessions per week at each step of the Plans -> Checkout -> Upgraded funnel.

    A session is attributed to the week of its first Plans page view.
    """
    funnel_events = filter_session_events(events).where(
        F.col("page").isin("Plans", "Checkout", "Upgraded")
    )
    funnel_bounds = funnel_events.groupBy(*SESSION_KEY).agg(
        F.expr("min(ts) FILTER (WHERE page = 'Plans' AND level = 'free') AS entered"),
        F.expr("max(ts) FILTER (WHERE page = 'Upgraded') AS last_upgrade"),
    )
    events_with_bounds = skew_join(
        funnel_events, funnel_bounds.where(all_not_null("entered")), SESSION_KEY
    )
    sessions = events_with_bounds.groupBy(*SESSION_KEY, "entered", "last_upgrade").agg(
        F.expr("min(ts) FILTER (WHERE page = 'Checkout' AND ts >= entered) AS checkout")
    )
    weekly_counts = sessions.groupBy(week_of("entered").alias("week_start")).agg(
        F.count("*").alias("plans_sessions"),
        F.count("checkout").alias("checkout_sessions"),
        F.count_if(F.col("last_upgrade") >= F.col("checkout")).alias(
            "upgraded_sessions"
        ),
    )
    return weekly_counts.withColumn(
        "conversion", F.col("upgraded_sessions") / F.col("plans_sessions")
    )
