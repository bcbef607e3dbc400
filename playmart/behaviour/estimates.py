"""Approximate aggregations using sketches, whose size is bounded regardless of row count."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.behaviour.sessions import SESSION_KEY, SONG_KEY, filter_session_events
from playmart.functions.clock import date_of, trunc_to_week, trunc_to_month, week_of
from playmart.functions.values import is_play, all_not_null
from playmart.star.rows import is_complete_play
from playmart.warehouse import Table, Warehouse

# A HyperLogLog sketch of 2^14 registers takes at most 16 KB and has a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
_PERCENTILE_ACCURACY = 2_000
_MERGE_GROUPS = 256

LISTENER_SKETCHES = Table(
    "listener_sketches", {"day": "date", "sketch": "binary"}, key=["day"]
)


def estimate_artist_listeners(events: DataFrame) -> DataFrame:
    """Return the exact play count and approximate distinct listeners per artist and month."""
    plays = events.where(is_complete_play() & all_not_null("artist"))
    approx_listeners = F.hll_sketch_estimate(
        F.hll_sketch_agg("userid", _HLL_LG_CONFIG_K)
    )
    return plays.groupBy("artist", trunc_to_month("ts").alias("month_start")).agg(
        F.count("*").alias("play_count"), approx_listeners.alias("listeners_estimate")
    )


def merge_listener_sketches(warehouse: Warehouse, events: DataFrame) -> None:
    """Merge a batch into the stored daily HLL sketches. Replays do not double-count listeners."""
    plays = events.where(is_complete_play())
    sketch = F.hll_sketch_agg("userid", _HLL_LG_CONFIG_K).alias("sketch")
    new_sketches = plays.groupBy(date_of("ts").alias("day")).agg(sketch)
    by_day = (
        warehouse.read_or_empty(LISTENER_SKETCHES)
        .unionByName(new_sketches)
        .groupBy("day")
    )
    warehouse.overwrite(
        LISTENER_SKETCHES, by_day.agg(F.hll_union_agg("sketch").alias("sketch"))
    )


def estimate_period_listeners(warehouse: Warehouse) -> DataFrame:
    """Estimate distinct listeners per day, week, month and overall using only stored sketches."""
    periods = warehouse.read(LISTENER_SKETCHES).withColumns(
        {
            "covered": F.col("day"),
            "week": trunc_to_week("day"),
            "month": F.trunc("day", "month"),
            "all": F.lit(None).cast("date"),
        }
    )
    grains = ["day", "week", "month", "all"]
    by_grain = periods.unpivot(["covered", "sketch"], grains, "grain", "start")
    totals = by_grain.groupBy("grain", "start").agg(
        F.coalesce("start", F.min("covered")).alias("period_start"),
        F.count("*").cast("int").alias("days_covered"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("listeners_estimate"),
    )
    return totals.drop("start")


def estimate_session_length_percentiles(
    events: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate weekly session length percentiles as observed values within 0.05% rank error."""
    by_session = filter_session_events(events).groupBy(*SESSION_KEY)
    sessions = by_session.agg(
        F.min("ts").alias("start"), F.expr("max(ts) - min(ts) AS length")
    )
    fractions = [percentile / 100 for percentile in percentiles]
    weekly_stats = sessions.groupBy(week_of("start").alias("week_start")).agg(
        F.count("*").alias("session_count"),
        F.percentile_approx("length", fractions, _PERCENTILE_ACCURACY).alias("lengths"),
    )
    exploded_percentiles = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "lengths")
    )
    return weekly_stats.select(
        "*", exploded_percentiles.alias("percentile", "length_ms")
    ).select("week_start", "percentile", "session_count", "length_ms")


def find_heavy_hitter_songs(events: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find songs with at least `min_share` of all plays, without shuffling the long tail.

    A frequent-items sketch never underestimates, so there are no false negatives. At this sketch
    size, it overestimates by less than a third of `min_share` of all plays. Partial sketches are
    merged in two stages so that no single task receives them all.
    """
    max_items_tracked = math.ceil(10 / min_share)
    top_k = math.ceil(2 / min_share)
    plays = events.where(is_play() & all_not_null(*SONG_KEY)).select(
        F.to_json(F.array(*SONG_KEY)).alias("name")
    )
    sketches = plays.groupBy(F.spark_partition_id() % _MERGE_GROUPS).agg(
        F.expr(f"approx_top_k_accumulate(name, {max_items_tracked}) AS sketch"),
        F.count("*").alias("plays"),
    )
    # Spark fails when combining zero sketches. Grouping by a constant yields no rows on empty input.
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k}) AS top"
    merged = sketches.groupBy(F.lit("all")).agg(
        F.expr(top_k_expr), F.sum("plays").alias("total_plays")
    )
    candidates = merged.select(F.inline("top"), "total_plays")
    heavy_hitters = candidates.where(F.col("count") / F.col("total_plays") >= min_share)
    return heavy_hitters.withColumn(
        "name", F.from_json("item", "array<string>")
    ).selectExpr(
        "name[0] AS artist", "name[1] AS song", "count AS plays_estimate", "total_plays"
    )
