"""Test that sketch estimates stay within their stated error bounds of the exact results."""

import pytest

from playmart.behaviour import estimates, queries
from tests.comparing import fetch_sql_rows
from tests.records import make_event, make_activity_log_df

DATED_PLAYS_CTE = """
WITH plays AS (
    SELECT *, make_timestamp(ts * 1000)::DATE AS day FROM activity_log
    WHERE page = 'NextSong' AND userid NOT NULL AND ts NOT NULL
)"""


def index_by_first_two_columns(rows):
    return {tuple(row[:2]): tuple(row[2:]) for row in rows}


def assert_close_counts(estimated, exact):
    """Compare rows of (key, key, count, listeners), allowing a tolerance on listeners only."""
    estimated = index_by_first_two_columns(estimated.collect())
    exact = index_by_first_two_columns(exact)
    assert estimated.keys() == exact.keys()
    for key, (count, listeners) in exact.items():
        assert estimated[key] == (count, pytest.approx(listeners, rel=0.05, abs=1))


def test_artist_listener_estimates_are_within_tolerance(spark, data_dir):
    exact_sql = f"""{DATED_PLAYS_CTE}
    SELECT artist, date_trunc('month', day)::DATE, count(*), count(DISTINCT userid)
    FROM plays WHERE artist NOT NULL GROUP BY 1, 2"""
    assert_close_counts(
        queries.approx_artist_listeners(spark, data_dir),
        fetch_sql_rows(exact_sql, data_dir),
    )


def test_period_listener_estimates_are_within_tolerance(spark, data_dir):
    period_starts = {
        grain: f"date_trunc('{grain}', day)::DATE" for grain in ("day", "week", "month")
    }
    exact_sql = DATED_PLAYS_CTE + " UNION ALL ".join(
        f"SELECT '{grain}', {start}, count(DISTINCT day), count(DISTINCT userid)"
        " FROM plays GROUP BY ALL"
        for grain, start in (period_starts | {"all": "min(day)"}).items()
    )
    assert_close_counts(
        queries.approx_period_listeners(spark, data_dir),
        fetch_sql_rows(exact_sql, data_dir),
    )


def test_daily_sketches_have_bounded_size_and_merge_idempotently(spark, warehouse):
    events_df = spark.range(300_000).selectExpr(
        "'NextSong' page", "id % 200000 userid", "id * 500 ts"
    )
    for _ in range(2):
        estimates.merge_listener_sketches(warehouse, events_df)
    overall = (
        estimates.estimate_period_listeners(warehouse).where("grain = 'all'").first()
    )
    assert overall.listeners_estimate == pytest.approx(200_000, rel=0.03)
    sketch_rows = warehouse.read(estimates.LISTENER_SKETCHES).collect()
    assert len(sketch_rows) == 2 and all(
        len(row.sketch) < 17_000 for row in sketch_rows
    )


def test_session_percentiles_are_observed_lengths_within_rank_error(spark, data_dir):
    exact_sql = """
    SELECT date_trunc('week', make_timestamp(start * 1000))::DATE, list(span ORDER BY span)
    FROM (
        SELECT min(ts) AS start, max(ts) - min(ts) AS span FROM activity_log
        WHERE userid NOT NULL AND sessionid NOT NULL AND ts NOT NULL GROUP BY userid, sessionid
    ) GROUP BY 1"""
    lengths_by_week = dict(fetch_sql_rows(exact_sql, data_dir))
    rows = queries.approx_session_quantiles(spark, data_dir).collect()
    assert len(rows) == 5 * len(lengths_by_week)
    for week, percentile, count, length in rows:
        ranks = [
            rank
            for rank, span in enumerate(lengths_by_week[week], start=1)
            if span == length
        ]
        assert count == len(lengths_by_week[week])
        assert (
            min(abs(rank - count * percentile / 100) for rank in ranks)
            <= 0.005 * count + 1
        )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    song_expr = """CASE WHEN id % 3 = 0 THEN 'hit' WHEN id % 3000 IN (1, 2, 4) THEN 'just "enough"'
                   WHEN id % 3000 = 5 THEN 'rare' ELSE string(id) END"""
    events_df = spark.range(300_000).selectExpr(
        "'NextSong' page", "'Band' artist", f"{song_expr} song"
    )
    heavy_hitters = estimates.find_heavy_hitter_songs(events_df).collect()
    assert {row.total_plays for row in heavy_hitters} == {300_000}
    assert {row.song: row.plays_estimate for row in heavy_hitters} == {
        "hit": pytest.approx(100_000, abs=150),
        'just "enough"': pytest.approx(300, abs=150),
    }


def test_heavy_hitters_are_empty_without_plays(spark):
    assert (
        estimates.find_heavy_hitter_songs(
            make_activity_log_df(spark, make_event(page="Home"))
        ).collect()
        == []
    )
