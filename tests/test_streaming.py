"""Test that streaming results match batch results regardless of arrival order, batching or restarts."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from playmart.functions.clock import DAY_MS, MINUTE_MS
from playmart.maintenance.erasure import erase_users
from playmart.plans.duckdb_sql import EVENTS_WITH_POSITIONS_SQL
from playmart.sources.datasets import stream_dataset
from playmart.star.duckdb_sql import SONGPLAYS_WITHOUT_IDS_SQL
from playmart.streaming import duckdb_sql, queries
from playmart.streaming.users import USER_STATE, create_user_state_job
from playmart.streaming.visits import VISITS
from tests.comparing import assert_matches_sql, collect_sorted_rows, check_and_drop_ids
from tests.odd_data import generate_edge_case_datasets
from tests.records import make_event, make_inferred_df, iso_to_millis, write_datasets

# Maps each streaming query to its output table and the reference SQL for that table.
STREAM_CASES = {
    queries.stream_load_logs: ("staging_events", EVENTS_WITH_POSITIONS_SQL),
    queries.stream_songplays: ("songplays", SONGPLAYS_WITHOUT_IDS_SQL),
    queries.stream_dedupe_events: ("unique_events", duckdb_sql.UNIQUE_EVENTS_SQL),
    queries.stream_hourly_plays: ("hourly_plays", duckdb_sql.HOURLY_PLAYS_SQL),
    queries.stream_trending_songs: ("trending_songs", duckdb_sql.TRENDING_SONGS_SQL),
    queries.stream_visits: ("visits", duckdb_sql.VISITS_SQL),
    queries.stream_user_state: ("user_state", duckdb_sql.USER_STATE_SQL),
    queries.stream_advert_upgrades: ("advert_upgrades", duckdb_sql.ADVERT_UPGRADES_SQL),
}

MONDAY_MS = iso_to_millis("2024-12-09 00:00")


def assert_matches_batch_result(result_df, stream, data_dir):
    result_df = (
        check_and_drop_ids(result_df)
        if "songplay_id" in result_df.columns
        else result_df
    )
    assert_matches_sql(result_df, STREAM_CASES[stream][1], data_dir)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that adds input files and runs a stream, resuming from its checkpoint."""

    def run_stream(stream, **datasets):
        data_dir = write_datasets(tmp_path / "data", **datasets)
        return stream(spark, data_dir, str(tmp_path / "warehouse"))

    return run_stream


@pytest.mark.parametrize("stream", STREAM_CASES)
def test_single_micro_batch_matches_batch_result(spark, sample_dir, stream):
    assert_matches_batch_result(stream(spark, sample_dir), stream, sample_dir)


@pytest.mark.parametrize("stream", STREAM_CASES)
def test_out_of_order_batches_recover_from_crashes_before_and_after_commit(
    deliver, crash_at, tmp_path, stream
):
    edge_cases = generate_edge_case_datasets()
    first_batch, second_batch = (
        {name: edge_cases[name][offset::2] for name in ("activity_log", "log_lines")}
        for offset in (0, 1)
    )
    deliver(stream, **edge_cases | first_batch)
    for new_data, after_commit in ((second_batch, False), ({}, True)):
        crash_at(STREAM_CASES[stream][0], after_commit)
        with pytest.raises(StreamingQueryException, match="staged crash"):
            deliver(stream, **new_data)
    assert_matches_batch_result(deliver(stream), stream, str(tmp_path / "data"))


def test_late_event_merges_visits_across_week_boundary(deliver):
    events = [make_event(ts=MONDAY_MS + minutes * MINUTE_MS) for minutes in (-30, 30)]
    assert deliver(queries.stream_visits, activity_log=events).count() == 2
    visits_df = deliver(
        queries.stream_visits, activity_log=[make_event(ts=MONDAY_MS, page="Home")]
    )
    start = datetime(2024, 12, 8, 23, 30)
    end = datetime(2024, 12, 9, 0, 30)
    assert collect_sorted_rows(visits_df) == [(1, start, end, 3, 2)]


def test_new_event_extends_multi_week_visit(deliver):
    events = [
        make_event(ts=ts)
        for ts in range(MONDAY_MS, MONDAY_MS + 20 * DAY_MS, 30 * MINUTE_MS)
    ]
    deliver(queries.stream_visits, activity_log=events[:-1])
    visits_df = deliver(queries.stream_visits, activity_log=events[-1:])
    assert collect_sorted_rows(visits_df.select("event_count")) == [(len(events),)]


def test_late_advert_joins_to_existing_upgrade(deliver):
    deliver(
        queries.stream_advert_upgrades,
        activity_log=[make_event(ts=MONDAY_MS, page="Upgraded")],
    )
    adverts = [
        make_event(ts=MONDAY_MS - lead_ms, page="Advert")
        for lead_ms in (-1, 0, 0, 3_600_000, 3_600_001)
    ]
    joined_df = deliver(queries.stream_advert_upgrades, activity_log=adverts)
    assert collect_sorted_rows(joined_df.select("lead_ms")) == [(0,), (3_600_000,)]


def test_running_stream_processes_new_files(spark, warehouse, tmp_path):
    data_dir = write_datasets(
        tmp_path / "data", activity_log=[make_event(level="paid")]
    )
    job = create_user_state_job()
    query = job.start(
        stream_dataset(spark, data_dir, "activity_log"), warehouse, "1 second"
    )
    try:
        query.processAllAvailable()
        write_datasets(tmp_path / "data", activity_log=[make_event(ts=0, level="free")])
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(
        warehouse.read(job.result).select("play_count", "level")
    ) == [(2, "paid")]


@pytest.mark.parametrize(
    "stream, table, days",
    [(queries.stream_visits, VISITS, 4), (queries.stream_user_state, USER_STATE, 14)],
)
def test_small_batch_does_not_rewrite_unaffected_partitions(
    deliver, warehouse, stream, table, days
):
    later_ts = MONDAY_MS + days * DAY_MS
    inactive_user_events = [
        make_event(userid=user_id, ts=MONDAY_MS) for user_id in range(2, 40)
    ]
    deliver(
        stream,
        activity_log=[*inactive_user_events, make_event(ts=later_ts - MINUTE_MS)],
    )
    folders_before = warehouse.folders(table, ["2024-12-09"])
    result_df = deliver(stream, activity_log=[make_event(ts=later_ts)])
    assert folders_before and warehouse.folders(table, ["2024-12-09"]) == folders_before
    assert sorted(row.play_count for row in result_df.collect()) == [1] * 38 + [2]


def test_later_event_does_not_restore_erased_user(spark, deliver, warehouse):
    deliver(
        queries.stream_user_state, activity_log=[make_event(), make_event(userid=2)]
    )
    erase_users(warehouse, make_inferred_df(spark, "user_id", [(1,)]))
    logouts = [
        make_event(userid=user_id, page="Logout", ts=MONDAY_MS) for user_id in (1, 2)
    ]
    result_df = deliver(queries.stream_user_state, activity_log=logouts)
    assert collect_sorted_rows(result_df.select("user_id", "last_ts")) == [
        (2, MONDAY_MS)
    ]
