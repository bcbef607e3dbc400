"""Test reports, quality checks and analyses on small inputs with hand-computed results."""

from datetime import date, datetime, timedelta

import pytest

from playmart.behaviour.accounts import (
    detect_shared_accounts,
    compute_weekly_subscription_changes,
)
from playmart.behaviour.ratings import compute_song_approval
from playmart.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS
from playmart.quality import queries as checks
from playmart.quality.anomalies import check_delivery_volumes, find_epoch_second_events
from playmart.reports import everyday
from playmart.star import StagedStar
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.records import (
    NOON_MS,
    make_song_catalog_df,
    make_event,
    make_activity_log_df,
    record,
    write_datasets,
)


@pytest.fixture(scope="module")
def star(spark):
    """Build a star schema where user 9 has two user rows, so joins count their plays twice."""
    plays = [
        (9, "free", "B", 2),
        (9, "paid", "C", 0),
        (4, "free", "C", 1),
        (4, "free", "A", 0),
    ]
    plays += [(4, "free", "C", 0), (7, "free", "B", 2), (7, "free", "Unknown", 3)]
    events = [
        make_event(userid=user_id, level=level, song=song, ts=NOON_MS + day * DAY_MS)
        for user_id, level, song, day in plays
    ]
    catalog_df = make_song_catalog_df(
        spark, *(record(title=title, song_id=title) for title in "ABCD")
    )
    return StagedStar(make_activity_log_df(spark, *events), catalog_df)


def test_top_songs_are_sorted_by_play_count_descending(star):
    assert everyday.top_songs(star).collect() == [("C", 3), ("B", 2), ("A", 1)]


def test_daily_plays_are_sorted_by_date(star):
    expected = [(date(2024, 12, 2), 3), (date(2024, 12, 3), 1), (date(2024, 12, 4), 2)]
    assert everyday.daily_plays(star).collect() == expected


def test_active_users_are_sorted_by_play_count_descending(star):
    expected = [
        (user_id, "Ana", "Lind", play_count)
        for user_id, play_count in ((9, 4), (4, 3), (7, 1))
    ]
    assert everyday.active_users(star).collect() == expected


def test_user_songs_are_sorted_by_user_and_title(star):
    user_songs = [
        f"{row.user_id}{row.title}" for row in everyday.user_songs(star).collect()
    ]
    assert user_songs == ["4A", "4C", "4C", "7B", "9B", "9B", "9C", "9C"]


def test_checks_count_nulls_oversized_strings_and_duplicate_keys(spark, tmp_path):
    events = [
        make_event(),
        make_event(),
        make_event(level="paid", gender="é"),
        make_event(ts=None, lastname=None),
    ]
    catalog = [record(), record(title="é" * 129), record(song_id="S2", title="é" * 128)]
    data_dir = write_datasets(tmp_path, activity_log=events, song_catalog=catalog)
    assert collect_sorted_rows(
        checks.check_required_values(spark, data_dir).where("null_rows > 0")
    ) == [
        ("songplays", "start_time", 4, 1),
        ("users", "last_name", 3, 1),
    ]
    assert collect_sorted_rows(
        checks.check_text_lengths(spark, data_dir).where("too_long_rows > 0")
    ) == [
        ("activity_log", "gender", 1, 1, 2),
        ("song_catalog", "title", 256, 1, 258),
    ]
    duplicate_keys_df = checks.check_primary_keys(spark, data_dir)
    assert collect_sorted_rows(duplicate_keys_df) == [
        ("songs", "S1", 2),
        ("users", "1", 2),
    ]


def test_epoch_second_timestamp_is_repaired_regardless_of_arrival_delay(spark):
    arrival_date = date(2024, 12, 2) + timedelta(120)
    events_df = make_activity_log_df(
        spark,
        *(
            make_event(ts=ts, file_date=arrival_date)
            for ts in (NOON_MS // 1000, NOON_MS, 2**62)
        ),
    )
    repaired_df = find_epoch_second_events(events_df).select(
        "repaired_time", "delay_days"
    )
    assert repaired_df.collect() == [(datetime(2024, 12, 2, 12), 120)]


def test_shared_account_is_detected_across_hour_boundary(spark):
    shared_events = [
        make_event(ts=NOON_MS - MINUTE_MS),
        make_event(ts=NOON_MS + MINUTE_MS, location="Elsewhere"),
    ]
    travel_events = [
        make_event(userid=2),
        make_event(userid=2, ts=NOON_MS + HOUR_MS + 1, location="Elsewhere"),
    ]
    accounts_df = detect_shared_accounts(
        make_activity_log_df(spark, *shared_events, *travel_events)
    )
    assert accounts_df.collect() == [(1, 2, 1, 2 * MINUTE_MS)]


def test_subscription_changes_handle_closed_accounts_and_epoch_second_timestamps(spark):
    next_week_ms = NOON_MS + 7 * DAY_MS
    closure_events = [
        make_event(level="paid", ts=ts) for ts in (NOON_MS, next_week_ms + 1)
    ]
    closure_events.append(
        make_event(level="paid", page="CloseAccount", ts=next_week_ms)
    )
    upgrade_events = [
        make_event(userid=2),
        make_event(userid=2, level="paid", ts=NOON_MS // 1000 + 60),
    ]
    assert collect_sorted_rows(
        compute_weekly_subscription_changes(
            make_activity_log_df(spark, *closure_events, *upgrade_events)
        )
    ) == [
        (date(2024, 12, 2), 1, 1, 0, 0, 2),
        (date(2024, 12, 9), 0, 0, 0, 1, 1),
    ]


def test_volume_check_flags_only_spike_day_and_missing_days(spark):
    days = [date(2024, 10, 1) + timedelta(offset) for offset in range(63)]
    events_df = make_activity_log_df(
        spark, *(make_event(file_date=day) for day in days + [days[28]] * 9)
    )
    flagged_df = check_delivery_volumes(events_df, as_of=date(2024, 12, 4)).where(
        "verdict != 'usual'"
    )
    assert sorted(flagged_df.collect()) == [
        (date(2024, 10, 29), 10, 1.0, "high"),
        (date(2024, 12, 3), 0, 1.0, "missing"),
        (date(2024, 12, 4), 0, 1.0, "missing"),
    ]


def test_song_approval_counts_only_latest_rating(spark):
    rating_change_events = [
        make_event(page="Dislike"),
        make_event(page="Like", ts=NOON_MS + 1),
    ]
    ratings_df = compute_song_approval(
        make_activity_log_df(
            spark, *rating_change_events, make_event(page="Dislike", song="Flop")
        )
    )
    expected = [("Tune", 1, 0, 1.0, 1 / (1 + 1.96**2)), ("Flop", 0, 1, 0.0, 0.0)]
    assert_same_rows(ratings_df.drop("artist"), expected)
