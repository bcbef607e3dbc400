"""Test incremental jobs for late-arriving data, idempotency and crash recovery."""

from datetime import date, datetime
from itertools import pairwise

import pytest

from playmart.functions.clock import DAY_MS, HOUR_MS
from playmart.maintenance import daily_plays, dimensions, erasure, levels, plays
from playmart.maintenance.withdrawal import roll_back_delivery
from playmart.plans.nightly import MAINTAINED_TABLES, apply_deliveries
from playmart.plans.reset import reset
from playmart.reports.everyday import union_all_reports
from playmart.star import StagedStar, StoredStar
from playmart.warehouse import Warehouse
from playmart.warehouse.schema import (
    SONGPLAYS,
    STAGING_EVENTS,
    STAR_TABLES,
    TIME,
    USERS,
)
from tests.comparing import collect_sorted_rows
from tests.records import (
    NOON_MS,
    make_song_catalog_df,
    make_event,
    make_inferred_df,
    make_activity_log_df,
    iso_to_millis,
    record,
)


def test_delivery_is_appended_exactly_once_despite_resends_and_crash(
    spark, warehouse, crash_at
):
    catalog_df = make_song_catalog_df(spark, record())
    plays.append_delivery(
        warehouse,
        make_activity_log_df(spark, make_event(), make_event()),
        catalog_df,
        1,
    )
    (first_play,) = warehouse.read(plays.DELIVERED_PLAYS).collect()

    second_delivery_df = make_activity_log_df(
        spark,
        make_event(file_date=date(2025, 1, 5)),
        make_event(status=None),
        make_event(ts=None),
    )
    crash_at(plays.LOADED_PLAYS.name)
    with pytest.raises(OSError, match="staged crash"):
        plays.append_delivery(warehouse, second_delivery_df, catalog_df, 2)
    for load_no in (2, 3):
        plays.append_delivery(warehouse, second_delivery_df, catalog_df, load_no)

    stored_plays = (
        warehouse.read(plays.DELIVERED_PLAYS).orderBy("songplay_id").collect()
    )
    assert [row.load_no for row in stored_plays] == [1, 2] and stored_plays[
        0
    ] == first_play
    assert warehouse.read(SONGPLAYS.quarantine).count() == 1


def test_empty_and_duplicate_only_deliveries_add_no_rows(spark, warehouse):
    catalog_df = make_song_catalog_df(spark, record(), record(), record(title=None))
    # Synthetic plays with a null in an optional column, a required column or the join key.
    events_with_nulls = [
        make_event(level=None),
        make_event(userid=None),
        make_event(ts=None),
        make_event(song=None),
    ]
    for load_no, events in enumerate(
        [
            [],
            events_with_nulls * 2,
            [],
            events_with_nulls,
            [*events_with_nulls, make_event()],
        ],
        start=1,
    ):
        plays.append_delivery(
            warehouse, make_activity_log_df(spark, *events), catalog_df, load_no
        )
    stored_df = warehouse.read(plays.DELIVERED_PLAYS).select("load_no", "level")
    assert collect_sorted_rows(stored_df) == [(2, None)] * 2 + [(5, "free")] * 2
    assert warehouse.read(SONGPLAYS.quarantine).count() == 4
    assert warehouse.read(plays.LOADED_PLAYS).count() == 5


def test_unmatched_plays_stay_pending_until_song_arrives(spark, warehouse):
    events_df = make_activity_log_df(
        spark, make_event(), make_event(song="Late"), make_event(song="Never")
    )
    catalog_df = make_song_catalog_df(
        spark, record(), record(title="Late", file_date=date(2024, 12, 5))
    )
    plays.store_unmatched_plays(warehouse, events_df, catalog_df)
    plays.recover_pending_plays(warehouse, catalog_df, "first")
    assert collect_sorted_rows(
        warehouse.read(plays.RECOVERED_PLAYS).select("days_waited")
    ) == [(3,)]
    assert collect_sorted_rows(warehouse.read(plays.PENDING_PLAYS).select("title")) == [
        ("Never",)
    ]


def test_late_event_does_not_overwrite_newer_user_record(spark, warehouse, crash_at):
    def read_current_users():
        users_df = warehouse.read(dimensions.CURRENT_USERS)
        return collect_sorted_rows(users_df.select("level", "first_ts", "last_ts"))

    dimensions.merge_users(
        warehouse, make_activity_log_df(spark, make_event(level="paid")), 1
    )
    late_events_df = make_activity_log_df(
        spark, make_event(level="free", ts=NOON_MS - 1)
    )
    crash_at(dimensions.CURRENT_USERS.name)
    with pytest.raises(OSError, match="staged crash"):
        dimensions.merge_users(warehouse, late_events_df, 2)
    assert read_current_users() == [("paid", NOON_MS, NOON_MS)]
    dimensions.merge_users(warehouse, late_events_df, 2)
    assert read_current_users() == [("paid", NOON_MS - 1, NOON_MS)]


def test_song_upsert_is_idempotent(spark, warehouse):
    corrected_record = record(year=1990, file_date=date(2024, 12, 9))
    outcomes = [
        dimensions.merge_songs(warehouse, make_song_catalog_df(spark, row))
        .select("year", "action")
        .first()
        for row in (record(), corrected_record, corrected_record)
    ]
    assert outcomes == [(1995, "inserted"), (1990, "updated"), (1990, "unchanged")]


def test_time_dimension_skips_existing_seconds(spark, warehouse):
    events_df = make_activity_log_df(spark, make_event(), make_event(ts=NOON_MS + 999))
    assert [
        dimensions.extend_time_dimension(warehouse, events_df).count() for _ in range(2)
    ] == [1, 0]
    assert warehouse.read(TIME).count() == 1


def test_late_event_splits_existing_validity_interval(spark, warehouse):
    levels.update_level_history(
        warehouse,
        make_activity_log_df(spark, make_event(), make_event(ts=NOON_MS + 2 * HOUR_MS)),
        1,
    )
    levels.update_level_history(
        warehouse,
        make_activity_log_df(spark, make_event(ts=NOON_MS + HOUR_MS, level="paid")),
        2,
    )
    noon, one_pm, two_pm = (datetime(2024, 12, 2, hour) for hour in (12, 13, 14))
    assert collect_sorted_rows(warehouse.read(levels.LEVEL_HISTORY)) == [
        (1, 1, "free", noon, one_pm, False),
        (1, 2, "paid", one_pm, two_pm, False),
        (1, 3, "free", two_pm, None, True),
    ]


def test_refresh_rewrites_only_affected_partitions_and_is_idempotent(spark, warehouse):
    daily_plays.refresh_days(
        warehouse,
        make_activity_log_df(spark, make_event(), make_event(ts=NOON_MS + DAY_MS)),
        1,
    )
    unaffected_folders = warehouse.folders(daily_plays.DAILY_PLAYS, ["2024-12-03"])
    for _ in range(2):
        daily_plays.refresh_days(
            warehouse,
            make_activity_log_df(spark, make_event(), make_event(userid=2)),
            2,
        )
    assert (
        unaffected_folders
        and warehouse.folders(daily_plays.DAILY_PLAYS, ["2024-12-03"])
        == unaffected_folders
    )
    assert collect_sorted_rows(warehouse.read(daily_plays.DAILY_PLAYS)) == [
        (date(2024, 12, 2), 3, 2),
        (date(2024, 12, 3), 1, 1),
    ]


def test_refresh_preserves_extreme_dates(spark, warehouse):
    days = [date(1, 1, 9), date(1582, 10, 10), date(9999, 12, 31)]
    events_df = make_activity_log_df(
        spark,
        *(make_event(ts=iso_to_millis(day.isoformat())) for day in days),
        make_event(ts=2**62),
    )
    daily_plays.refresh_days(warehouse, events_df, 1)
    assert collect_sorted_rows(warehouse.read(daily_plays.DAILY_PLAYS)) == [
        (day, 1, 1) for day in days
    ]


def test_erasure_purges_user_from_data_files(spark, warehouse, crash_at):
    events_df = make_activity_log_df(
        spark,
        make_event(),
        make_event(userid=2),
        make_event(userid=2, page="CloseAccount"),
    )
    star = StagedStar(events_df, make_song_catalog_df(spark, record()))
    warehouse.append_all(
        (STAGING_EVENTS, events_df),
        (SONGPLAYS, star.read(SONGPLAYS)),
        (USERS, star.read(USERS)),
    )
    retained_plays = collect_sorted_rows(warehouse.read(SONGPLAYS).where("user_id = 1"))

    crash_at(USERS.name)
    with pytest.raises(OSError, match="staged crash"):
        erasure.erase_users(warehouse, erasure.find_closed_accounts(events_df))
    assert erasure.erase_users(warehouse, erasure.find_closed_accounts(events_df)) == []

    assert collect_sorted_rows(warehouse.read(erasure.ERASURES)) == [(2, 1, 1)]
    assert collect_sorted_rows(warehouse.read(SONGPLAYS)) == retained_plays
    reader = spark.read.schema("user_id bigint, userid bigint").option(
        "recursiveFileLookup", True
    )
    folders = [
        f"{warehouse.location}/{table.name}"
        for table in (STAGING_EVENTS, SONGPLAYS, USERS)
    ]
    on_disk_ids_df = reader.parquet(*folders).selectExpr("coalesce(user_id, userid)")
    assert collect_sorted_rows(on_disk_ids_df) == [(1,)] * 3


def test_interrupted_nightly_run_completes_on_retry(spark, warehouse, crash_at):
    monday = date(2024, 12, 2)
    tuesday = date(2024, 12, 3)
    events_df = make_activity_log_df(
        spark,
        make_event(),
        make_event(file_date=tuesday),
        make_event(userid=2, file_date=tuesday),
    )
    catalog_df = make_song_catalog_df(spark, record(file_date=tuesday))
    apply_deliveries(warehouse, events_df, catalog_df, None, monday)
    assert warehouse.read(SONGPLAYS).isEmpty()

    crash_at(plays.PENDING_PLAYS.name)
    with pytest.raises(OSError, match="staged crash"):
        apply_deliveries(warehouse, events_df, catalog_df, monday, tuesday)
    apply_deliveries(warehouse, events_df, catalog_df, monday, tuesday)
    row_counts = [warehouse.read(table).count() for table in MAINTAINED_TABLES]
    assert row_counts == [2, 0, 2, 1, 1, 2, 1, 2, 1, 1]


def test_nightly_run_without_deliveries_is_noop(spark, warehouse):
    events_df = make_activity_log_df(spark, make_event(), make_event(song="Unknown"))
    catalog_df = make_song_catalog_df(spark, record())
    apply_deliveries(warehouse, events_df, catalog_df, None, date(2024, 12, 2))
    rows_before = [
        collect_sorted_rows(warehouse.read(table)) for table in MAINTAINED_TABLES
    ]
    apply_deliveries(
        warehouse, events_df, catalog_df, date(2024, 12, 2), date(2024, 12, 3)
    )
    assert (
        all(rows_before)
        and [collect_sorted_rows(warehouse.read(t)) for t in MAINTAINED_TABLES]
        == rows_before
    )


def test_erasure_applies_to_nightly_tables(spark, warehouse):
    events_df = make_activity_log_df(
        spark, make_event(), make_event(song="Unknown"), make_event(page="CloseAccount")
    )
    apply_deliveries(
        warehouse,
        events_df,
        make_song_catalog_df(spark, record()),
        None,
        date(2024, 12, 2),
    )
    pii_tables = [
        table for table in warehouse.tables().values() if "user_id" in table.columns
    ]
    erasure.erase_users(warehouse, erasure.find_closed_accounts(events_df))
    late_events_df = make_activity_log_df(
        spark, make_event(ts=NOON_MS + 1, file_date=date(2024, 12, 3))
    )
    reopened_warehouse = Warehouse(spark, warehouse.location)
    apply_deliveries(
        reopened_warehouse,
        late_events_df,
        make_song_catalog_df(spark, record()),
        None,
        date(2024, 12, 3),
    )
    assert len(pii_tables) == 10 and all(
        warehouse.read(table).isEmpty() for table in pii_tables
    )


def test_erasure_rewrites_only_affected_folders(spark, warehouse):
    for user_id in (1, 2, 3):
        warehouse.append(
            STAGING_EVENTS,
            make_activity_log_df(
                spark, make_event(userid=user_id), make_event(userid=None)
            ),
        )
    first_folder, *other_folders = warehouse.folders(STAGING_EVENTS)
    for user_id in (2, 3):
        erasure.erase_users(warehouse, make_inferred_df(spark, "user_id", [(user_id,)]))
    assert set(warehouse.folders(STAGING_EVENTS)) & {first_folder, *other_folders} == {
        first_folder
    }
    assert (
        collect_sorted_rows(warehouse.read(STAGING_EVENTS).select("userid"))
        == [(1,)] + [(None,)] * 3
    )
    assert collect_sorted_rows(warehouse.read(erasure.ERASURES)) == [
        (2, 0, 0),
        (3, 0, 0),
    ]


def test_nightly_fact_table_is_independent_of_batch_boundaries(spark, tmp_path):
    days = [date(2024, 12, day) for day in (2, 3, 4)]
    events_df = make_activity_log_df(
        spark,
        make_event(),
        make_event(file_date=days[2]),
        make_event(userid=2, file_date=days[2]),
    )
    catalog_df = make_song_catalog_df(
        spark, record(file_date=days[1]), record(song_id="S2", file_date=days[2])
    )
    for run_dates in (days[2:], days[::2], days):
        warehouse = Warehouse(spark, str(tmp_path / str(len(run_dates))), buckets=2)
        for previous_run_date, run_date in pairwise([None, *run_dates]):
            apply_deliveries(
                warehouse, events_df, catalog_df, previous_run_date, run_date
            )
        fact_df = warehouse.read(plays.RECOVERED_PLAYS).select(
            "user_id", "song_id", "days_waited"
        )
        assert collect_sorted_rows(fact_df) == [
            (1, "S1", 1),
            (2, "S1", None),
            (2, "S2", None),
        ]
    totals_df = (
        union_all_reports(StoredStar(warehouse))
        .groupBy("report")
        .agg({"play_count": "sum"})
    )
    expected_totals = {
        "top_songs": 3,
        "daily_plays": 3,
        "active_users": 3,
        "user_songs": None,
    }
    assert dict(totals_df.collect()) == expected_totals


def test_nightly_run_reloads_after_reset(spark, warehouse):
    events_df = make_activity_log_df(spark, make_event(), make_event(song="Unknown"))
    catalog_df = make_song_catalog_df(spark, record())
    for _ in range(2):
        reset(warehouse)
        apply_deliveries(warehouse, events_df, catalog_df, None, date(2024, 12, 2))
        assert [
            warehouse.read(t).count() for t in (SONGPLAYS, plays.PENDING_PLAYS)
        ] == [1, 1]


def test_level_history_update_reads_only_affected_week_partitions(spark, warehouse):
    weekly_events_df = make_activity_log_df(
        spark, *(make_event(ts=NOON_MS + week * 7 * DAY_MS) for week in range(3))
    )
    levels.update_level_history(warehouse, weekly_events_df, 1)
    for folder in warehouse.folders(
        levels.LEVEL_OBSERVATIONS, ["2024-12-09", "2024-12-16"]
    ):
        warehouse.files.remove(folder)
    for _ in range(2):
        late_events_df = make_activity_log_df(
            spark, make_event(ts=NOON_MS + DAY_MS, level="paid")
        )
        levels.update_level_history(warehouse, late_events_df, 2)
    history_df = warehouse.read(levels.LEVEL_HISTORY).selectExpr(
        "version", "level", "day(valid_from)"
    )
    assert collect_sorted_rows(history_df) == [
        (1, "free", 2),
        (2, "paid", 3),
        (3, "free", 9),
    ]
    assert warehouse.read(levels.LEVEL_OBSERVATIONS, ["2024-12-02"]).count() == 2


def test_rollback_keeps_rows_also_derived_from_other_deliveries(spark, warehouse):
    monday = date(2024, 12, 2)
    tuesday = date(2024, 12, 3)
    bad_events = [
        make_event(file_date=tuesday),
        make_event(userid=2, gender=None, file_date=tuesday),
    ]
    catalog_df = make_song_catalog_df(
        spark, record(), record(song_id="S2", file_date=tuesday)
    )
    star = StagedStar(
        make_activity_log_df(spark, make_event(), *bad_events), catalog_df
    )
    star.stored(warehouse.location, *STAR_TABLES)
    plays_before = collect_sorted_rows(warehouse.read(SONGPLAYS))
    for _ in range(2):
        roll_back_delivery(warehouse, star, tuesday)
        assert [warehouse.read(table).count() for table in STAR_TABLES] == [
            1,
            1,
            1,
            1,
            1,
        ]
    assert (
        len(plays_before) == 6
        and collect_sorted_rows(warehouse.read(SONGPLAYS))[0] in plays_before
    )
    roll_back_delivery(warehouse, star, monday)
    assert [warehouse.read(table).count() for table in STAR_TABLES] == [0, 0, 1, 1, 0]


def test_rollback_matches_full_load_of_remaining_deliveries(spark, warehouse):
    rollback_date = date(2024, 12, 11)
    # Synthetic data: nulls, duplicates, edge-case timestamps and one song id with two titles.
    sparse_play = {
        "userid": 2,
        "level": None,
        "gender": None,
        "location": None,
        "song": "No id",
    }
    edge_cases = [
        {"userid": None},
        {"ts": None},
        {"song": None},
        {"ts": 2**62},
        {"firstname": None},
    ]
    bad_plays = [
        {},
        {},
        sparse_play,
        {"ts": -999},
        {"ts": -1000},
        {"userid": 4, "ts": NOON_MS + 9000},
        *edge_cases,
    ]
    renamed_song_plays = [
        {"userid": 3, "song": title, "ts": NOON_MS + 5000} for title in ("Old", "New")
    ]
    retained_plays = [
        {"ts": NOON_MS + 1},
        {"ts": NOON_MS + 1},
        sparse_play,
        {"ts": 999},
        *renamed_song_plays,
        *edge_cases,
    ]
    page_view = {"userid": 4, "ts": NOON_MS + 9500, "page": "Home"}
    retained_songs = [record(), record(), record(title="New", song_id="S2")]
    retained_songs.append(record(title="No id", song_id=None, artist_id=None))
    bad_songs = [
        record(title="Old", song_id="S2"),
        retained_songs[-1],
        record(title=None, artist_id="A2"),
    ]
    expected_star = StagedStar(
        make_activity_log_df(
            spark, *(make_event(**fields) for fields in (*retained_plays, page_view))
        ),
        make_song_catalog_df(spark, *retained_songs),
    )
    star = StagedStar(
        expected_star.events.union(
            make_activity_log_df(
                spark,
                *(
                    make_event(**fields, file_date=rollback_date)
                    for fields in bad_plays
                ),
            )
        ),
        expected_star.catalog.union(
            make_song_catalog_df(
                spark, *(row | {"file_date": rollback_date} for row in bad_songs)
            )
        ),
    )
    star.stored(warehouse.location, *STAR_TABLES)
    plays_before = set(collect_sorted_rows(warehouse.read(SONGPLAYS)))
    roll_back_delivery(warehouse, star, rollback_date)
    for table in STAR_TABLES:
        stored_df = warehouse.read(table).select(*table.given_columns)
        assert collect_sorted_rows(stored_df) == collect_sorted_rows(
            table.conform(expected_star.read(table))
        )
    assert set(collect_sorted_rows(warehouse.read(SONGPLAYS))) < plays_before

    folders = [warehouse.folders(table) for table in STAR_TABLES]
    for noop_date in (rollback_date, date(2030, 1, 1)):
        roll_back_delivery(warehouse, star, noop_date)
        assert [warehouse.folders(table) for table in STAR_TABLES] == folders


def test_rollback_rewrites_only_affected_folders_and_does_not_reuse_ids(
    spark, warehouse
):
    rollback_date = date(2024, 12, 11)
    catalog_df = make_song_catalog_df(spark, record())
    good_df = make_activity_log_df(spark, make_event())
    bad_df = make_activity_log_df(spark, make_event(userid=2, file_date=rollback_date))
    for events_df in (good_df, bad_df):
        warehouse.append(SONGPLAYS, StagedStar(events_df, catalog_df).read(SONGPLAYS))
    first_folder, second_folder = warehouse.folders(SONGPLAYS)
    min_id, max_id = sorted(
        row.songplay_id for row in warehouse.read(SONGPLAYS).collect()
    )
    roll_back_delivery(
        warehouse, StagedStar(good_df.union(bad_df), catalog_df), rollback_date
    )
    assert set(warehouse.folders(SONGPLAYS)) & {first_folder, second_folder} == {
        first_folder
    }
    warehouse.append(SONGPLAYS, StagedStar(good_df, catalog_df).read(SONGPLAYS))
    retained_id, new_id = sorted(
        row.songplay_id for row in warehouse.read(SONGPLAYS).collect()
    )
    assert retained_id == min_id and new_id > max_id
