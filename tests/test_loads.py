"""Test warehouse resets, loads and the CLI. The corrupt records are synthetic."""

import json
from dataclasses import replace
from pathlib import Path

import pytest

from playmart.cli import REPORTS, main
from playmart.jobs import JOBS
from playmart.maintenance.erasure import erase_users
from playmart.plans.census import count_rows_by_table, describe_tables, stored_rows
from playmart.plans.increments import load_incremental_delivery
from playmart.plans.load import LoadJob, resize_buckets
from playmart.plans.queries import run_warehouse_load
from playmart.plans.reset import reset
from playmart.plans.staging import (
    FILE_LOADS,
    LOAD_REJECTS,
    LoadError,
    stage_valid_files,
)
from playmart.plans.strict import insert_until_failure
from playmart.sources.records import decode_events
from playmart.star import StagedStar, StoredStar
from playmart.warehouse import Table, Warehouse
from playmart.warehouse.schema import (
    ALL_TABLES,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAR_TABLES,
    USERS,
)
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.records import (
    FIELD_MAP,
    NOON_MS,
    make_song_catalog_df,
    make_dataset_df,
    make_delivery,
    make_event,
    make_line_rows,
    log_line,
    make_activity_log_df,
    record,
    song_body,
)

LOG_LINES = [
    log_line(),
    log_line(ts=NOON_MS + 1000, level="paid"),
    log_line(userid=""),
    '{"cut',
    "",
]
SONG_BODIES = [song_body(), song_body(song_id="S2"), song_body(year="unknown")]
EXPECTED_ROW_COUNTS = [3, 2, 4, 2, 2, 1, 2]


def get_row_counts(warehouse):
    counts = dict(count_rows_by_table(rows=stored_rows(warehouse)).collect())
    return [counts[table.name] for table in ALL_TABLES]


def test_reset_truncates_only_its_own_tables(spark, warehouse):
    other_table = Table("other", {"id": "bigint"})
    warehouse.append_all(
        (other_table, spark.range(3)),
        (STAGING_EVENTS, make_activity_log_df(spark, make_event())),
    )
    reset(warehouse)
    reset(warehouse)
    descriptions = {
        row.table_name: row[1:] for row in describe_tables(warehouse).collect()
    }
    assert descriptions.pop("other") == (3, "", "", "even", "", "id")
    assert descriptions["songs"][1:5] == (
        "song_id",
        "title,artist_id",
        "key(song_id)",
        "year",
    )
    assert {name: row[0] for name, row in descriptions.items()} == {
        t.name: 0 for t in ALL_TABLES
    }


@pytest.mark.parametrize("stop", ["staging_events", "songplays", "artists"])
def test_resumed_load_writes_each_table_exactly_once(spark, warehouse, crash_at, stop):
    reset(warehouse)
    delivery = make_delivery(spark, LOG_LINES, SONG_BODIES)
    crash_at(stop)
    with pytest.raises(OSError, match="staged crash"):
        LoadJob(warehouse, delivery, "monday").run()
    num_loaded = [table.name for table in ALL_TABLES].index(stop)
    assert get_row_counts(warehouse) == EXPECTED_ROW_COUNTS[:num_loaded] + [0] * (
        7 - num_loaded
    )
    committed_folders = [warehouse.folders(table) for table in ALL_TABLES[:num_loaded]]

    resumed_job = LoadJob(Warehouse(spark, warehouse.location), delivery, "monday")
    assert resumed_job.run() == list(ALL_TABLES[num_loaded:])
    assert resumed_job.run() == []
    assert get_row_counts(warehouse) == EXPECTED_ROW_COUNTS
    assert list(resumed_job.attempts().values()) == [1] * num_loaded + [2] * (
        7 - num_loaded
    )
    assert [
        warehouse.folders(table) for table in ALL_TABLES[:num_loaded]
    ] == committed_folders
    assert warehouse.read(LOAD_REJECTS).count() == 2
    assert warehouse.read(SONGPLAYS.quarantine).count() == 2


def test_strict_load_reports_first_malformed_line(spark, warehouse):
    reset(warehouse)
    with pytest.raises(LoadError, match="log_data/a.json, line 4: malformed"):
        LoadJob(
            warehouse, make_delivery(spark, LOG_LINES, SONG_BODIES[:1]), strict=True
        ).run()
    assert get_row_counts(warehouse) == [0] * 7
    assert not warehouse.unused_folders(STAGING_EVENTS)


def test_strict_load_keeps_tables_loaded_before_not_null_violation(spark, warehouse):
    reset(warehouse)
    delivery = make_delivery(spark, [log_line(lastname=None), ""], SONG_BODIES[:1])
    with pytest.raises(LoadError, match="users was not loaded"):
        LoadJob(warehouse, delivery, strict=True).run()
    assert get_row_counts(warehouse) == [1, 1, 1, 0, 0, 0, 0]


def test_strict_inserts_skip_remaining_tables_after_failure(spark, warehouse):
    reset(warehouse)
    catalog_df = make_song_catalog_df(
        spark, record(), record(song_id="S2", title=None, artist_id=None)
    )
    star = StagedStar(make_activity_log_df(spark, make_event()), catalog_df)
    assert insert_until_failure(warehouse, star).collect() == [
        ("songplays", 1, 0, "loaded", 1),
        ("users", 1, 0, "loaded", 1),
        ("songs", 2, 1, "failed", 0),
        ("artists", 1, 0, "skipped", 0),
        ("time", 1, 0, "skipped", 0),
    ]


def test_one_malformed_line_rejects_entire_file(spark, warehouse):
    lines = make_line_rows(LOG_LINES, "bad.json") + make_line_rows(
        [log_line(userid=5), ""], "good.json"
    )
    decoded_df = decode_events(make_dataset_df(spark, "log_lines", lines), FIELD_MAP)
    stage_valid_files(warehouse, STAGING_EVENTS, decoded_df)
    assert collect_sorted_rows(warehouse.read(STAGING_EVENTS).select("userid")) == [
        (5,)
    ]
    assert collect_sorted_rows(warehouse.read(FILE_LOADS)) == [
        ("bad.json", 4, 1, 4, "failed", 0),
        ("good.json", 1, 0, None, "loaded", 1),
    ]


@pytest.fixture(scope="module")
def both_stars(spark, sample_dir):
    staged_star = StagedStar.from_folder(spark, sample_dir)
    warehouse = Warehouse.open(spark)
    warehouse.append_all(*((table, staged_star.read(table)) for table in STAR_TABLES))
    return staged_star, StoredStar(warehouse)


@pytest.mark.parametrize("name", REPORTS)
def test_reports_match_between_stored_and_staged_star(both_stars, name):
    staged_star, stored_star = both_stars
    assert_same_rows(REPORTS[name](stored_star), REPORTS[name](staged_star).collect())


def test_cli_end_to_end_from_json_to_report(spark, tmp_path, capsys):
    files = {f"songs/A/{i}.json": body for i, body in enumerate(SONG_BODIES)}
    files["logs/2024/12/a.json"] = "\n".join(
        [*LOG_LINES, log_line(page="CloseAccount")]
    )
    files["map.json"] = json.dumps(FIELD_MAP)
    for path, text in files.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text(text)
    input_paths = {"logs": "logs", "songs": "songs", "field-map": "map.json"}
    (tmp_path / "args").write_text(
        "".join(f"--{k}={tmp_path / v}\n" for k, v in input_paths.items())
    )

    def run_cli(*args):
        return main([*args, "--warehouse", str(tmp_path / "warehouse")])

    assert run_cli("tables") == 1
    assert run_cli("reset") == 0
    assert run_cli("load", f"@{tmp_path}/args", "--strict") == 1
    assert run_cli("load", f"@{tmp_path}/args") == 0
    assert run_cli("report", "top-songs", "--output", str(tmp_path / "top")) == 0
    assert spark.read.parquet(str(tmp_path / "top")).collect() == [("Tune", 4)]

    capsys.readouterr()
    assert run_cli("erase") == 0
    assert "/songplays/batch=" in capsys.readouterr().out
    assert run_cli("sql", "SELECT count(*) || ' plays' FROM songplays") == 0
    assert "|0 plays" in capsys.readouterr().out

    assert run_cli("reset") == 0
    assert [run_cli("add", f"@{tmp_path}/args") for _ in range(2)] == [0, 0]
    assert get_row_counts(Warehouse(spark, str(tmp_path / "warehouse"))) == [
        4,
        2,
        0,
        0,
        2,
        1,
        1,
    ]


def test_staging_ingests_each_new_log_file_once(spark, warehouse, tmp_path):
    (tmp_path / "map.json").write_text(json.dumps(FIELD_MAP))
    input_args = [
        "--logs",
        str(tmp_path / "logs"),
        "--field-map",
        str(tmp_path / "map.json"),
    ]
    for month in ("11", "12"):
        (tmp_path / "logs" / month).mkdir(parents=True)
        (tmp_path / "logs" / month / "a.json").write_text("\n".join(LOG_LINES))
        assert main(["stage", "--warehouse", warehouse.location, *input_args]) == 0
    assert (
        main(["compact", "--warehouse", warehouse.location, "--max-writes", "1"]) == 0
    )
    assert len(warehouse.folders(STAGING_EVENTS)) == 1
    assert warehouse.read(STAGING_EVENTS).count() == 6
    assert collect_sorted_rows(warehouse.read(LOAD_REJECTS).select("line_no")) == [
        (4,),
        (4,),
    ]

    reset(warehouse)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    assert main(["stage", "--warehouse", warehouse.location, *input_args]) == 0
    assert warehouse.read(STAGING_EVENTS).count() == 6
    assert set(checkpoint_dir.glob("playmart-*")) <= existing_paths


def test_repeated_reset_and_load_produces_same_report(spark, warehouse):
    for _ in range(2):
        reset(warehouse)
        report_df = run_warehouse_load(
            spark, make_delivery(spark, LOG_LINES, SONG_BODIES), warehouse.location
        )
        rows = report_df.orderBy("load_order").collect()
        assert [row.stored_rows for row in rows] == EXPECTED_ROW_COUNTS
        assert [row.rejected_rows for row in rows] == [1, 1, 2, 0, 0, 0, 0]


def test_full_reload_excludes_erased_user_from_star_tables(spark, warehouse):
    delivery = make_delivery(spark, [log_line(), log_line(userid=2)], SONG_BODIES[:1])
    reset(warehouse)
    LoadJob(warehouse, delivery).run()
    erase_users(warehouse, spark.sql("SELECT 2L AS user_id"))

    reopened_warehouse = Warehouse(spark, warehouse.location)
    reset(reopened_warehouse)
    LoadJob(reopened_warehouse, delivery).run()
    for table in (SONGPLAYS, USERS):
        assert collect_sorted_rows(
            reopened_warehouse.read(table).select("user_id")
        ) == [(1,)]


def test_incremental_loads_match_full_load_after_crash(spark, warehouse, crash_at):
    load_incremental_delivery(
        warehouse, make_delivery(spark, LOG_LINES[:1], SONG_BODIES[:1])
    )
    (first_play,) = warehouse.read(SONGPLAYS).collect()
    lines = make_line_rows(LOG_LINES[:1]) + make_line_rows(
        LOG_LINES[1:], "log_data/b.json"
    )
    full_delivery = replace(
        make_delivery(spark, [], SONG_BODIES),
        log_lines=lambda: make_dataset_df(spark, "log_lines", lines),
    )
    crash_at(USERS.name)
    with pytest.raises(OSError, match="staged crash"):
        load_incremental_delivery(warehouse, full_delivery)
    with pytest.raises(LoadError, match="still needs log_data/b.json"):
        load_incremental_delivery(warehouse, make_delivery(spark, [], SONG_BODIES))
    load_incremental_delivery(warehouse, full_delivery)
    assert (
        get_row_counts(warehouse) == EXPECTED_ROW_COUNTS
        and first_play in warehouse.read(SONGPLAYS).collect()
    )
    assert collect_sorted_rows(warehouse.read(LOAD_REJECTS).select("source")) == [
        ("events",),
        ("songs",),
    ]


def test_bucket_count_depends_on_initial_load_size_not_session_config(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    reset(warehouse)
    assert warehouse.buckets(SONGPLAYS) == 8
    warehouse.append(STAGING_EVENTS, make_activity_log_df(spark, make_event()))
    resize_buckets(warehouse, bucket_bytes=warehouse.size(STAGING_EVENTS) // 100)
    assert warehouse.buckets(SONGPLAYS) == warehouse.buckets(SONGS) == 128


def test_cli_lists_jobs_and_runs_them_by_name(spark, odd_dir, tmp_path, capsys):
    assert main(["jobs"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(JOBS)
    assert (
        main(["job", "build_users", "--data", odd_dir, "--warehouse", str(tmp_path)])
        == 0
    )
    assert set(Warehouse(spark, str(tmp_path)).tables()) == {
        "users",
        "users_quarantine",
    }
    assert (
        main(
            [
                "job",
                "run_warehouse_load",
                "--data",
                odd_dir,
                "--warehouse",
                str(tmp_path),
            ]
        )
        == 1
    )
    assert not Warehouse(spark, str(tmp_path)).read(USERS).isEmpty()
