"""Check idempotency: rerunning a job on a persistent warehouse changes neither results nor tables."""

from pathlib import Path

import pytest

from playmart.maintenance.queries import erase_closed_accounts
from playmart.star import StagedStar, export, queries
from playmart.warehouse.schema import SONGPLAYS
from tests.comparing import collect_sorted_rows
from tests.records import (
    make_song_catalog_df,
    make_event,
    make_activity_log_df,
    iso_to_millis,
    record,
    write_datasets,
)

NEW_YEARS_EVE_MS = iso_to_millis("2024-12-31")

# (job, column of its single result row, expected value)
QUERY_CASES = [
    (queries.songs_in_year_range, "play_count", 2),
    (queries.artists_in_name_range, "song_count", 1),
    (queries.plays_in_time_range, "user_id", 2),
    (queries.colocated_song_totals, "play_count", 2),
    (queries.export_monthly_folders, "row_count", 2),
    (erase_closed_accounts, "plays_deleted", 1),
]


@pytest.mark.parametrize("job, column, value", QUERY_CASES)
def test_job_is_idempotent(spark, warehouse, tmp_path, job, column, value):
    events = [
        make_event(),
        make_event(userid=2, ts=NEW_YEARS_EVE_MS),
        make_event(page="CloseAccount"),
    ]
    data_dir = write_datasets(
        tmp_path / "data",
        activity_log=[row | {"artist": "Echo"} for row in events],
        song_catalog=[record(artist_name="Echo")],
    )
    snapshots = []
    for _ in range(2):
        assert collect_sorted_rows(
            job(spark, data_dir, warehouse.location).select(column)
        ) == [(value,)]
        snapshots.append(
            [
                collect_sorted_rows(warehouse.read(table))
                for table in warehouse.tables().values()
            ]
        )
    assert snapshots[0] == snapshots[1]


def test_later_run_completes_export_without_deleting_partitions(
    spark, tmp_path, monkeypatch
):
    export_dir = str(tmp_path / "export")

    def export_and_read_months(*timestamps):
        events_df = make_activity_log_df(
            spark, *(make_event(ts=ts) for ts in timestamps)
        )
        fact_df = StagedStar(events_df, make_song_catalog_df(spark, record())).read(
            SONGPLAYS
        )
        export.export_by_month(fact_df, export_dir)
        return sorted(row.month for row in spark.read.parquet(export_dir).collect())

    january_ms = iso_to_millis("2025-01-05")
    assert export_and_read_months(iso_to_millis("2024-11-05"), NEW_YEARS_EVE_MS) == [
        11,
        12,
    ]
    assert export_and_read_months(NEW_YEARS_EVE_MS) == [12]

    monkeypatch.setattr(export, "_own_exports", set())
    assert export_and_read_months(NEW_YEARS_EVE_MS, NEW_YEARS_EVE_MS, january_ms) == [
        1,
        12,
        12,
    ]
    with pytest.raises(FileExistsError, match="remove .*/year=2024/month=12$"):
        export_and_read_months(NEW_YEARS_EVE_MS, january_ms)
    assert Path(export_dir, "year=2024", "month=12").is_dir()
