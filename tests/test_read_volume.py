"""Check how many times jobs scan their input. All plays in these tests are synthetic."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from playmart.maintenance.plays import append_delivery
from playmart.maintenance.withdrawal import roll_back_delivery
from playmart.session import materialize, get_shared_folder
from playmart.star import StagedStar
from playmart.warehouse.merging import delete_rows
from playmart.warehouse.schema import SONGPLAYS, STAGING_EVENTS, STAR_TABLES
from tests.records import NOON_MS, make_song_catalog_df, make_event, record
from tests.test_scaling import generate_df

NUM_PLAYS = 20_000


@pytest.fixture
def star(spark):
    """A staged star schema of 200 deliveries, with far more plays than users, timestamps or songs."""
    events_df = generate_df(
        spark,
        NUM_PLAYS,
        make_event(),
        song="string(id % 199)",
        ts=f"{NOON_MS} + id div 100 * 1000",
        sessionid="id",
        file_date="date_add(DATE '2024-12-03', int(id div 100))",
    )
    late_song = record(title="0", song_id="S0", file_date=date(2024, 12, 11))
    other_songs = (record(title=str(n), song_id=f"S{n}") for n in range(1, 199))
    return StagedStar(
        materialize(events_df.coalesce(4)),
        make_song_catalog_df(spark, late_song, *other_songs),
    )


def test_rollback_scans_log_once_and_fact_table_three_times(warehouse, star, rows_read):
    star.stored(warehouse.location, *STAR_TABLES)
    num_rows_read = rows_read(
        lambda: roll_back_delivery(warehouse, star, date(2024, 12, 11))
    )
    remaining_df = star.events.where("file_date != '2024-12-11' AND song != '0'")
    assert warehouse.read(SONGPLAYS).count() == remaining_df.count()
    assert num_rows_read < 5 * NUM_PLAYS


def test_large_delete_scans_three_times_and_leaves_no_scratch_files(
    spark, warehouse, star, rows_read
):
    warehouse.append(STAGING_EVENTS, star.events)
    paths_before = set(Path(get_shared_folder(spark)).iterdir())
    sessions_df = spark.range(100).toDF("sessionid")
    num_rows_read = rows_read(
        lambda: delete_rows(warehouse, STAGING_EVENTS, sessions_df)
    )
    assert warehouse.read(STAGING_EVENTS).count() == NUM_PLAYS - 100
    assert (
        num_rows_read < 3.5 * NUM_PLAYS
        and set(Path(get_shared_folder(spark)).iterdir()) == paths_before
    )


def test_append_scans_delivery_twice(warehouse, star, rows_read):
    events_df = star.events.withColumn(
        "page", F.expr("IF(sessionid % 100 = 0, page, 'Home')")
    )
    with_duplicate_df = materialize(events_df.union(events_df.where("sessionid = 0")))
    num_rows_read = rows_read(
        lambda: append_delivery(warehouse, with_duplicate_df, star.catalog, 1)
    )
    assert warehouse.read(SONGPLAYS).count() == NUM_PLAYS / 100
    assert num_rows_read < 2.5 * NUM_PLAYS
