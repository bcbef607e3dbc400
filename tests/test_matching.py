"""Test matching each play to one song, for normal and skewed titles. All plays are synthetic."""

import pytest
from pyspark.sql import functions as F

from playmart.matching import songs
from playmart.matching.duckdb_sql import BEST_SONG_MATCH_SQL
from playmart.matching.queries import match_plays_to_one_song
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.records import (
    make_song_catalog_df,
    make_event,
    make_activity_log_df,
    record,
    write_datasets,
)
from tests.test_scaling import generate_df


def test_shuffle_volume_is_bounded_for_unskewed_titles(spark, shuffled):
    events_df = generate_df(spark, 2000, make_event(), song="string(id)")
    catalog_df = generate_df(
        spark, 2000, record(), title="string(id)", song_id="'S' || id"
    )
    matches = []
    shuffled_records = shuffled(
        "Records",
        lambda: matches.extend(
            songs.match_plays_to_songs(events_df, catalog_df).collect()
        ),
    )
    assert len(matches) == 2000 and all(
        row.song_id == f"S{row.song}" for row in matches
    )
    assert shuffled_records < 9 * 2000


@pytest.mark.parametrize("titles", ["ordinary", "crowded", "of one hash"])
def test_nulls_ties_and_duplicates_resolve_consistently_under_skew_and_hash_collisions(
    spark, monkeypatch, titles
):
    if titles == "crowded":
        monkeypatch.setattr(songs, "_MAX_RECORDS", 0)
    if titles == "of one hash":
        monkeypatch.setattr(
            songs, "_title_hash", lambda *_: F.lit(0).alias("title_hash")
        )
    catalog_rows = [
        ("Tune", 100.0, "S3", None),
        ("Tune", 100.0, "S3", "A2"),
        ("Tune", 100.0, "S3", "A2"),
        ("Tune", 200.0, "S4", "A1"),
        ("Tune", None, "S2", "A1"),
        ("Tune", 160.0, None, "A1"),
        (" TUNE", 160.0, "S1", "A1"),
        ("Untimed", None, "S6", "A1"),
        ("Untimed", None, "S5", None),
        ("", 0.0, "S7", "A1"),
        (None, 100.0, "S8", "A1"),
    ]
    cases = [
        ("Tune", 100.0, "S3", "A2", "exact"),
        ("Tune", 150.0, "S3", "A2", "exact"),
        ("Tune", 160.0, "S4", "A1", "exact"),
        ("Tune", -5.0, "S3", "A2", "exact"),
        ("Tune", 1e300, "S4", "A1", "exact"),
        ("Tune", None, "S2", "A1", "exact"),
        ("tune ", 170.0, "S1", "A1", "cleaned"),
        ("tune ", None, "S1", "A1", "cleaned"),
        ("Untimed", 100.0, "S5", None, "exact"),
        ("  ", -0.0, "S7", "A1", "cleaned"),
        ("Unknown", 100.0, None, None, "none"),
        (None, 100.0, None, None, "none"),
    ]
    columns = ("title", "duration", "song_id", "artist_id")
    catalog_df = make_song_catalog_df(
        spark, *(record(**dict(zip(columns, row))) for row in catalog_rows)
    )
    events = [
        make_event(ts=n, song=row[0], length=row[1]) for n, row in enumerate(cases)
    ]
    matched_df = songs.match_plays_to_songs(
        make_activity_log_df(spark, *events, *events), catalog_df
    )
    expected = [(n, *row[2:]) for n, row in enumerate(cases)]
    assert_same_rows(
        matched_df.select("ts", "song_id", "artist_id", "match_kind"), expected * 2
    )


def test_mixed_skewed_and_unskewed_titles_match_sql(spark, tmp_path):
    cover_songs = [
        record(title="Covered", song_id=f"C{n}", duration=n * 7.0) for n in range(40)
    ]
    timed_songs = [
        record(title="Timed", song_id=f"T{n}", duration=n * 90.0) for n in range(3)
    ]
    events = [make_event(song="timed", length=n / 4) for n in range(1100)]
    events += [
        make_event(song=song, length=n * 3.5)
        for song in ("Covered", "Tune")
        for n in range(90)
    ]
    data_dir = write_datasets(
        tmp_path,
        activity_log=events,
        song_catalog=[record(), *cover_songs, *timed_songs],
    )
    assert_matches_sql(
        match_plays_to_one_song(spark, data_dir), BEST_SONG_MATCH_SQL, data_dir
    )


def test_empty_input_produces_no_matches(spark):
    unmatched_df = songs.match_plays_to_songs(
        make_activity_log_df(spark, make_event()), make_song_catalog_df(spark)
    )
    assert_same_rows(unmatched_df.select("song_id", "match_kind"), [(None, "none")])
    assert songs.match_plays_to_songs(
        make_activity_log_df(spark), make_song_catalog_df(spark, record())
    ).isEmpty()
