"""Evaluate models on held-out or synthetic data, and check for data leakage past the cutoff."""

from collections import Counter, defaultdict
from datetime import datetime
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from playmart.behaviour.duckdb_sql import PLAY_STEPS_CTE
from playmart.functions.clock import epoch_millis
from playmart.models import (
    affinity,
    forecast,
    lapses,
    queries,
    recommendations,
    sequences,
)
from playmart.models.scores import MODEL_SCORES
from playmart.models.segments import (
    SEGMENT_CENTROIDS,
    SHARE_COLUMNS,
    segment_by_daypart,
)
from playmart.sources.datasets import read_events
from tests.comparing import assert_same_rows, fetch_sql_rows
from tests.records import NOON_MS, make_event, make_activity_log_df, iso_to_millis


@pytest.fixture(scope="module")
def three_genres(spark):
    """Sessions that each play one of three genres, plus a hit song common to all of them."""
    rng, plays = Random(5), []
    for session in range(240):
        names = [f"{session % 3}-{number}" for number in rng.sample(range(20), 6)]
        names.insert(rng.randrange(7), "hit")
        for position, name in enumerate(names):
            plays.append(
                make_event(
                    userid=session, artist=name, song=name, ts=NOON_MS + position
                )
            )
    guest_play = make_event(userid=1, artist="guest", song=None)
    return make_activity_log_df(
        spark, *plays, guest_play, make_event(userid=-1, artist="loner", song="loner")
    )


def filter_events_before(events_df, cutoff):
    return events_df.where(F.col("ts") < epoch_millis(cutoff))


def read_score_and_baseline(warehouse):
    return tuple(warehouse.read(MODEL_SCORES).select("score", "baseline").first())


def compute_roc_auc(scores, labels):
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def test_recommendations_exclude_played_songs_and_beat_popularity_baseline(
    spark, sample_dir, warehouse
):
    plays_sql = f"""
    SELECT DISTINCT userid, artist, song, ts < {iso_to_millis("2025-01-06")} FROM activity_log
    WHERE page = 'NextSong' AND userid + ts NOT NULL AND artist || song NOT NULL"""
    train_songs = defaultdict(set)
    test_songs = defaultdict(set)
    for user, artist, song, in_training in fetch_sql_rows(plays_sql, sample_dir):
        (train_songs if in_training else test_songs)[user].add((artist, song))
    listener_counts = Counter(song for songs in train_songs.values() for song in songs)
    popular_songs = sorted(
        listener_counts, key=lambda song: (-listener_counts[song], song)
    )
    baseline = {
        user: set([s for s in popular_songs if s not in train_songs[user]][:10])
        for user in train_songs
    }

    rows_by_user = defaultdict(list)
    for row in sorted(
        queries.recommend_songs(spark, sample_dir, warehouse.location).collect()
    ):
        rows_by_user[row.user_id].append(row)
    recommended = {
        user: {(row.artist, row.song) for row in rows}
        for user, rows in rows_by_user.items()
    }
    assert rows_by_user.keys() == train_songs.keys()
    for user, rows in rows_by_user.items():
        assert [row.position for row in rows] == list(range(1, 11))
        assert rows == sorted(rows, key=lambda row: -row.score)
        assert len(recommended[user] & listener_counts.keys() - train_songs[user]) == 10

    hits = tuple(
        sum(len(recs[user] & test_songs[user]) for user in train_songs)
        for recs in (recommended, baseline)
    )
    assert read_score_and_baseline(warehouse) == hits and hits[0] > hits[1]
    assert (
        sum(recommended[user] != baseline[user] for user in train_songs)
        >= len(train_songs) / 2
    )


def test_recommendations_are_limited_to_songs_seen_before_cutoff(spark, warehouse):
    cutoff = datetime(2024, 12, 3)
    plays = [
        make_event(),
        make_event(song="Other"),
        make_event(userid=2, sessionid=None),
        make_event(userid=None),
    ]
    plays_at_cutoff = [
        make_event(userid=user, song="New", ts=epoch_millis(cutoff)) for user in (1, 3)
    ]
    recommendations.build_recommendations(
        warehouse, make_activity_log_df(spark, *plays, *plays_at_cutoff), cutoff
    )
    stored_df = warehouse.read(recommendations.RECOMMENDATIONS)
    assert stored_df.select("user_id", "song").collect() == [(2, "Other")]


def test_recommends_eleventh_song_when_top_ten_are_already_played(spark, warehouse):
    hit_plays = [
        make_event(userid=user, song=f"hit {n}") for user in (1, 2) for n in range(10)
    ]
    other_plays = [
        make_event(userid=user, artist=f"other {n}")
        for user in (3, 4)
        for n in range(60)
    ]
    plays = [*hit_plays, *other_plays, make_event(userid=5, song="eleventh")]
    events_df = make_activity_log_df(
        spark, *(play | {"sessionid": n} for n, play in enumerate(plays))
    )
    recommendations.build_recommendations(warehouse, events_df, datetime(2024, 12, 3))
    stored_df = warehouse.read(recommendations.RECOMMENDATIONS).where(
        "user_id = 1 AND position = 1"
    )
    assert_same_rows(
        stored_df.select("song", "score"), [("eleventh", 0.4 / 141 + 0.1 / 21)]
    )


def test_churn_auc_is_competitive_with_idle_time_baseline(spark, sample_dir, warehouse):
    cutoff, start, end = (
        iso_to_millis(day) for day in ("2024-12-30", "2024-12-02", "2025-01-27")
    )
    active_users_sql = f"""
    SELECT userid, max(ts) < {cutoff}, {cutoff} - max(ts) FILTER (ts < {cutoff}) AS idle
    FROM activity_log WHERE userid NOT NULL AND ts >= {start} AND ts < {end}
    GROUP BY userid HAVING idle NOT NULL ORDER BY userid"""
    users, labels, idle_ms = zip(*fetch_sql_rows(active_users_sql, sample_dir))
    rows = sorted(
        queries.predict_lapsed_users(spark, sample_dir, warehouse.location).collect()
    )
    assert [row[:2] for row in rows] == list(zip(users, labels))

    probabilities = [row.lapse_probability for row in rows]
    aucs = (compute_roc_auc(probabilities, labels), compute_roc_auc(idle_ms, labels))
    assert (
        0 <= min(probabilities)
        and max(probabilities) <= 1
        and aucs[0] >= aucs[1] - 0.05
    )
    assert read_score_and_baseline(warehouse) == pytest.approx(aucs)


def test_churn_features_ignore_events_at_or_after_cutoff(spark, sample_dir):
    events_df = read_events(spark, sample_dir)
    cutoff = datetime(2024, 12, 30)
    full_df, past_df = (
        lapses.build_churn_features(df, cutoff)
        for df in (events_df, filter_events_before(events_df, cutoff))
    )
    columns = ["user_id", "idle_days", "features"]
    assert_same_rows(full_df.select(*columns), past_df.select(*columns).collect())


def test_segments_are_compact_and_assign_users_to_nearest_centroid(
    spark, sample_dir, warehouse
):
    users_pdf = queries.segment_listeners(
        spark, sample_dir, warehouse.location
    ).toPandas()
    centroids = users_pdf.groupby("segment")[SHARE_COLUMNS].mean()
    points = users_pdf[SHARE_COLUMNS].to_numpy()
    distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert points.sum(axis=1) == pytest.approx(1)
    assert (distances.argmin(axis=1) == users_pdf.segment).mean() >= 0.95
    assert (
        distances.min(axis=1).sum() <= 0.6 * ((points - points.mean(axis=0)) ** 2).sum()
    )
    centroids.insert(0, "listeners", users_pdf.groupby("segment").size())
    assert_same_rows(warehouse.read(SEGMENT_CENTROIDS), centroids.itertuples())


def test_users_with_equal_daypart_shares_get_same_segment(spark, warehouse):
    events_df = make_activity_log_df(
        spark,
        make_event(),
        make_event(userid=2),
        make_event(userid=2),
        make_event(userid=3, ts=None),
    )
    users_df = segment_by_daypart(warehouse, events_df)
    assert_same_rows(users_df, [(user, 0.0, 0.0, 1.0, 0.0, 0) for user in (1, 2)])


def test_forecast_beats_previous_week_baseline_without_leakage(
    spark, sample_dir, warehouse
):
    forecast_df = queries.forecast_hourly_plays(spark, sample_dir, warehouse.location)
    _, actual, baseline, predicted = map(np.array, zip(*sorted(forecast_df.collect())))
    hourly_counts_sql = f"""
    SELECT count(ts) FROM range(336) AS hours(hour) LEFT JOIN activity_log
      ON page = 'NextSong' AND floor((ts - {iso_to_millis("2025-01-13")}) / 3600000) = hour
    GROUP BY hour ORDER BY hour"""
    assert [(count,) for count in (*baseline, *actual)] == fetch_sql_rows(
        hourly_counts_sql, sample_dir
    )
    errors = tuple(abs(estimate - actual).mean() for estimate in (predicted, baseline))
    assert errors[0] < errors[1] and read_score_and_baseline(
        warehouse
    ) == pytest.approx(errors)

    start = datetime(2025, 1, 20)
    past_only_df = forecast.forecast_week(
        warehouse, filter_events_before(read_events(spark, sample_dir), start), start
    )
    assert_same_rows(
        past_only_df.drop("actual_plays"), forecast_df.drop("actual_plays").collect()
    )


def test_forecast_is_robust_to_spike_of_duplicate_plays(spark, sample_dir, warehouse):
    spike_df = make_activity_log_df(
        spark, *[make_event(ts=iso_to_millis("2025-01-08 03:00"))] * 10_000
    )
    events_df = read_events(spark, sample_dir).union(spike_df)
    forecast.forecast_week(warehouse, events_df, datetime(2025, 1, 20))
    error, baseline_error = read_score_and_baseline(warehouse)
    assert error < baseline_error


def test_communities_recover_synthetic_genres(three_genres):
    members = defaultdict(set)
    for row in affinity.detect_artist_communities(three_genres).collect():
        members[row.community].add(row.artist)
    genres = [{f"{genre}-{number}" for number in range(20)} for genre in range(3)]
    communities = sorted(
        (group - {"hit"} for group in members.values() if group != {"hit"}), key=min
    )
    assert communities == [genres[0], genres[1] | {"guest"}, genres[2], {"loner"}]


def test_communities_recover_genres_when_each_pair_cooccurs_once(spark):
    pairs = [
        (f"{g}{a}", f"{g}{b}") for g in "xyz" for a, b in combinations(range(7), 2)
    ]
    sessions = enumerate([*pairs, ("x0", "y0"), ("y1", "z0")])
    events_df = make_activity_log_df(
        spark,
        *(make_event(sessionid=n, artist=a) for n, pair in sessions for a in pair),
    )
    rows = affinity.detect_artist_communities(events_df).collect()
    assert {(row.artist[0], row.community, row.community_size) for row in rows} == {
        (genre, f"{genre}0", 7) for genre in "xyz"
    }


def test_song_vector_nearest_neighbours_have_same_genre(three_genres):
    vectors_df = sequences.compute_song_vectors(three_genres, dimensions=4)
    rows = vectors_df.where("song != 'hit'").collect()
    points = np.array([row.vector for row in rows])
    genres = np.array([r.song[0] for r in rows])
    assert np.linalg.norm(points, axis=1) == pytest.approx(1)
    neighbours = np.argsort(-points @ points.T, axis=1)[:, 1:6]
    assert len(rows) == 60 and (genres[neighbours] == genres[:, None]).mean() > 0.95
    similar_songs = sequences.find_similar_songs(
        vectors_df, "1-0", "1-0", limit=3
    ).collect()
    assert [(row.position, row.song[0]) for row in similar_songs] == [
        (1, "1"),
        (2, "1"),
        (3, "1"),
    ]


def test_song_vectors_rank_held_out_next_songs_above_negative_samples(
    spark, sample_dir
):
    events_df = read_events(spark, sample_dir)
    vector_rows = sequences.compute_song_vectors(
        events_df.where("userid % 5 != 0")
    ).collect()
    vectors = {(artist, song): np.array(vector) for artist, song, vector in vector_rows}
    held_out_sql = f"""WITH {PLAY_STEPS_CTE}
    SELECT artist, song, next_artist, next_song FROM play_steps
    WHERE userid % 5 = 0 AND song != next_song ORDER BY ALL"""
    transitions = [
        (row[:2], row[2:]) for row in fetch_sql_rows(held_out_sql, sample_dir)
    ]
    transitions = [
        transition for transition in transitions if vectors.keys() >= set(transition)
    ]
    ranked_correctly = [
        vectors[song] @ vectors[next_song] > vectors[song] @ vectors[negative]
        for (song, next_song), (_, negative) in zip(
            transitions, Random(1).sample(transitions, len(transitions))
        )
        if negative not in (song, next_song)
    ]
    assert len(ranked_correctly) > 1000 and np.mean(ranked_correctly) > 0.67
