"""Check the shuffle volume of the heaviest jobs relative to input size. All plays are synthetic."""

from datetime import date, datetime

import pytest

from playmart.maintenance.plays import settle_delivery
from playmart.maintenance.withdrawal import roll_back_delivery
from playmart.models.recommendations import RECOMMENDATIONS, build_recommendations
from playmart.operators.communities import detect_communities
from playmart.operators.joins import split_by_membership
from playmart.operators.spectral import compute_spectral_embeddings
from playmart.session import materialize
from playmart.star import StagedStar, StoredStar
from playmart.star.details import build_play_details
from playmart.warehouse.schema import SONGPLAYS, STAR_TABLES, TIME
from tests.comparing import assert_same_rows
from tests.records import NOON_MS, make_song_catalog_df, make_event, record
from tests.test_scaling import generate_df

NUM_WIDE_PLAYS = 2000
WIDE_PAYLOAD_BYTES = NUM_WIDE_PLAYS * 2048


def test_recommendations_do_not_shuffle_per_user_song_pairs(spark, warehouse, shuffled):
    column_exprs = {
        "userid": "id div 60",
        "song": "string(pmod(hash(id), 300))",
        "ts": f"{NOON_MS} + id",
    }
    events_df = generate_df(spark, 18_000, make_event(), **column_exprs).coalesce(2)
    shuffle_records = shuffled(
        "Records",
        lambda: build_recommendations(warehouse, events_df, datetime(2025, 1, 1)),
    )
    assert warehouse.read(RECOMMENDATIONS).count() == 3000
    assert shuffle_records < 35 * 18_000


def test_spectral_embedding_shuffles_each_edge_once(spark, shuffled):
    edges_df = spark.range(90_000).selectExpr(
        "id div 300 src", "id % 300 dst", "1L weight"
    )
    shuffle_records = shuffled(
        "Records", lambda: compute_spectral_embeddings(edges_df, 2, 2).collect()
    )
    assert shuffle_records < 1.5 * 90_000


@pytest.fixture
def wide(spark):
    """A staged star schema of 50 daily deliveries, with incompressible user agents dominating row size."""
    events_df = generate_df(
        spark,
        NUM_WIDE_PLAYS,
        make_event(),
        song="string(id % 20)",
        ts=f"{NOON_MS} + id * 1000",
        useragent="array_join(transform(sequence(1, 16), n -> sha2(id || '-' || n, 512)), '')",
        file_date="date_add(DATE '2024-12-03', int(id % 50))",
    )
    catalog_df = make_song_catalog_df(
        spark, *(record(title=str(n), song_id=f"S{n}") for n in range(20))
    )
    return StagedStar(materialize(events_df.coalesce(2)), catalog_df)


def test_settle_delivery_shuffles_plays_only_for_join_and_write(
    warehouse, wide, shuffled
):
    shuffle_bytes = shuffled(
        "Bytes", lambda: settle_delivery(warehouse, wide.events, wide.catalog, 1)
    )
    assert warehouse.read(SONGPLAYS).count() == NUM_WIDE_PLAYS
    assert shuffle_bytes < 2.6 * WIDE_PAYLOAD_BYTES


def test_split_by_membership_preserves_all_matches_and_rows(spark):
    df = spark.range(3000).selectExpr("nullif(id % 1000, 7) AS key", "id")
    candidates_df, unmatched_df = split_by_membership(
        df, spark.range(10).selectExpr("int(nullif(id, 7)) AS key")
    )
    assert_same_rows(candidates_df, df.where("id % 1000 < 10").collect())
    assert_same_rows(unmatched_df, df.where("id % 1000 >= 10").collect())


def test_play_details_shuffle_plays_twice_without_broadcast_dimensions(
    warehouse, wide, shuffled, monkeypatch
):
    wide.stored(warehouse.location, *STAR_TABLES)
    monkeypatch.setattr(warehouse, "read_for_join", warehouse.read)
    shuffle_bytes = shuffled(
        "Bytes", lambda: build_play_details(StoredStar(warehouse)).collect()
    )
    assert shuffle_bytes < 2.6 * WIDE_PAYLOAD_BYTES


def test_play_details_use_max_time_row_for_exact_timestamp(warehouse, wide):
    star = StagedStar(wide.events.where(f"ts < {NOON_MS + 3000}"), wide.catalog)
    time_df = star.read(TIME).where("second(start_time) != 1")
    later_hour_df = time_df.where("second(start_time) = 2").withColumn(
        "hour", time_df.hour + 1
    )
    warehouse.append(TIME, time_df.union(later_hour_df))
    star.stored(warehouse.location, *STAR_TABLES)
    details_df = build_play_details(StoredStar(warehouse)).selectExpr(
        "second(start_time)", "hour"
    )
    assert_same_rows(details_df, [(0, 12), (1, None), (2, 13)])


def test_community_detection_does_not_reshuffle_edges(spark, shuffled):
    basket_items_df = spark.range(24_000).selectExpr(
        "id div 40 AS basket", "id % 80 AS item"
    )
    communities = []
    shuffle_records = shuffled(
        "Records",
        lambda: communities.extend(detect_communities(basket_items_df).collect()),
    )
    assert_same_rows(
        communities, [(item, 39 if item < 40 else 79) for item in range(80)]
    )
    assert shuffle_records < 10 * 24_000


def test_rollback_shuffles_remaining_plays_only_for_write(warehouse, wide, shuffled):
    wide.stored(warehouse.location, *STAR_TABLES)
    shuffle_bytes = shuffled(
        "Bytes", lambda: roll_back_delivery(warehouse, wide, date(2024, 12, 11))
    )
    assert warehouse.read(SONGPLAYS).count() == NUM_WIDE_PLAYS * 49 / 50
    assert shuffle_bytes < 2 * WIDE_PAYLOAD_BYTES
