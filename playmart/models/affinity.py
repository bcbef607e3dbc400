"""Song co-occurrence, listener similarity and artist community detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.behaviour.sessions import SESSION_KEY, SONG_KEY
from playmart.functions.values import is_play, all_not_null
from playmart.operators.communities import detect_communities
from playmart.operators.cooccurrence import find_frequent_pairs
from playmart.operators.joins import skew_join
from playmart.operators.rows import with_row_numbers
from playmart.operators.similarity import find_similar_sets
from playmart.session import materialize


def find_cooccurring_songs(events: DataFrame, min_sessions: int = 5) -> DataFrame:
    """Return the song pairs that co-occur in at least `min_sessions` sessions.

    `lift` is the ratio of observed co-occurrences to those expected for independent songs.
    """
    plays = events.where(is_play() & all_not_null(*SESSION_KEY, *SONG_KEY))
    basket_items = plays.select(
        F.struct(*SESSION_KEY).alias("basket"), F.struct(*SONG_KEY).alias("item")
    )
    total_sessions = plays.agg(F.count_distinct(*SESSION_KEY)).scalar()
    pairs = find_frequent_pairs(basket_items, min_sessions).selectExpr(
        *(f"item_{side}.{name} AS {name}_{side}" for side in "ab" for name in SONG_KEY),
        "together AS sessions_both",
        "baskets_a AS sessions_a",
        "baskets_b AS sessions_b",
    )
    observed = F.col("sessions_both").cast("double") * total_sessions
    expected = F.col("sessions_a").cast("double") * F.col("sessions_b")
    return pairs.withColumn("lift", observed / expected)


def find_similar_listeners(
    events: DataFrame, min_jaccard: float = 0.5, min_songs: int = 10
) -> DataFrame:
    """Return the user pairs whose played songs have a Jaccard similarity of at least `min_jaccard`."""
    plays = events.where(is_play() & all_not_null("userid", *SONG_KEY))
    user_songs = plays.select(
        F.col("userid").alias("owner"), F.struct(*SONG_KEY).alias("item")
    )
    pairs = find_similar_sets(user_songs, min_jaccard, min_songs)
    return pairs.toDF("user_a", "user_b", "shared_songs", "jaccard")


def detect_artist_communities(events: DataFrame) -> DataFrame:
    """Cluster artists into communities by their co-occurrence in sessions.

    All sessions are included, regardless of size. Each `community` is named after its artist with
    the most `sessions`.
    """
    plays = events.where(is_play() & all_not_null(*SESSION_KEY, "artist"))
    session_artists = materialize(
        plays.select(F.struct(*SESSION_KEY).alias("basket"), "artist").distinct()
    )
    session_counts = session_artists.groupBy("artist").agg(
        F.count("*").alias("sessions")
    )
    artists = materialize(with_row_numbers(session_counts, ["artist"], "item"))
    labels = detect_communities(
        skew_join(session_artists, artists, ["artist"]).select("basket", "item")
    )

    labeled_artists = artists.join(
        labels.withColumnRenamed("community", "label"), "item"
    )
    communities = labeled_artists.groupBy("label").agg(
        F.min(F.struct(-F.col("sessions"), "artist"))["artist"].alias("community"),
        F.count("*").alias("community_size"),
    )
    return skew_join(labeled_artists, communities, ["label"]).select(
        "artist", "community", "community_size", "sessions"
    )
