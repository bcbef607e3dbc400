"""Models built on song transitions: autoplay, song centrality and song embeddings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.behaviour.sessions import (
    SESSION_KEY,
    SONG_KEY,
    filter_session_events,
    build_session_steps,
)
from playmart.functions.values import is_play, all_not_null
from playmart.functions.vectors import dot, mean_vector, l2_normalize
from playmart.operators.joins import lookup_join, skew_join
from playmart.operators.pagerank import pagerank
from playmart.operators.rows import with_row_numbers, top_n_per_group, top_n
from playmart.operators.spectral import compute_spectral_embeddings
from playmart.session import checkpoint_df, materialize
from playmart.warehouse import Table

NEXT_SONGS = Table(
    "next_songs",
    {
        "artist": "string",
        "song": "string",
        "position": "int",
        "next_artist": "string",
        "next_song": "string",
        "transition_count": "bigint",
        "probability": "double",
    },
    key=["artist", "song", "position"],
)

SONG_VECTORS = Table(
    "song_vectors",
    {"artist": "string", "song": "string", "vector": "array<double>"},
    key=SONG_KEY,
)


def assign_song_node_ids(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the songs played in sessions with integer `node` ids, and the plays keyed by those ids.

    Ids are assigned in name order, so they are deterministic and break ties the same way as the
    names, while keeping strings out of downstream shuffles.
    """
    plays = filter_session_events(events).where(is_play() & all_not_null(*SONG_KEY))
    songs = materialize(
        with_row_numbers(plays.select(*SONG_KEY).distinct(), SONG_KEY, "node")
    )
    indexed_plays = lookup_join(plays, songs, SONG_KEY).select(
        *SESSION_KEY, "ts", "iteminsession", "node"
    )
    return songs, materialize(indexed_plays)


def count_transitions(plays: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Count how often each song is directly followed by each different song within a session.

    `key_cols` are the columns that identify a song. The next song's have the prefix `next_`.
    """
    transitions = build_session_steps(plays, key_cols).where(
        " OR ".join(f"{c} != next.{c}" for c in key_cols)
    )
    by_pair = transitions.groupBy(
        *key_cols, *(F.col(f"next.{c}").alias(f"next_{c}") for c in key_cols)
    )
    return checkpoint_df(by_pair.agg(F.count("*").alias("transition_count")))


def get_top_next_songs(events: DataFrame, limit: int = 3) -> DataFrame:
    """Return the `limit` most frequent next songs per song, with their transition probabilities."""
    counts = count_transitions(events.where(is_play()), SONG_KEY)
    outgoing_totals = counts.groupBy(*SONG_KEY).agg(
        F.sum("transition_count").alias("leaving")
    )
    order_by = [F.desc("transition_count"), *(f"next_{name}" for name in SONG_KEY)]
    top_transitions = top_n_per_group(counts, SONG_KEY, order_by, limit).join(
        outgoing_totals, list(SONG_KEY)
    )
    return top_transitions.withColumn(
        "probability", F.col("transition_count") / F.col("leaving")
    )


def compute_song_centrality(
    events: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over the transition graph for every song played in a session."""
    songs, plays = assign_song_node_ids(events)
    edges = count_transitions(plays, ["node"]).toDF("src", "dst", "weight")
    return pagerank(songs, edges, iterations, damping).drop("node")


def compute_song_vectors(
    events: DataFrame, dimensions: int = 16, iterations: int = 6
) -> DataFrame:
    """Compute a unit-length embedding per song. Songs in similar contexts get a high dot product.

    Most songs have too few plays to be embedded from their own neighbours alone, so each vector is
    shrunk halfway toward its artist's centroid. A song has no vector only if none of its artist's
    songs appears in a transition. The output is deterministic for a given log.
    """
    songs, plays = assign_song_node_ids(events)
    symmetric_edges = count_transitions(plays, ["node"]).selectExpr(
        "stack(2, node, next_node, next_node, node) AS (src, dst)",
        "transition_count AS weight",
    )
    embeddings = compute_spectral_embeddings(symmetric_edges, dimensions, iterations)
    songs = materialize(songs.join(embeddings, "node", "left"))
    by_artist = songs.where(all_not_null("vector")).groupBy("artist")
    artist_centroids = by_artist.agg(mean_vector("vector", dimensions).alias("style"))
    blended_vector = F.zip_with(
        F.coalesce("vector", "style"), l2_normalize("style"), lambda x, y: x + y
    )
    blended = skew_join(songs, artist_centroids, ["artist"]).withColumn(
        "vector", blended_vector
    )
    return blended.select(*SONG_KEY, l2_normalize("vector").alias("vector"))


def find_similar_songs(
    vectors: DataFrame, artist: str, song: str, limit: int = 10
) -> DataFrame:
    """Return the `limit` nearest neighbours of the given song by cosine `similarity`."""
    is_query_song = (F.col("artist") == artist) & (F.col("song") == song)
    candidates = vectors.where(~is_query_song)
    with_query_vector = candidates.withColumn(
        "asked", vectors.where(is_query_song).select("vector").scalar()
    )
    similarity = dot("vector", "asked").alias("similarity")
    scored = with_query_vector.where(all_not_null("asked")).select(
        *SONG_KEY, similarity
    )
    return top_n(scored, [F.desc("similarity"), *SONG_KEY], limit)
