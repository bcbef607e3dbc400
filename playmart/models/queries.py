"""Entry points that fit the models on the activity log in a dataset directory.

Tables are written to the warehouse at `location`, or to a temporary warehouse if none is given.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from playmart.models import (
    affinity,
    forecast,
    lapses,
    recommendations,
    segments,
    sequences,
)
from playmart.sources.datasets import read_events
from playmart.warehouse import Warehouse


def next_song_model(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write and return the autoplay model: the three songs most likely to follow each song."""
    warehouse = Warehouse.open(spark, location)
    events = read_events(spark, data_dir)
    warehouse.overwrite(sequences.NEXT_SONGS, sequences.get_top_next_songs(events))
    return warehouse.read(sequences.NEXT_SONGS)


def song_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each song's PageRank in the song transition graph."""
    return sequences.compute_song_centrality(read_events(spark, data_dir))


def song_embeddings(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write and return song embeddings for similarity search, learned from play sequences."""
    warehouse = Warehouse.open(spark, location)
    events = read_events(spark, data_dir)
    warehouse.overwrite(sequences.SONG_VECTORS, sequences.compute_song_vectors(events))
    return warehouse.read(sequences.SONG_VECTORS)


def songs_played_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the song pairs that co-occur in at least five sessions."""
    return affinity.find_cooccurring_songs(read_events(spark, data_dir))


def similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user pairs whose played songs have a high Jaccard similarity."""
    return affinity.find_similar_listeners(read_events(spark, data_dir))


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster artists into communities by their co-occurrence in sessions."""
    return affinity.detect_artist_communities(read_events(spark, data_dir))


def recommend_songs(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    cutoff: datetime = datetime(2025, 1, 6),
) -> DataFrame:
    """Recommend ten unheard songs per listener, training on the plays before `cutoff`."""
    warehouse = Warehouse.open(spark, location)
    recommendations.build_recommendations(
        warehouse, read_events(spark, data_dir), cutoff
    )
    return warehouse.read(recommendations.RECOMMENDATIONS)


def predict_lapsed_users(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    cutoff: datetime = datetime(2024, 12, 30),
) -> DataFrame:
    """Predict each active user's churn risk at `cutoff`, using labels from the prior four weeks."""
    warehouse = Warehouse.open(spark, location)
    events = read_events(spark, data_dir)
    model_path = lapses.train_model(
        warehouse, events, cutoff - timedelta(lapses.HORIZON_DAYS)
    )
    lapses.score_users(warehouse, events, cutoff, model_path)
    return warehouse.read(lapses.CHURN_RISKS)


def segment_listeners(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Cluster listeners into four segments by the time of day at which they listen."""
    warehouse = Warehouse.open(spark, location)
    events = read_events(spark, data_dir)
    return segments.segment_by_daypart(warehouse, events)


def forecast_hourly_plays(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    start: datetime = datetime(2025, 1, 20),
) -> DataFrame:
    """Forecast hourly plays for the week from `start`, using the preceding twelve weeks."""
    warehouse = Warehouse.open(spark, location)
    events = read_events(spark, data_dir)
    return forecast.forecast_week(warehouse, events, start)
