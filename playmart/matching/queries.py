"""Entry points that run the matching jobs on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from playmart.matching import artists, songs
from playmart.sources.datasets import read_catalog, read_events


def match_plays_to_one_song(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each play to at most one song, without dropping or duplicating plays."""
    return songs.match_plays_to_songs(
        read_events(spark, data_dir), read_catalog(spark, data_dir)
    )


def match_misspelled_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each unmatched title to a song by the same artist, within edit distance 2."""
    return songs.suggest_title_corrections(
        read_events(spark, data_dir), read_catalog(spark, data_dir)
    )


def artist_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the artist ids that are linked by shared names."""
    return artists.resolve_artist_identities(read_catalog(spark, data_dir))
