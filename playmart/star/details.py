"""A denormalized table of plays, so analysts can query without joins or the risk of fan-out."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import broadcast_if_small, skew_join
from playmart.session import materialize
from playmart.star.views import StoredStar
from playmart.warehouse import Table
from playmart.warehouse.schema import ARTISTS, SONGPLAYS, SONGS, TIME, USERS

PLAY_DETAILS = Table(
    "play_details",
    {
        **SONGPLAYS.columns,
        "last_name": "string",
        "first_name": "string",
        "gender": "string",
        "release_year": "int",
        "duration": "double",
        "title": "string",
        "artist_name": "string",
        "artist_location": "string",
        "hour": "int",
        "week": "int",
        "weekday": "int",
    },
    key=SONGPLAYS.key,
)

# About one year of data with an event in every minute.
_MAX_BROADCAST_MINUTES = 600_000


def build_play_details(star: StoredStar) -> DataFrame:
    """Left join the fact table to its deduplicated dimensions, keeping one row per fact row.

    Songs and artists are first joined to the fact's distinct (song_id, artist_id) pairs, so plays
    are shuffled once for both dimensions, before their string columns are added.
    """
    fact = star.read(SONGPLAYS)
    id_cols = [*SONGS.key, *ARTISTS.key]
    songs = _deduplicate_dimension(
        star, SONGS, "year AS release_year", "duration", "title"
    )
    artists = _deduplicate_dimension(
        star, ARTISTS, "name AS artist_name", "location AS artist_location"
    )
    users = _deduplicate_dimension(star, USERS, "last_name", "first_name", "gender")
    tracks = star.join_songs(fact.select(*id_cols).distinct(), songs, "left")
    tracks = skew_join(tracks, artists, ARTISTS.key, "left")
    plays = skew_join(star.warehouse.read(SONGPLAYS), users, USERS.key, "left")
    # Wrap the two ids in a struct to make the join key null-safe.
    plays, tracks = (
        df.withColumn("ids", F.struct(*id_cols)).drop(*id_cols)
        for df in (plays, tracks)
    )
    plays = skew_join(plays, tracks, ["ids"], "left").select("*", "ids.*")
    return _join_time_dimension(plays, star.warehouse.read(TIME)).select(
        *PLAY_DETAILS.columns
    )


def _join_time_dimension(plays: DataFrame, time_dim: DataFrame) -> DataFrame:
    """Add hour, week and weekday to each play, taking the maximum if several time rows match.

    Within each minute, seconds with the same attributes are packed into a bitmask, which makes
    the dimension small enough to broadcast.
    """
    minute = F.expr("timestampadd(SECOND, -second(start_time), start_time) AS minute")
    second_bit = "shiftleft(1L, second(start_time))"
    bitmasks = time_dim.groupBy(minute, "hour", "week", "weekday").agg(
        F.expr(f"bit_or({second_bit}) bits")
    )
    variants = F.collect_list(F.struct("hour", "week", "weekday", "bits")).alias(
        "variants"
    )
    minute_lookup = materialize(bitmasks.groupBy("minute").agg(variants))
    minute_lookup = broadcast_if_small(minute_lookup, _MAX_BROADCAST_MINUTES)
    joined = skew_join(plays.select("*", minute), minute_lookup, ["minute"], "left")
    max_variant = (
        f"array_max(filter(variants, variant -> (variant.bits & {second_bit}) != 0))"
    )
    return joined.withColumn("greatest", F.expr(max_variant)).select(
        *plays.columns, "greatest.*"
    )


def _deduplicate_dimension(star: StoredStar, table: Table, *columns: str) -> DataFrame:
    """Deduplicate `table` by key, keeping the maximum row when ordered by `columns`."""
    max_row = F.expr(f"max(struct({', '.join(columns)})) AS greatest")
    return (
        star.read(table)
        .groupBy(*table.key)
        .agg(max_row)
        .select(*table.key, "greatest.*")
    )
