"""Artist reports: rankings, geographic breakdowns and listening share."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.clock import trunc_to_month
from playmart.functions.values import has_valid_coordinates, all_not_null
from playmart.operators.joins import skew_join
from playmart.operators.rows import top_n_per_group, top_n
from playmart.session import checkpoint_df
from playmart.star.views import StagedStar, Star, count_plays
from playmart.warehouse.schema import ARTISTS


def most_played(star: Star, limit: int = 100) -> DataFrame:
    """Return the most played artist IDs. Duplicate artist rows do not inflate play counts."""
    plays = star.weighted_plays("artist_id", "song_id", "user_id").where(
        all_not_null("artist_id")
    )
    totals = plays.groupBy("artist_id").agg(
        F.sum("plays").alias("play_count"),
        F.count_distinct("user_id").alias("listeners"),
        F.count_distinct("song_id").alias("songs_played"),
    )
    artist_names = (
        star.read(ARTISTS).groupBy("artist_id").agg(F.min("name").alias("name"))
    )
    artist_stats = totals.join(artist_names, "artist_id", "left")
    return top_n(artist_stats, [F.desc("play_count"), "artist_id"], limit).select(
        "artist_id", "position", "name", "play_count", "listeners", "songs_played"
    )


def favourites_by_location(star: Star, limit: int = 3) -> DataFrame:
    """Return the most played artists in each listener location.

    `local_share` is the artist's share of plays in that location, and `lift` is its ratio to the
    artist's share of plays across all locations.
    """
    play_counts = count_plays(star, "location", "artist_id")
    play_counts = checkpoint_df(
        play_counts.where("artist_id IS NOT NULL AND location != ''")
    )
    total_plays = F.sum("play_count")
    location_totals = play_counts.groupBy("location").agg(
        total_plays.alias("location_plays")
    )
    artist_totals = play_counts.groupBy("artist_id").agg(
        total_plays.alias("artist_plays")
    )
    top_artists = top_n_per_group(
        play_counts, ["location"], [F.desc("play_count"), "artist_id"], limit
    )
    local_share = F.col("play_count") / F.col("location_plays")
    overall_share = F.col("artist_plays") / play_counts.agg(total_plays).scalar()
    return skew_join(
        top_artists.join(location_totals, "location"), artist_totals, ["artist_id"]
    ).select(
        "location",
        "position",
        "artist_id",
        "play_count",
        local_share.alias("local_share"),
        (local_share / overall_share).alias("lift"),
    )


def plays_by_origin(star: StagedStar, cell_degrees: int = 5) -> DataFrame:
    """Aggregate plays by the latitude/longitude grid cell of the artist's location.

    Plays without valid coordinates are grouped in a null cell. The coordinates come from the
    specific catalog row each play matched, which is only available in the staged records.
    """

    def bin_coordinate(coordinate: str) -> Column:
        degrees = F.floor(coordinate)
        lower_bound = (degrees - F.pmod(degrees, F.lit(cell_degrees))).cast("int")
        return F.when(
            has_valid_coordinates("artist_latitude", "artist_longitude"), lower_bound
        )

    plays = star.weighted_plays(
        "artist_latitude", "artist_longitude", "artist_id", "user_id"
    )
    by_cell = plays.groupBy(
        bin_coordinate("artist_latitude").alias("lat_cell"),
        bin_coordinate("artist_longitude").alias("lon_cell"),
    )
    return by_cell.agg(
        F.sum("plays").alias("play_count"),
        F.count_distinct("artist_id").alias("artists"),
        F.count_distinct("user_id").alias("listeners"),
    )


def paid_listening_share(star: Star) -> DataFrame:
    """Return each artist's monthly share of paid listening under two royalty models.

    `pooled_share` (pro rata) weights every play equally. `per_listener_share` (user-centric)
    weights every subscriber equally and splits that weight among the artists they played.
    """
    plays = star.weighted_plays(
        "level", "user_id", "artist_id", month_start=trunc_to_month("ts")
    )
    paid_plays = checkpoint_df(
        plays.where("level = 'paid' AND artist_id IS NOT NULL").drop("level")
    )
    user_month_key = ["month_start", "user_id"]
    user_totals = paid_plays.groupBy(*user_month_key).agg(
        F.sum("plays").alias("user_plays")
    )
    monthly_totals = user_totals.groupBy("month_start").agg(
        F.sum("user_plays").alias("month_plays"), F.count("*").alias("month_users")
    )
    artist_totals = (
        skew_join(paid_plays, user_totals, user_month_key)
        .groupBy("month_start", "artist_id")
        .agg(
            F.sum("plays").alias("play_count"),
            F.expr("sum(plays / user_plays) AS user_weight"),
        )
    )
    # Safe to broadcast: years 1 to 9999 span fewer than 120,000 months.
    return artist_totals.join(F.broadcast(monthly_totals), "month_start").selectExpr(
        "month_start",
        "artist_id",
        "play_count",
        "play_count / month_plays AS pooled_share",
        "user_weight / month_users AS per_listener_share",
    )
