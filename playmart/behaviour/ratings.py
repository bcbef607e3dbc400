"""Song approval scores computed from likes and dislikes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.values import all_not_null


def compute_song_approval(events: DataFrame, z: float = 1.96) -> DataFrame:
    """Count `likes` and `dislikes` per rated song, using each user's latest rating of that song.

    `approval` is the lower bound of the Wilson score interval for `like_share`, so a song with a
    single like doesn't outrank one with 90 likes out of 100 ratings.
    """
    is_rating = F.col("page").isin("Like", "Dislike") & all_not_null(
        "userid", "ts", "artist", "song"
    )
    latest_rating = F.max(
        F.struct("ts", "iteminsession", F.expr("page = 'Like' AS liked"))
    )["liked"]
    ratings = (
        events.where(is_rating)
        .groupBy("artist", "song", "userid")
        .agg(latest_rating.alias("liked"))
    )
    rating_counts = ratings.groupBy("artist", "song").agg(
        F.count_if("liked").alias("likes"),
        F.count_if(~F.col("liked")).alias("dislikes"),
    )
    likes = F.col("likes")
    dislikes = F.col("dislikes")
    like_share = likes / (likes + dislikes)
    # This form of the bound avoids subtraction, so it is exactly 0 when there are no likes.
    approval = (
        like_share
        * likes
        / (likes + z**2 / 2 + z * F.sqrt(like_share * dislikes + z**2 / 4))
    )
    return rating_counts.withColumns({"like_share": like_share, "approval": approval})
