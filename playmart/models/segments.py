"""Cluster listeners by the time of day at which they listen."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.clock import HOUR_MS, time_bucket
from playmart.session import checkpoint_df
from playmart.star.rows import is_complete_play
from playmart.warehouse import Table, Warehouse

# One column per six-hour daypart, starting at midnight UTC.
SHARE_COLUMNS = ["night_share", "morning_share", "afternoon_share", "evening_share"]

SEGMENT_CENTROIDS = Table(
    "segment_centres",
    {"segment": "int", "listeners": "bigint", **dict.fromkeys(SHARE_COLUMNS, "double")},
    key=["segment"],
)


def compute_daypart_shares(events: DataFrame) -> DataFrame:
    """Compute the fraction of each user's plays in each of the four dayparts."""
    daypart = F.pmod(time_bucket("ts", 6 * HOUR_MS), F.lit(len(SHARE_COLUMNS)))
    by_user = events.where(is_complete_play()).groupBy(F.col("userid").alias("user_id"))
    return by_user.agg(
        *(
            (F.count_if(daypart == i) / F.count("*")).alias(name)
            for i, name in enumerate(SHARE_COLUMNS)
        )
    )


def segment_by_daypart(
    warehouse: Warehouse, events: DataFrame, num_segments: int = 4, seed: int = 1
) -> DataFrame:
    """Return each user's daypart shares and k-means `segment`, and write the centroids and sizes."""
    user_shares = checkpoint_df(compute_daypart_shares(events))
    # Spark's k-means fails with fewer than two distinct points.
    if user_shares.select(*SHARE_COLUMNS).distinct().limit(2).count() < 2:
        assignments = user_shares.withColumn("segment", F.lit(0))
    else:
        features = user_shares.withColumn(
            "features", array_to_vector(F.array(*SHARE_COLUMNS))
        )
        kmeans = KMeans(
            k=num_segments, seed=seed, maxIter=50, tol=1e-3, predictionCol="segment"
        )
        assignments = kmeans.fit(features).transform(features).drop("features")
    centroids = assignments.groupBy("segment").agg(
        F.count("*").alias("listeners"),
        *(F.avg(name).alias(name) for name in SHARE_COLUMNS)
    )
    warehouse.overwrite(SEGMENT_CENTROIDS, centroids)
    return assignments
