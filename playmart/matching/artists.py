"""Entity resolution for artists: find the ids that refer to the same artist."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.values import all_not_null
from playmart.operators.components import find_connected_components
from playmart.operators.joins import skew_join
from playmart.session import checkpoint_df


def resolve_artist_identities(catalog: DataFrame) -> DataFrame:
    """Group the artist ids that share a name, directly or transitively.

    Names are lowercased and trimmed before comparison. The smallest id in a group is its `group_id`.
    Each id is linked only to the smallest id with its name, avoiding all-pairs edges for common names.
    """
    artists = catalog.where(all_not_null("artist_id"))
    normalized_name = F.trim(F.lower("artist_name")).alias("name")
    artist_names = checkpoint_df(
        artists.select("artist_id", normalized_name).distinct()
    )
    min_id_by_name = (
        artist_names.where("name != ''")
        .groupBy("name")
        .agg(F.min("artist_id").alias("first_id"))
    )
    components = find_connected_components(
        skew_join(artist_names, min_id_by_name, ["name"]).select(
            "artist_id", "first_id"
        )
    )

    artist_groups = (
        artist_names.select("artist_id")
        .distinct()
        .join(components.withColumnRenamed("node", "artist_id"), "artist_id", "left")
        .selectExpr("artist_id", "coalesce(root, artist_id) AS group_id")
    )
    non_root_counts = components.groupBy(F.col("root").alias("group_id")).count()
    return skew_join(artist_groups, non_root_counts, ["group_id"], "left").selectExpr(
        "artist_id", "group_id", "zeroifnull(count) + 1 AS group_size"
    )
