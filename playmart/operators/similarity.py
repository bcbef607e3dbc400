"""Exact set similarity join that uses prefix filtering to prune candidate pairs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.operators.joins import skew_join, tiled_join
from playmart.operators.rows import with_unique_ids
from playmart.session import checkpoint_df, materialize

# Extending prefixes by this many items raises their required overlap by the same amount, which
# prunes most false positives before the full sets are compared.
_EXTRA_PREFIX = 1


def find_similar_sets(
    members_df: DataFrame, min_jaccard: float, min_size: int
) -> DataFrame:
    """Return all pairs of sets with at least `min_size` items and `min_jaccard` similarity.

    `members_df` has the columns `owner` and `item`. The result has `owner_a` < `owner_b`, their
    intersection size in `shared`, and their Jaccard similarity in `jaccard`.

    Uses prefix filtering (Xiao et al., 2008). With items sorted by ascending frequency, similar
    sets must overlap in their rarest items. A very frequent item sorts last in every set, so it
    counts toward the similarity but generates no candidate pairs.
    """
    sets_df = _build_indexed_sets(members_df, min_size)
    candidates_df = _generate_candidate_pairs(
        _with_prefixes(sets_df, min_jaccard), min_jaccard
    )
    small_items_df = skew_join(
        candidates_df, sets_df.selectExpr("owner AS small", "id"), ["small"]
    )
    big_items_df = sets_df.selectExpr("owner AS big", "id")
    intersection_df = skew_join(
        small_items_df, big_items_df, ["big", "id"], "left_semi"
    )
    pairs_df = intersection_df.groupBy("small", "big", "sizes").agg(
        F.count("*").alias("shared")
    )
    scored_df = pairs_df.selectExpr(
        "least(small, big) AS owner_a",
        "greatest(small, big) AS owner_b",
        "shared",
        "shared / (sizes - shared) AS jaccard",
    )
    return scored_df.where(F.col("jaccard") >= min_jaccard)


def _build_indexed_sets(members_df: DataFrame, min_size: int) -> DataFrame:
    """Return one row per owner and item `id`, with set `size` and item frequency (`holders`)."""
    members_df = checkpoint_df(members_df.select("owner", "item").distinct())
    sizes_df = members_df.groupBy("owner").agg(F.count("*").alias("size"))
    items_df = with_unique_ids(
        members_df.groupBy("item").agg(F.count("*").alias("holders")), "id"
    )
    indexed_df = skew_join(members_df, items_df, ["item"]).drop("item")
    return materialize(
        skew_join(indexed_df, sizes_df.where(F.col("size") >= min_size), ["owner"])
    )


def _with_prefixes(sets_df: DataFrame, min_jaccard: float) -> DataFrame:
    """Add each set's prefix bounds as the smaller (`as_small`) and larger (`as_big`) of a pair.

    A prefix contains all items up to a frequency threshold. The threshold is computed from one row
    per distinct frequency, so a huge set is never sorted in a single task.
    """
    histogram_df = sets_df.groupBy("owner", "size", "holders").count()
    suffix_size = F.col("size") - F.sum("count").over(
        Window.partitionBy("owner").orderBy("holders")
    )

    def prefix_bound(min_overlap_ratio: float) -> Column:
        is_long_enough = (
            F.col("rest")
            < _tolerant_ceil(F.col("size") * min_overlap_ratio) - _EXTRA_PREFIX
        )
        return F.min(
            F.when(is_long_enough | (F.col("rest") == 0), F.struct("holders", "rest"))
        )

    bounds_df = (
        histogram_df.withColumn("rest", suffix_size)
        .groupBy("owner")
        .agg(
            prefix_bound(2 * min_jaccard / (1 + min_jaccard)).alias("as_small"),
            prefix_bound(min_jaccard).alias("as_big"),
        )
    )
    bounded_df = skew_join(sets_df.where("holders > 1"), bounds_df, ["owner"])
    return checkpoint_df(bounded_df.where("holders <= as_big.holders"))


def _generate_candidate_pairs(prefixes_df: DataFrame, min_jaccard: float) -> DataFrame:
    """Return pairs that could reach `min_jaccard` if all items after the shorter prefix matched."""
    small_df, big_df = (
        prefixes_df.where(f"holders <= as_{side}.holders").selectExpr(
            "id", "holders", f"owner AS {side}", f"size AS {side}_size", f"as_{side}"
        )
        for side in ("small", "big")
    )
    matches_df = (
        tiled_join(small_df, big_df, "id", "holders", "small", "big")
        .where("small_size < big_size OR (small_size = big_size AND small < big)")
        .where(F.col("small_size") >= _tolerant_ceil(F.col("big_size") * min_jaccard))
        .withColumn("rest", F.least("as_small", "as_big")["rest"])
        .selectExpr("small", "big", "small_size + big_size AS sizes", "rest")
    )
    min_overlap = _tolerant_ceil(F.col("sizes") * (min_jaccard / (1 + min_jaccard)))
    overlaps_df = matches_df.groupBy(*matches_df.columns).count()
    return overlaps_df.where(F.col("count") + F.col("rest") >= min_overlap).drop(
        "count", "rest"
    )


def _tolerant_ceil(bound: Column) -> Column:
    """Return the ceiling of `bound`, with a tolerance so floating-point error cannot raise it."""
    return F.ceil(bound - 1e-6)
