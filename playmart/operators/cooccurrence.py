"""Exact co-occurrence counts for frequent item pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import skew_join, tiled_join
from playmart.operators.rows import top_n_per_group, with_unique_ids
from playmart.session import checkpoint_df, materialize


def find_frequent_pairs(
    basket_items: DataFrame, min_support: int, large_basket_threshold: int = 500
) -> DataFrame:
    """Return all item pairs that co-occur in at least `min_support` baskets.

    `basket_items` has the columns `basket` and `item`. The result has `item_a` < `item_b`, their
    basket counts in `baskets_a` and `baskets_b`, and the co-occurrence count in `together`.

    Pair generation is quadratic in basket size, so three lossless optimizations are applied:

    1. Items below `min_support` are dropped.
    2. Each item is pruned from its `min_support - 1` largest baskets with more than
       `large_basket_threshold` items (prefix filtering). A frequent pair still co-occurs in its
       smallest common basket, and the pruned baskets are checked afterwards, so an outlier basket
       generates no pairs at all.
    3. The remainder of a large basket is tiled across multiple tasks.
    """
    basket_items = checkpoint_df(basket_items.select("basket", "item").distinct())
    support = basket_items.groupBy("item").agg(F.count("*").alias("baskets"))
    items = with_unique_ids(support.where(F.col("baskets") >= min_support), "id")
    with_sizes = materialize(
        _with_basket_sizes(
            skew_join(basket_items, items, ["item"]).select("basket", "id")
        )
    )

    is_large = F.col("size") > large_basket_threshold
    if with_sizes.where(is_large).isEmpty():
        pairs = _count_cooccurrences(with_sizes.withColumn("sat_out", F.lit(0)))
    else:
        pairs = _count_cooccurrences_pruned(
            with_sizes.where(~is_large), with_sizes.where(is_large), min_support
        )
    pairs = pairs.where(F.col("together") >= min_support)

    for side in "ab":
        item_lookup = items.selectExpr(
            f"id AS {side}", f"struct(item, baskets) AS of_{side}"
        )
        pairs = skew_join(pairs, item_lookup, [side])
    first = F.least("of_a", "of_b")
    second = F.greatest("of_a", "of_b")
    return pairs.select(
        first["item"].alias("item_a"),
        second["item"].alias("item_b"),
        "together",
        first["baskets"].alias("baskets_a"),
        second["baskets"].alias("baskets_b"),
    )


def _with_basket_sizes(basket_items: DataFrame) -> DataFrame:
    sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    return skew_join(basket_items, sizes.where("size > 1"), ["basket"])


def _count_cooccurrences(basket_items: DataFrame) -> DataFrame:
    """Count the baskets that contain each pair of IDs `a` < `b`."""
    left, right = (
        basket_items.selectExpr(
            "basket", "size", f"id AS {side}", f"sat_out AS sat_out_{side}"
        )
        for side in "ab"
    )
    pairs = tiled_join(left, right, "basket", "size", "a", "b").where("a < b")
    by_pair = pairs.groupBy(
        "a", "b", F.least("sat_out_a", "sat_out_b").alias("most_unseen")
    )
    return by_pair.agg(F.count("*").alias("together"))


def _count_cooccurrences_pruned(
    small_baskets: DataFrame, large_baskets: DataFrame, min_support: int
) -> DataFrame:
    """Like `_count_cooccurrences`, but skip each item's largest baskets when generating pairs."""
    largest = top_n_per_group(
        large_baskets, ["id"], [F.desc("size"), F.desc("basket")], min_support - 1
    )
    pruned = materialize(largest.drop("position"))
    pruned_baskets = F.sort_array(F.collect_list(F.struct("size", "basket"))).alias(
        "absent"
    )
    pruned_by_item = pruned.groupBy("id").agg(
        pruned_baskets, F.count("*").alias("sat_out")
    )

    retained = large_baskets.join(pruned, ["basket", "id"], "left_anti").drop("size")
    basket_items = skew_join(
        small_baskets.unionByName(_with_basket_sizes(retained)),
        pruned_by_item,
        ["id"],
        "left",
    )
    candidates = _count_cooccurrences(basket_items.fillna({"sat_out": 0}))
    candidates = materialize(
        candidates.where(F.col("together") + F.col("most_unseen") >= min_support)
    )

    # All items rank baskets in the same order, so every uncounted common basket is in the pruned
    # list of the item whose list starts with the smaller basket.
    unverified = candidates.where("most_unseen > 0")
    for side in "ab":
        unverified = skew_join(
            unverified,
            pruned_by_item.selectExpr(f"id {side}", f"absent of_{side}"),
            [side],
        )
    probes = unverified.selectExpr(
        "a",
        "b",
        "IF(of_a[0] <= of_b[0], b, a) AS id",
        "explode(IF(of_a[0] <= of_b[0], of_a.basket, of_b.basket)) AS basket",
    )
    matches = skew_join(probes, large_baskets, ["basket", "id"], "left_semi")
    counts = candidates.select("a", "b", "together").union(
        matches.selectExpr("a", "b", "1L")
    )
    return counts.groupBy("a", "b").agg(F.sum("together").alias("together"))
