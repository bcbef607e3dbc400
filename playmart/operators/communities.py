"""Community detection on the item-basket graph, without generating item pairs.

Label propagation over both items and baskets maximizes bipartite modularity (Barber, 2007): the
fraction of edges within communities minus the fraction expected at random. A hub's community has a
high expected fraction, so it doesn't absorb the graph as it would under majority voting. Each
iteration propagates labels to baskets, merges communities, and propagates labels back to items.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.graph import Graph, laid_out
from playmart.operators.joins import skew_join
from playmart.operators.rows import with_unique_ids
from playmart.session import materialize

# Votes for nodes above this degree are aggregated across multiple tasks to avoid skew.
_HUB_DEGREE_THRESHOLD = 10_000


def detect_communities(basket_items: DataFrame, tolerance: float = 0.002) -> DataFrame:
    """Assign a `community` to each `item`, given distinct rows of `basket` and integer `item`.

    Stops when an iteration improves modularity by less than `tolerance`. Each iteration is linear
    in the row count and is materialized, so an executor failure loses at most that iteration.
    """
    edges = _build_bipartite_edges(materialize(basket_items))
    num_edges, modularity = max(edges.count(), 1), 0.0
    items = edges.selectExpr(
        "item AS node", "item_links AS links", "item AS community"
    ).distinct()
    with (
        laid_out(
            edges.selectExpr("item src", "basket dst", "basket_links links")
        ) as to_baskets,
        laid_out(
            edges.selectExpr("basket src", "item dst", "item_links links")
        ) as to_items,
    ):
        for iteration in count():
            baskets = materialize(_propagate_labels(to_baskets, items, num_edges))
            if iteration:
                merges = _find_community_merges(to_baskets, items, baskets, num_edges)
                with_targets = skew_join(baskets, merges, ["community"], "left")
                merged_label = F.coalesce("target", "community").alias("community")
                baskets = materialize(
                    with_targets.select("node", "links", merged_label)
                )
            items = materialize(_propagate_labels(to_items, baskets, num_edges))
            previous, modularity = (
                modularity,
                (items.agg(F.sum("gain")).first()[0] or 0) / num_edges,
            )
            if modularity < previous + tolerance:
                return items.selectExpr("node AS item", "community")


def _build_bipartite_edges(basket_items: DataFrame) -> DataFrame:
    """Replace each `basket` with a numeric ID and add the degrees of both endpoints."""
    baskets = with_unique_ids(
        basket_items.groupBy("basket").agg(F.count("*").alias("basket_links")), "number"
    )
    items = basket_items.groupBy("item").agg(F.count("*").alias("item_links"))
    edges = skew_join(basket_items, baskets, ["basket"]).withColumn(
        "basket", F.col("number")
    )
    return materialize(skew_join(edges.drop("number"), items, ["item"]))


def _propagate_labels(
    graph: Graph, source_labels: DataFrame, num_edges: int
) -> DataFrame:
    """Assign each destination `node` the neighbouring `community` with the highest modularity gain.

    Edges are not shuffled. Votes for a non-hub node are shuffled once for both aggregations.
    """
    sizes = source_labels.groupBy("community").agg(F.sum("links").alias("size"))
    votes = graph.send(
        skew_join(source_labels.select("node", "community"), sizes, ["community"])
    )
    votes = votes.selectExpr("dst AS node", "links", "community", "size")
    gain = (F.col("count") - F.col("links") / num_edges * F.col("size")).alias("gain")

    def select_best_labels(node_votes: DataFrame) -> DataFrame:
        candidates = (
            node_votes.groupBy(*node_votes.columns).count().groupBy("node", "links")
        )
        best = candidates.agg(F.max(F.struct(gain, "community")).alias("best"))
        return best.select("node", "links", "best.*")

    is_hub = F.col("links") > _HUB_DEGREE_THRESHOLD
    return select_best_labels(votes.where(~is_hub).repartition("node")).union(
        select_best_labels(votes.where(is_hub))
    )


def _find_community_merges(
    to_baskets: Graph, items: DataFrame, baskets: DataFrame, num_edges: int
) -> DataFrame:
    """Return each `community` to merge and the `target` it merges into.

    Each community proposes the target with the highest modularity gain. Mutual proposals merge, and
    a community with no incoming proposal joins its target. Longer chains wait for later iterations.
    """
    labelled = to_baskets.send(items.selectExpr("node", "community AS a")).select(
        "dst", "a"
    )
    labelled = skew_join(
        labelled, baskets.selectExpr("node AS dst", "community AS b"), ["dst"]
    )
    # The gain is symmetric, so compute it once per unordered pair.
    cross_edges = labelled.where("a != b").selectExpr(
        "least(a, b) community", "greatest(a, b) target"
    )
    degrees = items.selectExpr("community", "links AS items", "0L AS baskets")
    degrees = degrees.union(baskets.selectExpr("community", "0L", "links")).groupBy(
        "community"
    )
    sizes = degrees.agg(
        F.expr("struct(sum(items) AS items, double(sum(baskets)) AS baskets) AS own")
    )
    pairs = skew_join(
        cross_edges.groupBy("community", "target").count(), sizes, ["community"]
    )
    pairs = skew_join(pairs, sizes.toDF("target", "its"), ["target"])
    gain = F.expr(
        f"count - (own.items * its.baskets + its.items * own.baskets) / {num_edges} AS gain"
    )
    gains = pairs.select("community", "target", gain).where("gain > 0")
    both_directions = (
        "stack(2, community, target, target, community) AS (community, target)"
    )
    candidates = gains.selectExpr(both_directions, "gain").groupBy("community")
    proposals = materialize(
        candidates.agg(F.expr("max(struct(gain, target)).target AS target"))
    )

    two_hop = skew_join(proposals, proposals.toDF("target", "answer"), ["target"])
    mutual_merges = two_hop.where("community = answer AND community > target").select(
        proposals.columns
    )
    targets = proposals.selectExpr("target AS community").distinct()
    leaves = proposals.join(targets, "community", "left_anti")
    leaf_merges = skew_join(
        leaves, mutual_merges.toDF("target", "onward"), ["target"], "left"
    )
    return mutual_merges.union(
        leaf_merges.select("community", F.coalesce("onward", "target"))
    )
