"""PageRank of a weighted graph."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.graph import laid_out
from playmart.operators.joins import skew_join
from playmart.session import checkpoint_df


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Add each `node`'s PageRank `score` after a fixed number of `iterations` from uniform scores.

    `edges` has the columns `src`, `dst` and `weight`. Every iteration is checkpointed, so an
    executor failure loses at most that iteration.

    Teleportation and dangling nodes both add the same mass to every node, which depends on a
    global sum. The iterations omit this term and only propagate one unit of mass per node along
    the edges. Scores are linear in these walks, so the teleport shares are computed afterwards,
    and no iteration blocks on a global aggregation.
    """
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("leaving"))
    transition_weight = (F.col("weight") / F.col("leaving") * damping).alias("weight")
    walks = [nodes.select("node", F.lit(1.0).alias("amount"))]
    with laid_out(
        skew_join(edges, out_weights, ["src"]).select("src", "dst", transition_weight)
    ) as graph:
        for _ in range(iterations):
            walks.append(checkpoint_df(graph.multiply(walks[-1])))

    indexed_walks = (
        walk.withColumn("step", F.lit(step)) for step, walk in enumerate(walks)
    )
    steps = reduce(DataFrame.union, indexed_walks)
    teleport_shares = _compute_teleport_shares(
        dict(steps.groupBy("step").sum("amount").collect()), iterations
    )
    score = F.sum(F.col("amount") * F.lit(teleport_shares)[F.col("step")])
    return nodes.join(steps.groupBy("node").agg(score.alias("score")), "node")


def _compute_teleport_shares(
    mass_by_step: dict[int, float], iterations: int
) -> list[float]:
    """Return the teleport mass added to each node 0, 1, ... iterations before the end.

    `mass_by_step` holds the total mass left after each step, starting from one unit per node.
    Each iteration adds just enough mass for the scores to sum to 1.
    """
    shares: list[float] = []
    for _ in range(iterations + 1):
        remaining_mass = sum(
            share * mass_by_step.get(step, 0.0)
            for step, share in enumerate(shares, start=1)
        )
        shares.insert(0, (1 - remaining_mass) / mass_by_step.get(0, 1.0))
    return shares
