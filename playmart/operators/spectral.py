"""Spectral node embeddings for a weighted graph, by subspace iteration (Halko et al., 2011)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.vectors import dot, l2_normalize
from playmart.operators.neighbourhoods import neighbourhoods
from playmart.session import checkpoint_df, materialize

# The fraction of its own vector that a node retains in each iteration, which damps oscillation.
_SELF_LOOP_WEIGHT = 0.1


def compute_spectral_embeddings(
    edges_df: DataFrame, dimensions: int, iterations: int
) -> DataFrame:
    """Return a unit-length embedding `vector` for each `node`.

    `edges_df` (`src`, `dst`, `weight`) must list each edge in both directions.

    Hash-initialised vectors converge toward the leading eigenvectors of the degree-normalised
    graph, so nodes with similar neighbourhoods get similar embeddings. The vectors stay distributed
    and are checkpointed in every iteration; only a `dimensions` by `dimensions` matrix is collected.
    """
    degree_aggs = F.sum("weight").alias("strength"), F.count("*").alias("degree")
    nodes_df = materialize(edges_df.groupBy(F.expr("src node")).agg(*degree_aggs))
    # Regularise with the mean so that low-degree nodes do not dominate the leading eigenvectors.
    reg_degree = F.col("strength") + (nodes_df.agg(F.avg("strength")).first()[0] or 0.0)
    # Vectors are stored scaled by sqrt(reg_degree) between iterations, so edges need no scaling.
    self_loops_df = nodes_df.select("node", "node", _SELF_LOOP_WEIGHT * reg_degree)

    dim_cols = [f"x{i}" for i in range(dimensions)]
    dim_exprs = {
        x: F.expr(f"hash(node, '{x}') * sqrt(strength)") / F.sqrt(reg_degree)
        for x in dim_cols
    }
    with neighbourhoods(edges_df.union(self_loops_df), nodes_df) as graph:
        vectors_df = graph.routes
        for _ in range(iterations):
            vectors_df, dim_exprs = graph.multiply(vectors_df, dim_exprs), {
                x: F.col(x) / reg_degree for x in dim_cols
            }
        unscaled_cols = (
            (expr * F.sqrt(reg_degree)).alias(x) for x, expr in dim_exprs.items()
        )
        vectors_df = checkpoint_df(vectors_df.select("node", *unscaled_cols))
    whitened_cols = (
        dot(F.array(*dim_cols), F.lit(weights))
        for weights in _compute_whitening_matrix(vectors_df, dim_cols)
    )
    whitened_df = vectors_df.select("node", F.array(*whitened_cols).alias("vector"))
    return whitened_df.withColumn("vector", l2_normalize("vector"))


def _compute_whitening_matrix(vectors_df: DataFrame, dim_cols: list[str]) -> np.ndarray:
    """Return the whitening matrix that decorrelates the dimensions and equalises their scale."""
    exploded_df = vectors_df.select(
        *dim_cols, F.posexplode(F.array(*dim_cols)).alias("axis", "value")
    )
    gram_df = exploded_df.groupBy("axis").agg(
        *(F.expr(f"sum(value * {dim})") for dim in dim_cols)
    )
    gram = np.zeros((len(dim_cols), len(dim_cols)))
    for dim_index, *dot_products in gram_df.collect():
        gram[dim_index] = dot_products
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    nonzero_mask = eigenvalues > eigenvalues.max() * 1e-12
    return (
        eigenvectors[:, nonzero_mask]
        / np.sqrt(eigenvalues[nonzero_mask])
        @ eigenvectors[:, nonzero_mask].T
    )
