"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import skew_join
from playmart.session import materialize


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` of an undirected, two-column edge list to its component's minimum, `root`.

    Roots themselves are omitted. The number of iterations is logarithmic in the path length, and
    a node's neighbours are only ever aggregated to their minimum, never collected into a list.
    """
    src_col, dst_col = edge_list.columns
    edges = edge_list.select(
        F.greatest(src_col, dst_col), F.least(src_col, dst_col)
    ).toDF("node", "root")
    edges = materialize(edges.where("node != root").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    joined = skew_join(edges, min_neighbours, ["root"], "left")
    return joined.selectExpr("node", "coalesce(lowest, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    joined = skew_join(edges, min_neighbours, ["node"])
    return joined.selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, points)")
    nodes = endpoints.groupBy("id").agg(
        F.count("*").alias("edges"), F.max("points").alias("points")
    )
    return nodes.where("points AND edges > 1").isEmpty()
