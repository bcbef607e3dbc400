"""A graph partitioned for aggregating wide node values, which cost more to shuffle than edges."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import split_by_membership
from playmart.session import cached, checkpoint_df, settings

_MIN_CELL_EDGES = 20_000
_MAX_CELL_EDGES = 4_000_000
# Nodes with consecutive IDs are often related, so ranges of this length are co-located.
_NODES_PER_RANGE = 256


@dataclass(frozen=True)
class PartitionedAdjacency:
    """Edges in `cells` partitions, with `routes` mapping each node to the partitions reading it."""

    edges: DataFrame
    routes: DataFrame
    cells: int

    def multiply(self, values: DataFrame, terms: Mapping[str, Column]) -> DataFrame:
        """Return `routes` with the weighted sums of `terms` over each node's incoming edges.

        `terms` are expressions over the source node's row in `values`, which is either `routes` or
        a previous result. That row is shuffled once per partition that reads it, not once per edge.
        """
        replicated = values.withColumn("cell", F.explode("readers")).drop(
            "readers", "is_hub"
        )
        replicated = replicated.repartitionById(self.cells, "cell")
        joined = self.edges.withColumnRenamed("src", "node").join(
            replicated.hint("merge"), ["cell", "node"]
        )
        sums = [
            F.sum(F.col("weight") * term).alias(name) for name, term in terms.items()
        ]
        aggregated = joined.groupBy("cell", F.col("dst").alias("node")).agg(*sums)
        non_hubs = self.routes.where("NOT is_hub")
        hubs = self.routes.where("is_hub")
        with_routes = aggregated.join(
            non_hubs.hint("shuffle_hash"), ["cell", "node"], "left"
        )
        # By default Spark would reshuffle rows already co-partitioned by cell, on cell and node.
        copartition_conf = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
        with settings(values.sparkSession, copartition_conf):
            partial_sums = checkpoint_df(with_routes)
        hub_sums = partial_sums.where("is_hub IS NULL").groupBy("node")
        hub_sums = hub_sums.agg(*(F.sum(name).alias(name) for name in terms)).join(
            hubs, "node"
        )
        return partial_sums.where("NOT is_hub").unionByName(hub_sums)


@contextmanager
def neighbourhoods(
    edges: DataFrame, nodes: DataFrame
) -> Iterator[PartitionedAdjacency]:
    """Partition and cache `edges` (`src`, `dst`, `weight`) for the duration of the `with` block.

    `nodes` has `node`, `degree` and any extra columns to include in the routing table. Every node
    must have both incoming and outgoing edges. Edges are partitioned by destination, so sums are
    partition-local. Edges into a hub are partitioned by source instead, and the hub's partial sums
    are combined afterwards.
    """
    num_edges = nodes.agg(F.sum("degree")).first()[0] or 0
    num_cores = edges.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        2,
        min(num_cores, num_edges // _MIN_CELL_EDGES),
        math.ceil(num_edges / _MAX_CELL_EDGES),
    )

    def partition_id(node_col: str) -> Column:
        return F.pmod(
            F.hash(F.expr(f"{node_col} div {_NODES_PER_RANGE}")), F.lit(num_partitions)
        )

    hubs = nodes.where(F.col("degree") > 2 * num_partitions).select("node")
    hub_edges, other_edges = split_by_membership(edges, hubs.toDF("dst"))
    assigned = hub_edges.withColumn("cell", partition_id("src")).union(
        other_edges.withColumn("cell", partition_id("dst"))
    )
    with cached(
        assigned.repartitionById(num_partitions, "cell").sortWithinPartitions(
            "cell", "src"
        )
    ) as cached_edges:
        partitions_by_node = (
            cached_edges.select(F.col("src").alias("node"), "cell")
            .distinct()
            .groupBy("node")
        )
        hub_nodes, other_nodes = split_by_membership(nodes, hubs)
        flagged = hub_nodes.selectExpr("*", "true AS is_hub").union(
            other_nodes.selectExpr("*", "false")
        )
        routes = flagged.join(
            partitions_by_node.agg(F.collect_list("cell").alias("readers")), "node"
        )
        routes = routes.withColumn("cell", partition_id("node"))
        with cached(routes.repartitionById(num_partitions, "cell")) as cached_routes:
            # Populate the caches: the planner only uses their partitioning once they are filled.
            cached_routes.count()
            yield PartitionedAdjacency(cached_edges, cached_routes, num_partitions)
