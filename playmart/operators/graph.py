"""A weighted graph, partitioned once and cached for iterative algorithms."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.rows import get_parallelism
from playmart.session import cached, checkpoint_df


@dataclass(frozen=True)
class Graph:
    """Edges (`src`, `dst`, `weight`, ...) between integer node IDs, partitioned by source.

    The edges of each node in `hubs` are salted into `parts` buckets to avoid skew.
    """

    edges: DataFrame
    hubs: list[int]
    parts: int

    def send(self, values: DataFrame) -> DataFrame:
        """Join each edge to its source `node`'s row in `values`, without shuffling the edges."""
        salt = F.explode(
            F.sequence(
                F.lit(0), _salt_count_for_node("node", self.hubs, self.parts) - 1
            )
        )
        sources = values.withColumn("part", salt).withColumnRenamed("node", "src")
        return self.edges.join(sources.hint("merge"), ["src", "part"]).drop("part")

    def multiply(self, values: DataFrame) -> DataFrame:
        """Compute the weighted sum of every value column over each `node`'s incoming edges."""
        sums = [
            F.expr(f"sum(weight * {name}) AS {name}")
            for name in values.drop("node").columns
        ]
        return self.send(values).groupBy(F.col("dst").alias("node")).agg(*sums)


@contextmanager
def laid_out(edges: DataFrame, min_task_edges: int = 20_000) -> Iterator[Graph]:
    """Partition, sort and cache `edges` for the duration of the `with` block.

    A hub is a node with more edges than the per-task target, so there are fewer hubs than tasks.
    """
    edges = checkpoint_df(edges)
    num_edges = edges.count()
    edges_per_task = max(
        math.ceil(num_edges / get_parallelism(edges.sparkSession)), min_task_edges
    )
    hub_degrees = dict(
        edges.groupBy("src").count().where(F.col("count") > edges_per_task).collect()
    )
    hubs = sorted(hub_degrees)
    num_salts = math.ceil(max(hub_degrees.values(), default=1) / edges_per_task)
    salt = F.pmod(F.hash("dst"), _salt_count_for_node("src", hubs, num_salts))
    # Spark doesn't treat a single partition as hash-partitioned, and would shuffle it on every join.
    num_partitions = max(math.ceil(num_edges / edges_per_task), 2)
    partitioned = edges.withColumn("part", salt).repartition(
        num_partitions, "src", "part"
    )
    with cached(partitioned.sortWithinPartitions("src", "part")) as cached_edges:
        yield Graph(cached_edges, hubs, num_salts)


def _salt_count_for_node(node_col: str, hubs: list[int], num_salts: int) -> Column:
    return F.when(F.col(node_col).isin(hubs), num_salts).otherwise(1)
