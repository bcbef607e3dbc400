"""Compare LSH candidates in bounded-size tasks and group matches into connected components.

Items are identified by `node`, and items that share a hash bucket are candidates. Candidate pairs
are never materialized. Each item is first compared with a single pivot, which resolves most of a
near-duplicate group in linear time. The rest are partitioned into cells and compared as arrays.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm.corpus import semi_join_keys
from playmart.operators.components import find_connected_components
from playmart.operators.joins import skew_join
from playmart.operators.rows import spread, get_parallelism
from playmart.session import materialize

# Role bit flags: within a cell, each `LEFT` row is compared with each `RIGHT` row of its group.
LEFT, RIGHT, BOTH = 1, 2, 3


def assign_bucket_pivots(items: DataFrame) -> DataFrame:
    """Return the `pivot` and its `standing` for each `node` and `table` with a shared bucket.

    `items` has `node` and `buckets` (one per hash table) and may contain duplicate nodes. A node's
    `standing` is a centrality score: the total size of its shared buckets. Each bucket's pivot is
    its highest-scoring member, so near-duplicates get the same pivot in most tables. All members of
    a pivot's buckets form one group, which is shuffled and compared once instead of once per table.
    """
    members = items.select("node", F.posexplode("buckets").alias("table", "bucket"))
    is_shared = F.min(F.xxhash64("node")) != F.max(F.xxhash64("node"))
    shared_buckets = (
        members.groupBy("bucket").agg(is_shared.alias("shared")).where("shared")
    )
    candidates = semi_join_keys(
        members, [members["bucket"]], materialize(shared_buckets.select("bucket"))
    )
    members = materialize(candidates.distinct())

    with_sizes = skew_join(members, members.groupBy("bucket").count(), ["bucket"])
    scored = with_sizes.withColumn(
        "standing", F.sum("count").over(Window.partitionBy("node"))
    )
    top_member = F.max(F.struct("standing", F.col("node").alias("pivot"))).alias("best")
    pivots = scored.groupBy("bucket").agg(top_member).select("bucket", "best.*")
    return skew_join(members, pivots, ["bucket"]).drop("bucket")


def select_leaders(
    members: DataFrame,
    contents: DataFrame,
    is_similar: Callable[[Column, Column], Column],
    load: Column,
) -> DataFrame:
    """Return each node's `load` and `leader`.

    The leader is the node's highest-scoring pivot if their `content` is similar, otherwise the
    node itself.
    """
    best_pivots = members.groupBy("node").agg(
        F.max(F.struct("standing", "pivot"))["pivot"].alias("pivot")
    )
    pivot_contents = contents.selectExpr("node AS pivot", "content AS pivot_content")
    pairs = skew_join(contents.join(best_pivots, "node"), pivot_contents, ["pivot"])
    matches_pivot = is_similar(F.col("content"), F.col("pivot_content"))
    leader = F.when(matches_pivot, F.col("pivot")).otherwise(F.col("node"))
    return materialize(pairs.select("node", leader.alias("leader"), load.alias("load")))


def with_leaders(members: DataFrame, leaders: DataFrame) -> DataFrame:
    """Add `leader`, `load` and `settled`, which is true if a member and its pivot share a leader."""
    pivot_leaders = leaders.selectExpr("node AS pivot", "leader AS main")
    joined = skew_join(members.join(leaders, "node"), pivot_leaders, ["pivot"])
    return joined.withColumn("settled", F.expr("leader = main")).drop(
        "main", "standing"
    )


def compare_candidate_pairs(
    members: DataFrame,
    contents: DataFrame,
    compare: Callable[[pa.Table], pa.Table],
    schema: str,
    tile_load: int,
) -> DataFrame:
    """Apply `compare` to cells that cover each pair of members in a group exactly once.

    `members` has `pivot` (the group key), `node`, `load` and `settled`; pairs of settled members
    may be skipped. `contents` holds the data to compare, keyed by `node`. Each cell has the columns
    of both plus `role`. Small groups share cells. Large groups are split into tiles of about
    `tile_load`, with one cell per pair of tiles, to distribute the work across many tasks.
    """
    group_loads = members.groupBy("pivot").agg(
        F.sum("load").alias("total"),
        F.sum(F.when(~F.col("settled"), F.col("load")).otherwise(0)).alias("open"),
    )
    group_loads = materialize(group_loads.where("open > 0"))
    small_group_load = (
        group_loads.where(F.col("total") <= tile_load).agg(F.sum("total")).first()[0]
        or 0
    )
    num_shared_cells = max(
        small_group_load // tile_load, get_parallelism(members.sparkSession)
    )

    # Unsettled members fill the first tiles; each of these is paired with itself and all later ones.
    unsettled_tiles = F.ceil(F.col("open") / tile_load)
    settled_tiles = F.ceil((F.col("total") - F.col("open")) / tile_load)
    node_hash = F.xxhash64("node")
    is_settled = F.col("settled")
    is_small = F.col("total") <= tile_load
    tile_index = F.when(is_settled, unsettled_tiles + F.pmod(node_hash, settled_tiles))
    num_paired_tiles = F.when(is_settled, unsettled_tiles).otherwise(
        unsettled_tiles + settled_tiles
    )
    tiled = skew_join(
        skew_join(members, group_loads, ["pivot"]), contents, ["node"]
    ).select(
        "*",
        F.when(is_small, 0)
        .otherwise(tile_index.otherwise(F.pmod(node_hash, unsettled_tiles)))
        .alias("own"),
        F.explode(
            F.sequence(F.lit(0), F.when(is_small, 0).otherwise(num_paired_tiles - 1))
        ).alias("other"),
    )
    tile_pair_hash = F.xxhash64(
        "pivot", F.least("own", "other"), F.greatest("own", "other")
    )
    cell = F.when(is_small, F.pmod(tile_pair_hash, F.lit(num_shared_cells))).otherwise(
        tile_pair_hash
    )
    role = (
        F.when(F.expr("own < other"), LEFT)
        .when(F.expr("own > other"), RIGHT)
        .otherwise(BOTH)
    )
    cells = tiled.withColumns({"cell": cell, "role": role}).drop(
        "total", "open", "own", "other"
    )
    return (
        spread(cells, "cell")
        .groupBy("cell")
        .applyInArrow(lambda table: compare(table), schema)
    )


def with_connected_components(
    df: DataFrame, edges: DataFrame, id_column: str
) -> DataFrame:
    """Add `component_id`, `group_size` and `kept` to a materialized DataFrame with a `node` column.

    Rows with the same node, or with nodes connected by `edges`, form a component identified by its
    smallest ID. Exactly one row per component is kept: the one with the smallest ID (nulls last),
    with ties broken by the smallest `serial`.
    """
    with_roots = skew_join(df, find_connected_components(edges), ["node"], "left")
    with_roots = with_roots.withColumn("root", F.coalesce("root", "node"))
    sort_key = F.struct(F.isnull(id_column), F.col(id_column).alias("id"), "serial")
    components = with_roots.groupBy("root").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("group_size")
    )
    return skew_join(with_roots, components, ["root"]).select(
        *df.columns,
        F.col("first.id").alias("component_id"),
        "group_size",
        (F.col("serial") == F.col("first.serial")).alias("kept"),
    )


def factorize_nodes(nodes: pa.ChunkedArray) -> np.ndarray:
    """Encode nodes as dense integer codes, so that equal nodes get the same code."""
    return nodes.combine_chunks().dictionary_encode().indices.to_numpy()


def find_local_components(
    num_rows: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest row index in each row's component, given the edges `src`-`dst`."""
    roots = np.arange(num_rows)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
