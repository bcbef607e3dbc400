"""Find near-duplicate embeddings with random-hyperplane LSH (Charikar, 2002).

Each hash table keys a vector by the signs of its projections onto random hyperplanes. Vectors that
share a key in any table are compared exactly, and matches are merged into connected components.

By the triangle inequality, vectors within half the threshold angle of a common leader are all
linked to each other. They are counted as one cluster (`ball`), so a dense cluster costs only one
comparison per vector.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.candidates import (
    BOTH,
    LEFT,
    RIGHT,
    select_leaders,
    compare_candidate_pairs,
    find_local_components,
    factorize_nodes,
    assign_bucket_pivots,
    with_connected_components,
    with_leaders,
)
from playmart.llm.corpus import content_hash
from playmart.operators.joins import skew_join
from playmart.operators.rows import with_unique_ids
from playmart.session import materialize

_HASH_BATCH_SIZE = 1024
_EPSILON = 1e-12


@dataclass(frozen=True)
class SignHasher:
    """Hashes each vector to `tables` keys of `bits` sign bits each.

    The hyperplanes are determined by `seed` and the vector dimension.
    """

    bits: int
    tables: int
    seed: int = 0

    @classmethod
    def sized_for(
        cls, num_vectors: int, threshold: float, miss_rate: float
    ) -> "SignHasher":
        """Choose enough bits to make false positives rare and enough tables to meet `miss_rate`."""
        bits = min(num_vectors.bit_length() + 6, 62)
        collision_prob = (1 - math.acos(threshold) / math.pi) ** bits
        return cls(
            bits,
            (
                math.ceil(math.log(miss_rate, 1 - collision_prob))
                if collision_prob < 1
                else 1
            ),
        )

    def keys(self, vectors: pa.Array) -> pa.Array:
        keys = np.zeros((len(vectors), self.tables), np.int64)
        dimensions = vectors.value_lengths().to_numpy()
        for dimension in np.unique(dimensions):
            rng = np.random.default_rng([self.seed, dimension])
            planes = rng.standard_normal((dimension, self.tables * self.bits))
            indices = np.flatnonzero(dimensions == dimension)
            for batch in np.array_split(
                indices, math.ceil(len(indices) / _HASH_BATCH_SIZE)
            ):
                signs = (_normalize_rows(vectors.take(batch)) @ planes > 0).reshape(
                    -1, self.bits
                )
                keys[batch] = (signs @ (1 << np.arange(self.bits))).reshape(
                    len(batch), -1
                )
        return pa.ListArray.from_arrays(
            np.arange(len(keys) + 1) * self.tables, keys.ravel()
        )


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.98,
    miss_rate: float = 1e-6,
    tile_rows: int = 1024,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id`, `kept` and `group_size` for each input row.

    Two rows are linked if they have the same `label` and the cosine similarity of their `embedding`
    values, in double precision, is at least `threshold`. A pair exactly at the threshold is missed
    with probability `miss_rate`, and more similar pairs far less often. `component_id` is the
    smallest ID in the row's connected component.

    A row has no links if its label is null, or if its vector is null, empty, zero, or contains a
    null, infinite or NaN element. Vectors of different dimensions are never linked. Duplicate rows
    are linked to each other. One row per component is kept, preferring non-null IDs. Other columns
    are ignored.
    """
    vector = F.col("embedding").cast("array<double>")
    node_id = content_hash(F.to_json(F.struct("label", "embedding")))
    is_valid = F.col("label").isNotNull() & _is_finite_nonzero(vector)
    with_nodes = vectors.select(
        "vec_id", "label", "embedding", F.when(is_valid, node_id).alias("node")
    )
    df = with_unique_ids(with_nodes, "serial")

    hasher = SignHasher.sized_for(df.count(), threshold, miss_rate)
    keys = F.arrow_udf(hasher.keys, "array<bigint>")("embedding")
    buckets = F.transform(
        "keys", lambda key, table: F.xxhash64("label", "size", table, key)
    )
    distinct_vectors = materialize(
        df.where("node IS NOT NULL")
        .groupBy("node", "label", "embedding")
        .agg(F.count("*").alias("copies"))
        .withColumns({"keys": keys, "size": F.size("embedding")})
        .select(
            "node",
            F.col("embedding").alias("content"),
            "copies",
            buckets.alias("buckets"),
        )
    )
    members = assign_bucket_pivots(distinct_vectors).groupBy(
        "pivot", "standing", "node"
    )
    members = materialize(members.agg(F.collect_list("table").alias("tables")))
    in_cluster = F.arrow_udf(
        lambda a, b: _is_within_half_angle(a, b, threshold), "boolean"
    )
    leaders = select_leaders(members, distinct_vectors, in_cluster, load=F.lit(1))
    cell_matches = compare_candidate_pairs(
        with_leaders(members, leaders),
        distinct_vectors,
        partial(_link_cell, threshold=threshold),
        "node binary, root binary, links bigint",
        tile_rows,
    )
    matches = materialize(
        cell_matches.groupBy("node", "root").agg(F.sum("links").alias("links"))
    )

    link_counts = matches.select("node", "links").union(
        _count_intra_cluster_links(distinct_vectors, leaders)
    )
    link_counts = link_counts.groupBy("node").agg(F.sum("links").alias("n_links"))
    singleton_node = F.col("serial").cast("string").cast("binary")
    df = df.select("vec_id", "serial", F.coalesce("node", singleton_node).alias("node"))
    edges = matches.select("node", "root").union(leaders.select("node", "leader"))
    components = with_connected_components(df, edges, "vec_id")
    with_counts = skew_join(components, link_counts, ["node"], "left").fillna(
        {"n_links": 0}
    )
    return with_counts.select("vec_id", "n_links", "component_id", "kept", "group_size")


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return is_finite & F.exists(vector, lambda x: x != 0)


def _normalize_rows(vectors: pa.Array) -> np.ndarray:
    """Return a zero-padded matrix of unit vectors. Max-abs scaling first prevents overflow."""
    dimensions = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(dimensions), dimensions.max()))
    matrix[np.arange(dimensions.max()) < dimensions[:, None]] = (
        vectors.flatten().to_numpy()
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _is_within_half_angle(
    left: pa.Array, right: pa.Array, threshold: float
) -> pa.Array:
    cosines = (_normalize_rows(left) * _normalize_rows(right)).sum(axis=1)
    return pa.array(cosines > math.cos(math.acos(threshold) / 2) + _EPSILON)


def _count_intra_cluster_links(
    distinct_vectors: DataFrame, leaders: DataFrame
) -> DataFrame:
    """For each `node`, count the other rows in its cluster, including its exact duplicates."""
    joined = distinct_vectors.join(leaders, "node", "left")
    assignments = joined.selectExpr("node", "copies", "coalesce(leader, node) AS ball")
    cluster_links = assignments.groupBy("ball").agg(F.expr("sum(copies) - 1 AS links"))
    return skew_join(assignments, cluster_links, ["ball"]).select("node", "links")


def _link_cell(cell: pa.Table, threshold: float) -> pa.Table:
    """Return each `node` linked outside its cluster, with its local `root` and `links` count."""
    groups = factorize_nodes(cell["pivot"])
    clusters = factorize_nodes(cell["leader"])
    roles = cell["role"].to_numpy()
    normalized = _normalize_rows(cell["content"].combine_chunks())
    left = np.flatnonzero(roles & LEFT)
    right = np.flatnonzero(roles & RIGHT)
    is_match = (normalized[left] @ normalized[right].T >= threshold) & (
        groups[left, None] == groups[right]
    )
    is_match &= clusters[left, None] != clusters[right]
    src, dst = (
        side[indices] for side, indices in zip((left, right), np.nonzero(is_match))
    )
    is_canonical = (roles[src] != BOTH) | (src < dst)
    src, dst = src[is_canonical], dst[is_canonical]
    roots = find_local_components(len(cell), src, dst)

    should_count = _is_first_shared_bucket(cell, src, dst)
    src = src[should_count]
    dst = dst[should_count]
    copies = cell["copies"].to_numpy()
    link_counts = np.bincount(src, copies[dst], len(cell))
    link_counts = (link_counts + np.bincount(dst, copies[src], len(cell))).astype(
        np.int64
    )
    result = pa.table(
        {"node": cell["node"], "root": cell["node"].take(roots), "links": link_counts}
    )
    return result.filter((link_counts > 0) | (roots != np.arange(len(cell))))


def _is_first_shared_bucket(
    cell: pa.Table, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return a mask of the pairs whose first shared bucket belongs to the current group.

    A pair can appear in several groups, so this prevents double counting.
    """
    buckets = (
        cell["buckets"].combine_chunks().flatten().to_numpy().reshape(len(cell), -1)
    )
    tables = cell["tables"].combine_chunks()
    in_group = np.zeros(buckets.shape, bool)
    in_group[tables.value_parent_indices().to_numpy(), tables.flatten().to_numpy()] = (
        True
    )
    mask = np.zeros(len(src), bool)
    pending = np.arange(len(src))
    for table, keys in enumerate(buckets.T):
        same_bucket = keys[src[pending]] == keys[dst[pending]]
        mask[pending[same_bucket]] = in_group[src[pending[same_bucket]], table]
        pending = pending[~same_bucket]
    return mask
