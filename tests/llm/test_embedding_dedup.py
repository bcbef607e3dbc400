"""Check similarity links and connected components against a brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from playmart.llm import embedding_dedup
from playmart.llm.embedding_dedup import SignHasher, find_embedding_duplicates
from tests.comparing import assert_same_rows
from tests.llm.samples import make_df, find_connected_components

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>, label int, node string"


def test_clusters_chains_and_duplicates_match_brute_force(spark, without_broadcasts):
    rng = np.random.default_rng(1)
    cluster = rng.normal(size=24) + rng.normal(
        0, [[0.13], [0.13], [0.05]] * 50, (150, 24)
    )
    angles = np.arange(25)[:, None] * 0.15
    chain = np.cos(angles) * np.eye(24)[0] + np.sin(angles) * np.eye(24)[1]
    points = np.vstack(
        [cluster, chain, rng.normal(size=(80, 24)), cluster[[0] * 30], 3 * chain]
    )
    labels = (np.arange(len(points)) % 7 == 1) & (np.arange(len(points)) < 150)
    order = rng.permutation(len(points))
    points = points[order]
    labels = labels[order].astype(int)

    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    roots = find_connected_components(len(points), zip(*np.nonzero(adjacency)))
    link_counts = (adjacency.sum(axis=1) - 1).tolist()
    expected = [
        (n, link_counts[n], r, n == r, roots.count(r)) for n, r in enumerate(roots)
    ]
    vectors_df = make_df(
        spark,
        EMBEDDING_SCHEMA,
        zip(range(len(points)), points.tolist(), labels.tolist()),
    )
    assert_same_rows(find_embedding_duplicates(vectors_df, tile_rows=40), expected)


def test_counts_links_in_dense_cluster_without_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "_link_cell", lambda cell, threshold: 1 / 0)
    cluster = 1 + np.random.default_rng(2).normal(0, 0.02, (3000, 16))
    vectors_df = make_df(
        spark,
        EMBEDDING_SCHEMA,
        [(n, vector, 1) for n, vector in enumerate(cluster.tolist())],
    )
    assert find_embedding_duplicates(vectors_df).select(
        "n_links", "component_id"
    ).distinct().collect() == [(2999, 0)]


def test_invalid_and_dissimilar_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    isolated_rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    isolated_rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0, 0.0], 1),
    ]
    isolated_rows += [(23, [0.9799, -math.sqrt(1 - 0.9799**2)], 1)]
    similar_rows = [
        (30, [1e300, 0.0], 1),
        (30, [1e300, 0.0], 1),
        (None, [1e-300, 0.0], 1),
    ]
    similar_rows += [(31, [0.9801, math.sqrt(1 - 0.9801**2)], 1)]
    expected = [(n, 0, n, True, 1) for n, *_ in isolated_rows]
    expected += [
        (n, 3, 30, index == 0, 4) for index, (n, *_) in enumerate(similar_rows)
    ]
    assert_same_rows(
        find_embedding_duplicates(
            make_df(spark, EMBEDDING_SCHEMA, isolated_rows + similar_rows)
        ),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_embedding_duplicates(make_df(spark, EMBEDDING_SCHEMA, [])).collect() == []
    )


@pytest.mark.parametrize("vectors", [10, 10**5, 10**10])
def test_lsh_false_negative_rate_is_bounded_across_dataset_sizes(vectors):
    hasher = SignHasher.sized_for(vectors, 0.98, 1e-6)
    assert (1 - (1 - math.acos(0.98) / math.pi) ** hasher.bits) ** hasher.tables <= 1e-6
    assert 2**hasher.bits > vectors
