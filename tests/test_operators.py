"""Compare the operators with brute-force reference implementations in plain Python."""

from collections import Counter, defaultdict
from itertools import combinations, product
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from playmart.operators.components import find_connected_components
from playmart.operators.cooccurrence import find_frequent_pairs
from playmart.operators.edits import edit_distance_join
from playmart.operators.graph import laid_out
from playmart.operators.pagerank import pagerank
from playmart.operators.rows import with_row_numbers, repeat_rows
from playmart.operators.sequences import SlicedWindow
from playmart.operators.similarity import find_similar_sets
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.records import make_inferred_df


def edit_distance(source, target):
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    prev_costs[j] + (source_char != target_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def test_row_numbers_are_consecutive_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(3000, numPartitions=7).selectExpr(
        "IF(id % 3 = 0, 0, hash(id)) AS value"
    )
    numbered_df = with_row_numbers(df, ["value"], "number")
    assert_same_rows(numbered_df, enumerate(sorted(row.value for row in df.collect())))


def test_rows_are_repeated_across_chunks(spark):
    df = make_inferred_df(spark, "name times", [("a", 7), ("b", 0), ("c", 3)])
    expected = [*product("a", range(7)), *product("c", range(3))]
    assert (
        collect_sorted_rows(repeat_rows(df, "times", "copy", chunk_rows=3)) == expected
    )


def test_sliced_window_matches_native_window(spark):
    df = (
        spark.range(400)
        .where("hash(id, 1) % 3 = 0 OR id < 60")
        .selectExpr(
            "abs(hash(id)) % 3 AS key",
            "id",
            "IF(hash(id, 2) % 6 = 0, id, NULL) AS mark",
        )
    )
    sliced_window = SlicedWindow(["key"], ["id"], F.expr("id div 16"))
    native_window = Window.partitionBy("key").orderBy("id")
    nearest_columns = [F.expr(f"{func}(mark) IGNORE NULLS") for func in ("lag", "lead")]
    for result_df, columns in (
        (sliced_window.with_next(df, ["mark"]), [F.lead(F.struct("mark"))]),
        (sliced_window.with_previous(df, ["mark"]), [F.lag(F.struct("mark"))]),
        (sliced_window.with_row_number(df, "number"), [F.row_number()]),
        (sliced_window.with_nearest(df, "mark"), nearest_columns),
    ):
        assert_same_rows(
            result_df,
            df.select("*", *(c.over(native_window) for c in columns)).collect(),
        )


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = Random(1).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((199, leaf) for leaf in range(100, 199)),
        (500, 500),
    ]
    expected = [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in range(101, 200)
    ]
    assert_same_rows(
        find_connected_components(make_inferred_df(spark, "a b", edges)), expected
    )


@pytest.mark.parametrize("large_basket", [0, 6, 500])
def test_frequent_pairs_are_exact_for_any_large_basket_threshold(spark, large_basket):
    rng = Random(large_basket)
    sizes = [25, 20, 12, 12, *range(1, 10), *[4] * 30]
    baskets = [rng.sample(range(25), size) for size in sizes]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    support = Counter(item for basket in baskets for item in basket)
    expected = [
        (a, b, n, support[a], support[b]) for (a, b), n in pair_counts.items() if n >= 4
    ]
    basket_items = [
        (basket_id, item)
        for basket_id, basket in enumerate(baskets)
        for item in basket * 2
    ]
    pairs_df = find_frequent_pairs(
        make_inferred_df(spark, "basket item", basket_items), 4, large_basket
    )
    assert 0 < len(expected) < len(pair_counts)
    assert_same_rows(pairs_df, expected)


@pytest.mark.parametrize("threshold", [0.3, 0.5, 1.0])
def test_similar_sets_match_brute_force(spark, threshold):
    rng = Random(3)
    item_pools = [rng.sample(range(1, 150), 14) for _ in range(12)]
    sets = [
        {0, *rng.sample(rng.choice(item_pools), rng.randint(2, 14))} for _ in range(120)
    ]
    sets += sets[:5]
    expected = [
        (a, b, len(set_a & set_b), len(set_a & set_b) / len(set_a | set_b))
        for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2)
        if min(len(set_a), len(set_b)) >= 4
        and len(set_a & set_b) / len(set_a | set_b) >= threshold
    ]
    owner_items = [(owner, item) for owner, items in enumerate(sets) for item in items]
    assert expected
    assert_same_rows(
        find_similar_sets(
            make_inferred_df(spark, "owner item", owner_items), threshold, 4
        ),
        expected,
    )


@pytest.mark.parametrize("max_edits, crowd", [(1, 100), (2, 100), (2, 1)])
def test_edit_distance_join_matches_brute_force(spark, max_edits, crowd):
    rng = Random(max_edits)
    texts = {
        "".join(rng.choices("ab\U0001f3b5", k=rng.randrange(9))) for _ in range(120)
    }
    rows = [(len(text) % 2 * rng.randrange(2), text) for text in sorted(texts)]
    expected = [
        (left_key, left_text, right_text, edit_distance(left_text, right_text))
        for (left_key, left_text), (right_key, right_text) in product(rows, rows)
        if left_key == right_key and edit_distance(left_text, right_text) <= max_edits
    ]
    left_df = make_inferred_df(spark, "key typed", rows)
    right_df = make_inferred_df(spark, "key listed", rows)
    matches_df = edit_distance_join(
        left_df, right_df, ["key"], "typed", "listed", max_edits, crowd
    )
    assert_same_rows(matches_df, expected)


def test_hub_splitting_preserves_matrix_vector_product(spark):
    edges = [(0, leaf, 2.0) for leaf in range(1, 200)] + [
        (n, n % 7, 0.5) for n in range(1, 50)
    ]
    expected = defaultdict(float)
    for source, target, weight in edges:
        expected[target] += weight * (source + 1)
    with laid_out(
        make_inferred_df(spark, "src dst weight", edges), min_task_edges=10
    ) as graph:
        assert graph.hubs == [0] and graph.parts > 4
        values_df = spark.range(200).selectExpr("id AS node", "id + 1D AS value")
        assert_same_rows(graph.multiply(values_df), expected.items())


def test_pagerank_matches_power_iteration_with_dangling_nodes(spark):
    edges = [(0, 1, 3), (0, 2, 1), (1, 0, 1), (1, 3, 1), (2, 3, 5)]
    weights = np.zeros((5, 5))
    for source, target, weight in edges:
        weights[source, target] = weight
    weights[weights.sum(axis=1) == 0] = 1
    scores = np.full(5, 0.2)
    for _ in range(7):
        scores = 0.15 / 5 + 0.85 * scores @ (
            weights / weights.sum(axis=1, keepdims=True)
        )
    nodes_df = spark.range(5).toDF("node")
    ranks_df = pagerank(
        nodes_df, make_inferred_df(spark, "src dst weight", edges), 7, 0.85
    )
    assert_same_rows(ranks_df, enumerate(scores.tolist()))
