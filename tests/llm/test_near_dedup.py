"""Check similarity scores and near-duplicate groups against brute-force references."""

import itertools
import math
from collections import Counter
from random import Random

import pyarrow as pa
import pytest

from playmart.llm.candidates import LEFT, RIGHT, compare_candidate_pairs
from playmart.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from playmart.llm.probminhash import WeightedShingles, probability_jaccard
from tests.comparing import assert_same_rows
from tests.llm.samples import (
    make_documents_df,
    mutate_text,
    make_df,
    generate_text,
    find_connected_components,
)


def weights_of(text):
    words = text.lower().split()
    counts = Counter(tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1)))
    return Counter({shingle: 1 + math.log(count) for shingle, count in counts.items()})


def probability_jaccard_similarity(x, y):
    weight_pair_counts = Counter(
        (x[shingle], y[shingle]) for shingle in x.keys() | y.keys()
    )
    return sum(
        count
        / sum(
            other_count * max(p / a, q / b)
            for (p, q), other_count in weight_pair_counts.items()
        )
        for (a, b), count in weight_pair_counts.items()
        if a and b
    )


def test_similarity_matches_reference_and_signatures_approximate_it():
    rng = Random(1)
    text = generate_text(rng, 80)
    line = generate_text(rng, 9)
    texts = [
        text,
        mutate_text(rng, text, 4),
        f"{text} {line}",
        text + f" {line}" * 40,
        "a b",
        "A  b",
    ]
    shingles = WeightedShingles.of(pa.array(texts), 5)
    signatures = shingles.signatures(4000)
    for a, b in itertools.combinations(range(len(texts)), 2):
        expected = probability_jaccard_similarity(
            weights_of(texts[a]), weights_of(texts[b])
        )
        assert probability_jaccard(shingles[a], shingles[b]) == pytest.approx(expected)
        assert (signatures[a] == signatures[b]).mean() == pytest.approx(
            expected, abs=0.03
        )
    other_batch_signatures = WeightedShingles.of(
        pa.array(["", texts[3]]), 5
    ).signatures(4000)
    assert (
        not other_batch_signatures[0].any()
        and (other_batch_signatures[1] == signatures[3]).all()
    )


def test_clusters_chains_and_shared_passages_match_brute_force(
    spark, without_broadcasts
):
    rng = Random(2)
    base_text = generate_text(rng, 150)
    passage = generate_text(rng, 70)
    texts = [mutate_text(rng, base_text, rng.randrange(6)) for _ in range(70)]
    texts += [f"{passage} {generate_text(rng, rng.randint(3, 30))}" for _ in range(50)]
    texts += itertools.accumulate(
        range(12), lambda t, _: mutate_text(rng, t, 2), initial=passage * 2
    )
    texts += [generate_text(rng, 60) for _ in range(30)]
    rng.shuffle(texts)
    weights = list(map(weights_of, texts))
    pairs = itertools.combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if probability_jaccard_similarity(weights[a], weights[b]) >= 0.8 - 1e-9
    ]
    roots = find_connected_components(len(texts), edges)
    assert 50 < len(set(roots)) < 120
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, texts), tile_bytes=30_000
    )
    assert_same_rows(
        groups_df, [(n, r, roots.count(r), n == r) for n, r in enumerate(roots)]
    )


def test_keeps_one_row_per_edge_case_group_and_preserves_columns(spark):
    long_text = generate_text(Random(3), 250_000)
    retained_rows = [
        (1, None),
        (3, " "),
        (4, "Two words"),
        (6, "two other"),
        (7, long_text),
        (None, "no id"),
    ]
    retained_rows += [
        (9, "a b c d e f g h"),
        (11, "p q r s t u v"),
        (12, "p q r s t u v w"),
        (12, "twin"),
    ]
    duplicate_rows = [
        (2, ""),
        (5, "two\nWORDS"),
        (4, "Two words"),
        (None, "two words"),
        (None, "no id"),
    ]
    duplicate_rows += [
        (8, mutate_text(Random(4), long_text, 2000)),
        (10, "a b c d e f g h i"),
    ]
    rows = [(*row, "x", "y") for row in retained_rows + duplicate_rows]
    docs_df = make_df(
        spark, "doc_id bigint, text string, node string, row string", rows
    )
    assert_same_rows(drop_near_duplicates(docs_df), rows[: len(retained_rows)])


def test_tiles_large_group_and_compares_each_unresolved_pair_once(spark):
    members_df = spark.range(90).selectExpr(
        "id DIV 80 + id DIV 86 AS pivot",
        "id AS node",
        "1 AS load",
        "id % 3 > 0 AS settled",
    )

    def list_compared_pairs(cell):
        rows = cell.to_pylist()
        pairs = {
            (min(a["node"], b["node"]), max(a["node"], b["node"]), len(rows))
            for a, b in itertools.permutations(rows, 2)
            if a["role"] & LEFT and b["role"] & RIGHT
            if a["pivot"] == b["pivot"] and not a["settled"]
        }
        return pa.table({"met": pa.array(pairs, pa.list_(pa.int64()))})

    compared_pairs = compare_candidate_pairs(
        members_df,
        members_df.select("node"),
        list_compared_pairs,
        "met array<bigint>",
        10,
    )
    compared_pairs, rows = [
        row.met for row in compared_pairs.collect()
    ], members_df.collect()
    assert max(size for *_, size in compared_pairs) <= 35
    assert sorted(pair[:2] for pair in compared_pairs) == [
        [a.node, b.node]
        for a, b in itertools.combinations(rows, 2)
        if a.pivot == b.pivot and not (a.settled and b.settled)
    ]
