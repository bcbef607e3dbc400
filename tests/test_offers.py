"""Compare score sums over ranked lists with brute force, using synthetic lists with many ties."""

from collections import defaultdict
from random import Random

from playmart.operators import offers
from tests.comparing import assert_same_rows
from tests.records import make_inferred_df


def test_scores_match_brute_force_for_small_and_large_owners(spark, monkeypatch):
    monkeypatch.setattr(offers, "_LANE_PLACES", 12)
    rng = Random(3)
    preferences = []
    item_flags = []
    expected_top = []
    expected_tail = []
    ranked_lists = [
        (key, 3 * key, item, rank, 1 / 2 ** (rank // 4))
        for key in range(10)
        for rank, item in enumerate(rng.sample(range(40), 3 * key), start=1)
    ]
    for owner in range(12):
        keys, depth, is_large = rng.sample(range(10), 4), owner + 1, owner % 3 == 0
        required_item, *excluded_items = rng.sample(range(40), 6)
        preferences += [(owner, is_large, key, 3 * key, 0.25, depth) for key in keys]
        item_flags += [
            (owner, is_large, item, item == required_item)
            for item in (required_item, *excluded_items)
        ]
        head_scores, tail_scores = defaultdict(float), defaultdict(float)
        for key, _, item, rank, weight in ranked_lists:
            if key in keys and item not in excluded_items:
                (head_scores if rank <= depth else tail_scores)[item] += weight / 4
        candidates = {
            required_item,
            *sorted(head_scores, key=lambda item: (-head_scores[item], item))[:3],
        }
        expected_top += [(owner, item, head_scores[item]) for item in candidates]
        expected_tail += [
            (owner, item, tail_scores[item]) for item in candidates & tail_scores.keys()
        ]

    preferences = make_inferred_df(
        spark, "owner large key length liking depth", preferences
    )
    ranked_lists = make_inferred_df(spark, "key length item place part", ranked_lists)
    item_flags = make_inferred_df(spark, "owner large item wanted", item_flags)
    assert_same_rows(
        offers.score_top_items(preferences, ranked_lists, item_flags, 3), expected_top
    )
    candidates_df = make_inferred_df(spark, "owner item chance", expected_top)
    assert_same_rows(
        offers.score_items_beyond_depth(preferences, ranked_lists, candidates_df),
        expected_tail,
    )
