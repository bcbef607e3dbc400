"""Exact item scores from weighted ranked lists, without shuffling individual contributions.

`preferences` has `owner`, a list's `key` and `length`, a weight `liking`, and the rank cutoff
`depth`. `ranked_lists` has `key`, `length`, `item`, its 1-based rank `place`, and its weight
`part`. An item's score for an owner, `chance`, is the sum of `liking * part` over the owner's
lists. Owners, keys and items are bigints.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import skew_join
from playmart.operators.rows import spread, get_parallelism, top_n_per_group
from playmart.session import materialize, settings

# Owners with more than this many items are flagged `large` and scored across multiple tasks.
LARGE_OWNER_THRESHOLD = 1_000

_PREFERENCES_PER_GROUP = 250_000
_LANE_PLACES = 100_000
_ROUNDING_SCALE = 2**40
_OWNER_ITEM_KEY = ["owner", "item"]


def round_score(score: Column) -> Column:
    """Round a score so that floating-point summation order doesn't affect tie-breaking."""
    return F.rint(score * _ROUNDING_SCALE) / _ROUNDING_SCALE


def score_top_items(
    preferences: DataFrame, ranked_lists: DataFrame, overrides: DataFrame, limit: int
) -> DataFrame:
    """Return each owner's top `limit` items and their `chance`, using ranks up to `depth`.

    `overrides` has `owner`, `item` and `wanted`: true to always include the item, false to exclude
    it. Both `preferences` and `overrides` have a `large` column that flags large owners.
    """
    is_large = F.col("large")
    top_items = _score_small_owners(
        preferences.where(~is_large), ranked_lists, overrides.where(~is_large), limit
    )
    if preferences.where(is_large).isEmpty():
        return top_items
    return top_items.union(
        _score_large_owners(
            preferences.where(is_large), ranked_lists, overrides.where(is_large), limit
        )
    )


def score_items_beyond_depth(
    preferences: DataFrame, ranked_lists: DataFrame, target_items: DataFrame
) -> DataFrame:
    """Return the `chance` that ranks beyond `depth` add to each owner's few `target_items`.

    An owner's items are shuffled to each list as a single array. Long lists are bucketed by item
    (`lane`), so that different tasks handle the buckets.
    """
    num_buckets = F.ceil(F.col("length") / _LANE_PLACES)
    items_by_owner = target_items.groupBy("owner").agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    requests = skew_join(preferences.where("length > depth"), items_by_owner, ["owner"])
    bucket_ids = F.array_distinct(F.transform("items", lambda item: item % num_buckets))
    requests = requests.withColumn("lane", F.explode(bucket_ids))
    requests = requests.withColumn(
        "items", F.filter("items", lambda item: item % num_buckets == F.col("lane"))
    )
    entries = ranked_lists.select(
        "key", (F.col("item") % num_buckets).alias("lane"), "item", "place", "part"
    )

    num_partitions = max(
        get_parallelism(ranked_lists.sparkSession),
        math.ceil(ranked_lists.count() / _LANE_PLACES),
    )
    requests, entries = (
        side.repartition(num_partitions, "key", "lane") for side in (requests, entries)
    )
    probes = requests.withColumn("item", F.explode("items"))
    matches = probes.join(entries.hint("shuffle_hash"), ["key", "lane", "item"])
    scores = (
        matches.where("place > depth")
        .groupBy(*_OWNER_ITEM_KEY)
        .agg(F.expr("sum(liking * part) AS chance"))
    )
    # By default Spark would reshuffle the exploded items on all three join keys.
    with settings(
        ranked_lists.sparkSession,
        {"spark.sql.requireAllClusterKeysForCoPartition": "false"},
    ):
        return materialize(scores)


def _score_small_owners(
    preferences: DataFrame, ranked_lists: DataFrame, overrides: DataFrame, limit: int
) -> DataFrame:
    """Score owners in groups of bounded size, shuffling each list's top entries once per group."""
    num_preferences, max_depth = preferences.agg(F.count("*"), F.max("depth")).first()
    num_cores = preferences.sparkSession.sparkContext.defaultParallelism
    num_groups = max(num_cores, math.ceil(num_preferences / _PREFERENCES_PER_GROUP))
    owner_rows = preferences.select("owner", "key", "liking", "depth").unionByName(
        overrides.select(*_OWNER_ITEM_KEY, "wanted"), allowMissingColumns=True
    )
    group_id = F.pmod(F.xxhash64("owner"), F.lit(num_groups)).alias("group")

    entries = F.sort_array(F.collect_list(F.struct("place", "item", "part"))).alias(
        "entries"
    )
    list_heads = (
        ranked_lists.where(F.col("place") <= (max_depth or 0))
        .groupBy("key")
        .agg(entries)
    )
    requests = preferences.groupBy(group_id, "key").agg(
        F.max("depth").cast("int").alias("depth")
    )
    replicated_heads = requests.join(list_heads, "key").selectExpr(
        "group",
        "key",
        *(f"slice(entries.{name}, 1, depth) AS {name}" for name in ("item", "part")),
    )
    # Both sides derive from `preferences`, so their columns are ambiguous until they are re-aliased.
    # Extra partitions make it unlikely that two groups hash to the same task.
    owners, list_heads = (
        side.toDF(*side.columns).repartition(4 * num_groups, "group").groupBy("group")
        for side in (owner_rows.select(group_id, "*"), replicated_heads)
    )
    schema = "owner bigint, item bigint, chance double"
    return owners.cogroup(list_heads).applyInArrow(_make_group_scorer(limit), schema)


def _make_group_scorer(limit: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build the scorer as a closure, which is pickled by value so executors don't need this package."""

    def score_group(rows: pa.Table, list_heads: pa.Table) -> pa.Table:
        items, item_weights = (
            pc.list_flatten(list_heads[name]).to_numpy() for name in ("item", "part")
        )
        lengths = np.append(pc.list_value_length(list_heads["item"]).to_numpy(), 0)
        rows = rows.sort_by("owner")
        list_idx = (
            pc.index_in(rows["key"], list_heads["key"])
            .fill_null(len(list_heads))
            .to_numpy()
        )
        owners, override_items, list_weights, depths = (
            rows[name].fill_null(0).to_numpy()
            for name in ("owner", "item", "liking", "depth")
        )
        is_required = rows["wanted"].fill_null(False).to_numpy()
        is_excluded = ~rows["wanted"].fill_null(True).to_numpy()
        offsets = (lengths.cumsum() - lengths)[list_idx]
        slice_sizes = np.minimum(lengths[list_idx], depths)

        results = []
        for row_idx in np.split(
            np.arange(len(rows)), np.flatnonzero(owners[1:] != owners[:-1]) + 1
        ):
            sizes = slice_sizes[row_idx]
            required_items = override_items[row_idx[is_required[row_idx]]]
            entry_idx = np.repeat(
                offsets[row_idx] - sizes.cumsum() + sizes, sizes
            ) + np.arange(sizes.sum())
            unique_items, inverse = np.unique(
                np.append(items[entry_idx], required_items), return_inverse=True
            )
            candidate_idx, output_idx = np.split(inverse, [len(entry_idx)])
            scores = np.bincount(
                candidate_idx,
                np.repeat(list_weights[row_idx], sizes) * item_weights[entry_idx],
                len(unique_items),
            )
            is_candidate = np.bincount(candidate_idx, minlength=len(unique_items)) > 0
            eligible_idx = np.flatnonzero(
                is_candidate
                & ~np.isin(unique_items, override_items[row_idx[is_excluded[row_idx]]])
            )
            top_idx = eligible_idx[
                np.argsort(
                    -np.rint(scores[eligible_idx] * _ROUNDING_SCALE), kind="stable"
                )[:limit]
            ]
            output_idx = np.union1d(top_idx, output_idx)
            results.append(
                (
                    np.full(len(output_idx), owners[row_idx[0]]),
                    unique_items[output_idx],
                    scores[output_idx] * 1.0,
                )
            )
        return pa.table(
            [np.concatenate(column) for column in zip(*results)],
            [*_OWNER_ITEM_KEY, "chance"],
        )

    return score_group


def _score_large_owners(
    preferences: DataFrame, ranked_lists: DataFrame, overrides: DataFrame, limit: int
) -> DataFrame:
    """Score owners by joining on rank blocks of doubling size, which skips the tail of each list."""
    blocks = F.explode(
        F.sequence(F.lit(1), F.length(F.bin(F.least("depth", "length"))))
    )
    requests = spread(preferences.where("length > 0"), "owner", "key").withColumn(
        "block", blocks
    )
    joined = skew_join(
        requests,
        ranked_lists.withColumn("block", F.length(F.bin("place"))),
        ["key", "block"],
    )
    contributions = joined.where("place <= depth").selectExpr(
        *_OWNER_ITEM_KEY, "liking * part AS chance"
    )
    with_overrides = contributions.unionByName(
        overrides.select(*_OWNER_ITEM_KEY, "wanted"), allowMissingColumns=True
    )
    aggregations = F.sum("chance").alias("chance"), F.max("wanted").alias("wanted")
    scores = materialize(
        with_overrides.groupBy(*_OWNER_ITEM_KEY)
        .agg(*aggregations)
        .where("wanted IS NOT false")
    )
    order_by = [round_score(F.col("chance")).desc(), "item"]
    top_items = top_n_per_group(
        scores.where("chance IS NOT NULL"), ["owner"], order_by, limit
    )
    selected = (
        top_items.where("wanted IS NULL").drop("position").union(scores.where("wanted"))
    )
    return selected.select(*_OWNER_ITEM_KEY, F.zeroifnull("chance").alias("chance"))
