"""Exact edit-distance similarity join using segment-based blocking (Li et al., 2011)."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import lookup_join, skew_join
from playmart.session import materialize


def edit_distance_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_text_col: str,
    right_text_col: str,
    max_edits: int,
    max_block_size: int = 100,
) -> DataFrame:
    """Return distinct row pairs with equal `keys` and an edit distance of at most `max_edits`.

    Adds the Levenshtein `distance`. The right string is split into `max_edits + 1` segments, one
    of which must appear unchanged at a nearby offset in the left string, so only strings sharing
    such a segment are compared. If more than `max_block_size` strings on both sides share one
    (e.g. the movements of a symphony), it is removed and the remainders are blocked again.
    """
    probes = left.withColumns(
        {"_block": F.xxhash64(*keys), "_rest": F.col(left_text_col)}
    )
    index = right.withColumns(
        {"_block": F.xxhash64(*keys), "_rest": F.col(right_text_col)}
    )
    candidates = []
    while True:
        probes, index = _build_probe_segments(probes, max_edits), _build_index_segments(
            index, max_edits
        )
        hot_index_blocks = _find_oversized_blocks(
            index.where(F.length("_rest") > max_edits), max_block_size
        )
        if hot_index_blocks.isEmpty():
            break
        hot_blocks = materialize(
            hot_index_blocks.join(
                _find_oversized_blocks(probes, max_block_size), "_block"
            )
        )
        candidates.append(
            _join_on_block(
                probes, lookup_join(index, hot_blocks, ["_block"], "left_anti"), keys
            )
        )
        probes, index = (
            materialize(lookup_join(df, hot_blocks, ["_block"], "left_semi").distinct())
            for df in (probes, index)
        )
    pairs = reduce(DataFrame.union, candidates, _join_on_block(probes, index, keys))
    distance = F.levenshtein(left_text_col, right_text_col, max_edits)
    return pairs.withColumn("distance", distance).where("distance >= 0").distinct()


def _build_index_segments(df: DataFrame, max_edits: int) -> DataFrame:
    segment_index = F.explode(F.sequence(F.lit(0), F.lit(max_edits)))
    segments = df.withColumn("_length", F.length("_rest")).withColumn(
        "_part", segment_index
    )
    return _extract_segment(segments, *_segment_bounds(max_edits)).select(*df.columns)


def _build_probe_segments(df: DataFrame, max_edits: int) -> DataFrame:
    """Generate every segment a string within `max_edits` could share, at each feasible offset."""
    alignments = ", ".join(
        f"({length_diff} AS _longer, {segment_index} AS _part, {shift} AS _shift)"
        for length_diff in range(-max_edits, max_edits + 1)
        for segment_index in range(max_edits + 1)
        for shift in range(-segment_index, segment_index + 1)
        if abs(length_diff - shift) <= max_edits - segment_index
    )
    start, width = _segment_bounds(max_edits)
    shifted_start = start + F.col("_shift")
    segments = (
        df.selectExpr("*", f"inline(array({alignments}))")
        .withColumn("_length", F.length("_rest") - F.col("_longer"))
        .where(
            (F.col("_length") >= 0)
            & shifted_start.between(0, F.length("_rest") - width)
        )
    )
    return _extract_segment(segments, shifted_start, width).select(*df.columns)


def _segment_bounds(max_edits: int) -> tuple[Column, Column]:
    """Return the 0-based start and width of segment `_part` in a string of `_length` characters."""
    start = F.expr(f"int(_part * _length div {max_edits + 1})")
    return start, F.expr(f"int((_part + 1) * _length div {max_edits + 1})") - start


def _extract_segment(df: DataFrame, start: Column, width: Column) -> DataFrame:
    """Remove a segment from `_rest` and hash it into the blocking key `_block`."""
    segment = F.substring("_rest", start + 1, width)
    remainder = F.overlay("_rest", F.lit(""), start + 1, width)
    block_key = F.xxhash64("_block", "_length", "_part", segment)
    return df.withColumns({"_block": block_key, "_rest": remainder})


def _find_oversized_blocks(segments: DataFrame, max_block_size: int) -> DataFrame:
    return (
        segments.groupBy("_block")
        .count()
        .where(F.col("count") > max_block_size)
        .select("_block")
    )


def _join_on_block(
    probes: DataFrame, index: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return skew_join(probes.drop("_rest"), index.drop("_rest"), [*keys, "_block"]).drop(
        "_block"
    )
