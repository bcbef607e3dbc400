"""Skew-resistant joins that distribute hot keys across tasks.

Use `lookup_join` for raw rows, `skew_join` for pre-aggregated rows, and `tiled_join` for
many-to-many joins.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.rows import spread, get_parallelism
from playmart.session import fits_broadcast, materialize

# Maximum Bloom filter size in 64-bit words. The false positive rate is 1% at two million keys.
_BLOOM_FILTER_WORDS = 2**19


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner- or left-join a large `df` to a `lookup` table of any size.

    A lookup within the session's broadcast threshold is broadcast, so `df` is not shuffled.
    Otherwise the keys of `df` are counted first. Each hot key is then salted in proportion to its
    row count, and only the lookup rows of hot keys are replicated across the salts.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(keys), how)
    key_hash = _join_key_hash(df, lookup, keys)
    hot_keys = F.broadcast(
        materialize(compute_salt_counts(df, key_hash, get_parallelism(df.sparkSession)))
    )
    num_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = side.withColumn("_key_hash", key_hash).join(
            hot_keys, "_key_hash", "left"
        )
        return with_salt_counts.withColumn("_salt", salt).drop("_key_hash", "_salts")

    # Unlike a random salt, the partition ID is stable across task retries.
    df = add_salt(df, F.spark_partition_id() % num_salts)
    replicated_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return df.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def compute_salt_counts(df: DataFrame, key_hash: Column, tasks: int) -> DataFrame:
    """Return each hot `_key_hash` and its number of `_salts`.

    A key is hot if it has more than half the average rows per task, and gets one salt per such
    half. This gives fewer than 2 * `tasks` keys and 4 * `tasks` salts in total for any input.
    """
    counts = df.groupBy(key_hash.alias("_key_hash")).count()
    skew_ratio = F.try_divide("count", counts.agg(F.sum("count")).scalar()) * 2 * tasks
    return counts.where(skew_ratio > 1).select(
        "_key_hash", F.ceil(skew_ratio).cast("int").alias("_salts")
    )


def skew_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split hot keys, in one pass.

    Spark splits a skewed partition only if both inputs come directly from a shuffle and no
    downstream operator relies on the join's partitioning. An aggregation on the same keys, before
    or after the join, therefore silently disables skew handling. Adding a hash of the keys to the
    join keys gives the join its own partitioning. Spark still broadcasts a side that turns out to
    be small at runtime.
    """
    key_hash = _join_key_hash(df, lookup, keys).alias("_key_hash")
    df = df.select("*", key_hash)
    lookup = lookup.select("*", key_hash)
    return df.join(lookup, [*keys, "_key_hash"], how).drop("_key_hash")


def anti_join_aggregated(
    aggregated: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `aggregated` whose `keys` are not in `existing`.

    Spark may push an anti join below the aggregation, sending all raw rows of a hot key to one
    task. An outer join is not pushed down, and reuses the aggregation's shuffle.
    """
    existing_keys = existing.select(*keys, F.lit(True).alias("_known"))
    return (
        aggregated.join(existing_keys, list(keys), "left")
        .where("_known IS NULL")
        .drop("_known")
    )


def split_by_membership(
    df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches and definite non-matches on the columns of `keys_df`.

    Matching is null-safe, and rows with equal keys end up in the same output. `df` is not shuffled:
    a bounded Bloom filter is broadcast, so an exact join only needs to shuffle the possible
    matches. More keys increase false positives, but never cause false negatives.
    """
    flagged = with_membership_flag(df, keys_df, "_passes")
    might_match = F.col("_passes")
    return flagged.where(might_match).drop("_passes"), flagged.where(~might_match).drop(
        "_passes"
    )


def with_membership_flag(
    df: DataFrame, keys_df: DataFrame, output_col: str
) -> DataFrame:
    """Add the Bloom filter test of `split_by_membership` as a column, so one scan can be reused."""
    dtypes = dict(df.dtypes)
    key_hash = F.xxhash64(
        *(F.col(key).cast(dtypes[key]) for key in keys_df.columns)
    ).alias("_hash")
    word_index = F.pmod("_hash", F.lit(_BLOOM_FILTER_WORDS)).alias("_word")
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {offset}) & 63))"
        for offset in (40, 46, 52)
    )
    bloom_filter = (
        keys_df.select(key_hash)
        .groupBy(word_index)
        .agg(F.expr(f"bit_or({bitmask}) AS _bits"))
    )
    joined = (
        df.select("*", key_hash)
        .select("*", word_index)
        .join(F.broadcast(bloom_filter), "_word", "left")
    )
    might_match = F.expr(f"(({bitmask}) & ~coalesce(_bits, 0L)) = 0")
    return joined.select(*df.columns, might_match.alias(output_col))


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    size_col: str,
    left_id: str,
    right_id: str,
    tile_rows: int = 256,
) -> DataFrame:
    """Run a many-to-many join, splitting large groups into tiles handled by different tasks.

    Both sides have `key` and `size_col`, an upper bound on the key's row count per side. Such a
    join has a small input and a large output, so splitting by input bytes would miss the skew.
    """
    num_tiles = F.ceil(F.col(size_col) / tile_rows).cast("int")
    all_tiles = F.explode(F.sequence(F.lit(0), num_tiles - 1))
    join_keys = [key, "_left_tile", "_right_tile"]
    left = left.withColumn("_left_tile", F.pmod(F.hash(left_id), num_tiles))
    right = right.withColumn("_right_tile", F.pmod(F.hash(right_id), num_tiles))
    left = spread(left.withColumn("_right_tile", all_tiles), *join_keys)
    right = spread(right.withColumn("_left_tile", all_tiles).drop(size_col), *join_keys)
    return left.join(right.hint("merge"), join_keys).drop("_left_tile", "_right_tile")


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized `df` if it has at most `max_rows` rows."""
    return F.broadcast(df) if df.count() <= max_rows else df


def _join_key_hash(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys. Types must match, as equal values of different types hash differently."""
    left_types = dict(df.dtypes)
    right_types = dict(lookup.dtypes)
    for key in keys:
        if left_types[key] != right_types[key]:
            raise TypeError(
                f"join key {key} is {left_types[key]} on one side, {right_types[key]} on the other"
            )
    return F.hash(*keys)
