"""Mix sources to target weights by apportioning fixed-size token blocks, using only Spark SQL."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm.corpus import nest_rows, unnest_rows
from playmart.operators.joins import broadcast_if_small
from playmart.session import materialize

# Documents are hashed into this many slots per source, and a shard is a set of slots. A single
# aggregation by slot therefore gives both the source sizes and the shard sizes.
_NUM_SLOTS = 2**16
_MAX_BROADCAST_ROWS = 200_000


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each distinct `source` a `weight` round-robin, in code point order with nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.lit([float(weight) for weight in weight_cycle])[
        source_index % len(weight_cycle)
    ]
    return docs.select("source").distinct().withColumn("weight", weight)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_repeats: int = 3,
    block_size: int = 32,
    shard_size: int = 250_000,
    seed: int = 0,
) -> DataFrame:
    """Add `source_size`, `target` and `taken` to rows with `doc_id`, `source` and `size` in tokens.

    The token budget is `fraction` of all tokens. Each source's target is proportional to its weight
    in `weights`, capped at `max_repeats` times its size; any excess is redistributed by weight.
    Blocks of `block_size` tokens are apportioned to sources, then to each source's shards of about
    `shard_size` tokens, which spreads a large source over many tasks. Each shard's documents are
    shuffled by `seed` into a ring, and its quota of blocks is read from a seeded starting block.

    `taken` is the number of a document's tokens in those blocks, including repeats. It is a
    multiple of `size` for all but two documents per shard. A null source is treated as a regular
    source, a source without a weight is not sampled, and a null size counts as 0. Duplicate rows
    count as separate documents. Existing columns with the output names are overwritten. The result
    is independent of the input partitioning.
    """
    rows = nest_rows(
        docs,
        source=F.struct(F.col("source").alias("name")),
        size=F.coalesce(F.col("size").cast("bigint"), F.lit(0)),
        draw=F.xxhash64(F.lit(seed), "doc_id", "size"),
    ).withColumn("slot", F.pmod("draw", F.lit(_NUM_SLOTS)))
    slot_sizes = materialize(
        rows.groupBy("source", "slot").agg(F.sum("size").alias("size"))
    )
    shard_count = F.ceil(F.col("source_size") / shard_size)
    sources = materialize(
        _compute_source_targets(slot_sizes, weights, fraction, max_repeats).withColumn(
            "shards", F.greatest(F.least(shard_count, F.lit(_NUM_SLOTS)), F.lit(1))
        )
    )
    quotas = materialize(
        _compute_shard_quotas(_assign_shards(slot_sizes, sources), sources, block_size)
    )

    shard_window = Window.partitionBy("source", "shard").orderBy(
        "draw", "row.doc_id", "size"
    )
    with_offsets = (
        _assign_shards(rows, sources)
        .withColumn(
            "end",
            F.sum("size").over(shard_window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .join(broadcast_if_small(quotas, _MAX_BROADCAST_ROWS), ["source", "shard"])
    )
    num_blocks = F.ceil(F.col("ring_size") / block_size)
    start = F.pmod(F.xxhash64(F.lit(seed), "source", "shard"), num_blocks) * block_size
    length = F.least(F.col("quota") * block_size, F.col("ring_size") * max_repeats)
    sampled_tokens = _tokens_before(start + length) - _tokens_before(start)
    return unnest_rows(
        with_offsets.withColumn("taken", sampled_tokens),
        "source_size",
        "target",
        "taken",
    )


def replicate_documents(mixed: DataFrame) -> DataFrame:
    """Repeat each row `taken` / `size` times, rounded half up."""
    num_copies = F.round(F.try_divide("taken", "size")).cast("int")
    replicated = nest_rows(
        mixed, copy=F.explode(F.array_repeat(F.lit(True), num_copies))
    )
    return unnest_rows(replicated)


def apportion_sainte_lague(
    parties: DataFrame, group_cols: Sequence[str], party_col: str
) -> DataFrame:
    """Compute each party's `quota` of its group's `seats` using the Sainte-Laguë method.

    Seats go to the highest quotients `votes` / 1, 3, 5, ... The cutoff divisor is known to within
    half a seat per party, so most seats are guaranteed and only a few quotients per party need
    ranking, regardless of the seat count. Ties go to the party that sorts first.
    """
    group_window = Window.partitionBy(*group_cols)
    vote_share = F.coalesce(
        F.try_divide("votes", F.sum("votes").over(group_window)), F.lit(0.0)
    )
    margin = F.count("*").over(group_window) / 2
    bounded = parties.withColumns(
        {
            "certain": F.greatest(
                F.floor(vote_share * (F.col("seats") - margin)) - 1, F.lit(0)
            ),
            "most": F.ceil(vote_share * (F.col("seats") + margin)),
        }
    ).withColumn("open", F.col("seats") - F.sum("certain").over(group_window))
    candidates = bounded.withColumn("held", F.explode(F.sequence("certain", "most")))
    quotient = F.col("votes") / (2 * F.col("held") + 1)
    ranked = candidates.withColumn(
        "rank", F.row_number().over(group_window.orderBy(quotient.desc(), party_col))
    )
    extra_seats = F.count_if((F.col("rank") <= F.col("open")) & (F.col("votes") > 0))
    return ranked.groupBy(*group_cols, party_col, "votes").agg(
        (F.max("certain") + extra_seats).alias("quota")
    )


def _compute_source_targets(
    slot_sizes: DataFrame, weights: DataFrame, fraction: float, max_repeats: int
) -> DataFrame:
    """Compute each source's size and token target by water-filling.

    Sources reach their caps in order of size per unit weight. Assuming that all sources before a
    given one are capped yields a candidate level (tokens per unit weight), and the true level is
    the maximum candidate. The unpartitioned windows process only one row per source.
    """
    grouped_weights = weights.groupBy(
        F.struct(F.col("source").alias("name")).alias("source")
    )
    sources = (
        slot_sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .join(
            grouped_weights.agg(F.sum("weight").cast("double").alias("weight")),
            "source",
            "left",
        )
        .fillna({"weight": 0.0})
    )
    global_window = Window.partitionBy()
    cap = F.col("source_size") * float(max_repeats)
    ordered_window = global_window.orderBy(
        F.try_divide("source_size", "weight").asc_nulls_last(), "source"
    )
    capped_tokens = (
        F.sum(cap).over(ordered_window.rowsBetween(Window.unboundedPreceding, 0)) - cap
    )
    capped_weight = F.sum("weight").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_weight = F.sum("weight").over(global_window) - F.coalesce(
        capped_weight, F.lit(0.0)
    )
    level = F.try_divide(
        F.sum("source_size").over(global_window) * fraction - capped_tokens,
        remaining_weight,
    )
    with_level = sources.withColumn(
        "level", F.when(F.col("weight") > 0, level).otherwise(0.0)
    )
    target = F.least(cap, F.col("weight") * F.max("level").over(global_window))
    return with_level.select("source", "source_size", target.alias("target"))


def _assign_shards(df: DataFrame, sources: DataFrame) -> DataFrame:
    joined = df.join(broadcast_if_small(sources, _MAX_BROADCAST_ROWS), "source")
    return joined.withColumn("shard", F.col("slot") % F.col("shards"))


def _compute_shard_quotas(
    slot_sizes: DataFrame, sources: DataFrame, block_size: int
) -> DataFrame:
    """Compute the block `quota` and the `ring_size` (at least 1) for each shard of each source."""
    total_blocks = F.round(
        F.sum("target").over(Window.partitionBy()) / block_size
    ).cast("bigint")
    source_votes = sources.select(
        "source", F.col("target").alias("votes"), total_blocks.alias("seats")
    )
    source_quotas = apportion_sainte_lague(source_votes, [], "source").selectExpr(
        "source", "quota AS seats"
    )
    shard_votes = slot_sizes.groupBy("source", "shard").agg(
        F.sum("size").alias("votes")
    )
    shard_quotas = apportion_sainte_lague(
        shard_votes.join(source_quotas, "source"), ["source"], "shard"
    )
    return shard_quotas.selectExpr(
        "source", "shard", "quota", "greatest(votes, 1) AS ring_size"
    )


def _tokens_before(position: Column) -> Column:
    """Count a document's tokens before `position` in its shard's ring, including wraparounds."""
    full_passes = F.call_function("div", position, F.col("ring_size"))
    offset_in_doc = position % F.col("ring_size") - (F.col("end") - F.col("size"))
    return full_passes * F.col("size") + F.least(
        F.greatest(offset_in_doc, F.lit(0)), F.col("size")
    )
