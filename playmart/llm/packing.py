"""Pack document pieces into training sequences with minimal padding."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.corpus import nest_rows, unnest_rows
from playmart.llm.packing_plan import PackingPattern, plan_packing
from playmart.operators.rows import get_parallelism, with_unique_ids
from playmart.operators.sequences import SlicedWindow

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset`, overwriting any columns with those names.

    Only `length` is read. Raises ValueError if it is null or outside 1 to `capacity`. Every row,
    including duplicates, gets its own position. Sequence ids and offsets start at 0 with no gaps.

    The packing plan is computed from the length histogram. Pieces are then ranked within each
    length, using a salted window to avoid skew on frequent lengths, and joined to the slot for
    their rank. The slot table is broadcast, as its size is at most a fixed multiple of `capacity`.
    """
    spark = pieces.sparkSession
    with_ids = with_unique_ids(
        nest_rows(pieces, length=F.col("length").cast("bigint")), "id"
    )
    length_or_zero = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in with_ids.groupBy(length_or_zero).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")

    slots = np.fromiter(
        _iter_slots(plan_packing(histogram)), (np.int64, len(_SLOT_COLUMNS))
    )
    slots = spark.createDataFrame(pa.table(dict(zip(_SLOT_COLUMNS, slots.T))))
    salted_window = SlicedWindow(
        ["length"], ["id"], F.pmod(F.xxhash64("id"), F.lit(get_parallelism(spark)))
    )
    packed = (
        salted_window.with_row_number(with_ids, "rank")
        .join(F.broadcast(slots), "length")
        .where("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "row",
            "first_sequence + (rank - first_rank) div copies AS sequence_id",
            "first_offset + (rank - first_rank) % copies * length AS `offset`",
        )
    )
    return unnest_rows(packed, "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its unpadded `ids` and its pieces' `doc_ids` and `offsets`."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _iter_slots(plan: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield a slot row for each part of each pattern, with the 1-based rank range of its pieces."""
    next_rank: dict[int, int] = {}
    sequence_id = 0
    for pattern in plan:
        offset = 0
        for length, copies in pattern.parts:
            first_rank = next_rank.get(length, 1)
            next_rank[length] = first_rank + copies * pattern.repeats
            yield length, first_rank, next_rank[length], copies, sequence_id, offset
            offset += length * copies
        sequence_id += pattern.repeats
