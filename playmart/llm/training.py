"""Collect a size-limited sample of labelled documents for training a classifier."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.ragged import split_balanced_ranges, lengths_to_offsets
from playmart.llm.texts import sanitize_utf8, release_memory
from playmart.session import materialize

_BATCH_BYTES = 2**18


@dataclass(frozen=True)
class SampleLimit:
    """Size limits for a training sample. Texts are never truncated, and at least one is kept."""

    rows: int = 20_000
    text_bytes: int = 32 * 2**20


def collect_labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    limit: SampleLimit,
    metadata: Sequence[Column] = (),
) -> tuple[np.ndarray, Iterator[list[pa.Array]]]:
    """Sample documents by id hash; return their labels and batches of their text and `metadata`.

    `labels` has `doc_id` and `label`. Null ids, labels other than 0 or 1, and ids with conflicting
    labels are dropped. Duplicate ids are sampled once. The order is deterministic.
    """
    valid_labels = labels.where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .where(F.col("label").isin(0, 1))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(limit.rows)
    )
    metadata_columns = [
        column.alias(f"metadata_{index}") for index, column in enumerate(metadata)
    ]
    inputs = F.struct(sanitize_utf8("text").alias("text"), *metadata_columns).alias(
        "inputs"
    )
    sampled_docs = docs.select("doc_id", inputs).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    sample = materialize(
        sampled_docs.groupBy("draw", "label").agg(F.max("inputs").alias("inputs"))
    )

    sizes = sorted(sample.select("draw", F.octet_length("inputs.text")).collect())
    max_rows = max(
        np.searchsorted(np.cumsum([size for _, size in sizes]), limit.text_bytes + 1), 1
    )
    if max_rows < len(sizes):
        sample = sample.where(F.col("draw") < sizes[max_rows].draw)
    table = sample.select("draw", "label", "inputs.*").toArrow()
    order = np.argsort(table["draw"].to_numpy())
    return table["label"].to_numpy()[order], _iter_batches(table.columns[2:], order)


def _iter_batches(
    columns: list[pa.ChunkedArray], order: np.ndarray
) -> Iterator[list[pa.Array]]:
    """Yield the rows in `order` in small batches, to avoid a second full copy of the texts."""
    sizes = pc.binary_length(columns[0]).to_numpy()[order]
    for start, end in split_balanced_ranges(
        lengths_to_offsets(sizes + 1), _BATCH_BYTES
    ):
        row_indices = order[start:end]
        yield [
            pa.array([column[i] for i in row_indices], column.type)
            for column in columns
        ]
    columns.clear()
    release_memory()


def is_in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, mod `num_folds`, is `fold`; false if null."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
