"""Ragged arrays: variable-length sequences in one flat array, for vectorized batch processing."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which sequence `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: Sequence[int]) -> "Ragged":
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def concatenate(cls, arrays: Sequence["Ragged"]) -> "Ragged":
        values = np.concatenate([array.values for array in arrays])
        return cls.of_lengths(
            values, np.concatenate([array.lengths for array in arrays])
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the sequence that each value belongs to."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def span(self, index: int) -> slice:
        return slice(self.offsets[index], self.offsets[index + 1])

    def holding(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same offsets and the given `values`."""
        return Ragged(values, self.offsets)

    def reduced(self, ufunc: np.ufunc = np.add) -> np.ndarray:
        """Reduce each sequence with `ufunc` (sum by default). Empty sequences reduce to 0."""
        is_non_empty = self.lengths > 0
        aggregates = ufunc.reduceat(self.values, self.offsets[:-1][is_non_empty])
        result = np.zeros((len(self), *aggregates.shape[1:]), aggregates.dtype)
        result[is_non_empty] = aggregates
        return result

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter each sequence to the values where `mask` is true."""
        return Ragged.of_lengths(self.values[mask], self.holding(mask).reduced())

    def take(self, indices: np.ndarray) -> "Ragged":
        """Return the sequences at `indices`, in that order."""
        lengths = self.lengths[indices]
        offsets = lengths_to_offsets(lengths)
        value_indices = np.repeat(self.offsets[indices] - offsets[:-1], lengths)
        value_indices += np.arange(offsets[-1])
        return Ragged(self.values[value_indices], offsets)

    def chunks(self, size: int) -> Iterator["Ragged"]:
        """Yield chunks of about `size` values each, without splitting any sequence."""
        for start, end in split_balanced_ranges(self.offsets, size):
            offsets = self.offsets[start : end + 1]
            yield Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def cut(self, size: int) -> tuple["Ragged", np.ndarray]:
        """Split each sequence into pieces of at most `size` values.

        Returns the pieces and each original sequence's offset into them.
        """
        piece_counts = -(-self.lengths // size)
        piece_offsets = lengths_to_offsets(piece_counts)
        starts = np.repeat(self.offsets[:-1] - piece_offsets[:-1] * size, piece_counts)
        starts += np.arange(piece_offsets[-1]) * size
        return Ragged(self.values, np.append(starts, self.offsets[-1])), piece_offsets

    def to_binary(self) -> pa.Array:
        """Return the raw bytes of each sequence as an Arrow binary array."""
        offsets = (self.offsets * self.values.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def split_balanced_ranges(offsets: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Split items into index ranges of about `size` values each. Empty input gives one range."""
    boundaries = (np.flatnonzero(np.diff(offsets[:-1] // size)) + 1).tolist()
    return list(zip([0, *boundaries], [*boundaries, len(offsets) - 1]))
