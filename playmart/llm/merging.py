"""Vectorized byte-pair encoding (BPE) merges over batches of sequences.

In each step, every sequence in a batch merges its lowest-ranked pair, breaking ties by leftmost
position. This matches the order, and so the output, of a sequential encoder, but a step takes only
a few array operations for the whole batch. Sequences drop out once they have no mergeable pair.
"""

import heapq
from collections.abc import Mapping

import numpy as np
import pandas as pd

from playmart.llm.ragged import Ragged

# Each symbol has a bit-packed cell with three fields: the rank of the pair it starts, its position
# in the batch, and the merged symbol. The minimum cell of a sequence identifies its next merge.
_FIELD_BITS = 21
_NULL_FIELD = 2**_FIELD_BITS - 1
_BATCH_SYMBOLS = 2**17

# Vectorized merging is quadratic in sequence length, so longer sequences use a heap instead.
MAX_VECTORIZED_SYMBOLS = 512


class BpeMerger:
    """Applies BPE `merges`, a mapping from a symbol pair to its rank and merged symbol."""

    def __init__(self, merges: Mapping[tuple[int, int], tuple[int, int]]):
        table = np.array(
            [(*pair, *outcome) for pair, outcome in merges.items()], np.int64
        )
        if table.max(initial=0) >= _NULL_FIELD:
            raise ValueError(f"symbols and ranks must be below {_NULL_FIELD}")
        left, right, ranks, results = table.reshape(-1, 4).T
        self._pairs = pd.Index(left << _FIELD_BITS | right)
        # The index returns -1 for an unknown pair, which selects the trailing sentinel entry.
        self._outcomes = np.append(
            ranks << 2 * _FIELD_BITS | results, _NULL_FIELD << 2 * _FIELD_BITS
        )

    def merge(self, sequences: Ragged) -> Ragged:
        """Return the symbols of each sequence after applying all merges."""
        batches = sequences.chunks(_BATCH_SYMBOLS)
        return Ragged.concatenate([self._merge_batch(batch) for batch in batches])

    def _merge_batch(self, batch: Ragged) -> Ragged:
        symbols = batch.values.astype(np.int64)
        lengths = batch.lengths
        vectorized = (lengths > 1) & (lengths <= MAX_VECTORIZED_SYMBOLS)
        self._merge_in_steps(
            symbols, np.flatnonzero(np.repeat(vectorized, lengths)), lengths[vectorized]
        )
        for index in np.flatnonzero(lengths > MAX_VECTORIZED_SYMBOLS):
            symbols[batch.span(index)] = self._merge_by_heap(
                symbols[batch.span(index)].tolist()
            )
        return batch.holding(symbols.astype(np.int32)).where(symbols != _NULL_FIELD)

    def _merge_in_steps(
        self, symbols: np.ndarray, positions: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge the sequences at `positions` in place, setting consumed symbols to `_NULL_FIELD`."""
        right_symbols = np.roll(symbols[positions], -1)
        right_symbols[np.cumsum(lengths) - 1] = _NULL_FIELD
        cells = self._cells(positions, symbols[positions], right_symbols)
        while len(lengths):
            ends = np.cumsum(lengths)
            starts = ends - lengths
            min_cells = np.minimum.reduceat(cells, starts)
            active = min_cells >> 2 * _FIELD_BITS != _NULL_FIELD
            keep_mask = np.repeat(active, lengths)
            merge_idx = np.flatnonzero(
                keep_mask & (cells == np.repeat(min_cells, lengths))
            )
            merge_pos = _unpack_position(cells[merge_idx])
            merged = cells[merge_idx] & _NULL_FIELD
            symbols[merge_pos], symbols[_unpack_position(cells[merge_idx + 1])] = (
                merged,
                _NULL_FIELD,
            )
            keep_mask[merge_idx + 1] = False

            next_symbols = symbols[
                _unpack_position(cells.take(merge_idx + 2, mode="clip"))
            ]
            cells[merge_idx] = self._cells(
                merge_pos,
                merged,
                np.where(merge_idx + 2 < ends[active], next_symbols, _NULL_FIELD),
            )
            has_prev = merge_idx > starts[active]
            prev_pos = _unpack_position(cells[merge_idx[has_prev] - 1])
            cells[merge_idx[has_prev] - 1] = self._cells(
                prev_pos, symbols[prev_pos], merged[has_prev]
            )
            cells = cells[keep_mask]
            lengths = lengths[active] - 1

    def _cells(
        self, positions: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        pair_indices = self._pairs.get_indexer(left << _FIELD_BITS | right)
        return self._outcomes[pair_indices] | positions << _FIELD_BITS

    def _merge_by_heap(self, symbols: list[int]) -> list[int]:
        symbols = [_NULL_FIELD, *symbols, _NULL_FIELD]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 1))
        heap: list[tuple[int, int, int, int]] = []

        def get_pair(pos: int) -> int:
            return symbols[pos] << _FIELD_BITS | symbols[next_pos[pos]]

        def push_candidate(pos: int) -> None:
            if (pair := get_pair(pos)) in self._pairs:
                outcome = int(self._outcomes[self._pairs.get_loc(pair)])
                heapq.heappush(
                    heap, (outcome >> 2 * _FIELD_BITS, pos, pair, outcome & _NULL_FIELD)
                )

        for pos in range(1, len(symbols) - 1):
            push_candidate(pos)
        while heap:
            _, pos, pair, merged = heapq.heappop(heap)
            if get_pair(pos) == pair:
                symbols[pos], symbols[next_pos[pos]] = merged, _NULL_FIELD
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidate(pos)
                push_candidate(prev_pos[pos])
        return symbols[1:-1]


def _unpack_position(cells: np.ndarray) -> np.ndarray:
    return cells >> _FIELD_BITS & _NULL_FIELD
