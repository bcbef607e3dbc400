"""Weighted word shingles, probability Jaccard similarity, and ProbMinHash (Ertl, 2020).

Each shingle defines a Poisson process, seeded only by its hash, with its weight as the rate. Each
arrival is assigned to a random signature slot, and each slot keeps its earliest arrival. The
probability that two texts collide in a slot then equals their probability Jaccard similarity.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from playmart.llm.ragged import Ragged
from playmart.llm.texts import (
    GOLDEN_GAMMA,
    SYMBOL,
    count_unique_values,
    hash_words,
    mix64,
    hash_shingles,
)

_SLOT_BITS = np.uint64(24)
_MAX_DRAWS = 32


@dataclass(frozen=True)
class WeightedShingles:
    """Each text's distinct shingle hashes, sorted ascending, with `weights` that sum to 1."""

    hashes: Ragged
    weights: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "WeightedShingles":
        """Build shingles weighted by 1 + ln(count), so a frequently repeated line can't dominate."""
        hashes, counts = count_unique_values(
            hash_shingles(hash_words(texts, SYMBOL), width)
        )
        weights = hashes.holding(1 + np.log(counts))
        return cls(
            hashes, weights.values / np.repeat(weights.reduced(), hashes.lengths)
        )

    def __getitem__(self, text: int) -> tuple[np.ndarray, np.ndarray]:
        span = self.hashes.span(text)
        return self.hashes.values[span], self.weights[span]

    def signatures(self, num_slots: int) -> np.ndarray:
        """Return each text's signature of `num_slots` shingle hashes; zeros if it has no shingles.

        Sampling stops for a shingle once its arrival time exceeds that of every slot of its text,
        so n shingles need about n + num_slots * ln(num_slots) draws instead of n * num_slots.
        """
        min_times = np.full((len(self.hashes), num_slots), np.inf)
        signatures = np.zeros(min_times.shape, np.uint64)
        hashes = self.hashes.values
        rates = self.weights
        text_ids = self.hashes.owners
        elapsed, total_draws = np.zeros(len(hashes)), 0
        while len(hashes):
            num_draws = min(total_draws // 2 + 1, _MAX_DRAWS)
            increments = (
                np.arange(total_draws + 1, total_draws + num_draws + 1, dtype=np.uint64)
                * GOLDEN_GAMMA
            )
            bits = mix64(hashes + increments[:, None])
            uniform = ((bits >> _SLOT_BITS).view(np.int64) + 0.5) / 2 ** (
                64 - int(_SLOT_BITS)
            )
            slots = (bits & (1 << _SLOT_BITS) - 1) * num_slots >> _SLOT_BITS
            unscaled_times = elapsed - np.cumsum(np.log(uniform), axis=0)
            times = (unscaled_times / rates).ravel()
            flat_idx = (text_ids * num_slots + slots.view(np.int64)).ravel()
            np.minimum.at(min_times.ravel(), flat_idx, times)
            min_idx = np.flatnonzero(times == min_times.ravel()[flat_idx])
            signatures.ravel()[flat_idx[min_idx]] = hashes[min_idx % len(hashes)]

            active = np.flatnonzero(
                unscaled_times[-1] / rates < min_times.max(axis=1)[text_ids]
            )
            hashes = hashes[active]
            rates = rates[active]
            text_ids = text_ids[active]
            elapsed = unscaled_times[-1, active]
            total_draws = total_draws + num_draws
        return signatures


def probability_jaccard(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> float:
    """Compute the sum over shared shingles i of 1 / sum_j max(x_j / x_i, y_j / y_i).

    With shingles sorted by x / y, the inner sum uses y before i and x from i onward, so cumulative
    sums give it for all i. Equals the standard Jaccard similarity when no shingle is repeated.
    """
    (x_hashes, x_weights), (y_hashes, y_weights) = left, right
    _, x_idx, y_idx = np.intersect1d(
        x_hashes, y_hashes, assume_unique=True, return_indices=True
    )
    order = np.argsort(x_weights[x_idx] / y_weights[y_idx])
    x = x_weights[x_idx[order]]
    y = y_weights[y_idx[order]]
    x_suffix_sum = 1 - (np.cumsum(x) - x)
    y_prefix_sum = 1 - np.cumsum(y[::-1])[::-1]
    return float((1 / (x_suffix_sum / x + y_prefix_sum / y)).sum())
