"""Compute a sequence packing plan from the histogram of piece lengths.

Follows Krell et al. (2021): generate patterns of a few lengths that fill a sequence exactly, fit
their repeat counts to the histogram by non-negative least squares (NNLS), round, and pack the
remainder by best fit. Runtime and plan size depend on the capacity, not on the number of pieces.
"""

import bisect
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class PackingPattern:
    """A sequence layout of (length, copies) pairs, used for `repeats` sequences."""

    parts: tuple[tuple[int, int], ...]
    repeats: int


def plan_packing(
    histogram: np.ndarray, max_pieces: int = 8, variants: int = 8
) -> list[PackingPattern]:
    """Return patterns that together hold exactly `histogram[n]` pieces of each length n.

    The last histogram index is the sequence capacity. Fitted patterns have up to `max_pieces`
    pieces, and each length starts `variants` candidate patterns at each packing depth.
    """
    patterns = generate_exact_fit_patterns(histogram, max_pieces, variants)
    fitted, residual = _round_repeats(
        patterns, solve_pattern_repeats(patterns, histogram), histogram
    )
    return fitted + best_fit_decreasing(residual)


def generate_exact_fit_patterns(
    histogram: np.ndarray, max_pieces: int, variants: int
) -> np.ndarray:
    """Return rows of observed lengths that sum to the capacity, sorted descending and zero-padded.

    Full enumeration is infeasible. Instead, each length is combined with lengths no greater than
    itself, sampled at evenly spread histogram quantiles, and a final length that fills the rest.
    """
    capacity = len(histogram) - 1
    cum_counts = np.cumsum(histogram)
    candidates = np.zeros(
        (np.count_nonzero(histogram) * variants, max_pieces), np.int32
    )
    candidates[:, 0] = np.repeat(np.flatnonzero(histogram), variants)
    exact_fits = [candidates[candidates[:, 0] == capacity]]
    for depth in range(1, max_pieces):
        free_space = capacity - candidates.sum(axis=1)
        candidates[:, depth] = free_space
        exact_fits.append(candidates[histogram[free_space] > 0])
        # The next piece must leave some free space, but no more than the remaining pieces can fill.
        max_length = np.minimum(candidates[:, 0], free_space - 1).clip(0)
        exclusive_min = (
            free_space - 1 - candidates[:, 0] * (max_pieces - depth - 1)
        ).clip(0)
        num_choices = cum_counts[max_length] - cum_counts[exclusive_min]
        quantile = np.arange(len(candidates)) * np.e**depth % 1
        candidates[:, depth] = np.searchsorted(
            cum_counts, cum_counts[exclusive_min] + quantile * num_choices, "right"
        )
        candidates = candidates[num_choices > 0]
    return np.unique(np.sort(np.concatenate(exact_fits))[:, ::-1], axis=0)[::-1]


def solve_pattern_repeats(
    patterns: np.ndarray, histogram: np.ndarray, num_steps: int = 300
) -> np.ndarray:
    """Solve for the repeat counts x >= 0 that minimise the weighted squares of Ax - histogram.

    Column j of A holds the length counts of pattern j. Errors are weighted more for long pieces,
    which are harder to pack later. Uses projected gradient descent with Nesterov momentum.
    """
    pattern_ids = np.repeat(
        np.arange(len(patterns)), np.count_nonzero(patterns, axis=1)
    )
    lengths = patterns[patterns > 0].astype(np.intp)
    weights = np.arange(len(histogram)) / (histogram + 1)

    def count_pieces(repeats: np.ndarray) -> np.ndarray:
        return np.bincount(lengths, repeats[pattern_ids], len(histogram))

    def gradient(errors: np.ndarray) -> np.ndarray:
        return np.bincount(pattern_ids, (weights * errors)[lengths], len(patterns))

    curvature = gradient(count_pieces(np.ones(len(patterns))))
    repeats = lookahead = np.zeros(len(patterns))
    for step in range(num_steps):
        updated = np.maximum(
            lookahead - gradient(count_pieces(lookahead) - histogram) / curvature, 0
        )
        repeats, lookahead = updated, updated + (updated - repeats) * step / (step + 3)
    return repeats


def _round_repeats(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> tuple[list[PackingPattern], list[int]]:
    """Round repeats within the available piece counts; return the plan and residual histogram.

    Rounding error is carried over to the next pattern with the same longest piece.
    """
    plan = []
    residual = histogram.tolist()
    carry = defaultdict(float)
    for pattern, target in zip(
        map(np.ndarray.tolist, patterns[repeats > 0]), repeats[repeats > 0]
    ):
        carry[pattern[0]] += target
        parts = Counter(filter(None, pattern)).items()
        count = min(
            round(carry[pattern[0]]),
            *(residual[length] // copies for length, copies in parts)
        )
        if count > 0:
            plan.append(PackingPattern(tuple(parts), count))
            carry[pattern[0]] -= count
            for length, copies in parts:
                residual[length] -= count * copies
    return plan, residual


def best_fit_decreasing(histogram: list[int]) -> list[PackingPattern]:
    """Pack pieces by best-fit decreasing, processing sequences with the same layout as a group."""
    capacity = len(histogram) - 1
    bins: list[tuple[int, tuple, int]] = []
    for length in range(capacity, 0, -1):
        remaining = histogram[length]
        while remaining:
            best_idx = bisect.bisect_left(bins, (length,))
            has_fit = best_idx < len(bins)
            free_space, parts, repeats = (
                bins.pop(best_idx) if has_fit else (capacity, (), remaining)
            )
            copies = min(free_space // length, remaining)
            num_filled = min(repeats, remaining // copies)
            bisect.insort(
                bins,
                (free_space - copies * length, (*parts, (length, copies)), num_filled),
            )
            if has_fit and num_filled < repeats:
                bisect.insort(bins, (free_space, parts, repeats - num_filled))
            remaining -= num_filled * copies
    return [PackingPattern(parts, repeats) for _, parts, repeats in bins]
