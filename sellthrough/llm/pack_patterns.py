"""Compute sequence packing patterns and their repeat counts from a length histogram.

See Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). The cost is quadratic in the
sequence capacity and independent of the corpus size.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

MAX_REFITS = 40
GRADIENT_STEPS = 150


class PackingPattern(NamedTuple):
    """A layout shared by ``repeats`` sequences, given as ordered runs of (length, piece count)."""

    room: int
    runs: tuple[tuple[int, int], ...]
    repeats: int


def plan_patterns(histogram: np.ndarray) -> list[PackingPattern]:
    """Return patterns that pack exactly ``histogram[n]`` pieces of each length ``n``. The last index is the capacity.

    Fitted repeat counts are rounded down, then rounded up by largest remainder while pieces are available. Leftovers
    use best-fit decreasing. Rounding up can leave long pieces unpaired, so several thresholds are tried and the
    plan with the fewest sequences is returned.
    """
    lengths, repeats = fit_repeats(histogram)
    plans = (
        _round_to_patterns(histogram, lengths, repeats, threshold)
        for threshold in (0.25, 0.5, 0.75, 1.0)
    )
    return min(plans, key=lambda plan: sum(pattern.repeats for pattern in plan))


def fit_repeats(histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return length triples that fill a sequence (0 means no piece) and non-negative repeats fitted to the histogram.

    The squared error is weighted by length, since short pieces are easier to pack afterwards. Each iteration
    adds the pattern that most reduces the error for each length, refits, and drops unused patterns.
    This keeps the solution sparse, so the rounding error stays small.
    """
    weights = np.arange(len(histogram)) / len(histogram)
    lengths = np.empty((0, 3), np.int64)
    repeats = np.empty(0)
    for _ in range(MAX_REFITS):
        residual = weights * (
            histogram - _count_placed_pieces(lengths, repeats, len(histogram))
        )
        candidates = np.array(
            list(_find_best_patterns(residual, histogram > 0)), np.int64
        ).reshape(-1, 3)
        if not len(candidates):
            break
        lengths, unique_idx = np.unique(
            np.vstack([lengths, np.sort(candidates)]), axis=0, return_index=True
        )
        repeats = _run_projected_gradient(
            histogram,
            weights,
            lengths,
            np.append(repeats, np.zeros(len(candidates)))[unique_idx],
        )
        lengths = lengths[repeats > 0]
        repeats = repeats[repeats > 0]
    return lengths, repeats


def best_fit_decreasing(histogram: np.ndarray) -> list[PackingPattern]:
    """Pack with best-fit decreasing, placing same-length pieces into all of a pattern's sequences in one step."""
    capacity = len(histogram) - 1
    patterns = [PackingPattern(capacity, (), int(histogram.sum()))]
    for length in range(capacity, 0, -1):
        remaining = int(histogram[length])
        while remaining:
            free_space, runs, repeats = patterns.pop(bisect_left(patterns, (length,)))
            per_sequence = min(free_space // length, remaining)
            n_filled = min(repeats, remaining // per_sequence)
            insort(
                patterns,
                PackingPattern(
                    free_space - per_sequence * length,
                    (*runs, (length, per_sequence)),
                    n_filled,
                ),
            )
            if n_filled < repeats:
                insort(patterns, PackingPattern(free_space, runs, repeats - n_filled))
            remaining -= per_sequence * n_filled
    return [pattern for pattern in patterns if pattern.runs]


def _find_best_patterns(
    residual: np.ndarray, is_present: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """For each length, yield the full pattern of up to three pieces with the largest positive total residual."""
    capacity = len(residual) - 1
    gain = np.where(is_present, residual, -np.inf)
    gain[0] = 0
    for length in np.flatnonzero(is_present).tolist():
        free_space = capacity - length
        pair_gains = (
            gain[: free_space // 2 + 1] + gain[free_space::-1][: free_space // 2 + 1]
        )
        second_length = int(pair_gains.argmax())
        if gain[length] + pair_gains[second_length] > 1e-3:
            yield length, second_length, free_space - second_length


def _count_placed_pieces(
    lengths: np.ndarray, repeats: np.ndarray, size: int
) -> np.ndarray:
    return np.bincount(lengths.ravel(), np.repeat(repeats, 3), size)


def _run_projected_gradient(
    histogram: np.ndarray, weights: np.ndarray, lengths: np.ndarray, repeats: np.ndarray
) -> np.ndarray:
    """Minimize the weighted squared error with accelerated projected gradient descent."""
    curvature = (
        weights * _count_placed_pieces(lengths, np.ones(len(lengths)), len(histogram))
    )[lengths].sum(axis=1)
    lookahead = repeats
    for step in range(GRADIENT_STEPS):
        residual = weights * (
            histogram - _count_placed_pieces(lengths, lookahead, len(histogram))
        )
        updated = np.maximum(
            lookahead + sum(residual[column] for column in lengths.T) / curvature, 0
        )
        lookahead = updated + step / (step + 3) * (updated - repeats)
        repeats = updated
    return repeats


def _round_to_patterns(
    histogram: np.ndarray, lengths: np.ndarray, repeats: np.ndarray, threshold: float
) -> list[PackingPattern]:
    remaining = histogram.tolist()
    rounded_repeats = [0] * len(repeats)
    runs = [
        tuple((n, row.count(n)) for n in sorted(set(row) - {0}, reverse=True))
        for row in lengths.tolist()
    ]
    fractions, integer_parts = np.modf(repeats + 1e-6)
    round_ups = [
        (index, 1)
        for index in np.argsort(-fractions, kind="stable")
        if fractions[index] >= threshold
    ]
    for index, requested in [
        *enumerate(integer_parts.astype(np.int64).tolist()),
        *round_ups,
    ]:
        allocated = min(
            requested,
            *(remaining[length] // per_sequence for length, per_sequence in runs[index])
        )
        rounded_repeats[index] += allocated
        for length, per_sequence in runs[index]:
            remaining[length] -= per_sequence * allocated
    fitted = [
        PackingPattern(0, run, count)
        for run, count in zip(runs, rounded_repeats)
        if count
    ]
    return fitted + best_fit_decreasing(np.array(remaining))
