"""Planning sequence packing patterns from a length histogram.

Implements non-negative least-squares histogram packing (Krell et al., "Efficient Sequence Packing
without Cross-contamination", 2021). Its cost and the size of its plan depend on the window, never
on the number of documents.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

# For the solver, lengths are rounded up into at most this many bins.
LENGTH_CLASSES = 256

_TOLERANCE = 1e-10


class PackingPattern(NamedTuple):
    """The piece lengths packed into one sequence, and the number of such sequences."""

    lengths: tuple[int, ...]
    repeats: int


def plan_patterns(
    histogram: Mapping[int, int], window: int, depth: int
) -> list[PackingPattern]:
    """Return patterns that fit ``window`` and cover every piece in ``histogram`` exactly once.

    Combinations of up to ``depth`` lengths that fill the window get the repeat counts that best fit
    the histogram, after rounding. Remaining pieces are packed greedily, longest first.
    """
    bin_width = math.ceil(window / LENGTH_CLASSES)
    capacity = window // bin_width
    bin_counts = Counter()
    for length, count in histogram.items():
        bin_counts[math.ceil(length / bin_width)] += count

    remaining = _RemainingPieces(histogram)
    patterns = []
    for combination, repeats in solve_repeats(bin_counts, capacity, depth):
        while repeats:
            lengths = [remaining.take_longest(size * bin_width) for size in combination]
            patterns.append(remaining.repeat(lengths, repeats))
            repeats -= patterns[-1].repeats
    while lengths := remaining.take_until_full(window):
        patterns.append(remaining.repeat(lengths))
    return patterns


def solve_repeats(
    counts: Mapping[int, int], capacity: int, depth: int
) -> Iterator[tuple[tuple[int, ...], int]]:
    """Yield size combinations that fill ``capacity``, with integer repeats capped by ``counts``."""
    remaining = Counter(counts)
    candidates = [
        sizes
        for sizes in integer_partitions(capacity, depth)
        if all(map(remaining.get, sizes))
    ]
    if not candidates:
        return
    packing_matrix = np.column_stack(
        [np.bincount(sizes, minlength=capacity + 1) for sizes in candidates]
    )
    target_counts = np.array([remaining[size] for size in range(capacity + 1)], float)
    solution = nonnegative_least_squares(packing_matrix.astype(float), target_counts)
    for column in np.argsort(-solution, kind="stable")[: np.count_nonzero(solution)]:
        required = Counter(candidates[column])
        # A least-squares solution may require more pieces of a size than are available.
        repeats = min(
            round(solution[column]),
            *(remaining[size] // n for size, n in required.items()),
        )
        remaining.subtract({size: n * repeats for size, n in required.items()})
        if repeats:
            yield candidates[column], repeats


def integer_partitions(
    total: int, depth: int, max_part: int | None = None
) -> Iterator[tuple[int, ...]]:
    """Yield each partition of ``total`` into at most ``depth`` positive parts, largest first."""
    if total == 0:
        yield ()
        return
    for first in range(min(total, max_part or total), math.ceil(total / depth) - 1, -1):
        for rest in integer_partitions(total - first, depth - 1, first):
            yield first, *rest


def nonnegative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the x >= 0 that minimises ``||matrix @ x - target||``, using the Lawson-Hanson method.

    The solution has no more nonzero entries than the matrix has rows, so rounding x loses little.
    """
    solution = np.zeros(matrix.shape[1])
    active = np.zeros(matrix.shape[1], bool)
    for _ in range(10 * len(target)):
        neg_gradient = (target - matrix[:, active] @ solution[active]) @ matrix
        neg_gradient[active] = 0
        if neg_gradient.max() <= _TOLERANCE * np.abs(target).max():
            break
        active[neg_gradient.argmax()] = True
        while True:
            columns = matrix[:, active]
            current = solution[active]
            unconstrained = np.linalg.solve(columns.T @ columns, columns.T @ target)
            if (unconstrained >= 0).all():
                break
            # Step towards the unconstrained optimum until a coefficient reaches 0, then drop it.
            negative = np.flatnonzero(unconstrained < 0)
            step_sizes = current[negative] / (
                current[negative] - unconstrained[negative]
            )
            solution[active] = np.maximum(
                current + step_sizes.min() * (unconstrained - current), 0
            )
            drop_index = np.flatnonzero(active)[negative[step_sizes.argmin()]]
            solution[drop_index], active[drop_index] = 0, False
        solution[active] = unconstrained
    return solution


class _RemainingPieces:
    """Counts of the pieces not yet assigned to a pattern, by length."""

    def __init__(self, histogram: Mapping[int, int]) -> None:
        self._counts = +Counter(histogram)
        self._lengths = sorted(self._counts)

    def take_longest(self, max_length: int) -> int:
        """Remove the longest piece up to ``max_length`` and return its length, or 0 if none."""
        index = bisect_right(self._lengths, max_length)
        if not index:
            return 0
        length = self._lengths[index - 1]
        self._take(length, 1)
        return length

    def take_until_full(self, capacity: int) -> list[int]:
        """Greedily remove the longest pieces that fit in ``capacity`` and return their lengths."""
        lengths = []
        while length := self.take_longest(capacity):
            lengths.append(length)
            capacity -= length
        return lengths

    def repeat(
        self, lengths: Sequence[int], max_repeats: float = math.inf
    ) -> PackingPattern:
        """Remove as many repeats of ``lengths`` as possible and return the resulting pattern.

        The caller must already have removed the first repeat, which counts towards ``max_repeats``.
        """
        required = Counter(lengths)
        extra_repeats = min(
            max_repeats - 1,
            *(self._counts[length] // n for length, n in required.items()),
        )
        if extra_repeats:
            for length, n in required.items():
                self._take(length, n * extra_repeats)
        return PackingPattern(tuple(lengths), 1 + extra_repeats)

    def _take(self, length: int, count: int) -> None:
        self._counts[length] -= count
        if not self._counts[length]:
            self._lengths.remove(length)
