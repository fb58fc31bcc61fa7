"""Plan sequence packing from a length histogram: which lengths share a sequence, and how many such sequences to build.

The configuration linear program (LP) has one variable per way to fill a sequence, and minimizes the number of sequences
subject to covering each length's count. It is solved by multiplicative weights (Plotkin, Shmoys and Tardos, 1995): each
length has a price, and each iteration solves a knapsack for the highest-priced configuration, adds a small amount of it
and lowers the prices of its lengths. Runtime depends on the capacity, not on the number of pieces.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np

Configuration = tuple[int, ...]

# Covering a bucket's demand takes about _STEPS iterations, over which its price decays by a factor exp(-_PRICE_FALL).
_STEPS, _PRICE_FALL = 8, 0.2
# Fraction of each solution to round before re-solving for the remainder, which corrects the rounding error.
# Each solve is warm-started from the previous prices; the initial zero-fraction rounds only let the prices converge.
_SHARES = (0.0, 0.0, 0.0, 0.7, 0.7, 0.7, 1.0)


def plan_sequences(
    counts: np.ndarray, n_buckets: int | None = 128
) -> Counter[Configuration]:
    """Return the number of sequences per configuration, using length ``n`` exactly ``counts[n]`` times.

    The capacity is ``len(counts) - 1``, and ``counts[0]`` must be 0. The LP is solved over ``n_buckets`` equal-width
    length buckets, or over individual lengths if None, and rounding maps the buckets back to exact lengths. Runtime
    grows steeply with the number of buckets.
    """
    inventory = _PieceInventory(counts)
    plan = Counter()
    n_buckets = min(n_buckets or inventory.capacity, inventory.capacity)
    bucket_ids = np.maximum(np.rint(np.linspace(0, n_buckets, len(counts))), 1).astype(
        np.int64
    )
    prices = np.arange(bucket_ids[-1] + 1.0)
    for fraction in _SHARES:
        solution, prices = solve_relaxation(
            np.bincount(bucket_ids, inventory.counts), prices
        )
        for buckets, n_sequences in _round_solution(solution, fraction):
            plan.update(
                inventory.take(
                    [bucket_ids == bucket for bucket in buckets[:-1] or buckets],
                    n_sequences,
                )
            )
    return _repack_underfilled(plan + inventory.take_rest(), inventory.capacity)


def solve_relaxation(
    demand: np.ndarray, prices: np.ndarray
) -> tuple[Counter[Configuration], np.ndarray]:
    """Return fractional configuration counts that approximately cover each size's demand, and the updated prices.

    Each iteration covers a fixed fraction of some size's demand, and a size is excluded once covered twice over. This
    bounds the number of iterations, even when a rare size fits into the gaps left by a common one.
    """
    sizes = np.arange(len(demand))
    covered = np.zeros(len(demand))
    solution = Counter()
    prices = prices.copy()
    while covered @ sizes < demand @ sizes:
        configuration = solve_knapsack(prices * (covered < 2 * demand))
        used_sizes, multiplicities = np.unique(configuration, return_counts=True)
        step = (demand[used_sizes] / multiplicities).min() / _STEPS
        prices[used_sizes] *= np.exp(
            -_PRICE_FALL * step * multiplicities / demand[used_sizes]
        )
        covered[used_sizes] += step * multiplicities
        solution[configuration] += step
    return solution, prices


def solve_knapsack(prices: np.ndarray) -> Configuration:
    """Solve the unbounded knapsack with capacity ``len(prices) - 1`` and return the selected sizes, largest first.

    ``best[c]`` is the maximum total price at capacity ``c``. Sizes dominated by smaller ones are skipped.
    """
    best = np.zeros(len(prices))
    last_size = np.zeros(len(prices), np.int64)
    while len(candidates := np.flatnonzero(prices > best)):
        size = stride = int(candidates[0])
        while stride < len(prices):
            with_size = best[:-stride] + prices[size] * (stride // size)
            last_size[stride:][with_size > best[stride:]] = size
            np.maximum(best[stride:], with_size, out=best[stride:])
            stride *= 2
    selected, free_space = [], len(prices) - 1
    while size := int(last_size[free_space]):
        selected.append(size)
        free_space -= size
    return tuple(sorted(selected, reverse=True))


def _round_solution(
    solution: Counter[Configuration], fraction: float
) -> Iterator[tuple[Configuration, int]]:
    """Round a fraction of the solution down to integer counts, largest sizes first, carrying remainders forward."""
    remainder = 0.0
    for configuration in sorted(solution, reverse=True):
        n_sequences, remainder = divmod(
            remainder + fraction * solution[configuration], 1
        )
        if n_sequences:
            yield configuration, int(n_sequences)


def _repack_underfilled(
    plan: Counter[Configuration], capacity: int
) -> Counter[Configuration]:
    """Repack the sequences that rounding left underfilled, if doing so reduces the sequence count."""
    underfilled = Counter(
        {
            lengths: n_sequences
            for lengths, n_sequences in plan.items()
            if sum(lengths) < capacity
        }
    )
    counts = np.zeros(capacity + 1, np.int64)
    for lengths, n_sequences in underfilled.items():
        np.add.at(counts, list(lengths), n_sequences)
    return (
        plan
        - underfilled
        + min(underfilled, _PieceInventory(counts).take_rest(), key=Counter.total)
    )


class _PieceInventory:
    """Per-length counts of the pieces not yet assigned to a sequence."""

    def __init__(self, counts: np.ndarray) -> None:
        self.counts = counts.astype(np.int64)
        self.capacity = len(counts) - 1

    def take(
        self, bucket_masks: list[np.ndarray], max_sequences: int
    ) -> Counter[Configuration]:
        """Pack up to ``max_sequences`` sequences with one piece per bucket mask, filling leftover space by best fit."""
        packed = Counter()
        while max_sequences and (lengths := self._fill(bucket_masks)):
            n_sequences = min(
                max_sequences,
                *(int(self.counts[length]) // n for length, n in lengths.items()),
            )
            for length, n in lengths.items():
                self.counts[length] -= n * n_sequences
            packed[tuple(sorted(lengths.elements(), reverse=True))] += n_sequences
            max_sequences -= n_sequences
        return packed

    def take_rest(self) -> Counter[Configuration]:
        """Greedily pack all remaining pieces, always adding the longest piece that still fits."""
        return self.take([], int(self.counts.sum()))

    def _fill(self, bucket_masks: list[np.ndarray]) -> Counter[int]:
        remaining = self.counts.copy()
        free_space = self.capacity
        lengths = Counter()
        for mask in bucket_masks:
            available = (remaining * mask)[: free_space + 1]
            if not available.any():
                return Counter()
            exact_fit_pairs = np.minimum(available, remaining[free_space::-1]) * (
                mask is bucket_masks[-1]
            )
            length = int(
                (exact_fit_pairs if exact_fit_pairs.any() else available).argmax()
            )
            lengths[length] += 1
            remaining[length] -= 1
            free_space -= length
        while len(candidates := np.flatnonzero(remaining[: free_space + 1])):
            length = int(candidates[-1])
            n = min(int(remaining[length]), free_space // length)
            lengths[length] += n
            remaining[length] -= n
            free_space -= n * length
        return lengths
