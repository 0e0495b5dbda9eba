"""Bin packing planner that fills sequences using only a histogram of piece lengths.

A configuration is a multiset of lengths that fits in one sequence. The configuration linear program (Gilmore
and Gomory, 1961) finds how often to use each so that all pieces are covered by the fewest sequences. It has
too many columns to enumerate, so it is solved by multiplicative weights (Plotkin, Shmoys and Tardos, 1995): each
length has a price, a knapsack finds the most valuable configurations at those prices, and using one lowers
the prices of the lengths that it covers. Runtime depends on the capacity, not on the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from math import exp

import numpy as np

# Maps each configuration (lengths in descending order) to its number of sequences.
PackingPlan = Counter[tuple[int, ...]]


def plan_sequences(histogram: np.ndarray) -> PackingPlan:
    """Plan a packing of exactly ``histogram[length]`` pieces of each length; the capacity is the highest index.

    The LP solution is rounded, and best-fit decreasing packs the remaining pieces. The last configurations
    of an approximate solution are underfilled, so several minimum fill ratios are tried for repacking them
    with best fit as well, and the plan with the fewest sequences is returned.
    """
    capacity = len(histogram) - 1
    rounded_plan = _round_solution(solve_packing_lp(histogram), histogram)
    partial_plans = (
        {
            lengths: n
            for lengths, n in rounded_plan.items()
            if sum(lengths) >= min_fill * capacity
        }
        for min_fill in (1, 0.99, 0)
    )
    return min(
        (_complete_with_best_fit(Counter(plan), histogram) for plan in partial_plans),
        key=Counter.total,
    )


def solve_packing_lp(
    histogram: np.ndarray,
    min_steps: int = 6,
    decay_rate: float = 0.02,
    tolerance: float = 0.001,
    max_phases: int = 800,
) -> dict[tuple[int, ...], float]:
    """Return a fractional sequence count for each configuration, such that together they cover the histogram.

    Each price starts at its length and decays by a factor of ``exp(-decay_rate)`` as the demand is covered, which
    takes at least ``min_steps`` steps. Each phase builds one knapsack table, giving the best configuration containing
    each length, which is used if its current value is still within ``tolerance`` of the table's (Fleischer, 2000).
    Any length still uncovered after ``max_phases`` phases is packed into dedicated sequences.
    """
    capacity = len(histogram) - 1
    demand = histogram.tolist()
    remaining = [float(n) for n in demand]
    prices = [float(length * (n > 0)) for length, n in enumerate(demand)]
    solution = Counter()
    for _ in range(max_phases):
        uncovered_lengths = [
            length for length in range(capacity, 0, -1) if remaining[length]
        ]
        if not uncovered_lengths:
            break
        phase_prices = list(prices)
        values, last_item = _solve_knapsack(phase_prices)
        for length in uncovered_lengths:
            lengths, free_space = [length], capacity - length
            while last_item[free_space]:
                lengths.append(last_item[free_space])
                free_space -= last_item[free_space]
            if sum(prices[x] for x in lengths) < (1 - tolerance) * (
                phase_prices[length] + values[capacity - length]
            ):
                continue
            length_counts = Counter(lengths)
            amount = min(
                min(remaining[x], max(demand[x] / min_steps, n)) / n
                for x, n in length_counts.items()
            )
            if not amount:
                continue
            solution[tuple(sorted(lengths, reverse=True))] += amount
            for x, n in length_counts.items():
                remaining[x] = (
                    remaining[x] - amount * n
                    if remaining[x] > amount * n * (1 + 1e-9)
                    else 0
                )
                prices[x] = (
                    prices[x] * exp(-decay_rate * amount * n / demand[x])
                    if remaining[x]
                    else 0
                )
    for length, n in enumerate(remaining):
        if n:
            solution[(length,) * (capacity // length)] += n / (capacity // length)
    return solution


def _solve_knapsack(prices: list[float]) -> tuple[list[float], list[int]]:
    """Solve the unbounded knapsack, returning for each capacity the best total price and the last length added (or 0)."""
    size = len(prices)
    values = np.zeros(size)
    last_item = np.zeros(size, int)
    for length, price in enumerate(prices):
        # Skip dominated lengths, where shorter ones already reach the same value.
        span = length if price > values[length] else size
        while span < size:
            candidate_values = values[:-span] + price * (span // length)
            is_better = candidate_values > values[span:]
            np.copyto(values[span:], candidate_values, where=is_better)
            np.copyto(last_item[span:], length, where=is_better)
            span *= 2
    return values.tolist(), last_item.tolist()


def _round_solution(
    solution: dict[tuple[int, ...], float], histogram: np.ndarray
) -> PackingPlan:
    """Round every count down, then round up in order of largest remainder while enough pieces remain."""
    remaining, plan = histogram.tolist(), Counter()
    by_remainder = sorted(solution, key=lambda lengths: -(solution[lengths] % 1))
    for lengths, target_count in [
        *solution.items(),
        *((lengths, 1) for lengths in by_remainder),
    ]:
        length_counts = Counter(lengths)
        if n := min(
            int(target_count),
            *(remaining[length] // count for length, count in length_counts.items()),
        ):
            plan[lengths] += n
            for length, count in length_counts.items():
                remaining[length] -= n * count
    return plan


def _complete_with_best_fit(plan: PackingPlan, histogram: np.ndarray) -> PackingPlan:
    """Pack the pieces missing from ``plan`` using best-fit decreasing.

    Identical sequences are filled as a group, so runtime does not grow with their count.
    """
    capacity = len(histogram) - 1
    remaining = histogram.tolist()
    for lengths, n in plan.items():
        for length in lengths:
            remaining[length] -= n
    bins = sorted(
        (capacity - sum(lengths), lengths, n)
        for lengths, n in [*plan.items(), ((), sum(remaining))]
    )
    for length in range(capacity, 0, -1):
        while remaining[length]:
            free_space, lengths, n = bins.pop(bisect_left(bins, (length,)))
            pieces_per_bin = min(free_space // length, remaining[length])
            num_filled = min(n, remaining[length] // pieces_per_bin)
            insort(
                bins,
                (
                    free_space - pieces_per_bin * length,
                    lengths + (length,) * pieces_per_bin,
                    num_filled,
                ),
            )
            if num_filled < n:
                insort(bins, (free_space, lengths, n - num_filled))
            remaining[length] -= pieces_per_bin * num_filled
    result = Counter()
    for _, lengths, n in bins:
        if lengths:
            result[tuple(sorted(lengths, reverse=True))] += n
    return result
