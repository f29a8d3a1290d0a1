"""Plan a packing that minimizes the number of sequences, using only a histogram of item lengths.

A configuration is a multiset of lengths that fits in one sequence. The linear program minimizes the
total amount of configurations used, subject to covering every item (Gilmore and Gomory, 1961).
It is solved with multiplicative weights: a length's dual price rises while its demand is unmet, and a
configuration's amount rises while the total price of its lengths exceeds its cost of one sequence.
Column generation adds the highest-value configurations by solving a knapsack problem over the prices.

The histogram size is bounded by the sequence length in tokens, regardless of corpus size.
"""

from collections import Counter
from dataclasses import dataclass
from itertools import cycle

import numpy as np

# One length per item, in descending order.
Configuration = tuple[int, ...]

PRICING_ROUNDS = 32
STEPS_PER_PRICING = 40
# The product of the two rates must stay below 1. Amounts need the larger rate because a wasted
# token has very little effect on a configuration's value.
AMOUNT_RATE, PRICE_RATE = 30.0, 0.025
# A configuration's initial amount and pruning threshold, as fractions of its maximum usable amount.
ENTRY_SHARE, EXIT_SHARE = 1e-2, 1e-4
# Minimum filler lengths as fractions of the mean length, cycled across pricing rounds. Without them
# the knapsack would fill every gap with the same few short items.
MIN_FILLER_FRACTIONS = (0, 0.1, 0.3, 0.6)
ROUNDING_PASSES = 2


@dataclass(frozen=True)
class PackingPlan:
    """Sequence counts per configuration, and a lower bound on the sequence count of any packing."""

    sequences: dict[Configuration, int]
    lower_bound: int

    @property
    def n_sequences(self) -> int:
        """The total number of sequences."""
        return sum(self.sequences.values())


def plan_packing(histogram: dict[int, int], capacity: int) -> PackingPlan:
    """Build a packing plan with exactly one slot for each item in the length histogram.

    The LP solution is rounded to whole sequences, then the LP is solved again for the residual demand.
    Any remaining items are packed with best-fit decreasing.
    """
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    demand = np.zeros(capacity + 1, np.int64)
    demand[list(histogram)] = list(histogram.values())
    sequences = Counter()
    bounds = [-(-sum(length * n for length, n in histogram.items()) // capacity)]
    for _ in range(ROUNDING_PASSES):
        if demand.any():
            amounts, bound = solve_relaxation(demand)
            bounds.append(int(np.ceil(bound * (1 - 1e-9))))
            sequences += _round_solution(amounts, demand)
    return PackingPlan(_pack_best_fit(sequences, demand), max(bounds))


def solve_relaxation(demand: np.ndarray) -> tuple[dict[Configuration, float], float]:
    """Approximately solve the LP relaxation for ``demand``, which is indexed by length.

    Return the fractional amounts and a lower bound from the final dual prices. Amounts are
    initialized from a best-fit packing, and prices from each length's fraction of the capacity.
    """
    capacity = len(demand) - 1
    lengths = np.flatnonzero(demand)
    all_lengths = np.arange(len(demand))
    amounts = _pack_best_fit(Counter(), demand)
    prices = np.where(demand > 0, all_lengths / capacity, 0)
    mean_length = np.average(all_lengths, weights=demand)
    max_copies = np.minimum(capacity // lengths, demand[lengths])
    for round_idx, min_fraction in zip(
        range(PRICING_ROUNDS), cycle(MIN_FILLER_FRACTIONS)
    ):
        _, solutions = solve_knapsack(
            prices * (all_lengths >= min_fraction * mean_length)
        )
        # One solve covers every capacity, so each length can seed a candidate. Its copy count varies by round.
        seeds = zip(lengths.tolist(), (1 + round_idx % max_copies).tolist())
        candidates = {
            _to_configuration((length,) * n + solutions[capacity - n * length]): 0.0
            for length, n in seeds
        }
        amounts, prices = _run_multiplicative_weights(
            candidates | amounts, prices, demand
        )
    return amounts, prices @ demand / solve_knapsack(prices)[0]


def solve_knapsack(prices: np.ndarray) -> tuple[float, list[tuple[int, ...]]]:
    """Solve the unbounded knapsack. Return the optimal full-sequence value and the best lengths per capacity."""
    best_values = np.zeros(len(prices))
    solutions = [()]
    for capacity in range(1, len(prices)):
        candidate_values = prices[1 : capacity + 1] + best_values[capacity - 1 :: -1]
        length = int(candidate_values.argmax()) + 1
        best_values[capacity] = candidate_values[length - 1]
        solutions.append(
            solutions[capacity - length] + (length,) * bool(prices[length])
        )
    return best_values[-1], solutions


def _run_multiplicative_weights(
    amounts: dict[Configuration, float], prices: np.ndarray, demand: np.ndarray
) -> tuple[dict[Configuration, float], np.ndarray]:
    """Run primal-dual multiplicative weights updates, with an extragradient step to prevent oscillation."""
    config_ids = np.repeat(np.arange(len(amounts)), list(map(len, amounts)))
    item_lengths = np.fromiter(
        (length for config in amounts for length in config), np.int64
    )
    flat_indices, copies = np.unique(
        config_ids * len(demand) + item_lengths, return_counts=True
    )
    config_ids, lengths = np.divmod(flat_indices, len(demand))
    demand_fractions = copies / demand[lengths]
    max_amounts = 1 / np.maximum.reduceat(
        demand_fractions, np.flatnonzero(np.diff(config_ids, prepend=-1))
    )

    def compute_update_factors(
        x: np.ndarray, y: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        config_values = np.bincount(config_ids, copies * y[lengths])
        coverage = np.bincount(lengths, demand_fractions * x[config_ids], len(demand))
        return (
            np.exp(np.clip(AMOUNT_RATE * (config_values - 1), -1, 1)),
            np.maximum(coverage, 0.1) ** -PRICE_RATE,
        )

    x = np.fromiter(amounts.values(), np.float64)
    x = np.where(x > 0, x, ENTRY_SHARE * max_amounts)
    for _ in range(STEPS_PER_PRICING):
        lookahead_x, lookahead_y = compute_update_factors(x, prices)
        factor_x, factor_y = compute_update_factors(
            x * lookahead_x, prices * lookahead_y
        )
        x, prices = x * factor_x, prices * factor_y
    return {
        config: amount
        for config, amount, keep in zip(amounts, x, x > EXIT_SHARE * max_amounts)
        if keep
    }, prices


def _round_solution(amounts: dict[Configuration, float], demand: np.ndarray) -> Counter:
    """Round amounts in descending order, capped by the remaining demand. Decrements ``demand`` in place."""
    sequences = Counter()
    for config in sorted(amounts, key=amounts.get, reverse=True):
        copies = Counter(config)
        max_sequences = min(int(demand[length]) // n for length, n in copies.items())
        if n_sequences := min(round(amounts[config]), max_sequences):
            sequences[config] = n_sequences
            demand[list(copies)] -= n_sequences * np.array(list(copies.values()))
    return sequences


def _pack_best_fit(sequences: Counter, demand: np.ndarray) -> dict[Configuration, int]:
    """Pack the remaining items with best-fit decreasing, opening new sequences as needed."""
    capacity = len(demand) - 1
    by_slack = [Counter() for _ in range(capacity + 1)]
    for config, n_sequences in sequences.items():
        by_slack[capacity - sum(config)][config] = n_sequences
    for length in np.flatnonzero(demand)[::-1].tolist():
        remaining = int(demand[length])
        while remaining:
            slack = next(
                (slack for slack in range(length, capacity) if by_slack[slack]),
                capacity,
            )
            config, n_sequences = (
                by_slack[slack].popitem() if slack < capacity else ((), remaining)
            )
            copies = min(slack // length, remaining)
            n_filled = min(n_sequences, remaining // copies)
            by_slack[slack - copies * length][
                _to_configuration(config + (length,) * copies)
            ] += n_filled
            if config and n_filled < n_sequences:
                by_slack[slack][config] = n_sequences - n_filled
            remaining -= n_filled * copies
    return {config: n for bucket in by_slack for config, n in bucket.items()}


def _to_configuration(lengths: tuple[int, ...]) -> Configuration:
    return tuple(sorted(lengths, reverse=True))
