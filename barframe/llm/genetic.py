"""A grouping genetic algorithm for bin packing (Falkenauer, 1996), run on one island of an island model.

A packing maps each item to a bin id; ids are consecutive from 0. The genes are whole bins, not items.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

_MAX_NOISE = 0.1
_MAX_INJECTED_BINS = 8
_MAX_EMPTIED_BINS = 12
_REFILL_CHOICES = 64


@dataclass(frozen=True)
class Island:
    """Genetic operators for one population, given item lengths (sorted descending), bin capacity and its own RNG."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def founders(self, population_size: int) -> list[np.ndarray]:
        """Build the initial population from best-fit decreasing (BFD) and slightly perturbed item orders.

        Including plain BFD guarantees that the best evolved packing is never worse than it.
        """
        unassigned = np.full(len(self.lengths), -1, np.int32)
        noise_factors = (
            self.random.uniform(1 - spread, 1, len(unassigned))
            for spread in np.linspace(0, _MAX_NOISE, population_size)
        )
        return [
            self._best_fit(unassigned, np.argsort(-self.lengths * noise, kind="stable"))
            for noise in noise_factors
        ]

    def evolve(
        self, population: list[np.ndarray], population_size: int, n_offspring: int
    ) -> list[np.ndarray]:
        """Run steady-state evolution and return the ``population_size`` fittest packings, best first.

        Stops early once the best packing reaches the lower bound on the number of bins.
        """
        min_bins = max(
            -(-self.lengths.sum() // self.capacity),
            np.count_nonzero(2 * self.lengths > self.capacity),
        )
        # Deduplicate by cost so that copies of the best packing do not take over the population.
        by_cost = {self.cost(packing): packing for packing in population}
        for _ in range(n_offspring):
            best_costs = sorted(by_cost)[:population_size]
            if best_costs[0][0] <= min_bins:
                break
            by_cost = {cost: by_cost[cost] for cost in best_costs}
            receiver, donor = (
                by_cost[best_costs[rank]]
                for rank in np.sort(self.random.integers(len(best_costs), size=2))
            )
            child = self.mutate(self.cross(receiver, donor))
            by_cost[self.cost(child)] = child
        return [by_cost[cost] for cost in sorted(by_cost)[:population_size]]

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a cost that prefers fewer bins, then uneven loads, as a nearly empty bin is easiest to eliminate."""
        loads = self._fills(packing)
        return len(loads), -int(loads @ loads)

    def cross(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Apply crossover: inject some fuller donor bins, remove overlapping receiver bins and repack displaced items."""
        loads = self._fills(donor)
        # A bin is a candidate for injection if it is fuller than the receiver bins that hold its items.
        gains = np.bincount(donor, loads[donor] - self._fills(receiver)[receiver])
        candidate_bins = np.flatnonzero((gains > 0) & (loads >= loads.mean()))
        is_injected = np.isin(donor, self._some(candidate_bins, _MAX_INJECTED_BINS))
        child = np.where(np.isin(receiver, receiver[is_injected]), -1, receiver)
        child[is_injected] = receiver.max() + 1 + donor[is_injected]
        return self._best_fit(child, np.flatnonzero(child < 0))

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Empty the least loaded bin and a few random ones, then repack their items by subset sum and best fit."""
        loads = self._fills(packing)
        underfilled_bins = self._some(
            np.flatnonzero(loads < self.capacity), _MAX_EMPTIED_BINS
        )
        # Sampling by item favours bins with many small items, which are the easiest to recombine.
        sampled_bins = packing[
            self.random.integers(len(packing), size=_MAX_EMPTIED_BINS)
        ]
        child = np.where(
            np.isin(packing, [loads.argmin(), *underfilled_bins, *sampled_bins]),
            -1,
            packing,
        )
        unassigned_items = np.flatnonzero(child < 0).tolist()
        for new_bin, items in enumerate(
            self._fullest_bins(unassigned_items), len(loads)
        ):
            child[items] = new_bin
        return self._best_fit(child, np.flatnonzero(child < 0))

    def _some(self, bins: np.ndarray, max_count: int) -> np.ndarray:
        return self.random.permutation(bins)[: self.random.integers(1, max_count + 1)]

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self.lengths)[1:].astype(np.int64)

    def _fullest_bins(self, unassigned_items: list[int]) -> list[list[int]]:
        """Repeatedly open a bin with the longest unassigned item and fill the remaining space by subset sum."""
        length_by_item = dict(
            zip(unassigned_items, self.lengths[unassigned_items].tolist())
        )
        bins = []
        while len(length_by_item) > 1 and sum(length_by_item.values()) > self.capacity:
            longest_item = next(iter(length_by_item))
            free_space = self.capacity - length_by_item.pop(longest_item)
            candidates = [
                item for item in length_by_item if length_by_item[item] <= free_space
            ][:_REFILL_CHOICES]
            # Bit n of ``subset_sums[i]`` is set if a subset of the first i candidates sums to n.
            subset_sums = [1]
            for item in candidates:
                subset_sums.append(
                    (subset_sums[-1] | subset_sums[-1] << length_by_item[item])
                    & ((2 << free_space) - 1)
                )
            bin_items = [longest_item]
            remaining_sum = subset_sums[-1].bit_length() - 1
            for item, reachable in zip(
                reversed(candidates), reversed(subset_sums[:-1])
            ):
                if not reachable >> remaining_sum & 1:
                    bin_items.append(item)
                    remaining_sum -= length_by_item.pop(item)
            bins.append(bin_items)
        return bins

    def _best_fit(self, partial_packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each item, in order, to the fullest bin with enough space, opening a new bin if none fits."""
        loads = self._fills(partial_packing)
        usable_bins = np.flatnonzero(
            (loads > 0)
            & (loads <= self.capacity - self.lengths[items].min(initial=self.capacity))
        )
        open_bins = sorted(
            zip((self.capacity - loads[usable_bins]).tolist(), usable_bins.tolist())
        )
        assignments, next_bin_id = [], len(loads)
        for length in self.lengths[items].tolist():
            index = bisect_left(open_bins, (length, 0))
            free_space, bin_id = (
                open_bins.pop(index)
                if index < len(open_bins)
                else (self.capacity, next_bin_id)
            )
            next_bin_id += bin_id == next_bin_id
            assignments.append(bin_id)
            if free_space > length:
                insort(open_bins, (free_space - length, bin_id))
        packing = partial_packing.copy()
        packing[items] = assignments
        return (np.cumsum(np.bincount(packing) > 0, dtype=np.int32) - 1)[packing]
