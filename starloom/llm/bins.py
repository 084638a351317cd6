"""Bin packing for a single pool of items, each identified by its index in a list of sizes."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from itertools import combinations

Bundle = tuple[int, ...]


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[list[int]]:
    """Assign each item, in decreasing size order, to the fullest bin that can fit it."""
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for item in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        position = bisect_left(open_bins, (sizes[item], 0))
        if position < len(open_bins):
            free_space, bin_id = open_bins.pop(position)
        else:
            free_space, bin_id = capacity, len(bins)
            bins.append([])
        bins[bin_id].append(item)
        if free_space > sizes[item]:
            insort(open_bins, (free_space - sizes[item], bin_id))
    return bins


def improve_by_swaps(
    bins: list[list[int]], sizes: list[int], capacity: int, max_passes: int = 25
) -> list[list[int]]:
    """Improve a packing by local search, moving load to fuller bins and dropping empty ones.

    Each step moves one or two items, or swaps them for one or two others, and always increases the
    sum of squared bin loads. The search stops when no such step remains, when the bin count reaches
    its lower bound, or after ``max_passes`` passes.
    """
    min_bins = -(-sum(sizes) // capacity)
    for _ in range(max_passes):
        if len(bins) <= min_bins or not _SwapPass(bins, sizes, capacity).run():
            break
        bins = [items for items in bins if items]
    return bins


class _SwapPass:
    """One local search pass that fills each underfull bin, fullest first, from unprocessed bins."""

    def __init__(self, bins: list[list[int]], sizes: list[int], capacity: int):
        self._bins = bins
        self._sizes = sizes
        self._capacity = capacity
        self._fills = [sum(sizes[item] for item in items) for items in bins]
        underfull = (
            bin_id for bin_id, load in enumerate(self._fills) if load < capacity
        )
        self._waiting = sorted(underfull, key=self._fills.__getitem__, reverse=True)
        # Maps each item to its bin, as long as that bin can still be a donor.
        self._donor_of: dict[int, int] = {}
        # Candidate bundles keyed by total size, emptiest bins last. May contain stale entries.
        self._offers: dict[int, list[tuple[int, Bundle]]] = defaultdict(list)
        self._offered_sizes = 0
        for bin_id in self._waiting:
            self._offer(bin_id)

    def run(self) -> bool:
        """Run the pass and return whether any bin changed."""
        changed = False
        for receiver in self._waiting:
            for item in self._bins[receiver]:
                del self._donor_of[item]
            while step := self._best_step(receiver):
                self._exchange(receiver, *step)
                changed = True
        return changed

    def _best_step(self, receiver: int) -> tuple[int, Bundle, Bundle] | None:
        load = self._fills[receiver]
        best_step, best_gain = None, 0
        for out_size, outgoing in {0: (), **self._bundles(receiver)}.items():
            candidate = self._largest_offer(
                out_size + best_gain, out_size + self._capacity - load
            )
            if candidate:
                in_size, donor, incoming = candidate
                if load + in_size - out_size > self._fills[donor]:
                    best_step = (donor, outgoing, incoming)
                    best_gain = in_size - out_size
        return best_step

    def _largest_offer(
        self, larger_than: int, max_size: int
    ) -> tuple[int, int, Bundle] | None:
        while (
            size := (self._offered_sizes & ((2 << max_size) - 1)).bit_length() - 1
        ) > larger_than:
            candidates = self._offers[size]
            while candidates:
                donor, bundle = candidates[-1]
                if (
                    self._donor_of.get(bundle[0])
                    == self._donor_of.get(bundle[-1])
                    == donor
                ):
                    return size, donor, bundle
                candidates.pop()
            self._offered_sizes ^= 1 << size
        return None

    def _exchange(
        self, receiver: int, donor: int, outgoing: Bundle, incoming: Bundle
    ) -> None:
        for bundle, source, target in (
            (outgoing, receiver, donor),
            (incoming, donor, receiver),
        ):
            for item in bundle:
                self._bins[source].remove(item)
                self._bins[target].append(item)
                self._fills[source] -= self._sizes[item]
                self._fills[target] += self._sizes[item]
                self._donor_of.pop(item, None)
        self._offer(donor)

    def _offer(self, donor: int) -> None:
        self._donor_of.update(dict.fromkeys(self._bins[donor], donor))
        for size, bundle in self._bundles(donor).items():
            self._offers[size].append((donor, bundle))
            self._offered_sizes |= 1 << size

    def _bundles(self, bin_id: int) -> dict[int, Bundle]:
        """Return one representative item or item pair from a bin for each distinct total size."""
        by_size = defaultdict(list)
        for item in self._bins[bin_id]:
            by_size[self._sizes[item]].append(item)
        candidates = [item for items in by_size.values() for item in items[:2]]
        pairs = {
            self._sizes[a] + self._sizes[b]: (a, b)
            for a, b in combinations(candidates, 2)
        }
        return pairs | {size: (items[0],) for size, items in by_size.items()}
