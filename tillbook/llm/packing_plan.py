"""Plan how to pack chunks into sequences, using only a histogram of chunk lengths.

Identical sequences are planned together, so run time and plan size are bounded by sequence length, not corpus size.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Mapping

Layout = tuple[int, ...]
"""The lengths of the chunks in one sequence."""


def plan_layouts(histogram: Mapping[int, int], capacity: int) -> Counter[Layout]:
    """Pack every chunk and return the number of sequences per layout.

    The longest chunk starts a sequence, and up to three others fill the remaining gap exactly. Chunks with no exact
    complement are placed by best fit. Chunks longer than half the capacity go through both steps first: each needs
    its own sequence anyway, so its gap should be filled before the shorter chunks are packed with each other.

    Filling those gaps with several short chunks can leave medium chunks with nowhere to fit. A second plan therefore
    limits large chunks to single-chunk complements, and the plan with fewer sequences is returned.
    """
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must have from 1 to {capacity} tokens")
    return min(
        (_build_plan(histogram, capacity, combine) for combine in (True, False)),
        key=Counter.total,
    )


def _build_plan(
    histogram: Mapping[int, int], capacity: int, combine_for_large: bool
) -> Counter[Layout]:
    pool = _PiecePool(histogram)
    sequences = _PlannedSequences(capacity)
    lengths_desc = sorted(histogram, reverse=True)
    large_lengths = [length for length in lengths_desc if 2 * length > capacity]

    for length in large_lengths:
        _fill_exactly(length, pool, sequences, combine_for_large)
    for length in large_lengths:
        sequences.add((length,), pool.take((length,)))
    for length in lengths_desc:
        pool.counts[length] = sequences.best_fit(
            length, pool.counts[length], may_open=False
        )

    for length in lengths_desc:
        _fill_exactly(length, pool, sequences)
    for length in lengths_desc:
        sequences.best_fit(length, pool.counts[length], may_open=True)
    return sequences.layouts()


def _fill_exactly(
    length: int, pool: _PiecePool, sequences: _PlannedSequences, combine: bool = True
) -> None:
    while pool.counts[length] and (
        layout := pool.completed(length, sequences.capacity - length, combine)
    ):
        sequences.add(layout, pool.take(layout))


class _PiecePool:
    """Counts of unplaced chunks, with hash indexes from a target sum to the lengths that add up to it.

    Counts only decrease, so an exhausted combination is permanently removed from its index.
    """

    def __init__(self, histogram: Mapping[int, int]) -> None:
        self.counts = Counter(histogram)
        self._pairs: dict[int, list[Layout]] = {}
        self._triple_heads: dict[int, list[int]] = {}

    def available(self, layout: Layout) -> int:
        return min(self.counts[length] // layout.count(length) for length in layout)

    def take(self, layout: Layout) -> int:
        """Consume chunks for as many sequences of `layout` as possible and return the number of sequences."""
        num_sequences = self.available(layout)
        for length in layout:
            self.counts[length] -= num_sequences
        return num_sequences

    def completed(self, first: int, gap: int, combine: bool) -> Layout | None:
        """Find a layout of `first` plus one chunk that fills `gap`, falling back to two or three if `combine`."""
        if gap == 0:
            return (first,)
        if self.available((first, gap)):
            return first, gap
        return (
            (self._with_pair((first,), gap) or self._with_triple(first, gap))
            if combine
            else None
        )

    def _with_pair(self, prefix: Layout, gap: int) -> Layout | None:
        """Fill `gap` with two chunks, preferring similar lengths to save short chunks for small gaps."""
        if gap not in self._pairs:
            self._pairs[gap] = [
                (gap - short, short)
                for short in range(1, gap // 2 + 1)
                if self.counts[short]
            ]
        pairs = self._pairs[gap]
        while pairs and not self.available(pairs[-1]):
            pairs.pop()
        return next(
            (
                prefix + pair
                for pair in reversed(pairs)
                if self.available(prefix + pair)
            ),
            None,
        )

    def _with_triple(self, first: int, gap: int) -> Layout | None:
        """Fill `gap` with three chunks. Only the longest is indexed; the other two come from the pair index."""
        if gap not in self._triple_heads:
            self._triple_heads[gap] = [
                head for head in range(gap - 2, (gap - 1) // 3, -1) if self.counts[head]
            ]
        heads = self._triple_heads[gap]
        while heads:
            if self.available((first, heads[-1])) and (
                layout := self._with_pair((first, heads[-1]), gap - heads[-1])
            ):
                return layout
            heads.pop()
        return None


class _PlannedSequences:
    """The sequences planned so far, indexed by remaining capacity."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self._by_gap: dict[int, list[tuple[Layout, int]]] = defaultdict(list)

    def add(self, layout: Layout, num_sequences: int) -> None:
        if num_sequences and layout:
            self._by_gap[self.capacity - sum(layout)].append((layout, num_sequences))

    def best_fit(self, length: int, count: int, may_open: bool) -> int:
        """Place each of `count` chunks in the smallest gap that fits it and return the number left unplaced."""
        while count:
            gap = next(
                (gap for gap in range(length, self.capacity) if self._by_gap[gap]),
                self.capacity,
            )
            if gap == self.capacity and not may_open:
                break
            layout, num_sequences = (
                self._by_gap[gap].pop() if gap < self.capacity else ((), count)
            )
            chunks_per_sequence = min(gap // length, count)
            num_used = min(num_sequences, count // chunks_per_sequence)
            self.add(layout, num_sequences - num_used)
            self.add(layout + (length,) * chunks_per_sequence, num_used)
            count -= num_used * chunks_per_sequence
        return count

    def layouts(self) -> Counter[Layout]:
        totals: Counter[Layout] = Counter()
        for bucket in self._by_gap.values():
            for layout, num_sequences in bucket:
                totals[tuple(sorted(layout, reverse=True))] += num_sequences
        return totals
