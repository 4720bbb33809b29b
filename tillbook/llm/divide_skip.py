"""T-occurrence search, and a Jaccard similarity join built on it for a bounded block of sets.

DivideSkip is from Li, Lu and Lu, "Efficient merging and filtering algorithms for approximate string searches", 2008.
Here posting lists are weighted, because each represents all shingles that occur in exactly the same documents.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from math import log2
from typing import NamedTuple

import numpy as np

WeightedList = tuple[Sequence[int], int]

# Coefficient from the paper that controls how much of the threshold is allocated to the long lists.
_MU = 0.0085


def divide_skip(
    lists: Sequence[WeightedList], threshold: int, candidate_mask: bytearray
) -> Iterator[tuple[int, int]]:
    """Yield `(id, weight)` in ascending id order for ids whose total weight in the sorted lists reaches `threshold`.

    Ids whose byte in `candidate_mask` is 0 are skipped. The caller may clear more bytes during iteration.
    """
    short_lists = sorted(lists, key=lambda entry: len(entry[0]))
    long_lists, long_weight = [], 0
    long_weight_limit = (
        threshold / (_MU * log2(len(short_lists[-1][0])) + 1) if short_lists else 0
    )
    while short_lists and long_weight + short_lists[-1][1] < long_weight_limit:
        long_lists.append(short_lists.pop())
        long_weight += long_lists[-1][1]

    for candidate, weight in _merge_skip(
        short_lists, threshold - long_weight, candidate_mask
    ):
        upper_bound = weight + long_weight
        for ids, list_weight in reversed(long_lists):
            position = bisect_left(ids, candidate)
            if position == len(ids) or ids[position] != candidate:
                upper_bound -= list_weight
                if upper_bound < threshold:
                    break
        else:
            yield candidate, upper_bound


def _merge_skip(
    lists: Sequence[WeightedList], threshold: int, candidate_mask: bytearray
) -> Iterator[tuple[int, int]]:
    """Merge posting lists with a heap. Lists with a combined weight below `threshold` skip to the next list's head."""
    heap = [(ids[0], list_idx, weight) for list_idx, (ids, weight) in enumerate(lists)]
    heapify(heap)
    while heap:
        min_id, popped, weight = heap[0][0], [], 0
        while heap and heap[0][0] == min_id:
            weight += heap[0][2]
            popped.append(heappop(heap))
        if weight >= threshold and candidate_mask[min_id]:
            yield min_id, weight
        while heap and weight + heap[0][2] < threshold:
            weight += heap[0][2]
            popped.append(heappop(heap))
        if weight < threshold and not heap:
            return

        next_id = candidate_mask.find(
            1, min_id + 1 if weight >= threshold else heap[0][0]
        )
        if next_id < 0:
            return
        for _, list_idx, list_weight in popped:
            ids = lists[list_idx][0]
            if ids[-1] >= next_id:
                heappush(heap, (ids[bisect_left(ids, next_id)], list_idx, list_weight))


class Member(NamedTuple):
    """A set of `size` shingles, of which `weights[i]` belong to posting list `keys[i]` and the rest are unique to it.

    Members with the same `label` are known to be connected. A member with `searches` set probes the preceding
    `indexed` members for matches.
    """

    doc: int
    label: int
    size: int
    keys: list[int]
    weights: list[int]
    searches: bool = True
    indexed: bool = True


class BlockJoin:
    """Find pairs of members whose Jaccard similarity is at least `threshold_percent / 100`."""

    def __init__(self, members: Sequence[Member], threshold_percent: int) -> None:
        self._members = members
        self._percent = threshold_percent
        self._labels = np.array([member.label for member in members])

    def pairs(self) -> Iterator[tuple[int, int, float]]:
        """Yield both document ids and the Jaccard similarity for each matching pair with different labels."""
        for left, right, overlap in self._links(merging=False):
            yield min(left.doc, right.doc), max(left.doc, right.doc), overlap / (
                left.size + right.size - overlap
            )

    def connected_labels(self) -> list[int]:
        """Return the minimum label in each member's connected component. Already connected members are not compared."""
        for _ in self._links(merging=True):
            pass
        return self._labels.tolist()

    def _links(self, merging: bool) -> Iterator[tuple[Member, Member, int]]:
        members, labels = self._members, self._labels
        sizes = np.array([member.size for member in members])
        indexed_weights = np.array(
            [sum(member.weights) if member.indexed else 0 for member in members]
        )
        index: dict[int, list[int]] = defaultdict(list)

        for i, member in enumerate(members):
            if member.searches:
                lists = [
                    (index[key], weight)
                    for key, weight in zip(member.keys, member.weights)
                    if key in index
                ]
                min_overlap = -(
                    -self._percent * (sizes[:i] + member.size) // (100 + self._percent)
                )
                is_candidate = min_overlap <= np.minimum(
                    indexed_weights[:i], sum(weight for _, weight in lists)
                )
                is_candidate &= labels[:i] != labels[i]
                mask = bytearray(is_candidate)
                for j, overlap in (
                    divide_skip(lists, int(min_overlap[is_candidate].min()), mask)
                    if 1 in mask
                    else ()
                ):
                    if overlap < min_overlap[j]:
                        continue
                    yield member, members[j], overlap
                    if merging:
                        labels[labels == max(labels[i], labels[j])] = min(
                            labels[i], labels[j]
                        )
                        mask[:] = (is_candidate & (labels[:i] != labels[i])).tobytes()
            if member.indexed:
                for key in member.keys:
                    index[key].append(i)
