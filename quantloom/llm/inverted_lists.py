"""T-occurrence search over the inverted index of one tile of sets, using DivideSkip (Li, Lu and Lu, 2008)."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction
from heapq import heapify, heappop, heappush

import numpy as np

from quantloom.llm.batches import offsets, parent_indices

# Cost of a binary search step relative to a merge step. Determines how many posting lists are treated as long.
_PROBE_COST = 0.0085
_MIN_COMPLEMENT_LENGTH = 16


class InvertedIndex:
    """Inverted index from each shingle to the ``members`` (sorted arrays of distinct hashes) that contain it.

    With many near duplicates, almost every posting list is full and nothing can be skipped. A long list that covers
    most members is therefore stored as its complement, and each set is represented by its symmetric difference with
    these majority shingles (``usual``). This preserves the symmetric difference between any two sets and changes
    only the number of posting lists they must share.
    """

    def __init__(self, members: Sequence[np.ndarray], threshold: Fraction):
        self.size = len(members)
        self.threshold = threshold
        shingles, frequencies = np.unique(np.concatenate(members), return_counts=True)
        self.usual = shingles[
            (2 * frequencies > self.size) & (frequencies >= _MIN_COMPLEMENT_LENGTH)
        ]

        member_terms = [self._departures(member) for member in members]
        self.n_listed = np.array([len(terms) for terms in member_terms])
        self.needs = self._need(
            np.array([len(member) for member in members]), self.n_listed
        )
        self.shingles, list_ids, self.lengths = np.unique(
            np.concatenate(member_terms), return_inverse=True, return_counts=True
        )
        self.starts = offsets(self.lengths)
        self.postings = np.sort(list_ids * self.size + parent_indices(self.n_listed))
        self.holders = memoryview(self.postings % self.size)

    def similar(self, query: np.ndarray, among: int) -> np.ndarray:
        """Return the member indices below ``among`` whose Jaccard similarity to ``query`` meets the threshold."""
        query_terms = self._departures(query)
        positions = np.searchsorted(self.shingles, query_terms)
        list_ids = positions[
            np.searchsorted(self.shingles, query_terms, "right") > positions
        ]

        scale = 2 * (self.threshold.numerator + self.threshold.denominator)
        required = -(
            -(self.needs[:among] + self._need(len(query), len(query_terms))) // scale
        )
        attainable = required[
            (required > 0)
            & (required <= np.minimum(self.n_listed[:among], len(list_ids)))
        ]
        overlaps = np.zeros(among, np.int64)
        if len(attainable):
            candidates, counts = self.divide_skip(
                list_ids, int(attainable.min()), among
            )
            overlaps[candidates] = counts
        return np.flatnonzero(overlaps >= required)

    def divide_skip(
        self, list_ids: np.ndarray, min_count: int, among: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the member indices below ``among`` found in at least ``min_count`` of the lists, and their counts.

        Fewer than ``min_count`` posting lists are treated as long, so every match also occurs in a short list. Only
        the short lists are merged, and the resulting candidates are looked up in the long lists by binary search.
        """
        list_ids = list_ids[np.argsort(-self.lengths[list_ids])]
        n_long = min(
            min_count - 1,
            int(min_count / (_PROBE_COST * math.log2(self.lengths[list_ids[0]]) + 1)),
        )
        long_ids = list_ids[:n_long]
        short_ids = list_ids[n_long:]
        spans = zip(
            self.starts[short_ids].tolist(), self.starts[short_ids + 1].tolist()
        )
        merged = list(merge_skip(self.holders, spans, min_count - n_long, among))
        candidates, counts = np.array(merged, np.int64).reshape(-1, 2).T

        base_keys = np.sort(long_ids) * self.size
        for i, candidate in enumerate(candidates):
            probes = base_keys + candidate
            hits = (
                self.postings.take(np.searchsorted(self.postings, probes), mode="clip")
                == probes
            )
            counts[i] += np.count_nonzero(hits)
        return candidates[counts >= min_count], counts[counts >= min_count]

    def _departures(self, shingles: np.ndarray) -> np.ndarray:
        return (
            np.setxor1d(shingles, self.usual, assume_unique=True)
            if len(self.usual)
            else shingles
        )

    def _need(
        self, size: int | np.ndarray, n_terms: int | np.ndarray
    ) -> int | np.ndarray:
        """Return a set's contribution to a pair's required overlap, scaled by ``2 * (numerator + denominator)``."""
        numerator = self.threshold.numerator
        denominator = self.threshold.denominator
        return 2 * numerator * size - (numerator + denominator) * (size - n_terms)


def merge_skip(
    values: Sequence[int],
    spans: Iterable[tuple[int, int]],
    min_count: int,
    upper_bound: int,
) -> Iterator[tuple[int, int]]:
    """Yield each value below ``upper_bound`` that occurs in at least ``min_count`` sorted ``spans``, with its count.

    If the smallest value on the heap occurs too few times, no value below the ``min_count``-th smallest can qualify,
    so all lagging lists skip ahead to that value.
    """
    heap = [(values[start], start, end) for start, end in spans]
    heapify(heap)
    while len(heap) >= min_count and (smallest := heap[0][0]) < upper_bound:
        popped = []
        while heap and heap[0][0] == smallest:
            popped.append(heappop(heap))
        if len(popped) >= min_count:
            yield smallest, len(popped)
            target = smallest + 1
        else:
            popped += [heappop(heap) for _ in range(min_count - 1 - len(popped))]
            target = heap[0][0]
        for _, position, end in popped:
            position = bisect_left(values, target, position, end)
            if position < end:
                heappush(heap, (values[position], position, end))
