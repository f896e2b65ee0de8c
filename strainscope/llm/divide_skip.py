"""DivideSkip T-occurrence search over the inverted index of one tile of sets (Li, Lu and Lu, 2008)."""

from bisect import bisect_left
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import pairwise
from math import log2

import numpy as np

from strainscope.llm import arrays

# Cost coefficient from the paper, which determines how many posting lists are treated as long.
_MU = 0.0085


def merge_skip(
    postings: list[int], offsets: list[int], threshold: int
) -> Iterator[tuple[int, int]]:
    """Yield (ID, count) for each ID in at least ``threshold`` of the sorted lists delimited by ``offsets``.

    If the smallest ID misses the threshold, so does every ID below the head of the ``threshold``-th
    list, so the preceding lists skip ahead to that value.
    """
    heap = [
        (postings[cursor], cursor, end)
        for cursor, end in pairwise(offsets)
        if cursor < end
    ]
    heapify(heap)
    while len(heap) >= threshold:
        min_id, popped = heap[0][0], []
        while heap and heap[0][0] == min_id:
            popped.append(heappop(heap))
        if len(popped) >= threshold:
            yield min_id, len(popped)
            target = min_id + 1
        else:
            popped += [heappop(heap) for _ in range(threshold - 1 - len(popped))]
            target = heap[0][0]
        for _, cursor, end in popped:
            if (cursor := bisect_left(postings, target, cursor, end)) < end:
                heappush(heap, (postings[cursor], cursor, end))


class InvertedIndex:
    """An index from each element to a sorted posting list of the sets that contain it."""

    def __init__(self, elements: np.ndarray, set_sizes: np.ndarray) -> None:
        self._n_sets = len(set_sizes)
        self._elements, list_ids, self._lengths = np.unique(
            elements, return_inverse=True, return_counts=True
        )
        self._starts = arrays.lengths_to_offsets(self._lengths)
        self._entries = np.sort(
            list_ids * self._n_sets + arrays.lengths_to_run_ids(set_sizes)
        )

    def search(
        self, query: np.ndarray, threshold: int, is_eligible: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return IDs and overlap counts of eligible sets sharing at least ``threshold`` elements with the query.

        Even a set that appears in every long list must appear in short lists to reach the threshold.
        Only the short lists are therefore merged, and the candidates are looked up in the long ones.
        """
        list_ids, is_indexed = arrays.search_sorted(self._elements, query)
        list_ids = list_ids[is_indexed][np.argsort(self._lengths[list_ids[is_indexed]])]
        if len(list_ids) < threshold:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        n_long = min(
            threshold - 1,
            int(threshold / (_MU * log2(self._lengths[list_ids[-1]]) + 1)),
        )
        short_ids = list_ids[: len(list_ids) - n_long]
        long_ids = list_ids[len(list_ids) - n_long :]

        postings = (
            self._entries[
                arrays.expand_ranges(self._starts[short_ids], self._lengths[short_ids])
            ]
            % self._n_sets
        )
        offsets = arrays.lengths_to_offsets(is_eligible[postings])[
            arrays.lengths_to_offsets(self._lengths[short_ids])
        ]
        candidates = merge_skip(
            postings[is_eligible[postings]].tolist(),
            offsets.tolist(),
            threshold - n_long,
        )
        set_ids, overlaps = np.array(list(candidates), np.int64).reshape(-1, 2).T

        overlaps += arrays.search_sorted(
            self._entries, long_ids[:, None] * self._n_sets + set_ids
        )[1].sum(axis=0)
        return set_ids[overlaps >= threshold], overlaps[overlaps >= threshold]
