"""Threshold retrieval from an inverted index using block-max WAND (Ding and Suel, 2011).

A posting's impact is its BM25 weight divided by its item's threshold. An item is therefore
retrieved when the impacts of a query's terms sum to at least 1, so all items share one bound.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate
from operator import attrgetter

import numpy as np
import pandas as pd

from gridmorrow.llm.words import positions_within_groups

THRESHOLD = 1 - 1e-9
_EXHAUSTED = 1 << 62


@dataclass(frozen=True)
class InvertedIndex:
    """Concatenated posting lists split into blocks; the ``*_starts`` arrays hold per-term offsets."""

    terms: pd.Index
    term_maxima: np.ndarray
    posting_starts: np.ndarray
    items: np.ndarray
    impacts: np.ndarray
    block_starts: np.ndarray
    block_last_items: np.ndarray
    block_maxima: np.ndarray

    @classmethod
    def from_postings(
        cls,
        terms: np.ndarray,
        items: np.ndarray,
        impacts: np.ndarray,
        block_size: int = 64,
    ) -> "InvertedIndex":
        """Build an index from one or more postings in any order. Each (term, item) pair must be unique."""
        order = np.lexsort((items, terms))
        items, impacts = items[order], impacts[order]
        unique_terms, starts, lengths = np.unique(
            terms[order], return_index=True, return_counts=True
        )
        posting_starts = np.append(starts, len(items))
        block_offsets = np.flatnonzero(
            positions_within_groups(lengths) % block_size == 0
        )
        return cls(
            terms=pd.Index(unique_terms),
            term_maxima=np.maximum.reduceat(impacts, starts),
            posting_starts=posting_starts,
            items=items,
            impacts=impacts,
            block_starts=np.searchsorted(block_offsets, posting_starts),
            block_last_items=np.maximum.reduceat(items, block_offsets),
            block_maxima=np.maximum.reduceat(impacts, block_offsets),
        )

    def search_all(
        self, query_ids: np.ndarray, term_ids: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (query id, item, score) for each hit in a batch of queries given as (query id, term id) pairs.

        Most queries are pruned at the first step because their terms' combined upper bound is too low
        to produce a pivot. That step is vectorized across all queries.
        """
        query_ids, term_ids = np.divmod(
            np.unique(query_ids * len(self.terms) + term_ids), len(self.terms)
        )
        for query_id in np.flatnonzero(
            np.bincount(query_ids, self.term_maxima[term_ids]) >= THRESHOLD
        ).tolist():
            start, stop = np.searchsorted(query_ids, [query_id, query_id + 1])
            for item, score in self.search(term_ids[start:stop].tolist()):
                yield query_id, item, score

    def search(self, term_ids: Iterable[int]) -> Iterator[tuple[int, float]]:
        """Yield (item, score) for each item that reaches the threshold. ``term_ids`` must be distinct."""
        cursors = [_PostingCursor(self, term_id) for term_id in term_ids]
        while True:
            cursors = sorted(
                (c for c in cursors if c.item != _EXHAUSTED), key=attrgetter("item")
            )
            upper_bounds = accumulate(cursor.maximum for cursor in cursors)
            pivot = next(
                (
                    c.item
                    for c, bound in zip(cursors, upper_bounds)
                    if bound >= THRESHOLD
                ),
                None,
            )
            if pivot is None:
                return
            prefix_cursors = [cursor for cursor in cursors if cursor.item <= pivot]
            block_maxima, block_ends = zip(
                *(cursor.block_at(pivot) for cursor in prefix_cursors)
            )
            if sum(block_maxima) < THRESHOLD:
                target = min(
                    [
                        *block_ends,
                        *(cursor.item for cursor in cursors[len(prefix_cursors) :]),
                    ]
                )
            elif prefix_cursors[0].item < pivot:
                target = pivot
            else:
                if (
                    score := sum(cursor.impact() for cursor in prefix_cursors)
                ) >= THRESHOLD:
                    yield pivot, score
                target = pivot + 1
            for cursor in prefix_cursors:
                cursor.advance(target)


class _PostingCursor:
    """A cursor over one term's posting list."""

    def __init__(self, index: InvertedIndex, term_id: int):
        self.index = index
        self.maximum = float(index.term_maxima[term_id])
        self.place, self.stop = index.posting_starts[term_id : term_id + 2].tolist()
        self.block, self.block_stop = index.block_starts[term_id : term_id + 2].tolist()
        self.item = int(index.items[self.place])

    def impact(self) -> float:
        return float(self.index.impacts[self.place])

    def advance(self, item: int) -> None:
        """Advance to the first posting at or after ``item``."""
        self.place = bisect_left(self.index.items, item, self.place, self.stop)
        self.item = (
            int(self.index.items[self.place]) if self.place < self.stop else _EXHAUSTED
        )

    def block_at(self, item: int) -> tuple[float, int]:
        """Seek to the block that would contain ``item``; return its maximum impact and exclusive end item."""
        self.block = bisect_left(
            self.index.block_last_items, item, self.block, self.block_stop
        )
        if self.block == self.block_stop:
            return 0.0, _EXHAUSTED
        return (
            float(self.index.block_maxima[self.block]),
            int(self.index.block_last_items[self.block]) + 1,
        )
