"""A suffix array over one text shard, with vectorized longest-match search."""

from typing import NamedTuple

import numpy as np

SEPARATOR = -1


class Matches(NamedTuple):
    """For each query suffix, the range order[low:high] that matches its first `length` symbols."""

    low: np.ndarray
    high: np.ndarray
    length: np.ndarray

    def copy(self) -> "Matches":
        return Matches(*map(np.copy, self))


class SuffixArray:
    """Suffixes of `symbols` sorted by their first `depth` symbols, built by prefix doubling.

    `symbols` must end with a SEPARATOR, and matches never span one. The level-k rank of a position
    is the first index in `order` of the suffixes that share its prefix of 2^k symbols.
    Each doubling sorts only the suffixes that are still tied (Larsson and Sadakane, 2007).
    """

    def __init__(self, symbols: np.ndarray, depth: int):
        starts = np.flatnonzero(symbols != SEPARATOR)
        by_symbol = np.sort(symbols[starts].astype(np.int64) << 32 | starts)
        self.order = by_symbol & 0xFFFFFFFF
        self._first_symbols = by_symbol >> 32
        self._ranks = [np.full(len(symbols), SEPARATOR, np.int32)]
        tied = self._rank(np.arange(len(starts)), self._first_symbols)
        suffix_lengths = distance_to_separator(symbols)
        for level in range(max(depth - 1, 0).bit_length()):
            rank = self._ranks[level]
            prefix_length = 1 << level
            tied = tied[suffix_lengths[self.order[tied]] >= prefix_length]
            suffixes = self.order[tied]
            keys = rank[suffixes].astype(np.int64) << 32 | (
                rank[suffixes + prefix_length] + 1
            )
            sorter = np.argsort(keys)
            self.order[tied] = suffixes[sorter]
            self._ranks.append(rank.copy() if len(tied) else rank)
            tied = self._rank(tied, keys[sorter])

    def search(self, query: np.ndarray, *length_limits: np.ndarray) -> list[Matches]:
        """Find the longest match for every suffix of `query`, once per array of length limits.

        `query` must end with a SEPARATOR. Its substrings of 1, 2, 4, ... symbols are ranked first.
        Each binary search then uses those ranks to extend a match by one substring, longest first.
        """
        low = np.searchsorted(self._first_symbols, query, "left")
        high = np.searchsorted(self._first_symbols, query, "right")
        initial_matches = Matches(low, high, (low < high).astype(np.int64))

        doubled = initial_matches.copy()
        query_ranks = [np.where(low < high, low, SEPARATOR)]
        for level in range(len(self._ranks) - 1):
            self._extend(
                doubled, doubled.length == 1 << level, level, query_ranks[level]
            )
            query_ranks.append(
                np.where(doubled.length == 2 << level, doubled.low, SEPARATOR)
            )

        results = [initial_matches.copy() for _ in length_limits]
        for matches, limit in zip(results, length_limits):
            for level in reversed(range(len(query_ranks))):
                can_extend = (matches.length > 0) & (
                    matches.length + (1 << level) <= limit
                )
                self._extend(matches, can_extend, level, query_ranks[level])
        return results

    def _rank(self, indices: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Rank the suffixes at `indices` by their sorted keys and return the indices still tied."""
        is_boundary = np.ones(len(indices) + 1, bool)
        is_boundary[1:-1] = keys[1:] != keys[:-1]
        self._ranks[-1][self.order[indices]] = np.maximum.accumulate(
            indices * is_boundary[:-1]
        )
        return indices[~(is_boundary[:-1] & is_boundary[1:])]

    def _extend(
        self, matches: Matches, mask: np.ndarray, level: int, query_ranks: np.ndarray
    ) -> None:
        """Extend the matches selected by `mask` in place where the next 2^level symbols match."""
        indices = np.flatnonzero(mask)
        indices = indices[query_ranks[indices + matches.length[indices]] != SEPARATOR]
        low, high, length = (column[indices] for column in matches)
        target = query_ranks[indices + length]
        low = self._bisect(low, high, length, level, target)
        high = self._bisect(low, high, length, level, target + 1)
        found = low < high
        matches.low[indices[found]], matches.high[indices[found]] = (
            low[found],
            high[found],
        )
        matches.length[indices[found]] += 1 << level

    def _bisect(
        self,
        low: np.ndarray,
        high: np.ndarray,
        offset: np.ndarray,
        level: int,
        target: np.ndarray,
    ) -> np.ndarray:
        """Find the first suffix in each range whose rank at `offset` is at least `target`."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            below = (
                self._ranks[level][self.order[middle] + offset[active]] < target[active]
            )
            low[active] = np.where(below, middle + 1, low[active])
            high[active] = np.where(below, high[active], middle)
            active = active[low[active] < high[active]]
        return low


def distance_to_separator(symbols: np.ndarray) -> np.ndarray:
    """Return the number of symbols from each position to the next SEPARATOR."""
    separators = np.flatnonzero(symbols == SEPARATOR)
    return np.repeat(separators, np.diff(separators, prepend=-1)) - np.arange(
        len(symbols)
    )
