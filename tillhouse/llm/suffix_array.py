"""A suffix array over one corpus shard, with vectorized search for many query suffixes at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Number of leading symbols of a suffix to pack into one integer prefix key, if they fit.
PREFIX_SYMBOLS = 4


class SuffixArray:
    """A suffix array over `symbols`, with the start positions of the sorted suffixes in `order`.

    Symbols must be non-negative and less than `len(symbols)`, and the last must be a unique sentinel.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        """Sort by prefix doubling, each pass touching only the suffixes that are still tied."""
        size = len(symbols)
        self.symbols = symbols
        self.order = np.arange(size)
        rank = symbols.astype(np.int64)
        tied = np.arange(size)
        prefix_length = 1
        while len(tied):
            suffixes = self.order[tied]
            keys = rank[suffixes] * size + rank.take(
                suffixes + prefix_length, mode="clip"
            )
            sort_order = np.argsort(keys)
            self.order[tied] = suffixes = suffixes[sort_order]
            is_boundary = np.concatenate(
                [[True], np.diff(keys[sort_order]) != 0, [True]]
            )
            rank[suffixes] = np.maximum.accumulate(np.where(is_boundary[:-1], tied, 0))
            tied = tied[~(is_boundary[:-1] & is_boundary[1:])]
            prefix_length = 2 * prefix_length
        self._bits = max(int(symbols.max()).bit_length(), 1)
        self._head_length = min(PREFIX_SYMBOLS, 63 // self._bits)
        self._heads = self._packed(symbols, self.order)

    def _packed(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return order-preserving prefix keys for the suffixes at `starts`."""
        prefix_keys = np.zeros(len(starts), np.int64)
        for depth in range(self._head_length):
            prefix_keys = prefix_keys << self._bits | symbols.take(
                starts + depth, mode="clip"
            )
        return prefix_keys

    def _with_known_heads(
        self, query: np.ndarray, min_lengths: np.ndarray
    ) -> np.ndarray:
        """Return the starts of the `query` suffixes that can still match after a prefix key lookup.

        This single binary search prunes nearly all non-matches, avoiding a symbol-by-symbol search.
        """
        gap_counts = np.cumulative_sum(query < 0, include_initial=True)
        starts = np.flatnonzero(query >= 0)
        starts = starts[
            gap_counts.take(starts + min_lengths[starts], mode="clip")
            == gap_counts[starts]
        ]
        unused_bits = self._bits * np.maximum(
            self._head_length - min_lengths[starts], 0
        )
        query_keys = (
            self._packed(np.maximum(query, 0), starts) >> unused_bits << unused_bits
        )
        # Search in ascending order so most of each search path is already in the CPU cache.
        sort_order = np.argsort(query_keys)
        positions = np.empty_like(starts)
        positions[sort_order] = np.searchsorted(self._heads, query_keys[sort_order])
        return starts[
            self._heads.take(positions, mode="clip") >> unused_bits << unused_bits
            == query_keys
        ]

    def _first_not_below(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Find each target's lower bound at `depth`, in a range of suffixes whose earlier symbols match."""
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_below = self.symbols[self.order[middle] + depth] < targets[active]
            low[active[is_below]], high[active[~is_below]] = (
                middle[is_below] + 1,
                middle[~is_below],
            )
        return low

    def matches(
        self, query: np.ndarray, min_lengths: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield the maximal matches of every suffix of `query`, in order of increasing length.

        Negative symbols match nothing, and `query` must end with one. A result (length, start, low,
        high) means that `query[start:start + length]` is a prefix of the suffixes `order[low:high]` and
        that at least one of them matches no further. Matches shorter than `min_lengths[start]` are
        skipped, as is any suffix whose matches are all covered by reported matches of the previous suffix.
        """
        starts = self._with_known_heads(query, min_lengths)
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.order))
        length = 0
        while len(starts):
            targets = query[starts + length]
            next_low = self._first_not_below(targets, length, low, high)
            next_high = self._first_not_below(targets + 1, length, next_low, high)
            counts = high - low
            next_counts = next_high - next_low
            long_enough = length >= min_lengths[starts]
            covered = long_enough & np.append(
                False, (np.diff(starts) == 1) & (counts[1:] == next_counts[:-1])
            )
            for i in np.flatnonzero(long_enough & ~covered & (next_counts < counts)):
                yield length, starts[i], low[i], high[i]
            active = (next_counts > 0) & ~covered
            starts = starts[active]
            low = next_low[active]
            high = next_high[active]
            length = length + 1
