"""An FM-index over word sequences (Ferragina and Manzini, 2000) that computes matching statistics.

The search follows Ohlebusch et al. (2010): a match is extended to the left by backward search, and shortened from the
right to its parent interval when that fails. Searches are vectorized across a batch and advance one word per step.
"""

import numpy as np

from pricetide.llm.words import sizes_to_bounds, group_indices

_TERMINATOR = 0


class WaveletTree:
    """Stores a sequence of small integers level by level, with one packed bit vector per bit position.

    ``ranges`` arguments are two-row arrays holding the start and end position of each range.
    """

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in reversed(range(int(values.max()).bit_length())):
            is_one = values & (1 << bit) != 0
            words = np.packbits(
                np.pad(is_one, (0, 64 - len(values) % 64)), bitorder="little"
            ).view("<u8")
            ones_before = sizes_to_bounds(np.bitwise_count(words))
            self.levels.append(
                (bit, words, ones_before[1:], len(values) - ones_before[-1])
            )
            values = np.concatenate([values.compress(~is_one), values.compress(is_one)])

    def leaves(self, symbols: np.ndarray, ranges: np.ndarray) -> np.ndarray:
        """Map each range to the leaf-level range of its symbol: the symbol's ranks plus a constant offset."""
        for bit, words, cumulative_ones, n_zeros in self.levels:
            ones = _rank1(words, cumulative_ones, ranges)
            ranges = np.where(symbols & (1 << bit) != 0, ones + n_zeros, ranges - ones)
        return ranges

    def minimum(self, ranges: np.ndarray) -> np.ndarray:
        """Return the minimum value in each non-empty range."""
        min_values = np.zeros(ranges.shape[1], np.int64)
        for _, words, cumulative_ones, n_zeros in self.levels:
            ones = _rank1(words, cumulative_ones, ranges)
            left_ranges = ranges - ones
            only_ones = left_ranges[0] == left_ranges[1]
            min_values = 2 * min_values + only_ones
            ranges = np.where(only_ones, ones + n_zeros, left_ranges)
        return min_values


class FmIndex:
    """Indexes the sequences ``symbols[bounds[i]:bounds[i + 1]]``, each with an owner id. The text is not stored.

    Symbols and owner ids are small non-negative integers.
    """

    def __init__(self, symbols: np.ndarray, bounds: np.ndarray, owners: np.ndarray):
        text = np.insert(symbols.astype(np.int32) + 1, bounds[1:], _TERMINATOR)
        suffix_array, lcp = _build_suffix_and_lcp_arrays(text)
        self.size = len(text)
        self.preceding = WaveletTree(text[suffix_array - 1])
        self.owners = WaveletTree(
            owners.astype(np.int32)[group_indices(np.diff(bounds) + 1)[0][suffix_array]]
        )
        self.common = np.pad(lcp, 1).astype(np.min_scalar_type(lcp.max(initial=0)))
        self.previous_smaller = _previous_smaller(self.common)
        self.next_smaller = self.size - _previous_smaller(self.common[::-1])[::-1]

        counts = np.bincount(text)
        leaf_offsets = self.preceding.leaves(
            np.arange(len(counts)), np.zeros((1, len(counts)), np.int64)
        )[0]
        self.leaf_to_row = sizes_to_bounds(counts)[:-1] - leaf_offsets

    def matching_statistics(
        self, symbols: np.ndarray, bounds: np.ndarray, below: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position of each query sequence.

        Query ``i`` only matches indexed sequences whose owner id is less than ``below[i]``.
        """
        statistics = np.zeros(len(symbols), np.int32)
        full_range = np.array([[0], [self.size]])
        active = np.flatnonzero(np.diff(bounds))
        position = bounds[1:][active] - 1
        length = np.zeros(len(active), np.int32)
        rows = np.repeat(full_range, len(active), axis=1)
        while len(active):
            extended = self._prepend(symbols[position] + 1, rows)
            matched = (extended[0] < extended[1]) & (
                self.owners.minimum(extended) < below[active]
            )
            should_advance = matched | (length == 0)
            boundary = np.where(
                self.common[rows[0]] >= self.common[rows[1]], rows[0], rows[1]
            )
            rows = np.where(
                matched,
                extended,
                [self.previous_smaller[boundary], self.next_smaller[boundary]],
            )
            statistics[position] = length = np.where(
                matched, length + 1, self.common[boundary]
            )
            position = position - should_advance
            pending = position >= bounds[active]
            active = active[pending]
            position = position[pending]
            length = length[pending]
            rows = rows.compress(pending, axis=1)
        return statistics

    def _prepend(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Run one step of backward search. A symbol that is not in the index yields an empty range."""
        extended = self.preceding.leaves(symbols, rows) + self.leaf_to_row.take(
            symbols, mode="clip"
        )
        return extended * (symbols < len(self.leaf_to_row))


def _rank1(
    words: np.ndarray, cumulative_ones: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    word_idx = positions >> 6
    return cumulative_ones.take(word_idx) - np.bitwise_count(
        words.take(word_idx) >> (positions & 63).view(np.uint64)
    )


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, and the longest common prefix (LCP) lengths of adjacent suffixes.

    Each terminator sorts as a distinct symbol, so matches never cross a sequence boundary.
    """
    terminators = np.flatnonzero(text == _TERMINATOR)
    rank = text + np.int32(len(terminators))
    rank[terminators] = np.arange(len(terminators))
    ranks_by_width = []
    while True:
        width = 2 ** len(ranks_by_width)
        ranks_by_width.append(rank)
        keys = rank.astype(np.int64) << 32
        keys[:-width] |= rank[width:]
        suffix_array = np.argsort(keys)
        rank = np.empty_like(rank)
        rank[suffix_array] = sizes_to_bounds(np.diff(keys[suffix_array]) != 0)
        if rank[suffix_array[-1]] == len(text) - 1:
            break

    lcp = np.zeros(len(text) - 1, np.int64)
    for level, rank in reversed(list(enumerate(ranks_by_width))):
        lcp += (
            rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp]
        ) * 2**level
    return suffix_array, lcp


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of the previous smaller value for each positive value, else 0. The first value must be 0."""
    nearest = np.where(values > 0, np.arange(len(values), dtype=np.int32) - 1, 0)
    pending = np.flatnonzero(values > 0)
    while len(pending := pending[values[nearest[pending]] >= values[pending]]):
        nearest[pending] = nearest[nearest[pending]]
    return nearest
