"""An FM-index over integer symbols with vectorized backward search.

See Ferragina and Manzini, "Opportunistic data structures with applications" (2000), and Grossi, Gupta and
Vitter, "High-order entropy-compressed text indexes" (2003).
"""

import numpy as np

from spellwork.llm.arrays import lengths_to_offsets

SEPARATOR = 0

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)
_NO_POSITION = np.iinfo(np.int32).max


class BitVector:
    """A packed bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        padded = np.concatenate([bits, np.zeros(64 - len(bits) % 64, bool)])
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.ones_before = lengths_to_offsets(np.bitwise_count(self.words)).astype(
            np.int32
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        return self.ones_before.take(word_idx) + np.bitwise_count(
            self.words.take(word_idx) & _LOW_BIT_MASKS.take(positions & 63)
        )


class WaveletTree:
    """A wavelet tree that answers symbol rank queries in space close to the sequence's zero-order entropy.

    Each node splits its symbol range at the frequency-weighted median, so frequent symbols have short paths.
    ``cumulative_counts[s]`` is the number of elements less than symbol ``s``. At least two symbols are required.
    """

    def __init__(self, symbols: np.ndarray, cumulative_counts: np.ndarray):
        self.levels = []
        low = np.array([0])
        high = np.array([len(cumulative_counts) - 1])
        while len(low):
            sizes = cumulative_counts[high] - cumulative_counts[low]
            splits = np.clip(
                np.searchsorted(cumulative_counts, cumulative_counts[low] + sizes // 2),
                low + 1,
                high - 1,
            )
            goes_right = symbols >= np.repeat(splits, sizes)
            bits = BitVector(goes_right)
            starts = lengths_to_offsets(sizes)[:-1]
            # The next level stores all left children followed by all right children, excluding leaves.
            low = np.concatenate([low, splits])
            high = np.concatenate([splits, high])
            is_internal = high - low > 1
            self.levels.append(
                (
                    bits,
                    starts,
                    bits.rank(starts),
                    splits,
                    np.where(is_internal, np.cumsum(is_internal) - 1, -1),
                )
            )
            symbols = np.concatenate(
                [symbols.compress(~goes_right), symbols.compress(goes_right)]
            )
            symbols = symbols[
                np.repeat(is_internal, cumulative_counts[high] - cumulative_counts[low])
            ]
            low, high = low[is_internal], high[is_internal]

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``symbols[i]`` before each position in ``positions[:, i]``."""
        ranks = np.empty_like(positions)
        query_idx = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int64)
        for bits, starts, ones_before, splits, children in self.levels:
            goes_right = symbols >= splits.take(nodes)
            ones = bits.rank(starts.take(nodes) + positions) - ones_before.take(nodes)
            positions = np.where(goes_right, ones, positions - ones)
            nodes = children.take(nodes + goes_right * len(splits))
            finished = np.flatnonzero(nodes < 0)
            if len(finished):
                ranks[:, query_idx[finished]] = positions.take(finished, axis=1)
                active = np.flatnonzero(nodes >= 0)
                query_idx = query_idx[active]
                nodes = nodes[active]
                symbols = symbols[active]
                positions = positions.take(active, axis=1)
            if not len(query_idx):
                break
        return ranks


class RangeMinimum:
    """A segment tree for range minimum queries."""

    def __init__(self, values: np.ndarray):
        self.levels = [values.astype(np.int32)]
        while len(prev_level := self.levels[-1]) > 1:
            self.levels.append(np.minimum(prev_level[:-1:2], prev_level[1::2]))

    def of(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        minima = np.full(len(low), _NO_POSITION, np.int64)
        query_idx = np.arange(len(low))
        for level in self.levels:
            active = np.flatnonzero(low < high)
            if not len(active):
                break
            query_idx = query_idx[active]
            low = low[active]
            high = high[active]
            minima[query_idx] = np.minimum(
                minima[query_idx], np.minimum(level[low], level[high - 1])
            )
            low, high = (low + 1) >> 1, high >> 1
        return minima


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Separators are ranked by position, so comparisons stop at them."""
    is_separator = text == SEPARATOR
    ranks = np.where(is_separator, np.cumsum(is_separator), text + is_separator.sum())
    width, radix = 1, max(len(text), ranks.max()) + 1
    while True:
        keys = ranks * radix
        keys[:-width] += ranks[width:]
        order = np.argsort(keys)
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=-1) > 0)
        if ranks[order[-1]] == len(text):
            return order
        width *= 2


class FmIndex:
    """An index over ``SEPARATOR``-terminated sequences of positive symbols, searchable without the original text.

    Stores the Burrows-Wheeler transform in a wavelet tree, and a range minimum structure over the suffix array to
    look up the earliest text position in any range of rows.
    """

    def __init__(self, text: np.ndarray):
        suffixes = suffix_array(text)
        self.smaller = lengths_to_offsets(np.bincount(text))
        self.transform = WaveletTree(text[suffixes - 1], self.smaller)
        self.earliest = RangeMinimum(suffixes)

    def matching_statistics(
        self,
        stream: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        position_limits: np.ndarray,
    ) -> np.ndarray:
        """Return the length of the longest suffix of each ``stream[start:end]`` that occurs in the text.

        An occurrence only counts if it ends before the corresponding text position in ``position_limits``. Every
        symbol in the stream must be within the text's alphabet.
        """
        lengths = np.zeros(len(ends), np.int64)
        query_idx = np.flatnonzero(ends > starts)
        intervals = np.repeat(self.smaller[[0, -1], None], len(query_idx), axis=1)
        length = 0
        while len(query_idx):
            length += 1
            positions = ends[query_idx] - length
            symbols = stream[positions]
            intervals = self.smaller[symbols] + self.transform.rank(symbols, intervals)
            is_match = (
                self.earliest.of(*intervals) + length < position_limits[query_idx]
            )
            lengths[query_idx[is_match]] = length
            active = np.flatnonzero(is_match & (positions > starts[query_idx]))
            query_idx = query_idx[active]
            intervals = intervals.take(active, axis=1)
        return lengths
