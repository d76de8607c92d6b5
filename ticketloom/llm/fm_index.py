"""A word-level FM-index of one shard, with vectorized search for many phrases at once.

It stores the Burrows-Wheeler transform in a wavelet tree and a sample of the suffix positions,
but neither the text nor its full suffix array. See Ferragina and Manzini, "Opportunistic data
structures with applications" (2000), and Navarro, "Wavelet trees for all" (2014).
"""

import numpy as np

from ticketloom.llm.words import run_offsets

# Sampling interval for text positions. Locating a match takes fewer steps than this.
SAMPLE_RATE = 16


class RankedBits:
    """A bit vector that supports rank queries."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.bool_)
        padded[: len(bits)] = bits
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._before = run_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._before[-1])

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(np.bool_)

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_indices = positions >> 6
        masks = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._before[word_indices] + np.bitwise_count(
            self._words[word_indices] & masks
        )


class WaveletTree:
    """A symbol sequence stored as one ``RankedBits`` vector per bit of the symbols' binary codes.

    Each level stores its nodes contiguously, 0-branches first, so no pointers are needed.
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels: list[tuple[int, RankedBits]] = []
        for shift in reversed(range((alphabet_size - 1).bit_length())):
            bits = (symbols & 1 << shift) != 0
            self._levels.append((shift, RankedBits(bits)))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        leaf_starts = np.flatnonzero(np.diff(symbols, prepend=-1))
        self._leaves = np.zeros(alphabet_size, np.int64)
        self._leaves[symbols[leaf_starts]] = leaf_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position. Symbols must be in the sequence."""
        for shift, level in self._levels:
            positions = self._below(level, positions, symbols >> shift & 1)
        return positions - self._leaves[symbols]

    def read(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its rank (the number of earlier occurrences)."""
        symbols = np.zeros_like(positions)
        for _, level in self._levels:
            bits = level.at(positions)
            symbols = symbols << 1 | bits
            positions = self._below(level, positions, bits)
        return symbols, positions - self._leaves[symbols]

    @staticmethod
    def _below(
        level: RankedBits, positions: np.ndarray, bits: np.ndarray
    ) -> np.ndarray:
        ones = level.ones_before(positions)
        return np.where(bits, level.zeros + ones, positions - ones)


class FmIndex:
    """An FM-index of a sequence of positive symbols. Its rows are the suffixes in sorted order."""

    def __init__(self, symbols: np.ndarray):
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(text)
        counts = np.bincount(text)
        self._first_rows = run_offsets(counts)
        self._preceding = WaveletTree(text[suffixes - 1], len(counts))
        is_sampled = suffixes % SAMPLE_RATE == 0
        self._sampled = RankedBits(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, phrases: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Find the row range prefixed by each ``phrases[start : start + length]``.

        Returns ``[row_starts, row_ends]`` by backward search. Every symbol must occur in the text.
        """
        last_symbols = phrases[starts + lengths - 1]
        ranges = self._first_rows[[last_symbols, last_symbols + 1]]
        for num_matched in range(1, lengths.max(initial=0)):
            active = np.flatnonzero((ranges[0] < ranges[1]) & (lengths > num_matched))
            symbols = phrases[starts[active] + lengths[active] - 1 - num_matched]
            ranks = self._preceding.rank(symbols, ranges[:, active])
            ranges[:, active] = self._first_rows[symbols] + ranks
        return ranges

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row by following the LF mapping to a sampled row."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_RATE):
            is_sampled = self._sampled.at(rows)
            samples = self._samples[self._sampled.ones_before(rows[is_sampled])]
            positions[pending[is_sampled]] = samples + steps
            pending = pending[~is_sampled]
            if not len(pending):
                break
            symbols, ranks = self._preceding.read(rows[~is_sampled])
            rows = self._first_rows[symbols] + ranks
        return positions


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text that ends in a unique 0 sentinel, using prefix doubling.

    Suffixes are first sorted by as many symbols as fit in one integer. Each later pass doubles
    the prefix length and re-sorts only the suffixes that are still tied.
    """
    size = len(text)
    bits_per_symbol = max(int(text.max()).bit_length(), 1)
    prefix_length = min(63 // bits_per_symbol, size)
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= bits_per_symbol
        keys[: size - offset] |= text[offset:]

    order = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    rows = suffixes = np.arange(size)
    while len(rows):
        sort_indices = np.argsort(keys)
        suffixes = suffixes[sort_indices]
        keys = keys[sort_indices]
        is_boundary = np.diff(keys, prepend=-1, append=-1) != 0
        order[rows] = suffixes
        ranks[suffixes] = np.maximum.accumulate(rows * is_boundary[:-1])
        is_tied = ~(is_boundary[:-1] & is_boundary[1:])
        rows, suffixes = rows[is_tied], suffixes[is_tied]
        keys = ranks[suffixes] * size + ranks[suffixes + prefix_length]
        prefix_length *= 2
    return order
