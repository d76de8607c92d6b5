"""Shingle sets and their b-bit MinHash sketches.

A signature keeps only the lowest bits of a hash of each minimum. Those bits match if two sets have
the same minimum or collide by chance, and the similarity estimate corrects for such collisions.
See Li and König, "b-bit minwise hashing" (2010).
"""

from collections.abc import Sequence
from math import sqrt

import numpy as np
import xxhash

from ticketloom.llm.words import WHITESPACE, run_offsets, split_words

NUM_HASHES = 512
BITS_PER_HASH = 2

# Maximum LSH miss rate for pairs exactly at the threshold. It is lower for more similar pairs.
_MAX_FALSE_NEGATIVE_RATE = 1e-5

# Underestimating by this many standard errors is about as unlikely as an LSH miss.
_STANDARD_ERRORS = 4.5

# Each band adds one shuffled row per document.
_MAX_BANDS = 64

_COLLISION_PROBABILITY = 0.5**BITS_PER_HASH
_HASHES_PER_WORD = 64 // BITS_PER_HASH
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: Sequence[bytes], shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct word shingles as sorted 64-bit hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_size`` words produces one shingle, and a text without words produces none.
    """
    words = split_words(texts, WHITESPACE)
    vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    # Pad each text with zeros so that shingles do not cross text boundaries.
    padding = shingle_size - 1
    padded = np.insert(hashes[words.ids], np.repeat(words.bounds[1:], padding), 0)
    shingles = _combine_hashes(
        [padded[i : i + len(padded) - padding] for i in range(shingle_size)]
    )

    starts = words.bounds[:-1] + padding * np.arange(len(texts))
    ends = starts + np.maximum(words.counts - padding, np.minimum(words.counts, 1))
    return [_distinct(shingles[start:end]) for start, end in zip(starts, ends)]


def choose_lsh_bands(similarity: float) -> tuple[int, int]:
    """Return (band count, hashes per band) for the widest bands within the false negative limit."""
    for band_width in range(NUM_HASHES // _MAX_BANDS, 0, -1):
        for num_bands in range(1, _MAX_BANDS + 1):
            if (1 - similarity**band_width) ** num_bands <= _MAX_FALSE_NEGATIVE_RATE:
                return num_bands, band_width
    raise ValueError(f"a similarity of {similarity} is too low to be found by banding")


def compute_sketches(
    sets: Sequence[np.ndarray], num_bands: int, band_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute LSH band keys and packed signatures, one row per set. Sets must be non-empty."""
    shingles = (np.concatenate([np.empty(0, np.int64), *sets]) | 1).astype(np.uint32)
    starts = run_offsets([len(shingle_set) for shingle_set in sets])[:-1]
    multipliers = (
        _combine_hashes([np.arange(1, NUM_HASHES + 1, dtype=np.uint64)] * 2).astype(
            np.uint32
        )
        | 1
    )
    min_hashes = np.empty((NUM_HASHES, len(sets)), np.uint64)
    permuted = np.empty_like(shingles)
    for row, multiplier in enumerate(multipliers):
        min_hashes[row] = np.minimum.reduceat(
            np.multiply(shingles, multiplier, out=permuted), starts
        )

    band_numbers = np.arange(1, num_bands + 1, dtype=np.uint64)[:, None]
    band_keys = _combine_hashes(
        [
            band_numbers,
            *min_hashes[: num_bands * band_width].reshape(
                band_width, num_bands, len(sets)
            ),
        ]
    )
    # The low bits of a product depend only on those of the shingle, so two shingles would collide
    # in every row or in none. Hashing each minimum with its row makes collisions independent.
    row_numbers = np.arange(1, NUM_HASHES + 1, dtype=np.uint64)[:, None]
    rehashed = _combine_hashes([row_numbers, min_hashes]).view(np.uint64)
    low_bits = (rehashed & 2**BITS_PER_HASH - 1).reshape(
        _HASHES_PER_WORD, NUM_HASHES * BITS_PER_HASH // 64, len(sets)
    )
    shifts = np.arange(0, 64, BITS_PER_HASH, dtype=np.uint64)[:, None, None]
    return band_keys.T, np.bitwise_or.reduce(low_bits << shifts).view(np.int64).T


def estimated_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity from the number of MinHash values that differ between signatures."""
    diff_bits = (left ^ right).view(np.uint64)
    low_bit_mask = np.uint64(sum(1 << shift for shift in range(0, 64, BITS_PER_HASH)))
    mismatches = (
        np.bitwise_or.reduce([diff_bits >> shift for shift in range(BITS_PER_HASH)])
        & low_bit_mask
    )
    match_rate = 1 - np.bitwise_count(mismatches).sum(axis=-1) / NUM_HASHES
    return (match_rate - _COLLISION_PROBABILITY) / (1 - _COLLISION_PROBABILITY)


def is_similar(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    """Return whether two non-empty shingle sets have a Jaccard similarity of at least ``percent``."""
    overlap = np.count_nonzero(
        right.take(right.searchsorted(left), mode="clip") == left
    )
    return 100 * overlap >= percent * (len(left) + len(right) - overlap)


def similarity_lower_bound(similarity: float) -> float:
    """Return the lowest plausible estimate for a pair with the given true similarity."""
    match_rate = similarity + (1 - similarity) * _COLLISION_PROBABILITY
    standard_error = sqrt(match_rate * (1 - match_rate) / NUM_HASHES) / (
        1 - _COLLISION_PROBABILITY
    )
    return similarity - _STANDARD_ERRORS * standard_error


def _combine_hashes(arrays: Sequence[np.ndarray]) -> np.ndarray:
    """Combine arrays of 64-bit values into element-wise, order-sensitive hashes."""
    combined = np.uint64(0)
    for values in arrays:
        combined = (combined ^ values) * _ODD_MULTIPLIER
        combined ^= combined >> 29
    return combined.view(np.int64)


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), np.bool_)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values[is_first]
