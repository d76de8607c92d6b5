"""Split texts into word windows and measure their compressed size with a zstandard dictionary."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from ticketloom.llm.words import TokenizedTexts, run_offsets, run_indices

DICTIONARY_BYTES = 32 * 1024

# Delimiters around every word. The long prefix makes even a short word, or a known stem with a
# new suffix, a match that is long enough to save bytes.
_OPENING, _CLOSING = b" \x01\x02\x03\x04", b"\n"

# Header size of a frame that contains a single short block.
_FRAME_OVERHEAD_BYTES = 9

# Training data beyond about 100 times the dictionary size gives no further benefit.
_TRAINING_BYTES = 100 * DICTIONARY_BYTES


class Windows(NamedTuple):
    """Word windows over a batch of texts, deduplicated so each is stored and compressed once.

    Attributes:
        distinct: the bytes of the distinct windows.
        ids, texts, first_words: each window's index in ``distinct``, text index and word offset.
        sizes: the number of words in each window.
    """

    distinct: pa.Array
    ids: np.ndarray
    texts: np.ndarray
    first_words: np.ndarray
    sizes: np.ndarray

    def holding(self, word_mask: np.ndarray) -> np.ndarray:
        """Return whether each window contains a word selected by the boolean ``word_mask``."""
        prefix_counts = run_offsets(word_mask)
        return (
            prefix_counts[self.first_words + self.sizes]
            > prefix_counts[self.first_words]
        )


def split_into_windows(words: TokenizedTexts, window_size: int) -> Windows:
    """Split each text into sliding windows of ``window_size`` words; the last may be shorter.

    Multi-word windows overlap by at least half, so any phrase of up to half the window size plus
    one word is fully contained in some window, regardless of where it starts.
    """
    stride = max(window_size // 2, 1)
    extra_windows = -(-np.maximum(words.counts - window_size, 0) // stride)
    text_indices, window_indices = run_indices(
        np.minimum(words.counts, 1) + extra_windows
    )
    starts = words.bounds[text_indices] + window_indices * stride
    sizes = np.minimum(words.bounds[text_indices + 1] - starts, window_size)
    offsets = run_offsets(sizes)
    word_ids = words.ids[
        np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
    ]

    prefix, suffix, empty = (
        pa.scalar(b, pa.large_binary()) for b in (_OPENING, _CLOSING, b"")
    )
    delimited_words = pc.binary_join_element_wise(
        prefix, words.vocabulary, suffix, empty
    )
    word_lists = pa.LargeListArray.from_arrays(offsets, delimited_words.take(word_ids))
    windows = pc.binary_join(word_lists, empty).dictionary_encode()
    return Windows(
        windows.dictionary, windows.indices.to_numpy(), text_indices, starts, sizes
    )


def train_dictionary(windows: pa.Array) -> bytes:
    """Train a zstandard dictionary on a random sample of the windows."""
    shuffled = windows.take(np.random.default_rng(0).permutation(len(windows)))
    cutoff = np.searchsorted(np.cumsum(uncompressed_lengths(shuffled)), _TRAINING_BYTES)
    samples = shuffled[: cutoff + 1].to_numpy(zero_copy_only=False).tolist()
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=300, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few samples, so use them directly as a raw-content dictionary.
        return b"".join([bytes(8), *samples, bytes(8)])[:DICTIONARY_BYTES]


def uncompressed_lengths(windows: pa.Array) -> np.ndarray:
    """Return the length of each window in bytes."""
    return pc.binary_length(windows).to_numpy()


def compressed_lengths(windows: pa.Array, dictionary: bytes) -> np.ndarray:
    """Return the byte length of each window compressed independently, excluding frame overhead."""
    params = zstandard.ZstdCompressionParameters.from_level(
        9, source_size=128, dict_size=DICTIONARY_BYTES, min_match=6, write_dict_id=False
    )
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    zstd_dict.precompute_compress(compression_params=params)
    compressor = zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=params
    )
    frames = map(compressor.compress, windows.to_numpy(zero_copy_only=False))
    return np.fromiter(map(len, frames), np.int64, len(windows)) - _FRAME_OVERHEAD_BYTES
