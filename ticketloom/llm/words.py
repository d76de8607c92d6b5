"""Tokenize a batch of texts into word ids without allocating a Python object per word."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# ASCII whitespace.
WHITESPACE = b" \t\n\v\f\r"

# All ASCII characters except letters and digits.
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


class TokenizedTexts(NamedTuple):
    """The dictionary-encoded words of a batch of texts, concatenated in text order.

    Attributes:
        vocabulary: the distinct words.
        ids: each word's index in the vocabulary.
        bounds: word offsets; text ``i`` spans the slice ``bounds[i]:bounds[i + 1]``.
        starts, ends: each word's byte offsets in the texts joined by single spaces.
        origins: each text's starting byte offset in the joined texts.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    origins: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)


def split_words(
    texts: Sequence[bytes], separators: bytes, *, lower: bool = True
) -> TokenizedTexts:
    """Split texts on ``separators``, which must include a space. ``lower`` affects only ASCII."""
    joined = b" ".join([b"", *texts, b""])
    if lower:
        joined = joined.lower()
    word_byte_table = bytes(code not in separators for code in range(256))
    is_word_byte = np.frombuffer(joined.translate(word_byte_table), np.bool_)
    edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts, ends = edges[0::2], edges[1::2]

    buffers = [run_offsets(ends - starts), joined.translate(None, separators)]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(starts), [None, *map(pa.py_buffer, buffers)]
    ).dictionary_encode()
    text_offsets = run_offsets([len(text) + 1 for text in texts])
    bounds = np.searchsorted(edges, text_offsets) // 2
    return TokenizedTexts(
        words.dictionary,
        words.indices.to_numpy(),
        bounds,
        starts,
        ends,
        text_offsets[:-1],
    )


def run_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs of the given lengths, plus the final end."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def run_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return run_ids, np.arange(len(run_ids)) - run_offsets(lengths)[run_ids]
