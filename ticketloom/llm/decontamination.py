"""Detect and remove benchmark contamination using an FM-index of each corpus shard.

Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. A window is
``window_words`` consecutive words of a benchmark item, or the whole item if it is shorter. Each
task indexes its documents one shard at a time, searches the index for all windows, locates the
occurrences and merges them into spans. Documents are never shuffled.

The benchmark is sent to the tasks in size-bounded blocks. It usually fits in one block; each
additional block costs another pass over the corpus.

A null text has no words, in the corpus or the benchmark. Rows are searched independently of their
ids. Items that share an id count as one. An item with a null id still matches but is not listed.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.llm.batches import as_bytes, map_texts
from ticketloom.llm.fm_index import FmIndex
from ticketloom.llm.prefix_sums import PrefixSums
from ticketloom.llm.rows import pack_rows, unpack_rows, replace_text
from ticketloom.llm.steps import stored
from ticketloom.llm.words import (
    NON_ALPHANUMERIC,
    TokenizedTexts,
    run_offsets,
    run_indices,
    split_words,
)

WINDOW_WORDS = 13

# A document is contaminated if at least this percentage of its words match the benchmark.
CONTAMINATED_PERCENT = 5

# Target bytes of text per index and per benchmark block; one long text may exceed either.
SHARD_BYTES = 2 * 1024 * 1024
BLOCK_BYTES = 16 * 1024 * 1024

# Separator symbol that follows every document in an index. Word symbols are numbered after it.
_BOUNDARY = 1

_SPANS_TYPE = (
    "array<struct<first_word: long, n_words: long, start_byte: long, end_byte: long>>"
)
_RESULT_SCHEMA = f"n_words long, item_ids array<string>, spans {_SPANS_TYPE}"


class _Windows(NamedTuple):
    """The windows of one benchmark block, each a slice of the word ``ids`` with its source item."""

    vocabulary: pa.Array
    ids: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: list[str | None]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATED_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Replace ``text`` with its overlap with ``benchmark`` (columns ``item_id`` and ``text``).

    The results overwrite columns of the same name: ``n_words``; ``n_hit``, the number of words
    covered by a matching window; ``item_ids``, sorted as strings; ``contaminated``; and ``spans``,
    the merged ranges of matched words with their zero-based word and UTF-8 byte offsets.
    """
    packed_df = _with_contamination(
        docs, benchmark, window_words, threshold_percent, block_bytes, keep_text=False
    )
    return unpack_rows(
        packed_df, "n_words", "n_hit", "item_ids", "contaminated", "spans"
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATED_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop contaminated documents and replace each matched span in the rest with a newline.

    Documents with no matches are returned unchanged.
    """
    packed_df = _with_contamination(
        docs, benchmark, window_words, threshold_percent, block_bytes, keep_text=True
    )
    # Bind the bytes to a lambda variable via a one-element array to avoid copying them per span.
    unmatched_segments = F.expr("""
        transform(array(binary(row.text)), bytes -> zip_with(
            array_prepend(spans.end_byte, 0L),
            array_append(spans.start_byte, bigint(length(bytes))),
            (start, end) -> string(substring(bytes, int(start) + 1, int(end - start)))
        ))[0]
    """)
    cleaned_text = F.array_join(unmatched_segments, "\n")
    return unpack_rows(
        replace_text(
            packed_df.filter("NOT contaminated"), F.expr("n_hit > 0"), cleaned_text
        )
    )


def _with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    threshold_percent: int,
    block_bytes: int,
    keep_text: bool,
) -> DataFrame:
    items_df = benchmark.selectExpr(
        "string(item_id) AS item_id", "text", "xxhash64(text) AS draw"
    )
    prefix_sums = PrefixSums(
        items_df.filter("text IS NOT NULL").selectExpr("*", "0 AS whole"),
        group="whole",
        key="draw",
        amount="octet_length(text) + 1",
    )
    num_blocks = (
        prefix_sums.ranges.agg(F.sum("amount")).first()[0] or 0
    ) // block_bytes + 1
    offsets_df = prefix_sums.apply(ties="item_id")

    packed_df = pack_rows(
        docs,
        item_ids=F.array().cast("array<string>"),
        spans=F.array().cast(_SPANS_TYPE),
    )
    for block in range(num_blocks):
        block_df = offsets_df.filter(f"before DIV {block_bytes} = {block}").select(
            "item_id", "text"
        )
        windows = _build_windows(block_df.toArrow(), window_words)
        is_last = block == num_blocks - 1
        packed_df = map_texts(
            packed_df,
            lambda *columns, windows=windows: _search_shard(windows, *columns),
            _RESULT_SCHEMA,
            also=["item_ids", "spans"],
            keep_text=keep_text or not is_last,
            batch_bytes=SHARD_BYTES,
        )
        packed_df = packed_df if is_last else stored(packed_df)
    packed_df = packed_df.selectExpr(
        "*", "aggregate(spans.n_words, 0L, (a, b) -> a + b) AS n_hit"
    )
    return packed_df.selectExpr(
        "*",
        f"n_hit > 0 AND 100 * n_hit >= {threshold_percent} * n_words AS contaminated",
    )


def _build_windows(items: pa.Table, window_words: int) -> _Windows:
    words = split_words(as_bytes(items["text"]), NON_ALPHANUMERIC)
    lengths = np.minimum(words.counts, window_words)
    item_indices, offsets = run_indices(
        np.where(lengths > 0, words.counts - lengths + 1, 0)
    )
    window_arrays = (
        arr.astype(np.int32)
        for arr in (
            words.bounds[item_indices] + offsets,
            lengths[item_indices],
            item_indices,
        )
    )
    return _Windows(
        words.vocabulary, words.ids, *window_arrays, items["item_id"].to_pylist()
    )


def _search_shard(
    windows: _Windows, texts: list[bytes], previous_item_ids: list, previous_spans: list
) -> tuple[np.ndarray, list, list]:
    """Search the texts for one block's windows and merge with the matches from previous blocks."""
    words = split_words(texts, NON_ALPHANUMERIC)
    item_ids_by_doc = [set(ids) for ids in previous_item_ids]
    matches = [
        [(span["first_word"], span["n_words"]) for span in doc_spans]
        for doc_spans in previous_spans
    ]
    for doc_index, starts, length, item_ids in _find_occurrences(windows, words):
        item_ids_by_doc[doc_index] |= item_ids
        matches[doc_index] += [(start, length) for start in starts]
    spans = [
        list(_merge_spans(doc_matches, words, i)) if doc_matches else []
        for i, doc_matches in enumerate(matches)
    ]
    return words.counts, [sorted(ids - {None}) for ids in item_ids_by_doc], spans


def _find_occurrences(
    windows: _Windows, words: TokenizedTexts
) -> Iterator[tuple[int, list[int], int, set]]:
    """Yield (document index, word offsets, length, item ids) for each document-phrase match."""
    shard_word_ids = (
        pc.index_in(windows.vocabulary, words.vocabulary).fill_null(-1).to_numpy()
    )
    ids = shard_word_ids[windows.ids]
    unknown_counts = run_offsets(ids < 0)
    candidates = np.flatnonzero(
        unknown_counts[windows.starts + windows.lengths]
        == unknown_counts[windows.starts]
    )
    if not len(candidates):
        return

    index = FmIndex(np.insert(words.ids + _BOUNDARY + 1, words.bounds[1:], _BOUNDARY))
    ranges = index.search(
        ids + _BOUNDARY + 1, windows.starts[candidates], windows.lengths[candidates]
    )

    # Deduplicate phrases shared by several items so that each is located only once.
    matches = np.vstack(
        [ranges, windows.lengths[candidates], windows.items[candidates]]
    )[:, ranges[0] < ranges[1]]
    item_ids_by_phrase: dict[tuple[int, int, int], set] = {}
    for start, end, length, item_index in matches.T.tolist():
        item_ids_by_phrase.setdefault((start, end, length), set()).add(
            windows.item_ids[item_index]
        )
    row_starts, row_ends, lengths = (
        np.array(list(item_ids_by_phrase), np.int64).reshape(-1, 3).T
    )
    phrase_indices, offsets = run_indices(row_ends - row_starts)
    positions = index.locate(row_starts[phrase_indices] + offsets)

    doc_starts = words.bounds + np.arange(len(words.bounds))
    doc_indices = np.searchsorted(doc_starts, positions, "right") - 1
    match_starts: dict[tuple[int, int], list[int]] = {}
    for *key, start in np.column_stack(
        [doc_indices, phrase_indices, positions - doc_starts[doc_indices]]
    ).tolist():
        match_starts.setdefault(tuple(key), []).append(start)
    item_ids = list(item_ids_by_phrase.values())
    for (doc_index, phrase_index), starts in match_starts.items():
        yield doc_index, starts, int(lengths[phrase_index]), item_ids[phrase_index]


def _merge_spans(
    matches: Sequence[tuple[int, int]], words: TokenizedTexts, doc_index: int
) -> Iterator[tuple]:
    """Merge overlapping or adjacent word ranges and compute their byte offsets."""
    merged: list[list[int]] = []
    for start, length in sorted(matches):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], start + length)
        else:
            merged.append([start, start + length])
    word_offset = words.bounds[doc_index]
    byte_offset = words.origins[doc_index]
    for start, end in merged:
        start_byte = words.starts[word_offset + start]
        end_byte = words.ends[word_offset + end - 1]
        yield start, end - start, start_byte - byte_offset, end_byte - byte_offset
