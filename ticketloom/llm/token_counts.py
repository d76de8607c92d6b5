"""Count greedy WordPiece tokens in linear time, without materializing them.

The vocabulary is stored as a trie. When the next byte has no transition, the tokens that
longest-match would emit for the bytes read so far are already determined. Each node therefore
stores their count and a failure link to the node for the remaining suffix. No byte is read twice.

The automaton follows Song et al., "Fast WordPiece tokenization" (2021).
"""

from collections import deque
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from ticketloom.llm.batches import map_texts
from ticketloom.llm.rows import pack_rows, unpack_rows
from ticketloom.llm.words import WHITESPACE, run_offsets, split_words

_ROOT, _NO_LINK = 0, -1
_RESULT_SCHEMA = "n_words long, n_tokens long, n_unknown long"

# Each distinct word is tokenized once per batch, so large batches avoid most trie traversals.
_BATCH_BYTES = 8 * 1024 * 1024


class Automaton(NamedTuple):
    """Tables indexed by trie node: children by byte, failure link and failure pop count."""

    children: list[dict[int, int]]
    links: list[int]
    popped: list[int]


def build_automaton(pieces: Iterable[bytes]) -> Automaton:
    """Build the automaton for a vocabulary whose word-initial pieces start with a space."""
    children: list[dict[int, int]] = [{}]
    terminal_nodes = set()
    for piece in sorted(pieces):
        node = _ROOT
        for byte in piece:
            node = children[node].setdefault(byte, len(children))
            if node == len(children):
                children.append({})
        terminal_nodes.add(node)

    failure_links = [_NO_LINK] * len(children)
    pop_counts = [0] * len(children)
    queue = deque([_ROOT])
    while queue:
        parent = queue.popleft()
        for byte, node in children[parent].items():
            queue.append(node)
            if node in terminal_nodes:
                failure_links[node], pop_counts[node] = _ROOT, 1
                continue
            fallback = failure_links[parent]
            count = pop_counts[parent]
            while fallback != _NO_LINK and byte not in children[fallback]:
                fallback, count = failure_links[fallback], count + pop_counts[fallback]
            if fallback != _NO_LINK:
                failure_links[node], pop_counts[node] = children[fallback][byte], count
    return Automaton(children, failure_links, pop_counts)


def count_pieces(automaton: Automaton, word: bytes) -> int:
    """Return the number of greedy WordPiece tokens in ``word``, or 0 if it cannot be tokenized."""
    children, failure_links, pop_counts = automaton
    node, count = _ROOT, 0
    for byte in b" " + word:
        while byte not in children[node]:
            count += pop_counts[node]
            node = failure_links[node]
            if node == _NO_LINK:
                return 0
        node = children[node][byte]
    while node > _ROOT:
        count += pop_counts[node]
        node = failure_links[node]
    return count if node == _ROOT else 0


def count_tokens(docs: DataFrame, automaton: Automaton) -> DataFrame:
    """Replace ``text`` with ``n_words``, ``n_tokens`` and ``n_unknown``, without a shuffle.

    Words are split on ASCII whitespace, are case-sensitive and have no length limit. A word that
    cannot be tokenized counts as one unknown token. Null or empty text has no words or tokens.
    Rows are counted independently, regardless of id, and the counts replace same-named columns.
    """
    # Safe to broadcast: its size depends on the vocabulary, not the corpus.
    bc_automaton = docs.sparkSession.sparkContext.broadcast(tuple(automaton))

    def count_batch(texts: list[bytes]) -> list[np.ndarray]:
        words = split_words(texts, WHITESPACE, lower=False)
        trie = Automaton(*bc_automaton.value)
        n_pieces = np.array(
            [count_pieces(trie, word) for word in words.vocabulary.to_pylist()]
        )
        prefix_sums = (
            run_offsets(counts[words.ids])
            for counts in (np.maximum(n_pieces, 1), n_pieces == 0)
        )
        return [
            words.counts,
            *(np.diff(prefix_sum[words.bounds]) for prefix_sum in prefix_sums),
        ]

    rows = map_texts(
        pack_rows(docs), count_batch, _RESULT_SCHEMA, batch_bytes=_BATCH_BYTES
    )
    return unpack_rows(rows, *rows.columns[1:])
