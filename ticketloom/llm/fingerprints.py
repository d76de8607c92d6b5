"""Document fingerprints as Merkle trees over sections, paragraphs and sentences.

A sentence's digest is the hash of its bytes, and every other node's is the hash of its children's
digests. Equal roots therefore mean equal texts. To compare two texts, both trees are traversed
from the root, skipping the subtrees that they have in common. The remaining leaves are
the edits.

A paragraph is a line plus any blank lines after it. A section ends before a Markdown heading, or
after a paragraph whose digest meets the boundary condition. With this content-defined chunking, an
insertion does not shift the sections after it.

Null texts are treated as empty. Rows are processed independently of their ids, without a shuffle,
and the results overwrite columns of the same name.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from hashlib import sha256
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.llm.batches import map_texts
from ticketloom.llm.rows import pack_rows, unpack_rows

DIGEST_BYTES = 16

# On average, one in this many paragraphs ends a section.
_SECTION_PARAGRAPHS = 8

_PARAGRAPH = re.compile(rb"[^\n]++\n*+|\n++")
_SENTENCE = re.compile(rb"(?s)(?=.)(?:[^.!?]++|[.!?](?! ))*+(?:[.!?] ++)?")

# Domain separation prefixes, so that a text cannot hash the same as a list of digests.
_LEAF, _BRANCH = b"\x00", b"\x01"

_TREE_TYPE = "array<struct<digests: binary, bounds: array<int>>>"
_SPANS_TYPE = "array<struct<start_byte: int, end_byte: int>>"
_COMPARISON_TYPE = f"struct<fingerprint: string, likeness: double, removed: {_SPANS_TYPE}, added: {_SPANS_TYPE}>"


class Level(NamedTuple):
    """One level of a Merkle tree: its nodes' concatenated digests and the ranges they cover.

    Node ``i`` covers ``bounds[i]`` up to ``bounds[i + 1]``. These are node indices in the next
    level or, for sentences, byte offsets in the text.
    """

    digests: bytes
    bounds: list[int]


class Comparison(NamedTuple):
    """The diff between an old and a new version of a text.

    Attributes:
        fingerprint: the root hash of the new text.
        likeness: the fraction of both texts' bytes in shared subtrees; 1 for identical texts.
            A passage that has only moved does not count as an edit, but changes the root hash.
        removed, added: the byte spans found only in the old or only in the new text.
    """

    fingerprint: str
    likeness: float
    removed: list[tuple[int, int]]
    added: list[tuple[int, int]]


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Replace ``text`` with its ``fingerprint`` (the hex root hash) and full Merkle ``tree``."""

    def fingerprint_batch(texts: list[bytes]) -> tuple[list, list]:
        trees = [merkle_tree(text) for text in texts]
        return [_get_root_hash(tree) for tree in trees], trees

    result_df = map_texts(
        pack_rows(docs), fingerprint_batch, f"fingerprint string, tree {_TREE_TYPE}"
    )
    return unpack_rows(result_df, "fingerprint", "tree")


def locate_edits(revisions: DataFrame) -> DataFrame:
    """Compare each ``text`` with the stored ``tree`` of an older version, whose text is not needed.

    Both columns are replaced with the ``Comparison`` fields. A null tree represents an empty text.
    """

    def diff_batch(texts: list[bytes], stored_trees: list) -> list[list[Comparison]]:
        old_trees = (
            [Level(**level) for level in tree or ()] or merkle_tree(b"")
            for tree in stored_trees
        )
        return [
            [
                compare_trees(old_tree, merkle_tree(text))
                for old_tree, text in zip(old_trees, texts)
            ]
        ]

    packed_df = pack_rows(revisions, tree=F.col("tree")).withColumn(
        "row", F.col("row").dropFields("tree")
    )
    edits_df = map_texts(
        packed_df, diff_batch, f"edits {_COMPARISON_TYPE}", also=["tree"]
    )
    return unpack_rows(edits_df.select("row", "edits.*"), *Comparison._fields)


def compare_versions(docs: DataFrame, version_columns: Sequence[str]) -> DataFrame:
    """Replace ``text`` with its ``fingerprint``, and each version column with a ``Comparison``."""

    def compare_batch(texts: list[bytes], *versions: list[bytes]) -> list[list]:
        trees = {text: merkle_tree(text) for text in set(texts).union(*versions)}
        comparisons = [
            [compare_trees(trees[old], trees[new]) for old, new in zip(texts, version)]
            for version in versions
        ]
        return [[_get_root_hash(trees[text]) for text in texts], *comparisons]

    result_ddl = ", ".join(
        [
            "fingerprint string",
            *(f"`{name}` {_COMPARISON_TYPE}" for name in version_columns),
        ]
    )
    result_df = map_texts(
        pack_rows(docs), compare_batch, result_ddl, texts=["text", *version_columns]
    )
    return unpack_rows(result_df, "fingerprint", *version_columns)


def merkle_tree(text: bytes) -> list[Level]:
    """Build a text's Merkle tree as a list of levels: root, sections, paragraphs and sentences."""
    sentences: list[bytes] = []
    paragraph_bounds, heading_indices = [0], set()
    for i, paragraph in enumerate(_PARAGRAPH.findall(text)):
        sentences += _SENTENCE.findall(paragraph)
        paragraph_bounds.append(len(sentences))
        if paragraph.startswith(b"#"):
            heading_indices.add(i)
    leaves = Level(
        b"".join(
            [sha256(_LEAF + sentence).digest()[:DIGEST_BYTES] for sentence in sentences]
        ),
        list(accumulate(map(len, sentences), initial=0)),
    )
    paragraphs = _build_parent_level(leaves, paragraph_bounds)
    first_bytes = paragraphs.digests[::DIGEST_BYTES]
    section_ends = {
        end
        for end, byte in enumerate(first_bytes, 1)
        if byte % _SECTION_PARAGRAPHS == 0
    }
    sections = _build_parent_level(
        paragraphs, sorted({0, len(first_bytes)} | heading_indices | section_ends)
    )
    return [
        _build_parent_level(sections, [0, len(sections.bounds) - 1]),
        sections,
        paragraphs,
        leaves,
    ]


def compare_trees(old: Sequence[Level], new: Sequence[Level]) -> Comparison:
    """Diff two Merkle trees, descending only into the subtrees that differ."""
    removed = added = [(0, 1)]
    for old_level, new_level in zip(old, new):
        old_nodes = _get_node_digests(old_level, removed)
        new_nodes = _get_node_digests(new_level, added)
        removed = _get_covered_spans(
            old_level, _find_unmatched_nodes(old_nodes, new_nodes)
        )
        added = _get_covered_spans(
            new_level, _find_unmatched_nodes(new_nodes, old_nodes)
        )
    changed_bytes = sum(end - start for start, end in removed + added)
    similarity = 1 - changed_bytes / max(old[-1].bounds[-1] + new[-1].bounds[-1], 1)
    return Comparison(_get_root_hash(new), similarity, removed, added)


def _get_root_hash(tree: Sequence[Level]) -> str:
    return tree[0].digests.hex()


def _build_parent_level(level: Level, bounds: list[int]) -> Level:
    child_digests = (
        level.digests[start * DIGEST_BYTES : end * DIGEST_BYTES]
        for start, end in zip(bounds, bounds[1:])
    )
    return Level(
        b"".join(
            [
                sha256(_BRANCH + digests).digest()[:DIGEST_BYTES]
                for digests in child_digests
            ]
        ),
        bounds,
    )


def _get_node_digests(
    level: Level, spans: Sequence[tuple[int, int]]
) -> dict[int, bytes]:
    return {
        node: level.digests[node * DIGEST_BYTES : (node + 1) * DIGEST_BYTES]
        for start, end in spans
        for node in range(start, end)
    }


def _find_unmatched_nodes(
    nodes: dict[int, bytes], other_nodes: dict[int, bytes]
) -> Iterator[int]:
    """Yield the multiset difference of ``nodes`` and ``other_nodes``, compared by digest."""
    remaining_counts = Counter(other_nodes.values())
    for node, digest in nodes.items():
        if remaining_counts.get(digest):
            remaining_counts[digest] -= 1
        else:
            yield node


def _get_covered_spans(level: Level, nodes: Iterator[int]) -> list[tuple[int, int]]:
    spans: list[tuple[int, int]] = []
    for node in nodes:
        start = level.bounds[node]
        end = level.bounds[node + 1]
        if spans and spans[-1][1] == start:
            start = spans.pop()[0]
        spans.append((start, end))
    return spans
