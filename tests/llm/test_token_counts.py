"""Test token counts against a greedy longest-match reference and a WordPiece tokenizer."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    create_partitioned_df,
    sort_rows,
    with_conflicting_columns,
)
from ticketloom.llm import jobs
from ticketloom.llm.tables import read_table
from ticketloom.llm.token_counts import build_automaton, count_pieces, count_tokens
from ticketloom.llm.vocabularies import read_pieces, parse_wordpiece_tokens

VOCABULARIES = st.sets(st.from_regex(rb" ?[abc]{1,4}", fullmatch=True), max_size=25)
TOKENS = [
    "[UNK]",
    "a",
    "abcdx",
    "one",
    "x",
    "É",
    "##b",
    "##c",
    "##cdy",
    "##dz",
    "##x",
    "##cole",
]


def load_public_vocabulary(filename):
    return read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], filename))


def count_longest_match_tokens(pieces, word):
    remaining, count = b" " + word, 0
    while remaining:
        match_length = next(
            (
                n
                for n in range(min(len(remaining), 200), 0, -1)
                if remaining[:n] in pieces
            ),
            0,
        )
        if not match_length:
            return 0
        remaining, count = remaining[match_length:], count + 1
    return count


@settings(max_examples=1000, deadline=None)
@given(VOCABULARIES, st.text("abc", min_size=1))
def test_automaton_matches_greedy_reference(pieces, word):
    for vocabulary in (pieces, pieces | {b" ", b"a", b"b", b"c"}):
        actual = count_pieces(build_automaton(vocabulary), word.encode())
        assert actual == count_longest_match_tokens(vocabulary, word.encode())


def test_counts_match_wordpiece_tokenizer(spark, tmp_path):
    token_to_id = {token: token_id for token_id, token in enumerate(TOKENS)}
    tokenizer = Tokenizer(models.WordPiece(token_to_id, unk_token="[UNK]"))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(str(tmp_path / "pieces.json"))
    (tmp_path / "pieces.txt").write_text("\n".join(TOKENS), encoding="utf-8")
    pieces = read_pieces(str(tmp_path / "pieces.txt"))
    assert read_pieces(str(tmp_path / "pieces.json")) == pieces

    texts = ["abcdz abcd\tabcdx\nabcdy", "École école", "b a ab abx", ""]
    tokenized_texts = [tokenizer.encode(text).tokens for text in texts]
    actual = count_tokens(
        create_partitioned_df(spark, enumerate(texts)), build_automaton(pieces)
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (n, len(texts[n].split()), len(tokens), tokens.count("[UNK]"))
        for n, tokens in enumerate(tokenized_texts)
    ]


def test_handles_edge_cases_conflicting_columns_and_empty_input(spark):
    automaton = build_automaton(parse_wordpiece_tokens(TOKENS))
    docs_df = create_partitioned_df(
        spark, [(1, None), (1, " \n"), (None, "x" * 1_000_000), (2, "one"), (2, "one")]
    )
    assert sort_rows(count_tokens(docs_df, automaton).collect()) == sort_rows(
        [
            (1, 0, 0, 0),
            (1, 0, 0, 0),
            (None, 1, 1_000_000, 0),
            (2, 1, 1, 0),
            (2, 1, 1, 0),
        ]
    )
    conflicting_df = with_conflicting_columns(
        create_partitioned_df(spark, enumerate(EDGE_CASE_TEXTS))
    )
    assert_extra_columns_preserved(
        count_tokens(conflicting_df, automaton), replaced=["n_words", "n_tokens"]
    )
    assert count_tokens(docs_df.limit(0), automaton).isEmpty()


def test_public_vocabularies():
    assert load_public_vocabulary("byte_bpe_50k.json") == load_public_vocabulary(
        "byte_bpe_50k.tiktoken"
    )
    assert {b" the", b"ing", b"\xff"} <= load_public_vocabulary("piece_bpe_32k.model")
    with pytest.raises(ValueError, match="starts of words"):
        load_public_vocabulary("word_bpe_49k.json")


def test_job_matches_greedy_reference(spark, sample):
    pieces = load_public_vocabulary(jobs.DEFAULT_VOCABULARY)
    expected = {
        row.doc_id: sum(
            count_longest_match_tokens(pieces, word)
            for word in row.text.encode().split()
        )
        for row in read_table(spark, sample("sf0.001"), "documents").collect()
    }
    actual_df = jobs.count_tokens(spark, sample("sf0.001")).select("doc_id", "n_tokens")
    assert dict(actual_df.collect()) == expected
