"""Tests for the FM-index and decontamination, using linear-scan and sliding-window references."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    create_partitioned_df,
    sort_rows,
    generate_words,
    with_conflicting_columns,
)
from ticketloom.llm import jobs
from ticketloom.llm.decontamination import (
    BLOCK_BYTES,
    decontaminate,
    find_contamination,
)
from ticketloom.llm.fm_index import FmIndex, WaveletTree, suffix_array
from ticketloom.llm.tables import read_table

BENCHMARK_SCHEMA = "item_id long, text string"
SYMBOLS = st.lists(st.sampled_from([1, 2, 3, 70_000]), min_size=1, max_size=200)


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def find_contamination_brute_force(docs, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        item_tokens = tokenize(text)
        for start in range(max(len(item_tokens) - 12, 1) if item_tokens else 0):
            item_ids_by_ngram[tuple(item_tokens[start : start + 13])].add(item_id)
    for doc_id, text in docs:
        tokens = tokenize(text)
        hits = set()
        matched_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(tokens) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(tokens[start : start + length])
                ):
                    hits.update(range(start, start + length))
                    matched_ids |= item_ids
        sorted_ids = sorted(map(str, matched_ids - {None}))
        yield doc_id, len(tokens), len(hits), sorted_ids, 0 < len(hits) and 20 * len(
            hits
        ) >= len(tokens)


@settings(deadline=None)
@given(SYMBOLS, st.integers(1, 4))
def test_suffix_array_is_sorted_for_repetitive_text(symbols, repeats):
    text = [*symbols * repeats, 0]
    assert suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


@settings(deadline=None)
@given(SYMBOLS)
def test_wavelet_tree_read_and_rank_match_linear_scan(symbols):
    tree = WaveletTree(np.array(symbols), max(symbols) + 1)
    positions = np.arange(len(symbols) + 1)
    decoded_symbols, ranks = tree.read(positions[:-1])
    assert decoded_symbols.tolist() == symbols
    assert ranks.tolist() == [
        symbols[:i].count(symbol) for i, symbol in enumerate(symbols)
    ]
    first_symbol_ranks = tree.rank(np.full(len(positions), symbols[0]), positions)
    assert first_symbol_ranks.tolist() == [
        symbols[:i].count(symbols[0]) for i in positions
    ]


@settings(deadline=None)
@given(SYMBOLS, st.data())
def test_fm_index_locates_all_occurrences(symbols, data):
    pattern = data.draw(st.lists(st.sampled_from(symbols), min_size=1, max_size=4))
    index = FmIndex(np.array(symbols))
    (start,), (end,) = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [
        i for i in range(len(symbols)) if symbols[i : i + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(start, end))) == expected


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 400])
def test_find_contamination_matches_brute_force(spark, block_bytes):
    rng = random.Random(3)
    passages = [generate_words(rng, length) for length in (1, 2, 12, 13, 14, 30, 60)]
    items = [(7 + i, " ".join(passage)) for i, passage in enumerate(passages)]
    items += [
        (100, items[5][1]),
        (7, "école"),
        (None, "one"),
        (1, None),
        (2, "?!"),
        items[3],
    ]
    docs = list(enumerate(EDGE_CASE_TEXTS))
    for doc_id in range(10, 120):
        passage = rng.choice(passages)[rng.randrange(3) :]
        words = (
            generate_words(rng, rng.randrange(300))
            + passage
            + generate_words(rng, rng.randrange(3))
        )
        docs.append((doc_id, rng.choice([" ", ", ", "\n"]).join(words).title()))
    docs += [docs[20], (None, items[6][1]), (500, "filler " * 400_000 + items[3][1])]

    benchmark_df = create_partitioned_df(spark, items, BENCHMARK_SCHEMA)
    result_df = find_contamination(
        create_partitioned_df(spark, docs), benchmark_df, block_bytes=block_bytes
    )
    assert sort_rows(result_df.drop("spans").collect()) == sort_rows(
        find_contamination_brute_force(docs, items)
    )


def test_matches_do_not_cross_document_boundaries(spark):
    docs_df = create_partitioned_df(spark, [(i, "two one") for i in range(9)]).coalesce(
        1
    )
    result_df = find_contamination(
        docs_df, create_partitioned_df(spark, [(1, "one two")], BENCHMARK_SCHEMA)
    )
    assert result_df.filter("n_hit > 0").isEmpty()


def test_drops_documents_at_five_percent_overlap_and_strips_smaller_overlaps(spark):
    texts = [
        "é " * 38 + "Secret, answer",
        "é " * 39 + "(Secret, answer) end",
        "clean",
        None,
    ]
    rows = [(i, text, -1) for i, text in enumerate(texts)]
    docs_df = create_partitioned_df(
        spark, rows, "doc_id long, text string, n_chars long"
    )
    clean_df = decontaminate(
        docs_df, create_partitioned_df(spark, [(1, "secret answer")], BENCHMARK_SCHEMA)
    )
    assert sorted(map(tuple, clean_df.collect())) == [
        (1, "é " * 39 + "(\n) end", 85),
        *rows[2:],
    ]


def test_handles_conflicting_columns_and_empty_input(spark):
    docs_df = with_conflicting_columns(
        create_partitioned_df(spark, enumerate(EDGE_CASE_TEXTS))
    )
    benchmark_df = create_partitioned_df(spark, [(1, "one")], BENCHMARK_SCHEMA)
    assert_extra_columns_preserved(decontaminate(docs_df, benchmark_df))
    assert_extra_columns_preserved(
        find_contamination(docs_df, benchmark_df),
        ["n_words", "n_hit", "item_ids", "spans"],
    )
    assert decontaminate(docs_df, benchmark_df.limit(0)).count() == len(EDGE_CASE_TEXTS)
    assert decontaminate(docs_df.limit(0), benchmark_df).isEmpty()


def test_job_matches_brute_force(spark, sample):
    sf_dir = sample("sf0.01")
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text").collect()
    reference_rows = find_contamination_brute_force(
        docs, read_table(spark, sf_dir, "benchmark").collect()
    )
    expected = [
        (
            *fields,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            is_contaminated,
        )
        for *fields, item_ids, is_contaminated in reference_rows
    ]
    assert any(row[-1] for row in expected)
    actual = jobs.find_contamination(spark, sf_dir).drop("n_spans").collect()
    assert sort_rows(actual) == sort_rows(expected)
