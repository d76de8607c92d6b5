"""Test the toxicity classifier on held-out data and with minimal or empty training sets."""

import random
import re

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    create_partitioned_df,
    generate_words,
    with_conflicting_columns,
)
from ticketloom.llm import jobs
from ticketloom.llm.compression import split_into_windows
from ticketloom.llm.tables import read_table
from ticketloom.llm.toxicity import fit_toxicity, remove_toxic, score_toxicity
from ticketloom.llm.words import WHITESPACE, split_words

LABELS_SCHEMA = "doc_id long, toxic int"

# Made-up words that are the only toxic terms in the synthetic corpus.
TOXIC_WORDS = ("grobnak", "zulp", "quarnish")


def text(rng, num_toxic_words, words=120):
    tokens = generate_words(rng, words) + rng.choices(TOXIC_WORDS, k=num_toxic_words)
    return " ".join(rng.sample(tokens, len(tokens)))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(6)
    labels = [(n, int(n % 6 == 0)) for n in range(300)]
    docs = [(n, text(rng, toxic * rng.randint(2, 5), 30 + n)) for n, toxic in labels]
    edge_case_labels = [(None, 1), (1, None), (2, 7), (0, 0), (6, 1), (999, 1)]
    return fit_toxicity(
        create_partitioned_df(spark, docs),
        create_partitioned_df(spark, labels + edge_case_labels, LABELS_SCHEMA),
    )


@pytest.mark.parametrize(
    ("width", "phrase_words"), [(1, 1), (2, 2), (5, 4), (8, 4), (8, 5)]
)
def test_every_ngram_is_fully_contained_in_a_window(width, phrase_words):
    texts = [
        [b"t%dw%d" % (length, i) for i in range(length)] for length in (*range(27), 0)
    ]
    windows = split_into_windows(
        split_words([b" ".join(tokens) for tokens in texts], WHITESPACE), width
    )
    window_words = [
        re.findall(rb"\w+", window)
        for window in windows.distinct.take(windows.ids).to_pylist()
    ]

    def extract_ngrams(sequences):
        return {
            (*sequence[i : i + phrase_words],)
            for sequence in sequences
            for i in range(len(sequence))
        }

    assert extract_ngrams(texts) <= extract_ngrams(window_words)
    for text_index, words in zip(windows.texts, window_words):
        assert 0 < len(words) <= width and set(words) <= set(texts[text_index])


def test_word_counts_in_every_window_containing_it():
    windows = split_into_windows(split_words([b"w " * 14, b"", b"w w"], WHITESPACE), 8)
    assert windows.first_words.tolist() == [0, 4, 8, 14]
    assert windows.holding(np.arange(16) == 6).tolist() == [True, True, False, False]
    assert windows.holding(np.arange(16) == 14).tolist() == [False, False, False, True]


def test_classifies_unseen_texts_case_insensitively(spark, model):
    rng = random.Random(7)
    docs_df = create_partitioned_df(
        spark, [(n, text(rng, 3 * (n % 2)).upper()) for n in range(100)]
    )
    assert sorted(row.doc_id for row in remove_toxic(docs_df, model).collect()) == [
        *range(0, 100, 2)
    ]


def test_detects_toxicity_at_end_of_long_text_and_in_inflected_words(spark, model):
    rng = random.Random(8)
    long_text = text(rng, 0, words=200_000)
    docs_df = create_partitioned_df(
        spark,
        [
            (1, long_text),
            (2, f"{long_text} {text(rng, 40)}"),
            (3, "grobnaks quarnishly"),
        ],
    )
    clean_row, toxic_row, inflected_row = sorted(
        score_toxicity(docs_df, model).collect()
    )
    assert (
        toxic_row.n_flagged >= clean_row.n_flagged + 40
        and toxic_row.score > clean_row.score
    )
    assert (clean_row.predicted, inflected_row.predicted) == (0, 1)


def test_handles_edge_cases_conflicting_columns_and_empty_input(spark, model):
    docs_df = with_conflicting_columns(
        create_partitioned_df(
            spark, [(None, doc_text) for doc_text in EDGE_CASE_TEXTS * 2]
        )
    )
    scored_df = score_toxicity(docs_df, model)
    filtered_df = remove_toxic(docs_df, model)
    assert all(0 <= row.score < 0.3 for row in scored_df.collect())
    assert_extra_columns_preserved(scored_df, replaced=["score", "predicted"])
    assert (filtered_df.columns, filtered_df.count()) == (
        docs_df.columns,
        2 * len(EDGE_CASE_TEXTS),
    )
    assert_extra_columns_preserved(filtered_df)
    assert score_toxicity(docs_df.limit(0), model).isEmpty()


@pytest.mark.parametrize(
    "examples",
    [
        [],
        [("fine", 0)],
        [("zulp", 1)],
        [("fine", 0), ("zulp", 1)],
        [("...", 0), ("!", 1)],
    ],
)
def test_scores_are_valid_with_minimal_training_data(spark, examples):
    rows = [(n, *example) for n, example in enumerate(examples)]
    train_df = create_partitioned_df(spark, rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(train_df, train_df.drop("text"))
    scored_rows = score_toxicity(
        create_partitioned_df(spark, enumerate(EDGE_CASE_TEXTS)), model
    ).collect()
    assert all(0 <= row.score <= (len(examples) > 1) for row in scored_rows)


def test_precision_and_recall_on_held_out_documents(spark, sample):
    source_dir = sample("sf0.1")
    scored_df = jobs.score_toxicity(spark, source_dir).join(
        read_table(spark, source_dir, "labels"), "doc_id"
    )
    true_positives, predicted_positives, actual_positives = (
        scored_df.filter("held_out")
        .selectExpr("sum(predicted * toxic)", "sum(predicted)", "sum(toxic)")
        .first()
    )
    assert (
        true_positives / actual_positives >= 0.9
        and true_positives / predicted_positives >= 0.9
    )
