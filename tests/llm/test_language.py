"""Tests for language identification, including numerical gradient checks and held-out accuracy."""

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    create_partitioned_df,
    with_conflicting_columns,
)
from ticketloom.llm import jobs, language
from ticketloom.llm.recurrent import (
    PADDING,
    Network,
    compute_gradients,
    predict_position_probabilities,
    init_network,
)
from ticketloom.llm.samples import labelled_sample, texts_by_label
from ticketloom.llm.tables import read_table

LABELLED_DOCS_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture
def network():
    return Network(
        *(
            weights.astype(float)
            for weights in init_network(3, 4, np.random.default_rng(0))
        )
    )


@pytest.fixture(scope="module")
def model(spark):
    # Two synthetic languages that share an alphabet and differ only in character order.
    rows = [(n, "abc " * n, "fwd") for n in range(5, 40)]
    rows += [(n, "cba " * n, "rev") for n in (9, 70)]
    return language.fit_languages(
        create_partitioned_df(
            spark, [*rows, (1, "abc", None), (2, "12", "x")], LABELLED_DOCS_SCHEMA
        )
    )


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(1)
    symbols = rng.integers(0, 4, (7, 5))
    labels = rng.integers(0, 3, 5)
    symbols[4:, 0] = PADDING
    _, gradients = compute_gradients(network, symbols, labels)
    for name, weights, gradient in zip(Network._fields, network, gradients):
        step = 1e-6 * rng.normal(size=weights.shape)
        net_plus, net_minus = (
            network._replace(**{name: weights + delta}) for delta in (step, -step)
        )
        loss_diff = (
            compute_gradients(net_plus, symbols, labels)[0]
            - compute_gradients(net_minus, symbols, labels)[0]
        )
        assert loss_diff == pytest.approx(2 * (gradient * step).sum(), rel=1e-5)


def test_prediction_uses_bidirectional_context_and_ignores_padding(network):
    def predict_middle(*symbols):
        return predict_position_probabilities(network, np.array(symbols)[:, None])[1]

    assert np.allclose(
        predict_middle(1, 2, 3), predict_middle(1, 2, 3, PADDING, PADDING)
    )
    assert not np.allclose(predict_middle(1, 2, 3), predict_middle(9, 2, 3))
    assert not np.allclose(predict_middle(1, 2, 3), predict_middle(1, 2, 9))


def test_pools_probabilities_over_entire_text(spark, model):
    texts = ["abc " * 9, "cba " * 9, "abc " * 100_000 + "cba " * 300_000]
    rows = sorted(
        language.identify_languages(
            create_partitioned_df(spark, enumerate(texts)), model
        ).collect()
    )
    assert [row.lang_pred for row in rows] == ["fwd", "rev", "rev"]
    assert rows[2].lang_probabilities == pytest.approx(
        {"fwd": 0.25, "rev": 0.75}, abs=0.02
    )


def test_texts_without_letters_are_undetermined(spark, model):
    docs_df = create_partitioned_df(
        spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]
    ).selectExpr("*", "text AS given")
    rows = language.identify_languages(docs_df, model).collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    for row in rows:
        has_letter = any(char.isalpha() for char in row.given or "")
        assert row.lang_pred in (("fwd", "rev") if has_letter else ("und",))
        assert 0.5 <= row.score <= 1 if has_letter else row.score == 0


def test_handles_empty_and_single_language_training_sets(spark):
    docs_df = create_partitioned_df(spark, [(1, "hello", "en")], LABELLED_DOCS_SCHEMA)
    for train_df, expected in [(docs_df.limit(0), ("und", 0)), (docs_df, ("en", 1))]:
        result_df = language.identify_languages(
            docs_df, language.fit_languages(train_df)
        )
        assert tuple(result_df.select("lang_pred", "score").first()) == expected


def test_handles_conflicting_columns_and_empty_input(spark, model):
    docs_df = with_conflicting_columns(
        create_partitioned_df(spark, enumerate(EDGE_CASE_TEXTS))
    )
    assert_extra_columns_preserved(
        language.identify_languages(docs_df, model), replaced=["score"]
    )
    assert language.identify_languages(docs_df.limit(0), model).isEmpty()


def test_sample_is_bounded_and_keeps_all_rare_label_rows(spark):
    rows = [(i, f"{i:010}", "rare" if i < 5 else "common") for i in range(3000)]
    examples_df = create_partitioned_df(
        spark, rows, "doc_id long, text string, label string"
    )
    sampled_texts = texts_by_label(
        labelled_sample(examples_df, sample_bytes=2000).toArrow()
    )
    assert {label: len(texts) for label, texts in sampled_texts.items()} == {
        "common": 100,
        "rare": 5,
    }
    assert (
        texts_by_label(labelled_sample(examples_df.coalesce(1), 2000).toArrow())
        == sampled_texts
    )


def test_accuracy_on_held_out_documents(spark, sample):
    sf_dir = sample("sf0.01")
    labels_df = (
        read_table(spark, sf_dir, "documents")
        .filter("n_chars > 100")
        .select("doc_id", "lang")
    )
    held_out_df = (
        jobs.identify_languages(spark, sf_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] >= 0.97
