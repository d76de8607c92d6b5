"""Language identification with a byte-level bidirectional recurrent network.

The full text is split into consecutive segments of ``SEGMENT_BYTES``. The network predicts language
probabilities for every byte from its left and right context within the segment.
Document probabilities are the mean over all of its bytes.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.llm.batches import map_texts
from ticketloom.llm.recurrent import (
    PADDING,
    Network,
    predict_position_probabilities,
    init_network,
    train,
)
from ticketloom.llm.rows import pack_rows, unpack_rows
from ticketloom.llm.samples import labelled_sample, texts_by_label
from ticketloom.llm.words import run_offsets, run_indices

UNDETERMINED = "und"
SEGMENT_BYTES = 64

_LETTER = r"\p{L}"
_RESULT_SCHEMA = (
    "lang_pred string, score double, lang_probabilities map<string, double>"
)

# Segments per batch, chosen so that one step's arrays fit in the CPU cache.
_INFERENCE_BATCH_SIZE = 1024
_TRAINING_BATCH_SIZE = 96
_INITIAL_LEARNING_RATE = 0.04


class LanguageModel(NamedTuple):
    """A trained language classifier: its language labels and network."""

    languages: tuple[str, ...]
    network: Network


def fit_languages(
    docs: DataFrame,
    sample_bytes: int = 8_000_000,
    hidden_size: int = 16,
    steps_per_language: int = 40,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, skipping rows with no label or no letters.

    Args:
        sample_bytes: the maximum size of the training sample, split equally among the languages.
        hidden_size: the hidden units per direction. Raise it when there are dozens of languages.
    """
    examples_df = docs.selectExpr("doc_id", "text", "lang AS label")
    valid_df = examples_df.filter(F.col("text").rlike(_LETTER))
    texts_by_language = texts_by_label(
        labelled_sample(valid_df, sample_bytes).toArrow()
    )
    rng = np.random.default_rng(seed)
    network = init_network(len(texts_by_language), hidden_size, rng)
    if len(texts_by_language) > 1:
        learning_rates = np.linspace(
            _INITIAL_LEARNING_RATE,
            0,
            steps_per_language * len(texts_by_language),
            endpoint=False,
        )
        train(
            network,
            _generate_training_batches(list(texts_by_language.values()), rng),
            learning_rates.tolist(),
        )
    return LanguageModel(tuple(texts_by_language), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace ``text`` with ``lang_pred``, its probability ``score``, and ``lang_probabilities``.

    Each row is classified from its text alone, regardless of its id. A text that is null or has no
    letters gets ``und`` with score 0, as does every text if the model has no languages. Ties are
    broken alphabetically. The results overwrite columns of the same name.
    """

    def predict_batch(texts: list[bytes]) -> tuple[list, list, list]:
        mean_probs = (
            _predict_mean_probabilities(model.network, texts).tolist()
            if model.languages
            else [[]] * len(texts)
        )
        lang_probs = [
            dict(zip(model.languages, probs)) if any(probs) else {}
            for probs in mean_probs
        ]
        predictions = [
            max(probs, key=probs.get, default=UNDETERMINED) for probs in lang_probs
        ]
        return (
            predictions,
            [max(probs.values(), default=0.0) for probs in lang_probs],
            lang_probs,
        )

    masked_df = docs.withColumn(
        "text", F.when(F.col("text").rlike(_LETTER), F.col("text"))
    )
    result_df = map_texts(pack_rows(masked_df), predict_batch, _RESULT_SCHEMA)
    return unpack_rows(result_df, *result_df.columns[1:])


def _predict_mean_probabilities(network: Network, texts: Sequence[bytes]) -> np.ndarray:
    """Return mean probabilities with shape ``(texts, languages)``; empty texts get zeros."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    bounds = run_offsets([len(text) for text in texts])
    text_indices, segment_indices = run_indices(-(-np.diff(bounds) // SEGMENT_BYTES))
    starts = bounds[text_indices] + segment_indices * SEGMENT_BYTES
    ends = bounds[text_indices + 1]

    sums = np.zeros((len(texts), network.outputs.shape[1]))
    for batch_start in range(0, len(starts), _INFERENCE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _INFERENCE_BATCH_SIZE)
        symbols = _extract_segments(data, starts[batch], ends[batch])
        probabilities = predict_position_probabilities(network, symbols)
        probabilities *= (symbols != PADDING)[:, None, :]
        np.add.at(sums, text_indices[batch], probabilities.sum(axis=0).T.astype(float))
    return sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-9)


def _extract_segments(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    positions = np.arange(SEGMENT_BYTES)[:, None] + starts
    return np.where(
        positions < ends, data.take(positions, mode="clip").astype(np.intp), PADDING
    )


def _generate_training_batches(
    texts_by_language: Sequence[Sequence[bytes]], rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of randomly sampled segments indefinitely, balanced across languages."""
    texts = [text for lang_texts in texts_by_language for text in lang_texts]
    data = np.frombuffer(b"".join(texts), np.uint8)
    bounds = run_offsets([len(text) for text in texts])
    language_bounds = bounds[
        run_offsets([len(lang_texts) for lang_texts in texts_by_language])
    ]
    while True:
        labels = np.resize(
            rng.permutation(len(texts_by_language)), _TRAINING_BATCH_SIZE
        )
        starts = rng.integers(language_bounds[labels], language_bounds[labels + 1])
        yield _extract_segments(
            data, starts, bounds[np.searchsorted(bounds, starts, "right")]
        ), labels
