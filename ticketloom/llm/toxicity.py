"""Toxicity classification by compression distance.

One zstandard dictionary is trained on toxic text and another on non-toxic text. A window of words
is flagged if the toxic dictionary compresses it to fewer bytes than the non-toxic one, by a
calibrated margin. Single-word windows detect insults, and multi-word windows detect toxic phrases.
A logistic regression converts a text's flag counts and length into a probability.

Labels apply to whole documents, and most of a toxic document is non-toxic. The toxic dictionary is
therefore trained on the windows of toxic documents that contain a stem associated with toxicity.
The non-toxic dictionary is trained mostly on hard negatives: non-toxic windows that the toxic
dictionary compresses well.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ticketloom.functions.expressions import aliased_columns
from ticketloom.llm.batches import map_texts
from ticketloom.llm.compression import (
    Windows,
    compressed_lengths,
    split_into_windows,
    uncompressed_lengths,
    train_dictionary,
)
from ticketloom.llm.rows import pack_rows, unpack_rows
from ticketloom.llm.samples import labelled_sample, texts_by_label
from ticketloom.llm.steps import stored
from ticketloom.llm.words import NON_ALPHANUMERIC, TokenizedTexts, split_words

THRESHOLD = 0.3
WINDOW_WORDS = (1, 8)

_FOLDS = 4
_MARGINS = np.arange(1, 16) / 20

# A stem indicates toxicity if it is this many times as frequent in toxic documents as in others.
_STEM_BYTES = (4, 5, 6, 8, 32)
_TYPICAL_RATIO = 12

# A non-toxic window is a hard negative if the toxic dictionary compresses it below this ratio. The
# non-toxic dictionary is trained on all hard negatives, plus up to this many other windows.
_CLOSE_CALL, _PLAIN_EXAMPLES = 0.8, 2000

# Windows are deduplicated per batch, so large batches avoid most single-word compression work.
_BATCH_BYTES = 4 * 1024 * 1024

_WINDOW_CLASSIFIER_TYPE = pa.struct(
    {
        "width": pa.int32(),
        "toxic": pa.binary(),
        "ordinary": pa.binary(),
        "margin": pa.float64(),
    }
)
_MODEL_SCHEMA = pa.schema(
    {"comparisons": pa.list_(_WINDOW_CLASSIFIER_TYPE), "curve": pa.list_(pa.float64())}
)


class WindowClassifier(NamedTuple):
    """A compression-based classifier for windows of one width.

    Attributes:
        toxic, ordinary: the dictionaries trained on toxic and non-toxic text.
        margin: the fraction of bytes that the toxic dictionary must save to flag a window.
    """

    width: int
    toxic: bytes
    ordinary: bytes
    margin: float = 0.0

    def savings(self, windows: pa.Array) -> np.ndarray:
        """Return each window's relative saving from the toxic over the non-toxic dictionary."""
        non_toxic_lengths = compressed_lengths(windows, self.ordinary)
        return 1 - compressed_lengths(windows, self.toxic) / non_toxic_lengths


class ToxicityModel(NamedTuple):
    """The window classifiers and the logistic regression that combines them.

    Attributes:
        comparisons: one classifier per window width.
        curve: the intercept, then the coefficients for text length and for each classifier.
    """

    comparisons: tuple[WindowClassifier, ...]
    curve: tuple[float, ...]


class _TrainingSet(NamedTuple):
    """Masks for the toxic and non-toxic training texts, and for words that indicate toxicity."""

    toxic: np.ndarray
    ordinary: np.ndarray
    typical: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 2400,
    sample_bytes: int = 8_000_000,
    widths: Sequence[int] = WINDOW_WORDS,
) -> ToxicityModel:
    """Fit a model on the ``docs`` whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Margins and regression coefficients are calibrated on out-of-fold predictions. A document with
    conflicting labels is treated as toxic. If either class is missing, the returned model scores
    every text 0.

    Args:
        sample_rows: the maximum number of labels to sample, with a third reserved for toxic ones.
        sample_bytes: the size limit for the sampled texts, which are never truncated.
    """
    doc_labels = stored(
        labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(*aliased_columns(label="max(int(toxic))"))
    )
    non_toxic, toxic = (
        doc_labels.where(F.col("label") == label)
        .orderBy(F.hash("doc_id"), "doc_id")
        .limit(max_rows)
        for label, max_rows in enumerate(
            [sample_rows - sample_rows // 3, sample_rows // 3]
        )
    )
    sampled_docs = docs.select("doc_id", "text").join(
        F.broadcast(non_toxic.union(toxic)), "doc_id"
    )
    (toxic_prior,) = doc_labels.agg(F.avg("label")).first()

    def fit(sample: pa.Table) -> pa.Table:
        texts = texts_by_label(sample)
        models = (
            [_fit_model(texts["0"], texts["1"], toxic_prior, widths)]
            if len(texts) == 2
            else []
        )
        return pa.Table.from_struct_array(pa.array(models, pa.struct(_MODEL_SCHEMA)))

    # Fit on an executor, which has more spare memory than the driver.
    sample = labelled_sample(stored(sampled_docs), sample_bytes)
    model_rows = (
        sample.groupBy().applyInArrow(fit, from_arrow_schema(_MODEL_SCHEMA)).collect()
    )
    classifiers, coefficients = model_rows[0] if model_rows else ([], [-np.inf, 0.0])
    return ToxicityModel(
        tuple(WindowClassifier(*row) for row in classifiers), tuple(coefficients)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Replace ``text`` with ``score``, ``predicted`` and ``n_flagged``.

    ``predicted`` is 1 if the score is at least ``threshold``. Each row is scored independently on
    its full text alone, regardless of its id. A null or empty text scores like a short one with no
    flagged windows. The output columns overwrite existing columns of the same name.
    """
    return unpack_rows(
        _score_documents(docs, model, threshold, False),
        "score",
        "predicted",
        "n_flagged",
    )


def remove_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
    return unpack_rows(
        _score_documents(docs, model, threshold, True).where("predicted = 0")
    )


def _score_documents(
    docs: DataFrame, model: ToxicityModel, threshold: float, keep_text: bool
) -> DataFrame:
    def score_batch(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        words = _words(texts)
        flag_counts = np.zeros((len(model.comparisons), len(texts)), np.int64)
        for row, classifier in zip(flag_counts, model.comparisons):
            windows = split_into_windows(words, classifier.width)
            flagged = classifier.savings(windows.distinct) >= classifier.margin
            row += np.bincount(
                windows.texts[flagged[windows.ids]], minlength=len(texts)
            )
        return _logistic(
            _build_features(words, flag_counts) @ model.curve
        ), flag_counts.sum(axis=0)

    schema = "score double, n_flagged long"
    scored = map_texts(
        pack_rows(docs),
        score_batch,
        schema,
        keep_text=keep_text,
        batch_bytes=_BATCH_BYTES,
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _words(texts: Sequence[bytes]) -> TokenizedTexts:
    lowercased = [text.decode(errors="replace").lower().encode() for text in texts]
    return split_words(lowercased, NON_ALPHANUMERIC, lower=False)


def _build_features(
    words: TokenizedTexts, flag_counts: Sequence[np.ndarray]
) -> np.ndarray:
    """Build the feature matrix: an intercept, log1p(word count / 100) and log1p(flag counts)."""
    return np.column_stack(
        [np.ones(len(words.counts)), *np.log1p([words.counts / 100, *flag_counts])]
    )


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_model(
    non_toxic: list[bytes],
    toxic: list[bytes],
    toxic_prior: float,
    widths: Sequence[int],
) -> ToxicityModel:
    # Very short texts are rare in samples. Add empty negatives so they are not scored as toxic.
    non_toxic = non_toxic + [b""] * (len(non_toxic) // 10)
    words = _words(non_toxic + toxic)
    text_ids = np.arange(len(words.counts))
    is_toxic = text_ids >= len(non_toxic)
    occurrences = _first_context_occurrences(words)
    # The last training set includes every fold.
    train_masks = [text_ids % _FOLDS != fold for fold in range(_FOLDS + 1)]
    train_sets = [
        _build_training_set(words, occurrences, mask & is_toxic, mask & ~is_toxic)
        for mask in train_masks
    ]
    classifiers, flag_counts = zip(
        *(_calibrate_classifier(words, train_sets, width) for width in widths)
    )

    # Reweight the classes, because toxic texts are oversampled relative to the corpus.
    weights = np.where(
        is_toxic, toxic_prior / len(toxic), (1 - toxic_prior) / len(non_toxic)
    )
    _, coefficients = _fit_logistic_regression(
        _build_features(words, flag_counts), is_toxic, weights * len(text_ids)
    )
    return ToxicityModel(classifiers, tuple(coefficients.tolist()))


def _first_context_occurrences(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (text id, middle word id) pairs for the first occurrence of each trigram.

    This counts duplicates, near-duplicates, shared passages and a text's repeated words only once.
    """
    word_ids = words.ids.astype(np.int64)
    base = len(words.vocabulary) + 1
    trigram_keys = (np.roll(word_ids, 1) * base + word_ids) * base + np.roll(
        word_ids, -1
    )
    _, first_indices = np.unique(trigram_keys, return_index=True)
    text_ids = np.searchsorted(words.bounds, first_indices, "right") - 1
    return np.divmod(
        pc.unique(text_ids * base + word_ids[first_indices]).to_numpy(), base
    )


def _build_training_set(
    words: TokenizedTexts,
    occurrences: tuple[np.ndarray, np.ndarray],
    toxic: np.ndarray,
    non_toxic: np.ndarray,
) -> _TrainingSet:
    text_ids, word_ids = occurrences
    is_toxic_word = np.zeros(len(words.vocabulary), np.bool_)
    word_counts = [
        np.bincount(word_ids[mask[text_ids]], minlength=len(is_toxic_word))
        for mask in (non_toxic, toxic)
    ]
    for length in _STEM_BYTES:
        stems = (
            pc.binary_slice(words.vocabulary, 0, length)
            .dictionary_encode()
            .indices.to_numpy()
        )
        counts = np.array(
            [np.bincount(stems, class_counts) for class_counts in word_counts]
        )
        totals = counts.sum(axis=0)
        expected = totals * (counts.sum(axis=1, keepdims=True) + 1) / (totals.sum() + 2)
        lift = np.maximum(counts, 1e-9) / np.maximum(expected, 1e-9)
        # Correct for multiple testing by the number of stems that are at least as frequent.
        num_tests = len(totals) - np.searchsorted(np.sort(totals), totals)
        significant = (counts * np.log(lift)).sum(axis=0) >= np.log(num_tests)
        is_toxic_word |= (significant & (lift[1] > _TYPICAL_RATIO * lift[0]))[stems]
    return _TrainingSet(toxic, non_toxic, is_toxic_word)


def _calibrate_classifier(
    words: TokenizedTexts, train_sets: list[_TrainingSet], width: int
) -> tuple[WindowClassifier, np.ndarray]:
    """Return the calibrated classifier for one width and each text's out-of-fold flag count."""
    windows = split_into_windows(words, width)
    savings = np.zeros(len(windows.ids))
    for train_set in train_sets[:-1]:
        held_out = ~(train_set.toxic | train_set.ordinary)[windows.texts]
        unique_ids, inverse = np.unique(windows.ids[held_out], return_inverse=True)
        classifier = _train_window_classifier(words, windows, train_set, width)
        savings[held_out] = classifier.savings(windows.distinct.take(unique_ids))[
            inverse
        ]

    def evaluate_margin(margin: float) -> tuple[float, float, np.ndarray]:
        flag_counts = np.bincount(
            windows.texts[savings >= margin], minlength=len(words.counts)
        )
        loss, _ = _fit_logistic_regression(
            _build_features(words, [flag_counts]),
            train_sets[-1].toxic,
            np.ones(len(flag_counts)),
        )
        return loss, margin, flag_counts

    _, margin, flag_counts = min(map(evaluate_margin, _MARGINS.tolist()))
    return (
        _train_window_classifier(words, windows, train_sets[-1], width)._replace(
            margin=margin
        ),
        flag_counts,
    )


def _train_window_classifier(
    words: TokenizedTexts, windows: Windows, train_set: _TrainingSet, width: int
) -> WindowClassifier:
    has_toxic_word = windows.holding(train_set.typical[words.ids])
    positive_ids = windows.ids[
        train_set.toxic[windows.texts] & (has_toxic_word | ~has_toxic_word.any())
    ]
    toxic_dict = train_dictionary(windows.distinct.take(positive_ids))

    negative_ids = windows.ids[train_set.ordinary[windows.texts] & ~has_toxic_word]
    unique_ids, inverse = np.unique(negative_ids, return_inverse=True)
    candidates = windows.distinct.take(unique_ids)
    selected = (
        compressed_lengths(candidates, toxic_dict)
        < _CLOSE_CALL * uncompressed_lengths(candidates)
    )[inverse]
    selected[:: len(selected) // _PLAIN_EXAMPLES + 1] = True
    return WindowClassifier(
        width,
        toxic_dict,
        train_dictionary(windows.distinct.take(negative_ids[selected])),
    )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple:
    """Fit an L2-regularised logistic regression by Newton's method; return (loss, coefficients)."""
    coefficients = np.zeros(features.shape[1])
    penalty = 0.1
    for _ in range(20):
        probabilities = _logistic(features @ coefficients)
        gradient = (
            features.T @ (weights * (probabilities - labels)) + penalty * coefficients
        )
        hessian = (
            features.T * (weights * probabilities * (1 - probabilities))
        ) @ features
        coefficients -= np.linalg.solve(
            hessian + penalty * np.eye(len(coefficients)), gradient
        )
    logits = features @ coefficients
    return (
        float(weights @ np.logaddexp(0, np.where(labels, -logits, logits))),
        coefficients,
    )
