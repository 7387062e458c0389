"""A toxicity classifier that applies a linear softmax layer to the mean of a text's subword embeddings.

Each word is represented by hashes of itself and its character n-grams, so an unseen misspelling still shares most
of its embeddings with the original word. The embeddings and softmax layer are trained jointly on a bounded sample.
Scoring is map-only and needs no shuffle.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from quantloom.llm import batches
from quantloom.llm.examples import SampleLimits, sigmoid, collect_training_sample


@dataclass(frozen=True)
class SubwordSettings:
    """Hyperparameters of the subword classifier.

    Each bag is padded with ``padding`` zero vectors, so that one unusual word cannot dominate a very short text.
    Training makes ``epochs`` passes over the sample, or more if needed to reach ``min_steps``.
    """

    buckets: int = 1 << 19
    dimensions: int = 4
    gram_lengths: tuple[int, ...] = (3, 4, 5, 6)
    padding: int = 1000
    epochs: int = 3
    min_steps: int = 200
    step_bytes: int = 1 << 19
    learning_rate: float = 2.5
    full_evidence: float = 40.0
    seed: int = 0
    sample: SampleLimits = SampleLimits()


class SubwordBags:
    """Bag-of-subwords features for a batch of texts, as a linear map from per-bucket values to per-text means."""

    def __init__(self, texts: pa.Array, settings: SubwordSettings):
        words = pc.utf8_split_whitespace(pc.utf8_lower(texts))
        encoded = pc.dictionary_encode(
            pc.ascii_trim(words.flatten(), string.punctuation)
        )
        self.bucket_count = settings.buckets
        self.words = encoded.indices.to_numpy()
        self.words_per_text = batches.list_sizes(words)
        self.buckets, self.buckets_per_word = _hash_subwords(
            encoded.dictionary, settings
        )
        self.sizes = (
            batches.list_sums(self.buckets_per_word[self.words], self.words_per_text)
            + settings.padding
        )

    def means(self, bucket_values: np.ndarray) -> np.ndarray:
        word_sums = batches.list_sums(
            bucket_values[self.buckets], self.buckets_per_word
        )
        return (
            batches.list_sums(word_sums[self.words], self.words_per_text) / self.sizes
        )

    def spread(self, text_gradients: np.ndarray) -> np.ndarray:
        """Backpropagate per-text gradients to the buckets by applying the transpose of :meth:`means`."""
        return self._to_buckets(
            self.words, np.repeat(text_gradients / self.sizes, self.words_per_text)
        )

    def occurrences(self, labels: np.ndarray) -> np.ndarray:
        """Count each bucket's occurrences for labels 0 and 1, counting a word once per text."""
        shape = len(labels), len(self.buckets_per_word)
        pair_keys = np.unique(
            np.ravel_multi_index(
                (batches.parent_indices(self.words_per_text), self.words), shape
            )
        )
        text_indices, word_ids = np.unravel_index(pair_keys, shape)
        return np.stack(
            [
                self._to_buckets(word_ids, labels[text_indices] == label)
                for label in (0, 1)
            ]
        )

    def _to_buckets(self, word_ids: np.ndarray, weights: np.ndarray) -> np.ndarray:
        word_sums = np.bincount(word_ids, weights, len(self.buckets_per_word))
        return np.bincount(
            self.buckets, np.repeat(word_sums, self.buckets_per_word), self.bucket_count
        )


@dataclass(frozen=True)
class ToxicityModel:
    settings: SubwordSettings
    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability of label 1, without truncating the text. Null or empty text counts as one empty word.

        The score depends only on the text, so duplicate rows get the same score, other columns are unaffected, and
        empty input produces empty output.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                self.predict(SubwordBags(texts, self.settings)), pa.float64()
            )

        return batches.map_texts(score_batch, "double", text)

    def predict(self, bags: SubwordBags) -> np.ndarray:
        """Return the probability of label 1 for each bag.

        A two-class softmax needs only the logit difference, which is linear and can be computed before mean pooling.
        """
        logit_diff = (
            bags.means((self.weights[1] - self.weights[0]) @ self.embeddings)
            + self.biases[1]
            - self.biases[0]
        )
        return sigmoid(logit_diff)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    settings: SubwordSettings = SubwordSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit a model on the ``docs`` labelled 0 or 1, capped by ``settings.sample``. With no examples, scores are 0.5."""
    return train(
        *collect_training_sample(
            docs, labels, label_col, settings.sample, id_col, text_col
        ),
        settings,
    )


def train(
    texts: pa.Array, labels: np.ndarray, settings: SubwordSettings = SubwordSettings()
) -> ToxicityModel:
    """Minimise cross-entropy with AdaGrad, updating the embeddings and softmax layer jointly at each step."""
    model = ToxicityModel(
        settings,
        np.zeros((settings.dimensions, settings.buckets), np.float32),
        np.random.default_rng(settings.seed).standard_normal(
            (2, settings.dimensions), np.float32
        ),
        np.zeros(2, np.float32),
    )
    if not len(labels):
        return model

    row_slices = batches.runs(pc.binary_length(texts).to_numpy(), settings.step_bytes)
    minibatches = [
        (SubwordBags(texts[row_slice], settings), labels[row_slice])
        for row_slice in row_slices
    ]
    parameters = (model.embeddings, model.weights, model.biases)
    lr_scales = (_learning_rate_scales(minibatches, settings), 1, 1)
    accumulators = [np.zeros_like(param) for param in parameters]
    class_signs = np.array([-1, 1], np.float32)
    for bags, targets in islice(
        cycle(minibatches), max(settings.epochs * len(minibatches), settings.min_steps)
    ):
        errors = (model.predict(bags) - targets) * len(minibatches) / len(labels)
        bucket_gradients = bags.spread(errors).astype(np.float32)
        gradients = (
            np.outer(class_signs @ model.weights, bucket_gradients),
            np.outer(class_signs, model.embeddings @ bucket_gradients),
            class_signs * errors.sum(),
        )
        for param, lr_scale, gradient, accumulator in zip(
            parameters, lr_scales, gradients, accumulators
        ):
            accumulator += gradient * gradient
            param -= (
                settings.learning_rate
                * lr_scale
                * gradient
                / (np.sqrt(accumulator) + 1e-4)
            )
    return model


def _learning_rate_scales(
    minibatches: list[tuple[SubwordBags, np.ndarray]], settings: SubwordSettings
) -> np.ndarray:
    """Return a learning rate multiplier in [0, 1] per embedding, based on a G-test of subword-label association.

    Toxicity depends on only a few words, so a uniform learning rate would overfit to each example's rare words.
    """
    observed = sum(bags.occurrences(targets) for bags, targets in minibatches) + 1e-9
    expected = np.outer(observed.sum(axis=1) / observed.sum(), observed.sum(axis=0))
    g_statistic = 2 * (observed * np.log(observed / expected)).sum(axis=0)
    return np.minimum(g_statistic / settings.full_evidence, 1).astype(np.float32) ** 4


def _hash_subwords(
    words: pa.Array, settings: SubwordSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each ``<word>`` and its n-grams. Return the flattened bucket IDs in word order and the count per word."""
    delimited = pc.binary_join_element_wise("<", words.cast(pa.string()), ">", "")
    data, _ = batches.string_bytes(delimited)
    byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    lengths = pc.utf8_length(delimited).to_numpy()
    word_indices = batches.parent_indices(lengths)
    word_offsets = batches.offsets(lengths)

    starts, word_ends = np.arange(len(word_indices)), word_offsets[word_indices + 1]
    full_word_ends = np.where(
        starts == word_offsets[word_indices], word_ends, word_ends + 1
    )
    ends = np.column_stack(
        [full_word_ends, *(starts + length for length in settings.gram_lengths)]
    )
    starts, span_types = np.nonzero(ends <= word_ends[:, None])
    hashes = batches.span_hashes(
        data, byte_offsets[starts], byte_offsets[ends[starts, span_types]]
    )
    return (hashes % settings.buckets).astype(np.int32), np.bincount(
        word_indices[starts], minlength=len(words)
    )
