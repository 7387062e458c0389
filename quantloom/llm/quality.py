"""Text quality classifier: a support vector machine over Naive Bayes features (NBSVM).

Each text is represented by its sets of word n-grams and word *shape* n-grams. Shapes capture all-caps text,
navigation menus and repeated words, even for out-of-vocabulary words. Each binary feature is scaled by its log-count
ratio between the two classes, and a linear model with hinge loss is fitted by dual coordinate descent. Out-of-fold
margins from cross-validation are then used to calibrate probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from quantloom.llm import batches
from quantloom.llm.examples import SampleLimits, sigmoid, collect_training_sample

# A word's shape is the subset of these patterns that it matches.
_SHAPE_PATTERNS = (r"\p{Ll}", r"\p{Lu}", r"\p{N}", r"[.,]$", r"[^\p{L}\p{M}\p{N}.,]")


@dataclass(frozen=True)
class SvmSettings:
    hash_bits: int = 20
    word_grams: int = 2
    shape_grams: int = 3
    smoothing: float = 1.0
    penalty: float = 1.0
    tolerance: float = 0.05
    max_epochs: int = 50
    calibration_folds: int = 3
    seed: int = 0
    sample: SampleLimits = SampleLimits(rows=2000, text_bytes=8 << 20)


@dataclass(frozen=True)
class QualityModel:
    settings: SvmSettings
    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    intercept: float = 0.0

    def score(self, text: Column) -> Column:
        """Return the probability of label 1, without truncating the text. Null or empty text is one empty token.

        The score depends only on the text, so duplicate rows get the same score, other columns are unaffected, and
        empty input gives empty output.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(
                    self.slope
                    * self.margins(*extract_ngram_features(texts, self.settings))
                    + self.intercept
                )
            )

        return batches.map_texts(score_batch, "double", text)

    def margins(self, features: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return (
            batches.list_sums(
                _normalize_features(features, sizes, self.ratios)
                * self.weights[features],
                sizes,
            )
            + self.bias
        )


def fit_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_col: str = "quality",
    settings: SvmSettings = SvmSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Fit the classifier on documents labelled 0 or 1, sampled up to the limits in ``settings.sample``.

    If either class is missing, the model predicts the smoothed prior of label 1, which is 0.5 with no examples.
    """
    return train(
        *collect_training_sample(
            docs_df, labels_df, label_col, settings.sample, id_col, text_col
        ),
        settings,
    )


def train(
    texts: pa.Array, labels: np.ndarray, settings: SvmSettings = SvmSettings()
) -> QualityModel:
    if len(np.unique(labels)) < 2:
        zeros = np.zeros(1 << settings.hash_bits, np.float32)
        return QualityModel(
            settings,
            zeros,
            zeros,
            np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)),
        )

    feature_batches = [
        extract_ngram_features(batch, settings)
        for batch in batches.iter_text_slices(texts)
    ]
    features, sizes = map(np.concatenate, zip(*feature_batches))
    folds = np.empty(len(labels), int)
    out_of_fold_margins = np.zeros(len(labels))
    folds[np.argsort(labels, kind="stable")] = (
        np.arange(len(labels)) % settings.calibration_folds
    )
    for fold in range(settings.calibration_folds):
        is_held_out = folds == fold
        is_held_out_feature = np.repeat(folds == fold, sizes)
        fold_model = _fit_svm(
            features[~is_held_out_feature],
            sizes[~is_held_out],
            labels[~is_held_out],
            settings,
        )
        out_of_fold_margins[is_held_out] = fold_model.margins(
            features[is_held_out_feature], sizes[is_held_out]
        )

    slope, intercept = _fit_platt_scaling(out_of_fold_margins, labels)
    return replace(
        _fit_svm(features, sizes, labels, settings), slope=slope, intercept=intercept
    )


def extract_ngram_features(
    texts: pa.Array, settings: SvmSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct hashed n-grams, concatenated into one array, and the feature count per text."""
    words = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(texts))
    encoded = pc.dictionary_encode(words.flatten())
    codes = encoded.indices.to_numpy()
    text_indices = batches.parent_indices(batches.list_sizes(words))

    data, offsets = batches.string_bytes(
        pc.binary_join_element_wise(encoded.dictionary.cast(pa.string()), "", " ")
    )
    word_hashes = batches.span_hashes(data, offsets[:-1], offsets[1:])[codes]
    shape_flags = [
        np.asarray(pc.match_substring_regex(encoded.dictionary, pattern))
        for pattern in _SHAPE_PATTERNS
    ]
    shapes = np.packbits(shape_flags, axis=0)[0].astype(np.uint64)[codes]
    shapes[1:] |= (codes[1:] == codes[:-1]) & (text_indices[1:] == text_indices[:-1])

    keys = []
    text_keys = text_indices.astype(np.uint64) << settings.hash_bits
    for tokens, max_n in (
        (word_hashes, settings.word_grams),
        (shapes, settings.shape_grams),
    ):
        ngram_hashes = np.ones(len(tokens) + 1, np.uint64)
        for shift in range(max_n):
            ngram_hashes = batches.mix_hashes(
                batches.mix_hashes(ngram_hashes[:-1]) + tokens[shift:]
            )
            within_text = text_indices[shift:] == text_indices[: len(ngram_hashes)]
            keys.append(
                (text_keys[shift:] | ngram_hashes >> (64 - settings.hash_bits))[
                    within_text
                ]
            )

    keys = np.sort(np.concatenate(keys).view(np.int64))
    keys = keys[np.diff(keys, prepend=-1) != 0]
    starts = np.searchsorted(keys, np.arange(len(texts) + 1) << settings.hash_bits)
    return (keys & ((1 << settings.hash_bits) - 1)).astype(np.int32), np.diff(starts)


def _fit_svm(
    features: np.ndarray, sizes: np.ndarray, labels: np.ndarray, settings: SvmSettings
) -> QualityModel:
    """Fit a linear SVM by dual coordinate descent, updating the weights after solving for each dual variable."""
    negative_counts, positive_counts = (
        np.bincount(
            features[np.repeat(labels == label, sizes)],
            minlength=1 << settings.hash_bits,
        )
        + settings.smoothing
        for label in (0, 1)
    )
    ratios = np.log(
        positive_counts
        / positive_counts.sum()
        / (negative_counts / negative_counts.sum())
    ).astype(np.float32)
    split_points = batches.offsets(sizes)[1:-1]
    examples = list(
        zip(
            np.split(features, split_points),
            np.split(_normalize_features(features, sizes, ratios), split_points),
            2 * labels - 1,
        )
    )

    weights = np.zeros(len(ratios), np.float32)
    bias = 0.0
    alphas = np.zeros(len(examples))
    rng = np.random.default_rng(settings.seed)
    for _ in range(settings.max_epochs):
        max_delta = 0.0
        for i in rng.permutation(len(examples)):
            indices, values, sign = examples[i]
            gradient = sign * (weights[indices] @ values + bias) - 1
            new_alpha = min(
                max(alphas[i] - gradient / (values @ values + 1), 0), settings.penalty
            )
            delta, alphas[i] = new_alpha - alphas[i], new_alpha
            if delta:
                weights[indices] += delta * sign * values
                bias += delta * sign
                max_delta = max(max_delta, abs(delta))
        if max_delta < settings.tolerance:
            break
    return QualityModel(settings, ratios, weights, bias)


def _normalize_features(
    features: np.ndarray, sizes: np.ndarray, ratios: np.ndarray
) -> np.ndarray:
    """Return each feature's log-count ratio, L2-normalized per text so that long texts do not dominate."""
    values = ratios[features].astype(np.float64)
    norms = np.sqrt(batches.list_sums(values * values, sizes))
    return values / np.repeat(np.where(norms > 0, norms, 1), sizes)


def _fit_platt_scaling(
    margins: np.ndarray, labels: np.ndarray, num_iterations: int = 30
) -> np.ndarray:
    """Fit the Platt scaling slope and intercept by Newton's method, smoothing targets to avoid overconfidence."""
    num_positive = labels.sum()
    num_negative = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(num_iterations):
        probabilities = sigmoid(inputs @ coefficients)
        hessian = inputs.T @ (
            inputs * (probabilities * (1 - probabilities))[:, None]
        ) + 1e-3 * np.eye(2)
        coefficients -= np.linalg.solve(hessian, inputs.T @ (probabilities - targets))
    return coefficients
