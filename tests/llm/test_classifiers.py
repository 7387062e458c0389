"""Tests for the toxicity and quality classifiers. All toxic words and low-quality texts are synthetic."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from quantloom.llm import quality, toxicity
from quantloom.llm.examples import SampleLimits, collect_training_sample
from tests.helpers import create_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
    word,
)

LABELS_SCHEMA = "doc_id long, label int"
TOXIC_WORDS = ("gruntfozzle", "blorptwick", "zagwhumper")
SMALL_SETTINGS = toxicity.SubwordSettings(buckets=1 << 14)


def insulting(chance: random.Random, insults=TOXIC_WORDS) -> str:
    words = generate_text(chance, chance.randint(30, 300)).split()
    for idx in chance.sample(range(len(words)), 2 + len(words) // 60):
        words[idx] = chance.choice(insults)
    return " ".join(words)


def junk(chance: random.Random) -> str:
    words = [word(chance) for _ in range(chance.randint(20, 200))]
    return chance.choice(
        [
            " | ".join(words),
            "!! ".join(words).upper(),
            " ".join([words[0] + "q"] * len(words)),
        ]
    )


def clean(chance: random.Random) -> str:
    return generate_text(chance, chance.randint(20, 300))


def fit_toxicity(docs, labels):
    return toxicity.fit_toxicity_model(docs, labels, "label", SMALL_SETTINGS)


def fit_quality(docs, labels):
    return quality.fit_quality_model(docs, labels, "label")


def fit_classifier(spark, fit, makers):
    rng = random.Random(1)
    rows = [(doc_id, makers[doc_id % 2](rng)) for doc_id in range(400)]
    labels_df = create_dataframe(
        spark, LABELS_SCHEMA, [(doc_id, doc_id % 2) for doc_id in range(400)]
    )
    return fit(
        with_clashing_columns(documents(spark, rows)), with_clashing_columns(labels_df)
    )


def score_texts(spark, model, texts) -> np.ndarray:
    scored_df = documents(spark, enumerate(texts)).select(
        "doc_id", model.score(col("text"))
    )
    return np.array([score for _, score in sorted(scored_df.collect())])


@pytest.fixture(scope="module")
def toxicity_model(spark):
    return fit_classifier(spark, fit_toxicity, (clean, insulting))


@pytest.fixture(scope="module")
def quality_model(spark):
    return fit_classifier(spark, fit_quality, (junk, clean))


@pytest.mark.parametrize(
    ("name", "makers"),
    [("toxicity_model", (clean, insulting)), ("quality_model", (junk, clean))],
)
def test_classifies_held_out_texts_accurately(spark, request, name, makers):
    rng, labels = random.Random(2), np.arange(300) % 2
    predictions = (
        score_texts(
            spark,
            request.getfixturevalue(name),
            [makers[label](rng) for label in labels],
        )
        >= 0.7
    )
    assert (predictions == labels).mean() >= 0.98


def test_toxicity_model_generalizes_to_unseen_misspellings(spark, toxicity_model):
    rng = random.Random(3)
    misspelled_texts = [
        insulting(rng, ("GRUNTFOZZLEZ", "bblorptwickk", "zagwhumpper!"))
        for _ in range(50)
    ]
    assert (score_texts(spark, toxicity_model, misspelled_texts) >= 0.7).mean() >= 0.9


@pytest.mark.parametrize("name", ["toxicity_model", "quality_model"])
def test_scores_are_independent_of_other_rows(spark, request, name):
    model = request.getfixturevalue(name)
    texts = [text for _, text in EDGE_CASE_ROWS]
    scores = score_texts(spark, model, texts)
    assert ((scores >= 0) & (scores <= 1)).all() and scores[0] == scores[1]
    assert score_texts(spark, model, texts[::-1])[::-1] == pytest.approx(
        scores, rel=1e-9
    )
    assert len(score_texts(spark, model, [])) == 0


def test_scoring_does_not_truncate_long_texts(spark, toxicity_model):
    prefix = generate_text(random.Random(4), 20_000)
    clean_score, toxic_score = score_texts(
        spark, toxicity_model, [prefix, f"{prefix} {' '.join(TOXIC_WORDS * 200)}"]
    )
    assert clean_score < 0.1 and toxic_score > 0.9


@pytest.mark.parametrize("fit", [fit_toxicity, fit_quality])
def test_fit_yields_valid_probabilities_with_no_labels_one_class_or_edge_cases(
    spark, fit
):
    docs = documents(spark, EDGE_CASE_ROWS)

    def fit_and_score(labels):
        return score_texts(
            spark,
            fit(docs, create_dataframe(spark, LABELS_SCHEMA, labels)),
            [None, "some text"],
        )

    assert fit_and_score([(None, 1), (9003, None), (9003, 7)]).tolist() == [0.5, 0.5]
    assert (fit_and_score([(9003, 1), (9004, 1)]) > 0.5).all()
    mixed_label_scores = fit_and_score(
        [(9000, 0), (9001, 1), (9002, 0), (9100, 0), (9100, 1), (9100, 1)]
    )
    assert ((mixed_label_scores >= 0) & (mixed_label_scores <= 1)).all()


def test_training_sample_respects_limits_regardless_of_partitioning(spark):
    docs_df = documents(
        spark, [(doc_id, f"{doc_id:010d}") for doc_id in range(200)] * 2
    )
    labels_df = create_dataframe(
        spark, LABELS_SCHEMA, [(doc_id, int(doc_id < 5)) for doc_id in range(200)]
    )

    def collect_sample(df, limits):
        texts, classes = collect_training_sample(
            df, labels_df, "label", limits, "doc_id", "text"
        )
        return texts.to_pylist(), np.bincount(classes).tolist()

    assert collect_sample(docs_df, SampleLimits(rows=20, text_bytes=125))[1] == [12, 5]
    assert collect_sample(docs_df, SampleLimits(rows=20))[1] == [20, 5]
    assert collect_sample(
        docs_df.repartition(7), SampleLimits(rows=20)
    ) == collect_sample(docs_df, SampleLimits(rows=20))


def test_subword_means_match_per_bag_averages_and_spread_is_transpose():
    settings = toxicity.SubwordSettings(buckets=97, gram_lengths=(3,), padding=2)
    bags = toxicity.SubwordBags(pa.array(["Éa, b", "", "éa"]), settings)
    bucket_values = np.arange(97.0) ** 2
    # "<éa>" yields the whole word and two trigrams, "<b>" the whole word twice, and "<>" only the whole word.
    assert bags.sizes.tolist() == [5 + 2, 1 + 2, 3 + 2]
    accented_sum, single_char_sum, empty_sum = (
        bucket_values[buckets].sum() for buckets in np.split(bags.buckets, [3, 5])
    )
    assert bags.means(bucket_values) == pytest.approx(
        [(accented_sum + single_char_sum) / 7, empty_sum / 3, accented_sum / 5]
    )
    text_values = np.array([1.0, -2.0, 0.5])
    assert bags.spread(text_values) @ bucket_values == pytest.approx(
        text_values @ bags.means(bucket_values)
    )


def test_ngrams_are_deduplicated_per_text_and_do_not_span_texts():
    settings = quality.SvmSettings(shape_grams=0)
    features, sizes = quality.extract_ngram_features(
        pa.array(["a b a b", "b", "b a"]), settings
    )
    first, second, third = map(set, np.split(features, np.cumsum(sizes)[:-1]))
    assert sizes.tolist() == [4, 1, 3] and second < third < first


def test_coordinate_descent_finds_maximum_margin():
    """Each text has one feature, normalized to -1 or +1 on its own axis, so both optimal weights are 1."""
    settings = quality.SvmSettings(
        word_grams=1, shape_grams=0, penalty=100, tolerance=1e-7, max_epochs=1000
    )
    texts = pa.array(["bad", "good"])
    model = quality.train(texts, np.array([0, 1]), settings)
    features, sizes = quality.extract_ngram_features(texts, settings)
    assert model.ratios[features] == pytest.approx([-np.log(2), np.log(2)])
    assert [*model.weights[features], model.bias] == pytest.approx([1, 1, 0], abs=1e-5)
    assert model.margins(features, sizes) == pytest.approx([-1, 1], abs=1e-5)


def test_subword_training_and_scoring_match_unhashed_reference():
    def extract_subwords(word: str) -> list[str]:
        return [
            f"<{word}>",
            *(f"<{word}>"[start : start + 3] for start in range(len(word))),
        ]

    def vectorize(text: str) -> np.ndarray:
        ngram_counts = Counter(
            ngram for word in text.split() for ngram in extract_subwords(word)
        )
        return np.array([ngram_counts[ngram] for ngram in vocab]) / (
            ngram_counts.total() + settings.padding
        )

    def predict_proba(text: str) -> np.ndarray:
        exp_logits = np.exp(weights @ embeddings @ vectorize(text) + biases)
        return exp_logits / exp_logits.sum()

    texts = ["ta grunt grunt", "ta ri mon", "mon grunts el", "el ku ta ta"]
    labels = np.array([1, 0, 1, 0])
    # Each text is a separate gradient step, and the step count exceeds min_steps.
    settings = toxicity.SubwordSettings(
        1 << 16, 3, (3,), 2, epochs=5, min_steps=1, step_bytes=1, full_evidence=2
    )
    vocab = sorted(
        {
            ngram
            for text in texts
            for word in text.split()
            for ngram in extract_subwords(word)
        }
    )
    counts = np.full((2, len(vocab)), 1e-9)
    for text, label in zip(texts, labels):
        for ngram in (
            ngram for word in set(text.split()) for ngram in extract_subwords(word)
        ):
            counts[label, vocab.index(ngram)] += 1
    g_statistics = 2 * (
        counts
        * np.log(
            counts * counts.sum() / np.outer(counts.sum(axis=1), counts.sum(axis=0))
        )
    ).sum(axis=0)

    embeddings = np.zeros((3, len(vocab)))
    biases = np.zeros(2)
    weights = np.random.default_rng(0).standard_normal((2, 3), np.float32).astype(float)
    lr_scales, grad_sq_sums = [np.minimum(g_statistics / 2, 1) ** 4, 1, 1], [0, 0, 0]
    for text, label in list(zip(texts, labels)) * settings.epochs:
        errors = predict_proba(text) - np.eye(2)[label]
        gradients = (
            np.outer(errors @ weights, vectorize(text)),
            np.outer(errors, embeddings @ vectorize(text)),
            errors,
        )
        grad_sq_sums = [
            grad_sq_sum + gradient**2
            for grad_sq_sum, gradient in zip(grad_sq_sums, gradients)
        ]
        for params, lr_scale, gradient, grad_sq_sum in zip(
            (embeddings, weights, biases), lr_scales, gradients, grad_sq_sums
        ):
            params -= (
                settings.learning_rate
                * lr_scale
                * gradient
                / (np.sqrt(grad_sq_sum) + 1e-4)
            )

    model = toxicity.train(pa.array(texts), labels, settings)
    eval_texts = [*texts, "grrunt", "ri ku", "unheard"]
    scores = model.predict(toxicity.SubwordBags(pa.array(eval_texts), settings))
    assert (
        scores
        == pytest.approx([predict_proba(text)[1] for text in eval_texts], abs=1e-4)
        and scores[4] > 0.5 > scores[5]
    )


def test_svm_margins_match_unhashed_reference_solver():
    def extract_ngrams(text: str) -> set[str]:
        return {
            " ".join(text.split()[start : start + n])
            for n in (1, 2)
            for start in range(len(text.split()))
        }

    def vectorize(text: str) -> np.ndarray:
        values = log_count_ratios * [ngram in extract_ngrams(text) for ngram in vocab]
        return np.append(values / np.linalg.norm(values), 1)

    rng, labels = random.Random(5), np.arange(24) % 2
    texts = [" ".join(rng.choices(["abcde", "cdefg"][i % 2], k=4)) for i in range(30)]
    settings = quality.SvmSettings(shape_grams=0, tolerance=1e-6, max_epochs=5000)
    vocab = sorted(set().union(*map(extract_ngrams, texts)))
    counts = np.array(
        [
            [
                sum(ngram in extract_ngrams(text) for text in texts[label:24:2])
                for ngram in vocab
            ]
            for label in (0, 1)
        ]
    )
    smoothed_probs = (counts + 1) / (
        counts.sum(axis=1, keepdims=True) + 2**settings.hash_bits
    )
    log_count_ratios = np.log(smoothed_probs[1] / smoothed_probs[0])

    signed_features, dual_coefs = np.array(list(map(vectorize, texts[:24]))) * (
        2 * labels - 1
    )[:, None], np.zeros(24)
    for _ in range(50_000):
        dual_coefs = np.clip(
            dual_coefs + (1 - signed_features @ (dual_coefs @ signed_features)) / 48,
            0,
            settings.penalty,
        )

    model = quality.train(pa.array(texts[:24]), labels, settings)
    margins = model.margins(*quality.extract_ngram_features(pa.array(texts), settings))
    assert margins == pytest.approx(
        [vectorize(text) @ (dual_coefs @ signed_features) for text in texts], abs=1e-3
    )
