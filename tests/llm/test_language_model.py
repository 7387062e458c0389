import math
import random
from collections import Counter
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from quantloom.llm.hidden_markov import HiddenMarkovModel
from quantloom.llm.language_model import (
    PSEUDO_COUNT,
    LanguageModel,
    MarkovSettings,
    fit_and_score,
)
from quantloom.llm.word_table import decode_counts, pack_blocks, encode_counts
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
)

SEQUENCES = [[0, 3, 1], [2], [1, 1, 0, 2, 3], [3, 0, 0]]
SMALL_SETTINGS = MarkovSettings(states=4)


@pytest.fixture
def chain():
    sample_dirichlet = np.random.default_rng(5).dirichlet
    return HiddenMarkovModel(
        sample_dirichlet(np.ones(3)),
        sample_dirichlet(np.ones(3), 3),
        sample_dirichlet(np.ones(4), 3).T,
    )


def test_count_encoding_round_trips_large_and_negative_values():
    counts = np.array(
        [
            [0, 65535],
            [65536, 1],
            [0, 0],
            [2**32, 2**47],
            [-3, 2**62],
            [2**48, 0],
            [7, 7],
        ]
    )
    encoded = encode_counts(counts, np.array([0, 1, 1, 5, 7]))
    assert [len(value.as_py()) // 6 for value in encoded] == [1, 0, 10, 5]
    assert (decode_counts(pa.chunked_array([encoded]), 2) == counts).all()


def enumerate_path_probabilities(
    hmm: HiddenMarkovModel, symbols: list[int]
) -> dict[tuple, float]:
    def compute_joint_probability(path: tuple) -> float:
        path_prior = hmm.start[path[0]] * hmm.transitions[path[:-1], path[1:]].prod()
        return path_prior * hmm.emissions[symbols, path].prod()

    return {
        path: compute_joint_probability(path)
        for path in product(range(len(hmm.start)), repeat=len(symbols))
    }


def tokenize_text(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


def forward_backward(hmm: HiddenMarkovModel, symbols) -> tuple:
    """Return the expected start, transition and emission counts and the log10 likelihood of one sequence."""
    alphas, scales, prior = [], [], hmm.start
    for symbol in symbols:
        scales.append(prior @ hmm.emissions[symbol])
        alphas.append(prior * hmm.emissions[symbol] / scales[-1])
        prior = alphas[-1] @ hmm.transitions
    transitions = np.zeros_like(hmm.transitions)
    emissions = np.zeros_like(hmm.emissions)
    beta = 1
    for t in reversed(range(len(symbols))):
        emissions[symbols[t]] += (posterior := alphas[t] * beta)
        weighted_beta = hmm.emissions[symbols[t]] * beta / scales[t]
        transitions += (
            (t > 0) * np.outer(alphas[t - 1], weighted_beta) * hmm.transitions
        )
        beta = hmm.transitions @ weighted_beta
    return posterior, transitions, emissions, np.log10(scales).sum()


def to_dense_hmm_inputs(
    model: LanguageModel, texts: list[str]
) -> tuple[HiddenMarkovModel, list[list[int]]]:
    """Convert the model to a dense HMM and the texts to symbol sequences. The last emission row is for unknown words."""
    words, _, probabilities = zip(*collect_sorted_rows(model.emissions(), "word"))
    emissions = np.vstack(
        [
            probabilities,
            PSEUDO_COUNT / (model.chain.state_totals + PSEUDO_COUNT * (len(words) + 1)),
        ]
    )
    assert emissions.sum(axis=0) == pytest.approx(1)
    token_to_id = {word.encode(): i for i, word in enumerate(words)}
    sequences = [
        [token_to_id.get(token, -1) for token in tokenize_text(text)] for text in texts
    ]
    return (
        HiddenMarkovModel(model.chain.start, model.chain.transitions, emissions),
        sequences,
    )


def test_forward_pass_matches_sum_over_all_paths(chain):
    scores = chain.log10_likelihoods(
        np.concatenate(SEQUENCES), np.array([len(seq) for seq in SEQUENCES])
    )
    assert scores == pytest.approx(
        [
            math.log10(sum(enumerate_path_probabilities(chain, seq).values()))
            for seq in SEQUENCES
        ],
        rel=1e-12,
    )


def test_expected_counts_match_brute_force(chain):
    start = np.zeros(3)
    transitions = np.zeros((3, 3))
    emissions = np.zeros((4, 3))
    for symbols in SEQUENCES:
        paths = enumerate_path_probabilities(chain, symbols)
        for path, probability in paths.items():
            posterior = probability / sum(paths.values())
            start[path[0]] += posterior
            np.add.at(transitions, (list(path[:-1]), list(path[1:])), posterior)
            np.add.at(emissions, (symbols, path), posterior)

    actual = chain.expected_counts(
        np.concatenate(SEQUENCES), np.array([len(seq) for seq in SEQUENCES])
    )
    assert actual[:3] == (
        pytest.approx(start),
        pytest.approx(transitions),
        pytest.approx(emissions),
    )


@pytest.mark.parametrize("span", [1, 700, 1024, 5000])
def test_chunked_expected_counts_match_unchunked_reference(chain, span):
    sequences = [
        np.random.default_rng(size).integers(4, size=size)
        for size in (700, 5000, 3, 1500)
    ]
    reference_counts = map(
        sum, zip(*(forward_backward(chain, symbols) for symbols in sequences))
    )
    actual = chain.expected_counts(
        np.concatenate(sequences), np.array([len(seq) for seq in sequences]), span
    )
    assert list(actual) == [
        pytest.approx(counts, rel=1e-10) for counts in reference_counts
    ]


def test_em_step_and_scores_match_reference_forward_backward(spark):
    rng = random.Random(4)
    texts = [
        f"{generate_text(rng, size)} once{i}"
        for i, size in enumerate([*range(60), 5000])
    ] + ["", "ta new"]
    docs_df = documents(spark, enumerate(texts))
    settings = MarkovSettings(3, 1, block_bytes=2000)
    model_before, _ = fit_and_score(docs_df, col("doc_id") < 62, settings)
    model_after, scored_df = fit_and_score(
        docs_df, col("doc_id") < 62, replace(settings, max_iterations=2)
    )

    hmm, sequences = to_dense_hmm_inputs(model_before, texts)
    *reference_counts, likelihood = map(
        sum, zip(*(forward_backward(hmm, symbols) for symbols in sequences[:62]))
    )
    assert model_after.likelihoods[1] == pytest.approx(likelihood)
    hmm, _ = to_dense_hmm_inputs(model_after, texts)
    for learned, counts, axis in zip(
        (hmm.start, hmm.transitions, hmm.emissions), reference_counts, (0, 1, 0)
    ):
        assert learned == pytest.approx(
            (counts + PSEUDO_COUNT) / (counts + PSEUDO_COUNT).sum(axis, keepdims=True),
            rel=1e-3,
        )
    reference_scores = [forward_backward(hmm, symbols)[-1] for symbols in sequences]
    assert [row[-1] for row in collect_sorted_rows(scored_df)] == pytest.approx(
        reference_scores, rel=1e-12
    )


def test_learns_per_word_emissions_for_large_vocabulary(spark):
    """Each text has one of two frequent words plus 20 unique words, which must share that word's most likely state."""
    texts = [
        " ".join(
            f"{'ab'[doc_id % 2]} {'ab'[doc_id % 2]}{doc_id}-{i}" for i in range(20)
        )
        for doc_id in range(3500)
    ]
    model, _ = fit_and_score(
        documents(spark, enumerate(texts)), lit(True), MarkovSettings(2, 3)
    )
    emissions = model.emissions().toArrow().to_pydict()
    state_by_word = dict(
        zip(emissions["word"], np.argmax(emissions["probabilities"], axis=1))
    )
    assert len(state_by_word) == 70_003 and state_by_word["a"] != state_by_word["b"]
    assert all(
        state == state_by_word[word[:1]] for word, state in state_by_word.items()
    )


@pytest.mark.usefixtures("tiny_tasks")
def test_token_counts_and_base_scores_match_unigram_reference(spark):
    rng = random.Random(1)
    rows = [
        *((i, generate_text(rng, 40)) for i in range(200)),
        *EDGE_CASE_ROWS,
        (3, "unheard " * 3000),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    _, scored_df = fit_and_score(
        docs_df, col("doc_id") % 3 != 0, MarkovSettings(2, 1, block_bytes=9000)
    )

    train_counts = Counter(
        token
        for doc_id, text in rows
        if doc_id and doc_id % 3
        for token in tokenize_text(text)
    )
    smoothed_total = train_counts.total() + len(train_counts) + 1
    expected = []
    for doc_id, text in rows:
        token_counts = [train_counts[token] for token in tokenize_text(text)]
        base_score = sum(
            math.log10((count + 1) / smoothed_total) for count in token_counts
        )
        expected.append(
            (
                doc_id,
                len(token_counts),
                np.count_nonzero(token_counts),
                train_counts.total(),
                pytest.approx(base_score, rel=1e-10),
            )
        )
    actual = collect_sorted_rows(scored_df)
    assert [row[:5] for row in actual] == sorted(
        expected, key=lambda row: (row[0] is not None, row[:2])
    )
    assert all(-math.inf < row[5] < 0 for row in actual)


def test_hmm_outperforms_unigram_baseline(spark):
    """Each training text uses only one of two vocabularies, so a text that interleaves them is far less likely."""
    rng = random.Random(2)
    texts = [
        " ".join(f"{'ab'[doc_id % 2]}{rng.randrange(40)}" for _ in range(150))
        for doc_id in range(300)
    ]
    model, scored_df = fit_and_score(
        documents(spark, enumerate(texts)), col("doc_id") < 250, SMALL_SETTINGS
    )
    assert all(
        row.score > row.base_score + 30
        for row in scored_df.where("doc_id >= 250").collect()
    )
    gains = np.diff(model.likelihoods) / np.abs(model.likelihoods[1:])
    assert (
        len(model.likelihoods) < SMALL_SETTINGS.max_iterations
        and gains[-1] <= SMALL_SETTINGS.tolerance < gains[:-1].min()
    )

    eval_df = documents(
        spark, [(0, "a1 " * 20 + "b1 " * 20), (1, "a1 b1 " * 20), (2, texts[-1])]
    )
    grouped, interleaved, rescored = model.score(eval_df).orderBy("doc_id").collect()
    assert (
        grouped.base_score == pytest.approx(interleaved.base_score)
        and grouped.score > interleaved.score + 5
    )
    assert rescored[1:] == pytest.approx(scored_df.where("doc_id = 299").first()[1:])


def test_first_token_probabilities_sum_to_one(spark):
    """With a single state, the probability of a one-word text is P(word) * P(end token)."""
    settings = MarkovSettings(states=1, max_iterations=1)
    model, _ = fit_and_score(
        documents(spark, enumerate(["a a a b b c", "a d", ""])), lit(True), settings
    )
    scored_df = model.score(
        documents(spark, enumerate(["", "a", "b", "c", "d", "unknown"]))
    )
    end_prob, *text_probs = (10 ** row[-1] for row in collect_sorted_rows(scored_df))
    assert end_prob + sum(text_probs) / end_prob == pytest.approx(1)


def test_all_tokens_are_unknown_without_training_rows(spark):
    settings = MarkovSettings(max_iterations=1)
    _, scored_df = fit_and_score(
        documents(spark, [(1, "two words")]), lit(False), settings
    )
    # With an empty vocabulary, both models assign all probability mass to unknown words.
    assert collect_sorted_rows(scored_df) == [(1, 3, 0, 0, 0.0, pytest.approx(0))]
    assert fit_and_score(documents(spark, []), lit(True), settings)[1].collect() == []


def test_blocks_from_skewed_partition_are_balanced_across_tasks(spark):
    texts_df = (
        spark.range(0, 12, 1, 1)
        .union(spark.range(0, 3, 1, 3))
        .selectExpr("id", "repeat('word ', 20) AS text")
    )
    blocks = pack_blocks(
        texts_df,
        texts_df.id,
        texts_df.text,
        texts_df.id >= 0,
        shards=3,
        block_bytes=100,
    )
    task_counts_df = (
        blocks.rows.selectExpr(f"block % {blocks.tasks} AS task")
        .groupBy("task")
        .count()
    )
    assert blocks.rows.select("block").distinct().count() == 15
    assert task_counts_df.count() >= 12 and task_counts_df.where("count > 2").isEmpty()
