"""Hidden Markov language model, trained with Baum-Welch on all training texts without truncation.

Each word has an emission probability per state, estimated from its expected count with additive smoothing. One extra
pseudo-count is reserved for all out-of-vocabulary words. The counts are stored in a distributed table that grows with
the corpus (see :mod:`quantloom.llm.word_table`), and only the small Markov chain parameters pass through the driver.
"""

from __future__ import annotations

import logging
import math
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, posexplode

from quantloom.llm import batches, word_table
from quantloom.llm.hidden_markov import HiddenMarkovModel
from quantloom.llm.word_table import COUNT_SCALE, PackedBlocks
from quantloom.runtime import default_settings, create_scratch_dir, estimate_task_count
from quantloom.sources import files

log = logging.getLogger(__name__)

PSEUDO_COUNT = 0.1

# Start counts, transition counts and the likelihood are aggregated like word counts, in this many negative-id shards.
_CHAIN_SHARDS = 16
# Converts text size to an estimated row count. At one task per million rows, a shard's data takes about 20 MB.
_TEXT_BYTES_PER_ROW = 16
# Each iteration writes its result to storage, so its shuffle files can be deleted without waiting for GC.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class MarkovSettings:
    """Training settings. Training stops once the relative log-likelihood improvement is at most ``tolerance``.

    ``block_bytes`` is the amount of text a task processes at a time.
    """

    states: int = 8
    max_iterations: int = 20
    tolerance: float = 0.005
    seed: int = 0
    block_bytes: int = 32 << 20

    def __post_init__(self) -> None:
        if min(self.states, self.max_iterations, self.block_bytes) < 1:
            raise ValueError(
                "A model needs a state and an iteration, and a block needs room."
            )


@dataclass(frozen=True)
class MarkovChain:
    """Fixed-size model parameters: start and transition probabilities, and the word table totals."""

    start: np.ndarray
    transitions: np.ndarray
    state_totals: np.ndarray
    tokens: int
    distinct: int

    def over(self, counts: np.ndarray) -> HiddenMarkovModel:
        """Build an HMM with smoothed emission probabilities from ``counts``, which has one row per word."""
        emissions = counts + PSEUDO_COUNT * COUNT_SCALE
        emissions /= COUNT_SCALE * (
            self.state_totals + PSEUDO_COUNT * (self.distinct + 1)
        )
        return HiddenMarkovModel(self.start, self.transitions, emissions)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``likelihoods`` holds the training log10 likelihood at the start of each iteration."""

    settings: MarkovSettings
    chain: MarkovChain
    table: DataFrame
    shards: int
    likelihoods: tuple[float, ...]

    def score(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return the id, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` of each row.

        ``score`` is the log10 probability of the full, untruncated text, and ``base_score`` is its log10 probability
        under a unigram model with add-one smoothing. A null or empty text is scored as just the end token. Null and
        duplicate ids are preserved, other columns are ignored, and empty input gives an empty result.
        """
        settings = self.settings
        blocks = word_table.pack_blocks(
            docs,
            docs[id_col],
            docs[text_col],
            lit(False),
            self.shards,
            settings.block_bytes,
        )
        empty_table = word_table.init_word_table(
            blocks, partial(_initial_state_shares, settings)
        )
        table = word_table.with_counts_from(
            empty_table, self.table, self.shards, settings.states
        )
        return _score_blocks(blocks, table, self.chain, id_col)

    def emissions(self) -> DataFrame:
        """Return each training ``word`` with its ``count`` and per-state emission ``probabilities``.

        The end token is represented by the empty string.
        """
        chain = self.chain

        def compute_shard_emissions(shard: pa.Table) -> pa.Table:
            counts = word_table.numbers(shard["counts"]).reshape(-1, len(chain.start))
            words = word_table.split_words(shard["words"].combine_chunks()).flatten()
            columns = [
                words,
                counts.sum(axis=1) // COUNT_SCALE,
                list(chain.over(counts).emissions),
            ]
            return pa.table(columns, ["word", "count", "probabilities"])

        schema = "word string, count long, probabilities array<double>"
        return (
            self.table.groupBy("shard")
            .applyInArrow(compute_shard_emissions, schema)
            .where("count > 0")
        )


def fit_and_score(
    docs: DataFrame,
    is_training: Column,
    settings: MarkovSettings = MarkovSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> tuple[LanguageModel, DataFrame]:
    """Fit a model on the rows where ``is_training`` is true, and return it with the scores of all rows.

    See :meth:`LanguageModel.score` for the output columns. Duplicate rows count once per occurrence. With no training
    rows, every token is out of vocabulary. Each iteration's word table is written to storage, so losing an executor
    requires recomputing at most part of one iteration.
    """
    spark, text = docs.sparkSession, docs[text_col]
    text_bytes = docs.agg(F.sum(octet_length(text))).first()[0] or 0
    n_shards = estimate_task_count(spark, text_bytes // _TEXT_BYTES_PER_ROW)
    blocks = word_table.pack_blocks(
        docs, docs[id_col], text, is_training, n_shards, settings.block_bytes
    )
    with default_settings(spark, _SHUFFLE_CLEANUP_CONF):
        initial_table = word_table.init_word_table(
            blocks, partial(_initial_state_shares, settings)
        )
        table, chain, likelihoods = _run_baum_welch(
            blocks,
            initial_table,
            _initial_chain(initial_table, settings.states),
            settings,
        )
    model_table = initial_table.select("shard", "words").join(
        table.select("shard", "counts").hint("merge"), "shard"
    )
    return LanguageModel(
        settings, chain, model_table, n_shards, likelihoods
    ), _score_blocks(blocks, table, chain, id_col)


def _initial_state_shares(settings: MarkovSettings, words: pa.Array) -> np.ndarray:
    """Return a pseudorandom distribution over states for each word, determined only by the word and the seed."""
    salts = np.random.default_rng(settings.seed).integers(1 << 62, size=settings.states)
    hashes = batches.mix_hashes(
        batches.mix_hashes(
            (word_table.word_hashes(words)[:, None] + salts).view(np.uint64)
        )
    )
    weights = np.exp(hashes * (4 / 2**64))
    return weights / weights.sum(axis=1, keepdims=True)


def _initial_chain(table: DataFrame, n_states: int) -> MarkovChain:
    """Initialize the chain with high self-transition probabilities.

    These sticky states differentiate within a few iterations, whereas uniform transitions take dozens.
    """

    def compute_shard_totals(shards: pa.Array) -> list[pa.Array]:
        shard_counts = (
            np.frombuffer(shard.as_buffer(), np.int64).reshape(-1, n_states)
            for shard in shards
        )
        return [
            pa.array(
                [
                    np.append(counts.sum(axis=0), counts.any(axis=1).sum())
                    for counts in shard_counts
                ]
            )
        ]

    shard_totals = table.select(
        posexplode(
            batches.map_arrays(compute_shard_totals, "array<long>", col("counts"))
        )
    )
    totals = dict(shard_totals.groupBy("pos").agg(F.sum("col")).collect())
    *scaled_totals, vocab_size = (totals.get(pos, 0) for pos in range(n_states + 1))
    transitions = 0.99 * np.eye(n_states) + 0.01 / n_states
    return MarkovChain(
        np.full(n_states, 1 / n_states),
        transitions,
        np.array(scaled_totals) / COUNT_SCALE,
        sum(scaled_totals) // COUNT_SCALE,
        vocab_size,
    )


def _run_baum_welch(
    blocks: PackedBlocks, table: DataFrame, chain: MarkovChain, settings: MarkovSettings
) -> tuple[DataFrame, MarkovChain, tuple[float, ...]]:
    spark = table.sparkSession
    n_states = settings.states
    likelihoods = []
    path_prefix = f"{create_scratch_dir(spark, 'baum-welch')}/step-"
    previous_cleanup = ExitStack()
    for iteration in range(1, settings.max_iterations + 1):
        block_counts = word_table.map_blocks(
            blocks,
            table,
            n_states,
            partial(_expectation_step, chain),
            word_table.BLOCK_COUNTS_SCHEMA,
        )
        aggregated = word_table.aggregate_word_table(
            block_counts, blocks.shards, n_states
        )
        with previous_cleanup, ExitStack() as current_cleanup:
            output_dir = current_cleanup.enter_context(
                files.own_folder(spark, path_prefix)
            )
            aggregated.write.parquet(output_dir, compression="zstd")
            previous_cleanup = current_cleanup.pop_all()
        checkpoint = spark.read.schema(aggregated.schema).parquet(output_dir)
        table = checkpoint.where("shard >= 0")
        chain_counts = checkpoint.where("shard < 0").select("counts").toArrow()[0]

        counts = (
            word_table.numbers(chain_counts)
            .reshape(-1, n_states + 2, n_states)
            .sum(axis=0)
            / COUNT_SCALE
        )
        start, transitions = counts[0], counts[1:-1]
        chain = MarkovChain(
            _smooth_and_normalize(start),
            _smooth_and_normalize(transitions),
            start + transitions.sum(0),
            chain.tokens,
            chain.distinct,
        )
        likelihoods.append(counts[-1, 0].item())
        log.info(
            "Baum-Welch step %d began at a log10 likelihood of %.1f",
            iteration,
            likelihoods[-1],
        )
        if iteration > 1 and likelihoods[-1] - likelihoods[
            -2
        ] <= settings.tolerance * abs(likelihoods[-1]):
            break
    else:
        log.warning(
            "Baum-Welch stopped after %d steps without reaching its tolerance",
            settings.max_iterations,
        )
    return table, chain, tuple(likelihoods)


def _expectation_step(chain: MarkovChain, block: pa.Table, lines: pa.Table) -> pa.Table:
    """Run the E-step on a block's training texts.

    Return the block's word table rows (``lines``) with expected emission counts, plus one row holding the expected
    start counts, expected transition counts and log likelihood.
    """
    n_states = len(chain.start)
    expected = chain.over(
        word_table.decode_counts(lines["counts"], n_states)
    ).expected_counts(*_training_sequences(block))

    row_offsets = batches.offsets(
        pc.binary_length(lines["places"]).to_numpy() // np.int32().nbytes
    )
    counts = word_table.encode_counts(
        word_table.to_fixed_point(expected.emissions), row_offsets
    )
    word_rows = lines.drop_columns("counts").append_column("counts", counts)
    chain_counts = np.vstack(
        [
            expected.start,
            expected.transitions,
            np.full(n_states, expected.log10_likelihood),
        ]
    )
    chain_row = {
        "shard": -1 - row_offsets[-1] % _CHAIN_SHARDS,
        "places": np.arange(len(chain_counts), dtype=np.int32).tobytes(),
        "counts": word_table.encode_counts(
            np.rint(chain_counts * COUNT_SCALE).astype(np.int64), [0, len(chain_counts)]
        )[0].as_py(),
    }
    return pa.concat_tables(
        [word_rows, pa.Table.from_pylist([chain_row], word_rows.schema)]
    )


def _score_blocks(
    blocks: PackedBlocks, table: DataFrame, chain: MarkovChain, id_col: str
) -> DataFrame:
    n_states = len(chain.start)
    log_normalizer = math.log10(chain.tokens + chain.distinct + 1)

    def score_block(block: pa.Table, lines: pa.Table) -> pa.Table:
        (symbols, lengths), counts = word_table.unpack_sequences(
            block
        ), word_table.decode_counts(lines["counts"], n_states)
        word_counts = counts.sum(axis=1) // COUNT_SCALE
        return pa.table(
            {
                "id": block["ids"][0].values,
                "n_tokens": lengths,
                "n_known": batches.list_sums(
                    np.minimum(word_counts, 1)[symbols], lengths
                ),
                "train_tokens": np.full(len(lengths), chain.tokens),
                "base_score": batches.list_sums(
                    np.log10(word_counts + 1)[symbols], lengths
                )
                - lengths * log_normalizer,
                "score": chain.over(counts).log10_likelihoods(symbols, lengths),
            }
        )

    id_type = blocks.rows.schema["ids"].dataType.elementType.simpleString()
    schema = f"id {id_type}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return word_table.map_blocks(
        blocks, table, n_states, score_block, schema
    ).withColumnRenamed("id", id_col)


def _training_sequences(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    (symbols, lengths), is_training = word_table.unpack_sequences(block), np.asarray(
        block["training"][0].values
    )
    return symbols[np.repeat(is_training, lengths)], lengths[is_training]


def _smooth_and_normalize(counts: np.ndarray) -> np.ndarray:
    smoothed = counts + PSEUDO_COUNT
    return smoothed / smoothed.sum(axis=-1, keepdims=True)
