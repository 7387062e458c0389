"""Exact likelihoods and expected counts of a hidden Markov model, computed over the sequences in a single task."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from quantloom.llm import batches

_SYMBOLS_PER_BATCH = 1 << 18
_STEPS_PER_CHUNK = 1 << 15


class ExpectedCounts(NamedTuple):
    """Expected start, transition and emission counts for a set of sequences, and their total log-likelihood."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray
    log10_likelihood: float


@dataclass(frozen=True)
class HiddenMarkovModel:
    """An HMM with nonzero probabilities ``start[state]``, ``transitions[state, next]`` and ``emissions[symbol, state]``.

    Methods take sequences as a flat array of concatenated ``symbols`` and their ``lengths``, each at least 1.
    """

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    def log10_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, regardless of its length."""
        scales = np.empty(len(symbols))
        for indices, step_offsets in _time_major_batches(lengths):
            prior = self.start[None, :]
            for chunk_indices, chunk_offsets in _split_time_spans(
                indices, step_offsets, _STEPS_PER_CHUNK
            ):
                scales[chunk_indices], prior = self._forward(
                    symbols[chunk_indices], chunk_offsets, prior
                )[2:]
        return batches.list_sums(np.log10(scales, out=scales), lengths)

    def expected_counts(
        self,
        symbols: np.ndarray,
        lengths: np.ndarray,
        steps_per_chunk: int = _STEPS_PER_CHUNK,
    ) -> ExpectedCounts:
        """Compute expected counts by running the forward-backward algorithm over each full sequence.

        Forward probabilities are held in memory for ``steps_per_chunk`` time steps at a time. They are first
        checkpointed at the chunk boundaries, and the backward pass then processes the chunks in reverse order, so the
        result does not depend on ``steps_per_chunk``.
        """
        n_states = len(self.start)
        log10_likelihood = 0.0
        transitions_t = self.transitions.T.copy()
        start_counts = np.zeros(n_states)
        transition_sums = np.zeros((n_states, n_states))
        emission_counts = np.zeros((n_states, len(self.emissions)))
        for indices, step_offsets in _time_major_batches(lengths):
            chunks = _split_time_spans(
                symbols[indices].astype(np.intp), step_offsets, steps_per_chunk
            )
            priors = [self.start[None, :]]
            for chunk_symbols, chunk_offsets in chunks[:-1]:
                priors.append(
                    self._forward(chunk_symbols, chunk_offsets, priors[-1])[-1]
                )

            next_weights = np.empty((0, n_states))
            for (chunk_symbols, chunk_offsets), prior in zip(
                chunks[::-1], priors[::-1]
            ):
                # `posterior` and `weights` are multiplied in place by beta, which is 1 at the end of a sequence.
                posterior, weights, scales, _ = self._forward(
                    chunk_symbols, chunk_offsets, prior
                )
                for start, end in reversed(list(pairwise(chunk_offsets))):
                    beta = np.dot(next_weights, transitions_t)
                    continuing = slice(start, start + len(next_weights))
                    alpha = posterior[continuing]
                    weight = weights[continuing]
                    transition_sums += np.dot(alpha.T, next_weights)
                    alpha *= beta
                    weight *= beta
                    next_weights = weights[start:end]
                for state, state_counts in enumerate(emission_counts):
                    np.add.at(state_counts, chunk_symbols, posterior[:, state])
                log10_likelihood += np.log10(scales).sum()
            start_counts += posterior[: step_offsets[1]].sum(axis=0)
        return ExpectedCounts(
            start_counts,
            transition_sums * self.transitions,
            emission_counts.T,
            log10_likelihood,
        )

    def _forward(
        self, symbols: np.ndarray, step_offsets: list[int], prior: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return normalized forward probabilities, emissions scaled by the same factors, the factors, and the next prior."""
        weights = self.emissions.take(symbols, axis=0)
        ones = np.ones_like(self.transitions)
        alphas = np.empty_like(weights)
        scales = np.empty(len(symbols))
        for start, end in pairwise(step_offsets):
            weight = weights[start:end]
            alpha = np.multiply(weight, prior[: end - start], out=alphas[start:end])
            # Repeat each row's sum in every column, since NumPy broadcasting is slow over so few columns.
            scale = np.dot(alpha, ones)
            alpha /= scale
            weight /= scale
            scales[start:end], prior = scale[:, 0], np.dot(alpha, self.transitions)
        return alphas, weights, scales, prior


def _split_time_spans(
    values: np.ndarray, step_offsets: np.ndarray, steps_per_chunk: int
) -> list[tuple[np.ndarray, list[int]]]:
    """Split time-major ``values`` into chunks of ``steps_per_chunk`` steps, each with its chunk-relative step offsets."""
    offsets_by_chunk = (
        step_offsets[start : start + steps_per_chunk + 1]
        for start in range(0, len(step_offsets) - 1, steps_per_chunk)
    )
    return [
        (values[offsets[0] : offsets[-1]], (offsets - offsets[0]).tolist())
        for offsets in offsets_by_chunk
    ]


def _time_major_batches(lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Batch sequences of similar length so that they can be processed in lockstep.

    For each batch, yield its symbol indices, ordered by time step and then by descending sequence length, and the
    offset at which each time step starts.
    """
    longest_first = np.argsort(-lengths, kind="stable")
    sequence_offsets = batches.offsets(lengths)
    for batch_slice in batches.runs(lengths[longest_first], _SYMBOLS_PER_BATCH):
        sequence_ids = longest_first[batch_slice]
        active_counts = (
            len(sequence_ids) - np.cumsum(np.bincount(lengths[sequence_ids]))[:-1]
        )
        step_offsets = batches.offsets(active_counts)
        steps = batches.parent_indices(active_counts)
        yield sequence_offsets[sequence_ids][
            np.arange(len(steps)) - step_offsets[steps]
        ] + steps, step_offsets
