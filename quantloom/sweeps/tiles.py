"""Compute the partial ledgers for one tile of a momentum sweep: a shard of tickers over a block of days."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quantloom.operators.momentum import CUTOFF_COLUMNS, Momentum
from quantloom.sweeps.calendar import Calendar
from quantloom.sweeps.partials import RUN_CURVES_SCHEMA, build_run_curves

BLOCK_DAYS = 128
TICKERS_PER_MATRIX = 1024
NO_BOOK = -1

TILE_LEDGERS = f"{RUN_CURVES_SCHEMA}, block int, shard int"


class SelectionRules(NamedTuple):
    """Portfolio selection rules for runs that share a signal: each run's ``top_pct`` and whether it goes short."""

    signal: int
    fractions: tuple[float, ...]
    shorts: tuple[bool, ...]


@dataclass(frozen=True)
class RebalanceSchedule:
    """A group of runs that rebalance on the same days and differ only in their selection rules (``picks``)."""

    runs: np.ndarray
    picks: SelectionRules
    book_days: np.ndarray
    is_invested: np.ndarray

    def latest_book(self, days: np.ndarray) -> np.ndarray:
        """Return the latest rebalance day on or before each of ``days``, or ``NO_BOOK`` if there is none."""
        return np.append(NO_BOOK, self.book_days)[
            np.searchsorted(self.book_days, days, side="right")
        ]


def build_schedules(
    calendar: Calendar, runs: Mapping[int, Momentum], signals: Sequence[str]
) -> Iterator[RebalanceSchedule]:
    """Group runs by their :func:`~quantloom.operators.momentum.rebalance_calendar`."""
    runs_by_schedule = defaultdict(dict)
    for run, strategy in runs.items():
        schedule_key = strategy.signal, strategy.rebalance_days, strategy.min_names
        runs_by_schedule[schedule_key][run] = float(strategy.top_pct), strategy.shorts
    for (signal, interval, min_names), params_by_run in runs_by_schedule.items():
        signal_counts = calendar.n_signals[signal]
        rebalances = np.flatnonzero(signal_counts)[::interval]
        below_min_names = signal_counts[rebalances] < min_names
        is_invested = signal_counts > 0
        is_invested[rebalances[below_min_names]] = False
        is_invested[: rebalances[~below_min_names].min(initial=len(calendar))] = False
        rules = SelectionRules(signals.index(signal), *zip(*params_by_run.values()))
        yield RebalanceSchedule(
            np.fromiter(params_by_run, np.int32),
            rules,
            rebalances[~below_min_names],
            is_invested,
        )


class _LedgerAccumulator:
    """Running totals for one schedule's runs over one block. Daily values have shape (runs, days)."""

    def __init__(self, schedule: RebalanceSchedule, days: np.ndarray) -> None:
        self.schedule, self.days = schedule, days
        # `latest` and `held` start one day before the block, so entry i describes the portfolio at the start of day i.
        padded_days = np.append(days[0] - 1, days)
        self.latest = schedule.latest_book(padded_days)
        self.held = np.where(schedule.is_invested[padded_days], self.latest, NO_BOOK)
        self.gross_ret, self.turnover, self.borrowed = np.zeros(
            (3, len(schedule.runs), len(days))
        )
        self.rebalanced, self.position_rows = np.zeros((2, len(schedule.runs)))

    def add(
        self, get_weights: Callable[[int], np.ndarray], returns: np.ndarray
    ) -> None:
        """Accumulate a chunk of tickers, one holding period at a time. ``returns`` has shape (tickers, days)."""
        held = self.held.tolist()
        latest = self.latest.tolist()
        weights, start = get_weights(held[0]), 0
        for stop in (np.flatnonzero(np.diff(held)) + 1).tolist():
            self.gross_ret[:, start:stop] += weights @ returns[:, start:stop]
            next_weights = get_weights(held[stop])
            turnover = _l1_distance(weights, next_weights)
            self.turnover[:, stop - 1] += turnover
            # Mean turnover ignores days without positions: it compares each new portfolio with the previous one.
            prev_rebalance = latest[stop - 1]
            if prev_rebalance not in (NO_BOOK, latest[stop]):
                self.rebalanced += (
                    turnover
                    if prev_rebalance == held[start]
                    else _l1_distance(get_weights(prev_rebalance), next_weights)
                )
            weights, start = next_weights, stop
        self.gross_ret[:, start:] += weights @ returns[:, start:]

    def count_names(self, held_cutoffs: np.ndarray) -> None:
        """Set ``position_rows`` and ``borrowed`` from the long and short position counts.

        The two sides overlap if their combined size exceeds the number of ranked tickers.
        """
        n_names, _, n_long, _, n_short = np.nan_to_num(held_cutoffs).T
        n_short = n_short * np.array(self.schedule.picks.shorts)[:, None]
        n_overlap = np.maximum(n_long + n_short - n_names, 0)
        self.position_rows = (n_long + n_short - n_overlap)[:, 1:].sum(axis=1)
        self.borrowed = (
            (n_short > 0) - n_overlap / np.maximum(n_long, n_short).clip(1)
        )[:, :-1]

    def to_arrow(self, cost_bps: float) -> pa.Table:
        return build_run_curves(
            self.schedule.runs,
            cost_bps,
            gross_ret=self.gross_ret,
            turnover=self.turnover * (self.days > 0),
            borrowed=self.borrowed,
            mean_turnover=self.rebalanced / (self.schedule.is_invested.sum() or np.nan),
            n_position_rows=self.position_rows,
        )


def compute_tile_ledgers(
    schedules: Sequence[RebalanceSchedule],
    cost_bps: float,
    block: int,
    shard: int,
    bars: pa.Table,
    cutoffs: pa.Table,
) -> pa.Table:
    """Compute one tile's :data:`TILE_LEDGERS` rows from its bars and the cutoffs for its rebalance days."""
    days = np.arange(
        block * BLOCK_DAYS, min((block + 1) * BLOCK_DAYS, len(schedules[0].is_invested))
    )
    accumulators = [_LedgerAccumulator(schedule, days) for schedule in schedules]

    # The day axis holds the NO_BOOK sentinel, then the last rebalance days before the block, then the block's days.
    day_axis = np.unique(
        np.concatenate([[NO_BOOK], days, [acc.latest[0] for acc in accumulators]])
    )
    fractions = np.unique(
        np.concatenate([schedule.picks.fractions for schedule in schedules])
    )
    signals = [name for name in bars.column_names if name.startswith("signal_")]
    cutoff_lookup = np.full(
        (len(signals), len(day_axis), len(fractions), len(CUTOFF_COLUMNS)), np.nan
    )
    indices = (
        cutoffs["signal"].to_numpy(),
        day_axis.searchsorted(cutoffs["book_day"]),
        fractions.searchsorted(cutoffs["top_pct"]),
    )
    cutoff_lookup[indices] = np.column_stack([cutoffs[name] for name in CUTOFF_COLUMNS])

    def get_cutoffs(rules: SelectionRules, book_days: int | np.ndarray) -> np.ndarray:
        return cutoff_lookup[rules.signal, day_axis.searchsorted(book_days)].take(
            fractions.searchsorted(rules.fractions), -2
        )

    def get_weights(scores: np.ndarray, rules: SelectionRules, day: int) -> np.ndarray:
        return _compute_weights(
            scores[rules.signal, day_axis.searchsorted(day)],
            get_cutoffs(rules, day),
            rules.shorts,
        )

    for matrices in _iter_matrix_chunks(bars, day_axis, ["ret", *signals]):
        returns = np.nan_to_num(matrices[0, -len(days) :]).T
        get_cached_weights = lru_cache(BLOCK_DAYS)(partial(get_weights, matrices[1:]))
        for acc in accumulators:
            acc.add(partial(get_cached_weights, acc.schedule.picks), returns)
    if shard == 0:
        for acc in accumulators:
            acc.count_names(get_cutoffs(acc.schedule.picks, acc.held))
    ledgers = pa.concat_tables(
        acc.to_arrow(cost_bps) for acc in accumulators
    ).combine_chunks()
    for name, value in {"block": block, "shard": shard}.items():
        ledgers = ledgers.append_column(name, [np.full(len(ledgers), value, np.int32)])
    return ledgers


def _iter_matrix_chunks(
    bars: pa.Table, day_axis: np.ndarray, columns: Sequence[str]
) -> Iterator[np.ndarray]:
    """Yield (columns, days, tickers) arrays of at most ``TICKERS_PER_MATRIX`` tickers, with NaN for missing bars."""
    ticker_idx = pc.dictionary_encode(
        bars["ticker"].combine_chunks()
    ).indices.to_numpy()
    for start in range(0, ticker_idx.max(initial=-1) + 1, TICKERS_PER_MATRIX):
        in_chunk = (ticker_idx >= start) & (ticker_idx < start + TICKERS_PER_MATRIX)
        chunk = bars.select(["day", *columns]).filter(in_chunk)
        ticker_offset = ticker_idx[in_chunk] - start
        day_idx = day_axis.searchsorted(chunk["day"])
        matrices = np.full(
            (len(columns), len(day_axis), ticker_offset.max() + 1), np.nan
        )
        for matrix, name in zip(matrices, columns):
            matrix[day_idx, ticker_offset] = chunk[name].to_numpy()
        yield matrices


def _compute_weights(
    scores: np.ndarray, cutoffs: np.ndarray, shorts: Sequence[bool]
) -> np.ndarray:
    """Compute portfolio weights of shape (runs, tickers). NaN cutoffs, as used for ``NO_BOOK``, select no tickers."""
    _, long_cutoff, n_long, short_cutoff, n_short = cutoffs.T[:, :, None]
    long_weight = 1 / np.fmax(n_long, 1)
    short_weight = np.array(shorts)[:, None] / np.fmax(n_short, 1)
    return (scores >= long_cutoff) * long_weight - (
        scores <= short_cutoff
    ) * short_weight


def _l1_distance(old: np.ndarray, new: np.ndarray) -> np.ndarray:
    delta = new - old
    return np.abs(delta, out=delta).sum(axis=1)
