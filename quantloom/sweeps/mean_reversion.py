"""Compute ledgers for many mean-reversion configurations in one sweep.

Positions are equally weighted within each side and date, so a ledger can be derived from a few counts and sums
per date. Each task simulates every configuration on its own tickers and emits only those partial aggregates,
which Spark merges with a tree aggregation. Individual positions are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from functools import reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quantloom.functions.scalars import missing_to_zero
from quantloom.operators.histories import HistoryBatch, map_history_partitions
from quantloom.operators.mean_reversion import MeanReversion, simulate_positions, with_z
from quantloom.runtime import estimate_task_count
from quantloom.sweeps.calendar import Calendar
from quantloom.sweeps.partials import (
    FAN_IN,
    RUN_CURVES_SCHEMA,
    to_list_array,
    build_run_curves,
)

_TALLIES = "run int, held array<bigint>, returns array<double>, kept array<bigint>, since array<bigint>"


class _PartialAggregate(NamedTuple):
    """The contribution of a subset of tickers to one ledger.

    All fields except ``since`` have shape (sides, days), with the long side first. For each day:

    * ``held``: the number of end-of-day positions
    * ``returns``: the sum of that day's returns over the start-of-day positions
    * ``kept``: the number of positions that were also held on the same side on day ``since``
    * ``since``: the most recent earlier day on which any of these tickers was held
    """

    held: np.ndarray
    returns: np.ndarray
    kept: np.ndarray
    since: np.ndarray

    def plus(self, other: _PartialAggregate) -> _PartialAggregate:
        """Sum two partial aggregates, counting ``kept`` only from those with positions on the later ``since`` day."""
        last_active_day = np.maximum(self.since, other.since)
        n_retained = self.kept * (self.since == last_active_day) + other.kept * (
            other.since == last_active_day
        )
        return _PartialAggregate(
            self.held + other.held,
            self.returns + other.returns,
            n_retained,
            last_active_day,
        )

    def to_arrow(self, run: int) -> pa.Table:
        list_columns = {
            name: to_list_array(values, 1) for name, values in self._asdict().items()
        }
        return pa.table({"run": pa.array([run], pa.int32()), **list_columns})


def mean_reversion_curves(
    panel: DataFrame,
    calendar: Calendar,
    runs: Mapping[int, MeanReversion],
    cost_bps: float,
) -> DataFrame:
    """Compute one curve per run from ``simple_ret`` and the signal columns of ``panel``."""
    runs_by_z_col: dict[str, dict[int, MeanReversion]] = {}
    panel_with_z = panel
    for run, strategy in runs.items():
        z_col = f"z_{strategy.scope}_{strategy.signal}"
        if z_col not in runs_by_z_col:
            panel_with_z = with_z(panel_with_z, strategy.signal, strategy.scope, z_col)
        runs_by_z_col.setdefault(z_col, {})[run] = strategy

    def aggregate_batch(batch: HistoryBatch) -> Iterator[tuple[int, _PartialAggregate]]:
        day = calendar.days_of(batch.rows["date"])
        ticker_idx = batch.owner
        has_next_day_bar = (np.diff(day) == 1) & (np.diff(ticker_idx) == 0)
        next_ret = np.append(
            np.where(has_next_day_bar, batch.numbers("ret")[1:], 0.0), 0.0
        )
        for z_col, strategies in runs_by_z_col.items():
            z = batch.numbers(z_col)
            valid_rows = np.flatnonzero(~np.isnan(z))
            series = z[valid_rows], batch.days[valid_rows], ticker_idx[valid_rows]
            for run, strategy in strategies.items():
                steps = simulate_positions(*series, strategy.rules)
                held_rows = valid_rows[steps.row[~steps.is_exit]]
                sign = steps.sign[~steps.is_exit]
                yield run, _aggregate_positions(
                    len(calendar),
                    ticker_idx[held_rows],
                    day[held_rows],
                    sign,
                    next_ret[held_rows],
                )

    def aggregate_partition(batches: Iterator[HistoryBatch]) -> Iterator[pa.Table]:
        totals: dict[int, _PartialAggregate] = {}
        for run, aggregate in chain.from_iterable(map(aggregate_batch, batches)):
            totals[run] = totals[run].plus(aggregate) if run in totals else aggregate
        return (aggregate.to_arrow(run) for run, aggregate in totals.items())

    n_tasks = n_partitions = estimate_task_count(
        panel.sparkSession, int(calendar.n_bars.sum())
    )
    input_df = panel_with_z.selectExpr(
        "ticker", "date", f"{missing_to_zero('simple_ret')} AS ret", *runs_by_z_col
    )
    partials = map_history_partitions(
        input_df, aggregate_partition, _TALLIES, n_tasks
    ).selectExpr("*", "spark_partition_id() AS part")
    while n_partitions > FAN_IN:
        grouped = partials.selectExpr(
            "* EXCEPT (part)", f"int(part div {FAN_IN}) AS part"
        ).groupBy("run", "part")
        partials = grouped.applyInArrow(_merge_partial_group, f"{_TALLIES}, part int")
        n_partitions = math.ceil(n_partitions / FAN_IN)
    return partials.groupBy("run").applyInArrow(
        lambda group: _build_curve(group, cost_bps), RUN_CURVES_SCHEMA
    )


def _aggregate_positions(
    n_days: int,
    ticker_idx: np.ndarray,
    day: np.ndarray,
    sign: np.ndarray,
    next_ret: np.ndarray,
) -> _PartialAggregate:
    """Aggregate position rows by side and day. The rows must be sorted by ticker, then day."""
    flat_idx = (sign < 0) * n_days + day

    def sum_by_side_and_day(
        indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, weights, 2 * n_days).reshape(2, n_days)

    n_held = sum_by_side_and_day(flat_idx)
    last_active_day = _previous_active_day(n_held.any(axis=0))
    is_retained = (
        (np.diff(ticker_idx) == 0)
        & (np.diff(sign) == 0)
        & (day[:-1] == last_active_day[day[1:]])
    )
    # The last day has no next-day return, so the value that np.roll wraps around is 0.
    returns = np.roll(sum_by_side_and_day(flat_idx, next_ret).astype(float), 1, axis=1)
    return _PartialAggregate(
        n_held, returns, sum_by_side_and_day(flat_idx[1:][is_retained]), last_active_day
    )


def _merge_partials(tallies: pa.Table) -> _PartialAggregate:
    def read_partial(row_idx: int) -> _PartialAggregate:
        *by_side, last_active_day = (
            tallies[name][row_idx].values.to_numpy()
            for name in _PartialAggregate._fields
        )
        return _PartialAggregate(
            *(values.reshape(2, -1) for values in by_side), last_active_day
        )

    return reduce(_PartialAggregate.plus, map(read_partial, range(len(tallies))))


def _merge_partial_group(tallies: pa.Table) -> pa.Table:
    return (
        _merge_partials(tallies)
        .to_arrow(tallies["run"][0].as_py())
        .append_column("part", tallies["part"][:1])
    )


def _build_curve(tallies: pa.Table, cost_bps: float) -> pa.Table:
    n_held, returns, n_retained, last_active_day = _merge_partials(tallies)
    days = np.arange(len(last_active_day))
    is_invested = n_held.any(axis=0)
    was_invested = (days > 0) & (last_active_day == days - 1)
    n_prev_held = n_held[:, last_active_day]
    new_weight = 1 / np.maximum(n_held, 1)
    old_weight = 1 / np.maximum(n_prev_held, 1)
    # Relative to the last invested day, retained positions were reweighted and all others were opened or closed.
    weight_change = (
        n_retained * np.abs(new_weight - old_weight)
        + (n_held - n_retained) * new_weight
        + (n_prev_held - n_retained) * old_weight
    )
    weight_change = np.where(last_active_day >= 0, weight_change.sum(axis=0), 0.0)
    return build_run_curves(
        tallies["run"].to_numpy()[:1],
        cost_bps,
        gross_ret=returns[0] * old_weight[0] - returns[1] * old_weight[1],
        turnover=np.where(
            was_invested, weight_change, (n_held > 0).sum(axis=0) * (days > 0)
        ),
        borrowed=was_invested & (n_prev_held[1] > 0),
        mean_turnover=np.array(
            [weight_change[is_invested].sum() / (is_invested.sum() or np.nan)]
        ),
        n_position_rows=np.array([n_held.sum()]),
    )


def _previous_active_day(is_active: np.ndarray) -> np.ndarray:
    return np.append(
        -1,
        np.maximum.accumulate(np.where(is_active, np.arange(len(is_active)), -1))[:-1],
    )
