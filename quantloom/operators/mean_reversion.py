"""Mean reversion strategy: go long when a signal is unusually low, short when it is unusually high, and exit on reversion."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quantloom.functions.scalars import denoised, double, to_columns, is_number
from quantloom.operators.cross_section import Scope, with_zscore
from quantloom.operators.histories import HistoryBatch, map_histories
from quantloom.runtime import broadcast_daily, checkpointed


@dataclass(frozen=True)
class TradingRules:
    """Entry and exit rules for a ticker's position. Each row triggers at most one state transition.

    A flat position goes long below ``-entry_z`` and short above ``entry_z``. A long closes above ``-exit_z`` and a
    short below ``exit_z``. Either also closes once it has been held for ``max_holding_days`` calendar days.
    """

    entry_z: float
    exit_z: float
    max_holding_days: int


@dataclass(frozen=True)
class MeanReversion:
    """Strategy that applies :class:`TradingRules` to the feature ``z_col``, standardized within ``scope``."""

    z_col: str
    entry_z: float
    exit_z: float
    max_holding_days: int
    scope: Scope = "pooled"

    name: ClassVar[str] = "mean_reversion"

    @property
    def signal(self) -> str:
        return self.z_col

    @property
    def looks_ahead(self) -> bool:
        return self.scope == "pooled"

    @property
    def rules(self) -> TradingRules:
        return TradingRules(self.entry_z, self.exit_z, self.max_holding_days)


class PositionSteps(NamedTuple):
    """The rows of every position from its entry to its exit, as parallel arrays."""

    row: np.ndarray
    entry_row: np.ndarray
    sign: np.ndarray
    is_exit: np.ndarray


def simulate_positions(
    z: np.ndarray, days: np.ndarray, ticker_ids: np.ndarray, rules: TradingRules
) -> PositionSteps:
    """Apply ``rules`` to rows sorted by ticker ID and day. ``z`` must not contain NaN.

    Whether a row opens a position depends on all earlier exits, but where that position would close does not.
    Exit rows are therefore computed for all candidate entries in one vectorized pass, and only the step from each
    exit to the next entry is sequential.
    """
    can_open = np.abs(z) > rules.entry_z
    candidate_rows = np.flatnonzero(can_open)
    is_long = z[candidate_rows] < -rules.entry_z

    def next_row_where(condition: np.ndarray) -> np.ndarray:
        return np.append(np.flatnonzero(condition), len(z))[
            condition.cumsum(dtype=np.int32)[candidate_rows]
        ]

    # Monotonically increasing (ticker, day) key; the gap between tickers exceeds any holding period.
    sort_key = (ticker_ids.astype(np.int64) << 33) + days
    time_exit_rows = sort_key.searchsorted(
        sort_key[candidate_rows] + max(rules.max_holding_days, 1)
    )
    signal_exit_rows = np.where(
        is_long, next_row_where(z > -rules.exit_z), next_row_where(z < rules.exit_z)
    )
    exit_rows = np.minimum(time_exit_rows, signal_exit_rows)
    stop_rows = np.minimum(
        exit_rows + 1, np.bincount(ticker_ids).cumsum()[ticker_ids[candidate_rows]]
    )

    next_candidate = can_open.cumsum(dtype=np.int32)[stop_rows - 1].data
    selected, candidate = [], 0
    while candidate < len(next_candidate):
        selected.append(candidate)
        candidate = next_candidate[candidate]
    selected_idx = np.array(selected, np.intp)

    lengths = stop_rows[selected_idx] - candidate_rows[selected_idx]
    position_idx = np.repeat(selected_idx, lengths)
    entry_row = candidate_rows[position_idx]
    row = (
        entry_row
        + np.arange(len(position_idx))
        - np.repeat(lengths.cumsum() - lengths, lengths)
    )
    return PositionSteps(
        row,
        entry_row,
        np.where(is_long[position_idx], 1, -1).astype(np.int32),
        row == exit_rows[position_idx],
    )


def with_z(
    panel: DataFrame, column: str, scope: Scope, output_col: str = "z"
) -> DataFrame:
    """Add the z-score used by the trading rules.

    Small cross-sections can put scores exactly on a threshold, so floating-point noise is removed from per-date scores.
    """
    if scope == "date":
        return with_zscore(panel, denoised(column), scope, output_col).withColumn(
            output_col, expr(denoised(output_col))
        )
    return with_zscore(panel, column, scope, output_col)


def compute_position_steps(
    scores: DataFrame, rules: TradingRules, z_col: str = "z"
) -> DataFrame:
    """Return the rows of ``scores`` from each entry to its exit, with ``sign``, ``entry_date`` and ``is_exit``.

    Rows with a missing score are skipped and leave the position unchanged.
    """

    def simulate_batch(batch: HistoryBatch) -> Iterator[pa.Table]:
        steps = simulate_positions(batch.numbers(z_col), batch.days, batch.owner, rules)
        yield (
            batch.rows.take(steps.row)
            .append_column("sign", pa.array(steps.sign))
            .append_column("entry_date", batch.rows["date"].take(steps.entry_row))
            .append_column("is_exit", pa.array(steps.is_exit))
        )

    schema = f"{scores.schema.toDDL()}, sign int, entry_date date, is_exit boolean"
    return map_histories(scores.where(is_number(z_col)), simulate_batch, schema)


def position_states(
    scores: DataFrame, rules: TradingRules, z_col: str = "z"
) -> DataFrame:
    """Return the open end-of-day positions per ticker and date, with ``sign`` (1 long, -1 short) and ``entry_date``."""
    steps = compute_position_steps(scores.select("ticker", "date", z_col), rules, z_col)
    return steps.where("NOT is_exit").select("ticker", "date", "sign", "entry_date")


def equal_weight_sides(positions: DataFrame) -> DataFrame:
    """Equally weight each date's longs to sum to +1 and its shorts to -1. One-sided dates are not dollar-neutral."""
    side_counts = broadcast_daily(
        positions.groupBy("date", "sign").agg(*to_columns("count(*) AS n_names"))
    )
    return positions.join(side_counts, ["date", "sign"]).selectExpr(
        "date", "ticker", "sign / n_names AS weight"
    )


def mean_reversion_weights(features: DataFrame, strategy: MeanReversion) -> DataFrame:
    """Compute target weights from stored or cached ``features``, rebalancing open positions to equal weight daily."""
    scores = with_z(features, strategy.signal, strategy.scope)
    return equal_weight_sides(checkpointed(position_states(scores, strategy.rules)))


def compute_round_trips(
    features: DataFrame, strategy: MeanReversion, price_col: str = "close"
) -> DataFrame:
    """Return one row per trade, with its entry, exit, ``exit_reason`` ('signal', 'time' or 'open') and gross return."""
    scores = with_z(features, strategy.signal, strategy.scope).select(
        "ticker", "date", "z", price_col
    )
    is_signal_exit = f"sign * exit_z > {double(-strategy.exit_z)}"
    return (
        compute_position_steps(scores, strategy.rules)
        .groupBy("ticker", "entry_date", "sign")
        .agg(
            *to_columns(
                f"max({price_col}) FILTER (WHERE date = entry_date) AS entry_price",
                f"max({price_col}) FILTER (WHERE is_exit) AS exit_price",
                "max(date) FILTER (WHERE is_exit) AS exit_date",
                "max(z) FILTER (WHERE is_exit) AS exit_z",
            )
        )
        .selectExpr(
            "ticker",
            "entry_date",
            "sign",
            "exit_date",
            f"CASE WHEN exit_date IS NULL THEN 'open' WHEN {is_signal_exit} THEN 'signal' ELSE 'time' END AS exit_reason",
            "datediff(exit_date, entry_date) AS days_held",
            "sign * (try_divide(exit_price, entry_price) - 1) + 0D AS trade_ret",
        )
    )
