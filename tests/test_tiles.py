"""Property-based test of tiled momentum backtests against reference daily weights on small random panels."""

import math
from fractions import Fraction
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from quantloom.operators.momentum import CUTOFF_COLUMNS, SIDES, Momentum
from quantloom.sweeps import tiles
from quantloom.sweeps.calendar import Calendar

BLOCK_DAYS = 3

panels = arrays(
    float,
    array_shapes(min_dims=2, max_dims=2, max_side=11),
    elements=st.sampled_from([np.nan, np.nan, -1.0, 0.0, 1.0, 2.0]),
    fill=st.nothing(),
)
strategies = st.builds(
    Momentum,
    lookback_col=st.just("score"),
    top_pct=st.sampled_from([0.0, 0.3, 0.5, 0.7, 1.0]),
    rebalance_days=st.integers(1, 7),
    side=st.sampled_from(SIDES),
    min_names=st.integers(1, 6),
)


def reference_daily_weights(scores: np.ndarray, strategy: Momentum) -> np.ndarray:
    """Return a (days, tickers) weight matrix, with NaN where a ticker has no position row."""
    weights = np.full_like(scores, np.nan)
    target = np.nan
    for i, day in enumerate(np.flatnonzero(~np.isnan(scores).all(axis=1))):
        valid = scores[day][~np.isnan(scores[day])]
        if i % strategy.rebalance_days == 0:
            if len(valid) < strategy.min_names:
                continue
            rank = math.floor(Fraction(str(strategy.top_pct)) * (len(valid) - 1))
            long = np.isin(
                scores[day], [score for score in valid if (valid > score).sum() <= rank]
            )
            short = (
                np.isin(
                    scores[day],
                    [score for score in valid if (valid < score).sum() <= rank],
                )
                & strategy.shorts
            )
            target = np.where(
                long | short, long / long.sum() - short / max(short.sum(), 1), np.nan
            )
        weights[day] = target
    return weights


def reference_cutoffs(scores: np.ndarray, top_pct: float) -> pa.Table:
    rows = []
    for day in np.flatnonzero(~np.isnan(scores).all(axis=1)):
        valid = np.sort(scores[day][~np.isnan(scores[day])])
        rank = math.floor(Fraction(str(top_pct)) * (len(valid) - 1))
        long_min = valid[-1 - rank]
        short_max = valid[rank]
        rows.append(
            (
                0,
                day,
                top_pct,
                len(valid),
                long_min,
                sum(valid >= long_min),
                short_max,
                sum(valid <= short_max),
            )
        )
    signal, *other_cols = np.array(rows).reshape(-1, 3 + len(CUTOFF_COLUMNS)).T
    return pa.table(
        [signal.astype(int), *other_cols],
        ["signal", "book_day", "top_pct", *CUTOFF_COLUMNS],
    )


def run_tiled_backtest(
    scores: np.ndarray, returns: np.ndarray, strategy: Momentum
) -> dict[str, list]:
    days = np.arange(len(scores))
    calendar = Calendar(
        days,
        np.full_like(days, scores.shape[1]),
        {"score": (~np.isnan(scores)).sum(axis=1)},
    )
    (schedule,) = tiles.build_schedules(calendar, {0: strategy}, ["score"])
    day, ticker = np.indices(scores.shape).reshape(2, -1)
    bars = pa.table(
        {
            "ticker": ticker,
            "day": day,
            "ret": returns.ravel(),
            "signal_0": scores.ravel(),
        }
    )
    cutoffs = reference_cutoffs(scores, strategy.top_pct)
    block_ledgers = []
    with patch.object(tiles, "BLOCK_DAYS", BLOCK_DAYS):
        for block, start in enumerate(days[::BLOCK_DAYS]):
            required_days = [
                *range(start, start + BLOCK_DAYS),
                schedule.latest_book(start - 1),
            ]
            tile = bars.filter(np.isin(day, required_days)), cutoffs.filter(
                np.isin(cutoffs["book_day"], required_days)
            )
            block_ledgers.append(
                tiles.compute_tile_ledgers([schedule], 5.0, block, 0, *tile)
            )
    return pa.concat_tables(block_ledgers).to_pydict()


@settings(max_examples=300, deadline=None, database=None)
@given(panels, strategies)
def test_tiled_backtest_matches_reference_ledger(scores, strategy):
    returns = np.random.default_rng(0).normal(0, 0.02, scores.shape)
    raw_weights = reference_daily_weights(scores, strategy)
    weights = np.nan_to_num(raw_weights)
    prev_weights = np.vstack([0 * weights[0], weights[:-1]])
    invested_weights = weights[~np.isnan(raw_weights).all(axis=1)]

    result = run_tiled_backtest(scores, returns, strategy)
    assert np.hstack(result["gross_ret"]) == pytest.approx(
        (prev_weights * returns).sum(axis=1)
    )
    assert np.hstack(result["turnover"]) == pytest.approx(
        np.append(0, np.abs(weights - prev_weights).sum(axis=1)[1:])
    )
    assert np.hstack(result["borrowed"]) == pytest.approx(
        -prev_weights.clip(max=0).sum(axis=1)
    )
    assert sum(result["n_position_rows"]) == np.isfinite(raw_weights).sum()
    mean_turnover = np.abs(np.diff(invested_weights, axis=0)).sum() / (
        len(invested_weights) or np.nan
    )
    assert sum(result["mean_turnover"]) == pytest.approx(mean_turnover, nan_ok=True)
