"""Backtest validation: out-of-sample performance, statistical significance and strategy capacity."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from quantloom.functions.scalars import double
from quantloom.operators import capacity, metrics, regimes, walk_forward
from quantloom.operators.ledger import (
    DEFAULT_COST_BPS,
    STARTING_CAPITAL,
    backtest,
    equal_weight_benchmark,
)
from quantloom.operators.momentum import Momentum, momentum_weights
from quantloom.operators.reality_check import (
    DEFAULT_BOOTSTRAP,
    BootstrapConfig,
    reality_check,
)
from quantloom.operators.walk_forward import TEST_YEARS
from quantloom.runtime import broadcast_daily, checkpointed, run_concurrently
from quantloom.sources.reports import write_results
from quantloom.sweeps import curves
from quantloom.sweeps.engine import sweep
from quantloom.sweeps.grid import EXTENDED_MOMENTUM_AXES, Grid, grid_table

log = logging.getLogger(__name__)

TRIAL_KEYS = ("study_id", "trial")


def backtest_out_of_sample(
    panel: DataFrame,
    grid: Grid,
    test_years: Sequence[int] = TEST_YEARS,
    cost_bps: float = DEFAULT_COST_BPS,
) -> DataFrame:
    """Concatenate the daily ledgers of the configurations selected for each test year, and checkpoint the result."""
    lookahead_ids = [
        config_id for config_id, strategy in grid.items() if strategy.looks_ahead
    ]
    if lookahead_ids:
        raise ValueError(
            f"{lookahead_ids[0]} uses pooled z-scores, which have seen the test years."
        )
    sweep_df = sweep(panel, grid, cost_bps).select(
        "config_id", "dates", "gross_ret", "turnover", "net_ret"
    )
    benchmark_df = equal_weight_benchmark(panel).select("date", "net_ret")
    sweep_df, benchmark_df = run_concurrently(
        panel.sparkSession,
        partial(checkpointed, sweep_df),
        partial(checkpointed, benchmark_df),
    )
    winners_df = checkpointed(
        walk_forward.select_best_configs(
            curves.compute_training_sharpe(sweep_df, test_years)
        )
    )
    selected_df = sweep_df.join(
        broadcast_daily(winners_df.selectExpr("winner_id AS config_id")),
        "config_id",
        "left_semi",
    )
    return checkpointed(
        walk_forward.chain(
            curves.daily(selected_df, "config_id"), winners_df, benchmark_df
        )
    )


def save_test_years(oos_df: DataFrame, grid: Grid, output: str) -> DataFrame:
    """Write the selected parameters and the strategy and benchmark metrics per :func:`backtest_out_of_sample` year."""
    params_df = grid_table(oos_df.sparkSession, grid).selectExpr(
        "config_id AS winner_id", *EXTENDED_MOMENTUM_AXES
    )
    metrics_df = walk_forward.compute_yearly_metrics(oos_df)
    metric_cols = metrics_df.drop("oos_year", "winner_id").columns
    yearly_df = metrics_df.join(params_df, "winner_id").select(
        "oos_year", *params_df.columns, *metric_cols
    )
    return write_results(yearly_df, output, "oos_year")


def backtest_regime_switching(
    panel: DataFrame,
    daily_macro_df: DataFrame,
    grid: Mapping[str, Momentum],
    test_years: Sequence[int] = TEST_YEARS,
    stress_level: float = regimes.STRESS_LEVEL,
    cost_bps: float = DEFAULT_COST_BPS,
) -> DataFrame:
    """Backtest holding the historically best configuration for each regime, and return the checkpointed daily ledger.

    Unlike :func:`backtest_out_of_sample`, this trades a single portfolio, so every switch incurs transaction costs.
    """
    ledgers_df = curves.daily(sweep(panel, grid, cost_bps), "config_id")
    regimes_df = checkpointed(
        regimes.classify_market_regimes(panel, daily_macro_df, stress_level)
    )
    winners_df = checkpointed(
        regimes.select_regime_winners(ledgers_df, regimes_df, test_years)
    )
    weights_df = regimes.compute_switching_weights(
        panel, winners_df, grid_table(panel.sparkSession, grid)
    )
    daily_df = backtest(weights_df, panel, (), cost_bps).join(
        broadcast_daily(winners_df), "date"
    )
    capital_expr = f"{double(STARTING_CAPITAL)} * equity AS capital"
    return checkpointed(
        daily_df.selectExpr(
            *winners_df.columns, "gross_ret", "turnover", "net_ret", capital_expr
        )
    )


def bootstrap_excess_returns(
    panel: DataFrame,
    grid: Grid,
    bootstrap: BootstrapConfig = DEFAULT_BOOTSTRAP,
    cost_bps: float = DEFAULT_COST_BPS,
) -> DataFrame:
    """Return each configuration's mean excess return over the equal-weight benchmark, with bootstrap p-values."""
    return reality_check(
        sweep(panel, grid, cost_bps), equal_weight_benchmark(panel), bootstrap
    )


def check_sharpe_claims(
    returns_df: DataFrame, claims: Sequence[float], n_trials: int | None = None
) -> DataFrame:
    """Compute the deflated Sharpe probability and minimum track record length per trial and claimed annual Sharpe.

    ``returns_df`` has ``study_id``, ``trial``, ``date`` and ``ret``, and duplicate rows are dropped. Claims are
    deflated for ``n_trials`` trials, which defaults to the number of trials in the study.
    """
    moments_df = metrics.compute_moments(
        returns_df.select(*TRIAL_KEYS, "date", "ret").distinct(), TRIAL_KEYS, "ret"
    )
    results_df = metrics.check_claims(moments_df, "study_id", claims, n_trials)
    return results_df.select(
        *TRIAL_KEYS, "claimed_sharpe", "n", "n_trials", "dsr_prob", "days_needed"
    )


def trading_days(market_df: DataFrame, strategy: Momentum) -> DataFrame:
    """Return the strategy's returns and trades for every date in ``market_df``, checkpointed for capacity analysis.

    ``market_df`` is a stored or cached panel with ``simple_ret``, ``adv`` and the strategy's signal.
    """
    trades_df = capacity.strategy_moves(
        momentum_weights(market_df, strategy), market_df
    )
    return checkpointed(capacity.fill_missing_dates(trades_df, market_df))


def run_capacity_study(
    daily_df: DataFrame, output: str, fund_sizes: Sequence[float] = capacity.FUND_SIZES
) -> DataFrame:
    """Write the performance of :func:`trading_days` at each fund size, and log the median participation rate."""
    for fund in capacity.participation(
        capacity.expand_by_fund_size(daily_df, fund_sizes), ["aum"], "aum"
    ).collect():
        log.info(
            "At %.0f, the median trade takes %s of a day's traded value",
            fund.aum,
            fund.median_participation,
        )
    return write_results(capacity.sweep_fund_sizes(daily_df, fund_sizes), output, "aum")
