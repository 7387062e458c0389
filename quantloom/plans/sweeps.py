"""Parameter sweeps and analysis of their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quantloom.jobs import sweeps as jobs
from quantloom.jobs.requests import process_backtest_requests
from quantloom.operators import selection
from quantloom.operators.ledger import compute_benchmark_metrics
from quantloom.operators.macro import mean_cash_rate
from quantloom.operators.mean_reversion import MeanReversion
from quantloom.operators.metrics import METRICS
from quantloom.operators.momentum import Momentum
from quantloom.plans import standard
from quantloom.runtime import checkpointed, create_scratch_dir
from quantloom.sources.tables import read_table
from quantloom.sweeps import curves
from quantloom.sweeps.engine import signal_panel, sweep, sweep_prices
from quantloom.sweeps.grid import (
    BASELINE_REVERSION_AXES,
    EXTENDED_MOMENTUM_AXES,
    LOOKBACKS,
    Grid,
    baseline_grid,
    expand_grid,
    extended_grid,
)
from quantloom.sweeps.requests import MEAN_REVERSION_SIGNALS


def baseline_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest and save 27 momentum and 18 mean-reversion configurations."""
    with signal_panel(standard.bars(spark, data_dir), baseline_grid()) as panel:
        return jobs.baseline_sweep(panel, create_scratch_dir(spark, "sweep"))


def side_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest and save 180 momentum configurations, long-short and long-only."""
    grid = extended_grid()
    with signal_panel(standard.bars(spark, data_dir), grid) as panel:
        return jobs.momentum_sweep(panel, grid, create_scratch_dir(spark, "sweep"))


def large_grid_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest 10,080 momentum configurations: ``top_pct`` 1-40% in steps of 1%, ``rebalance_days`` 3-126 in steps of 3."""
    axes = {
        "top_pct": [percent / 100 for percent in range(1, 41)],
        "rebalance_days": range(3, 127, 3),
    }
    return _compute_sweep_results(
        standard.bars(spark, data_dir),
        expand_grid("grid", Momentum, EXTENDED_MOMENTUM_AXES | axes),
    ).selectExpr(
        "side",
        "lookback_col",
        "int(rint(top_pct * 100)) AS top_percent",
        "rebalance_days",
        *METRICS,
        "turnover",
    )


def custom_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest user-submitted configurations and persist the results, recording an error for each invalid one."""
    submitted_configs = read_table(spark, data_dir, "sweep_configs")
    with standard.cached_features(
        spark, data_dir, "simple_ret", *LOOKBACKS, *MEAN_REVERSION_SIGNALS
    ) as panel:
        return process_backtest_requests(
            panel, submitted_configs, create_scratch_dir(spark, "requests")
        )


def zscore_scope_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure look-ahead bias by running the mean-reversion grid with both pooled and per-date z-scores."""
    grid = {}
    for scope in ("pooled", "date"):
        grid |= expand_grid(
            f"{scope}/mr", MeanReversion, BASELINE_REVERSION_AXES | {"scope": [scope]}
        )
    return _compute_sweep_results(standard.bars(spark, data_dir), grid).selectExpr(
        "split_part(config_id, '/', 2) AS config_id",
        "scope",
        "sharpe",
        "cagr",
        "max_dd",
        "turnover",
        "n_position_rows",
    )


def top_configs_deflated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five baseline configurations, adjusted for multiple testing across all 45 trials."""
    grid = baseline_grid()
    with signal_panel(standard.bars(spark, data_dir), grid) as panel:
        return jobs.save_best(
            sweep(panel, grid), len(grid), create_scratch_dir(spark, "best")
        )


def strategy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare momentum and mean reversion on Sharpe ratio and turnover across the baseline sweep."""
    results = _compute_sweep_results(standard.bars(spark, data_dir), baseline_grid())
    return selection.compare_families(results, ["strategy"]).drop(
        "min_sharpe", "max_sharpe"
    )


def parameter_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize momentum performance by side, concentration and rebalance frequency, averaged over lookbacks."""
    results = _compute_sweep_results(standard.bars(spark, data_dir), extended_grid())
    family_stats = selection.compare_families(
        results, ["side", "top_pct", "rebalance_days"]
    )
    return family_stats.drop("n_configs", "best_config_id", "best_sharpe")


def winner_vs_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the best of the 180 momentum configurations with the equal-weight benchmark on each metric."""
    grid = extended_grid()
    with signal_panel(standard.bars(spark, data_dir), grid) as panel:
        return jobs.judge_winner(panel, grid, create_scratch_dir(spark, "winner"))


def dominant_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the 180 momentum configurations to those that beat the benchmark on both Sharpe ratio and drawdown."""
    grid = extended_grid()
    with signal_panel(standard.bars(spark, data_dir), grid) as panel:
        dominant_df = selection.dominant_configs(
            curves.summarize_curves(sweep(panel, grid)),
            compute_benchmark_metrics(panel),
        )
        return checkpointed(
            dominant_df.select(
                "config_id", "side", "sharpe", "max_dd", "bench_sharpe", "bench_max_dd"
            )
        )


def excess_return_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each baseline configuration's daily, weekly and monthly returns against the risk-free rate."""
    bars = standard.bars(spark, data_dir)
    risk_free_rate = mean_cash_rate(bars, standard.read_daily_macro(spark, data_dir))
    report = curves.compute_excess_return_metrics(
        sweep_prices(bars, baseline_grid()), risk_free_rate
    )
    return report.select(
        "config_id",
        "frequency",
        "n_periods",
        "rf",
        "sharpe",
        "sortino",
        "cagr",
        "max_dd",
        "calmar",
    )


def _compute_sweep_results(bars: DataFrame, grid: Grid) -> DataFrame:
    with signal_panel(bars, grid) as panel:
        return checkpointed(curves.summarize_curves(sweep(panel, grid)))
