"""Out-of-sample validation of the 180 momentum configurations. Walk-forward tests cover 2014 to 2025."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quantloom.jobs.validation import (
    bootstrap_excess_returns,
    backtest_out_of_sample,
    backtest_regime_switching,
    save_test_years,
)
from quantloom.operators import frictions, overfitting, walk_forward
from quantloom.plans import standard
from quantloom.runtime import create_scratch_dir
from quantloom.sources.reports import write_results
from quantloom.sweeps import curves
from quantloom.sweeps.engine import signal_panel, sweep_prices
from quantloom.sweeps.grid import extended_grid


def walk_forward_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each test year, select the configuration with the highest Sharpe ratio over all earlier dates."""
    ledgers = curves.daily(
        sweep_prices(standard.bars(spark, data_dir), extended_grid()), "config_id"
    )
    return walk_forward.select_winners(ledgers, walk_forward.TEST_YEARS)


def walk_forward_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain the selected configurations' test years into one daily equity curve, alongside the benchmark's."""
    return _build_out_of_sample_ledger(spark, data_dir).drop("bench_ret")


def walk_forward_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the out-of-sample performance of each year's selected configuration with the benchmark."""
    return save_test_years(
        _build_out_of_sample_ledger(spark, data_dir),
        extended_grid(),
        create_scratch_dir(spark, "years"),
    )


def walk_forward_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all test years: years outperformed, worst year, ending capital and deflated Sharpe ratio."""
    return walk_forward.verdict(_build_out_of_sample_ledger(spark, data_dir))


def friction_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report walk-forward performance net of market impact, then net of both market impact and tax."""
    return write_results(
        frictions.compare_friction_layers(_build_out_of_sample_ledger(spark, data_dir)),
        create_scratch_dir(spark, "ladder"),
        "layer",
    )


def overfitting_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how often the best configuration on half the history ranks below the median on the other half."""
    return overfitting.overfitting_probability(
        sweep_prices(standard.bars(spark, data_dir), extended_grid())
    )


def reality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether any configuration beats the benchmark after adjusting for data snooping over 180 correlated trials."""
    grid = extended_grid()
    with signal_panel(standard.bars(spark, data_dir), grid) as panel:
        return bootstrap_excess_returns(panel, grid)


def regime_switching_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest holding the historically best configuration for each regime (calm or stressed), net of switching costs."""
    grid = extended_grid()
    with signal_panel(standard.bars(spark, data_dir), grid) as panel:
        return backtest_regime_switching(
            panel, standard.read_daily_macro(spark, data_dir), grid
        )


def _build_out_of_sample_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    grid = extended_grid()
    with signal_panel(standard.bars(spark, data_dir), grid) as panel:
        return backtest_out_of_sample(panel, grid)
