"""Daily ledgers of the submitted portfolios, the standard strategies and the market benchmark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quantloom.operators import ledger
from quantloom.operators.metrics import METRICS, with_equity
from quantloom.operators.risk_controls import (
    RiskControls,
    risk_controlled_weights,
    with_exposure,
)
from quantloom.plans import standard
from quantloom.plans.standard import BAND_REVERSION, LONG_SHORT_MOMENTUM
from quantloom.runtime import checkpointed
from quantloom.sources.tables import read_table
from quantloom.sweeps import curves
from quantloom.sweeps.engine import sweep_prices
from quantloom.sweeps.grid import Strategy


def dedupe_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the submitted weights by portfolio, date and ticker, and count the duplicates."""
    return ledger.deduplicate_weights(read_table(spark, data_dir, "target_weights"))


def common_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each portfolio's tickers that have price data. Backtests ignore all other tickers."""
    portfolio_tickers = (
        read_table(spark, data_dir, "target_weights")
        .select("portfolio_id", "ticker")
        .distinct()
    )
    return (
        ledger.with_is_priced(portfolio_tickers, standard.bars(spark, data_dir))
        .where("is_priced")
        .drop("is_priced")
    )


def union_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each date's weights expire: the portfolio's next date or the next market date, if earlier."""
    target_weights = read_table(spark, data_dir, "target_weights")
    return ledger.build_union_calendar(
        target_weights, standard.bars(spark, data_dir)
    ).select("portfolio_id", "date", "next_date")


def portfolio_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report long and short exposure, duplicate counts and unpriced exposure for each portfolio and date."""
    return ledger.compute_exposure(
        read_table(spark, data_dir, "target_weights"), standard.bars(spark, data_dir)
    )


def average_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each submitted portfolio's average daily turnover over the dates on which it has weights."""
    return ledger.average_turnover(standard.weights(spark, data_dir))


def portfolio_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily ledger of every submitted portfolio, with a transaction cost of 5 basis points."""
    return ledger.backtest(
        standard.weights(spark, data_dir), standard.returns(spark, data_dir)
    )


def sector_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each submitted portfolio's gross return and transaction cost by sector."""
    position_changes = ledger.compute_portfolio_changes(
        standard.weights(spark, data_dir), standard.returns(spark, data_dir)
    )
    return ledger.sector_attribution(
        position_changes, standard.universe(spark, data_dir)
    )


def equal_weight_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily ledger of the equal-weight market benchmark, without transaction costs."""
    return ledger.equal_weight_benchmark(standard.returns(spark, data_dir))


def momentum_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily ledger of long-short momentum, with a transaction cost of 5 basis points."""
    return _build_strategy_ledger(LONG_SHORT_MOMENTUM, standard.bars(spark, data_dir))


def mean_reversion_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily ledger of mean reversion, with a transaction cost of 5 basis points."""
    return _build_strategy_ledger(BAND_REVERSION, standard.bars(spark, data_dir))


def risk_controlled_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily ledger of sector-neutral momentum with inverse-volatility sizing and a 5% position cap."""
    feature_names = "simple_ret", LONG_SHORT_MOMENTUM.signal, RiskControls.volatility
    with standard.cached_features(spark, data_dir, *feature_names) as panel:
        weights = checkpointed(
            risk_controlled_weights(
                panel, standard.universe(spark, data_dir), LONG_SHORT_MOMENTUM
            )
        )
        return checkpointed(
            with_exposure(ledger.backtest(weights, panel, keys=()), weights)
        )


def single_backtest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest one momentum and one mean-reversion configuration end to end and report metrics net of costs."""
    grid = {
        strategy.name: strategy for strategy in (LONG_SHORT_MOMENTUM, BAND_REVERSION)
    }
    return curves.with_metrics(
        sweep_prices(standard.bars(spark, data_dir), grid)
    ).selectExpr(
        "config_id AS strategy",
        "bigint(size(dates)) AS n_days",
        *METRICS,
        "mean_turnover AS turnover",
        "final_equity",
    )


def _build_strategy_ledger(strategy: Strategy, bars: DataFrame) -> DataFrame:
    # The curve is a single row, so coalesce to one partition to compound its daily returns without a shuffle.
    curve = sweep_prices(bars, {strategy.name: strategy}).coalesce(1)
    return with_equity(ledger.with_costs(curves.daily(curve).drop("net_ret")), ())
