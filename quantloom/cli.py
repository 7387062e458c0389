"""Command-line interface. Each command is a function whose parameters after ``spark`` become its options."""

from __future__ import annotations

import argparse
import datetime
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from quantloom.functions.ratios import TRADING_DAYS
from quantloom.jobs import (
    audit,
    features,
    macro,
    models,
    prices,
    research,
    sweeps,
    universe,
    validation,
)
from quantloom.jobs.price_versions import build_versions, get_prices_as_of
from quantloom.jobs.requests import process_backtest_requests
from quantloom.operators import frictions, ledger, liquidity, walk_forward
from quantloom.operators.effective_trials import evaluate_studies
from quantloom.operators.indicators import traded_value, with_indicators
from quantloom.operators.ledger import DEFAULT_COST_BPS
from quantloom.operators.liquidity import Limits
from quantloom.operators.mean_reversion import TradingRules
from quantloom.operators.momentum import Momentum
from quantloom.operators.reality_check import BootstrapConfig
from quantloom.plans.catalog import QUERIES
from quantloom.runtime import cached, checkpointed, session
from quantloom.sources import schemas
from quantloom.sources.feature_store import read_features
from quantloom.sources.reports import write_results, write_table
from quantloom.sources.ticker_files import read_tickers
from quantloom.streaming.deliveries import upsert_prices
from quantloom.streaming.features import extend_features
from quantloom.streaming.landing import catch_up, read_landing_stream
from quantloom.streaming.orders import emit_orders
from quantloom.streaming.quality import monitor_quality
from quantloom.streaming.sessions import DownloadSessions
from quantloom.streaming.standings import mark_to_market
from quantloom.sweeps.grid import (
    BASELINE_MOMENTUM_AXES,
    BASELINE_REVERSION_AXES,
    Axes,
    extended_grid,
)


def prices_as_of(
    spark: SparkSession, versions: str, times: list[datetime.datetime], output: str
) -> None:
    """Write a point-in-time snapshot of the price versions table for each given timestamp."""
    write_table(get_prices_as_of(spark, versions, times), output)


def backtest(
    spark: SparkSession,
    features: str,
    weights: str,
    output: str,
    cost_bps: float = DEFAULT_COST_BPS,
) -> None:
    """Backtest every portfolio in a table of target weights and write the daily ledgers."""
    weights_df = spark.read.schema(schemas.TARGET_WEIGHTS).parquet(weights)
    market_df = read_features(spark, features, features=["simple_ret"])
    write_table(
        ledger.backtest(
            ledger.deduplicate_weights(weights_df), market_df, cost_bps=cost_bps
        ),
        output,
    )


def limited_backtest(
    spark: SparkSession,
    features: str,
    weights: str,
    output: str,
    aum: float = Limits.aum,
    max_turnover: float = Limits.turnover,
    max_participation: float = Limits.participation,
    cost_bps: float = DEFAULT_COST_BPS,
) -> None:
    """Backtest target weights under turnover and participation limits, and write the trades and daily ledger."""
    weights_df = ledger.deduplicate_weights(
        spark.read.schema(schemas.TARGET_WEIGHTS).parquet(weights)
    )
    features_df = read_features(
        spark, features, features=["close", "volume", "simple_ret"]
    )
    limits = Limits(max_turnover, max_participation, aum)
    portfolios = liquidity.follow_targets(
        weights_df, with_indicators(features_df, traded_value()), limits
    )
    write_table(portfolios.trades(), f"{output}/trades")
    write_table(portfolios.ledger(cost_bps), f"{output}/ledger")


def sweep(
    spark: SparkSession,
    features: str,
    output: str,
    momentum: Axes = BASELINE_MOMENTUM_AXES,
    mean_reversion: Axes = BASELINE_REVERSION_AXES,
    cost_bps: float = DEFAULT_COST_BPS,
    risk_free: float = 0.0,
    periods: int = TRADING_DAYS,
) -> None:
    """Backtest a parameter grid on the feature store. Axes are JSON objects of lists; pass {} to skip a strategy."""
    panel = read_features(spark, features)
    sweeps.baseline_sweep(
        panel, output, momentum, mean_reversion, cost_bps, risk_free, periods
    )


def requests(
    spark: SparkSession,
    features: str,
    configs: str,
    output: str,
    cost_bps: float = DEFAULT_COST_BPS,
) -> None:
    """Backtest new and changed submitted configurations and upsert them into a persistent results table."""
    configs_df = spark.read.schema(schemas.SWEEP_CONFIGS).parquet(configs)
    process_backtest_requests(
        read_features(spark, features), configs_df, output, cost_bps
    )


def validate(
    spark: SparkSession,
    features: str,
    output: str,
    first_year: int = walk_forward.TEST_YEARS[0],
    last_year: int = walk_forward.TEST_YEARS[-1],
) -> None:
    """Run walk-forward validation on 180 momentum configurations and write yearly, verdict and friction reports."""
    grid = extended_grid()
    oos_df = validation.backtest_out_of_sample(
        read_features(spark, features), grid, range(first_year, last_year + 1)
    )
    validation.save_test_years(oos_df, grid, f"{output}/years")
    write_results(walk_forward.verdict(oos_df), f"{output}/verdict", "n_years")
    write_results(
        frictions.compare_friction_layers(oos_df), f"{output}/frictions", "layer"
    )


def reality_check(
    spark: SparkSession,
    features: str,
    output: str,
    resamples: int = BootstrapConfig.resamples,
    restart_chance: float = BootstrapConfig.restart_chance,
    seed: int = BootstrapConfig.seed,
) -> None:
    """Write bootstrap p-values for the excess returns of 180 momentum configurations over the market."""
    bootstrap = BootstrapConfig(resamples, restart_chance, seed)
    p_values_df = validation.bootstrap_excess_returns(
        read_features(spark, features), extended_grid(), bootstrap
    )
    write_results(p_values_df, output, "p_adjusted", "config_id")


def effective_trials(spark: SparkSession, returns: str, output: str) -> None:
    """Write each study's effective number of independent trials and its best trial's deflated Sharpe ratio."""
    write_table(
        evaluate_studies(spark.read.schema(schemas.TRIAL_RETURNS).parquet(returns)),
        output,
    )


def check_claims(
    spark: SparkSession, returns: str, output: str, sharpe: list[float], trials: int = 0
) -> None:
    """Test claimed annualized Sharpe ratios against each trial's returns. Trial count defaults to the study size."""
    returns_df = spark.read.schema(schemas.TRIAL_RETURNS).parquet(returns)
    write_table(
        validation.check_sharpe_claims(returns_df, sharpe, trials or None), output
    )


def capacity(
    spark: SparkSession,
    features: str,
    output: str,
    side: str,
    lookback_col: str,
    top_pct: float,
    rebalance_days: int,
) -> None:
    """Write one momentum configuration's performance net of market impact at increasing fund sizes."""
    strategy = Momentum(lookback_col, top_pct, rebalance_days, side)
    features_df = read_features(
        spark, features, features=["close", "volume", "simple_ret", lookback_col]
    )
    with cached(with_indicators(features_df, traded_value())) as market_df:
        validation.run_capacity_study(
            validation.trading_days(market_df, strategy), output
        )


def query(spark: SparkSession, name: str, data_dir: str, output: str = "") -> None:
    """Run a predefined query on a data directory, and write the result as Parquet or show its first rows."""
    result_df = QUERIES[name](spark, data_dir)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=False)


def stream_prices(
    spark: SparkSession, landed: str, store: str, checkpoint: str
) -> None:
    """Upsert the downloads that have landed since the last run into the price store."""
    catch_up(
        spark,
        upsert_prices(
            read_landing_stream(spark, landed, schemas.VENDOR_BARS), store, checkpoint
        ),
    )


def stream_quality(
    spark: SparkSession, landed: str, output: str, checkpoint: str
) -> None:
    """Update the data quality counts with the downloads that have landed since the last run."""
    catch_up(
        spark,
        monitor_quality(
            read_landing_stream(spark, landed, schemas.VENDOR_BARS), output, checkpoint
        ),
    )


def stream_sessions(
    spark: SparkSession,
    landed: str,
    output: str,
    checkpoint: str,
    pause_hours: float = 72,
    late_hours: float = 24,
) -> None:
    """Log the downloads that have landed since the last run, and close the sessions that have ended."""
    sessions = DownloadSessions(
        spark, output, *(datetime.timedelta(hours=h) for h in (pause_hours, late_hours))
    )
    catch_up(
        spark,
        sessions.log_arrivals(
            read_landing_stream(spark, landed, schemas.VENDOR_BARS), checkpoint
        ),
    )
    catch_up(spark, sessions.close_sessions(checkpoint))


def stream_features(
    spark: SparkSession, bars: str, output: str, checkpoint: str
) -> None:
    """Append rolling features for the bars that have landed since the last run."""
    catch_up(
        spark,
        extend_features(
            read_landing_stream(spark, bars, schemas.BARS), output, checkpoint
        ),
    )


def stream_orders(
    spark: SparkSession,
    scores: str,
    output: str,
    checkpoint: str,
    entry_z: float,
    exit_z: float,
    max_holding_days: int,
) -> None:
    """Append the orders triggered by the signal scores that have landed since the last run."""
    rules = TradingRules(entry_z, exit_z, max_holding_days)
    catch_up(
        spark,
        emit_orders(
            read_landing_stream(spark, scores, schemas.SIGNAL_SCORES),
            rules,
            output,
            checkpoint,
        ),
    )


def stream_standings(
    spark: SparkSession,
    bars: str,
    weights: str,
    tickers_file: str,
    output: str,
    checkpoint: str,
) -> None:
    """Mark portfolios to market using bars that have landed since the last run. Only listed tickers are tradable."""
    weights_df = ledger.deduplicate_weights(
        spark.read.schema(schemas.TARGET_WEIGHTS).parquet(weights)
    )
    tradable_df = checkpointed(
        ledger.priced_weights(weights_df, read_tickers(spark, tickers_file))
    )
    catch_up(
        spark,
        mark_to_market(
            read_landing_stream(spark, bars, schemas.BARS),
            tradable_df,
            output,
            checkpoint,
        ),
    )


COMMANDS: dict[str, Callable] = {
    "universe": universe.build_universe,
    "prices": prices.load_prices,
    "price-versions": build_versions,
    "prices-as-of": prices_as_of,
    "macro": macro.build_macro,
    "features": features.build_features,
    "refresh-features": features.refresh_features,
    "audit": audit.audit_layers,
    "explore": audit.explore_layers,
    "corporate-actions": models.save_corporate_actions,
    "factors": models.save_factors,
    "forecast-volatility": models.save_volatility_forecasts,
    "backtest": backtest,
    "limited-backtest": limited_backtest,
    "sweep": sweep,
    "requests": requests,
    "validate": validate,
    "reality-check": reality_check,
    "effective-trials": effective_trials,
    "check-claims": check_claims,
    "capacity": capacity,
    "research": research.run_research,
    "query": query,
    "stream-prices": stream_prices,
    "stream-quality": stream_quality,
    "stream-sessions": stream_sessions,
    "stream-features": stream_features,
    "stream-orders": stream_orders,
    "stream-standings": stream_standings,
}

_ARGPARSE_KWARGS_BY_TYPE = {
    "str": {},
    "int": {"type": int},
    "float": {"type": float},
    "list[float]": {"type": float, "nargs": "+"},
    "bool": {"action": "store_true"},
    "datetime.date": {"type": datetime.date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "list[datetime.datetime]": {
        "type": datetime.datetime.fromisoformat,
        "nargs": "+",
        "metavar": "YYYY-MM-DDTHH:MM",
    },
    "Axes": {"type": json.loads, "metavar": "JSON"},
}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("quantloom").setLevel(logging.INFO)
    COMMANDS[options.pop("command")](session(), **options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quantloom", description="Strategy research on daily prices."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, handler in COMMANDS.items():
        description = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(handler).parameters.values())[1:]:
            kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            if (handler, parameter.name) == (query, "name"):
                kwargs |= {
                    "choices": QUERIES,
                    "metavar": "NAME",
                    "help": ", ".join(QUERIES),
                }
            flag = f"--{parameter.name.replace('_', '-')}"
            subparser.add_argument(
                flag, **_ARGPARSE_KWARGS_BY_TYPE[parameter.annotation], **kwargs
            )
    return parser
