"""Exploratory analysis of the market data, independent of any strategy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quantloom.jobs.audit import explore_tables
from quantloom.operators import exploration, factors, garch
from quantloom.operators.features import features, with_next_values, with_feature_ranks
from quantloom.operators.forecast import walk_forward_regression
from quantloom.operators.macro import with_macro
from quantloom.operators.walk_forward import TEST_YEARS
from quantloom.plans import standard
from quantloom.runtime import create_scratch_dir


def market_exploration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize return moments, the top sector by dollar volume, peak volatility and VIX correlation in one row."""
    bars = standard.bars(spark, data_dir)
    universe = standard.universe(spark, data_dir)
    return explore_tables(
        bars,
        universe,
        standard.read_daily_macro(spark, data_dir),
        create_scratch_dir(spark, "exploration"),
    )


def coverage_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each year's trading days on which each ticker has a bar."""
    return exploration.coverage_by_year(standard.bars(spark, data_dir))


def sector_dollar_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average daily dollar volume per sector."""
    return exploration.sector_dollar_volume(
        standard.bars(spark, data_dir), standard.universe(spark, data_dir)
    )


def return_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the first four moments of all daily log returns."""
    return exploration.return_moments(
        features(standard.bars(spark, data_dir), "log_ret")
    )


def return_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of all daily log returns with a bin width of 0.5%."""
    return exploration.return_histogram(
        features(standard.bars(spark, data_dir), "log_ret")
    )


def approx_return_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, maximum and approximate tail quantiles of log returns per year."""
    returns = features(standard.bars(spark, data_dir), "log_ret").selectExpr(
        "year(date) AS year", "log_ret"
    )
    quantiles = {"q001": 0.001, "q01": 0.01, "q50": 0.5, "q99": 0.99, "q999": 0.999}
    tails = exploration.approximate_quantiles(
        returns, "year", "log_ret", quantiles, accuracy=10_000
    )
    return tails.withColumnsRenamed({"minimum": "min_ret", "maximum": "max_ret"})


def volatility_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median of 20-bar volatility per date as a measure of market stress."""
    return exploration.volatility_regime(
        features(standard.bars(spark, data_dir), "vol_20d")
    )


def approx_volatility_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate 10th, 50th and 90th percentiles of 20-bar volatility per date."""
    volatility = features(standard.bars(spark, data_dir), "vol_20d")
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    daily_quantiles = exploration.approximate_quantiles(
        volatility, "date", "vol_20d", quantiles, accuracy=500
    )
    return daily_quantiles.drop("minimum", "maximum")


def volatility_regime_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster dates by median volatility into calm (0), normal (1) and stressed (2) regimes."""
    return exploration.cluster_regimes(volatility_regime(spark, data_dir))


def macro_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between median realized volatility and implied volatility (VIX)."""
    regime = with_macro(
        volatility_regime(spark, data_dir), standard.read_daily_macro(spark, data_dir)
    )
    return exploration.macro_correlation(regime)


def momentum_decile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate next-bar returns by year and 252-bar momentum decile to test whether momentum predicts returns."""
    panel = with_next_values(
        features(standard.bars(spark, data_dir), "mom_252d", "simple_ret"), "simple_ret"
    )
    return exploration.decile_outcomes(
        with_feature_ranks(panel, ["mom_252d"]), "mom_252d_rank", "next_simple_ret"
    )


def return_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a yearly walk-forward linear regression of next-bar log returns on four features."""
    panel = features(
        standard.bars(spark, data_dir),
        "log_ret",
        "mom_252d",
        "bb_pct",
        "rsi_14",
        "vol_20d",
    )
    # Assign each example to the year of its target so that test returns never leak into the training set.
    examples = with_feature_ranks(
        with_next_values(panel, "log_ret", "date")
    ).selectExpr("*", "year(next_date) AS year")
    predictors = ("mom_252d_rank", "bb_pct_rank", "rsi_14", "vol_20d")
    return walk_forward_regression(examples, predictors, "next_log_ret", TEST_YEARS)


def market_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-ticker loadings and explained variance for the top five common factors of adjusted returns."""
    return factors.market_factors(_load_adjusted_returns(spark, data_dir))


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH model per ticker and forecast volatility over 1-bar and 20-bar horizons."""
    return garch.volatility_forecast(
        garch.fit_garch(_load_adjusted_returns(spark, data_dir))
    )


def _load_adjusted_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return features(standard.bars(spark, data_dir), "log_ret", price="adj_close")
