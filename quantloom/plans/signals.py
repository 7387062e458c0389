"""Queries that convert signals into positions and target weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quantloom.operators import cross_section, mean_reversion, momentum
from quantloom.plans import standard
from quantloom.plans.standard import (
    BAND_REVERSION,
    LONG_ONLY_MOMENTUM,
    LONG_SHORT_MOMENTUM,
)
from quantloom.runtime import checkpointed


def valid_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input scores that are neither null nor NaN."""
    return cross_section.valid_signals(
        standard.read_signal_scores(spark, data_dir), "score"
    )


def cross_sectional_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentile rank of each input score within its date."""
    return cross_section.with_percent_ranks(
        standard.read_signal_scores(spark, data_dir), {"score_rank": "score"}
    ).drop("score")


def pooled_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores of the input scores over the whole panel."""
    return _compute_zscores(spark, data_dir, "pooled")


def daily_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores of the input scores within each date."""
    return _compute_zscores(spark, data_dir, "date")


def quantile_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily portfolio that is long the top decile of input scores and short the bottom decile."""
    return momentum.quantile_book(
        standard.read_signal_scores(spark, data_dir), standard.SCORE_DECILES
    )


def rebalance_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each signal date to the portfolio held on that date, rebalancing on every fifth date."""
    return momentum.rebalance_calendar(
        standard.read_signal_scores(spark, data_dir), standard.SCORE_DECILES
    )


def rebalanced_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build long-short holdings from the input scores, rebalanced on every fifth signal date and held in between."""
    return momentum.rebalanced_holdings(
        standard.read_signal_scores(spark, data_dir), standard.SCORE_DECILES
    )


def momentum_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily long-short weights for six-month momentum: 10% of tickers per side, rebalanced quarterly."""
    with standard.cached_features(spark, data_dir, LONG_SHORT_MOMENTUM.signal) as panel:
        return momentum.momentum_weights(panel, LONG_SHORT_MOMENTUM)


def long_only_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily long-only weights for six-month momentum: the top 5% of tickers, rebalanced quarterly."""
    with standard.cached_features(spark, data_dir, LONG_ONLY_MOMENTUM.signal) as panel:
        return momentum.momentum_weights(panel, LONG_ONLY_MOMENTUM)


def position_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the entry and exit rules to the input scores and return the dates each ticker is long or short."""
    return mean_reversion.position_states(
        standard.read_signal_scores(spark, data_dir), standard.SCORE_RULES, "score"
    )


def equal_weight_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily weights for the positions derived from the input scores, equal-weighted within each side."""
    return mean_reversion.equal_weight_sides(
        checkpointed(position_states(spark, data_dir))
    )


def mean_reversion_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily weights for the Bollinger Band mean-reversion strategy."""
    with standard.cached_features(spark, data_dir, BAND_REVERSION.signal) as panel:
        return mean_reversion.mean_reversion_weights(panel, BAND_REVERSION)


def mean_reversion_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the mean-reversion strategy's round-trip trades with their holding period, exit reason and return."""
    with standard.cached_features(
        spark, data_dir, "close", BAND_REVERSION.signal
    ) as panel:
        return checkpointed(mean_reversion.compute_round_trips(panel, BAND_REVERSION))


def _compute_zscores(
    spark: SparkSession, data_dir: str, scope: cross_section.Scope
) -> DataFrame:
    zscores = cross_section.with_zscore(valid_signals(spark, data_dir), "score", scope)
    return zscores.where("z IS NOT NULL").drop("score")
