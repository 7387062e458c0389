"""Parameters and derived inputs shared by several queries."""

from __future__ import annotations

import datetime
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from quantloom.operators.features import features
from quantloom.operators.ledger import deduplicate_weights
from quantloom.operators.macro import daily_macro
from quantloom.operators.mean_reversion import MeanReversion, TradingRules
from quantloom.operators.momentum import Momentum
from quantloom.operators.universe import normalize_members, tickers_in
from quantloom.runtime import cached
from quantloom.sources.tables import read_table

RUN_DATE = datetime.date(2026, 4, 30)

LONG_SHORT_MOMENTUM = Momentum("mom_126d", top_pct=0.1, rebalance_days=63)
LONG_ONLY_MOMENTUM = Momentum(
    "mom_126d", top_pct=0.05, rebalance_days=63, side="long_only"
)
BAND_REVERSION = MeanReversion("bb_pct", entry_z=2.0, exit_z=0.0, max_holding_days=20)

# Strategy parameters for the precomputed scores in the signal_scores table.
SCORE_DECILES = Momentum("score", top_pct=0.1, rebalance_days=5)
SCORE_RULES = TradingRules(entry_z=1.5, exit_z=0.5, max_holding_days=10)


def bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_bars")


def returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return features(bars(spark, data_dir), "simple_ret")


def cached_features(
    spark: SparkSession, data_dir: str, *feature_names: str
) -> AbstractContextManager[DataFrame]:
    return cached(features(bars(spark, data_dir), *feature_names))


def read_vendor_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vendor_bars")


def requested(spark: SparkSession, data_dir: str) -> DataFrame:
    return tickers_in(read_table(spark, data_dir, "ticker_lines"))


def universe(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_members(read_table(spark, data_dir, "constituents"))


def read_daily_macro(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_macro(read_table(spark, data_dir, "macro_obs"), RUN_DATE)


def read_signal_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "signal_scores")


def weights(spark: SparkSession, data_dir: str, *partition_by: str) -> DataFrame:
    """Read the target weights, deduplicated by portfolio, date and ticker.

    Pass a subset of these keys as ``partition_by`` to repartition and deduplicate in a single shuffle.
    """
    raw_weights = read_table(spark, data_dir, "target_weights")
    return deduplicate_weights(
        raw_weights.repartition(*partition_by) if partition_by else raw_weights
    ).drop("n_repeats")
