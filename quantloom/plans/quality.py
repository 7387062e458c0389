"""Data quality audits of the price and feature layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quantloom.jobs.audit import audit_tables
from quantloom.operators import audit
from quantloom.operators.corporate_actions import find_corporate_actions
from quantloom.operators.features import features, with_feature_ranks
from quantloom.plans import standard
from quantloom.runtime import create_scratch_dir
from quantloom.sources.reports import write_table


def data_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of table sizes, coverage, nulls, halts and outliers, and log the details."""
    daily_macro = write_table(
        standard.read_daily_macro(spark, data_dir),
        f"{create_scratch_dir(spark, 'audit')}/macro",
    )
    return audit_tables(standard.bars(spark, data_dir), daily_macro).summary


def ordered_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five bars ordered by ticker and date."""
    return audit.preview(standard.bars(spark, data_dir), "ticker", "date")


def ticker_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each ticker's date coverage to find late listings, histories that end early, and gaps."""
    return audit.ticker_coverage(standard.bars(spark, data_dir))


def shortest_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five tickers with the fewest bars."""
    return audit.shortest_histories(_audit_per_ticker(spark, data_dir), 5)


def null_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the price store."""
    return audit.null_census(audit.bar_counts(standard.bars(spark, data_dir)))


def most_halted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five tickers with the most zero-volume bars."""
    return audit.worst_tickers(_audit_per_ticker(spark, data_dir), "n_halts", 5)


def most_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten tickers with the most absolute daily returns above 50%."""
    return audit.worst_tickers(_audit_per_ticker(spark, data_dir), "n_outliers", 10)


def split_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the adjusted close to classify each absolute return above 50% as a stock split or a real price move."""
    return audit.trace_jumps(standard.bars(spark, data_dir))


def corporate_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each ticker's splits and dividends from persistent adjusted-close shifts, ignoring rounding noise."""
    return find_corporate_actions(standard.bars(spark, data_dir))


def feature_bounds_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each ticker's bars with an out-of-range RSI or implausible 252-bar momentum."""
    return audit.feature_bounds(
        features(standard.bars(spark, data_dir), "rsi_14", "mom_252d")
    )


def rank_uniformity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a ten-bin histogram of the momentum rank from a deterministic 5% sample."""
    return audit.rank_uniformity(
        with_feature_ranks(
            features(standard.bars(spark, data_dir), "mom_252d"), ["mom_252d"]
        )
    )


def _audit_per_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.per_ticker(audit.bar_counts(standard.bars(spark, data_dir)))
