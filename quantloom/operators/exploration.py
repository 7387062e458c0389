"""Exploratory analysis of a panel: coverage, liquidity, return distributions and volatility regimes."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from quantloom.functions.scalars import double, to_columns, unit_interval_bin
from quantloom.operators.cross_section import compute_medians
from quantloom.operators.joins import lookup_join
from quantloom.operators.metrics import compute_moments
from quantloom.operators.reporting import attach_summaries
from quantloom.runtime import broadcast_daily, checkpointed


def coverage_by_year(bars: DataFrame) -> DataFrame:
    """Return the bar count, the panel's number of trading dates and their ratio, per ticker and year."""
    ticker_dates = bars.selectExpr("ticker", "date", "year(date) AS year")
    calendar = ticker_dates.groupBy("year").agg(
        *to_columns("count(DISTINCT date) AS calendar_days")
    )
    return (
        ticker_dates.groupBy("ticker", "year")
        .agg(*to_columns("count(*) AS n_days"))
        .join(broadcast_daily(calendar), "year")
        .selectExpr(
            "ticker",
            "year",
            "n_days",
            "calendar_days",
            "n_days / calendar_days AS coverage",
        )
    )


def sector_dollar_volume(bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Return the average daily dollar volume per sector. Tickers missing from ``universe`` have a null sector."""
    ticker_sectors = checkpointed(
        bars.select("ticker").distinct().join(universe, "ticker", "left")
    )
    daily = (
        lookup_join(bars, ticker_sectors, ["ticker"], "date")
        .groupBy("sector", "date")
        .agg(*to_columns("sum(close * volume) AS dollar_volume"))
    )
    agg_exprs = (
        "count(ticker) AS n_tickers",
        "count(date) AS n_dates",
        "avg(dollar_volume) AS avg_dollar_volume",
    )
    return (
        daily.unionByName(ticker_sectors, allowMissingColumns=True)
        .groupBy("sector")
        .agg(*to_columns(*agg_exprs))
    )


def return_moments(features: DataFrame) -> DataFrame:
    """Return one row with the count, mean, standard deviation, skewness and excess kurtosis of pooled ``log_ret``."""
    return compute_moments(features, (), "log_ret").toDF(
        "n_returns", "mean_ret", "sd_ret", "skewness", "excess_kurtosis"
    )


def return_histogram(features: DataFrame, bin_width: float = 0.005) -> DataFrame:
    """Return the count and share of ``log_ret`` values per bin. Bin 0 starts at 0 and the tails are not clipped."""
    return (
        features.where("log_ret IS NOT NULL")
        .groupBy(*to_columns(f"floor(log_ret / {double(bin_width)}) AS bin"))
        .agg(*to_columns("count(*) AS n"))
        .selectExpr("*", "n / sum(n) OVER () AS share")
    )


def approximate_quantiles(
    df: DataFrame, key: str, column: str, quantiles: Mapping[str, float], accuracy: int
) -> DataFrame:
    """Return the exact ``n``, ``minimum`` and ``maximum`` and the approximate ``quantiles`` of ``column`` per ``key``.

    Each estimate is an observed value with a rank error of at most ``n / accuracy``. Only the sketches are shuffled.
    """
    probabilities = ", ".join(map(double, quantiles.values()))
    return (
        df.where(f"{column} IS NOT NULL")
        .groupBy(key)
        .agg(
            *to_columns(
                "count(*) AS n",
                f"min({column}) AS minimum",
                f"percentile_approx({column}, array({probabilities}), {accuracy}) AS estimates",
                f"max({column}) AS maximum",
            )
        )
        .selectExpr(
            key,
            "n",
            "minimum",
            *(f"estimates[{i}] AS {name}" for i, name in enumerate(quantiles)),
            "maximum",
        )
    )


def volatility_regime(
    features: DataFrame, column: str = "vol_20d", split: bool | None = None
) -> DataFrame:
    """Measure market stress per date as the exact ``median_vol`` of the ``n_tickers`` with a non-null volatility."""
    daily_medians = compute_medians(features, ["date"], column, split)
    return daily_medians.selectExpr(
        "date", "n_values AS n_tickers", "median AS median_vol"
    )


def macro_correlation(
    regime_with_macro: DataFrame, series: str = "vixcls"
) -> DataFrame:
    """Return one row with the Pearson ``correlation`` of ``median_vol`` and ``series``, null if either is constant."""
    stddev_product = f"stddev_samp(median_vol) * stddev_samp({series})"
    return regime_with_macro.dropna(subset=["median_vol", series]).selectExpr(
        f"try_divide(covar_samp(median_vol, {series}), {stddev_product}) AS correlation",
        "count(*) AS n_pairs",
    )


def market_summary(
    features: DataFrame, sectors: DataFrame, regime_with_macro: DataFrame
) -> DataFrame:
    """Return one row with the return moments, top sector by dollar volume, peak volatility and VIX correlation."""
    top_sector = sectors.where("sector IS NOT NULL").selectExpr(
        "min_by(sector, struct(-avg_dollar_volume, sector)) AS top_sector"
    )
    peak_vol = regime_with_macro.where("median_vol IS NOT NULL").selectExpr(
        "max(median_vol) AS peak_vol",
        "min_by(date, struct(-median_vol, date)) AS peak_vol_date",
    )
    vix_corr = macro_correlation(regime_with_macro).withColumnRenamed(
        "correlation", "vix_corr"
    )
    return attach_summaries(return_moments(features), top_sector, peak_vol, vix_corr)


def decile_outcomes(ranked: DataFrame, rank_col: str, outcome_col: str) -> DataFrame:
    """Return the count, mean and hit rate (share above 0) of ``outcome_col`` per year and decile of ``rank_col``."""
    return (
        ranked.dropna(subset=[rank_col, outcome_col])
        .groupBy(
            *to_columns(
                "year(date) AS year", f"{unit_interval_bin(rank_col, 10)} AS decile"
            )
        )
        .agg(
            *to_columns(
                "count(*) AS n",
                f"avg({outcome_col}) AS mean_next_ret",
                f"avg(int({outcome_col} > 0)) AS hit_rate",
            )
        )
    )


def cluster_regimes(regime: DataFrame, n_regimes: int = 3) -> DataFrame:
    """Cluster the dates of :func:`volatility_regime` into ``n_regimes`` regimes, numbered by ascending ``centre``.

    The input has only one value per date, so it fits in a single task. In one dimension the clustering with the
    least squared error can be found exactly, which avoids the dependence of k-means on its initialization.
    """

    def assign_regimes(daily_vol: pd.DataFrame) -> pd.DataFrame:
        daily_vol = daily_vol.sort_values("date")
        values, value_indices, counts = np.unique(
            daily_vol["median_vol"], return_inverse=True, return_counts=True
        )
        breaks = _least_squares_breaks(values, counts, min(n_regimes, len(values)))
        daily_vol["regime"] = np.searchsorted(breaks, value_indices, side="right")
        daily_vol["centre"] = daily_vol.groupby("regime")["median_vol"].transform(
            "mean"
        )
        return daily_vol

    daily_vol = regime.select("date", "median_vol").dropna()
    return daily_vol.groupBy().applyInPandas(
        assign_regimes, "date date, median_vol double, regime int, centre double"
    )


def _least_squares_breaks(
    values: np.ndarray, counts: np.ndarray, n_clusters: int
) -> list[int]:
    """Find the indices that split sorted ``values`` into ``n_clusters`` segments by dynamic programming over prefixes.

    Minimizing the squared error is equivalent to maximizing the sum of ``total ** 2 / weight`` over the segments.
    The last segment of a longer prefix never starts earlier, which allows divide and conquer: solving the middle
    prefix first halves the search range for the others.
    """
    weight, total = (
        np.append(0.0, np.cumsum(terms))
        for terms in (counts, counts * (values - values.mean()))
    )
    best = np.append(-np.inf, total[1:] ** 2 / weight[1:])
    breaks: list[list[int]] = [[] for _ in best]
    for _ in range(n_clusters - 1):
        prev_best = best.copy()
        prev_breaks = breaks.copy()
        stack = [(1, len(values), 0, len(values))]
        while stack:
            min_stop, max_stop, min_start, max_start = stack.pop()
            if min_stop <= max_stop:
                stop = (min_stop + max_stop) // 2
                starts = np.arange(min_start, min(max_start + 1, stop))
                scores = prev_best[starts] + (total[stop] - total[starts]) ** 2 / (
                    weight[stop] - weight[starts]
                )
                start = int(starts[scores.argmax()])
                best[stop], breaks[stop] = scores.max(), [*prev_breaks[start], start]
                stack += [
                    (min_stop, stop - 1, min_start, start),
                    (stop + 1, max_stop, start, max_start),
                ]
    return breaks[-1]
