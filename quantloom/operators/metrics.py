"""Performance metrics for many return series at once. Each key identifies a series with at most one row per ``date``.

Null and NaN returns are ignored, but a series with no valid returns still produces an output row.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import explode, expr, lit, product, struct

from quantloom.functions import ratios
from quantloom.functions.ratios import TRADING_DAYS
from quantloom.functions.scalars import (
    INFINITY,
    NAN,
    double,
    to_columns,
    nan_to_null,
    normal_cdf,
)
from quantloom.functions.windows import so_far
from quantloom.operators.joins import lookup_join
from quantloom.operators.reporting import attach_summaries
from quantloom.runtime import checkpointed

METRICS = ("sharpe", "sortino", "max_dd", "calmar", "cagr")
MOMENT_EXPRS = (
    "count(ret) AS n",
    "avg(ret) AS mean",
    "stddev_samp(ret) AS deviation",
    "skewness(ret) AS skewness",
    "kurtosis(ret) AS kurtosis",
)


def with_equity(
    returns: DataFrame,
    keys: Sequence[str],
    column: str = "net_ret",
    name: str = "equity",
    capital: float = 1.0,
) -> DataFrame:
    """Add the equity curve obtained by compounding ``capital``. Equity has no floor and may be zero or negative."""
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    compounded_df = returns.withColumn(
        name, product(expr(f"1 + {column}")).over(cumulative_window)
    )
    return compounded_df.withColumn(name, expr(f"{double(capital)} * {name} + 0D"))


def with_drawdown(equity_curves: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``peak``, the running maximum of ``equity`` starting from its first value, and the ``drawdown`` from it."""
    return equity_curves.selectExpr(
        "*", f"max(equity) {so_far(keys)} AS peak"
    ).selectExpr("*", f"{ratios.drawdown('equity', 'peak')} AS drawdown")


def compute_performance(
    returns: DataFrame,
    keys: Sequence[str],
    column: str = "net_ret",
    risk_free: float = 0.0,
    periods: int = TRADING_DAYS,
) -> DataFrame:
    """Compute ``n``, the five :data:`METRICS`, ``final_equity`` and ``min_equity`` for each series.

    ``risk_free`` is an annual rate. Selecting only ``sharpe`` and ``sortino`` prunes the sort from the query plan.
    """
    series_df = returns.selectExpr(*keys, "date", f"{nan_to_null(column)} AS ret")
    excess_ret = f"(ret - {double(risk_free / periods)})"
    summary = _summarize_equity(
        with_equity(series_df, keys, "ret"),
        keys,
        "ret",
        f"avg({excess_ret}) AS mean",
        "stddev_samp(ret) AS deviation",
        f"sqrt(avg({excess_ret} * {excess_ret}) FILTER (WHERE {excess_ret} < 0)) AS downside",
    )
    return with_ratios(summary, periods).select(
        *keys, "n", *METRICS, "final_equity", "min_equity"
    )


def compute_equity_performance(
    equity_curves: DataFrame,
    keys: Sequence[str],
    column: str = "equity",
    periods: int = TRADING_DAYS,
) -> DataFrame:
    """Compute ``n``, ``max_dd``, ``cagr`` and ``calmar`` per equity curve, for use when returns are unavailable."""
    summary = _summarize_equity(
        equity_curves.selectExpr(*keys, "date", f"{nan_to_null(column)} AS equity"),
        keys,
        "equity",
    )
    return _with_cagr_and_calmar(summary, periods).select(
        *keys, "n", "max_dd", "cagr", "calmar"
    )


def with_ratios(summary: DataFrame, periods: int = TRADING_DAYS) -> DataFrame:
    """Add performance ratios to a per-series summary of moments, first and final equity, and ``max_dd``."""
    return _with_cagr_and_calmar(summary, periods).selectExpr(
        "*",
        f"{ratios.sharpe('mean', 'deviation', periods)} AS sharpe",
        f"{ratios.sortino('mean', 'downside', periods)} AS sortino",
    )


def compute_moments(
    returns: DataFrame, keys: Sequence[str], column: str = "net_ret"
) -> DataFrame:
    """Compute ``n``, ``mean``, sample ``deviation``, and population ``skewness`` and excess ``kurtosis`` per series."""
    return (
        returns.selectExpr(*keys, f"{nan_to_null(column)} AS ret")
        .groupBy(*keys)
        .agg(*to_columns(*MOMENT_EXPRS))
    )


def with_deflated_sharpe(
    series_moments: DataFrame,
    trials: int | str,
    periods: int = TRADING_DAYS,
    sharpe: float | str | None = None,
) -> DataFrame:
    """Add ``dsr_prob``, the deflated Sharpe ratio, to the output of :func:`compute_moments`.

    This is the probability that a series outperforms the best of ``trials`` strategies with no skill. ``trials`` is a
    number or a column name; a single trial has no competitors and scores 1. ``sharpe`` is the annualized ratio to
    deflate, given as a number or a column name, and defaults to that of the series itself.
    """
    return _with_dsr_probability(
        _with_sharpe_threshold(series_moments, trials), sharpe, periods
    ).select(*series_moments.columns, "dsr_prob")


def deflate_sharpe_by_study(
    series_moments: DataFrame, study_col: str, periods: int = TRADING_DAYS
) -> DataFrame:
    """Add ``n_trials``, the number of series in the same study, and the ``dsr_prob`` for that number of trials."""
    deflated_df = _with_dsr_probability(
        _with_study_sharpe_threshold(series_moments, study_col), None, periods
    )
    return deflated_df.select(*series_moments.columns, "n_trials", "dsr_prob")


def check_claims(
    series_moments: DataFrame,
    study_col: str,
    claimed_sharpes: Sequence[float],
    trials: int | None = None,
    confidence: float = 0.95,
    periods: int = TRADING_DAYS,
) -> DataFrame:
    """Compute ``dsr_prob`` for each combination of a :func:`compute_moments` row and a ``claimed_sharpe``.

    ``n_trials`` is ``trials`` if given, otherwise the number of series in the study. ``days_needed`` is the minimum
    track record length for the claim to reach ``confidence``. It is infinite if the claim does not exceed the Sharpe
    ratio expected by chance.
    """
    if trials is None:
        threshold_df = _with_study_sharpe_threshold(series_moments, study_col)
    else:
        threshold_df = _with_sharpe_threshold(
            series_moments.selectExpr("*", f"{trials:d}L AS n_trials"), trials
        )
    claims_df = threshold_df.withColumn(
        "claimed_sharpe", explode(lit(sorted(set(map(float, claimed_sharpes)))))
    )
    min_track_record = (
        f"1 + _variance * pow({double(NormalDist().inv_cdf(confidence))} / _lead, 2)"
    )
    return _with_dsr_probability(claims_df, "claimed_sharpe", periods).selectExpr(
        *series_moments.columns,
        "claimed_sharpe",
        "n_trials",
        "dsr_prob",
        f"CASE WHEN isnan(dsr_prob) THEN {NAN} WHEN _lead > 0 THEN {min_track_record} ELSE {INFINITY} END AS days_needed",
    )


def _with_sharpe_threshold(df: DataFrame, trials: int | str) -> DataFrame:
    """Add ``_hurdle``, the expected maximum annualized Sharpe ratio of ``trials`` strategies with no skill.

    If ``trials`` is a number, the threshold is computed once rather than per row.
    """
    threshold_expr = f"IF({trials} >= 1, {ratios.expected_max_normal(f'greatest({trials}, 1)')}, {NAN}) AS _hurdle"
    if isinstance(trials, str):
        return df.selectExpr("*", threshold_expr)
    return attach_summaries(
        df, df.sparkSession.range(1, numPartitions=1).selectExpr(threshold_expr)
    )


def _with_study_sharpe_threshold(
    series_moments: DataFrame, study_col: str
) -> DataFrame:
    moments_df = checkpointed(series_moments)
    study_thresholds = _with_sharpe_threshold(
        moments_df.groupBy(study_col).agg(*to_columns("count(*) AS n_trials")),
        "n_trials",
    )
    return lookup_join(
        moments_df, study_thresholds, [study_col], struct(*moments_df.columns)
    )


def _with_dsr_probability(
    threshold_df: DataFrame, sharpe: float | str | None, periods: int
) -> DataFrame:
    """Add ``_lead`` (the per-period Sharpe ratio minus the threshold), the ratio's ``_variance``, and ``dsr_prob``."""
    if sharpe is None:
        period_sharpe = "try_divide(mean, deviation)"
    else:
        period_sharpe = f"({sharpe if isinstance(sharpe, str) else double(sharpe)} / sqrt({periods}))"
    variance = ratios.sharpe_ratio_variance(
        period_sharpe, "n", "deviation", "skewness", "kurtosis"
    )
    return (
        threshold_df.selectExpr(
            "*",
            f"{period_sharpe} - _hurdle / sqrt({periods}) AS _lead",
            f"{variance} AS _variance",
        )
        .selectExpr("*", f"coalesce(_lead * sqrt((n - 1) / _variance), {NAN}) AS _z")
        .selectExpr("*", f"{normal_cdf('_z')} AS _probability")
        .selectExpr("*", f"{ratios.zero_if_negligible('_probability')} AS dsr_prob")
    )


def _summarize_equity(
    equity_curves: DataFrame, keys: Sequence[str], value_col: str, *extra_aggs: str
) -> DataFrame:
    """Aggregate each curve into its first, final and minimum equity, maximum drawdown and ``extra_aggs``.

    The count, first and final equity, and drawdown use only the rows where ``value_col`` is not null.
    """
    not_null_filter = f"FILTER (WHERE {value_col} IS NOT NULL)"
    # NaN sorts above every number, so max() of the negated drawdowns propagates it, whereas min() would not.
    return (
        with_drawdown(equity_curves, keys)
        .groupBy(*keys)
        .agg(
            *to_columns(
                f"count({value_col}) AS n",
                f"min_by(equity, date) {not_null_filter} AS first_equity",
                f"max_by(equity, date) {not_null_filter} AS final_equity",
                "min(equity) AS min_equity",
                f"coalesce(0 - max(-drawdown) {not_null_filter}, {NAN}) AS max_dd",
                *extra_aggs,
            )
        )
    )


def _with_cagr_and_calmar(summary: DataFrame, periods: int) -> DataFrame:
    return summary.selectExpr(
        "*", f"{ratios.cagr('first_equity', 'final_equity', 'n', periods)} AS cagr"
    ).selectExpr("*", f"{ratios.calmar('cagr', 'max_dd')} AS calmar")
