"""Performance ratios computed from the summary statistics of a return series.

An undefined ratio is NaN, and a zero-risk series gives infinity. Ratios are never null.
"""

from __future__ import annotations

from quantloom.functions.scalars import INFINITY, NAN, double, normal_quantile

TRADING_DAYS = 252
BASIS_POINTS = 10_000

_ZERO_VARIANCE_TOLERANCE = double(1e-12)
_NEGLIGIBLE_PROBABILITY = double(1e-9)
_EULER_MASCHERONI = double(0.5772156649)


def sharpe(mean: str, stddev: str, periods: int = TRADING_DAYS) -> str:
    """Compute the annualized Sharpe ratio from the mean and sample standard deviation.

    A constant series gives +infinity, or NaN if it is all zero.
    """
    return f"""CASE
        WHEN {stddev} >= {_ZERO_VARIANCE_TOLERANCE} * greatest(abs({mean}), 1) THEN {mean} / {stddev} * sqrt({periods})
        WHEN {mean} != 0 THEN {INFINITY}
        ELSE {NAN} END"""


def sortino(mean: str, downside_dev: str, periods: int = TRADING_DAYS) -> str:
    """Compute the annualized Sortino ratio. ``downside_dev`` is the root mean square of negative returns only."""
    return f"""CASE
        WHEN {downside_dev} > 0 THEN {mean} / {downside_dev} * sqrt({periods})
        WHEN {mean} > 0 THEN {INFINITY}
        ELSE {NAN} END"""


def drawdown(equity: str, peak: str) -> str:
    return f"coalesce(try_divide({equity}, {peak}) - 1, {NAN})"


def cagr(first: str, last: str, count: str, periods: int = TRADING_DAYS) -> str:
    """Compute the compound annual growth rate between the first and last of ``count`` equity values."""
    return f"IF({count} > 1 AND {first} > 0, pow({last} / {first}, {periods} / ({count} - 1)) - 1, {NAN})"


def calmar(annual_return: str, max_drawdown: str) -> str:
    return f"coalesce(try_divide({annual_return}, abs({max_drawdown})), {NAN})"


def expected_max_normal(n_trials: str) -> str:
    """Estimate the expected maximum of ``n_trials`` standard normal draws (Bailey and López de Prado, 2014)."""
    return (
        f"((1 - {_EULER_MASCHERONI}) * {normal_quantile(f'1 - 1 / {n_trials}')}"
        f" + {_EULER_MASCHERONI} * {normal_quantile(f'1 - 1 / ({n_trials} * e())')})"
    )


def sharpe_ratio_variance(
    ratio: str, count: str, stddev: str, skewness: str, kurtosis: str
) -> str:
    """Compute ``count - 1`` times the variance of a per-period Sharpe ``ratio``, adjusted for skewness and kurtosis.

    ``skewness`` and ``kurtosis`` are Spark's population statistics and are rescaled to the sample standard deviation.
    The result is NaN for fewer than ten returns, constant returns or a non-positive variance.
    """
    correction = f"try_divide({count} - 1, {count})"
    skew = f"{skewness} * pow({correction}, 1.5D)"
    excess_kurtosis = f"(({kurtosis} + 3) * pow({correction}, 2) - 3)"
    variance = f"(1 - {skew} * {ratio} + {excess_kurtosis} / 4 * pow({ratio}, 2))"
    return f"IF({count} >= 10 AND {stddev} >= {_ZERO_VARIANCE_TOLERANCE} AND {variance} > 0, {variance}, {NAN})"


def zero_if_negligible(probability: str) -> str:
    return f"IF({probability} < {_NEGLIGIBLE_PROBABILITY}, 0D, {probability})"
