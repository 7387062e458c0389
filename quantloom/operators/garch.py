"""Volatility forecasts from a GARCH(1, 1) model per ticker, fitted by maximum likelihood.

Let ``v`` be the variance of all returns and ``e`` a demeaned return. The conditional variance ``h`` starts at ``v``
and is updated after each return to ``v * (1 - alpha - beta) + alpha * e^2 + beta * h``.

A single outlier can make the likelihood multimodal, so local optimization from one starting point is not enough. The
fit runs a grid search over the feasible region and refines every local maximum. This is cheap because, for a fixed
``beta``, the conditional variances are linear in ``alpha``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quantloom.functions.ratios import TRADING_DAYS
from quantloom.functions.scalars import is_number
from quantloom.operators.histories import HistoryBatch, map_histories
from quantloom.runtime import estimate_task_count
from quantloom.sources.schemas import double_columns_ddl

_FIT_COLUMNS = ("variance", "alpha", "beta", "log_likelihood", "next_variance")
_MIN_VARIANCE = 1e-12
# Number of grid points for each parameter, and the resolution below which it is effectively 0.
_ALPHA_POINTS, _ALPHA_GRAIN = 20, 1e-4
_BETA_POINTS, _BETA_GRAIN = 32, 1e-3


def fit_garch(
    returns: DataFrame,
    column: str = "log_ret",
    min_returns: int = 252,
    max_persistence: float = 0.999,
) -> DataFrame:
    """Return ``n``, ``variance``, ``alpha``, ``beta``, ``log_likelihood`` and ``next_variance`` for each ticker.

    Null and NaN returns are dropped. Tickers with constant returns or fewer than ``min_returns`` are skipped.
    ``alpha`` and ``beta`` are non-negative and sum to at most ``max_persistence``.
    """
    if not 0 < max_persistence < 1:
        raise ValueError(
            f"The highest persistence must lie between 0 and 1, not at {max_persistence}."
        )

    def fit_batch(batch: HistoryBatch) -> Iterator[pa.Table]:
        series = np.split(batch.numbers(column), batch.bounds[1:-1])
        eligible = [
            i
            for i, values in enumerate(series)
            if len(values) >= min_returns and values.var() > _MIN_VARIANCE
        ]
        models = np.array(
            [fit_series(series[i], max_persistence) for i in eligible]
        ).reshape(-1, len(_FIT_COLUMNS))
        tickers = batch.rows["ticker"].take(batch.bounds[eligible])
        yield pa.table(
            [tickers, np.diff(batch.bounds)[eligible], *models.T],
            ["ticker", "n", *_FIT_COLUMNS],
        )

    valid_returns = returns.where(is_number(column)).select("ticker", "date", column)
    schema = f"ticker string, n long, {double_columns_ddl(*_FIT_COLUMNS)}"
    return map_histories(
        valid_returns, fit_batch, schema, estimate_task_count(returns.sparkSession)
    )


def volatility_forecast(
    models: DataFrame, horizon: int = 20, periods: int = TRADING_DAYS
) -> DataFrame:
    """Replace the variances from :func:`fit_garch` with annualized next-bar, ``horizon``-bar and long-run volatilities.

    The gap between the expected and long-run variance decays by a factor of ``alpha + beta`` per bar.
    """
    mean_decay = (
        f"(1 - pow(alpha + beta, {horizon:d})) / ({horizon:d} * (1 - alpha - beta))"
    )
    return models.selectExpr(
        *models.drop("variance", "next_variance").columns,
        f"sqrt({periods} * next_variance) AS next_vol",
        f"sqrt({periods} * (variance + (next_variance - variance) * {mean_decay})) AS next_{horizon:d}d_vol",
        f"sqrt({periods} * variance) AS long_run_vol",
    )


def fit_series(returns: np.ndarray, max_persistence: float) -> tuple[float, ...]:
    """Fit one series and return its variance, ``alpha``, ``beta``, log-likelihood and next-bar variance."""
    variance, n = returns.var(), len(returns)
    squared_residuals = np.square(returns - returns.mean()) / variance
    # Stay just below max_persistence so that rounding cannot push alpha + beta over it.
    # Likelihood peaks narrow with sqrt(n), so longer series need more refinement steps.
    limit = max_persistence * (1 - 1e-14)
    n_refinements = math.ceil(math.log2(n) / 2)

    def optimize_alphas(unit_betas: np.ndarray) -> tuple[np.ndarray, ...]:
        betas = _scale_to_parameter_range(unit_betas, 1.0, limit, _BETA_GRAIN)
        shock_sums = _discounted_sums(squared_residuals - 1, betas)

        def scale_alphas(
            beta_indices: np.ndarray | slice, unit_alphas: np.ndarray
        ) -> np.ndarray:
            return _scale_to_parameter_range(
                unit_alphas,
                1 - betas[beta_indices],
                limit - betas[beta_indices],
                _ALPHA_GRAIN,
            )

        def log_likelihood(
            beta_indices: np.ndarray, unit_alphas: np.ndarray
        ) -> np.ndarray:
            variances = (
                1
                + scale_alphas(beta_indices, unit_alphas)[:, None]
                * shock_sums[beta_indices, :-1]
            )
            return (
                -(
                    np.log(variances).sum(axis=1)
                    + (squared_residuals / variances).sum(axis=1)
                )
                / 2
            )

        unit_alphas, log_liks = _maximize_on_unit_interval(
            log_likelihood, len(betas), _ALPHA_POINTS, n_refinements
        )
        return (
            log_liks,
            scale_alphas(slice(None), unit_alphas),
            betas,
            shock_sums[:, -1],
        )

    best_unit_beta, _ = _maximize_on_unit_interval(
        lambda _, x: optimize_alphas(x)[0], 1, _BETA_POINTS, n_refinements
    )
    (log_lik,), (alpha,), (beta,), (shock_sum,) = optimize_alphas(best_unit_beta)
    return (
        variance,
        alpha,
        beta,
        log_lik - n * math.log(2 * math.pi * variance) / 2,
        variance * (1 + alpha * shock_sum),
    )


def _scale_to_parameter_range(
    unit_values: np.ndarray,
    total: float | np.ndarray,
    upper: float | np.ndarray,
    resolution: float,
) -> np.ndarray:
    """Map [0, 1] to values ``x`` in [0, ``upper``], evenly spaced in the log-odds of ``x`` against ``total - x``.

    Variances change multiplicatively, so the grid must be finest where ``x`` or ``total - x`` is smallest.
    """
    odds = (resolution / total) ** (1 - unit_values) * (
        (upper + resolution) / (total - upper)
    ) ** unit_values
    return np.clip(
        (odds * total - resolution) / (1 + odds), 0, np.where(unit_values > 0, upper, 0)
    )


def _discounted_sums(values: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    """Compute ``s[t + 1] = values[t] + discount * s[t]`` from ``s[0] = 0`` per discount, by a doubling prefix scan."""
    sums = np.tile(np.append(0.0, values), (len(discounts), 1))
    factors = discounts[:, None]
    for level in range(len(values).bit_length()):
        sums[:, 1 << level :] += factors * sums[:, : -(1 << level)]
        factors = factors * factors
    return sums


def _maximize_on_unit_interval(
    objective: Callable[[np.ndarray, np.ndarray], np.ndarray],
    n_curves: int,
    n_points: int,
    n_refinements: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the argmax and maximum of each curve on [0, 1]. ``objective`` takes curve indices and x values."""
    step = 1 / (n_points - 1)
    curve_grid, point_grid = np.indices((n_curves, n_points))
    grid_values = np.concatenate(
        [objective(*args) for args in zip(curve_grid, point_grid * step)]
    ).reshape(n_curves, n_points)
    slopes = np.diff(grid_values, prepend=-np.inf, append=-np.inf)
    peak_curves, peak_points = np.nonzero((slopes[:, :-1] > 0) & (slopes[:, 1:] <= 0))
    peak_x = peak_points * step
    peak_y = grid_values[peak_curves, peak_points]
    for _ in range(n_refinements):
        step /= 2
        neighbors = np.clip([peak_x - step, peak_x + step], 0, 1)
        for x, y in zip(
            neighbors,
            objective(np.tile(peak_curves, 2), neighbors.ravel()).reshape(2, -1),
        ):
            peak_x = np.where(y > peak_y, x, peak_x)
            peak_y = np.maximum(y, peak_y)
    order = np.lexsort((-peak_y, peak_curves))
    best = order[np.searchsorted(peak_curves, np.arange(n_curves))]
    return peak_x[best], peak_y[best]
