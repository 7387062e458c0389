"""Walk-forward linear regression of next-day returns, refitted each year on all earlier years."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from quantloom.functions.scalars import to_columns
from quantloom.sources.schemas import double_columns_ddl

# Predictors are treated as collinear when the smallest eigenvalue of their correlation matrix is below this.
_COLLINEARITY_TOLERANCE = 1e-10


def walk_forward_regression(
    examples: DataFrame,
    predictors: Sequence[str],
    target: str,
    test_years: Sequence[int],
    min_train: int = 100,
) -> DataFrame:
    """For each test year, fit least squares on all earlier years and return the coefficients and RMSEs.

    A single pass aggregates each ``year`` to its means and covariances. These are sufficient statistics for both the
    fits and their errors, so fitting needs no row-level data. Test years are omitted if they have no examples, fewer
    than ``min_train`` training rows or no unique solution.
    """
    variables = [*predictors, target]
    pairs = combinations_with_replacement(variables, 2)
    model_columns = [
        "intercept",
        *(f"coef_{name}" for name in predictors),
        "train_rmse",
        "test_rmse",
        "baseline_rmse",
    ]
    output_columns = ["oos_year", "n_train", "n_test", *model_columns]

    def fit_fold(yearly_stats: pd.DataFrame) -> pd.DataFrame:
        oos_year = yearly_stats["oos_year"].iloc[0]
        train = yearly_stats[yearly_stats["year"] < oos_year]
        test = yearly_stats[yearly_stats["year"] == oos_year]
        model = (
            _fit_and_evaluate(train, test)
            if len(test) and train["n"].sum() >= max(min_train, 1)
            else None
        )
        rows = (
            []
            if model is None
            else [[oos_year, train["n"].sum(), test["n"].sum(), *model]]
        )
        return pd.DataFrame(rows, columns=output_columns)

    return (
        examples.dropna(subset=variables)
        .groupBy("year")
        .agg(
            *to_columns(
                "count(*) AS n",
                f"array({', '.join(f'avg({name})' for name in variables)}) AS means",
                f"array({', '.join(f'covar_pop({a}, {b})' for a, b in pairs)}) AS covariances",
            )
        )
        .selectExpr(
            "*", f"explode(array({', '.join(map(str, test_years))})) AS oos_year"
        )
        .where("year <= oos_year")
        .groupBy("oos_year")
        .applyInPandas(
            fit_fold,
            f"oos_year int, n_train bigint, n_test bigint, {double_columns_ddl(*model_columns)}",
        )
    )


def _fit_and_evaluate(train: pd.DataFrame, test: pd.DataFrame) -> list[float] | None:
    means, covariance = _pool_moments(train)
    stddevs = np.sqrt(np.diag(covariance)[:-1])
    if (stddevs <= _COLLINEARITY_TOLERANCE * np.abs(means[:-1])).any():
        return None
    correlation = covariance[:-1, :-1] / np.outer(stddevs, stddevs)
    if np.linalg.eigvalsh(correlation)[0] < _COLLINEARITY_TOLERANCE:
        return None
    slopes = np.linalg.solve(correlation, covariance[:-1, -1] / stddevs) / stddevs
    intercept = means[-1] - slopes @ means[:-1]
    errors = (
        _rmse(train, intercept, slopes),
        _rmse(test, intercept, slopes),
        _rmse(test, means[-1], 0 * slopes),
    )
    return [intercept, *slopes, *errors]


def _pool_moments(yearly_stats: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Combine per-year statistics into the overall means and covariance matrix."""
    weights = (yearly_stats["n"] / yearly_stats["n"].sum()).to_numpy()
    yearly_means = np.stack(yearly_stats["means"].to_list())
    means = weights @ yearly_means
    within_cov = np.zeros((len(means), len(means)))
    upper = np.triu_indices(len(means))
    within_cov[upper] = within_cov.T[upper] = weights @ np.stack(
        yearly_stats["covariances"].to_list()
    )
    centered_means = yearly_means - means
    return means, within_cov + (centered_means.T * weights) @ centered_means


def _rmse(yearly_stats: pd.DataFrame, intercept: float, slopes: np.ndarray) -> float:
    means, covariance = _pool_moments(yearly_stats)
    residual_coefs = np.append(-slopes, 1.0)
    return float(
        np.sqrt(
            max(residual_coefs @ covariance @ residual_coefs, 0.0)
            + (residual_coefs @ means - intercept) ** 2
        )
    )
