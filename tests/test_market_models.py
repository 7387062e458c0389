"""Test corporate actions, factors and volatility models against exhaustive searches and synthetic ground truth."""

from itertools import combinations, pairwise

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quantloom.operators.corporate_actions import (
    find_pelt_segments,
    find_corporate_actions,
)
from quantloom.operators.factors import market_factors
from quantloom.operators.garch import fit_garch, fit_series
from quantloom.plans.catalog import QUERIES
from tests.helpers import (
    NAN,
    day,
    collect_sorted_rows,
    run_duckdb_query,
    create_dataframe,
)

RETURNS_SCHEMA = "ticker string, date date, log_ret double"
WEIGHTED_VALUES = st.lists(
    st.tuples(st.integers(0, 4), st.integers(1, 9)), min_size=1, max_size=8
)


def make_returns_panel(spark, returns: np.ndarray):
    return create_dataframe(
        spark,
        RETURNS_SCHEMA,
        [(f"T{j:03d}", day(i), ret) for (i, j), ret in np.ndenumerate(returns)],
    )


def load_adjusted_returns(data_dir: str) -> pd.DataFrame:
    bars = run_duckdb_query("FROM daily_bars ORDER BY date", data_dir).to_pandas()
    ratio = bars["adj_close"] / bars.groupby("ticker")["adj_close"].shift()
    bars["log_ret"] = np.log(ratio.where(ratio.between(0, np.inf, "neither")))
    return bars.pivot(index="date", columns="ticker", values="log_ret")


def segmentation_cost(values, weights, starts, penalty) -> float:
    segments = [slice(*bounds) for bounds in pairwise([*starts, len(values)])]
    costs = (
        weights[seg]
        @ (values[seg] - np.average(values[seg], weights=weights[seg])) ** 2
        for seg in segments
    )
    return sum(costs) + penalty * (len(segments) - 1)


@settings(deadline=None)
@given(st.lists(WEIGHTED_VALUES, min_size=1, max_size=3))
def test_pelt_minimizes_segmentation_cost(series):
    series_ids = np.repeat(np.arange(len(series)), [len(points) for points in series])
    values, weights = np.concatenate(series, dtype=float).T
    starts = find_pelt_segments(values, weights, series_ids, penalty=5.0)
    for series_id in range(len(series)):
        idx = np.flatnonzero(series_ids == series_id)
        candidates = (
            changepoints
            for size in range(len(idx))
            for changepoints in combinations(range(1, len(idx)), size)
        )
        min_cost = min(
            segmentation_cost(values[idx], weights[idx], [0, *changepoints], 5.0)
            for changepoints in candidates
        )
        actual = starts[series_ids[starts] == series_id] - idx[0]
        assert actual[0] == 0 and segmentation_cost(
            values[idx], weights[idx], actual, 5.0
        ) == pytest.approx(min_cost)


@pytest.mark.usefixtures("tiny_tasks")
def test_distinguishes_corporate_actions_from_rounding_noise(spark):
    adj_close = 60 * np.exp(np.random.default_rng(2).normal(0, 0.01, 900).cumsum())
    actions = {
        200: (2.0, "split"),
        400: (1.003, "dividend"),
        600: (0.95, "other"),
        800: (0.1, "split"),
    }
    close = adj_close * np.prod(
        [
            np.where(np.arange(900) < offset, factor, 1)
            for offset, (factor, _) in actions.items()
        ],
        axis=0,
    )
    rows = [
        (ticker, day(i), round(close[i], 2), round(adj_close[i], 2))
        for ticker in "AB"
        for i in range(900)
    ]
    rows += [
        ("A", day(900 + i), 5.0, price)
        for i, price in enumerate([None, NAN, 0.0, -3.0, 0.009])
    ]
    rows += [("LEVEL", day(i), adj_close[i], adj_close[i]) for i in range(900)] + [
        ("ONE", day(0), 2.0, 1.0)
    ]
    bars = create_dataframe(
        spark, "ticker string, date date, close double, adj_close double", rows
    )
    assert collect_sorted_rows(find_corporate_actions(bars)) == [
        (ticker, day(offset), pytest.approx(factor, rel=3e-4), kind)
        for ticker in "AB"
        for offset, (factor, kind) in actions.items()
    ]
    assert find_corporate_actions(bars.where("ticker = 'ONE'")).isEmpty()


def test_sample_corporate_actions_match_unpruned_search(spark, sample_dir):
    bars = (
        run_duckdb_query("FROM daily_bars ORDER BY date", sample_dir)
        .to_pandas()
        .query("close >= 0.01 <= adj_close")
    )
    actions = QUERIES["corporate_actions"](spark, sample_dir).toPandas()
    assert len(actions)
    for ticker, ticker_bars in bars.groupby("ticker"):
        close = ticker_bars["close"].to_numpy()
        adj_close = ticker_bars["adj_close"].to_numpy()
        values = np.log(close / adj_close)
        weights = 1 / (1e-8 + (0.01 / close) ** 2 + (0.01 / adj_close) ** 2)
        min_costs = [-10.0]
        for end in range(len(values)):
            deltas = values[end::-1] - values[end]
            rev_weights = weights[end::-1]
            costs = (rev_weights * deltas**2).cumsum() - (
                rev_weights * deltas
            ).cumsum() ** 2 / rev_weights.cumsum()
            min_costs.append((costs + min_costs[::-1]).min() + 10)
        changepoints = np.flatnonzero(
            ticker_bars["date"].isin(actions.loc[actions["ticker"] == ticker, "date"])
        )
        assert segmentation_cost(
            values, weights, [0, *changepoints], 10
        ) == pytest.approx(min_costs[-1], abs=1e-6)


def assert_principal_components(factors: pd.DataFrame, returns: pd.DataFrame) -> None:
    eligible = returns.loc[:, (returns.count() >= 60) & (returns.std() > 1e-6)]
    z_scores = ((eligible - eligible.mean()) / eligible.std()).fillna(0).to_numpy()
    rank = min(np.linalg.matrix_rank(z_scores), 5)
    sum_squares = np.square(z_scores).sum()
    loadings = factors.pivot(index="ticker", columns="factor", values="loading")
    assert (loadings.index.tolist(), loadings.columns.tolist()) == (
        eligible.columns.tolist(),
        list(range(1, rank + 1)),
    )

    vectors = loadings.to_numpy()
    variance_ratios = factors.groupby("factor")["explained_share"].max()
    assert (
        vectors.T @ vectors == pytest.approx(np.eye(rank), abs=1e-9)
        and vectors.sum(axis=0).min() > -1e-12
    )
    assert variance_ratios.is_monotonic_decreasing
    assert variance_ratios.to_numpy() == pytest.approx(
        np.square(z_scores @ vectors).sum(axis=0) / sum_squares
    )
    assert variance_ratios.to_numpy() == pytest.approx(
        np.linalg.svdvals(z_scores)[:rank] ** 2 / sum_squares, rel=1e-3
    )


def test_market_factors_handle_edge_case_prices(spark, awkward_dir):
    factors = QUERIES["market_factors"](spark, awkward_dir).toPandas()
    assert_principal_components(factors, load_adjusted_returns(awkward_dir))


@pytest.mark.parametrize("shape", ["no structure", "rank two", "one ticker"])
@pytest.mark.usefixtures("tiny_tasks")
def test_market_factors_match_full_svd(spark, shape):
    noise = np.random.default_rng(4).standard_normal((260, 300))
    returns = {
        "no structure": noise,
        "rank two": noise[:, :2] @ noise[:2, :9],
        "one ticker": noise[:, :1],
    }[shape]
    panel = make_returns_panel(spark, returns)
    wide_returns = panel.toPandas().pivot(
        index="date", columns="ticker", values="log_ret"
    )
    assert_principal_components(market_factors(panel).toPandas(), wide_returns)


def test_factors_and_garch_skip_short_or_constant_series(spark):
    panel = make_returns_panel(
        spark,
        np.column_stack(
            [np.full(300, 0.01), np.r_[np.arange(59.0), np.full(241, NAN)]]
        ),
    )
    assert market_factors(panel).collect() == fit_garch(panel).collect() == []


def reference_garch(returns: np.ndarray, alpha, beta) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-likelihood and one-step-ahead variance for each (alpha, beta) pair."""
    log_likelihood, variance = 0.0, returns.var()
    for shock in returns - returns.mean():
        log_likelihood -= (np.log(2 * np.pi * variance) + shock**2 / variance) / 2
        variance = (
            returns.var() * (1 - alpha - beta) + alpha * shock**2 + beta * variance
        )
    return log_likelihood, variance


def grid_search_max_log_likelihood(returns: np.ndarray) -> float:
    persistence, alpha_share = np.meshgrid(
        1 - np.geomspace(0.001, 1, 50), np.linspace(0, 1, 60) ** 2
    )
    return reference_garch(
        returns, persistence * alpha_share, persistence * (1 - alpha_share)
    )[0].max()


@pytest.mark.parametrize(("alpha", "beta"), [(0.08, 0.9), (0.3, 0.4)])
def test_garch_fit_recovers_known_parameters(alpha, beta):
    variance, returns = 1e-4, []
    for shock in np.random.default_rng(6).standard_normal(20_000):
        returns.append(shock * variance**0.5)
        variance = (
            1e-4 * (1 - alpha - beta) + alpha * returns[-1] ** 2 + beta * variance
        )
    assert fit_series(np.array(returns), 0.999)[1:3] == pytest.approx(
        (alpha, beta), rel=0.1
    )


@pytest.mark.parametrize("seed", range(12))
def test_garch_fit_avoids_local_optima_with_outliers(seed):
    rng = np.random.default_rng(seed)
    returns = rng.standard_t(3, 400) / 100
    for idx in rng.integers(0, 399, 1 + seed % 3):
        returns[idx : idx + 2] += rng.uniform(0.2, 5) * np.array([1, -(seed % 2)])
    returns[: 80 * (seed % 4)] = 0
    assert (
        fit_series(returns, 0.999)[3] >= grid_search_max_log_likelihood(returns) - 0.05
    )


def test_volatility_forecast_handles_edge_case_prices(spark, awkward_dir):
    returns = load_adjusted_returns(awkward_dir)
    models = QUERIES["volatility_forecast"](spark, awkward_dir).collect()
    eligible_tickers = returns.columns[
        (returns.count() >= 252) & (returns.var(ddof=0) > 1e-12)
    ]
    assert sorted(model.ticker for model in models) == sorted(eligible_tickers) != []
    for model in models:
        ticker_returns = returns[model.ticker].dropna().to_numpy()
        log_likelihood, variance = reference_garch(
            ticker_returns, model.alpha, model.beta
        )
        variances = [variance]
        while len(variances) < 20:
            variances.append(
                ticker_returns.var()
                + (model.alpha + model.beta) * (variances[-1] - ticker_returns.var())
            )
        forecasts = np.sqrt(
            252 * np.array([variances[0], np.mean(variances), ticker_returns.var()])
        )
        assert (
            min(model.alpha, model.beta) >= 0
            and model.alpha + model.beta <= 0.999
            and model.n == len(ticker_returns)
        )
        assert model[4:] == pytest.approx((log_likelihood, *forecasts))
        assert log_likelihood >= grid_search_max_log_likelihood(ticker_returns) - 0.05
