"""Compare queries that have no SQL equivalent with brute-force computations on inputs prepared in SQL."""

import math
from itertools import combinations
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from quantloom.plans import features_sql, ingestion_sql, sweeps_sql, validation_sql
from quantloom.plans.catalog import QUERIES
from quantloom.plans.exploration_sql import VOLATILITY_REGIME
from tests.helpers import NAN, assert_same_table, run_duckdb_query


@pytest.fixture
def run(spark, awkward_dir):
    return lambda name: QUERIES[name](spark, awkward_dir).toArrow().to_pandas()


@pytest.fixture
def sql(awkward_dir):
    return lambda statement: run_duckdb_query(statement, awkward_dir).to_pandas()


def reference_deflated_sharpe(
    returns: pd.Series, n_trials: int, claimed_sharpe: float | None = None
) -> float:
    returns, normal = returns.dropna(), NormalDist()
    if len(returns) < 10 or returns.std() < 1e-12:
        return NAN
    standardized = (returns - returns.mean()) / returns.std()
    daily_sharpe = (
        returns.mean() / returns.std()
        if claimed_sharpe is None
        else claimed_sharpe / 252**0.5
    )
    variance = (
        1
        - daily_sharpe * standardized.pow(3).mean()
        + daily_sharpe**2 * (standardized.pow(4).mean() - 3) / 4
    )
    if variance <= 0 or n_trials == 1:
        return 1.0 if variance > 0 else NAN
    expected_max_sharpe = np.interp(
        0.5772156649,
        [0, 1],
        [normal.inv_cdf(1 - 1 / draws) for draws in (n_trials, n_trials * math.e)],
    )
    probability = NormalDist(
        expected_max_sharpe / 252**0.5, (variance / (len(returns) - 1)) ** 0.5
    ).cdf(daily_sharpe)
    return probability if probability >= 1e-9 else 0.0


def assert_top_five_match(top_configs: pd.DataFrame, ledgers: pd.DataFrame) -> None:
    returns = ledgers.groupby("config_id")["net_ret"]
    sharpe = (returns.mean() / returns.std() * 252**0.5).dropna()
    ranking = sorted(
        sharpe.index, key=lambda config_id: (-round(sharpe[config_id], 8), config_id)
    )[:5]
    top_configs = top_configs.sort_values("place")
    assert top_configs["place"].tolist() == [1, 2, 3, 4, 5]
    assert top_configs["config_id"].tolist() == ranking
    assert top_configs["raw_sharpe"].tolist() == pytest.approx(sharpe[ranking].tolist())
    assert top_configs["dsr_prob"].tolist() == pytest.approx(
        [
            reference_deflated_sharpe(returns.get_group(config_id), 45)
            for config_id in ranking
        ]
    )


def assert_approx_quantiles(
    estimates: pd.Series,
    values: pd.Series,
    quantiles: dict[str, float],
    relative_error: float,
) -> None:
    assert estimates["n"] == len(values)
    assert estimates[list(quantiles)].is_monotonic_increasing
    for name, quantile in quantiles.items():
        ranks = (
            np.flatnonzero(
                np.isclose(np.sort(values), estimates[name], rtol=0, atol=1e-9)
            )
            + 1
        )
        assert (
            np.abs(ranks - quantile * len(values)).min()
            <= relative_error * len(values) + 1
        )


def test_deflated_sharpe(run, sql):
    returns = sql("SELECT DISTINCT * FROM trial_returns")
    trial_counts = returns.groupby("study_id")["trial"].nunique()
    result = run("deflated_sharpe").set_index(["study_id", "trial"])
    assert len(result) == trial_counts.sum()
    for (study, trial), trial_returns in returns.groupby(["study_id", "trial"])["ret"]:
        expected = [
            trial_returns.count(),
            trial_counts[study],
            reference_deflated_sharpe(trial_returns, trial_counts[study]),
        ]
        assert result.loc[study, trial].tolist() == pytest.approx(expected, nan_ok=True)


def test_sharpe_claim_check(run, sql):
    returns = sql("SELECT DISTINCT * FROM trial_returns")
    trial_counts = returns.groupby("study_id")["trial"].nunique()
    returns_by_trial = returns.groupby(["study_id", "trial"])["ret"]
    result = run("sharpe_claim_check")
    assert (
        len(result) == 4 * trial_counts.sum()
        and np.isfinite(result["days_needed"]).sum() > 4
    )
    for (
        study,
        trial,
        claimed_sharpe,
        n,
        n_trials,
        probability,
        days_needed,
    ) in result.itertuples(index=False):
        trial_returns = returns_by_trial.get_group((study, trial))
        expected = (
            trial_returns.count(),
            trial_counts[study],
            reference_deflated_sharpe(
                trial_returns, trial_counts[study], claimed_sharpe
            ),
        )
        assert (n, n_trials, probability) == pytest.approx(expected, nan_ok=True)
        if 0.5 < probability < 1:
            z_ratio = NormalDist().inv_cdf(0.95) / NormalDist().inv_cdf(probability)
            assert days_needed == pytest.approx(1 + (n - 1) * z_ratio**2)
        else:
            assert days_needed == pytest.approx(
                math.inf if probability <= 0.5 else probability, nan_ok=True
            )


def test_overfitting_probability(run, sql):
    returns = sql(f"{sweeps_sql.WITH_EXTENDED} FROM ledgers").pivot(
        index="date", columns="config_id", values="net_ret"
    )
    splits = run("overfitting_probability").sort_values("split_id")
    blocks = 16 * np.arange(len(returns)) // len(returns)
    assert splits["split_id"].tolist() == [
        split for split in range(1 << 16) if split.bit_count() == 8
    ]
    assert set(splits["overfit_prob"]) == {(splits["test_rank"] <= 0.5).mean()}
    for split_id, *actual, _ in splits[::37].itertuples(index=False):
        halves = (returns[split_id >> blocks & 1 == is_train] for is_train in (1, 0))
        sharpes = pd.concat(
            [half.mean() / half.std() * 252**0.5 for half in halves], axis=1
        ).dropna()
        train, test = sharpes[0], sharpes[1]
        best_config_id = train.round(8).idxmax()
        rank = test.round(8).rank()[best_config_id] / (len(test) + 1)
        assert actual == pytest.approx(
            [
                len(test),
                best_config_id,
                train[best_config_id],
                test[best_config_id],
                rank,
            ]
        )


def test_top_configs_deflated(run, sql):
    assert_top_five_match(
        run("top_configs_deflated"), sql(f"{sweeps_sql.WITH_BASELINE} FROM ledgers")
    )


def test_research_run(run, sql):
    store_sql = ingestion_sql.store_after_ingest_sql(ingestion_sql.UNIVERSE_BUILD)
    ledgers_sql = f"WITH store AS ({store_sql}), daily_bars AS (FROM store) FROM ({sweeps_sql.WITH_BASELINE} FROM ledgers)"
    top_configs = run("research_run")
    bars = sql(store_sql)
    assert_top_five_match(top_configs, sql(ledgers_sql))
    counts = (
        top_configs[["n_tickers", "n_bars", "n_macro_days"]]
        .drop_duplicates()
        .to_numpy()
        .tolist()
    )
    assert counts == [
        [bars["ticker"].nunique(), len(bars), len(sql(ingestion_sql.MACRO_INGEST))]
    ]


def test_custom_sweep(spark, awkward_dir):
    result = QUERIES["custom_sweep"](spark, awkward_dir).toArrow()
    assert_same_table(
        result.drop(["error"]),
        run_duckdb_query(sweeps_sql.CUSTOM_SWEEP_METRICS, awkward_dir),
    )
    assert all(
        row["error"] is None if row["valid"] else row["error"]
        for row in result.to_pylist()
    )


def test_walk_forward_summary(run, sql):
    yearly_metrics = sql(validation_sql.WALK_FORWARD_YEARS)
    daily_ledger = sql(validation_sql.WALK_FORWARD_LEDGER).sort_values("date")
    worst_year = yearly_metrics.sort_values(["oos_sharpe", "oos_year"]).iloc[0]
    expected = {
        "n_years": len(yearly_metrics),
        "years_won": (
            yearly_metrics["oos_sharpe"] > yearly_metrics["bench_sharpe"]
        ).sum(),
        "worst_year": worst_year["oos_year"],
        "worst_sharpe": worst_year["oos_sharpe"],
        "final_value": daily_ledger["capital"].iloc[-1],
        "bench_final_value": daily_ledger["bench_capital"].iloc[-1],
        "sharpe": daily_ledger["net_ret"].mean()
        / daily_ledger["net_ret"].std()
        * 252**0.5,
        "dsr_prob": reference_deflated_sharpe(
            daily_ledger["net_ret"], len(yearly_metrics)
        ),
    }
    assert run("walk_forward_summary").to_dict("records") == [pytest.approx(expected)]


def test_rank_uniformity(run, sql):
    ranks = sql(features_sql.FEATURE_STORE_BUILD)["mom_252d_rank"].dropna()
    expected = 0.05 * np.bincount(
        np.digitize(ranks, np.arange(1, 10) / 10), minlength=10
    )
    first_run, second_run = (
        run("rank_uniformity").set_index("bin").sort_index() for _ in range(2)
    )
    assert first_run.equals(second_run) and first_run.index.tolist() == list(range(10))
    assert (
        np.abs(first_run["n_sampled"] - expected) <= 3 + 5 * np.sqrt(expected)
    ).all()
    assert first_run["share"].tolist() == pytest.approx(
        (first_run["n_sampled"] / first_run["n_sampled"].sum()).tolist()
    )


def test_approx_volatility_regime(run, sql):
    by_date = (
        sql(features_sql.ROLLING_VOLATILITY)
        .dropna(subset="vol_20d")
        .groupby("date")["vol_20d"]
    )
    estimates = run("approx_volatility_regime").set_index("date")
    assert len(estimates) == len(by_date)
    for date, values in by_date:
        assert_approx_quantiles(
            estimates.loc[date], values, {"p10": 0.1, "p50": 0.5, "p90": 0.9}, 0.01
        )


def test_approx_return_tails(run, sql):
    by_year = (
        sql(features_sql.bar_features_sql("year(date) AS year, log_ret"))
        .dropna()
        .groupby("year")["log_ret"]
    )
    estimates = run("approx_return_tails").set_index("year")
    assert len(estimates) == len(by_year)
    for year, values in by_year:
        quantiles = {"q001": 0.001, "q01": 0.01, "q50": 0.5, "q99": 0.99, "q999": 0.999}
        assert_approx_quantiles(estimates.loc[year], values, quantiles, 0.0005)
        assert estimates.loc[year, ["min_ret", "max_ret"]].tolist() == pytest.approx(
            [values.min(), values.max()]
        )


def test_approx_delivery_profile(run, sql):
    exact = sql(
        "SELECT year(bar_ts), count(*), count(DISTINCT ticker), count(DISTINCT (ticker, bar_ts::DATE)) "
        "FROM vendor_bars GROUP BY 1 ORDER BY 1"
    ).to_numpy()
    estimated = run("approx_delivery_profile").sort_values("year").to_numpy()
    assert (estimated[:, :2] == exact[:, :2]).all()
    assert estimated[:, 2:] == pytest.approx(exact[:, 2:], rel=0.05, abs=2)


def test_return_forecast(run, sql):
    predictors = ["mom_252d_rank", "bb_pct_rank", "rsi_14", "vol_20d"]
    samples = sql(
        f"SELECT 1 AS one, {', '.join(predictors)}, lead(log_ret) OVER next AS target, "
        "year(lead(date) OVER next) AS year "
        f"FROM ({features_sql.FEATURE_STORE_BUILD}) WINDOW next AS ({features_sql.TICKER_WINDOW})"
    ).dropna()
    models = run("return_forecast").set_index("oos_year")
    assert sorted(models.index) == [2014, 2015]
    for year, model in models.iterrows():
        train, test = samples[samples["year"] < year], samples[samples["year"] == year]
        coefficients = np.linalg.lstsq(train[["one", *predictors]], train["target"])[0]
        errors = [
            subset["target"] - subset[["one", *predictors]] @ coefficients
            for subset in (train, test)
        ]
        errors.append(test["target"] - train["target"].mean())
        expected = [
            len(train),
            len(test),
            *coefficients,
            *(error.pow(2).mean() ** 0.5 for error in errors),
        ]
        assert model.tolist() == pytest.approx(expected, rel=1e-7)


def test_volatility_regime_clusters(run, sql):
    result = run("volatility_regime_clusters").sort_values("median_vol")
    values = np.sort(sql(VOLATILITY_REGIME)["median_vol"].dropna())
    assert result["median_vol"].to_numpy() == pytest.approx(values, abs=1e-9)
    assert result["regime"].is_monotonic_increasing and set(result["regime"]) == {
        0,
        1,
        2,
    }
    assert result["centre"].tolist() == pytest.approx(
        result.groupby("regime")["median_vol"].transform("mean").tolist()
    )
    prefix_sums = np.append(0, values.cumsum())
    explained_sum_sq = max(
        sum(
            (prefix_sums[stop] - prefix_sums[start]) ** 2 / (stop - start)
            for start, stop in ((0, i), (i, j), (j, len(values)))
        )
        for i, j in combinations(range(1, len(values)), 2)
    )
    assert (result["median_vol"] - result["centre"]).pow(2).sum() == pytest.approx(
        values @ values - explained_sum_sq
    )
