"""Compare the sweep reality check and the effective number of trials per study with reference implementations."""

from itertools import pairwise, product

import numpy as np
import pandas as pd
import pytest

from quantloom.operators.effective_trials import evaluate_studies
from quantloom.operators.reality_check import BootstrapConfig, reality_check
from quantloom.plans import backtests_sql, sweeps_sql
from quantloom.plans.catalog import QUERIES
from quantloom.runtime import ROWS_PER_TASK_SETTING, default_settings
from quantloom.sources.schemas import TRIAL_RETURNS
from tests.helpers import day, collect_sorted_rows, run_duckdb_query, create_dataframe
from tests.test_queries_against_brute_force import reference_deflated_sharpe


def run_reality_check(spark, excess_returns, bootstrap, market_days=None):
    """Run the reality check on ``excess_returns`` (one row per config) over a benchmark returning 25% a day."""
    dates = [day(offset) for offset in range(len(excess_returns[0]))]
    rows = [
        (f"c{i:02d}", dates, np.add(config_excess, 0.25))
        for i, config_excess in enumerate(excess_returns)
    ]
    curves = create_dataframe(
        spark, "config_id string, dates array<date>, net_ret array<double>", rows
    )
    benchmark = create_dataframe(
        spark,
        "date date, net_ret double",
        [(date, 0.25) for date in dates[:market_days]],
    )
    return np.array(
        [
            row[1:]
            for row in collect_sorted_rows(reality_check(curves, benchmark, bootstrap))
        ]
    )


def reference_p_values(
    excess_returns: np.ndarray, bootstrap: BootstrapConfig
) -> np.ndarray:
    means = excess_returns.mean(axis=1)
    n_dates = excess_returns.shape[1]
    resample_indices = (
        bootstrap.places(resample, n_dates) for resample in range(bootstrap.resamples)
    )
    centered_means = np.array(
        [
            excess_returns[:, indices].mean(axis=1) - means
            for indices in resample_indices
        ]
    )
    return np.column_stack(
        [
            means,
            (centered_means >= means).mean(axis=0),
            (centered_means.max(axis=1)[:, None] >= means).mean(axis=0),
        ]
    )


@pytest.mark.parametrize("rows_per_task", ["1000", "5000", "1000000"])
def test_reality_check_matches_reference_regardless_of_partitioning(
    spark, rows_per_task
):
    excess_returns = np.random.default_rng(0).normal(0.001, 0.01, (12, 80))
    bootstrap = BootstrapConfig(resamples=777, seed=5)
    with default_settings(spark, {ROWS_PER_TASK_SETTING: rows_per_task}):
        assert run_reality_check(spark, excess_returns, bootstrap) == pytest.approx(
            reference_p_values(excess_returns, bootstrap), abs=1e-12
        )


def test_p_values_approximate_exact_bootstrap_including_ties(spark):
    excess_tenths = np.array(
        [[0, 0, 0, 0], [1, 0, 0, 0], [3, -1, 2, -3], [-1, -1, 1, 0]]
    )
    exact_p_values = np.zeros((len(excess_tenths), 2))
    for indices in product(range(4), repeat=4):
        probability = (
            np.prod(
                [
                    0.1 / 4 + 0.9 * (second == (first + 1) % 4)
                    for first, second in pairwise(indices)
                ]
            )
            / 4
        )
        centered_sums = excess_tenths[:, indices].sum(axis=1) - excess_tenths.sum(
            axis=1
        )
        exact_p_values += probability * np.column_stack(
            [
                centered_sums >= excess_tenths.sum(axis=1),
                centered_sums.max() >= excess_tenths.sum(axis=1),
            ]
        )
    assert run_reality_check(spark, excess_tenths / 10, BootstrapConfig())[
        :, 1:
    ] == pytest.approx(exact_p_values, abs=0.015)


def test_rejects_benchmark_with_mismatched_dates(spark):
    with pytest.raises(Exception, match="same dates"):
        run_reality_check(
            spark, [[0.1, 0.2, 0.3]], BootstrapConfig(resamples=5), market_days=2
        )


def test_reality_check_matches_reference_on_extended_sweep(spark, awkward_dir):
    ledgers = run_duckdb_query(
        f"{sweeps_sql.WITH_EXTENDED} FROM ledgers", awkward_dir
    ).to_pandas()
    benchmark = (
        run_duckdb_query(backtests_sql.EQUAL_WEIGHT_BENCHMARK, awkward_dir)
        .to_pandas()
        .set_index("date")["net_ret"]
    )
    excess_returns = (
        ledgers.pivot(index="config_id", columns="date", values="net_ret") - benchmark
    )
    result = (
        QUERIES["reality_check"](spark, awkward_dir)
        .toPandas()
        .set_index("config_id")
        .loc[excess_returns.index]
    )
    assert len(result) == 180
    assert result.to_numpy() == pytest.approx(
        reference_p_values(excess_returns.to_numpy(), BootstrapConfig()), abs=1e-12
    )


def reference_study_metrics(returns: pd.DataFrame) -> list[tuple]:
    expected_rows = []
    for study_id, study_returns in returns.drop_duplicates().groupby("study_id"):
        trials = study_returns.pivot(index="date", columns="trial", values="ret")
        valid_trials = trials.loc[:, (trials.count() >= 10) & (trials.std() >= 1e-12)]
        metrics = None, None, None
        if valid_trials.size:
            centered = (valid_trials - valid_trials.mean()).fillna(0).to_numpy()
            variance_ratios = (
                np.linalg.svdvals(centered / np.linalg.norm(centered, axis=0)) ** 2
                / valid_trials.shape[1]
            )
            n_effective = np.prod(variance_ratios**-variance_ratios)
            best_trial = (
                (valid_trials.mean() / valid_trials.std() * 252**0.5).round(8).idxmax()
            )
            metrics = (
                n_effective,
                best_trial,
                reference_deflated_sharpe(valid_trials[best_trial], round(n_effective)),
            )
        expected_rows.append(
            pytest.approx(
                (study_id, trials.shape[1], valid_trials.shape[1], *metrics),
                nan_ok=True,
            )
        )
    return expected_rows


def test_effective_trials_match_reference_on_edge_case_data(spark, awkward_dir):
    returns = run_duckdb_query("FROM trial_returns", awkward_dir).to_pandas()
    assert collect_sorted_rows(
        QUERIES["effective_trials"](spark, awkward_dir)
    ) == reference_study_metrics(returns)


@pytest.mark.usefixtures("tiny_tasks")
def test_effective_count_is_one_for_collinear_trials_and_near_total_for_independent_trials(
    spark,
):
    rng = np.random.default_rng(1)
    collinear = np.outer([1, 1, -2, 0.5, 1], rng.normal(0.003, 0.01, 300))
    independent = rng.normal(0, 0.01, (8, 900))
    more_trials_than_dates = rng.normal(0, 0.01, (150, 20))
    more_trials_than_dates[rng.random((150, 20)) < 0.4] = np.nan
    rows = [
        (study_id, f"t{trial}", day(offset), ret)
        for study_id, study in enumerate(
            [collinear, independent, more_trials_than_dates]
        )
        for (trial, offset), ret in np.ndenumerate(study)
    ]
    returns = create_dataframe(spark, TRIAL_RETURNS, rows)
    metrics = collect_sorted_rows(evaluate_studies(returns))
    assert metrics == reference_study_metrics(returns.toPandas())
    assert metrics[0][3:5] == (pytest.approx(1), "t0") and 7.9 < metrics[1][3] < 8
