"""Performance metrics for the return series of externally run trials."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quantloom.functions.scalars import is_number
from quantloom.jobs.validation import TRIAL_KEYS, check_sharpe_claims
from quantloom.operators import metrics
from quantloom.operators.effective_trials import evaluate_studies
from quantloom.sources.tables import read_table


def sharpe_sortino(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trial's annualized Sharpe and Sortino ratios."""
    trial_metrics = metrics.compute_performance(
        _read_trial_returns(spark, data_dir), TRIAL_KEYS, "ret"
    )
    return trial_metrics.select(*TRIAL_KEYS, "n", "sharpe", "sortino")


def growth_and_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trial's maximum drawdown, CAGR and Calmar ratio."""
    trial_metrics = metrics.compute_performance(
        _read_trial_returns(spark, data_dir), TRIAL_KEYS, "ret"
    )
    return trial_metrics.select(*TRIAL_KEYS, "n", "max_dd", "cagr", "calmar")


def equity_drawdown_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trial's equity curve and drawdown by date."""
    returns = _read_trial_returns(spark, data_dir).where(is_number("ret"))
    return metrics.with_drawdown(
        metrics.with_equity(returns, TRIAL_KEYS, "ret"), TRIAL_KEYS
    ).drop("ret")


def yearly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trial's metrics separately for each calendar year to check whether performance persists."""
    returns = (
        _read_trial_returns(spark, data_dir)
        .where(is_number("ret"))
        .selectExpr("*", "year(date) AS year")
    )
    return metrics.compute_performance(
        returns, (*TRIAL_KEYS, "year"), "ret"
    ).selectExpr(
        *TRIAL_KEYS,
        "year",
        "n",
        "final_equity - 1 AS total_ret",
        "sharpe",
        "cagr",
        "max_dd",
    )


def deflated_sharpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that each trial's Sharpe ratio exceeds the maximum expected by chance in its study."""
    trial_moments = metrics.compute_moments(
        _read_trial_returns(spark, data_dir), TRIAL_KEYS, "ret"
    )
    return metrics.deflate_sharpe_by_study(trial_moments, "study_id").select(
        *TRIAL_KEYS, "n", "n_trials", "dsr_prob"
    )


def sharpe_claim_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trial's significance and minimum track record length for claimed Sharpes of 0.5, 1, 2 and 3."""
    return check_sharpe_claims(
        read_table(spark, data_dir, "trial_returns"), (0.5, 1, 2, 3)
    )


def effective_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each study's effective number of independent trials and use it to deflate the best Sharpe ratio."""
    return evaluate_studies(read_table(spark, data_dir, "trial_returns"))


def _read_trial_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trial_returns").distinct()
