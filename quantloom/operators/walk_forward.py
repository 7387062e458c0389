"""Walk-forward validation: select a configuration on past data and evaluate it on the following year.

``ledgers`` holds the daily rows of many configurations over the full history. When weights depend only on past
prices, a truncated run equals a prefix of the full run, so one ledger per configuration can be reused for
every training period. This holds for momentum and per-date z-scores, but not for pooled z-scores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quantloom.functions import ratios
from quantloom.functions.scalars import to_columns, is_number, nan_to_null
from quantloom.operators.ledger import STARTING_CAPITAL
from quantloom.operators.metrics import (
    compute_moments,
    compute_performance,
    with_deflated_sharpe,
    with_equity,
)
from quantloom.operators.reporting import attach_summaries
from quantloom.operators.selection import MERIT
from quantloom.runtime import broadcast_daily

TEST_YEARS = range(2014, 2026)


def select_winners(ledgers: DataFrame, test_years: Sequence[int]) -> DataFrame:
    """For each test year in the ledgers, select the configuration with the best Sharpe ratio on all earlier dates."""
    return select_best_configs(
        compute_training_sharpes(ledgers, test_years).where("is_reached")
    )


def compute_training_sharpes(
    ledgers: DataFrame, test_years: Sequence[int], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute ``sharpe`` and ``train_days`` over all earlier years for each ``oos_year``, configuration and ``keys``.

    Daily returns are pre-aggregated by year once, and only those aggregates are pooled for each test year.
    ``is_reached`` is true if the test year itself has data.
    """
    group_keys = [*keys, "config_id", "oos_year"]
    train_filter = "FILTER (WHERE year < oos_year)"
    yearly_moments = (
        ledgers.groupBy(*keys, "config_id", *to_columns("year(date) AS year"))
        .agg(
            *to_columns(
                "count(*) AS n", "avg(net_ret) AS mean", "var_pop(net_ret) AS variance"
            )
        )
        .selectExpr(
            "*", f"explode(array({', '.join(map(str, test_years))})) AS oos_year"
        )
    )
    pooled_moments = yearly_moments.groupBy(group_keys).agg(
        *to_columns(
            f"collect_list(struct(n, mean, variance)) {train_filter} AS years",
            f"sum(n) {train_filter} AS train_days",
            f"sum(n * mean) {train_filter} / sum(n) {train_filter} AS mean",
            "bool_or(year = oos_year) AS is_reached",
        )
    )
    sum_squares = "aggregate(years, 0D, (total, own) -> total + own.n * (own.variance + pow(own.mean - mean, 2)))"
    stats_df = pooled_moments.selectExpr(
        "*", f"sqrt(try_divide({sum_squares}, train_days - 1)) AS deviation"
    )
    return stats_df.selectExpr(
        *group_keys,
        f"{ratios.sharpe('mean', 'deviation')} AS sharpe",
        "train_days",
        "is_reached",
    )


def select_best_configs(
    train_sharpes: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Select the best configuration per test year and ``keys`` from :func:`compute_training_sharpes`, ignoring NaN."""
    return (
        train_sharpes.where(is_number("sharpe"))
        .groupBy(*keys, "oos_year")
        .agg(
            *to_columns(
                f"min_by(config_id, {MERIT}) AS winner_id",
                f"min_by(sharpe, {MERIT}) AS train_sharpe",
                f"min_by(train_days, {MERIT}) AS train_days",
                "count(*) AS n_candidates",
            )
        )
    )


def chain(
    ledgers: DataFrame,
    winners: DataFrame,
    benchmark: DataFrame,
    capital: float = STARTING_CAPITAL,
) -> DataFrame:
    """Concatenate each year's winner into one daily out-of-sample ledger, with the benchmark's ``bench_ret``.

    Switching between winners incurs no transaction cost.
    """
    winner_ids = broadcast_daily(winners.select("oos_year", "winner_id"))
    benchmark_returns = broadcast_daily(
        benchmark.selectExpr("date", "net_ret AS bench_ret")
    )
    oos_returns = (
        ledgers.selectExpr("*", "year(date) AS oos_year", "config_id AS winner_id")
        .join(winner_ids, ["oos_year", "winner_id"])
        .join(benchmark_returns, "date")
        .select(
            "date",
            "oos_year",
            "winner_id",
            "gross_ret",
            "turnover",
            "net_ret",
            "bench_ret",
        )
    )
    oos_ledger = with_equity(oos_returns, (), "net_ret", "capital", capital)
    return with_equity(oos_ledger, (), "bench_ret", "bench_capital", capital)


def compute_yearly_metrics(oos_ledger: DataFrame) -> DataFrame:
    """Compute winner and benchmark metrics separately for each year of the :func:`chain` output."""
    stacked_returns = oos_ledger.selectExpr(
        "oos_year",
        "winner_id",
        "date",
        "stack(2, true, net_ret, false, bench_ret) AS (is_winner, ret)",
    )
    return (
        compute_performance(
            stacked_returns, ["oos_year", "winner_id", "is_winner"], "ret"
        )
        .groupBy("oos_year", "winner_id")
        .agg(
            *to_columns(
                *(
                    f"max({name}) FILTER (WHERE is_winner) AS oos_{name}"
                    for name in ("sharpe", "cagr", "max_dd")
                ),
                *(
                    f"max({name}) FILTER (WHERE NOT is_winner) AS bench_{name}"
                    for name in ("sharpe", "cagr")
                ),
            )
        )
    )


def verdict(oos_ledger: DataFrame) -> DataFrame:
    """Summarize the :func:`chain` output in one row, or no rows if it is empty.

    The deflated Sharpe ratio counts one trial per year.
    """
    valid_sharpe_filter = f"FILTER (WHERE {is_number('oos_sharpe')})"
    year_summary = compute_yearly_metrics(oos_ledger).selectExpr(
        "count(*) AS n_years",
        f"count_if({nan_to_null('oos_sharpe')} > bench_sharpe) AS years_won",
        f"min_by(oos_year, struct(oos_sharpe, oos_year)) {valid_sharpe_filter} AS worst_year",
        f"min(oos_sharpe) {valid_sharpe_filter} AS worst_sharpe",
    )
    final_values = oos_ledger.selectExpr(
        "max_by(capital, date) AS final_value",
        "max_by(bench_capital, date) AS bench_final_value",
    )
    return with_deflated_sharpe(
        attach_summaries(
            compute_moments(oos_ledger, ()).where("n > 0"), year_summary, final_values
        ),
        "n_years",
    ).selectExpr(
        *year_summary.columns,
        *final_values.columns,
        f"{ratios.sharpe('mean', 'deviation')} AS sharpe",
        "dsr_prob",
    )
