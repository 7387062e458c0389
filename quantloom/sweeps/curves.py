"""Metrics and cost analysis for curves: ledgers with one row per configuration and date-ordered array columns.

A ledger's length is bounded by the calendar, so it fits in one row. This allows costs and metrics to be recomputed
for ten thousand ledgers without sorting forty million daily rows. :func:`daily` converts curves to long format.
The columns are:

* ``config_id`` and its parameters
* ``dates``, and per date ``gross_ret``, ``turnover``, ``borrowed`` (start-of-day short exposure) and ``net_ret``
* ``mean_turnover``: mean turnover between consecutive dates with positions, NaN if there are none
* ``n_position_rows``: the row count of the equivalent daily weights table
"""

from __future__ import annotations

from collections.abc import Iterator
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    expr,
    inline,
    lit,
    product,
    trunc,
)
from pyspark.sql.pandas.types import from_arrow_type

from quantloom.functions.ratios import BASIS_POINTS, TRADING_DAYS, sharpe
from quantloom.functions.scalars import double, missing_to_zero
from quantloom.operators.metrics import (
    METRICS,
    compute_moments,
    with_deflated_sharpe,
    with_ratios,
)
from quantloom.operators.selection import best_configs
from quantloom.sources.schemas import double_columns_ddl
from quantloom.sweeps.partials import DAILY_COLUMNS

RESULT_METRICS = (*METRICS, "turnover")
# Frequency -> (calendar unit to compound returns over, periods per year).
FREQUENCIES = {
    "daily": (None, TRADING_DAYS),
    "weekly": ("week", 52),
    "monthly": ("month", 12),
}

_SUMMARY_FIELDS = (
    "mean",
    "deviation",
    "downside",
    "first_equity",
    "final_equity",
    "max_dd",
)
_TRAINING_STATS_TYPE = pa.list_(
    pa.struct(
        {
            "oos_year": pa.int32(),
            "train_days": pa.int64(),
            "mean": pa.float64(),
            "deviation": pa.float64(),
        }
    )
)


def daily(curves: DataFrame, *keys: str) -> DataFrame:
    """Explode to one row per curve and date, with ``keys``, ``gross_ret``, ``turnover`` and ``net_ret``."""
    inline_expr = "inline(arrays_zip(dates, gross_ret, turnover, net_ret)) AS (date, gross_ret, turnover, net_ret)"
    return curves.selectExpr(*keys, inline_expr)


def with_metrics(
    curves: DataFrame, risk_free: float = 0.0, periods: int = TRADING_DAYS
) -> DataFrame:
    """Add the five performance metrics and ``final_equity``, computed from ``net_ret``.

    The results match :func:`~quantloom.operators.metrics.compute_performance`. ``risk_free`` is an annual rate,
    and ``periods`` is the number of return periods per year.
    """

    def summarize_batch(net_ret: pa.Array) -> pa.Array:
        rows = np.array(
            [
                _summary(returns, risk_free / periods)
                for returns in _iter_numpy_arrays(net_ret)
            ]
        )
        return pa.StructArray.from_arrays(
            list(rows.reshape(-1, len(_SUMMARY_FIELDS)).T), _SUMMARY_FIELDS
        )

    summarized = curves.withColumn(
        "summary",
        arrow_udf(summarize_batch, double_columns_ddl(*_SUMMARY_FIELDS))("net_ret"),
    )
    summary = summarized.selectExpr("*", "summary.*", "size(net_ret) AS n")
    return with_ratios(summary, periods).select(
        *curves.columns, *METRICS, "final_equity"
    )


def summarize_curves(
    curves: DataFrame, risk_free: float = 0.0, periods: int = TRADING_DAYS
) -> DataFrame:
    """Replace each configuration's daily arrays with its metrics and rename ``mean_turnover`` to ``turnover``."""
    metrics = with_metrics(curves, risk_free, periods).drop("dates", *DAILY_COLUMNS)
    return metrics.withColumnRenamed("mean_turnover", "turnover")


def best(
    curves: DataFrame,
    count: int = 1,
    risk_free: float = 0.0,
    periods: int = TRADING_DAYS,
) -> DataFrame:
    """Return the top ``count`` rows of :func:`with_metrics` by Sharpe ratio, with their rank in ``place``."""
    return best_configs(with_metrics(curves, risk_free, periods), count)


def compute_training_sharpe(curves: DataFrame, test_years: Sequence[int]) -> DataFrame:
    """Compute ``sharpe`` per ``config_id`` and ``oos_year`` over the ``train_days`` before that year.

    Years that the curve does not cover, or that have no earlier data, are omitted. Each row holds a full curve,
    so no explode or shuffle is needed.
    """

    def compute_training_stats(years: np.ndarray, returns: np.ndarray) -> list[tuple]:
        starts = years.searchsorted(test_years)
        ends = years.searchsorted(test_years, "right")
        windows = (
            (year, returns[:start])
            for year, start, end in zip(test_years, starts, ends)
            if 0 < start < end
        )
        return [
            (
                year,
                len(train),
                train.mean(),
                train.std(ddof=1) if len(train) > 1 else None,
            )
            for year, train in windows
        ]

    def summarize_batch(dates: pa.Array, net_ret: pa.Array) -> pa.Array:
        years = (pc.year(curve_dates.values).to_numpy() for curve_dates in dates)
        return pa.array(
            map(compute_training_stats, years, _iter_numpy_arrays(net_ret)),
            _TRAINING_STATS_TYPE,
        )

    training_stats = inline(
        arrow_udf(summarize_batch, from_arrow_type(_TRAINING_STATS_TYPE))(
            "dates", "net_ret"
        )
    )
    return curves.select("config_id", training_stats).selectExpr(
        "config_id",
        "oos_year",
        f"{sharpe('mean', 'deviation')} AS sharpe",
        "train_days",
    )


def compound_returns(curves: DataFrame, unit: str) -> DataFrame:
    """Compound ``net_ret`` per ``config_id`` by 'week', 'month', 'quarter' or 'year', omitting empty periods."""
    return (
        daily(curves, "config_id")
        .groupBy("config_id", trunc("date", unit).alias("period"))
        .agg((product(1 + col("net_ret")) - 1).alias("net_ret"))
        .groupBy("config_id")
        .agg(
            expr("sort_array(collect_list(struct(period, net_ret))).net_ret AS net_ret")
        )
    )


def compute_excess_return_metrics(curves: DataFrame, risk_free: float) -> DataFrame:
    """Compute metrics and ``n_periods`` per ``config_id`` and ``frequency``, using the annual risk-free rate ``rf``."""
    reports = []
    for frequency, (unit, periods) in FREQUENCIES.items():
        returns = (
            compound_returns(curves, unit)
            if unit
            else curves.select("config_id", "net_ret")
        )
        labels = (
            f"'{frequency}' AS frequency",
            "bigint(size(net_ret)) AS n_periods",
            f"{double(risk_free)} AS rf",
        )
        reports.append(
            with_metrics(returns, risk_free, periods).selectExpr(
                "config_id", *labels, *METRICS
            )
        )
    return reduce(DataFrame.union, reports)


def compute_deflated_sharpe(best_curves: DataFrame, trials: int) -> DataFrame:
    """Compute the deflated Sharpe ratio for each row returned by :func:`best`.

    ``dsr_prob`` is the probability that the Sharpe ratio exceeds the expected maximum of ``trials`` zero-skill
    strategies.
    """
    keys = ("config_id", "place", "raw_sharpe", "final_equity")
    daily_returns = daily(best_curves.withColumnRenamed("sharpe", "raw_sharpe"), *keys)
    return with_deflated_sharpe(compute_moments(daily_returns, keys), trials).select(
        *keys, "dsr_prob"
    )


def compute_borrow_cost(
    curves_with_metrics: DataFrame, borrow_bps: float = 50.0
) -> DataFrame:
    """Compute each curve's ``total_fee`` on shorts at ``borrow_bps`` per year, and its Sharpe before and after fees."""
    before_fees = curves_with_metrics.selectExpr(
        "config_id",
        "sharpe AS sharpe_before",
        f"transform(borrowed, short -> short * {double(borrow_bps)} / {BASIS_POINTS} / {TRADING_DAYS}) AS fee",
        "net_ret",
    )
    return with_metrics(
        before_fees.withColumn(
            "net_ret", expr("zip_with(net_ret, fee, (net, paid) -> net - paid)")
        )
    ).selectExpr(
        "config_id",
        "aggregate(fee, 0D, (total, paid) -> total + paid) AS total_fee",
        "sharpe_before",
        "sharpe AS sharpe_after",
    )


def evaluate_cost_regimes(
    curves: DataFrame, config_ids: list[str], regimes: DataFrame
) -> DataFrame:
    """Compute metrics for each of ``config_ids`` under each cost ``regime``, treating missing costs as zero."""
    scenarios = regimes.withColumn("config_id", explode(lit(config_ids)))
    cost, fee, tax = (
        missing_to_zero(name) for name in ("cost_bps", "borrow_bps", "tax_rate")
    )
    charges = f"turnover[day] * {cost} / {BASIS_POINTS} + borrowed[day] * {fee} / {BASIS_POINTS} / {TRADING_DAYS}"
    net_ret = expr(
        f"transform(gross_ret, (gross, day) -> (gross - ({charges})) * (1 - {tax}))"
    )
    repriced = curves.join(scenarios, "config_id").withColumn("net_ret", net_ret)
    return with_metrics(repriced).select("config_id", "regime", *METRICS)


def compute_breakeven_costs(curves: DataFrame) -> DataFrame:
    """Compute the transaction cost, in basis points, at which each ``config_id`` has zero cumulative return.

    ``status`` is 'unprofitable' if there is no profit at zero cost, and 'above_range' if there is still a profit
    at a cost of 100%.
    """
    breakeven_udf = arrow_udf(
        _solve_breakeven_batch, "status string, breakeven_bps double"
    )
    return curves.select(
        "config_id", breakeven_udf("gross_ret", "turnover").alias("root")
    ).select("config_id", "root.*")


def _iter_numpy_arrays(column: pa.Array) -> Iterator[np.ndarray]:
    return (curve.values.to_numpy() for curve in column)


def _summary(returns: np.ndarray, risk_free_return: float) -> tuple[float, ...]:
    excess = returns - risk_free_return
    mean = excess.mean()
    losses = np.minimum(excess, 0.0)
    stddev = np.sqrt(np.square(excess - mean).sum() / max(len(returns) - 1, 1))
    downside_dev = np.sqrt(losses @ losses / max(np.count_nonzero(losses), 1))
    with np.errstate(all="ignore"):
        equity = np.cumprod(1 + returns)
        return (
            mean,
            stddev,
            downside_dev,
            equity[0],
            equity[-1],
            (equity / np.maximum.accumulate(equity)).min() - 1,
        )


def _solve_breakeven_batch(gross_ret: pa.Array, turnover: pa.Array) -> pa.Array:
    roots = map(
        _solve_breakeven, _iter_numpy_arrays(gross_ret), _iter_numpy_arrays(turnover)
    )
    return pa.array(
        list(roots), pa.struct({"status": pa.string(), "breakeven_bps": pa.float64()})
    )


def _solve_breakeven(
    gross_ret: np.ndarray, turnover: np.ndarray
) -> tuple[str, float | None]:
    """Find the breakeven cost by bisection, which works because cumulative return is non-increasing in cost."""

    def is_profitable(cost_bps: float) -> bool:
        net_ret = gross_ret - turnover * cost_bps / BASIS_POINTS
        return net_ret.min() > -1 and np.log1p(net_ret).sum() > 0

    low, high = 0.0, float(BASIS_POINTS)
    if not is_profitable(low):
        return "unprofitable", None
    if is_profitable(high):
        return "above_range", None
    while low < (middle := (low + high) / 2) < high:
        low, high = (middle, high) if is_profitable(middle) else (low, middle)
    return "found", high
