"""Rolling technical indicators, computed per ticker.

Windows are measured in bars, not days, and partial windows at the start of a history still produce a value::

    with_indicators(bars, returns(), volatility(20), bollinger(n_std=2.5), price="adj_close")

All requested indicators share one shuffle, one sort and three passes over the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from quantloom.functions.ratios import TRADING_DAYS
from quantloom.functions.scalars import double, is_finite, nan_to_null
from quantloom.functions.windows import (
    over_by_date,
    split_for_exact_sum,
    rolling_sum_from_cumsum,
    trailing_frame,
    so_far,
)
from quantloom.operators.histories import HistoryBatch, map_histories


@dataclass(frozen=True)
class Indicator:
    """Named SQL expressions evaluated in three stages, each of which may reference earlier stages.

    Any expression may reference ``_price``, ``_change``, ``_simple_ret`` and ``_log_ret``. Entries in ``columns``
    may also reference earlier entries, and only those without a leading underscore appear in the output.
    """

    totals: dict[str, str] = field(default_factory=dict)
    spans: dict[str, str] = field(default_factory=dict)
    columns: dict[str, str] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [name for name in self.columns if not name.startswith("_")]


def with_indicators(
    bars: DataFrame, *indicators: Indicator, price: str = "close"
) -> DataFrame:
    """Add the output columns of ``indicators`` to ``bars``. Bars with a missing price still count toward window size."""
    price_ratio = "try_divide(_price, _previous)"
    base_df = (
        bars.selectExpr("*", f"{nan_to_null(price)} AS _price")
        .selectExpr("*", f"lag(_price) {over_by_date()} AS _previous")
        .selectExpr(
            "*",
            "_price - _previous AS _change",
            f"IF({is_finite(price_ratio)}, {price_ratio} - 1, NULL) AS _simple_ret",
            f"IF({is_finite(price_ratio)}, ln({price_ratio}), NULL) AS _log_ret",
        )
    )
    return (
        base_df.selectExpr(
            "*", *_to_aliased_exprs(indicator.totals for indicator in indicators)
        )
        .selectExpr(
            "*", *_to_aliased_exprs(indicator.spans for indicator in indicators)
        )
        .selectExpr(
            "*", *_to_aliased_exprs(indicator.columns for indicator in indicators)
        )
        .selectExpr(
            *bars.columns,
            *(name for indicator in indicators for name in indicator.names),
        )
    )


def _to_aliased_exprs(expr_maps: Iterator[dict[str, str]]) -> list[str]:
    merged_exprs = {
        name: expr for expr_map in expr_maps for name, expr in expr_map.items()
    }
    return [f"{expr} AS {name}" for name, expr in merged_exprs.items()]


def returns() -> Indicator:
    """Define ``log_ret`` and ``simple_ret`` relative to the ticker's previous bar, or null where undefined."""
    return Indicator(columns={"log_ret": "_log_ret", "simple_ret": "_simple_ret"})


def volatility(*windows: int) -> Indicator:
    """Define ``vol_<n>d``, the annualized sample standard deviation of the last ``n`` log returns.

    Floating-point sums of squares would leave rounding error where the true standard deviation is 0. Each return
    is therefore split into two integer digits in base 2**20, whose sums and products are exact in a double.
    """
    base = double(2**20)
    high = f"rint(_log_ret * {base})"
    low = f"rint((_log_ret * {base} - {high}) * {base})"
    terms = {
        "h": high,
        "l": low,
        "hh": f"{high} * {high}",
        "hl": f"{high} * {low}",
        "ll": f"{low} * {low}",
    }
    cumsums = {
        f"_vol_{name}": f"sum(coalesce({term}, 0D)) {so_far()}"
        for name, term in terms.items()
    }
    cumsums["_vol_n"] = f"double(count(_log_ret) {so_far()})"
    columns = {}
    for n in windows:
        count_col, numerator_col = f"_vol_n_{n}", f"_vol_spread_{n}"
        hh, hl, ll = (
            f"({count_col} * _vol_{a}{b}_{n} - _vol_{a}_{n} * _vol_{b}_{n})"
            for a, b in ("hh", "hl", "ll")
        )
        variance = f"try_divide(greatest({numerator_col}, 0D), {count_col} * ({count_col} - 1))"
        columns[numerator_col] = f"({hh} * {base} + 2 * {hl}) * {base} + {ll}"
        columns[f"vol_{n}d"] = f"sqrt({variance} * {TRADING_DAYS}) / ({base} * {base})"
    return Indicator(
        cumsums,
        {
            f"{name}_{n}": rolling_sum_from_cumsum(name, n)
            for n in windows
            for name in cumsums
        },
        columns,
    )


def moving_averages(*windows: int) -> Indicator:
    """Define ``sma_<n>d``, the mean of the last ``n`` prices, and ``sma_<n>d_ratio``, the price divided by that mean."""
    cumsums = {
        f"_sma_part{i}": f"sum(coalesce({part}, 0D)) {so_far()}"
        for i, part in enumerate(split_for_exact_sum("_price"))
    }
    means, columns = {}, {}
    for n in windows:
        rolling_sum = " + ".join(rolling_sum_from_cumsum(name, n) for name in cumsums)
        means[f"_sma_{n}"] = (
            f"try_divide({rolling_sum}, {rolling_sum_from_cumsum('_sma_count', n)})"
        )
        columns[f"sma_{n}d"] = f"_sma_{n}"
        columns[f"sma_{n}d_ratio"] = f"try_divide(_price, _sma_{n})"
    return Indicator(
        {**cumsums, "_sma_count": f"double(count(_price) {so_far()})"}, means, columns
    )


def momentum(*lookbacks: int) -> Indicator:
    """Define ``mom_<n>d``, the sum of the ``n`` log returns before the current bar, or null if there are none."""
    preceding_window = over_by_date(
        frame="ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )

    def momentum_expr(n: int) -> str:
        return f"IF({rolling_sum_from_cumsum('_mom_count', n)} > 0, {rolling_sum_from_cumsum('_mom_sum', n)}, NULL)"

    return Indicator(
        totals={
            "_mom_sum": f"coalesce(sum(_log_ret) {preceding_window}, 0D)",
            "_mom_count": f"double(count(_log_ret) {preceding_window})",
        },
        spans={f"_mom_{n}": momentum_expr(n) for n in lookbacks},
        columns={f"mom_{n}d": f"_mom_{n}" for n in lookbacks},
    )


def relative_strength(window: int = 14) -> Indicator:
    """Define ``rsi_<window>`` from simple averages of gains and losses. It is 100 if the window has no losses."""
    gain_col = f"_gain_{window}"
    loss_col = f"_loss_{window}"
    return Indicator(
        totals={
            gain_col: f"sum(greatest(_change, 0D)) {trailing_frame(window)}",
            loss_col: f"sum(greatest(-_change, 0D)) {trailing_frame(window)}",
        },
        columns={f"rsi_{window}": _rsi_expr(gain_col, loss_col)},
    )


def bollinger(window: int = 20, n_std: float = 2.0) -> Indicator:
    """Define ``bb_upper`` and ``bb_lower``, ``n_std`` standard deviations from the mean price, and ``bb_pct``.

    ``bb_pct`` is 0 at the lower band and 1 at the upper band. It is not clipped, and is null for constant prices.

    Prices have no fixed scale, so cumulative sums of their squares cannot be exact. Instead, the window's moments
    are combined from a few short blocks, centered on the latest block's mean to avoid catastrophic cancellation.
    """
    block_size = max(
        (n for n in range(1, window + 1) if window % n == 0 and n * n <= window),
        default=window,
    )
    frame = trailing_frame(block_size)
    lags = range(0, window, block_size)
    moments = {
        "n": "double(_band_n)",
        # The mean of constant prices must equal that price exactly, which sum / count does not guarantee.
        "mean": "coalesce(IF(_band_var = 0, _price, NULL), _band_mean, 0D)",
        "var": "coalesce(_band_var, 0D)",
    }
    mean_deltas = {k: f"(_band_mean{k} - _band_mean0)" for k in lags}

    def weighted_mean_expr(terms: dict[int, str]) -> str:
        return f"({' + '.join(f'_band_n{k} * ({term})' for k, term in terms.items())}) / greatest(_band_count, 1)"

    return Indicator(
        totals={
            "_band_n": f"count(_price) {frame}",
            "_band_mean": f"avg(_price) {frame}",
            "_band_var": f"var_pop(_price) {frame}",
        },
        spans={
            f"_band_{name}{k}": f"lag({moments[name]}, {k}, 0) {over_by_date()}"
            for name in moments
            for k in lags
        },
        columns={
            "_band_count": " + ".join(f"_band_n{k}" for k in lags),
            "_band_shift": weighted_mean_expr(mean_deltas),
            "_band_square": weighted_mean_expr(
                {
                    k: f"_band_var{k} + {delta} * {delta}"
                    for k, delta in mean_deltas.items()
                }
            ),
            "_band_spread": "greatest(_band_square - _band_shift * _band_shift, 0D) * _band_count",
            "_band_reach": f"IF(_band_count > 1, {double(n_std)} * sqrt(_band_spread / (_band_count - 1)), NULL)",
            "bb_upper": "_band_mean0 + _band_shift + _band_reach",
            "bb_lower": "_band_mean0 + _band_shift - _band_reach",
            "bb_pct": "(1 + try_divide(_price - _band_mean0 - _band_shift, _band_reach)) / 2",
        },
    )


def traded_value(window: int = 20) -> Indicator:
    """Define ``adv``, the mean of price times volume over the last ``window`` bars, or null if it is not positive."""
    return Indicator(
        totals={"_adv": f"avg(_price * volume) {trailing_frame(window)}"},
        columns={"adv": "IF(_adv > 0, _adv, NULL)"},
    )


def wilder_rsi(bars: DataFrame, window: int = 14, price: str = "close") -> DataFrame:
    """Compute ``rsi_wilder`` for each bar: the RSI with Wilder's recursive smoothing of gains and losses.

    The smoothing is seeded with the simple average of the first ``window`` price changes; earlier bars are null.
    """

    def smooth_gains_and_losses(batch: HistoryBatch) -> Iterator[pa.Table]:
        ticker_ids = batch.owner
        bar_index = np.arange(len(ticker_ids)) - batch.bounds[ticker_ids]
        price_change = np.diff(batch.numbers(price), prepend=0.0)
        result = batch.rows.select(["ticker", "date"])
        for name, values in (
            ("gain", np.fmax(price_change, 0.0)),
            ("loss", np.fmax(-price_change, 0.0)),
        ):
            seeds = (
                np.bincount(
                    ticker_ids, values * ((bar_index >= 1) & (bar_index <= window))
                )
                / window
            )
            seeded_values = pd.Series(
                np.where(bar_index <= window, seeds[ticker_ids], values)
            )
            means = (
                seeded_values.groupby(ticker_ids)
                .ewm(alpha=1 / window, adjust=False)
                .mean()
                .to_numpy()
            )
            result = result.append_column(
                name, pa.array(means, mask=bar_index < window)
            )
        yield result

    smoothed_df = map_histories(
        bars.select("ticker", "date", price),
        smooth_gains_and_losses,
        "ticker string, date date, gain double, loss double",
    )
    return smoothed_df.selectExpr(
        "ticker", "date", f"{_rsi_expr('gain', 'loss')} AS rsi_wilder"
    )


def _rsi_expr(gain: str, loss: str) -> str:
    return f"IF({loss} = 0, 100D, 100 - 100 / (1 + try_divide({gain}, {loss})))"
