"""Run one momentum strategy on several price columns to measure the impact of their data quality issues."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quantloom.functions.scalars import double
from quantloom.operators.audit import OUTLIER_RETURN
from quantloom.operators.features import features
from quantloom.operators.ledger import STARTING_CAPITAL
from quantloom.operators.momentum import Momentum
from quantloom.runtime import cached, checkpointed
from quantloom.sweeps.curves import summarize_curves
from quantloom.sweeps.engine import sweep


def compare_price_bases(
    bars: DataFrame,
    strategy: Momentum,
    bases: Sequence[str] = ("close", "adj_close"),
    capital: float = STARTING_CAPITAL,
) -> DataFrame:
    """Count outlier returns and compute strategy metrics per price ``basis``, using it for both signals and returns.

    Each basis gets its own copy of every ticker and its own signal column, which is null for the other copies.
    Each configuration therefore holds only tickers of its own basis, so all bases can run in a single sweep.
    """
    unpivoted = bars.unpivot(
        ["ticker", "date"], list(bases), "basis", "price"
    ).selectExpr("concat(ticker, ' ', basis) AS ticker", "date", "basis", "price")
    signal_exprs = (
        f"IF(basis = '{basis}', {strategy.signal}, NULL) AS on_{basis}"
        for basis in bases
    )
    signals = features(unpivoted, "basis", "simple_ret", strategy.signal, price="price")
    grid = {basis: replace(strategy, lookback_col=f"on_{basis}") for basis in bases}
    with cached(
        signals.selectExpr("ticker", "date", "basis", "simple_ret", *signal_exprs)
    ) as panel:
        outlier_count = expr(
            f"count_if(abs(simple_ret) > {double(OUTLIER_RETURN)}) AS n_outliers"
        )
        outliers = checkpointed(panel.groupBy("basis").agg(outlier_count))
        metrics = checkpointed(
            summarize_curves(sweep(panel, grid)).withColumnRenamed("config_id", "basis")
        )
    return outliers.join(metrics, "basis").selectExpr(
        *outliers.columns,
        "sharpe",
        "cagr",
        "max_dd",
        f"{double(capital)} * final_equity AS final_value",
    )
