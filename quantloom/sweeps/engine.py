"""Run a parameter sweep over a feature panel, producing one curve per grid configuration."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame

from quantloom.operators.features import features
from quantloom.operators.ledger import DEFAULT_COST_BPS
from quantloom.operators.mean_reversion import MeanReversion
from quantloom.operators.momentum import Momentum
from quantloom.runtime import cached, checkpointed
from quantloom.sources.tables import empty_table, require_columns
from quantloom.sweeps.calendar import Calendar
from quantloom.sweeps.grid import Grid, grid_table, assign_run_ids
from quantloom.sweeps.mean_reversion import mean_reversion_curves
from quantloom.sweeps.momentum import momentum_curves
from quantloom.sweeps.partials import RUN_CURVES_SCHEMA

_CURVE_BUILDERS = {Momentum: momentum_curves, MeanReversion: mean_reversion_curves}


def sweep(
    panel: DataFrame, grid: Grid, cost_bps: float = DEFAULT_COST_BPS
) -> DataFrame:
    """Compute one curve per ``config_id`` over all dates in ``panel``, matching a standalone backtest of its weights.

    ``panel`` must contain ``simple_ret`` and the grid's signal columns. It is scanned several times, so it should
    be materialized or come from :func:`signal_panel`. Duplicate configurations are computed once.
    """
    spark = panel.sparkSession
    require_columns(
        panel,
        ("ticker", "date", "simple_ret", *_get_signal_columns(grid)),
        "feature panel",
    )
    calendar = Calendar.of(panel, _get_signal_columns(grid))
    curve_dfs = []
    for strategy_cls, build_curves in _CURVE_BUILDERS.items():
        runs = {
            run: strategy
            for strategy, run in assign_run_ids(grid).items()
            if isinstance(strategy, strategy_cls)
        }
        if runs and len(calendar):
            curve_dfs.append(build_curves(panel, calendar, runs, cost_bps))
    curves = reduce(
        DataFrame.unionByName, curve_dfs or [empty_table(spark, RUN_CURVES_SCHEMA)]
    )
    configs = grid_table(spark, grid)
    # Use a left join so that only the grid can be broadcast: Spark cannot estimate the size of the curves.
    joined = curves.join(configs, "run", "left")
    return joined.select(
        *configs.columns, calendar.as_column().alias("dates"), *curves.columns
    ).drop("run")


@contextmanager
def signal_panel(
    bars: DataFrame, grid: Grid, price: str = "close"
) -> Iterator[DataFrame]:
    """Yield a cached panel of only the features ``grid`` needs. Write or checkpoint results inside the context."""
    with cached(
        features(bars, *sorted({"simple_ret", *_get_signal_columns(grid)}), price=price)
    ) as panel:
        yield panel


def sweep_prices(
    bars: DataFrame,
    grid: Grid,
    cost_bps: float = DEFAULT_COST_BPS,
    price: str = "close",
) -> DataFrame:
    """Compute features from price bars, run :func:`sweep` and return the checkpointed curves."""
    with signal_panel(bars, grid, price) as panel:
        return checkpointed(sweep(panel, grid, cost_bps))


def _get_signal_columns(grid: Grid) -> list[str]:
    return sorted({strategy.signal for strategy in grid.values()})
