"""Parameter grids: strategy configurations keyed by ``config_id``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quantloom.operators.mean_reversion import MeanReversion
from quantloom.operators.momentum import SIDES, Momentum

Strategy = Momentum | MeanReversion
Grid = Mapping[str, Strategy]
Axes = Mapping[str, Sequence]

LOOKBACKS = ("mom_63d", "mom_126d", "mom_252d")

# Parameter values for the standard studies.
BASELINE_MOMENTUM_AXES = {
    "lookback_col": LOOKBACKS,
    "top_pct": (0.1, 0.2, 0.3),
    "rebalance_days": (5, 21, 63),
}
BASELINE_REVERSION_AXES = {
    "z_col": ("bb_pct",),
    "entry_z": (1.0, 1.5, 2.0),
    "exit_z": (0.0, 0.5),
    "max_holding_days": (5, 10, 20),
}
EXTENDED_MOMENTUM_AXES = {
    "side": SIDES,
    "lookback_col": LOOKBACKS,
    "top_pct": (0.05, 0.1, 0.15, 0.2, 0.3),
    "rebalance_days": (5, 10, 21, 42, 63, 126),
}

_GRID_SCHEMA = pa.schema(
    [
        ("config_id", pa.string()),
        ("run", pa.int32()),
        ("strategy", pa.string()),
        ("side", pa.string()),
        ("lookback_col", pa.string()),
        ("top_pct", pa.float64()),
        ("rebalance_days", pa.int32()),
        ("min_names", pa.int32()),
        ("z_col", pa.string()),
        ("entry_z", pa.float64()),
        ("exit_z", pa.float64()),
        ("max_holding_days", pa.int32()),
        ("scope", pa.string()),
    ]
)


def expand_grid(
    prefix: str, strategy_cls: type[Strategy], axes: Axes
) -> dict[str, Strategy]:
    """Build the Cartesian product of ``axes``, numbered from ``<prefix>_000`` with the last axis varying fastest."""
    combinations = product(*axes.values()) if axes else ()
    return {
        f"{prefix}_{index:03d}": strategy_cls(**dict(zip(axes, values, strict=True)))
        for index, values in enumerate(combinations)
    }


def baseline_grid(
    momentum: Axes = BASELINE_MOMENTUM_AXES,
    mean_reversion: Axes = BASELINE_REVERSION_AXES,
) -> Grid:
    """Build a grid of both strategies, with 45 configurations by default. Pass empty axes to exclude a strategy."""
    return expand_grid("mom", Momentum, momentum) | expand_grid(
        "mr", MeanReversion, mean_reversion
    )


def extended_grid() -> Grid:
    """Build a grid of 180 long-short and long-only momentum configurations."""
    return expand_grid("lo", Momentum, EXTENDED_MOMENTUM_AXES)


def assign_run_ids(grid: Grid) -> dict[Strategy, int]:
    """Assign a run ID to each distinct configuration. Duplicates with different config IDs share a *run*."""
    return {strategy: run for run, strategy in enumerate(dict.fromkeys(grid.values()))}


def grid_table(spark: SparkSession, grid: Grid) -> DataFrame:
    """Return one row per configuration, with nulls for parameters that do not apply to its strategy."""
    run_ids = assign_run_ids(grid)
    rows = [
        {
            "config_id": config_id,
            "run": run_ids[strategy],
            "strategy": strategy.name,
            **vars(strategy),
        }
        for config_id, strategy in grid.items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, _GRID_SCHEMA))
