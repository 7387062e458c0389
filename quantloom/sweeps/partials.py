"""Output schema and Arrow helpers for the full or partial ledgers that sweep tasks return to Spark."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from quantloom.functions.ratios import BASIS_POINTS

DAILY_COLUMNS = ("gross_ret", "turnover", "borrowed", "net_ret")
RUN_CURVES_SCHEMA = (
    f"run int, {', '.join(f'{name} array<double>' for name in DAILY_COLUMNS)}, "
    "mean_turnover double, n_position_rows bigint"
)

# Maximum number of partial results merged at once. Keeps group size bounded as the number of tickers grows.
FAN_IN = 64


def build_run_curves(
    run_ids: np.ndarray,
    cost_bps: float,
    *,
    gross_ret: np.ndarray,
    turnover: np.ndarray,
    borrowed: np.ndarray,
    mean_turnover: np.ndarray,
    n_position_rows: np.ndarray,
) -> pa.Table:
    """Build a :data:`RUN_CURVES_SCHEMA` table from daily arrays of shape (runs, days) and per-run totals."""
    daily = (
        gross_ret,
        turnover,
        borrowed,
        gross_ret - turnover * cost_bps / BASIS_POINTS,
    )
    return pa.table(
        {
            "run": pa.array(run_ids, pa.int32()),
            **{
                name: to_list_array(values.astype(float), len(run_ids))
                for name, values in zip(DAILY_COLUMNS, daily)
            },
            "mean_turnover": pa.array(mean_turnover, pa.float64()),
            "n_position_rows": pa.array(n_position_rows, pa.int64()),
        }
    )


def to_list_array(values: np.ndarray, n_lists: int) -> pa.ListArray:
    """Split ``values`` into ``n_lists`` lists of equal length."""
    return pa.ListArray.from_arrays(
        np.arange(n_lists + 1, dtype=np.int32) * (values.size // n_lists),
        values.ravel(),
    )
