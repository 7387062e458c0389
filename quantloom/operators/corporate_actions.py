"""Detect splits and dividends from persistent shifts in the ratio of raw to adjusted close.

The ratio is constant between corporate actions, but both prices are rounded, and for a low-priced stock the rounding
noise is larger than a dividend. A threshold on daily changes cannot distinguish the two. Penalized changepoint
detection on each ticker's history can, because a real shift persists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quantloom.functions.scalars import double, is_number
from quantloom.operators.histories import HistoryBatch, map_histories
from quantloom.runtime import estimate_task_count


def find_corporate_actions(
    bars: DataFrame,
    tick_size: float = 0.01,
    noise_floor: float = 1e-8,
    penalty: float = 10.0,
    split_threshold: float = 1.2,
) -> DataFrame:
    """Return each corporate action's ``ticker``, the ``date`` of its first bar, its ``factor`` and its ``kind``.

    A two-for-one split has a factor of 2. The kind is 'split' if the factor is at least ``split_threshold`` or at most
    its reciprocal, otherwise 'dividend' if it is above 1, otherwise 'other'. Only bars with both closes of at least
    ``tick_size`` are used. Each is weighted by the inverse of its variance: tick rounding noise plus ``noise_floor``.
    """
    price_cols = ("close", "adj_close")
    variance = " + ".join(
        [
            double(noise_floor),
            *(f"pow({double(tick_size)} / {price}, 2)" for price in price_cols),
        ]
    )
    valid_bars = bars.where(
        " AND ".join(
            f"{is_number(price)} AND {price} >= {double(tick_size)}"
            for price in price_cols
        )
    )
    log_ratios = valid_bars.selectExpr(
        "ticker",
        "date",
        "ln(close / adj_close) AS value",
        f"1 / ({variance}) AS weight",
    )
    is_split = f"factor >= {double(split_threshold)} OR factor <= {double(1 / split_threshold)}"
    return (
        detect_level_shifts(log_ratios, penalty)
        .selectExpr("ticker", "date", "exp(before - after) AS factor")
        .selectExpr(
            "*",
            f"CASE WHEN {is_split} THEN 'split' WHEN factor > 1 THEN 'dividend' ELSE 'other' END AS kind",
        )
    )


def detect_level_shifts(panel: DataFrame, penalty: float) -> DataFrame:
    """Return the changepoint dates in each ticker's ``value``, with the segment means ``before`` and ``after``.

    The segmentation minimizes the sum of squared deviations from the segment means, weighted by the positive
    ``weight`` column, plus ``penalty`` per changepoint.
    """
    if not penalty > 0:
        raise ValueError(f"The penalty of a cut must be positive, not {penalty}.")

    def find_changepoints(histories: HistoryBatch) -> Iterator[pa.Table]:
        values = histories.numbers("value")
        series_ids = histories.owner
        # Splitting a run of equal values never lowers the cost, so collapse each run into one weighted point.
        run_starts = np.flatnonzero(
            np.append(True, (np.diff(values) != 0) | (np.diff(series_ids) != 0))
        )
        values = values[run_starts]
        series_ids = series_ids[run_starts]
        weights = np.add.reduceat(histories.numbers("weight"), run_starts)
        segment_starts = find_pelt_segments(values, weights, series_ids, penalty)
        means = np.add.reduceat(values * weights, segment_starts) / np.add.reduceat(
            weights, segment_starts
        )
        changepoints = np.flatnonzero(np.diff(series_ids[segment_starts]) == 0)
        change_rows = histories.rows.select(["ticker", "date"]).take(
            run_starts[segment_starts[changepoints + 1]]
        )
        yield change_rows.append_column("before", [means[changepoints]]).append_column(
            "after", [means[changepoints + 1]]
        )

    schema = "ticker string, date date, before double, after double"
    series = panel.select("ticker", "date", "value", "weight")
    return map_histories(
        series, find_changepoints, schema, estimate_task_count(panel.sparkSession)
    )


def find_pelt_segments(
    values: np.ndarray, weights: np.ndarray, series_ids: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the start index of each segment, for concatenated series identified by ``series_ids``.

    Implements PELT (Killick, Fearnhead and Eckley, 2012), vectorized across series. A candidate is a possible start
    of the last segment. It is pruned once its cost exceeds the minimum by at least ``penalty``, as it can no longer
    be optimal. Costs are updated from running means, since sums of squares would lose precision with large weights.
    """
    is_last = np.append(np.diff(series_ids) != 0, True)
    min_cost = np.full(len(values), np.inf)
    best_start = np.zeros(len(values), np.int64)
    cursors = start = row = np.flatnonzero(np.roll(is_last, 1))
    cost, weight_sum, mean = np.zeros((3, len(cursors)))
    while len(cursors):
        delta, weight = values[row] - mean, weights[row]
        mean_update = delta * weight / (weight_sum + weight)
        cost, weight_sum, mean = (
            cost + delta * mean_update * weight_sum,
            weight_sum + weight,
            mean + mean_update,
        )
        np.minimum.at(min_cost, row, cost)
        excess_cost = cost - min_cost[row]
        best_candidates = np.flatnonzero(excess_cost == 0)
        best_start[row[best_candidates]] = start[best_candidates]

        is_active, cursors = (excess_cost < penalty) & ~is_last[row], cursors[
            ~is_last[cursors]
        ] + 1
        cost = np.append(cost[is_active], min_cost[cursors - 1] + penalty)
        start = np.append(start[is_active], cursors)
        row = np.append(row[is_active] + 1, cursors)
        weight_sum, mean = (
            np.append(stat[is_active], np.zeros(len(cursors)))
            for stat in (weight_sum, mean)
        )

    starts, ends = [], np.flatnonzero(is_last)
    while len(ends):
        starts.append(best_start[ends])
        ends = starts[-1] - 1
        ends = ends[~is_last[ends]]
    return np.sort(np.concatenate(starts))
