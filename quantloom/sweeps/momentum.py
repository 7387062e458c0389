"""Compute ledgers for many momentum configurations in one sweep.

Given a date's cutoffs, a ticker's weight depends only on its own signal, and a ledger is a sum over tickers.
The panel is therefore shuffled once, regardless of grid size, into *tiles*: a block of days by a shard of
tickers. Each task evaluates all configurations on its tile using matrix multiplication, then Spark sums the
shards and concatenates the blocks.

No ranking happens within a tile. Spark ranks each rebalance date once and sends each tile the cutoffs it needs.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession

from quantloom.functions.scalars import denoised, to_columns, is_number, missing_to_zero
from quantloom.operators.cross_section import is_skewed
from quantloom.operators.histories import get_rows_per_call
from quantloom.operators.momentum import CUTOFF_COLUMNS, Momentum, compute_cutoffs
from quantloom.runtime import broadcast_daily, rows_per_task, estimate_task_count
from quantloom.sweeps.calendar import Calendar
from quantloom.sweeps.partials import DAILY_COLUMNS, FAN_IN
from quantloom.sweeps.tiles import (
    BLOCK_DAYS,
    NO_BOOK,
    TILE_LEDGERS,
    RebalanceSchedule,
    compute_tile_ledgers,
    build_schedules,
)

_TOTALS = (
    "sum(mean_turnover) AS mean_turnover",
    "sum(n_position_rows) AS n_position_rows",
)
# Approximate size of a tile's output ledger for one run, measured in input bars.
_BARS_PER_LEDGER = 64


@dataclass(frozen=True)
class _Tiling:
    """Tile layout: the day-to-block mapping (parallel arrays ``day`` and ``block``) and each block's shard count.

    A block contains its own days plus, for each schedule, the last rebalance day before the block starts. Tiles are
    numbered in block order. A Python worker loads a whole tile into memory, so tiles are kept small and each task
    processes several sequentially. A minimum tile size keeps the output ledgers from outgrowing the input bars.
    """

    day: np.ndarray
    block: np.ndarray
    shards: np.ndarray
    tasks: int

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        calendar: Calendar,
        schedules: Sequence[RebalanceSchedule],
    ) -> _Tiling:
        days = np.arange(len(calendar))
        blocks = np.arange(math.ceil(len(calendar) / BLOCK_DAYS))
        prior_rebalances = [
            np.stack([schedule.latest_book(blocks * BLOCK_DAYS - 1), blocks])
            for schedule in schedules
        ]
        pairs = np.unique(
            np.hstack([np.stack([days, days // BLOCK_DAYS]), *prior_rebalances]), axis=1
        ).astype(np.int32)
        day, block = pairs[:, pairs[0] != NO_BOOK]
        block_rows = np.bincount(block, calendar.n_bars[day])
        tasks = estimate_task_count(spark, block_rows.sum())
        min_tiles = tasks if is_skewed(spark, block_rows.max(), block_rows.sum()) else 1
        ledger_rows = _BARS_PER_LEDGER * sum(
            len(schedule.runs) for schedule in schedules
        )
        tile_rows = np.clip(ledger_rows, get_rows_per_call(spark), rows_per_task(spark))
        shards = np.ceil(
            np.maximum(
                block_rows / block_rows.sum() * min_tiles, block_rows / tile_rows
            )
        )
        return cls(day, block, shards.astype(np.int32), tasks)

    @property
    def first_tile(self) -> np.ndarray:
        return self.shards.cumsum(dtype=np.int32) - self.shards

    def block_and_shard(self, tile: int) -> tuple[int, int]:
        block = self.first_tile.searchsorted(tile, "right") - 1
        return block, tile - self.first_tile[block]


def momentum_curves(
    panel: DataFrame, calendar: Calendar, runs: Mapping[int, Momentum], cost_bps: float
) -> DataFrame:
    """Compute one curve per run from ``simple_ret`` and the signal columns of ``panel``."""
    spark = panel.sparkSession
    signals = sorted({strategy.signal for strategy in runs.values()})
    schedules = list(build_schedules(calendar, runs, signals))
    tiling = _Tiling.of(spark, calendar, schedules)
    routing_table = broadcast_daily(
        spark.createDataFrame(_build_routing_table(calendar, schedules, tiling))
    )

    def evaluate_tile(
        key: tuple[pa.Scalar], bars: pa.Table, cutoffs: pa.Table
    ) -> pa.Table:
        return compute_tile_ledgers(
            schedules, cost_bps, *tiling.block_and_shard(key[0].as_py()), bars, cutoffs
        )

    def group_by_tile(df: DataFrame, tile_expr: str, *columns: str) -> GroupedData:
        routed = df.join(routing_table, "date").selectExpr(
            f"{tile_expr} AS tile", *columns
        )
        return routed.repartitionById(tiling.tasks, "tile").groupBy("tile")

    tile_bars = group_by_tile(
        panel,
        "first_tile + int(pmod(xxhash64(ticker), shards))",
        "ticker",
        "day",
        f"{missing_to_zero('simple_ret')} AS ret",
        *(
            f"IF(is_book_day, {denoised(name)}, NULL) AS signal_{index}"
            for index, name in enumerate(signals)
        ),
    )
    tile_cutoffs = group_by_tile(
        _compute_book_cutoffs(panel, calendar, schedules, signals),
        "explode(sequence(first_tile, first_tile + shards - 1))",
        "signal",
        "day AS book_day",
        "top_pct",
        *CUTOFF_COLUMNS,
    )
    ledgers = tile_bars.cogroup(tile_cutoffs).applyInArrow(evaluate_tile, TILE_LEDGERS)
    return _assemble_curves(
        ledgers,
        int(tiling.shards.max()),
        min(len(runs), estimate_task_count(spark, len(runs) * len(calendar))),
    )


def _collect_book_days(schedules: Sequence[RebalanceSchedule]) -> np.ndarray:
    return np.unique(np.concatenate([schedule.book_days for schedule in schedules]))


def _compute_book_cutoffs(
    panel: DataFrame,
    calendar: Calendar,
    schedules: Sequence[RebalanceSchedule],
    signals: Sequence[str],
) -> DataFrame:
    """Compute cutoffs per signal index, date and fraction. Dates shared by several schedules are ranked only once."""
    spark = panel.sparkSession
    days = _collect_book_days(schedules)
    scores = (
        calendar.rows_on(panel, days)
        .selectExpr(
            "date",
            f"posexplode(array({', '.join(map(denoised, signals))})) AS (signal, score)",
        )
        .where(is_number("score"))
    )
    bar_counts = calendar.n_bars[days]
    fractions = {
        fraction for schedule in schedules for fraction in schedule.picks.fractions
    }
    has_skew = is_skewed(
        spark, bar_counts.max(initial=0), bar_counts.sum() * len(signals)
    )
    return compute_cutoffs(scores, ["signal", "date"], "score", fractions, has_skew)


def _build_routing_table(
    calendar: Calendar, schedules: Sequence[RebalanceSchedule], tiling: _Tiling
) -> pa.Table:
    return pa.table(
        {
            "date": calendar.dates_of(tiling.day),
            "day": tiling.day,
            "is_book_day": np.isin(tiling.day, _collect_book_days(schedules)),
            "first_tile": tiling.first_tile[tiling.block],
            "shards": tiling.shards[tiling.block],
        }
    )


def _assemble_curves(ledgers: DataFrame, shards: int, tasks: int) -> DataFrame:
    """Sum the shards of each block and concatenate the blocks in order.

    Shards are summed with a tree aggregation so that group size stays bounded as the number of tickers grows.
    """
    while shards > FAN_IN:
        ledgers = _sum_shards(ledgers)
        shards = math.ceil(shards / FAN_IN)
    ledgers = ledgers.repartitionById(tasks, "run")
    blocks = _sum_shards(ledgers) if shards > 1 else ledgers
    concat_exprs = (
        f"flatten(sort_array(collect_list(struct(block, {name}))).{name}) AS {name}"
        for name in DAILY_COLUMNS
    )
    return blocks.groupBy("run").agg(*to_columns(*concat_exprs, *_TOTALS))


def _sum_shards(ledgers: DataFrame) -> DataFrame:
    def sum_elementwise(name: str) -> str:
        arrays = f"collect_list({name})"
        return f"aggregate(slice({arrays}, 2, {FAN_IN}), {arrays}[0], (a, b) -> zip_with(a, b, (x, y) -> x + y))"

    return ledgers.groupBy(
        "run", "block", *to_columns(f"shard div {FAN_IN} AS shard")
    ).agg(
        *to_columns(
            *(f"{sum_elementwise(name)} AS {name}" for name in DAILY_COLUMNS), *_TOTALS
        )
    )
