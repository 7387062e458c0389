"""Tests that bound the memory used by a single task or a single array function call."""

import tracemalloc

import numpy as np
import pyarrow as pa

from quantloom.operators.histories import map_histories
from quantloom.operators.momentum import Momentum
from quantloom.streaming import landing
from quantloom.sweeps.calendar import Calendar
from quantloom.sweeps.mean_reversion import _aggregate_positions
from quantloom.sweeps.momentum import _Tiling
from quantloom.sweeps.tiles import _iter_matrix_chunks, build_schedules


def test_map_histories_splits_large_partition_into_small_batches(spark):
    def count_rows(histories):
        yield pa.table({"size": [len(histories.rows)]})

    panel = spark.range(400_000).selectExpr(
        "string(id div 500) AS ticker", "date_from_unix_date(int(id % 500)) date"
    )
    sizes = [
        row.size
        for row in map_histories(panel, count_rows, "size long", tasks=1).collect()
    ]
    assert sum(sizes) == 400_000 and all(
        size % 500 == 0 and size < 120_000 for size in sizes
    )


def test_tile_size_is_bounded_regardless_of_ticker_count(spark):
    for num_tickers in (3_000, 300_000):
        bar_counts = np.full(1000, num_tickers)
        calendar = Calendar(np.arange(1000), bar_counts, {"mom_63d": bar_counts})
        strategies = {0: Momentum("mom_63d", top_pct=0.1, rebalance_days=21)}
        tiling = _Tiling.of(
            spark, calendar, list(build_schedules(calendar, strategies, ["mom_63d"]))
        )
        assert (
            np.bincount(tiling.block) * num_tickers / tiling.shards
        ).max() <= 100_000


def test_replay_writes_batches_without_sorting(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(landing, "catch_up", lambda *_: None)
    landing.replay(spark.range(900), "id", str(tmp_path), lambda df: df)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert "WriteFiles" in plan and "Sort" not in plan
    assert sorted(batch_dir.name for batch_dir in tmp_path.iterdir()) == ["0", "1", "2"]
    assert spark.read.parquet(str(tmp_path), recursiveFileLookup=True).count() == 900


def test_merged_partial_aggregates_match_full_aggregate():
    ticker_ids = np.array([0, 0, 0, 1, 1])
    days = np.array([0, 1, 4, 2, 4])
    positions = ticker_ids, days, np.array([1, 1, 1, -1, -1]), np.arange(5.0)
    first, second = (
        _aggregate_positions(6, *(col[ticker_ids == ticker] for col in positions))
        for ticker in (0, 1)
    )
    assert first.plus(second).to_arrow(0) == _aggregate_positions(
        6, *positions
    ).to_arrow(0)


def test_matrix_conversion_does_not_copy_entire_tile():
    ticker_ids, days = np.divmod(np.arange(1_000_000), 50)
    bars = pa.table({"ticker": ticker_ids, "day": days, "ret": np.ones(len(days))})
    tracemalloc.start()
    total = sum(
        matrices.sum() for matrices in _iter_matrix_chunks(bars, np.arange(50), ["ret"])
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert total == len(bars) and peak_bytes < bars.nbytes / 2
