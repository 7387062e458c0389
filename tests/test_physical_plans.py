"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest

from quantloom.operators import cross_section
from quantloom.operators.features import (
    RANKED_FEATURES,
    compute_all_features,
    features,
    with_feature_ranks,
)
from quantloom.plans import standard
from quantloom.plans.catalog import QUERIES
from quantloom.runtime import checkpointed, default_settings, stored
from quantloom.sources import feature_store
from quantloom.sweeps.engine import sweep
from quantloom.sweeps.grid import LOOKBACKS, extended_grid
from tests.helpers import collect_sorted_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def all_plans(spark, plan_of, monkeypatch):
    """Return a function listing the plans of all DataFrames checkpointed or stored for ranking, then its argument's."""
    captured_dfs, df_class = [], type(spark.range(0))

    def checkpoint_spy(df, original=df_class.checkpoint):
        captured_dfs.append(df.select("*"))
        return original(df)

    def stored_spy(df, label):
        captured_dfs.append(df.select("*"))
        return stored(df, label)

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    monkeypatch.setattr(cross_section, "stored", stored_spy)
    return lambda final_df: [plan_of(df) for df in (*captured_dfs, final_df)]


def count(operator: str, plan: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def test_all_features_use_two_shuffles_and_no_python_udfs(spark, awkward_dir, plan_of):
    plan = plan_of(compute_all_features(standard.bars(spark, awkward_dir)))
    assert (count("Exchange", plan), count("Sort", plan), count("Window", plan)) == (
        2,
        3,
        5,
    )
    assert "Python" not in plan and "Arrow" not in plan


def test_feature_codegen_stays_below_jit_method_size_limit(spark, awkward_dir, capsys):
    """The JVM does not JIT-compile methods over 8,000 bytes, which doubles the cost of the whole stage."""
    with default_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        compute_all_features(standard.bars(spark, awkward_dir)).explain("codegen")
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


@pytest.mark.parametrize(
    "name", ["sharpe_sortino", "null_census", "daily_zscore", "portfolio_exposure"]
)
def test_simple_aggregates_use_no_window(spark, awkward_dir, plan_of, name):
    assert count("Window", plan_of(QUERIES[name](spark, awkward_dir))) == 0


@pytest.mark.parametrize(
    "name", ["portfolio_backtest", "pooled_zscore", "quantile_book", "ticker_coverage"]
)
def test_all_joins_are_equi_joins(spark, awkward_dir, plan_of, name):
    plan = plan_of(QUERIES[name](spark, awkward_dir))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_momentum_sweep_uses_four_shuffles_regardless_of_grid(
    spark, awkward_dir, plan_of
):
    """The sweep shuffles the panel by tile, rebalance signals by date, their cutoffs by tile, and the ledgers."""
    panel = checkpointed(
        features(standard.bars(spark, awkward_dir), "simple_ret", *LOOKBACKS)
    )
    for grid in (extended_grid(), {"one": standard.LONG_SHORT_MOMENTUM}):
        assert count("Exchange", plan_of(sweep(panel, grid))) == 4


@pytest.mark.usefixtures("tiny_tasks")
def test_split_ranking_computes_features_once_and_shuffles_wide_rows_once(
    spark, awkward_dir, all_plans
):
    features_df = features(
        standard.bars(spark, awkward_dir), *RANKED_FEATURES, "rsi_14"
    )
    ranked_df = with_feature_ranks(features_df, split=True)
    plans = all_plans(ranked_df)
    bar_scans, sort_scans, join_scans = (
        re.findall(r"Location: (.*)\n(?:.+\n)*?ReadSchema: (.*)", plan)
        for plan in plans
    )
    assert [
        "daily_bars" in location for location, _ in bar_scans + sort_scans + join_scans
    ] == [True, False, False]
    assert "rsi_14" not in sort_scans[0][1] and "rsi_14" in join_scans[0][1]
    assert len(re.findall(r"\) Exchange\nInput .*rsi_14", plans[-1])) == 1


@pytest.mark.parametrize("value", ["double(NULL)", "1D"])
@pytest.mark.usefixtures("tiny_tasks")
def test_ranking_spreads_tied_values_across_partitions(spark, monkeypatch, value):
    def checkpoint_spy(df):
        captured_dfs.append(checkpointed(df))
        return captured_dfs[-1]

    captured_dfs = []
    monkeypatch.setattr(cross_section, "checkpointed", checkpoint_spy)
    tied_df = spark.range(2000).selectExpr(
        "string(id) AS ticker", "DATE '2020-01-01' AS date", f"{value} AS score"
    )
    ranked_df = cross_section.with_percent_ranks(tied_df, {"rank": "score"}).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    assert collect_sorted_rows(ranked_df.groupBy("rank").count()) == [
        (0.0 if value == "1D" else None, 2000)
    ]
    for df, partition_col in ((captured_dfs[-1], "range_no"), (ranked_df, "task")):
        assert (
            max(size for _, size in df.groupBy(partition_col).count().collect()) < 1000
        )


def test_portfolio_backtest_scans_weights_once_and_bars_twice(
    spark, awkward_dir, all_plans
):
    plans = "".join(all_plans(QUERIES["portfolio_backtest"](spark, awkward_dir)))
    scanned_tables = re.findall(r"Location: .*/(\w+)\.parquet", plans)
    assert sorted(scanned_tables) == ["daily_bars", "daily_bars", "target_weights"]


def test_sector_dollar_volume_uses_no_expand(spark, awkward_dir, all_plans):
    assert not any(
        count("Expand", plan)
        for plan in all_plans(QUERIES["sector_dollar_volume"](spark, awkward_dir))
    )


def test_read_features_prunes_year_partitions(spark, awkward_dir, tmp_path):
    bars = standard.bars(spark, awkward_dir)
    feature_store.replace_store(compute_all_features(bars), str(tmp_path))
    # Corrupt this partition so the test fails if any of its files is opened.
    for part_file in (tmp_path / "year=2013").glob("*.parquet"):
        part_file.write_text("not Parquet")
    features_df = feature_store.read_features(
        spark, str(tmp_path), [2015, 2099], ["vol_20d"]
    )
    assert len(features_df.collect()) == bars.where("year(date) = 2015").count()
