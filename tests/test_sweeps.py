"""Compare sweeps, which never materialize positions, with standalone backtests that do."""

import datetime

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from quantloom.jobs.validation import backtest_out_of_sample
from quantloom.operators import ledger, walk_forward
from quantloom.operators.features import features
from quantloom.operators.mean_reversion import MeanReversion, mean_reversion_weights
from quantloom.operators.momentum import Momentum, momentum_weights
from quantloom.runtime import checkpointed
from quantloom.sources.tables import read_table
from quantloom.sweeps import calendar, curves, mean_reversion, momentum, tiles
from quantloom.sweeps.engine import sweep, sweep_prices
from quantloom.sweeps.grid import baseline_grid, extended_grid
from tests.helpers import assert_same_table, day, collect_sorted_rows, create_dataframe

GRID = {
    "overlapping sides": Momentum("mom_63d", 0.6, 7),
    "slow": Momentum("rsi_14", 0.2, 150, "long_only", min_names=2),
    "pooled": MeanReversion("rsi_14", 2.0, 0.5, 4),
    "per date": MeanReversion("mom_63d", 2.5, 0.0, 2, "date"),
}


@pytest.fixture(scope="module")
def bars(spark, awkward_dir):
    return read_table(spark, awkward_dir, "daily_bars")


@pytest.fixture(scope="module")
def panel(bars):
    return checkpointed(features(bars, "simple_ret", "mom_63d", "rsi_14"))


@pytest.fixture(scope="module")
def run_alone(panel):
    """Backtest each grid configuration from its materialized weights and return the daily ledgers and totals."""
    ledgers, totals = [], []
    for config_id, strategy in GRID.items():
        compute_weights = (
            momentum_weights
            if isinstance(strategy, Momentum)
            else mean_reversion_weights
        )
        weights = checkpointed(
            compute_weights(panel, strategy).withColumn("config_id", lit(config_id))
        )
        ledgers.append(
            ledger.backtest(weights, panel, ["config_id"])
            .drop("cost", "equity")
            .toArrow()
        )
        turnover = ledger.average_turnover(weights, ()).first().turnover
        totals.append(
            {
                "config_id": config_id,
                "mean_turnover": turnover,
                "n_position_rows": weights.count(),
            }
        )
    return pa.concat_tables(ledgers), pa.Table.from_pylist(totals)


def assert_sweep_equals(panel, expected_ledgers, expected_totals):
    curves_df = checkpointed(sweep(panel, GRID))
    assert_same_table(
        curves.daily(curves_df, "config_id").toArrow(), expected_ledgers, absolute=1e-13
    )
    assert_same_table(
        curves_df.select(expected_totals.column_names).toArrow(), expected_totals
    )


def test_sweep_matches_standalone_backtests(panel, run_alone):
    assert_sweep_equals(panel, *run_alone)


@pytest.mark.parametrize("most_listed", [0, 10**6], ids=["joined", "listed"])
def test_sweep_is_independent_of_rebalance_date_filter_method(
    panel, run_alone, monkeypatch, most_listed
):
    monkeypatch.setattr(calendar, "MOST_LISTED_DAYS", most_listed)
    assert_sweep_equals(panel, *run_alone)


def test_training_sharpe_from_curves_matches_daily_ledgers(spark):
    dates = [
        datetime.date(2017, 12, 31),
        *(datetime.date(year, 1, d) for year in (2018, 2020, 2021) for d in (1, 2)),
    ]
    returns = {
        "varied": [0.01, -0.02, 0.03, 0.0, -0.01, 0.02, 0.05],
        "idle": [0.0] * 7,
        "steady": [0.001] * 7,
    }
    rows = [
        (name, dates, series, series, series) for name, series in returns.items()
    ] + [("empty", [], [], [], [])]
    array_fields = ", ".join(
        f"{name} array<double>" for name in ("gross_ret", "turnover", "net_ret")
    )
    curves_df = spark.createDataFrame(
        rows, f"config_id string, dates array<date>, {array_fields}"
    )
    years = range(2016, 2023)

    ledger_sharpes = walk_forward.compute_training_sharpes(
        curves.daily(curves_df, "config_id"), years
    )
    expected = (
        ledger_sharpes.where("is_reached AND train_days > 0")
        .drop("is_reached")
        .toArrow()
    )
    assert sorted(set(expected["oos_year"].to_pylist())) == [2018, 2020, 2021]
    assert_same_table(
        curves.compute_training_sharpe(curves_df, years).toArrow(), expected
    )


@pytest.mark.usefixtures("tiny_tasks")
def test_sharding_and_multilevel_merge_preserve_results(panel, run_alone, monkeypatch):
    monkeypatch.setattr(momentum, "FAN_IN", 2)
    monkeypatch.setattr(mean_reversion, "FAN_IN", 3)
    monkeypatch.setattr(tiles, "TICKERS_PER_MATRIX", 3)
    assert_sweep_equals(panel, *run_alone)


@pytest.mark.usefixtures("tiny_tasks")
def test_empty_shards_do_not_affect_returns(spark):
    rows = [("A", day(d), 0.01, 1.0) for d in range(128)]
    single_ticker_df = create_dataframe(
        spark, "ticker string, date date, simple_ret double, score double", rows
    )
    curve = sweep(
        single_ticker_df, {"only": Momentum("score", 0.1, 5, "long_only", min_names=1)}
    ).first()
    assert curve.net_ret == [0.0] + [0.01] * 127


def test_momentum_ledger_has_no_lookahead_bias(bars):
    grid = {"momentum": GRID["overlapping sides"]}
    before_cutoff = col("date") < datetime.date(2014, 7, 1)
    expected, actual = (
        curves.daily(sweep_prices(prices, grid)).where(before_cutoff)
        for prices in (bars, bars.where(before_cutoff))
    )
    assert_same_table(actual.toArrow(), expected.toArrow())


def test_walk_forward_rejects_strategy_with_lookahead_bias(panel):
    with pytest.raises(ValueError, match="pooled"):
        backtest_out_of_sample(panel, GRID)


def test_empty_panel_or_grid_returns_no_results(panel):
    assert curves.summarize_curves(sweep(panel.limit(0), GRID)).isEmpty()
    assert curves.summarize_curves(sweep(panel, {})).isEmpty()


def test_missing_signal_error_includes_column_name(panel):
    with pytest.raises(ValueError, match="mom_126d"):
        sweep(panel, baseline_grid())


def test_grid_configs_are_numbered_in_row_major_order():
    baseline = baseline_grid()
    extended = extended_grid()
    assert (len(baseline), len(extended), len(baseline_grid(momentum={}))) == (
        45,
        180,
        18,
    )
    assert baseline["mom_011"] == Momentum("mom_126d", 0.1, 63)
    assert baseline["mr_014"] == MeanReversion("bb_pct", 2.0, 0.0, 20)
    assert extended["lo_124"] == Momentum("mom_126d", 0.05, 63, "long_only")


def test_breakeven_costs_of_known_ledgers(spark):
    ledgers = [
        ("found", [0.01], [2.0]),
        ("free", [0.01], [0.0]),
        ("idle", [0.0], [0.0]),
        ("ruined", [-2.0, -3.0], [0.0, 0.0]),
    ]
    curves_df = create_dataframe(
        spark,
        "config_id string, gross_ret array<double>, turnover array<double>",
        ledgers,
    )
    assert collect_sorted_rows(curves.compute_breakeven_costs(curves_df)) == [
        ("found", "found", pytest.approx(50.0)),
        ("free", "above_range", None),
        ("idle", "unprofitable", None),
        ("ruined", "unprofitable", None),
    ]
