"""End-to-end tests that chain CLI commands as a user would."""

import json

import pyarrow.parquet as pq
import pytest

from quantloom import cli
from quantloom.plans import backtests_sql, frictions_sql, streams_sql, validation_sql
from quantloom.sources.tables import table_path
from quantloom.streaming.standings import standings_table
from tests.helpers import assert_same_table, read_part_lines, run_duckdb_query

pytestmark = pytest.mark.usefixtures("spark")


def run(command: str, **options) -> None:
    cli.main(
        [
            command,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


@pytest.fixture(scope="module")
def store(spark, awkward_dir, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("features")
    run("features", price_store=table_path(awkward_dir, "daily_bars"), output=store_dir)
    return store_dir


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert f"quantloom {command}" in capsys.readouterr().out


def test_sweep_grid_accepts_any_stored_feature_and_parameter(store, tmp_path):
    param_grid = {
        "lookback_col": ["vol_20d"],
        "top_pct": [0.1, 1],
        "rebalance_days": [21],
        "side": ["long_short"],
    }
    run(
        "sweep",
        features=store,
        output=tmp_path,
        momentum=json.dumps(param_grid),
        mean_reversion="{}",
    )
    header, top_decile_line, full_universe_line = read_part_lines(tmp_path / "csv")
    assert header.startswith(
        "config_id,strategy,lookback_col,top_pct,rebalance_days,sharpe"
    )
    assert top_decile_line.startswith(
        "mom_000,momentum,vol_20d,0.1,21,"
    ) and top_decile_line.endswith(",,,,,,long_short")
    assert full_universe_line.startswith("mom_001,momentum,vol_20d,1.0,21,NaN")


def test_backtest(store, awkward_dir, tmp_path):
    run(
        "backtest",
        features=store,
        weights=table_path(awkward_dir, "target_weights"),
        output=tmp_path,
    )
    assert_same_table(
        pq.read_table(tmp_path),
        run_duckdb_query(backtests_sql.PORTFOLIO_BACKTEST, awkward_dir),
    )


def test_validate(store, awkward_dir, tmp_path):
    run("validate", features=store, output=tmp_path)
    frictions = pq.read_table(tmp_path / "frictions/parquet")
    assert_same_table(
        frictions, run_duckdb_query(validation_sql.FRICTION_LADDER, awkward_dir)
    )
    assert [
        len(read_part_lines(tmp_path / name / "csv")) for name in ("years", "verdict")
    ] == [3, 2]


def test_capacity(store, awkward_dir, tmp_path):
    strategy = {
        "side": "long_only",
        "lookback_col": "mom_126d",
        "top_pct": 0.05,
        "rebalance_days": 63,
    }
    run("capacity", features=store, output=tmp_path, **strategy)
    assert_same_table(
        pq.read_table(tmp_path / "parquet"),
        run_duckdb_query(frictions_sql.CAPACITY_SWEEP, awkward_dir),
    )


def test_limited_backtest_enforces_max_turnover(store, awkward_dir, tmp_path):
    weights = table_path(awkward_dir, "target_weights")
    run(
        "limited-backtest",
        features=store,
        weights=weights,
        output=tmp_path,
        aum=1e3,
        max_turnover=0.5,
    )
    trades = pq.read_table(tmp_path / "trades").to_pandas()
    turnover = (
        trades["trade"].abs().groupby([trades["portfolio_id"], trades["date"]]).sum()
    )
    assert (
        turnover.max()
        == pytest.approx(0.5)
        == pq.read_table(tmp_path / "ledger")["turnover"].to_numpy().max()
    )


def test_reality_check(store, tmp_path):
    run("reality-check", features=store, output=tmp_path, resamples=4)
    p_values = pq.read_table(tmp_path / "parquet")["p_adjusted"].to_pylist()
    assert len(p_values) == 180 and set(p_values) <= {0, 0.25, 0.5, 0.75, 1}


def test_prices_as_of_reads_price_versions_output(awkward_dir, tmp_path):
    bars = table_path(awkward_dir, "daily_bars")
    versions = tmp_path / "versions"
    run(
        "price-versions",
        store=bars,
        landed=table_path(awkward_dir, "vendor_bars"),
        output=versions,
    )
    run(
        "prices-as-of",
        versions=versions,
        times="2015-02-28T23:59",
        output=tmp_path / "then",
    )
    assert len(pq.read_table(tmp_path / "then")) == len(pq.read_table(bars))


@pytest.mark.parametrize(
    ("command", "options", "column"),
    [
        ("corporate-actions", {}, "kind"),
        ("factors", {"factors": 2}, "loading"),
        ("forecast-volatility", {"horizon": 5}, "next_5d_vol"),
    ],
)
def test_model_commands_produce_output_from_price_store(
    awkward_dir, tmp_path, command, options, column
):
    run(
        command,
        price_store=table_path(awkward_dir, "daily_bars"),
        output=tmp_path,
        **options,
    )
    assert len(pq.read_table(tmp_path)[column].drop_null())


def test_explore_reads_universe_and_macro_outputs(awkward_dir, tmp_path):
    sectors = tmp_path / "sectors"
    macro = tmp_path / "macro"
    output_dir = tmp_path / "study"
    members = table_path(awkward_dir, "constituents")
    bars = table_path(awkward_dir, "daily_bars")
    run(
        "universe",
        members=members,
        tickers_file=tmp_path / "tickers",
        sectors_file=sectors,
    )
    run(
        "macro",
        observations=table_path(awkward_dir, "macro_obs"),
        output=macro,
        run_date="2015-03-01",
    )
    run(
        "explore",
        price_store=bars,
        sectors_file=sectors,
        macro_table=macro,
        output=output_dir,
    )
    tables = sorted(table_dir.name for table_dir in output_dir.iterdir())
    assert tables == [
        "coverage_by_year",
        "sector_dollar_volume",
        "summary",
        "volatility_regime",
    ]
    assert pq.read_table(output_dir / "volatility_regime").column_names == [
        "date",
        "n_tickers",
        "median_vol",
        "vixcls",
    ]


def test_stream_rerun_without_new_data_is_idempotent(spark, awkward_dir, tmp_path):
    bars = spark.read.parquet(table_path(awkward_dir, "daily_bars"))
    bars.write.parquet(str(tmp_path / "bars"))
    bars.select("ticker").write.text(str(tmp_path / "tickers_file"))
    paths = {
        name: tmp_path / name
        for name in ("bars", "tickers_file", "output", "checkpoint")
    }
    for _ in range(2):
        run(
            "stream-standings",
            weights=table_path(awkward_dir, "target_weights"),
            **paths,
        )
    actual = (
        standings_table(spark, str(tmp_path / "output"))
        .read()
        .drop("peak")
        .where("portfolio_id = 1")
    )
    reference_sql = (
        f"FROM ({streams_sql.STREAM_PORTFOLIO_LEDGER}) WHERE portfolio_id = 1"
    )
    assert_same_table(actual.toArrow(), run_duckdb_query(reference_sql, awkward_dir))


def test_query_prints_results(awkward_dir, capsys):
    run("query", name="pending_tickers", data_dir=awkward_dir)
    assert "NOCOLUMN" in capsys.readouterr().out
