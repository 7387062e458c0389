"""Small test cases with hand-calculated expected results."""

import datetime
import math

import pytest

from quantloom.jobs.validation import check_sharpe_claims
from quantloom.operators import (
    deliveries,
    frictions,
    indicators,
    ledger,
    metrics,
    regimes,
    walk_forward,
)
from quantloom.operators.momentum import Momentum
from quantloom.operators.overfitting import overfitting_probability
from quantloom.operators.risk_controls import RiskControls, risk_controlled_weights
from quantloom.sources import schemas
from quantloom.sweeps import curves
from quantloom.sweeps.price_bases import compare_price_bases
from tests.helpers import NAN, day, collect_sorted_rows, create_dataframe

SQRT_TRADING_DAYS = math.sqrt(252)
LEDGERS_SCHEMA = "config_id string, date date, net_ret double"


def assert_rows(df, expected, *sort_cols):
    assert collect_sorted_rows(df, *sort_cols) == [
        pytest.approx(row, nan_ok=True) for row in expected
    ]


def timestamp_at_day(offset: int) -> datetime.datetime:
    return datetime.datetime.combine(day(offset), datetime.time())


def test_wilder_rsi_smooths_over_full_history(spark):
    """Price changes of +2, -1, +3, -2 give average (gain, loss) pairs of (1, 1/2), then (2, 1/4), then (1, 9/8)."""
    rows = [
        ("A", day(d), close) for d, close in enumerate([10.0, 12.0, 11.0, 14.0, 12.0])
    ]
    rsi_df = indicators.wilder_rsi(
        create_dataframe(spark, "ticker string, date date, close double", rows),
        window=2,
    )
    assert [row[-1] for row in collect_sorted_rows(rsi_df)] == pytest.approx(
        [None, None, 200 / 3, 800 / 9, 800 / 17]
    )


def test_borrow_cost_is_deducted_from_daily_returns(spark):
    """A 1% daily fee reduces returns of 1%, 3%, 5% to 1%, 2%, 3%, moving the daily Sharpe ratio from 3/2 to 2."""
    schema = "config_id string, net_ret array<double>, borrowed array<double>"
    curve = curves.with_metrics(
        create_dataframe(spark, schema, [("a", [0.01, 0.03, 0.05], [0.0, 1.0, 2.0])])
    )
    assert_rows(
        curves.compute_borrow_cost(curve, borrow_bps=25_200),
        [("a", 0.03, 1.5 * SQRT_TRADING_DAYS, 2 * SQRT_TRADING_DAYS)],
    )


def test_cost_regime_applies_trading_costs_borrow_fees_and_tax(spark):
    """Gross returns of 2%, 2%, 2% less costs of 0, 2%, 1% and fees of 0, 0, 3% are 1%, 0, -1% after 50% tax."""
    schema = "config_id string, gross_ret array<double>, turnover array<double>, borrowed array<double>"
    curve = create_dataframe(
        spark, schema, [("a", [0.02] * 3, [0.0, 2.0, 1.0], [0.0, 0.0, 3.0])]
    )
    scenarios = create_dataframe(
        spark,
        schemas.COST_REGIMES,
        [("free", None, NAN, None), ("harsh", 100.0, 25_200.0, 0.5)],
    )
    metrics_df = curves.evaluate_cost_regimes(curve, ["a"], scenarios).select(
        "regime", "sharpe", "cagr", "max_dd"
    )
    assert_rows(
        metrics_df,
        [("free", math.inf, 1.02**252 - 1, 0), ("harsh", 0, 0.99**126 - 1, -0.01)],
    )


def test_friction_layers_apply_costs_and_tax_incrementally(spark):
    """A turnover of 20 costs 1% at 5 basis points and 2% at 10. Tax then leaves 65% of the remaining 10% return."""
    daily_df = create_dataframe(
        spark,
        "date date, gross_ret double, turnover double",
        [(day(0), 0.0, 0.0), (day(1), 0.12, 20.0)],
    )
    layers_df = frictions.compare_friction_layers(daily_df).drop("cagr", "max_dd")
    sharpe = math.sqrt(126)
    expected = [
        ("L0", sharpe, 1.11e6, 0),
        ("L1", sharpe, 1.10e6, -1 / 111),
        ("L2", sharpe, 1.065e6, -4.5 / 111),
    ]
    assert_rows(layers_df, expected)


def test_unadjusted_stock_split_halves_portfolio_value(spark):
    """'UP' is bought on the third day at a cost of 5 basis points and splits 2-for-1 on the fourth."""
    rising_rows = [
        ("UP", day(d), *prices)
        for d, prices in enumerate([(100.0, 50.0), *[(110.0, 55.0)] * 2, (55.0, 55.0)])
    ]
    flat_rows = [("LEVEL", day(d), 10.0, 10.0) for d in range(4)]
    bars = create_dataframe(
        spark,
        "ticker string, date date, close double, adj_close double",
        rising_rows + flat_rows,
    )
    comparison_df = compare_price_bases(
        bars, Momentum("mom_63d", 0.0, 63, "long_only", min_names=2)
    )
    expected = [("adj_close", 0, -0.0005, 999_500), ("close", 0, -0.50025, 499_750)]
    assert_rows(
        comparison_df.select("basis", "n_outliers", "max_dd", "final_value"), expected
    )


def test_attributes_returns_and_costs_by_sector(spark):
    """Each position is opened on the second day and closed on the third, the only day on which prices move."""
    positions = {
        "A": (0.5, 0.10),
        "B": (-0.2, 0.05),
        "C": (0.3, -0.10),
        "D": (0.0, 0.5),
    }
    weights = [
        (1, day(1), ticker, weight) for ticker, (weight, _) in positions.items()
    ] + [(1, day(1), "UNPRICED", 9.0)]
    returns = [
        (ticker, day(d), ret * (d == 2))
        for ticker, (_, ret) in positions.items()
        for d in range(3)
    ]
    changes_df = ledger.compute_portfolio_changes(
        create_dataframe(
            spark, "portfolio_id long, date date, ticker string, weight double", weights
        ),
        create_dataframe(spark, "ticker string, date date, simple_ret double", returns),
    )
    universe = create_dataframe(
        spark,
        schemas.UNIVERSE,
        [("A", "Ores"), ("B", "Ores"), ("D", "Food"), ("UNPRICED", "Toys")],
    )
    expected = [(1, None, -0.03, 0.6, 0.0003), (1, "Ores", 0.04, 1.4, 0.0007)]
    assert_rows(ledger.sector_attribution(changes_df, universe), expected)


def test_counts_restatements_in_latest_delivery(spark):
    def make_vendor_row(row_id, batch_id, offset, close, adj_close, volume):
        header = (
            row_id,
            batch_id,
            timestamp_at_day(9),
            "A",
            ",".join(deliveries.REQUIRED_VENDOR_COLUMNS),
            timestamp_at_day(offset),
        )
        return *header, None, None, None, close, adj_close, volume

    stored_rows = [
        (ticker, day(d), None, None, None, 10.0, None, 5)
        for ticker in ("A", "UNDELIVERED")
        for d in range(3)
    ]
    vendor_rows = [
        make_vendor_row(0, 1, 0, 99.0, 99.0, 9.0),
        make_vendor_row(1, 2, 1, 10.0, NAN, 5.9),
        make_vendor_row(2, 2, 2, 11.0, 7.0, 5.0),
    ]
    vendor_rows += [
        make_vendor_row(3, 2, 3, 12.0, 8.0, 6.0),
        make_vendor_row(4, 3, 3, NAN, 8.0, 6.0),
    ]
    restatements_df = deliveries.count_restatements(
        create_dataframe(spark, schemas.VENDOR_BARS, vendor_rows),
        create_dataframe(spark, schemas.BARS, stored_rows),
    )
    assert collect_sorted_rows(restatements_df) == [("A", 2, 1, 1, 2, 1, 1, 0)]


def test_unpivots_wide_frames_by_requested_ticker(spark):
    def make_quote(ticker, close):
        return {"ticker": ticker, "close": close}

    multi_ticker_frame = (
        1,
        timestamp_at_day(0),
        ["A", "B", "A", None],
        [None, make_quote("X", 1.0), make_quote("A", 2.0), make_quote("A", 3.0)],
    )
    frames = [
        multi_ticker_frame,
        multi_ticker_frame,
        (2, timestamp_at_day(0), ["ALONE"], [make_quote(None, 4.0)]),
        (3, timestamp_at_day(0), ["A"], None),
    ]
    unpivoted_df = deliveries.unpivot_frames(
        create_dataframe(spark, schemas.BATCH_FRAMES, frames)
    )
    assert collect_sorted_rows(unpivoted_df.select("batch_id", "ticker", "close")) == [
        (1, "A", 2.0),
        (2, "ALONE", 4.0),
    ]


def test_walk_forward_selects_winners_from_prior_years_only(spark):
    """'early' has a daily Sharpe ratio of 2 in 2018 and 0 over 2018-2019; 'steady' has 1, then 1.118."""
    returns = {
        "early": [0.01, 0.02, 0.03, -0.01, -0.02, -0.03, 0.9],
        "steady": [0.0, 0.01, 0.02, 0.0, 0.01, 0.02, -0.9],
        "idle": [0.0] * 7,
    }
    dates = [day(offset) for offset in (0, 1, 2, 365, 366, 367, 730)]
    rows = [
        (config_id, date, ret)
        for config_id, series in returns.items()
        for date, ret in zip(dates, series)
    ]
    winners = walk_forward.select_winners(
        create_dataframe(spark, LEDGERS_SCHEMA, rows), range(2018, 2023)
    )
    assert_rows(
        winners,
        [
            (2019, "early", 2 * SQRT_TRADING_DAYS, 3, 2),
            (2020, "steady", math.sqrt(1.25) * SQRT_TRADING_DAYS, 6, 2),
        ],
    )


def test_selects_regime_winners_by_next_day_returns(spark):
    """In 2018 'brave' gains after each stressed day and 'meek' after each calm one."""
    dates = [day(offset) for offset in (0, 1, 2, 3, 4, 365, 366)]
    returns = {
        "brave": [0.5, 0.01, -0.01, 0.02, -0.02, 0.0, 0.0],
        "meek": [0.0, -0.01, 0.01, -0.02, 0.02, 0.0, 0.0],
    }
    ledgers = create_dataframe(
        spark,
        LEDGERS_SCHEMA,
        [
            (config_id, *row)
            for config_id in returns
            for row in zip(dates, returns[config_id])
        ],
    )
    vix_df = create_dataframe(
        spark,
        "date date, vixcls double",
        zip(dates, [30.0, 20.0, 20.5, None, 9.0, 40.0]),
    )
    winners = regimes.select_regime_winners(
        ledgers, regimes.classify_market_regimes(ledgers, vix_df), [2019]
    )
    assert collect_sorted_rows(winners) == [
        (day(365), "stressed", "brave"),
        (day(366), "calm", "meek"),
    ]


def test_risk_free_rate_applies_to_sharpe_and_sortino_but_not_cagr(spark):
    """Monthly returns of 3%, 0, 3% are excess returns of 2%, -1%, 2% at a 12% annual rate. CAGR is unaffected."""
    curve = create_dataframe(
        spark, "config_id string, net_ret array<double>", [("a", [0.03, 0.0, 0.03])]
    )
    metrics_df = curves.with_metrics(curve, risk_free=0.12, periods=12).select(
        "sharpe", "sortino", "cagr"
    )
    assert_rows(metrics_df, [(2.0, math.sqrt(12), 1.03**6 - 1)])


def test_weekly_returns_compound_from_monday_to_sunday(spark):
    daily_fields = ", ".join(
        f"{name} array<double>" for name in ("gross_ret", "turnover", "net_ret")
    )
    schema = f"config_id string, dates array<date>, {daily_fields}"
    curve = create_dataframe(
        spark,
        schema,
        [("a", [day(0), day(6), day(7), day(28)], *[[0.1, 0.1, -0.5, 0.0]] * 3)],
    )
    assert curves.compound_returns(curve, "week").first().net_ret == pytest.approx(
        [0.21, -0.5, 0.0]
    )


def test_deflates_claimed_sharpe_ratio(spark):
    """Returns of +/-1% have zero skew and excess kurtosis 0.99**2 - 3. The expected maximum of two trials is 0.5198."""
    rows = [(1, "a", day(d), 0.01 * (-1) ** d) for d in range(100)] + [
        (1, "empty", day(0), None)
    ]
    returns = create_dataframe(spark, schemas.TRIAL_RETURNS, rows * 2)
    claimed_sharpe = 0.2 * SQRT_TRADING_DAYS
    variance = 1 + (0.99**2 - 3) / 4 * 0.2**2
    excess_sharpe = 0.2 - 0.51975534 / SQRT_TRADING_DAYS
    expected_prob = 0.5 + math.erf(excess_sharpe * math.sqrt(99 / variance / 2)) / 2

    result_df = check_sharpe_claims(returns, [claimed_sharpe]).drop(
        "study_id", "claimed_sharpe"
    )
    assert_rows(
        result_df,
        [
            (
                "a",
                100,
                2,
                expected_prob,
                1 + variance * (1.64485363 / excess_sharpe) ** 2,
            ),
            ("empty", 0, 2, NAN, NAN),
        ],
    )
    moments_df = metrics.compute_moments(returns.distinct(), [], "ret")
    assert metrics.with_deflated_sharpe(
        moments_df, 2, sharpe=claimed_sharpe
    ).first().dsr_prob == pytest.approx(expected_prob)
    single_trial, many_trials = (
        check_sharpe_claims(returns, [0.5], num_trials).where("n > 0").first()
        for num_trials in (1, 100)
    )
    assert (
        single_trial.dsr_prob,
        single_trial.days_needed,
        many_trials.days_needed,
    ) == (1, 1, math.inf) and many_trials.dsr_prob < 0.5


def test_detects_overfitting_when_in_sample_winner_loses_out_of_sample(spark):
    gains = [0.01, 0.02, 0.03]
    losses = [-0.01, -0.02, -0.03]
    small_gains = [0.0, 0.01, 0.02]
    rows = [
        ("a", gains + losses),
        ("b", losses + gains),
        ("c", small_gains + small_gains),
        ("d", gains + losses),
        ("idle", [0.0] * 3 + gains),
    ]
    splits = overfitting_probability(
        create_dataframe(spark, "config_id string, net_ret array<double>", rows),
        blocks=2,
    )
    sharpe_ratios = 2 * SQRT_TRADING_DAYS, -2 * SQRT_TRADING_DAYS
    assert_rows(
        splits,
        [
            (1, 4, "a", *sharpe_ratios, 1.5 / 5, 1.0),
            (2, 4, "b", *sharpe_ratios, 1 / 5, 1.0),
        ],
    )


def test_risk_controls_apply_inverse_volatility_weights_and_scale_down_sectors(spark):
    """'Ores' has two tickers per side and keeps its 0.5 allocation. The pair with no sector is scaled to the cap."""
    ticker_stats = {
        "A": (2, 0.1),
        "B": (2, 0.3),
        "C": (1, 0.2),
        "D": (1, 0.2),
        "FLAT": (9, 0),
        "E": (5, 1),
        "F": (4, 1),
    }
    rows = [
        (ticker, day(0), float(score), float(vol))
        for ticker, (score, vol) in (ticker_stats | {"SOLE": (3, 1)}).items()
    ]
    panel = create_dataframe(
        spark, "ticker string, date date, score double, vol_60d double", rows
    )
    universe = create_dataframe(
        spark,
        schemas.UNIVERSE,
        [(ticker, "Ores") for ticker in [*"ABCD", "FLAT"]] + [("SOLE", "Toys")],
    )
    weights = risk_controlled_weights(
        panel, universe, Momentum("score", 0.1, 5, min_names=1), RiskControls(0.4)
    )
    expected = [
        ("A", 0.375),
        ("B", 0.125),
        ("C", -0.25),
        ("D", -0.25),
        ("E", 0.4),
        ("F", -0.4),
    ]
    assert_rows(weights.select("ticker", "weight"), expected)
