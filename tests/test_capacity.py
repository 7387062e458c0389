import random

import pytest

from quantloom.operators import capacity
from tests.helpers import day, collect_sorted_rows, create_dataframe

MOVES_SCHEMA = "date date, earned double, traded double, adv double"


def test_compounding_fund_matches_per_trade_reference(spark):
    """Trades hit the participation cap so close to the fund's AUM that the initial aggregation cannot be exact."""
    rng = random.Random(5)
    daily_trades = [
        [
            (
                rng.gauss(0, 1e-3),
                0.01,
                rng.choice([None, *[rng.uniform(5e3, 12e3)] * 9]),
            )
            for _ in range(300)
        ]
        for _ in range(15)
    ]
    expected, capital = [], 1e6
    for trades in daily_trades:
        cost = sum(
            size * (1 + 100 * (min(size * capital / adv, 1) if adv else 1)) / 10_000
            for _, size, adv in trades
        )
        capital *= 1 + sum(gross_return for gross_return, _, _ in trades) - cost
        expected.append(pytest.approx((cost, capital), rel=1e-12))
    trades_df = create_dataframe(
        spark,
        MOVES_SCHEMA,
        [(day(d), *trade) for d, trades in enumerate(daily_trades) for trade in trades],
    )
    assert [
        row[2:]
        for row in collect_sorted_rows(
            capacity.simulate_compounding_funds(trades_df, [1e6]), "date"
        )
    ] == expected


def test_depleted_fund_stays_at_zero_and_is_flagged(spark):
    trades_df = create_dataframe(
        spark,
        MOVES_SCHEMA,
        [
            (day(0), 0.0, 0.0, None),
            (day(1), -1.5, 1.0, None),
            (day(2), -3.0, 1.0, None),
        ],
    )
    equity_curve = collect_sorted_rows(
        capacity.simulate_compounding_funds(trades_df, [100.0]), "date"
    )
    assert [row[2:] for row in equity_curve] == [
        (0.0, 100.0),
        (pytest.approx(0.0101), 0.0),
        (0.0, 0.0),
    ]
    assert capacity.sweep_fund_sizes(trades_df, [100.0]).first().wiped


def test_low_turnover_strategy_is_limited_only_by_participation(spark):
    trades_df = create_dataframe(
        spark, f"strategy string, {MOVES_SCHEMA}", [("slow", day(1), 0.0, 0.5, 1e6)]
    )
    result = capacity.compute_max_capacity(trades_df, ["strategy"], n_days=252).first()
    assert (result.impact_aum, result.max_aum, result.limited_by) == (
        None,
        pytest.approx(2e5),
        "participation",
    )
