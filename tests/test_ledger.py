import pytest

from quantloom.operators import ledger
from tests.helpers import day, collect_sorted_rows, create_dataframe


@pytest.fixture
def market(spark):
    returns = [(None, None), (0.10, 0.0), (-0.05, 0.10), (0.02, -0.10)]
    rows = [
        (ticker, day(d), ret)
        for d, pair in enumerate(returns)
        for ticker, ret in zip("AB", pair)
    ]
    return create_dataframe(spark, "ticker string, date date, simple_ret double", rows)


@pytest.fixture
def weights(spark):
    rows = [
        (day(1), "A", 1.0),
        (day(1), "B", -1.0),
        (day(1), "UNPRICED", 0.5),
        (day(2), "A", 1.0),
    ]
    return create_dataframe(spark, "date date, ticker string, weight double", rows)


def test_ledger_matches_hand_computed_values(weights, market):
    assert [
        row[1:]
        for row in collect_sorted_rows(
            ledger.backtest(weights, market, keys=()), "date"
        )
    ] == [
        (0, 0, 0, 0, 1),
        pytest.approx((0, 2, 0.001, -0.001, 0.999)),
        pytest.approx((-0.15, 1, 0.0005, -0.1505, 0.8486505)),
        pytest.approx((0.02, 1, 0.0005, 0.0195, 0.86519918475)),
    ]


def test_empty_portfolio_preserves_capital(weights, market):
    assert collect_sorted_rows(ledger.backtest(weights.limit(0), market, keys=())) == [
        (day(d), 0, 0, 0, 0, 1) for d in range(4)
    ]


def test_average_turnover_includes_unpriced_tickers_and_excludes_initial_entry_and_final_exit(
    weights,
):
    assert collect_sorted_rows(ledger.average_turnover(weights, keys=())) == [(2, 0.75)]
