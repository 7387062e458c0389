import math
import random
import statistics

import pytest

from quantloom.operators import indicators
from quantloom.operators.indicators import with_indicators
from tests.helpers import NAN, day, create_dataframe


@pytest.fixture
def compute(spark):
    def compute_indicators(closes, *indicator_specs):
        rows = [("A", day(offset), close) for offset, close in enumerate(closes)]
        bars = create_dataframe(spark, "ticker string, date date, close double", rows)
        return (
            with_indicators(bars, *indicator_specs)
            .orderBy("date")
            .toArrow()
            .to_pydict()
        )

    return compute_indicators


def test_undefined_returns_are_null(compute):
    result = compute([10.0, 0.0, 5.0, -5.0, NAN, 1e-300, 1e15], indicators.returns())
    assert result["simple_ret"] == [None, -1.0, None, -2.0, None, None, None]
    assert result["log_ret"] == [None] * 7


def test_constant_prices_have_max_rsi_zero_volatility_and_null_bb_pct(compute):
    indicator_specs = (
        indicators.relative_strength(),
        indicators.bollinger(),
        indicators.volatility(20),
    )
    result = compute([0.1] * 4, *indicator_specs)
    assert result["rsi_14"] == [100.0] * 4
    assert result["bb_upper"] == result["bb_lower"] == [None, 0.1, 0.1, 0.1]
    assert result["bb_pct"] == [None] * 4
    assert result["vol_20d"] == [None, None, 0.0, 0.0]


def test_momentum_excludes_current_bar(compute):
    result = compute([1.0, 2.0, 8.0, 8.0, 1.0], indicators.momentum(2))
    assert result["mom_2d"] == pytest.approx(
        [None, None, math.log(2), math.log(8), math.log(4)]
    )


def test_constant_returns_after_volatile_history_have_exactly_zero_volatility(compute):
    rng = random.Random(1)
    closes = [10 ** rng.uniform(-1, 2) for _ in range(300)] + [
        3.0**power for power in range(30)
    ]
    assert compute(closes, indicators.volatility(20))["vol_20d"][-8:] == [0.0] * 8


def test_rolling_windows_are_numerically_stable_after_large_prices(compute):
    rng = random.Random(2)
    closes = [rng.uniform(1e14, 1e15) for _ in range(300)] + [
        rng.uniform(0.001, 0.002) for _ in range(60)
    ]
    result = compute(
        closes,
        indicators.returns(),
        indicators.moving_averages(20),
        indicators.volatility(20),
    )
    for stop in range(25, len(closes) + 1):
        mean = statistics.fmean(closes[stop - 20 : stop])
        assert result["sma_20d"][stop - 1] == pytest.approx(mean, rel=1e-14, abs=0)
        stddev = statistics.stdev(result["log_ret"][stop - 20 : stop])
        assert result["vol_20d"][stop - 1] == pytest.approx(
            stddev * 252**0.5, abs=1e-10
        )


@pytest.mark.parametrize("window", [1, 7, 9])
def test_bollinger_bands_ignore_null_prices(compute, window):
    rng = random.Random(4)
    closes = [
        None if 12 <= i < 17 or i == 25 else rng.uniform(90, 110) for i in range(35)
    ]
    upper = compute(closes, indicators.bollinger(window, n_std=1.5))["bb_upper"]
    for stop, band in enumerate(upper, start=1):
        non_null = [close for close in closes[:stop][-window:] if close is not None]
        if len(non_null) < 2:
            assert band is None
        else:
            assert band == pytest.approx(
                statistics.fmean(non_null) + 1.5 * statistics.stdev(non_null), rel=1e-10
            )


def test_sma_ratio_is_null_when_mean_is_zero(compute):
    result = compute([7755.25, 0.37, 5.18, -5.18], indicators.moving_averages(2))
    assert (result["sma_2d"][-1], result["sma_2d_ratio"][-1]) == (0.0, None)


def test_rejects_zero_length_window():
    with pytest.raises(ValueError, match="at least one bar"):
        indicators.volatility(0)
