import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quantloom.operators.mean_reversion import (
    TradingRules,
    position_states,
    simulate_positions,
)
from quantloom.operators.momentum import Momentum, quantile_book, rebalanced_holdings
from tests.helpers import NAN, day, collect_sorted_rows, create_dataframe

SCORES_SCHEMA = "ticker string, date date, score double"


def make_cross_sections(spark, *scores_by_date):
    rows = [
        (f"T{i:03d}", day(d), float(score))
        for d, scores in enumerate(scores_by_date)
        for i, score in enumerate(scores)
    ]
    return create_dataframe(spark, SCORES_SCHEMA, rows)


@pytest.mark.parametrize("split", [False, True])
def test_quantile_book_selects_top_and_bottom_scores_including_ties(spark, split):
    scores = make_cross_sections(
        spark, range(10), [5] * 10, [0, 0, *range(1, 9)], range(9)
    )
    assert collect_sorted_rows(
        quantile_book(scores, Momentum("score", 0.1, 1), split)
    ) == [
        (day(0), "T000", -1.0),
        (day(0), "T009", 1.0),
        *((day(1), f"T{i:03d}", 0.0) for i in range(10)),
        (day(2), "T000", -0.5),
        (day(2), "T001", -0.5),
        (day(2), "T009", 1.0),
    ]


def test_quantile_book_size_is_unaffected_by_float_rounding(spark):
    assert 0.29 * 100 < 29
    assert (
        quantile_book(
            make_cross_sections(spark, range(101)),
            Momentum("score", 0.29, 1, "long_only"),
        ).count()
        == 30
    )


def test_rebalance_with_too_few_tickers_goes_flat_then_restores_previous_holdings(
    spark,
):
    scores = make_cross_sections(
        spark, range(10), range(10, 0, -1), range(9), [NAN], [1]
    )
    holdings = rebalanced_holdings(scores, Momentum("score", 0.1, 2, "long_only"))
    assert collect_sorted_rows(holdings) == [
        (day(d), "T009", 1.0, day(0)) for d in (0, 1, 4)
    ]


@pytest.mark.parametrize(
    "terms", [(1.5, 5), (NAN, 5), (0.1, 0), (0.1, 5, "short_only")]
)
def test_rejects_invalid_momentum_parameters(terms):
    with pytest.raises(ValueError):
        Momentum("score", *terms)


def test_positions_use_strict_thresholds_and_calendar_days(spark):
    scores_by_offset = {
        3: -1.5,
        4: -0.5,
        5: NAN,
        7: -2.0,
        8: -2.0,
        9: 2.0,
        10: 2.0,
        11: 0.0,
        12: None,
        14: -0.1,
        15: 1.0,
    }
    scores = create_dataframe(
        spark,
        SCORES_SCHEMA,
        [("A", day(offset), z) for offset, z in scores_by_offset.items()],
    )
    assert collect_sorted_rows(
        position_states(scores, TradingRules(1.0, 0.0, 3), "score").drop("ticker")
    ) == [
        (day(3), 1, day(3)),
        (day(4), 1, day(3)),
        (day(8), 1, day(8)),
        (day(10), -1, day(10)),
        (day(11), -1, day(10)),
    ]


half_step_scores = st.integers(-5, 5).map(lambda n: n / 2)


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.tuples(st.integers(1, 4), half_step_scores), max_size=15),
        max_size=4,
    ),
    st.builds(TradingRules, half_step_scores, half_step_scores, st.integers(-1, 8)),
)
def test_simulate_positions_matches_row_by_row_reference(ticker_histories, rules):
    rows, expected = [], []
    for ticker_id, history in enumerate(ticker_histories):
        current_day, entry_index = -20, None
        for gap, z in history:
            current_day += gap
            rows.append((z, current_day, ticker_id))
            if entry_index is None and abs(z) > rules.entry_z:
                entry_index = len(rows) - 1
                sign = 1 if z < -rules.entry_z else -1
                expected.append((entry_index, entry_index, sign, False))
            elif entry_index is not None:
                is_exit = (
                    sign * z > -rules.exit_z
                    or current_day - rows[entry_index][1] >= rules.max_holding_days
                )
                expected.append((len(rows) - 1, entry_index, sign, is_exit))
                entry_index = None if is_exit else entry_index
    z, days, ticker_ids = np.array(rows).reshape(-1, 3).T
    assert (
        list(
            zip(*simulate_positions(z, days.astype(int), ticker_ids.astype(int), rules))
        )
        == expected
    )
