import random

import pytest

from quantloom.operators.exploration import macro_correlation, cluster_regimes
from quantloom.operators.forecast import walk_forward_regression
from tests.helpers import day, collect_sorted_rows, create_dataframe


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(7)
    rows = []
    for year, count in {2010: 60, 2011: 400, 2013: 400}.items():
        for _ in range(count):
            a = rng.gauss(year - 2010, 1)
            b = rng.gauss(50, 20)
            rows.append(
                (year, a, b, 2 * a + 1, 0.1, 0.5 + 2 * a - 0.1 * b + rng.gauss(0, 0.1))
            )
    return create_dataframe(
        spark,
        "year int, a double, b double, twin double, level double, target double",
        rows,
    )


def test_regression_recovers_coefficients_and_generalizes_out_of_sample(examples):
    (model,) = walk_forward_regression(
        examples, ["a", "b"], "target", range(2010, 2015)
    ).collect()
    assert (model.oos_year, model.n_train, model.n_test) == (2013, 460, 400)
    assert (model.intercept, model.coef_a, model.coef_b) == pytest.approx(
        (0.5, 2.0, -0.1), abs=0.05
    )
    assert model.test_rmse < 0.12 and model.baseline_rmse > 3


@pytest.mark.parametrize("redundant", ["twin", "level"])
def test_rank_deficient_regression_returns_no_rows(examples, redundant):
    assert not walk_forward_regression(
        examples, ["a", redundant], "target", [2013]
    ).collect()


@pytest.mark.parametrize(
    ("values", "regimes"),
    [
        ([None], []),
        ([0.2, 0.2], [0, 0]),
        ([0.5, 0.2, 0.5], [1, 0, 1]),
        ([9.0, 1.0, 1.1, 5.0, 5.2], [2, 0, 0, 1, 1]),
    ],
)
def test_regime_count_does_not_exceed_distinct_value_count(spark, values, regimes):
    daily_vol = create_dataframe(
        spark,
        "date date, median_vol double",
        [(day(d), value) for d, value in enumerate(values)],
    )
    assert [
        row[2] for row in collect_sorted_rows(cluster_regimes(daily_vol), "date")
    ] == regimes


def test_correlation_is_null_for_constant_series(spark):
    pairs = create_dataframe(
        spark,
        "median_vol double, vixcls double",
        [(0.1, 15.1), (0.2, 15.1), (0.4, 15.1), (None, 3.0)],
    )
    assert collect_sorted_rows(macro_correlation(pairs)) == [(None, 3)]
