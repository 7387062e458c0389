"""Regime-switching portfolio that selects a momentum configuration for calm and for stressed markets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, year

from quantloom.functions.scalars import (
    denoised,
    double,
    to_columns,
    is_number,
    nan_to_null,
)
from quantloom.functions.windows import over_by_date
from quantloom.operators.momentum import (
    compute_cutoffs,
    with_book_dates,
    with_side_weights,
)
from quantloom.operators.walk_forward import (
    select_best_configs,
    compute_training_sharpes,
)
from quantloom.runtime import broadcast_daily, checkpointed

STRESS_LEVEL = 20.0


def classify_market_regimes(
    market: DataFrame, daily_macro: DataFrame, stress_level: float = STRESS_LEVEL
) -> DataFrame:
    """Return the ``regime`` of each market ``date``: 'stressed' if the VIX exceeds ``stress_level``, else 'calm'."""
    regime_expr = f"IF({nan_to_null('vixcls')} > {double(stress_level)}, 'stressed', 'calm') AS regime"
    return (
        market.select("date")
        .distinct()
        .join(broadcast_daily(daily_macro), "date", "left")
        .selectExpr("date", regime_expr)
    )


def select_regime_winners(
    ledgers: DataFrame, regimes: DataFrame, test_years: Sequence[int]
) -> DataFrame:
    """Return the ``regimes`` rows in the test years, each with the ``winner_id`` for its year and regime, if any.

    Configurations are scored on earlier years, using the returns of the day *after* each date in the regime,
    because those are the returns that a selection made on that date would have earned.
    """
    lagged_regimes = regimes.selectExpr(
        "date", f"lag(regime) {over_by_date(())} AS regime"
    ).dropna()
    train_sharpes = compute_training_sharpes(
        ledgers.join(broadcast_daily(lagged_regimes), "date"), test_years, ["regime"]
    )
    return (
        regimes.withColumn("oos_year", year("date"))
        .where(col("oos_year").isin(list(test_years)))
        .join(
            broadcast_daily(select_best_configs(train_sharpes, ["regime"])),
            ["regime", "oos_year"],
            "left",
        )
        .select("date", "regime", "winner_id")
    )


def compute_switching_weights(
    panel: DataFrame, selections: DataFrame, configs: DataFrame
) -> DataFrame:
    """For each ``date`` in ``selections``, return the weights its ``winner_id`` has in a run over the full ``panel``.

    ``configs`` holds the momentum parameters of each ``config_id``. Only books held on some date are computed.
    """
    config_by_date = selections.selectExpr("date", "winner_id AS config_id")
    winners = checkpointed(
        configs.join(broadcast_daily(config_by_date), "config_id", "left_semi")
    )
    signal_cols, top_pcts = winners.selectExpr(
        "collect_set(lookback_col)", "collect_set(top_pct)"
    ).first()
    if not signal_cols:
        return panel.selectExpr("date", "ticker", "0D AS weight").limit(0)

    stack_args = ", ".join(f"'{name}', {denoised(name)}" for name in signal_cols)
    scores = panel.selectExpr(
        "date",
        "ticker",
        f"stack({len(signal_cols)}, {stack_args}) AS (lookback_col, score)",
    )
    scores = scores.where(is_number("score"))
    snapshot_keys = ["lookback_col", "book_date"]
    counts = (
        scores.groupBy("lookback_col", "date")
        .agg(*to_columns("count(*) AS n_names"))
        .join(winners, "lookback_col")
    )
    schedules = with_book_dates(counts, "rebalance_days", "min_names", ["config_id"])
    active_books = checkpointed(
        schedules.join(config_by_date, ["date", "config_id"]).select(
            "date", *snapshot_keys, "top_pct", "side"
        )
    )

    book_scores = scores.withColumnRenamed("date", "book_date").join(
        broadcast_daily(active_books), snapshot_keys, "left_semi"
    )
    book_scores = checkpointed(book_scores)
    cutoffs = active_books.join(
        compute_cutoffs(book_scores, snapshot_keys, "score", top_pcts),
        [*snapshot_keys, "top_pct"],
    )
    weights = with_side_weights(
        book_scores.join(broadcast_daily(cutoffs), snapshot_keys),
        "score",
        "side = 'long_short'",
    )
    return weights.select("date", "ticker", "weight")
