"""Long-short momentum with risk controls: sector neutrality, inverse-volatility sizing and a position cap."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from quantloom.functions.scalars import (
    denoised,
    double,
    to_columns,
    is_number,
    nan_to_null,
)
from quantloom.operators.joins import lookup_join
from quantloom.operators.momentum import (
    Momentum,
    compute_cutoffs,
    expand_to_daily_holdings,
    rebalance_calendar,
)
from quantloom.runtime import broadcast_daily, checkpointed

# A null sector is treated as its own group, so "peers" wraps the sector in a struct to make joins null-safe.
_SECTOR_KEYS = ["date", "peers"]


@dataclass(frozen=True)
class RiskControls:
    """Cap weights at ``max_weight`` and exclude tickers whose ``volatility`` is at or below ``min_volatility``."""

    max_weight: float = 0.05
    volatility: str = "vol_60d"
    min_volatility: float = 1e-6


def risk_controlled_weights(
    features: DataFrame,
    universe: DataFrame,
    strategy: Momentum,
    controls: RiskControls = RiskControls(),
) -> DataFrame:
    """Compute daily ``date``, ``ticker`` and ``weight`` rows from stored or cached features on ``strategy``'s schedule.

    Longs and shorts are selected within each sector. Tickers on both sides are dropped, followed by sectors missing
    a side. The remaining sectors get equal budgets, allocated within each side by inverse volatility. A sector whose
    largest weight exceeds the cap is scaled down as a whole, so it stays neutral. An empty book means no holdings.
    """
    if not strategy.shorts:
        raise ValueError("Only a long-short strategy can be neutral in every sector.")
    signals = features.withColumn(strategy.signal, expr(denoised(strategy.signal)))
    calendar = checkpointed(rebalance_calendar(signals, strategy))
    eligible_df = (
        signals.join(
            broadcast_daily(calendar.where("date = book_date")), "date", "left_semi"
        )
        .where(is_number(strategy.signal))
        .where(
            f"{nan_to_null(controls.volatility)} > {double(controls.min_volatility)}"
        )
        .selectExpr(
            "date",
            "ticker",
            f"{strategy.signal} AS score",
            f"1 / {controls.volatility} AS calm",
        )
    )
    candidates = checkpointed(
        lookup_join(eligible_df, universe, ["ticker"], "date", "left").withColumn(
            "peers", struct("sector")
        )
    )
    positions = checkpointed(
        lookup_join(
            candidates,
            compute_cutoffs(candidates, _SECTOR_KEYS, "score", [strategy.top_pct]),
            _SECTOR_KEYS,
            "ticker",
        )
        .selectExpr(
            *_SECTOR_KEYS,
            "ticker",
            "calm",
            "int(score >= long_from) - int(score <= short_to) AS side",
        )
        .where("side != 0")
    )
    budgeted_df = lookup_join(
        positions,
        _compute_sector_budgets(positions, controls.max_weight),
        _SECTOR_KEYS,
        "ticker",
    )
    books = budgeted_df.selectExpr(
        "date",
        "ticker",
        "side * budget * calm / IF(side > 0, long_calm, short_calm) AS weight",
    )
    return expand_to_daily_holdings(books, calendar).drop("book_date")


def with_exposure(ledger: DataFrame, weights: DataFrame) -> DataFrame:
    """Insert the ``n_names`` and ``gross_exposure`` of ``weights`` after the ``date`` column; 0 if nothing is held."""
    exposure = weights.groupBy("date").agg(
        *to_columns("count(*) AS n_names", "sum(abs(weight)) AS gross_exposure")
    )
    joined_df = ledger.join(broadcast_daily(exposure), "date", "left").fillna(
        0, ["n_names", "gross_exposure"]
    )
    return joined_df.select(*exposure.columns, *ledger.drop("date").columns)


def _compute_sector_budgets(positions: DataFrame, max_weight: float) -> DataFrame:
    """Compute each side's total inverse volatility (``calm``) and the per-side ``budget`` by date and sector.

    Sectors missing either side are dropped.
    """
    long_filter = "FILTER (WHERE side > 0)"
    short_filter = "FILTER (WHERE side < 0)"
    return (
        positions.groupBy(_SECTOR_KEYS)
        .agg(
            *to_columns(
                f"sum(calm) {long_filter} AS long_calm",
                f"sum(calm) {short_filter} AS short_calm",
                f"greatest(max(calm) {long_filter} / sum(calm) {long_filter}, max(calm) {short_filter} / sum(calm) {short_filter}) AS largest",
            )
        )
        .where("long_calm IS NOT NULL AND short_calm IS NOT NULL")
        .selectExpr(
            "*",
            f"least(1 / count(*) OVER (PARTITION BY date), {double(max_weight)} / largest) AS budget",
        )
    )
