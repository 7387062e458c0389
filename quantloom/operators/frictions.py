"""Trading frictions that reduce a ledger's returns: spreads, short borrow fees and tax."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from quantloom.functions.ratios import BASIS_POINTS
from quantloom.functions.scalars import double
from quantloom.operators.ledger import STARTING_CAPITAL
from quantloom.operators.metrics import compute_performance


class FrictionLayer(NamedTuple):
    """The total cost per unit of turnover, and a tax rate applied equally to gains and losses."""

    cost_bps: float
    tax_rate: float = 0.0


# L0 is the baseline cost, L1 doubles it for market impact, and L2 adds short-term capital gains tax.
STANDARD_LAYERS = {
    "L0": FrictionLayer(5.0),
    "L1": FrictionLayer(10.0),
    "L2": FrictionLayer(10.0, 0.35),
}


def compare_friction_layers(
    ledger: DataFrame,
    layers: Mapping[str, FrictionLayer] = STANDARD_LAYERS,
    capital: float = STARTING_CAPITAL,
) -> DataFrame:
    """Reprice one daily ledger under each layer. ``haircut`` is the relative change in final value from the first."""
    stack_args = ", ".join(
        f"{index}, '{name}', (gross_ret - turnover * {double(cost_bps)} / {BASIS_POINTS}) * {double(1 - tax_rate)}"
        for index, (name, (cost_bps, tax_rate)) in enumerate(layers.items())
    )
    repriced = ledger.selectExpr(
        "date", f"stack({len(layers)}, {stack_args}) AS (rung, layer, net_ret)"
    )
    return compute_performance(repriced, ["rung", "layer"]).selectExpr(
        "layer",
        "sharpe",
        "cagr",
        "max_dd",
        f"{double(capital)} * final_equity AS final_value",
        "try_divide(final_equity, first(final_equity) OVER (ORDER BY rung)) - 1 AS haircut",
    )
