"""Validate user-submitted configuration rows and build a grid from the valid ones."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Row

from quantloom.functions.scalars import is_number
from quantloom.operators.mean_reversion import MeanReversion
from quantloom.operators.momentum import SIDES, Momentum
from quantloom.sweeps.grid import LOOKBACKS, Grid

MEAN_REVERSION_SIGNALS = ("bb_pct", "rsi_14")


def _allowed_values_rule(column: str, allowed_values: Iterable[str]) -> tuple[str, str]:
    return (
        f"{column} IN ({', '.join(map(repr, allowed_values))})",
        f"must be one of {', '.join(allowed_values)}",
    )


# Strategy -> parameter -> (SQL predicate that a valid value satisfies, user-facing error message).
_VALIDATION_RULES = {
    Momentum: {
        "side": _allowed_values_rule("side", SIDES),
        "lookback_col": _allowed_values_rule("lookback_col", LOOKBACKS),
        "top_pct": ("top_pct BETWEEN 0 AND 1", "must be a number from 0 to 1"),
        "rebalance_days": ("rebalance_days >= 1", "must be at least 1"),
    },
    MeanReversion: {
        "z_col": _allowed_values_rule("z_col", MEAN_REVERSION_SIGNALS),
        "entry_z": (is_number("entry_z"), "must be a number"),
        "exit_z": (is_number("exit_z"), "must be a number"),
        "max_holding_days": ("max_holding_days IS NOT NULL", "must be given"),
    },
}


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add an ``error`` column listing all validation failures for each request, or null if it is valid.

    Parameters that do not apply to the requested strategy are ignored.
    """
    when_clauses = []
    for strategy_cls, rules in _VALIDATION_RULES.items():
        error_exprs = ", ".join(
            f"IF({rule}, NULL, '{name} {message}')"
            for name, (rule, message) in rules.items()
        )
        when_clauses.append(
            f"WHEN '{strategy_cls.name}' THEN nullif(concat_ws('; ', {error_exprs}), '')"
        )
    strategy_error = f"strategy must be one of {', '.join(strategy_cls.name for strategy_cls in _VALIDATION_RULES)}"
    return requests.selectExpr(
        "*",
        f"CASE strategy {' '.join(when_clauses)} ELSE '{strategy_error}' END AS error",
    )


def build_grid_from_requests(requests: Iterable[Row]) -> Grid:
    """Build a grid from the rows returned by :func:`validate_requests`, skipping invalid requests."""
    return {
        request.config_id: strategy_cls(**{name: request[name] for name in rules})
        for request in requests
        for strategy_cls, rules in _VALIDATION_RULES.items()
        if request.error is None and request.strategy == strategy_cls.name
    }
