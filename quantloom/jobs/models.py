"""Models that need only the price store: corporate actions, common factors and volatility forecasts."""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession

from quantloom.operators import garch
from quantloom.operators.corporate_actions import find_corporate_actions
from quantloom.operators.factors import market_factors
from quantloom.operators.features import features
from quantloom.sources.price_store import read_prices
from quantloom.sources.reports import write_table

log = logging.getLogger(__name__)


def save_corporate_actions(
    spark: SparkSession,
    price_store: str,
    output: str,
    tick: float = 0.01,
    penalty: float = 10.0,
) -> None:
    """Write the splits and dividends inferred from adjusted closes. A higher penalty requires stronger evidence."""
    actions_df = write_table(
        find_corporate_actions(read_prices(spark, price_store), tick, penalty=penalty),
        output,
    )
    log.info(
        "Corporate actions by kind: %s",
        dict(actions_df.groupBy("kind").count().collect()),
    )


def save_factors(
    spark: SparkSession,
    price_store: str,
    output: str,
    factors: int = 5,
    price: str = "adj_close",
) -> None:
    """Write each ticker's loadings on the top common factors of daily returns."""
    returns_df = features(read_prices(spark, price_store), "log_ret", price=price)
    loadings_df = write_table(market_factors(returns_df, n_factors=factors), output)
    for factor, explained_share in sorted(
        loadings_df.select("factor", "explained_share").distinct().collect()
    ):
        log.info(
            "Factor %d explains %.1f%% of all variance", factor, 100 * explained_share
        )


def save_volatility_forecasts(
    spark: SparkSession,
    price_store: str,
    output: str,
    horizon: int = 20,
    price: str = "adj_close",
) -> None:
    """Write each ticker's GARCH model with its volatility forecasts for the next bar and the given horizon in bars."""
    returns_df = features(read_prices(spark, price_store), "log_ret", price=price)
    write_table(garch.volatility_forecast(garch.fit_garch(returns_df), horizon), output)
