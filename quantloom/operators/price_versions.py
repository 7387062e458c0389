"""Bitemporal prices: each bar has a trading ``date`` and a validity interval during which it was the current version.

Vendors restate, truncate and extend histories. A backtest on the latest prices therefore uses data that was not
available at the time, and is not reproducible after the next download. Keeping every version makes it reproducible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from quantloom.functions.scalars import to_columns, nan_to_null
from quantloom.operators.deliveries import clean_deliveries, get_valid_deliveries
from quantloom.operators.joins import lookup_join, range_join
from quantloom.sources.schemas import PRICE_COLUMNS

_VALUE_COLUMNS = (*PRICE_COLUMNS, "volume")
# Stored bars have a null batch_id, so wrap the join key in a struct to make the join null-safe.
_SOURCE_EXPR = "struct(ticker, batch_id) AS source"


def price_versions(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """Return every ``version`` of every bar, with its source ``batch_id``, ``valid_from`` and ``valid_to`` (SCD type 2).

    A ticker starts with its ``stored`` bars, and each valid delivery then replaces its full history. A version stays
    valid while consecutive histories have the same values for its date, so a bar that is deleted and later restored
    gets a new version. Stored versions have a null ``batch_id`` and ``valid_from``, and current ones a null
    ``valid_to``. When deliveries share a fetch time, versions superseded at that time have zero-length intervals.

    Change detection is partitioned by ticker and date, so a frequently redelivered ticker does not cause skew.
    """
    price_exprs = (f"{nan_to_null(name)} AS {name}" for name in PRICE_COLUMNS)
    initial_bars = stored.selectExpr("ticker", "date", *price_exprs, "volume")
    bars = (
        clean_deliveries(landed)
        .unionByName(initial_bars, allowMissingColumns=True)
        .selectExpr("*", _SOURCE_EXPR)
    )
    value_struct = f"struct({', '.join(_VALUE_COLUMNS)})"
    window = "OVER (PARTITION BY ticker, date ORDER BY state)"
    is_unchanged = f"lag(state) {window} <=> state - 1 AND lag({value_struct}) {window} <=> {value_struct}"
    return (
        lookup_join(bars, _build_history_versions(stored, landed), ["source"], "date")
        .drop("source")
        .selectExpr("*", f"NOT ({is_unchanged}) AS is_new")
        .selectExpr("*", f"int(count_if(is_new) {window}) AS version")
        .groupBy("ticker", "date", "version")
        .agg(
            *to_columns(
                *(
                    f"min_by({name}, state) AS {name}"
                    for name in (*_VALUE_COLUMNS, "batch_id", "valid_from")
                ),
                "max_by(valid_to, state) AS valid_to",
            )
        )
    )


def known_at(versions: DataFrame, requests: DataFrame) -> DataFrame:
    """Point-in-time join each row of ``requests`` to the :func:`price_versions` valid at its ``known_at`` time.

    If ``requests`` has a ``ticker`` column, each request matches only that ticker; otherwise it matches all tickers.
    """
    join_keys = ["ticker"] if "ticker" in requests.columns else []
    return range_join(
        versions, requests, join_keys, "valid_from", "valid_to", "known_at"
    )


def _build_history_versions(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """Return one row per version of a ticker's history, with its sequence number ``state`` and validity interval."""
    window = "OVER (PARTITION BY ticker ORDER BY batch_id NULLS FIRST)"
    histories = get_valid_deliveries(landed).unionByName(
        stored.select("ticker").distinct(), allowMissingColumns=True
    )
    return histories.selectExpr(
        _SOURCE_EXPR,
        f"row_number() {window} AS state",
        "fetched_at AS valid_from",
        f"lead(fetched_at) {window} AS valid_to",
    )
