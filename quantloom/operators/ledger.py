"""Backtest a table of target weights for any number of portfolios, identified by ``keys``.

A weight is held from its date's close until the next date in the portfolio's calendar, and a missing row means
0. Weights stay sparse throughout, and position-level shuffles include the date in their key, so one large
portfolio is distributed across the cluster as evenly as many small ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from quantloom.functions.ratios import BASIS_POINTS
from quantloom.functions.scalars import double, to_columns, missing_to_zero, nan_to_null
from quantloom.functions.windows import over_by_date
from quantloom.operators.joins import broadcast_or_salted_join, lookup_join
from quantloom.operators.metrics import compute_performance, with_equity
from quantloom.operators.reporting import attach_summaries
from quantloom.runtime import (
    broadcast_daily,
    checkpointed,
    run_concurrently,
    estimate_task_count,
)

DEFAULT_COST_BPS = 5.0
STARTING_CAPITAL = 1_000_000.0
PORTFOLIO_KEYS = ("portfolio_id",)


def deduplicate_weights(
    raw_weights: DataFrame, keys: Sequence[str] = PORTFOLIO_KEYS
) -> DataFrame:
    """Keep the ``weight`` with the lowest ``row_id`` per portfolio, date and ticker.

    A missing weight becomes 0, and ``n_repeats`` counts the duplicates that were dropped.
    """
    return raw_weights.groupBy(*keys, "date", "ticker").agg(
        *to_columns(
            f"min_by({missing_to_zero('weight')}, row_id) AS weight",
            "count(*) - 1 AS n_repeats",
        )
    )


def with_is_priced(weights: DataFrame, market: DataFrame) -> DataFrame:
    """Flag the weights whose ticker has any row in ``market``; a backtest ignores the others."""
    return _flag_priced(weights, checkpointed(market.select("ticker").distinct()))


def priced_weights(weights: DataFrame, market: DataFrame) -> DataFrame:
    """Set the weights of tickers missing from ``market`` to 0, without rescaling the rest or dropping any dates."""
    return _zero_unpriced_weights(with_is_priced(weights, market))


def build_portfolio_calendar(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the distinct dates of ``df`` per key, with ``next_date`` and an ``is_first`` flag."""
    return (
        df.select(*keys, "date")
        .distinct()
        .selectExpr(
            "*",
            f"lead(date) {over_by_date(keys)} AS next_date",
            f"row_number() {over_by_date(keys)} = 1 AS is_first",
        )
    )


def build_union_calendar(
    weights: DataFrame, market: DataFrame, keys: Sequence[str] = PORTFOLIO_KEYS
) -> DataFrame:
    """Return the rows of :func:`build_portfolio_calendar`, adjusted for the dates in ``market``.

    ``next_date`` and ``is_first`` are relative to the union of the portfolio's dates and the market's dates.
    """
    # Lookup array of the next market date, indexed by calendar days since the first market date.
    next_dates = "flatten(transform(dates, (day, i) -> array_repeat(day, datediff(day, dates[greatest(i - 1, 0)]))))"
    lookup_df = _collect_market_dates(market).selectExpr(
        "get(dates, 0) AS opening", f"{next_dates} AS successors"
    )
    next_market_date = (
        "IF(date < opening, opening, get(successors, datediff(date, opening)))"
    )
    return attach_summaries(
        build_portfolio_calendar(weights, keys), lookup_df
    ).selectExpr(
        *keys,
        "date",
        f"least(next_date, {next_market_date}) AS next_date",
        "is_first AND date <= coalesce(opening, date) AS is_first",
    )


def compute_position_changes(
    weights: DataFrame, calendar: DataFrame, keys: Sequence[str] = PORTFOLIO_KEYS
) -> DataFrame:
    """Compute the previous weight (``held``), the new ``weight`` and the amount ``traded`` per position and date.

    Each weight is emitted on its own date and on the calendar's next date, which captures exits even though they
    have no input row. The calendar may be per portfolio or shared; nothing is traded on its first date.
    ``weights`` and a per-portfolio calendar may be scanned twice, so they should be stored or checkpointed.
    """
    entry_structs = (
        "struct(date, 0D AS held, weight, is_first), "
        "struct(next_date AS date, weight AS held, 0D AS weight, false AS is_first)"
    )
    filled_weights = weights.selectExpr(
        *keys, "date", "ticker", f"{missing_to_zero('weight')} AS weight"
    )
    if keys and set(keys) <= set(calendar.columns):
        joined_df = broadcast_or_salted_join(
            filled_weights, calendar, [*keys, "date"], "ticker", "left"
        )
    else:
        joined_df = filled_weights.join(broadcast_daily(calendar), "date", "left")
    return (
        joined_df.selectExpr(*keys, "ticker", f"inline(array({entry_structs}))")
        .where("date IS NOT NULL")
        .groupBy(*keys, "ticker", "date")
        .agg(
            *to_columns(
                "sum(held) AS held",
                "sum(weight) AS weight",
                "IF(bool_or(is_first), 0D, abs(sum(weight) - sum(held))) AS traded",
            )
        )
    )


def marked(position_changes: DataFrame, market: DataFrame) -> DataFrame:
    """Mark position changes to market: join ``market`` on ticker and date, and add the return ``earned``."""
    return position_changes.join(market, ["ticker", "date"], "left").selectExpr(
        "*", f"held * {missing_to_zero('simple_ret')} AS earned"
    )


def compute_portfolio_changes(
    weights: DataFrame, market: DataFrame, keys: Sequence[str] = PORTFOLIO_KEYS
) -> DataFrame:
    """Return the marked-to-market position changes that :func:`backtest` aggregates."""
    return _compute_changes_and_market_keys(weights, market, keys)[0]


def aggregate_daily_totals(
    marked_changes: DataFrame, keys: Sequence[str] = PORTFOLIO_KEYS
) -> DataFrame:
    """Aggregate ``gross_ret`` and ``turnover`` for each date on which a portfolio holds or trades a position."""
    return marked_changes.groupBy(*keys, "date").agg(
        *to_columns("sum(earned) AS gross_ret", "sum(traded) AS turnover")
    )


def fill_idle_dates(
    totals: DataFrame, market: DataFrame, keys: Sequence[str] = PORTFOLIO_KEYS
) -> DataFrame:
    """Zero-fill the ``market`` dates missing from the daily ``totals``. The rows are added after the last shuffle."""
    idle_rows = "transform(array_except(dates, active.date), day -> struct(day AS date, 0D AS gross_ret, 0D AS turnover))"
    partitioned_df = (
        totals.repartition(estimate_task_count(totals.sparkSession), *keys)
        if keys
        else totals
    )
    active_df = partitioned_df.groupBy(*keys).agg(
        *to_columns("collect_list(struct(date, gross_ret, turnover)) AS active")
    )
    return attach_summaries(active_df, _collect_market_dates(market)).selectExpr(
        *keys, f"inline(concat(active, {idle_rows}))"
    )


def with_costs(totals: DataFrame, cost_bps: float = DEFAULT_COST_BPS) -> DataFrame:
    """Add ``cost``, at ``cost_bps`` per unit of ``turnover``, and ``net_ret``."""
    cost = f"turnover * {double(cost_bps)} / {BASIS_POINTS}"
    return totals.selectExpr("*", f"{cost} AS cost", f"gross_ret - {cost} AS net_ret")


def backtest(
    weights: DataFrame,
    market: DataFrame,
    keys: Sequence[str] = PORTFOLIO_KEYS,
    cost_bps: float = DEFAULT_COST_BPS,
) -> DataFrame:
    """Compute daily ``gross_ret``, ``turnover``, ``cost``, ``net_ret`` and ``equity`` for each portfolio.

    ``weights`` has one row per portfolio, date and ticker, and ``market`` has one ``simple_ret`` per ticker and date.
    The result has a row for every portfolio or market date; the first has zero return and an equity of 1.
    """
    marked_changes, market_keys = _compute_changes_and_market_keys(
        weights, market, keys
    )
    return with_equity(
        with_costs(
            fill_idle_dates(
                aggregate_daily_totals(marked_changes, keys), market_keys, keys
            ),
            cost_bps,
        ),
        keys,
    )


def equal_weight_benchmark(market: DataFrame) -> DataFrame:
    """Build the ledger of a portfolio that equally weights all tickers with a return on each date, without costs."""
    daily_returns = market.groupBy("date").agg(
        *to_columns(
            f"count({nan_to_null('simple_ret')}) AS n_returns",
            f"coalesce(avg({nan_to_null('simple_ret')}), 0D) AS net_ret",
        )
    )
    return with_equity(daily_returns, ())


def compute_benchmark_metrics(market: DataFrame) -> DataFrame:
    """Return the performance metrics of :func:`equal_weight_benchmark` as a single row."""
    return compute_performance(equal_weight_benchmark(market), ())


def average_turnover(
    weights: DataFrame, keys: Sequence[str] = PORTFOLIO_KEYS
) -> DataFrame:
    """Compute mean ``turnover`` over the ``n_dates`` on which each portfolio has rows, ignoring all other dates.

    The initial entry and final exit are not counted, so this differs from the mean of a ledger's turnover.
    """
    weights = checkpointed(weights.select(*keys, "date", "ticker", "weight"))
    return (
        compute_position_changes(
            weights, checkpointed(build_portfolio_calendar(weights, keys)), keys
        )
        .groupBy(*keys)
        .agg(
            *to_columns(
                "count(DISTINCT date) AS n_dates",
                "try_divide(sum(traded), count(DISTINCT date)) AS turnover",
            )
        )
    )


def compute_exposure(
    raw_weights: DataFrame, market: DataFrame, keys: Sequence[str] = PORTFOLIO_KEYS
) -> DataFrame:
    """Compute long and short counts and exposures, duplicate counts and unpriced exposure per portfolio and date."""
    return (
        with_is_priced(deduplicate_weights(raw_weights, keys), market)
        .groupBy(*keys, "date")
        .agg(
            *to_columns(
                "count_if(weight > 0) AS n_long",
                "count_if(weight < 0) AS n_short",
                "sum(n_repeats) AS n_repeats",
                "sum(greatest(weight, 0D)) AS long_exposure",
                "sum(greatest(-weight, 0D)) AS short_exposure",
                "sum(IF(is_priced, 0D, abs(weight))) AS unpriced_exposure",
            )
        )
    )


def sector_attribution(
    marked_changes: DataFrame,
    universe: DataFrame,
    keys: Sequence[str] = PORTFOLIO_KEYS,
    cost_bps: float = DEFAULT_COST_BPS,
) -> DataFrame:
    """Sum ``gross_ret``, ``turnover`` and ``cost`` by portfolio and sector (null for tickers not in ``universe``)."""
    grouped_positions = marked_changes.where("held != 0 OR weight != 0").groupBy(
        *keys, "ticker"
    )
    ticker_totals = checkpointed(
        grouped_positions.agg(
            *to_columns("sum(earned) AS earned", "sum(traded) AS traded")
        )
    )
    sector_totals = (
        lookup_join(ticker_totals, universe, ["ticker"], struct(*keys), "left")
        .groupBy(*keys, "sector")
        .agg(*to_columns("sum(earned) AS gross_ret", "sum(traded) AS turnover"))
    )
    return with_costs(sector_totals, cost_bps).drop("net_ret")


def _compute_changes_and_market_keys(
    weights: DataFrame, market: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the marked-to-market position changes and the market's distinct tickers and dates.

    Each row of the second DataFrame has either a ticker or a date, with null in the other column.
    ``weights`` is evaluated once; ``market`` is evaluated twice, for those keys and for its returns.
    """
    spark = market.sparkSession
    market_keys = market.selectExpr(
        "stack(2, ticker, NULL, NULL, date) AS (ticker, date)"
    ).distinct()
    weights, market_keys = run_concurrently(
        spark, lambda: checkpointed(weights), lambda: checkpointed(market_keys)
    )
    tickers = market_keys.select("ticker").dropna()
    flagged_weights, calendar = run_concurrently(
        spark,
        lambda: _flag_priced(weights, tickers),
        lambda: checkpointed(build_union_calendar(weights, market_keys, keys)),
    )
    return (
        marked(
            compute_position_changes(
                _zero_unpriced_weights(flagged_weights), calendar, keys
            ),
            market,
        ),
        market_keys,
    )


def _flag_priced(weights: DataFrame, tickers: DataFrame) -> DataFrame:
    """Add ``is_priced``, true for weights whose ticker is in ``tickers``, which must be distinct and materialized."""
    priced_tickers = tickers.selectExpr("ticker", "true AS is_priced")
    joined_df = broadcast_or_salted_join(
        weights, priced_tickers, ["ticker"], struct(*weights.columns), "left"
    )
    return joined_df.selectExpr(*weights.columns, "is_priced IS NOT NULL AS is_priced")


def _zero_unpriced_weights(flagged_weights: DataFrame) -> DataFrame:
    other_cols = [
        name for name in flagged_weights.columns if name not in ("weight", "is_priced")
    ]
    return flagged_weights.selectExpr(
        *other_cols, "IF(is_priced, weight, 0D) AS weight"
    )


def _collect_market_dates(market: DataFrame) -> DataFrame:
    return (
        market.select("date")
        .distinct()
        .selectExpr("sort_array(collect_list(date)) AS dates")
    )
