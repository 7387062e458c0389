"""Cross-sectional momentum: go long the tickers with the highest signals and short those with the lowest."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quantloom.functions.scalars import denoised, double, to_columns
from quantloom.functions.windows import over_by_date, so_far
from quantloom.operators.cross_section import is_skewed, standings, valid_signals
from quantloom.runtime import broadcast_daily, checkpointed

SIDES = ("long_short", "long_only")
CUTOFF_COLUMNS = ("n_names", "long_from", "n_long", "short_to", "n_short")


@dataclass(frozen=True)
class Momentum:
    """Every ``rebalance_days`` signal dates, buy the ``top_pct`` of tickers with the highest ``lookback_col``.

    'long_short' also shorts the bottom ``top_pct``. No book is built on dates with fewer than ``min_names`` signals.
    """

    lookback_col: str
    top_pct: float
    rebalance_days: int
    side: str = "long_short"
    min_names: int = 10

    name: ClassVar[str] = "momentum"
    looks_ahead: ClassVar[bool] = False

    def __post_init__(self) -> None:
        if self.side not in SIDES:
            raise ValueError(f"side must be one of {SIDES}, not {self.side!r}.")
        if not 0 <= self.top_pct <= 1:
            raise ValueError(
                f"top_pct must lie between 0 and 1, not at {self.top_pct}."
            )
        if self.rebalance_days < 1:
            raise ValueError(
                f"rebalance_days must be at least 1, not {self.rebalance_days}."
            )

    @property
    def signal(self) -> str:
        return self.lookback_col

    @property
    def shorts(self) -> bool:
        return self.side == "long_short"


def compute_cutoffs(
    signals: DataFrame,
    keys: Sequence[str],
    value_col: str,
    top_pcts: Iterable[float],
    split: bool | None = None,
) -> DataFrame:
    """Compute the long and short quantile cutoffs for each group and ``top_pct``.

    ``n_long`` counts the values at or above ``long_from``, and ``n_short`` those at or below ``short_to``.
    Each side takes ``floor(top_pct * (n - 1)) + 1`` values plus ties, which is equivalent to thresholding at
    linearly interpolated quantiles. The product uses decimals because 0.29 * 100 is less than 29 in doubles.
    """
    top_pcts = sorted(set(top_pcts))
    pct_structs = ", ".join(
        f"struct({double(pct)} AS top_pct, CAST('{float(pct)!r}' AS decimal(24, 23)) AS exact_pct)"
        for pct in top_pcts
    )
    is_in_tail = f"least(below, size - upto) <= {double(top_pcts[-1])} * (size - 1) + 1"
    offset = "top_pct * (size - 1)"
    is_near_cutoff = f"{offset} BETWEEN below - 1 AND upto + 1 OR {offset} BETWEEN size - upto - 1 AND size - below + 1"
    long_filter = "FILTER (WHERE size - upto <= depth)"
    short_filter = "FILTER (WHERE below <= depth)"
    return (
        standings(signals, keys, value_col, split)
        .where(is_in_tail)
        .selectExpr("*", f"inline(array({pct_structs}))")
        .where(is_near_cutoff)
        .selectExpr(
            "*", "bigint(exact_pct * CAST(size - 1 AS decimal(13, 0))) AS depth"
        )
        .groupBy(*keys, "top_pct")
        .agg(
            *to_columns(
                "max(size) AS n_names",
                f"min(value) {long_filter} AS long_from",
                f"max(size - below) {long_filter} AS n_long",
                f"max(value) {short_filter} AS short_to",
                f"max(upto) {short_filter} AS n_short",
            )
        )
    )


def quantile_book(
    signals: DataFrame, strategy: Momentum, split: bool | None = None
) -> DataFrame:
    """Build a book of ``date``, ``ticker`` and ``weight`` rows for each date with at least ``min_names`` signals.

    Long weights sum to +1 and short weights to -1. A ticker on both sides gets the net weight and is kept even at 0.
    """
    signal_col = strategy.signal
    valid_df = valid_signals(signals, signal_col)
    cutoffs = compute_cutoffs(
        valid_df, ["date"], signal_col, [strategy.top_pct], split
    ).where(f"n_names >= {strategy.min_names}")
    candidates = valid_df.join(broadcast_daily(cutoffs), "date")
    return with_side_weights(candidates, signal_col, str(strategy.shorts)).select(
        "date", "ticker", "weight"
    )


def with_side_weights(
    candidates: DataFrame, value_col: str, allow_short_expr: str
) -> DataFrame:
    """Filter to long and short positions and add their ``weight``.

    ``candidates`` must already be joined to :func:`compute_cutoffs`. ``allow_short_expr`` is a SQL predicate.
    """
    is_long = f"{value_col} >= long_from"
    is_short = f"({allow_short_expr} AND {value_col} <= short_to)"
    weight_expr = (
        f"IF({is_long}, 1 / n_long, 0D) - IF({is_short}, 1 / n_short, 0D) AS weight"
    )
    return candidates.where(f"{is_long} OR {is_short}").selectExpr("*", weight_expr)


def rebalance_calendar(signals: DataFrame, strategy: Momentum) -> DataFrame:
    """Return ``n_names``, ``is_rebalance`` and the active book's ``book_date``, if any, for each signal date."""
    counts = (
        valid_signals(signals, strategy.signal)
        .groupBy("date")
        .agg(*to_columns("count(*) AS n_names"))
    )
    return with_book_dates(counts, strategy.rebalance_days, strategy.min_names)


def with_book_dates(
    counts: DataFrame,
    rebalance_days: int | str,
    min_names: int | str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add ``is_rebalance`` and ``book_date`` to the ``n_names`` counts of each signal date.

    ``rebalance_days`` and ``min_names`` may be literals or column names. A rebalance date with too few names has
    no holdings, and the previous book resumes on the next signal date.
    """
    has_min_names = f"n_names >= {min_names}"
    latest_book_date = (
        f"max(IF(is_rebalance AND {has_min_names}, date, NULL)) {so_far(keys)}"
    )
    flagged_df = counts.selectExpr(
        "*",
        f"(row_number() {over_by_date(keys)} - 1) % {rebalance_days} = 0 AS is_rebalance",
    )
    return flagged_df.selectExpr(
        "*",
        f"IF({has_min_names} OR NOT is_rebalance, {latest_book_date}, NULL) AS book_date",
    )


def expand_to_daily_holdings(books: DataFrame, calendar: DataFrame) -> DataFrame:
    """Repeat each book's rows for every :func:`rebalance_calendar` date on which it is active."""
    return (
        books.withColumnRenamed("date", "book_date")
        .join(broadcast_daily(calendar), "book_date")
        .select("date", "ticker", "weight", "book_date")
    )


def rebalanced_holdings(signals: DataFrame, strategy: Momentum) -> DataFrame:
    """Return the active book for each signal date, with its ``book_date``.

    Only rebalance dates are ranked. The calendar and the books are checkpointed, so the result no longer
    depends on ``signals``.
    """
    calendar = checkpointed(rebalance_calendar(signals, strategy))
    book_dates = calendar.where("date = book_date")
    max_rows, total_rows = book_dates.selectExpr("max(n_names)", "sum(n_names)").first()
    snapshots = signals.join(broadcast_daily(book_dates), "date", "left_semi")
    books = checkpointed(
        quantile_book(
            snapshots,
            strategy,
            is_skewed(signals.sparkSession, max_rows or 0, total_rows or 0),
        )
    )
    return expand_to_daily_holdings(books, calendar)


def momentum_weights(features: DataFrame, strategy: Momentum) -> DataFrame:
    """Compute daily target weights from stored or cached features.

    The signal is rounded first so that floating-point noise does not affect which tickers are selected.
    """
    signals = features.withColumn(strategy.signal, expr(denoised(strategy.signal)))
    return rebalanced_holdings(signals, strategy).drop("book_date")
