"""Compute the twenty standard features and incrementally refresh a stored copy when prices change."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, sort_array, struct, year

from quantloom.functions.scalars import denoised, denoised_fixed_point, to_columns
from quantloom.functions.windows import over_by_date, so_far
from quantloom.operators import indicators
from quantloom.operators.cross_section import is_skewed, with_percent_ranks
from quantloom.operators.indicators import Indicator, with_indicators
from quantloom.runtime import prepare_lookup_table, rows_per_task, estimate_task_count
from quantloom.sources.schemas import BAR_COLUMNS, FEATURE_COLUMNS, PRICE_COLUMNS

STANDARD_INDICATORS = (
    indicators.returns(),
    indicators.volatility(20, 60, 252),
    indicators.moving_averages(20, 50, 200),
    indicators.momentum(63, 126, 252),
    indicators.relative_strength(14),
    indicators.bollinger(20, 2.0),
)
RANKED_FEATURES = ("mom_252d", "bb_pct")
_PACKED_COLUMNS = (*(f"{name}_rank" for name in RANKED_FEATURES), "history_digest")
# When sizing tasks, a bar with all its features counts as this many rows.
_WIDE_ROW_FACTOR = 3


def features(bars: DataFrame, *names: str, price: str = "close") -> DataFrame:
    """Return ``ticker``, ``date`` and the named columns: bar columns, standard rolling features or ``adv``."""
    available = (*STANDARD_INDICATORS, indicators.traded_value(20))
    required = [
        indicator for indicator in available if set(indicator.names) & set(names)
    ]
    return with_indicators(bars, *required, price=price).select(
        "ticker", "date", *names
    )


def with_feature_ranks(
    panel: DataFrame,
    names: Sequence[str] = RANKED_FEATURES,
    keys: Sequence[str] = ("date",),
    split: bool | None = None,
) -> DataFrame:
    """Add ``<name>_rank``, each feature's percent rank within its date. Floating-point noise does not break ties."""
    return with_percent_ranks(
        panel, {f"{name}_rank": denoised(name) for name in names}, keys, split
    )


def with_next_values(panel: DataFrame, *names: str) -> DataFrame:
    """Add ``next_<name>``, the column's value on the same ticker's next bar."""
    return panel.selectExpr(
        "*", *(f"lead({name}) {over_by_date()} AS next_{name}" for name in names)
    )


def compute_all_features(bars: DataFrame, price: str = "close") -> DataFrame:
    """Return every bar with its twenty features and its ``year``.

    A ticker's last bar of each year also has a ``history_digest``, a checksum of its bars up to that date.
    """
    strategy = _RankingStrategy.of(bars)
    return strategy.ranked(_compute_rolling_features(strategy.by_ticker(bars), price))


def find_stale_ticker_years(
    stored: DataFrame, bars: DataFrame, price: str = "close"
) -> DataFrame:
    """Return the ``ticker`` and ``year`` pairs whose stored features do not match the given ``bars`` and ``price``.

    Digests are cumulative, so a restated bar invalidates all later years, while an appended bar does not affect
    earlier years. Each year is compared on both its last digest and its row count, so a year with missing files
    is also reported as stale.
    """
    stored_state = stored.groupBy("ticker", "year").agg(
        *to_columns(
            "struct(max_by(history_digest, date) AS digest, count(*) AS n_rows) AS stored"
        )
    )
    cumulative_digest = "bit_xor(own) OVER (PARTITION BY ticker ORDER BY year)"
    expected_state = (
        bars.groupBy("ticker", year("date").alias("year"))
        .agg(*to_columns(f"bit_xor({_bar_hash(price)}) AS own", "count(*) AS n_rows"))
        .selectExpr(
            "ticker", "year", f"struct({cumulative_digest} AS digest, n_rows) AS wanted"
        )
    )
    return (
        stored_state.join(expected_state, ["ticker", "year"], "full")
        .where("NOT (stored <=> wanted)")
        .select("ticker", "year")
    )


def recompute_stale_years(
    stored: DataFrame,
    bars: DataFrame,
    stale: DataFrame,
    years: Sequence[int],
    price: str = "close",
) -> DataFrame:
    """Return :func:`compute_all_features` rows for ``years``, recomputing rolling features for stale tickers only."""
    stale_tickers = prepare_lookup_table(stale.select("ticker").distinct())
    strategy = _RankingStrategy.of(bars)
    year_filter = col("year").isin(list(years))
    stale_bars = bars.join(stale_tickers, "ticker", "left_semi").repartition(
        strategy.tasks, "ticker"
    )
    recomputed = _compute_rolling_features(stale_bars, price)
    unchanged = stored.join(stale_tickers, "ticker", "left_anti").select(
        recomputed.columns
    )
    return strategy.ranked(
        recomputed.where(year_filter), strategy.by_ticker(unchanged.where(year_filter))
    )


def _bar_hash(price: str) -> str:
    # xxhash64 skips nulls, so also hash a null flag for each price column.
    price_exprs = ", ".join(f"{name}, {name} IS NULL" for name in PRICE_COLUMNS)
    return f"xxhash64('{price}', date, volume, {price_exprs})"


def _compute_rolling_features(bars: DataFrame, price: str) -> DataFrame:
    storage_metadata = Indicator(
        totals={
            "_digest": f"bit_xor({_bar_hash(price)}) {so_far()}",
            "_next_date": f"lead(date) {over_by_date()}",
        },
        columns={
            "year": "year(date)",
            "history_digest": "IF(year(_next_date) = year(date), NULL, _digest)",
        },
    )
    return with_indicators(
        bars.select(*BAR_COLUMNS), *STANDARD_INDICATORS, storage_metadata, price=price
    )


@dataclass(frozen=True)
class _RankingStrategy:
    """Strategy for adding per-date ranks to features computed per ticker. All strategies return the same rows.

    Features make a bar seven times as large. When ``is_large`` is set, the panel stays partitioned by ticker and only
    the columns being ranked are shuffled by date and back. A small panel is faster to shuffle in full.

    Spark reuses one exchange of the bars for the ranking and feature branches only if both read the same columns and
    rows. The few digests depend on every column, so they are carried through the ranking branch.
    """

    tasks: int
    has_heavy_date: bool
    is_large: bool

    @classmethod
    def of(cls, bars: DataFrame) -> _RankingStrategy:
        spark = bars.sparkSession
        date_counts = bars.groupBy("date").agg(
            *to_columns("count(*) AS size", "count(ticker) AS named")
        )
        max_date_rows, total_rows, rows_with_ticker = (
            n or 0
            for n in date_counts.selectExpr(
                "max(size)", "sum(size)", "sum(named)"
            ).first()
        )
        # The large-panel path joins ranks back on ticker, and a null join key would not match.
        is_large = rows_with_ticker == total_rows > rows_per_task(spark)
        cores = spark.sparkContext.defaultParallelism
        waves = math.ceil(
            estimate_task_count(spark, _WIDE_ROW_FACTOR * total_rows) / cores
        )
        return cls(waves * cores, is_skewed(spark, max_date_rows, total_rows), is_large)

    def by_ticker(self, df: DataFrame) -> DataFrame:
        # The filter drops no rows. Without it, the join would infer it on the ranks side only and break exchange reuse.
        return (
            df.where("ticker IS NOT NULL").repartition(self.tasks, "ticker")
            if self.is_large
            else df
        )

    def ranked(self, *dfs: DataFrame) -> DataFrame:
        """Rank the union of ``dfs`` by date and return it in the stored schema. The inputs must not share tickers."""
        combined = reduce(DataFrame.union, dfs)
        if self.is_large:
            ranks = self._packed_ranks(combined)
            ranked = reduce(
                DataFrame.union, (_join_unpacked_ranks(df, ranks) for df in dfs)
            )
        else:
            # Using year as the first key leaves the ranked rows in the sort order the writer requires.
            ranked = with_feature_ranks(
                combined, keys=("year", "date"), split=self.has_heavy_date
            )
        return ranked.select(*BAR_COLUMNS, *FEATURE_COLUMNS, "year", "history_digest")

    def _packed_ranks(self, features_df: DataFrame) -> DataFrame:
        """Collect each ticker's ranks and digests into a date-sorted ``_ranks`` array, bounded by the date count."""
        fixed_point_exprs = (
            f"{denoised_fixed_point(name)} AS {name}" for name in RANKED_FEATURES
        )
        rank_inputs = features_df.selectExpr(
            "history_digest", "ticker", "date", *fixed_point_exprs
        )
        by_day = (
            rank_inputs
            if self.has_heavy_date
            else rank_inputs.repartition(self.tasks, "date")
        )
        rank_columns = {f"{name}_rank": name for name in RANKED_FEATURES}
        ranks = with_percent_ranks(by_day, rank_columns, split=self.has_heavy_date)
        rank_struct = struct("date", *_PACKED_COLUMNS)
        return (
            self.by_ticker(ranks)
            .groupBy("ticker")
            .agg(sort_array(collect_list(rank_struct)).alias("_ranks"))
        )


def _join_unpacked_ranks(features_df: DataFrame, ranks: DataFrame) -> DataFrame:
    """Join each row to its packed ranks. Both sides are already partitioned by ticker, so no shuffle is needed."""
    passthrough_columns = (
        name for name in features_df.columns if name not in _PACKED_COLUMNS
    )
    return (
        features_df.selectExpr("*", f"row_number() {over_by_date()} - 1 AS _place")
        .join(ranks.hint("merge"), "ticker", "left")
        .selectExpr(
            *passthrough_columns,
            *(f"_ranks[_place].{name} AS {name}" for name in _PACKED_COLUMNS),
        )
    )
