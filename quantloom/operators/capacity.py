"""Strategy capacity: how much capital a strategy can manage before its market impact becomes too costly.

The input is marked-to-market position changes, or *moves* (see :mod:`quantloom.operators.ledger`), with ``earned``,
``traded`` and ``adv``. A trade's *participation* is its value as a fraction of the ticker's average daily traded
value (ADV).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from quantloom.functions.ratios import BASIS_POINTS, TRADING_DAYS
from quantloom.functions.scalars import INFINITY, double, to_columns
from quantloom.operators.cross_section import compute_medians
from quantloom.operators.ledger import (
    marked,
    compute_position_changes,
    build_portfolio_calendar,
)
from quantloom.operators.metrics import compute_performance
from quantloom.runtime import broadcast_daily, checkpointed, run_concurrently

FUND_SIZES = (1e6, 1e7, 1e8, 1e9)

# Trades are grouped into log-scale buckets about 1% wide; the range of a double bounds the bucket count.
_BINS_PER_DOUBLING = 64
# The compounding simulation refines its buckets until the result is exact, so it can use coarser ones.
_SIMULATION_BINS_PER_DOUBLING = 8
_FUND_PATH_SCHEMA = (
    "aum double, date date, earned double, turnover double, opening double, cost double, capital double, "
    "is_settled boolean"
)


@dataclass(frozen=True)
class ImpactModel:
    """Linear cost model: a trade costs ``base_bps`` plus ``impact_bps`` times its participation, capped at ``cap``.

    A trade with unknown ADV is charged at the cap. The defaults are assumptions, not estimates.
    """

    base_bps: float = 1.0
    impact_bps: float = 100.0
    cap: float = 1.0

    @property
    def base_rate(self) -> float:
        return self.base_bps / BASIS_POINTS

    @property
    def capped_rate(self) -> float:
        return self.impact_bps * self.cap / BASIS_POINTS

    @property
    def saturation(self) -> str:
        """SQL expression for the fund size at which a trade reaches the cap; null if it is always capped."""
        return f"try_divide({double(self.cap)} * adv, traded)"


DEFAULT_IMPACT = ImpactModel()


def strategy_moves(
    weights: DataFrame, market: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the marked moves for ``weights``, which must only use the dates and tickers of ``market``."""
    return marked(
        compute_position_changes(weights, build_portfolio_calendar(market), keys),
        market,
    ).select(*keys, "date", "earned", "traded", "adv")


def fill_missing_dates(marked_moves: DataFrame, market: DataFrame) -> DataFrame:
    """Add a zero row per market date to one portfolio's :func:`strategy_moves` so that idle days are counted."""
    zero_moves = (
        market.select("date")
        .distinct()
        .selectExpr("date", "0D AS earned", "0D AS traded", "double(NULL) AS adv")
    )
    return marked_moves.unionByName(zero_moves)


def participation(
    marked_moves: DataFrame,
    keys: Sequence[str],
    aum: float | str,
    split: bool | None = None,
) -> DataFrame:
    """Per key, count all trades and those without ADV, and compute the median and maximum participation of the rest.

    ``aum`` is a fund size or the name of a column that holds one.
    """
    aum_expr = aum if isinstance(aum, str) else double(aum)
    trades = marked_moves.where("traded > 0").selectExpr(
        *keys, f"traded * {aum_expr} / adv AS share"
    )
    return compute_medians(trades, keys, "share", split).selectExpr(
        *keys,
        "n_rows AS n_trades",
        "n_rows - n_values AS n_without_adv",
        "median AS median_participation",
        "maximum AS max_participation",
    )


def expand_by_fund_size(
    marked_moves: DataFrame, fund_sizes: Sequence[float]
) -> DataFrame:
    """Repeat each row once per fund size, adding the size as ``aum``."""
    return marked_moves.selectExpr(
        "*", f"explode(array({', '.join(map(double, fund_sizes))})) AS aum"
    )


def sweep_fund_sizes(
    daily_moves: DataFrame,
    fund_sizes: Sequence[float] = FUND_SIZES,
    impact: ImpactModel = DEFAULT_IMPACT,
) -> DataFrame:
    """Compute performance net of market impact for each constant fund size, from :func:`fill_missing_dates` output."""
    cost_rate = f"{double(impact.base_rate)} + {double(impact.capped_rate)} * least(aum / {impact.saturation}, 1D)"
    net_ret = expr(f"sum(earned) - sum(traded * ({cost_rate})) AS net_ret")
    returns = (
        expand_by_fund_size(daily_moves, fund_sizes).groupBy("aum", "date").agg(net_ret)
    )
    return compute_performance(returns, ["aum"]).selectExpr(
        "aum",
        "sharpe",
        "cagr",
        "max_dd",
        "aum * final_equity AS final_value",
        "min_equity <= 0 AS wiped",
    )


def simulate_compounding_funds(
    daily_moves: DataFrame,
    fund_sizes: Sequence[float] = FUND_SIZES,
    impact: ImpactModel = DEFAULT_IMPACT,
) -> DataFrame:
    """Simulate the daily ``cost`` and ``capital`` of funds that start at ``fund_sizes`` and compound their returns.

    Each day's cost depends on the capital left by all earlier days, so dates must be processed sequentially,
    and there are too many trades to process in one task. However, trades that are all below the cap, or all at
    it, can be aggregated without error. Trades are therefore bucketed by the fund size at which they reach the
    cap, and the simulation records whether capital ever falls inside a bucket's range. Dates before that point are
    final (``is_settled``), and the next iteration resumes there with buckets that are finest around the estimated
    capital path. Each iteration finalizes at least one more date, and two or three are usually enough.
    """
    trades = daily_moves.where("traded > 0").selectExpr(
        "date", "traded", f"{impact.saturation} AS saturation"
    )
    daily_totals = daily_moves.groupBy("date").agg(
        *to_columns("sum(earned) AS earned", "sum(traded) AS turnover")
    )
    trades, daily_totals = run_concurrently(
        daily_moves.sparkSession,
        *(partial(checkpointed, df) for df in (trades, daily_totals)),
    )

    finalized_dfs = []
    pending_df = expand_by_fund_size(daily_totals, fund_sizes).withColumn(
        "opening", col("aum")
    )
    while not finalized_dfs or not pending_df.isEmpty():
        bucketed_df = pending_df.join(
            _bucket_trades(trades, pending_df), ["aum", "date"], "left"
        )
        sorted_df = bucketed_df.repartition(
            len(fund_sizes), "aum"
        ).sortWithinPartitions("aum", "date")
        simulated_df = checkpointed(
            sorted_df.mapInArrow(
                partial(_simulate_fund_paths, impact), _FUND_PATH_SCHEMA
            )
        )
        finalized_dfs.append(
            simulated_df.where("is_settled").select("aum", "date", "cost", "capital")
        )
        pending_df = simulated_df.where("NOT is_settled").select(pending_df.columns)
    return reduce(DataFrame.union, finalized_dfs)


def _bucket_trades(trades: DataFrame, estimates: DataFrame) -> DataFrame:
    """Per fund and date in ``estimates``, bucket trades by the distance of their saturation from ``opening``."""
    distance = "saturation - opening"
    return (
        trades.join(broadcast_daily(estimates.select("aum", "date", "opening")), "date")
        .groupBy(
            "aum",
            "date",
            *to_columns(
                f"signum({distance})",
                f"floor({_SIMULATION_BINS_PER_DOUBLING} * log2(abs({distance})))",
            ),
        )
        .agg(
            expr(
                f"array(sum(traded), coalesce(sum(traded / saturation), {INFINITY}), "
                "coalesce(min(saturation), 0D), coalesce(max(saturation), 0D)) AS pool"
            )
        )
        .groupBy("aum", "date")
        .agg(*to_columns("flatten(collect_list(pool)) AS pools"))
    )


def _simulate_fund_paths(
    impact: ImpactModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compound each fund's capital in date order, starting from the ``opening`` of its first row."""
    current_aum = None
    for batch in batches:
        rows = batch.drop_columns("pools").to_pylist()
        for row, buckets in zip(rows, batch["pools"].fill_null([])):
            if row["aum"] != current_aum:
                current_aum = row["aum"]
                capital = row["opening"]
                is_settled = True
            traded, slope, min_saturation, max_saturation = (
                buckets.values.to_numpy().reshape(-1, 4).T
            )
            opening, cost = capital, 0.0
            if opening > 0:
                impacted_turnover = np.minimum(traded, opening * slope).sum().item()
                cost = (
                    impact.base_rate * row["turnover"]
                    + impact.capped_rate * impacted_turnover
                )
                capital = max(opening * (1 + row["earned"] - cost), 0.0)
            is_settled = (
                is_settled
                and not ((min_saturation < opening) & (opening < max_saturation)).any()
            )
            row.update(
                opening=opening, cost=cost, capital=capital, is_settled=is_settled
            )
        yield pa.RecordBatch.from_pylist(rows)


def compute_max_capacity(
    marked_moves: DataFrame,
    keys: Sequence[str],
    n_days: int,
    max_participation: float = 0.1,
    impact_budget: float = 0.01,
    impact: ImpactModel = DEFAULT_IMPACT,
) -> DataFrame:
    """Per key, compute ``max_aum``, the largest fund size within two limits, and the binding one (``limited_by``).

    Up to ``participation_aum``, the median trade is at most ``max_participation`` of ADV.
    Up to ``impact_aum``, market impact annualized over ``n_days`` costs at most ``impact_budget`` of the fund;
    it is null if even capped impact stays within the budget. Trades without ADV impose no limit.

    Impact is concave in fund size: treating any subset of trades as capped and the rest as linear gives an upper
    bound on it. Every split point of the sorted buckets therefore yields a feasible size, and the largest is used.
    """
    trades = marked_moves.where("traded > 0")
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY pool"
    budget = double(impact_budget * n_days / TRADING_DAYS / impact.capped_rate)
    capped_turnover = f"coalesce(sum(traded) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0D)"
    uncapped_slope = f"sum(slope) OVER ({window_spec} DESC ROWS UNBOUNDED PRECEDING)"
    impact_limits = (
        trades.where("adv IS NOT NULL")
        .groupBy(
            *keys,
            *to_columns(
                f"floor({_BINS_PER_DOUBLING} * log2({impact.saturation})) AS pool"
            ),
        )
        .agg(
            *to_columns(
                "sum(traded) AS traded", f"sum(traded / {impact.saturation}) AS slope"
            )
        )
        .selectExpr(
            *keys,
            "traded",
            f"({budget} - {capped_turnover}) / {uncapped_slope} AS safe_size",
        )
        .groupBy(*keys)
        .agg(
            *to_columns(
                f"IF(sum(traded) > {budget}, max(safe_size), NULL) AS impact_aum"
            )
        )
    )
    return (
        participation(trades, keys, 1.0)
        .selectExpr(
            "*",
            f"{double(max_participation)} / median_participation AS participation_aum",
        )
        .join(impact_limits, list(keys), "left")
        .selectExpr(
            *keys,
            "n_trades",
            "n_without_adv",
            "participation_aum",
            "impact_aum",
            "least(participation_aum, impact_aum) AS max_aum",
            "CASE WHEN impact_aum < participation_aum THEN 'impact' "
            "WHEN participation_aum IS NOT NULL THEN 'participation' END AS limited_by",
        )
    )
