"""Mark predefined portfolios to market as bars arrive in date order."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from quantloom.functions.scalars import to_columns
from quantloom.functions.windows import so_far
from quantloom.operators import ledger
from quantloom.operators.features import features
from quantloom.operators.ledger import PORTFOLIO_KEYS
from quantloom.operators.metrics import with_equity
from quantloom.operators.reporting import attach_summaries
from quantloom.runtime import checkpointed
from quantloom.sources.keyed_table import KeyedTable
from quantloom.streaming.features import with_history

_STANDINGS_SCHEMA = "portfolio_id bigint, last_date date, n_days bigint, total_cost double, equity double, max_dd double, peak double"


def standings_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, output, _STANDINGS_SCHEMA, PORTFOLIO_KEYS)


def mark_to_market(
    bars: DataFrame,
    weights: DataFrame,
    output: str,
    checkpoint: str,
    cost_bps: float = ledger.DEFAULT_COST_BPS,
) -> DataStreamWriter:
    """Upsert each portfolio's day count, total cost, equity and maximum drawdown into :func:`standings_table`.

    ``weights`` is static, with one row per portfolio, date and ticker and 0 for tickers that never trade.
    Each micro-batch backtests only its own dates and compounds the returns onto the previous micro-batch's standings,
    so retries are idempotent.
    """

    def process_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        table = standings_table(batch_df.sparkSession, output)
        market_returns = checkpointed(
            features(batch_df, "is_new", "simple_ret").where("is_new").drop("is_new")
        )
        previous_standings = table.read(before=micro_batch_id)
        date_range = market_returns.selectExpr(
            "min(date) AS earliest", "max(date) AS until"
        )
        last_processed_date, start_date, end_date = attach_summaries(
            previous_standings.selectExpr("max(last_date) AS since"), date_range
        ).first()
        if end_date is None:
            return
        if last_processed_date is None:
            previous_standings = _build_initial_standings(weights)
        elif start_date <= last_processed_date:
            raise ValueError(
                f"A bar for {start_date} arrived after {last_processed_date} had been booked."
            )
        daily_ledger = ledger.with_costs(
            _compute_daily_totals(
                weights,
                market_returns,
                previous_standings,
                last_processed_date,
                end_date,
            ),
            cost_bps,
        )
        table.upsert(
            _update_standings(previous_standings, daily_ledger), micro_batch_id
        )

    return (
        with_history(bars, 1)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(process_batch)
    )


def _build_initial_standings(weights: DataFrame) -> DataFrame:
    portfolios = weights.select(*PORTFOLIO_KEYS).distinct()
    return portfolios.selectExpr(
        "*",
        "0L AS n_days",
        "0D AS total_cost",
        "1D AS equity",
        "0D AS max_dd",
        "1D AS peak",
    )


def _compute_daily_totals(
    weights: DataFrame,
    market_returns: DataFrame,
    portfolios: DataFrame,
    last_processed_date: datetime.date | None,
    end_date: datetime.date,
) -> DataFrame:
    """Compute daily portfolio totals after ``last_processed_date``, using its weights as the opening positions."""
    dates = market_returns.select("date")
    is_unprocessed = lit(True)
    weights = weights.where(col("date") <= end_date)
    if last_processed_date is not None:
        weights = weights.where(col("date") >= last_processed_date)
        is_unprocessed = col("date") > last_processed_date
        dates = dates.union(
            market_returns.sparkSession.range(1, numPartitions=1).select(
                lit(last_processed_date)
            )
        )
    position_changes = ledger.marked(
        ledger.compute_position_changes(
            weights, checkpointed(ledger.build_union_calendar(weights, dates))
        ),
        market_returns,
    )
    placeholder_rows = portfolios.select(
        *PORTFOLIO_KEYS,
        lit(end_date).alias("date"),
        *to_columns("0D AS earned", "0D AS traded"),
    )
    totals = ledger.aggregate_daily_totals(
        position_changes.select(placeholder_rows.columns).union(placeholder_rows)
    ).where(is_unprocessed)
    return ledger.fill_idle_dates(totals, market_returns)


def _update_standings(
    previous_standings: DataFrame, daily_ledger: DataFrame
) -> DataFrame:
    return (
        with_equity(daily_ledger, PORTFOLIO_KEYS, name="growth")
        .join(previous_standings, list(PORTFOLIO_KEYS))
        .selectExpr("*", "equity * growth AS value")
        .selectExpr("*", f"greatest(peak, max(value) {so_far(PORTFOLIO_KEYS)}) AS high")
        .groupBy(*PORTFOLIO_KEYS)
        .agg(
            *to_columns(
                "max(date) AS last_date",
                "any_value(n_days) + count(*) AS n_days",
                "any_value(total_cost) + sum(cost) AS total_cost",
                "max_by(value, date) AS equity",
                "least(any_value(max_dd), min(value / high - 1)) AS max_dd",
                "max(high) AS peak",
            )
        )
    )
