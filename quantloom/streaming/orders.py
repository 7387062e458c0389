"""Generate mean-reversion entry and exit orders from signals that arrive in date order."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quantloom.operators.cross_section import valid_signals
from quantloom.operators.mean_reversion import TradingRules, simulate_positions
from quantloom.streaming.arrivals import sort_and_validate_arrivals

_ORDERS_SCHEMA = (
    "ticker string, date date, action string, score double, entry_date date"
)


def orders(scores: DataFrame, rules: TradingRules) -> DataFrame:
    """Return one order per position change. A position can only be closed by a later row for the same ticker.

    The state stores the last processed day and the entry row of the open position, if any. Replaying that row
    restores the position, so the stream can reuse the batch trading logic.
    """

    def update_position(
        key: tuple[str], pdf_iter: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        last_day, entry_day, entry_score = (
            state.get if state.exists else (None, None, None)
        )
        days, z_scores = sort_and_validate_arrivals(key[0], pdf_iter, "score", last_day)
        num_replayed_rows = int(entry_day is not None)
        if num_replayed_rows:
            days = np.append(entry_day, days)
            z_scores = np.append(entry_score, z_scores)
        steps = simulate_positions(z_scores, days, np.zeros(len(z_scores), int), rules)
        if len(steps.row) and not steps.is_exit[-1]:
            state.update(
                (
                    int(days[-1]),
                    int(days[steps.entry_row[-1]]),
                    float(z_scores[steps.entry_row[-1]]),
                )
            )
        else:
            state.update((int(days[-1]), None, None))
        is_order = (steps.is_exit | (steps.row == steps.entry_row)) & (
            steps.row >= num_replayed_rows
        )
        row_indices, entry_indices, sign, is_exit = (
            column[is_order] for column in steps
        )
        position_columns = {
            "entry": days[entry_indices],
            "sign": sign,
            "is_exit": is_exit,
        }
        yield pd.DataFrame(
            {
                "ticker": key[0],
                "day": days[row_indices],
                "score": z_scores[row_indices],
                **position_columns,
            }
        )

    return (
        valid_signals(scores, "score")
        .selectExpr("ticker", "unix_date(date) AS day", "score")
        .groupBy("ticker")
        .applyInPandasWithState(
            update_position,
            "ticker string, day int, score double, entry int, sign int, is_exit boolean",
            "last_day int, entry_day int, entry_score double",
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .selectExpr(
            "ticker",
            "date_from_unix_date(day) AS date",
            "concat(IF(is_exit, 'exit_', 'enter_'), IF(sign > 0, 'long', 'short')) AS action",
            "score",
            "date_from_unix_date(entry) AS entry_date",
        )
    )


def emit_orders(
    scores: DataFrame, rules: TradingRules, output: str, checkpoint: str
) -> DataStreamWriter:
    """Append the output of :func:`orders` using Spark's file sink, with exactly-once semantics."""
    return (
        orders(scores, rules)
        .writeStream.format("parquet")
        .options(path=output, checkpointLocation=checkpoint)
    )


def read_orders(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(_ORDERS_SCHEMA).parquet(output)
