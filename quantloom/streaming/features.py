"""Compute rolling features incrementally for bars that arrive in date order."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quantloom.operators.features import features
from quantloom.sources.files import parquet_writer
from quantloom.sources.schemas import double_columns_ddl
from quantloom.sources.tables import read_or_empty
from quantloom.streaming.arrivals import sort_and_validate_arrivals

STREAMED_FEATURES = (
    "simple_ret",
    "vol_20d",
    "sma_200d",
    "mom_252d",
    "rsi_14",
    "bb_pct",
)

# The longest standard window covers 252 prior returns, which require 253 prior closes.
_HISTORY_BARS = 253


def with_history(bars: DataFrame, lookback_bars: int) -> DataFrame:
    """Return each micro-batch's closes (flagged ``is_new``) plus up to ``lookback_bars`` prior closes per ticker.

    This history lets the batch operators produce the same values on a micro-batch as on the full table.
    The state never times out, so a ticker's rolling windows are preserved across gaps of any length.
    """

    def update_history(
        key: tuple[str], pdf_iter: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        prior_days, prior_closes = state.get if state.exists else ([], [])
        new_days, new_closes = sort_and_validate_arrivals(
            key[0], pdf_iter, "close", max(prior_days, default=None)
        )
        days = np.append(np.array(prior_days, np.int32), new_days)
        closes = np.append(prior_closes, new_closes)
        state.update((days[-lookback_bars:].tolist(), closes[-lookback_bars:].tolist()))
        is_new = np.arange(len(days)) >= len(prior_days)
        yield pd.DataFrame(
            {"ticker": key[0], "day": days, "close": closes, "is_new": is_new}
        )

    return (
        bars.selectExpr("ticker", "unix_date(date) AS day", "close")
        .groupBy("ticker")
        .applyInPandasWithState(
            update_history,
            "ticker string, day int, close double, is_new boolean",
            "days array<int>, closes array<double>",
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .selectExpr("ticker", "date_from_unix_date(day) AS date", "close", "is_new")
    )


def extend_features(
    bars: DataFrame,
    output: str,
    checkpoint: str,
    names: Sequence[str] = STREAMED_FEATURES,
) -> DataStreamWriter:
    """Append the named rolling features for new bars. A retried micro-batch overwrites its own partition."""

    def write_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        features_df = (
            features(batch_df, "is_new", *names).where("is_new").drop("is_new")
        )
        parquet_writer(features_df).parquet(f"{output}/trigger={micro_batch_id}")

    return (
        with_history(bars, _HISTORY_BARS)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )


def read_streamed_features(
    spark: SparkSession, output: str, names: Sequence[str] = STREAMED_FEATURES
) -> DataFrame:
    return read_or_empty(
        spark, output, f"ticker string, date date, {double_columns_ddl(*names)}"
    ).drop("trigger")
