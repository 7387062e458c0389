"""Trading calendar of a panel, used to size sweep tasks and derive rebalance schedules."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, split

from quantloom.functions.scalars import to_columns, nan_to_null
from quantloom.runtime import broadcast_daily

# Maximum number of dates in an IN predicate: about twenty years of monthly rebalancing.
MOST_LISTED_DAYS = 256


@dataclass(frozen=True)
class Calendar:
    """Bar and signal counts per distinct date. Its size is independent of the number of tickers.

    A *day* is an index into ``dates``, which stores days since the Unix epoch in ascending order.
    """

    dates: np.ndarray
    n_bars: np.ndarray
    n_signals: dict[str, np.ndarray]

    @classmethod
    def of(cls, panel: DataFrame, signals: Iterable[str]) -> Calendar:
        count_exprs = {
            signal: f"count({nan_to_null(signal)}) AS n_{signal}" for signal in signals
        }
        daily_counts = (
            panel.groupBy("date")
            .agg(*to_columns("count(*) AS size", *count_exprs.values()))
            .toArrow()
            .sort_by("date")
        )
        return cls(
            dates=daily_counts["date"].cast(pa.int32()).to_numpy(),
            n_bars=daily_counts["size"].to_numpy(),
            n_signals={
                signal: daily_counts[f"n_{signal}"].to_numpy() for signal in count_exprs
            },
        )

    def __len__(self) -> int:
        return len(self.dates)

    def days_of(self, dates: pa.ChunkedArray) -> np.ndarray:
        return np.searchsorted(self.dates, dates.cast(pa.int32()).to_numpy())

    def dates_of(self, days: np.ndarray) -> pa.Array:
        return pa.array(self.dates[days], pa.date32())

    def rows_on(self, panel: DataFrame, days: np.ndarray) -> DataFrame:
        """Filter ``panel`` to the given ``days``.

        A sparse schedule uses an IN predicate, which is pushed down to skip other dates when scanning a stored panel.
        A dense one would skip little data and be slow to plan, so it uses a semi join instead.
        """
        if len(days) > MOST_LISTED_DAYS:
            dates_df = panel.sparkSession.createDataFrame(
                pa.table({"date": self.dates_of(days)})
            )
            return panel.join(broadcast_daily(dates_df), "date", "left_semi")
        date_literals = ", ".join(
            f"DATE '{date}'" for date in self.dates[days].astype("datetime64[D]")
        )
        return panel.where(f"date IN ({date_literals})" if date_literals else "false")

    def as_column(self) -> Column:
        """Return all dates as a single array literal."""
        return split(
            lit(",".join(self.dates.astype("datetime64[D]").astype(str))), ","
        ).try_cast("array<date>")
