"""Streaming sessionization of downloads: group each ticker's fetch attempts into sessions by inactivity gap.

Closing a session and evicting its state requires rejecting late rows, which Spark's watermark would drop silently.
To retain them, one stream logs each micro-batch and flags late rows, and a second builds sessions from the on-time
rows in that log. The second stream's watermark never passes the first one's lateness cutoff, so it drops no rows.
"""

from __future__ import annotations

import datetime
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, greatest, lit, session_window
from pyspark.sql.streaming import DataStreamWriter

from quantloom.functions.scalars import to_columns
from quantloom.operators.deliveries import count_delivery_rows
from quantloom.operators.joins import lookup_join
from quantloom.operators.reporting import attach_summaries
from quantloom.sources import files
from quantloom.sources.reports import write_table
from quantloom.sources.tables import read_or_empty
from quantloom.streaming.landing import read_landing_stream

_ARRIVALS_SCHEMA = "ticker string, batch_id bigint, fetched_at timestamp_ntz, n_rows bigint, n_usable bigint, is_late boolean"
_SESSIONS_SCHEMA = (
    "ticker string, first_fetch timestamp_ntz, last_fetch timestamp_ntz, n_rows bigint, n_usable bigint, "
    "usable_batch_id bigint"
)
_SESSION_AGGREGATES = (
    "min(fetched_at) AS first_fetch",
    "max(fetched_at) AS last_fetch",
    "sum(n_rows) AS n_rows",
    "sum(n_usable) AS n_usable",
    "max(IF(n_usable > 0, batch_id, NULL)) AS usable_batch_id",
)
# Spark's initial watermark value.
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


@dataclass(frozen=True)
class DownloadSessions:
    """The arrival log and sessions stored in ``folder``. Do not change ``pause`` or ``lateness`` between runs.

    A session ends when its ticker is not fetched for longer than ``pause``. A row is late if an earlier micro-batch
    contained any row fetched at least ``lateness`` after it.
    """

    spark: SparkSession
    folder: str
    pause: datetime.timedelta = datetime.timedelta(days=3)
    lateness: datetime.timedelta = datetime.timedelta(days=1)

    def log_arrivals(self, stream_df: DataFrame, checkpoint: str) -> DataStreamWriter:
        """Log each micro-batch's row counts per delivery, which keeps the log small for frequently resent tickers.

        Each log entry is published with a single rename and never rewritten, so the session stream reads it only once.
        """

        def log_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
            spark = batch_df.sparkSession
            entry_path = f"{self.folder}/arrivals/{micro_batch_id}"
            high_water_mark = read_or_empty(
                spark,
                f"{self.folder}/clock/{micro_batch_id - 1}",
                "newest timestamp_ntz",
            )
            if not files.exists(spark, entry_path):
                cutoff = greatest(col("newest") - lit(self.lateness), expr(_EPOCH))
                arrivals = attach_summaries(
                    count_delivery_rows(batch_df), high_water_mark
                ).withColumn("is_late", col("fetched_at") <= cutoff)
                staging_path = f"{self.folder}/drafts/{uuid.uuid4().hex}"
                write_table(arrivals.drop("newest"), staging_path)
                files.move_if_present(spark, staging_path, entry_path)
            fetch_times = high_water_mark.union(
                spark.read.schema(_ARRIVALS_SCHEMA)
                .parquet(entry_path)
                .select("fetched_at")
            )
            write_table(
                fetch_times.selectExpr("max(newest) AS newest"),
                f"{self.folder}/clock/{micro_batch_id}",
            )

        return stream_df.writeStream.option(
            "checkpointLocation", f"{checkpoint}/arrivals"
        ).foreachBatch(log_batch)

    def close_sessions(self, checkpoint: str) -> DataStreamWriter:
        """Append each session once no on-time row can extend it. Only open sessions are kept in state."""
        files.make_folder(self.spark, f"{self.folder}/arrivals")
        on_time_df = _with_event_time(
            read_landing_stream(
                self.spark, f"{self.folder}/arrivals", _ARRIVALS_SCHEMA
            ).where("NOT is_late")
        )
        sessions = self._sessions(
            on_time_df.withWatermark("instant", _format_interval(self.lateness))
        )
        sink_options = {
            "path": f"{self.folder}/closed",
            "checkpointLocation": f"{checkpoint}/sessions",
        }
        return sessions.writeStream.format("parquet").options(**sink_options)

    def read(self) -> DataFrame:
        """Return sessions and late arrivals with ``state`` 'closed', 'open' or 'late', counting each input row once.

        Late rows are grouped by delivery. ``usable_batch_id`` is the latest batch with a valid row; null indicates
        a failed session.
        """
        arrivals = self.spark.read.schema(_ARRIVALS_SCHEMA).parquet(
            f"{self.folder}/arrivals", recursiveFileLookup=True
        )
        closed_sessions = read_or_empty(
            self.spark, f"{self.folder}/closed", _SESSIONS_SCHEMA
        )
        closed_until_df = closed_sessions.groupBy("ticker").agg(
            *to_columns("max(last_fetch) AS closed_until")
        )
        on_time_df = lookup_join(
            arrivals.where("NOT is_late"),
            closed_until_df,
            ["ticker"],
            "batch_id",
            "left",
        )
        open_sessions = self._sessions(
            _with_event_time(
                on_time_df.where("coalesce(fetched_at > closed_until, true)")
            )
        )
        late_df = (
            arrivals.where("is_late")
            .groupBy("ticker", "batch_id")
            .agg(*to_columns(*_SESSION_AGGREGATES))
            .drop("batch_id")
        )
        return (
            closed_sessions.selectExpr("'closed' AS state", "*")
            .union(open_sessions.selectExpr("'open'", "*"))
            .union(late_df.selectExpr("'late'", "*"))
        )

    def _sessions(self, arrivals: DataFrame) -> DataFrame:
        sessions = arrivals.groupBy(
            "ticker", session_window("instant", _format_interval(self.pause))
        )
        return sessions.agg(*to_columns(*_SESSION_AGGREGATES)).drop("session_window")


def _with_event_time(arrivals: DataFrame) -> DataFrame:
    """Add the TIMESTAMP column that watermarks require, using epoch seconds to avoid time zone and DST effects."""
    return arrivals.selectExpr(
        "*",
        f"timestamp_seconds(CAST(fetched_at - {_EPOCH} AS DECIMAL(20, 6))) AS instant",
    )


def _format_interval(duration: datetime.timedelta) -> str:
    return f"{duration // datetime.timedelta(microseconds=1)} microseconds"
