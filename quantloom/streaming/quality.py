"""Streaming data quality metrics for price deliveries, tolerant of duplicate and out-of-order rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from quantloom.functions.scalars import to_columns, is_number, missing_to_zero
from quantloom.runtime import cached
from quantloom.sources.keyed_table import KeyedTable

_HAS_VALID_CLOSE = is_number("close")
_QUALITY_SCHEMA = (
    "batch_id bigint, ticker string, n_rows bigint, n_missing_close bigint, n_no_volume bigint, "
    "first_date date, last_date date"
)


def quality_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, output, _QUALITY_SCHEMA, ("batch_id", "ticker"))


def monitor_quality(
    landed: DataFrame, output: str, checkpoint: str
) -> DataStreamWriter:
    """Upsert each delivery's row count, missing-value counts and date range into :func:`quality_table`.

    Rows are deduplicated by ``row_id``. Duplicates can arrive at any time, so there is no watermark and state never
    expires. Start the stream with :func:`~quantloom.streaming.landing.catch_up`, which keeps that state in RocksDB.
    """
    metrics_df = (
        landed.dropDuplicates(["row_id"])
        .groupBy("batch_id", "ticker")
        .agg(
            *to_columns(
                "count(*) AS n_rows",
                f"count_if(NOT {_HAS_VALID_CLOSE}) AS n_missing_close",
                f"count_if({_HAS_VALID_CLOSE} AND {missing_to_zero('volume')} = 0) AS n_no_volume",
                f"min(IF({_HAS_VALID_CLOSE}, date(bar_ts), NULL)) AS first_date",
                f"max(IF({_HAS_VALID_CLOSE}, date(bar_ts), NULL)) AS last_date",
            )
        )
    )

    def upsert_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        with cached(batch_df):
            quality_table(batch_df.sparkSession, output).upsert(
                batch_df, micro_batch_id
            )

    return (
        metrics_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert_batch)
    )
