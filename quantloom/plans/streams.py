"""Streaming jobs run to completion by replaying a table in batches, with a restart after each batch."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from quantloom.operators.ledger import priced_weights
from quantloom.plans import standard
from quantloom.runtime import default_settings, create_scratch_dir, estimate_task_count
from quantloom.sources.price_store import read_prices, replace_histories
from quantloom.sources.reports import write_table
from quantloom.sources.schemas import BAR_COLUMNS
from quantloom.streaming import deliveries, features, orders, quality, standings
from quantloom.streaming.landing import catch_up, replay
from quantloom.streaming.sessions import DownloadSessions

_BY_DATE = "unix_date(date)"
_AS_LANDED = "row_id"


def stream_bar_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest valid delivery of each streamed ticker and return the updated price store."""
    store_path = _new_output_path(spark)
    replace_histories(standard.bars(spark, data_dir), store_path)
    _run_stream(
        standard.read_vendor_bars(spark, data_dir),
        _AS_LANDED,
        partial(deliveries.upsert_prices, store=store_path),
    )
    return read_prices(spark, store_path, deliveries.SOURCED_BARS_SCHEMA).select(
        *BAR_COLUMNS, "batch_id"
    )


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative data quality counts for each delivery after all its rows are ingested."""
    output_path = _new_output_path(spark)
    _run_stream(
        standard.read_vendor_bars(spark, data_dir),
        _AS_LANDED,
        partial(quality.monitor_quality, output=output_path),
    )
    return quality.quality_table(spark, output_path).read()


def stream_download_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's closed and open download sessions, plus rows that arrived too late to be sessionized."""
    vendor_bars = standard.read_vendor_bars(spark, data_dir)
    sessions = DownloadSessions(spark, _new_output_path(spark))
    _run_stream(vendor_bars, _AS_LANDED, sessions.log_arrivals)
    with default_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": str(
                estimate_task_count(spark, vendor_bars.count())
            )
        },
    ):
        catch_up(spark, sessions.close_sessions(create_scratch_dir(spark, "stream")))
    return sessions.read()


def stream_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute six rolling features incrementally as bars arrive."""
    output_path = _new_output_path(spark)
    _run_stream(
        standard.bars(spark, data_dir),
        _BY_DATE,
        partial(features.extend_features, output=output_path),
    )
    return features.read_streamed_features(spark, output_path)


def stream_position_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the precomputed signal scores and return the emitted entry and exit orders."""
    output_path = _new_output_path(spark)
    job = partial(orders.emit_orders, rules=standard.SCORE_RULES, output=output_path)
    _run_stream(standard.read_signal_scores(spark, data_dir), _BY_DATE, job)
    return orders.read_orders(spark, output_path)


def stream_portfolio_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each submitted portfolio to market as bars arrive and return its final state."""
    output_path = _new_output_path(spark)
    bars = standard.bars(spark, data_dir)
    weights = write_table(
        priced_weights(standard.weights(spark, data_dir), bars), _new_output_path(spark)
    )
    _run_stream(
        bars,
        _BY_DATE,
        partial(standings.mark_to_market, weights=weights, output=output_path),
    )
    return standings.standings_table(spark, output_path).read().drop("peak")


def _new_output_path(spark: SparkSession) -> str:
    return f"{create_scratch_dir(spark, 'streamed')}/table"


def _run_stream(
    source_df: DataFrame, order_expr: str, job: Callable[..., DataStreamWriter]
) -> None:
    scratch_dir = create_scratch_dir(source_df.sparkSession, "stream")
    replay(
        source_df,
        order_expr,
        f"{scratch_dir}/landing",
        partial(job, checkpoint=f"{scratch_dir}/checkpoint"),
    )
