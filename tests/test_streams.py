"""Tests for streaming fault tolerance: out-of-order rows and failures between a write and its commit."""

import datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from quantloom.operators.deliveries import REQUIRED_VENDOR_COLUMNS
from quantloom.operators.ledger import priced_weights
from quantloom.plans import standard, streams_sql
from quantloom.runtime import checkpointed
from quantloom.sources import schemas
from quantloom.sources.keyed_table import KeyedTable
from quantloom.streaming import orders, quality, standings
from quantloom.streaming.landing import catch_up, read_landing_stream, replay
from tests.helpers import (
    assert_same_table,
    day,
    collect_sorted_rows,
    run_duckdb_query,
    create_dataframe,
)

NEWEST_BATCH_FIRST = "row_id - 10000 * batch_id"


def test_deduplicates_rows_redelivered_after_restart(spark, awkward_dir, tmp_path):
    landing_dir, output_dir, checkpoint_dir = (
        str(tmp_path / name) for name in ("landing", "quality", "checkpoint")
    )
    vendor_bars = standard.read_vendor_bars(spark, awkward_dir)
    for batch_df in (
        vendor_bars.where("row_id > 500"),
        vendor_bars.where("row_id < 1500"),
    ):
        batch_df.write.mode("append").parquet(landing_dir)
        catch_up(
            spark,
            quality.monitor_quality(
                read_landing_stream(spark, landing_dir, batch_df.schema, 1),
                output_dir,
                checkpoint_dir,
            ),
        )
    counts = quality.quality_table(spark, output_dir).read()
    assert_same_table(
        counts.toArrow(),
        run_duckdb_query(streams_sql.STREAM_QUALITY_MONITOR, awkward_dir),
    )


def test_mark_to_market_is_idempotent_on_micro_batch_retry(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def fail_after_upsert(*args, upsert=KeyedTable.upsert):
        upsert(*args)
        raise InterruptedError

    def run_stream():
        stream = read_landing_stream(spark, landing_dir, bars.schema)
        catch_up(
            spark, standings.mark_to_market(stream, weights, output_dir, checkpoint_dir)
        )

    landing_dir, output_dir, checkpoint_dir = (
        str(tmp_path / name) for name in ("landing", "standings", "checkpoint")
    )
    bars = standard.bars(spark, awkward_dir)
    weights = checkpointed(priced_weights(standard.weights(spark, awkward_dir), bars))
    # The batch boundary falls on a weekend for which portfolios have weight rows.
    bars.where("date <= DATE '2013-09-06'").write.parquet(landing_dir)
    run_stream()
    bars.where("date > DATE '2013-09-06'").write.mode("append").parquet(landing_dir)
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(KeyedTable, "upsert", fail_after_upsert)
        run_stream()
    run_stream()
    final_standings = standings.standings_table(spark, output_dir).read().drop("peak")
    assert_same_table(
        final_standings.toArrow(),
        run_duckdb_query(streams_sql.STREAM_PORTFOLIO_LEDGER, awkward_dir),
    )


def test_late_signal_fails_stream_without_corrupting_orders(spark, tmp_path):
    def ingest_signal(offset):
        create_dataframe(
            spark, schemas.SIGNAL_SCORES, [("A", day(offset), -2.0)]
        ).write.mode("append").parquet(landing_dir)
        scores = read_landing_stream(spark, landing_dir, schemas.SIGNAL_SCORES)
        catch_up(
            spark,
            orders.emit_orders(
                scores, standard.SCORE_RULES, output_dir, checkpoint_dir
            ),
        )

    landing_dir, output_dir, checkpoint_dir = (
        str(tmp_path / name) for name in ("landing", "orders", "checkpoint")
    )
    ingest_signal(5)
    with pytest.raises(
        StreamingQueryException,
        match="for 2018-01-03 arrived after its row for 2018-01-06",
    ):
        ingest_signal(2)
    assert collect_sorted_rows(orders.read_orders(spark, output_dir)) == [
        ("A", day(5), "enter_long", -2.0, day(5))
    ]
