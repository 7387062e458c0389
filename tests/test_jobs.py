"""Tests for job outputs, reporting, incremental processing and restart recovery."""

import datetime
import logging

import pytest
from pyspark.sql.functions import expr
from quantloom.jobs.requests import process_backtest_requests
from quantloom.operators import deliveries
from quantloom.operators.features import (
    compute_all_features,
    features,
    find_stale_ticker_years,
)
from quantloom.runtime import checkpointed
from quantloom.sources import feature_store, schemas
from quantloom.sources.tables import read_table
from tests.helpers import (
    assert_same_table,
    day,
    collect_sorted_rows,
    snapshot_mtimes,
    create_dataframe,
)


@pytest.fixture
def bars(spark, awkward_dir):
    return read_table(spark, awkward_dir, "daily_bars")


def test_delivery_profile_distinct_estimates_ignore_duplicate_rows(spark, tmp_path):
    timestamp_expr = (
        "timestamp_ntz '2020-01-01 00:00:00' + make_dt_interval(int(id % 300))"
    )
    df = spark.range(60_000).selectExpr(
        "string(id div 300) AS ticker", f"{timestamp_expr} AS bar_ts"
    )
    profiles = []
    for n_files in (1, 7):
        df.repartition(n_files).write.mode("append").parquet(str(tmp_path))
        profiles.append(
            deliveries.approximate_profile(spark.read.parquet(str(tmp_path))).first()
        )
    first_profile, second_profile = profiles
    assert (first_profile.n_rows, second_profile.n_rows) == (60_000, 120_000)
    assert (
        first_profile[2:]
        == second_profile[2:]
        == pytest.approx((200, 60_000), rel=0.05)
    )


def assert_store_matches(store, bars):
    stored = feature_store.read_features(bars.sparkSession, str(store))
    assert_same_table(
        stored.toArrow(), compute_all_features(bars).select(stored.columns).toArrow()
    )


def test_changing_price_column_makes_features_stale(bars):
    stored = compute_all_features(bars)
    assert (
        find_stale_ticker_years(stored, bars, "adj_close").count()
        == stored.select("ticker", "year").distinct().count()
    )


def test_rerun_processes_only_new_and_changed_requests(spark, bars, tmp_path, caplog):
    def make_requests(**top_pcts):
        rows = [
            (name, "momentum", "long_only", "mom_63d", pct, 5, *[None] * 4)
            for name, pct in top_pcts.items()
        ]
        return create_dataframe(spark, schemas.SWEEP_CONFIGS, rows)

    panel = checkpointed(features(bars, "simple_ret", "mom_63d"))
    with caplog.at_level(logging.INFO, "quantloom"):
        first_run = process_backtest_requests(
            panel, make_requests(a=0.1, b=0.2, c=7.0), str(tmp_path), batch_size=2
        )
        a, b, c = first_run.orderBy("config_id").collect()
        second_run = process_backtest_requests(
            panel, make_requests(b=0.2, c=0.1), str(tmp_path), batch_size=2
        )
    assert caplog.messages == [
        "Answered 2 requests",
        "Answered 1 requests",
        "Answered 1 requests",
    ]
    assert (c.valid, c.sharpe, c.error) == (
        False,
        None,
        "top_pct must be a number from 0 to 1",
    )
    sharpes = collect_sorted_rows(second_run.select("config_id", "sharpe"))
    assert sharpes == [("a", a.sharpe), ("b", b.sharpe), ("c", pytest.approx(a.sharpe))]


def test_requests_are_reprocessed_after_price_restatement(spark, bars, tmp_path):
    def compute_sharpe(prices):
        request = create_dataframe(
            spark,
            schemas.SWEEP_CONFIGS,
            [("a", "momentum", "long_only", "mom_63d", 1, 5, *[None] * 4)],
        )
        panel = checkpointed(features(prices, "simple_ret", "mom_63d"))
        return process_backtest_requests(panel, request, str(tmp_path)).first().sharpe

    initial_sharpe = compute_sharpe(bars)
    initial_mtimes = snapshot_mtimes(tmp_path)
    assert (
        compute_sharpe(bars.repartition(3)) == initial_sharpe
        and snapshot_mtimes(tmp_path) == initial_mtimes
    )
    restated_close = expr(
        "IF(ticker = 'E' AND year(date) = 2014 AND month(date) = 12, close * 2, close)"
    )
    assert compute_sharpe(bars.withColumn("close", restated_close)) != pytest.approx(
        initial_sharpe
    )
