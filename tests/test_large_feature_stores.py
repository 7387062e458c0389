"""Feature store tests for panels too large to shuffle with all their feature columns."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import year
from quantloom.operators.features import compute_all_features
from quantloom.plans import standard
from quantloom.runtime import ROWS_PER_TASK_SETTING, default_settings
from quantloom.sources import feature_store
from tests.helpers import assert_same_table


@pytest.fixture
def bars(spark, awkward_dir):
    return standard.bars(spark, awkward_dir)


def large_store_settings(bars):
    return default_settings(
        bars.sparkSession, {ROWS_PER_TASK_SETTING: str(bars.count() // 2)}
    )


def test_large_panel_shuffles_only_ranked_features(bars, capsys):
    with large_store_settings(bars):
        compute_all_features(bars).explain("formatted")
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[(\d+)\]: (.*)", capsys.readouterr().out
    )
    assert len(shuffle_inputs) == 4 and all(
        int(n_cols) <= 8 and "rsi_14" not in cols for n_cols, cols in shuffle_inputs
    )


def test_store_is_compressed_and_has_one_digest_per_ticker_year(bars, tmp_path):
    feature_store.replace_store(compute_all_features(bars), str(tmp_path / "store"))
    part_files = [pq.ParquetFile(part) for part in tmp_path.glob("store/year=*/part-*")]
    assert {
        part.metadata.row_group(0).column(0).compression for part in part_files
    } == {"ZSTD"}
    n_digests = sum(
        len(part.read()["history_digest"].drop_null()) for part in part_files
    )
    assert n_digests == bars.select("ticker", year("date")).distinct().count()


def test_large_panel_reuses_bars_shuffle_for_ranks_and_features(bars, capsys):
    with large_store_settings(bars):
        features_df = compute_all_features(bars)
        actual = features_df.toArrow()
    features_df.explain()
    executed_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert "ReusedExchange" in executed_plan and executed_plan.count("FileScan") == 1
    assert_same_table(
        actual, compute_all_features(bars).toArrow(), absolute=0, relative=0
    )
