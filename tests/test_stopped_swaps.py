"""Tests for directory swaps interrupted after the old files are removed but before the new ones are in place."""

import shutil
import threading
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql.functions import expr
from quantloom.operators.features import compute_all_features
from quantloom.plans import standard
from quantloom.runtime import default_settings
from quantloom.sources import feature_store, files
from quantloom.sources.schemas import BAR_COLUMNS, BARS
from tests.helpers import day, collect_sorted_rows, snapshot_mtimes, create_dataframe
from tests.test_jobs import assert_store_matches


@contextmanager
def stopping_in_the_swap(monkeypatch, removed: str):
    """Interrupt the next swap after removing 'half' or 'all' of the files in each directory being replaced."""

    def interrupt_swap(_spark, store_dir, _target, names):
        for name in names:
            directory = Path(store_dir, name)
            for file in (
                sorted(directory.glob("part-*"))[::2]
                if removed == "half"
                else list(directory.glob("*"))
            ):
                file.unlink()
            if removed == "all" and directory.exists():
                directory.rmdir()
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(files, "move_all", interrupt_swap)
        yield


@pytest.fixture
def bars(spark, awkward_dir):
    return standard.bars(spark, awkward_dir)


@pytest.fixture
def restated(bars):
    return bars.withColumn(
        "close", expr("IF(ticker = 'E' AND date > DATE '2014-12-01', close * 2, close)")
    )


@pytest.mark.parametrize("moves_done", range(4))
def test_interrupted_move_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch, moves_done
):
    def write_years(close, *years):
        rows = [(ticker, day(0), close, year) for ticker in "ABCD" for year in years]
        feature_store.replace_years(
            create_dataframe(spark, schema, rows).repartitionByRange(4, "ticker"),
            store_dir,
        )

    def simulate_non_atomic_rename(fs, source, destination, rename=files._rename):
        if next(move_counter) < moves_done:
            return rename(fs, source, destination)
        moved_file, copied_file, *_ = sorted(Path(str(source)).glob("part-*"))
        Path(str(destination)).mkdir()
        shutil.move(moved_file, str(destination))
        shutil.copy(copied_file, str(destination))
        raise InterruptedError

    store_dir = str(tmp_path / "store")
    schema = "ticker string, date date, close double, year int"
    move_counter = count()
    write_years(1.0, 2001, 2002, 2003)
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(files, "_rename", simulate_non_atomic_rename)
        write_years(2.0, 2001, 2002)
    expected = [(2001, 2.0, 4), (2002, 2.0, 4), (2003, 1.0, 4)]
    assert (
        collect_sorted_rows(
            feature_store.read_features(spark, store_dir)
            .groupBy("year", "close")
            .count()
        )
        == expected
    )
    write_years(3.0, 2004)
    assert collect_sorted_rows(
        spark.read.parquet(store_dir).groupBy("year", "close").count()
    ) == [*expected, (2004, 3.0, 4)]


def test_rebuild_preserves_store_on_failure_and_drops_stale_partitions_on_success(
    bars, restated, tmp_path
):
    store_dir = tmp_path / "features"
    recent_bars = restated.where("year(date) > 2013")
    feature_store.replace_store(compute_all_features(bars), str(store_dir))
    mtimes_before = snapshot_mtimes(store_dir)
    failing_df = compute_all_features(recent_bars).withColumn(
        "rsi_14", expr("IF(year = 2015, raise_error('lost'), rsi_14)")
    )
    with pytest.raises(Exception, match="lost"):
        feature_store.replace_store(failing_df, str(store_dir))
    assert mtimes_before.items() <= snapshot_mtimes(store_dir).items()
    assert_store_matches(store_dir, bars)

    feature_store.replace_store(compute_all_features(recent_bars), str(store_dir))
    assert_store_matches(store_dir, recent_bars)
