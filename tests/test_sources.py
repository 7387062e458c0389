from pathlib import Path
from types import SimpleNamespace

import pytest

from quantloom import runtime
from quantloom.sources.keyed_table import KeyedTable
from quantloom.sources.reports import read_csv, write_results
from tests.helpers import (
    NAN,
    assert_same_table,
    day,
    read_part_lines,
    collect_sorted_rows,
    create_dataframe,
)

CLOSES_SCHEMA = "ticker string, date date, close double"


def tickers(spark, *symbols):
    return create_dataframe(spark, "ticker string", zip(symbols))


def test_results_round_trip_in_both_formats(spark, tmp_path):
    schema = "name string, sharpe double, days int"
    results = create_dataframe(
        spark,
        schema,
        [("b", NAN, None), ('a, "quoted"', float("inf"), 5), ("c", 0.1 + 0.2, 1)],
    )
    for _ in range(2):
        assert_same_table(
            write_results(results, str(tmp_path), "name").toArrow(),
            results.toArrow(),
            0,
            0,
        )
    assert_same_table(
        read_csv(spark, str(tmp_path / "csv"), schema).toArrow(),
        results.toArrow(),
        0,
        0,
    )
    assert read_part_lines(tmp_path / "csv")[:3] == [
        "name,sharpe,days",
        '"a, ""quoted""",Infinity,5',
        "b,NaN,",
    ]


def test_keyed_table_returns_latest_committed_row_per_key(spark, tmp_path):
    schema = "id int, state string"
    table = KeyedTable(spark, str(tmp_path), schema, ("id",), snapshot_every=2)
    assert table.read().isEmpty()
    for rows in ([(1, "a"), (2, "a")], [(2, None)], [(3, "c")], [(1, "d")]):
        table.upsert(create_dataframe(spark, schema, rows))
    assert collect_sorted_rows(table.read()) == [(1, "d"), (2, None), (3, "c")]
    assert collect_sorted_rows(table.read(before=2)) == [(1, "a"), (2, None)]
    assert not any(
        "version=0" in file or "version=1" in file for file in table.read().inputFiles()
    )

    (tmp_path / "version=3" / "_SUCCESS").unlink()
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, None), (3, "c")]
    table.upsert(create_dataframe(spark, schema, [(4, "e")]))
    assert collect_sorted_rows(table.read()) == [
        (1, "a"),
        (2, None),
        (3, "c"),
        (4, "e"),
    ]


def test_scratch_dir_is_created_under_shared_dir(spark):
    assert Path(runtime.create_scratch_dir(spark, "test")).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_rejects_cluster_without_shared_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_default_settings_respect_session_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with runtime.default_settings(spark, {configured_key: "99", unset_key: "99"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            "4",
            "99",
        )
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "4",
        None,
    )
