"""Tests that bound the per-directory overhead of a store with many ticker partitions."""

import pytest
from quantloom.plans.catalog import QUERIES
from quantloom.runtime import default_settings
from quantloom.sources import files
from tests.helpers import day

SCHEMA = "ticker string, date date, close double"


def test_listing_and_moving_mounted_directories_avoids_per_directory_jvm_calls(
    spark, tmp_path, monkeypatch
):
    def send_command_spy(*args, **kwargs):
        # Don't count Py4J commands starting with "m": they only release objects Python has garbage-collected.
        calls.append(not args[0].startswith("m"))
        return original_send(*args, **kwargs)

    for ticker_id in range(500):
        (tmp_path / "from" / f"ticker={ticker_id}").mkdir(parents=True)
    client = spark.sparkContext._gateway._gateway_client
    calls = []
    original_send = client.send_command
    source_uri = f"file://{tmp_path}/from"
    monkeypatch.setattr(client, "send_command", send_command_spy)
    files.move_all(
        spark,
        source_uri,
        str(tmp_path / "to"),
        files.list_entry_names(spark, source_uri),
    )
    assert sum(calls) < len(list((tmp_path / "to").iterdir())) == 500


def test_read_partition_count_does_not_grow_with_file_count(spark, awkward_dir):
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        loaded_df = QUERIES["bar_ingest"](spark, awkward_dir)
        assert (
            loaded_df.rdd.getNumPartitions()
            == 4 * spark.sparkContext.defaultParallelism
        )
