from itertools import groupby
from operator import itemgetter

import pytest
from pyspark.sql.functions import spark_partition_id

from quantloom.operators import joins
from quantloom.operators.joins import lookup_join, salted_join
from tests.helpers import assert_same_table, max_partition_rows, simulate_shuffle_loss

pytestmark = pytest.mark.usefixtures("tiny_tasks")


@pytest.fixture
def rows(spark):
    """Return skewed data: two thirds of the rows have key 0, and ``salt`` clashes with the join's internal column."""
    return spark.range(18_000).selectExpr(
        "IF(id % 3 = 0, nullif(id % 500, 7), 0) AS key", "id", "'mine' AS salt"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, rows, how):
    lookup = spark.range(600).selectExpr("id % 400 AS key", "id AS value")
    assert_same_table(
        salted_join(rows, lookup, ["key"], "id", how).toArrow(),
        rows.join(lookup, "key", how).toArrow(),
    )


def test_lookup_join_reduces_skew_when_table_is_too_large_to_broadcast(spark, rows):
    lookup = spark.range(500).withColumnRenamed("id", "key")
    assert max_partition_rows(rows.join(lookup, "key")) > 12_000
    assert max_partition_rows(lookup_join(rows, lookup, ["key"], "id")) < 8_000


def test_duplicate_rows_are_distributed_across_partitions(spark):
    duplicates = spark.range(0, 12_000, numPartitions=24).selectExpr(
        "bigint(id < 0) AS key"
    )
    joined = lookup_join(
        duplicates, spark.range(500).withColumnRenamed("id", "key"), ["key"], "key"
    )
    assert joined.count() == 12_000 and max_partition_rows(joined) < 6_000


def test_null_keys_are_distributed_across_partitions(spark):
    null_skewed = spark.range(12_000).selectExpr("IF(id < 100, id, NULL) AS key", "id")
    joined = salted_join(
        null_skewed,
        spark.range(500).withColumnRenamed("id", "key"),
        ["key"],
        "id",
        "left",
    )
    assert joined.count() == 12_000 and max_partition_rows(joined) < 6_000


def test_hot_key_matches_when_join_key_types_differ(spark, rows):
    joined = salted_join(
        rows, spark.range(1).selectExpr("int(id) AS key"), ["key"], "id"
    )
    assert joined.count() == rows.where("key = 0").count()


def test_large_table_without_skew_is_not_salted(spark, monkeypatch, capsys):
    monkeypatch.setattr(joins, "_KEY_SLOTS", 8)
    keys = spark.range(20_000).withColumnRenamed("id", "key")
    salted_join(keys, keys, ["key"], "key").explain()
    assert "salt" not in capsys.readouterr().out


def test_empty_input_produces_empty_output(spark, rows):
    assert salted_join(
        rows.where("id < 0"), rows.select("key").distinct(), ["key"], "id"
    ).isEmpty()


def test_shuffle_loss_does_not_drop_or_duplicate_rows(spark, rows):
    lookup, collected = spark.range(500).withColumnRenamed("id", "key"), []
    joined = salted_join(rows.repartition(5), lookup, ["key"], "key", "left")
    for partition_id, partition_rows in groupby(
        joined.select(spark_partition_id(), "id").toLocalIterator(), itemgetter(0)
    ):
        collected += [(row.id, partition_id) for row in partition_rows]
        simulate_shuffle_loss(spark)
    assert (
        sorted(row_id for row_id, _ in collected) == list(range(18_000))
        and len({partition_id for _, partition_id in collected}) == 4
    )


def test_lookup_join_broadcasts_small_table_without_shuffle(spark, rows, capsys):
    lookup_join(
        rows, spark.range(9).withColumnRenamed("id", "key"), ["key"], "id"
    ).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
