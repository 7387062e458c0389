"""Joins between a large, possibly skewed table and a lookup table with few rows per join key."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    percentile_approx,
    pmod,
    sequence,
    size,
    spark_partition_id,
    struct,
    xxhash64,
)

from quantloom.operators.reporting import attach_summaries
from quantloom.runtime import checkpointed, is_broadcastable, rows_per_task

_KEY_SLOTS = 1 << 15


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``dfs``."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Checkpoint ``lookup_df`` so it is computed only once, then join it with :func:`broadcast_or_salted_join`."""
    return broadcast_or_salted_join(rows, checkpointed(lookup_df), keys, salt_by, how)


def broadcast_or_salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join a narrow, materialized ``lookup_df`` by broadcast if its row count allows, else with :func:`salted_join`."""
    if is_broadcastable(lookup_df):
        return rows.join(broadcast(lookup_df), list(keys), how)
    return salted_join(rows, lookup_df, keys, salt_by, how)


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting skewed keys (including null) to balance them across tasks.

    Keys are counted in a fixed number of hash slots, so skew detection shuffles very little data regardless of key
    cardinality. Rows in a skewed slot are salted by the hash of ``salt_by``, and only the ``lookup_df`` rows in those
    slots are replicated. ``rows`` is scanned twice, the first time for its join keys only.

    The salt is offset by the partition ID, so exact duplicate rows are distributed too. Unlike a random salt, it
    sends a row to the same partition when a task is retried after an executor is lost.
    """
    keys = list(keys)
    slot_col, num_salts_col, salt_col = (
        unique_column_name(name, rows, lookup_df) for name in ("slot", "shares", "salt")
    )
    # Cast the keys to a common type, because equal numbers of different types hash differently.
    key_schema = rows.select(keys).union(lookup_df.select(keys)).schema
    slot_expr = pmod(
        xxhash64(*(col(key.name).cast(key.dataType) for key in key_schema)), _KEY_SLOTS
    )
    skewed_slots = _find_skewed_slots(rows, slot_expr)
    if not len(skewed_slots):
        return rows.join(lookup_df, keys, how)

    salt_counts_df = broadcast(
        rows.sparkSession.createDataFrame(
            skewed_slots.rename_columns([slot_col, num_salts_col])
        )
    )
    num_salts = coalesce(num_salts_col, lit(1))

    def with_salt(df: DataFrame, salt_expr: Column) -> DataFrame:
        joined_df = df.withColumn(slot_col, slot_expr).join(
            salt_counts_df, slot_col, "left"
        )
        return joined_df.withColumn(salt_col, salt_expr).drop(slot_col, num_salts_col)

    hashed_df = rows.withColumn(
        salt_col, F.hash(salt_by).cast("long") + spark_partition_id()
    )
    replicated_df = with_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
    return (
        with_salt(hashed_df, pmod(salt_col, num_salts))
        .join(replicated_df, [*keys, salt_col], how)
        .drop(salt_col)
    )


def range_join(
    spans: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    point: str,
    buckets: int = 64,
) -> DataFrame:
    """Join each row of ``spans`` to the ``points`` with the same keys that fall in the interval ``[start, end)``.

    A null bound is unbounded, and a null point never matches. Each key's points are split into ``buckets`` quantile
    buckets, and a span is joined only to the buckets it overlaps. Each of those except the first starts with a
    matching point, so a span's replication factor is never much higher than its number of output rows.
    """
    boundaries_col, bucket_col = (
        unique_column_name(name, spans, points) for name in ("cuts", "bucket")
    )
    points = checkpointed(points.dropna(subset=[point]))
    quantiles = percentile_approx(
        point, [i / buckets for i in range(1, buckets + 1)], 4 * buckets
    )
    boundaries_df = checkpointed(
        points.groupBy(*keys).agg(array_distinct(quantiles).alias(boundaries_col))
    )

    def with_boundaries(df: DataFrame) -> DataFrame:
        return (
            broadcast_or_salted_join(df, boundaries_df, keys, struct(*df.columns))
            if keys
            else attach_summaries(df, boundaries_df)
        )

    def bucket_index(column: str) -> Column:
        return size(F.filter(boundaries_col, lambda boundary: boundary <= col(column)))

    def less_than_or_null(left: Column, right: Column) -> Column:
        return coalesce(left < right, lit(True))

    last_bucket = size(
        F.filter(boundaries_col, lambda boundary: less_than_or_null(boundary, col(end)))
    )
    non_empty_spans = with_boundaries(
        spans.where(less_than_or_null(col(start), col(end)))
    )
    bucketed_spans = non_empty_spans.withColumn(
        bucket_col, explode(sequence(bucket_index(start), last_bucket))
    ).drop(boundaries_col)
    bucketed_points = (
        with_boundaries(points)
        .withColumn(bucket_col, bucket_index(point))
        .drop(boundaries_col)
    )
    in_range = coalesce(col(start) <= col(point), lit(True)) & less_than_or_null(
        col(point), col(end)
    )
    return (
        lookup_join(
            bucketed_spans, bucketed_points, [*keys, bucket_col], struct(*spans.columns)
        )
        .where(in_range)
        .drop(bucket_col)
    )


def _find_skewed_slots(rows: DataFrame, slot_expr: Column) -> pa.Table:
    """Return the hash slots with too many rows for one task, and the number of salt values (``shares``) for each.

    The threshold is at least twice the average slot size, so a large but evenly distributed table is not salted.
    """
    slots, row_counts = (
        column.to_numpy()
        for column in rows.groupBy(slot_expr.alias("slot")).count().toArrow().columns
    )
    skew_threshold = max(
        rows_per_task(rows.sparkSession), 2 * row_counts.sum() // _KEY_SLOTS
    )
    return pa.table({"slot": slots, "shares": -(-row_counts // skew_threshold)}).filter(
        row_counts > skew_threshold
    )
