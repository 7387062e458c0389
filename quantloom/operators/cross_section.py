"""Exact ranks, medians and z-scores within groups of any size.

A window function sorts each group in a single task. That is the cheapest plan for small groups but a bottleneck
for large or skewed ones, so the ranking operators take ``split``: False to use a window, True to range-partition
each group across tasks, or None to choose from the group sizes. Both plans give the same results.
Group keys must not be null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from quantloom.functions.scalars import to_columns, is_number, nan_to_null
from quantloom.runtime import broadcast_daily, checkpointed, rows_per_task, stored

Scope = Literal["pooled", "date"]


def valid_signals(panel: DataFrame, column: str) -> DataFrame:
    """Select ``ticker``, ``date`` and ``column`` from the rows where ``column`` is neither null nor NaN."""
    return panel.select("ticker", "date", column).where(is_number(column))


def is_skewed(spark: SparkSession, largest: int, total: int) -> bool:
    """Return whether the largest group exceeds the per-task row limit, or both 2% of it and 20% of all rows."""
    limit = rows_per_task(spark)
    return largest > limit or largest > max(limit / 50, total / 5)


def has_skewed_group(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Count the rows in each group and apply :func:`is_skewed`. Only the key columns are read."""
    largest, total = (
        rows.groupBy(*keys).count().selectExpr("max(count)", "sum(count)").first()
    )
    return is_skewed(rows.sparkSession, largest or 0, total or 0)


def standings(
    rows: DataFrame, keys: Sequence[str], value_col: str, split: bool | None = None
) -> DataFrame:
    """For each value, count its group's rows that are lower (``below``), lower or equal (``upto``), and all (``size``).

    Nulls sort first and NaN last. Tied values may be collapsed into one row or returned as duplicates.
    """
    values = rows.selectExpr(*keys, f"{value_col} AS value")
    if has_skewed_group(rows, keys) if split is None else split:
        return _cumulative_counts_by_range(values, keys).drop("nulls")
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY value"
    return values.selectExpr(
        "*",
        f"bigint(rank() OVER ({window_spec})) - 1 AS below",
        f"count(*) OVER ({window_spec} RANGE UNBOUNDED PRECEDING) AS upto",
        f"count(*) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS size",
    )


def _cumulative_counts_by_range(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute cumulative counts within range partitions of distinct values, then add each partition's offset.

    Ties are aggregated before the first shuffle, whose output is reused for range sampling, so ``values`` is
    computed only once.
    """
    partition_by = f"PARTITION BY {', '.join(keys)}"
    partitioned_df = _range_partition(
        values.groupBy(*keys, "value").agg(*to_columns("count(*) AS ties")),
        *keys,
        "value",
    )
    offsets_df = (
        partitioned_df.groupBy(*keys, "range_no")
        .agg(
            *to_columns("sum(ties) AS held", "sum(IF(value IS NULL, ties, 0)) AS nulls")
        )
        .selectExpr(
            *keys,
            "range_no",
            *_range_offsets(partition_by),
            f"sum(nulls) OVER ({partition_by}) AS nulls",
        )
    )
    return (
        partitioned_df.selectExpr(
            "*",
            f"sum(ties) OVER ({partition_by}, range_no ORDER BY value ROWS UNBOUNDED PRECEDING) AS local",
        )
        .join(offsets_df, [*keys, "range_no"])
        .selectExpr(
            *keys,
            "value",
            "earlier + local - ties AS below",
            "earlier + local AS upto",
            "size",
            "nulls",
        )
    )


def _percent_ranks_by_range(
    values: DataFrame, keys: Sequence[str], tiebreak_cols: Sequence[str]
) -> DataFrame:
    """Add each row's percent ``rank`` to ``values``, allowing tied values to span several range partitions.

    A partition's lowest value may therefore also occur in earlier partitions. Those rows do not count as below it.
    """
    partition_by = f"PARTITION BY {', '.join(keys)}"
    partitioned_df = _range_partition(values, *keys, "value", *tiebreak_cols)
    local_ranks_df = partitioned_df.selectExpr(
        "*",
        f"bigint(rank() OVER ({partition_by}, range_no ORDER BY value)) - 1 AS local",
    )
    lag_window = f"OVER ({partition_by} ORDER BY range_no)"
    offsets_df = (
        partitioned_df.groupBy(*keys, "range_no", "value")
        .count()
        .groupBy(*keys, "range_no")
        .agg(
            *to_columns(
                "sum(count) AS held",
                "min(struct(value)) AS lowest",
                "max(struct(value, count)) AS top",
            )
        )
        .selectExpr(
            "*",
            f"sum(top.count) OVER ({partition_by}, top.value ORDER BY range_no) AS run",
        )
        .selectExpr(
            *keys,
            "range_no",
            *_range_offsets(partition_by),
            f"IF(lag(top.value) {lag_window} = lowest.value, lag(run) {lag_window}, 0) AS continued",
        )
    )
    n_below = "earlier + IF(local = 0, -continued, local)"
    joined_df = local_ranks_df.join(offsets_df, [*keys, "range_no"])
    return joined_df.selectExpr(
        *values.columns, f"({n_below}) / greatest(size - 1, 1) AS rank"
    )


def _range_partition(rows: DataFrame, *sort_cols: str) -> DataFrame:
    """Range-partition and checkpoint ``rows`` so the sampled boundaries stay fixed across reads and executor loss."""
    return checkpointed(
        rows.repartitionByRange(*sort_cols).selectExpr(
            "*", "spark_partition_id() AS range_no"
        )
    )


def _range_offsets(partition_by: str) -> tuple[str, str]:
    return (
        f"sum(held) OVER ({partition_by} ORDER BY range_no) - held AS earlier",
        f"sum(held) OVER ({partition_by}) AS size",
    )


def with_percent_ranks(
    rows: DataFrame,
    rank_cols: Mapping[str, str],
    keys: Sequence[str] = ("date",),
    split: bool | None = None,
) -> DataFrame:
    """Add a percent rank column per entry of ``rank_cols``: the fraction of the group's other rows with a lower value.

    Each group must have one row per ``ticker``. Null values count as the lowest but get a null rank.
    When groups are split, ``rows`` is computed once and joined once, and the sort reads only the ranked columns.
    """
    if not (has_skewed_group(rows, keys) if split is None else split):
        partition_by = f"PARTITION BY {', '.join(keys)}"
        return rows.selectExpr(
            "*",
            *(
                f"IF({value_col} IS NULL, NULL, percent_rank() OVER ({partition_by} ORDER BY {value_col})) AS {name}"
                for name, value_col in rank_cols.items()
            ),
        )
    rows = stored(rows, "unranked")
    values = rows.selectExpr(
        *keys,
        "ticker",
        f"posexplode(array({', '.join(rank_cols.values())})) AS (ranking, value)",
    )
    pivoted_df = (
        _percent_ranks_by_range(values, [*keys, "ranking"], ["ticker"])
        .where("value IS NOT NULL")
        .groupBy(*keys, "ticker")
        .agg(
            *to_columns(
                *(
                    f"max(rank) FILTER (WHERE ranking = {index}) AS {name}"
                    for index, name in enumerate(rank_cols)
                )
            )
        )
    )
    return rows.join(pivoted_df, [*keys, "ticker"], "left").select(
        *rows.columns, *rank_cols
    )


def compute_medians(
    rows: DataFrame, keys: Sequence[str], value_col: str, split: bool | None = None
) -> DataFrame:
    """Per group, compute ``n_rows`` and the count (``n_values``), exact ``median`` and ``maximum`` of non-nulls."""
    if not (has_skewed_group(rows, keys) if split is None else split):
        agg_exprs = (
            "count(*) AS n_rows",
            f"count({value_col}) AS n_values",
            f"max({value_col}) AS maximum",
        )
        return rows.groupBy(*keys).agg(
            *to_columns(*agg_exprs, f"median({value_col}) AS median")
        )
    median_filter = "FILTER (WHERE size + nulls BETWEEN 2 * below AND 2 * upto)"
    agg_exprs = (
        "max(size) AS n_rows",
        "max(size - nulls) AS n_values",
        "max(value) AS maximum",
    )
    return (
        _cumulative_counts_by_range(
            rows.selectExpr(*keys, f"{value_col} AS value"), keys
        )
        .groupBy(*keys)
        .agg(
            *to_columns(
                *agg_exprs,
                f"(min(value) {median_filter} + max(value) {median_filter}) / 2 AS median",
            )
        )
    )


def with_zscore(
    panel: DataFrame, value_col: str, scope: Scope = "pooled", name: str = "z"
) -> DataFrame:
    """Add the z-score of ``value_col`` using the sample standard deviation; null if the value is missing or constant.

    The 'pooled' scope computes the mean and standard deviation over the whole panel, so later dates affect earlier
    scores. The 'date' scope computes them per date and avoids that look-ahead bias. Neither shuffles the panel.
    """
    value_expr = nan_to_null(value_col)
    moments = expr(
        f"struct(avg({value_expr}) AS mean, IF(min({value_expr}) < max({value_expr}), stddev_samp({value_expr}), NULL) AS sd) AS _scale"
    )
    if scope == "pooled":
        with_moments = panel.withColumn("_scale", panel.agg(moments).scalar())
    elif scope == "date":
        with_moments = panel.join(
            broadcast_daily(panel.groupBy("date").agg(moments)), "date", "left"
        )
    else:
        raise ValueError(
            f"The scope of a z-score is 'pooled' or 'date', not {scope!r}."
        )
    return with_moments.selectExpr(
        *panel.columns, f"try_divide({value_expr} - _scale.mean, _scale.sd) AS {name}"
    )
