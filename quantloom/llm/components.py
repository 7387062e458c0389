"""Connected components of a graph whose nodes are 64-bit integers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from quantloom.operators.joins import salted_join
from quantloom.runtime import (
    checkpointed,
    prepare_lookup_table,
    rows_per_task,
    estimate_task_count,
)


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``node, root`` for edges ``a, b``, mapping each non-root node to the smallest node in its component.

    In each iteration, a node takes its smallest neighbour as its parent. The edge to the parent is redirected to the
    grandparent (pointer jumping), and every other edge to the parents of its endpoints. Trees therefore halve in
    depth and merge with each other, while the edge count never grows. Each iteration is checkpointed.
    """
    spark = edges_df.sparkSession
    edges_df = checkpointed(_deduplicate_edges(edges_df, col("a"), col("b"), lit(True)))
    while True:
        num_edges, any_changed = edges_df.agg(count("*"), bool_or("moved")).first()
        if not any_changed:
            return edges_df.select(col("high").alias("node"), col("low").alias("root"))

        num_tasks = estimate_task_count(spark, num_edges)
        parents_df = prepare_lookup_table(
            edges_df.groupBy("high").agg(F.min("low")).coalesce(num_tasks)
        )
        for join_key, other_col in (("high", "low"), ("low", "high")):
            lookup_df = parents_df.toDF(join_key, f"above_{join_key}")
            if num_edges > rows_per_task(spark):
                edges_df = salted_join(
                    edges_df, lookup_df, [join_key], other_col, "left"
                )
            else:
                edges_df = edges_df.join(lookup_df, join_key, "left")

        is_parent_edge = col("low") == col("above_high")
        src = when(is_parent_edge, col("high")).otherwise(col("above_high"))
        changed = ~is_parent_edge | col("above_low").isNotNull()
        edges_df = checkpointed(
            _deduplicate_edges(
                edges_df, src, coalesce("above_low", "low"), changed
            ).coalesce(num_tasks)
        )


def spanning_forest_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges ``src[i], dst[i]`` within a task to a forest with the same connected components."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
    has_parent = root != np.arange(len(nodes))
    return nodes[has_parent], nodes[root[has_parent]]


def _deduplicate_edges(
    edges_df: DataFrame, src: Column, dst: Column, changed: Column
) -> DataFrame:
    endpoints = greatest(src, dst).alias("high"), least(src, dst).alias("low")
    return (
        edges_df.where(src != dst)
        .groupBy(*endpoints)
        .agg(bool_or(changed).alias("moved"))
    )
