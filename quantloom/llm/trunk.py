"""Builds a forest's trunk: a single random projection tree that partitions a table of vectors into cells.

The top levels are built on the driver from a bounded sample. A large table needs more cells than that sample can
resolve, so Spark adds the lower levels, splitting at the medians of a larger sample that stays on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    dense_rank,
    percentile_approx,
    pmod,
    xxhash64,
)

from quantloom.llm import batches
from quantloom.llm.projection_trees import (
    PROBE_NEIGHBOURS,
    PROBES,
    ProjectionForest,
    distances,
    sample_split_directions,
)
from quantloom.runtime import checkpointed

_MEDIAN_ACCURACY = 100


def build_trunk(
    vectors_df: DataFrame,
    row_count: int,
    num_cells: float,
    sample_rows: int,
    leaf_size: int,
    recall: float,
    seed: int,
) -> ProjectionForest:
    """Build a tree with about ``num_cells`` leaves from ``row_count`` rows of ``id, vector`` with equal dimensions.

    The tree stores one threshold per cell and no vectors. Searching ``leaves_to_visit`` cells is expected to achieve
    the target ``recall`` of a query's true nearest neighbours.
    """

    def sample_vectors(size: float) -> DataFrame:
        return vectors_df.where(
            pmod(xxhash64("id", "vector"), max(row_count, 1)) < size
        ).select("vector")

    driver_sample = sample_vectors(sample_rows).toArrow()[0].combine_chunks()
    vectors = (
        np.unique(batches.to_matrix(driver_sample), axis=0)
        if len(driver_sample)
        else np.ones((1, 1))
    )
    top_tree = ProjectionForest.grow(
        vectors, 1, max(len(vectors) / num_cells, leaf_size), recall, seed
    )
    trunk = replace(top_tree, vectors=vectors[:0], members=top_tree.members[:, :0])
    extra_levels = math.ceil(math.log2(num_cells / trunk.leaf_count))
    if extra_levels <= 0 or len(vectors) == 1:
        return trunk

    rng = np.random.default_rng([seed, extra_levels])
    sample_df = checkpointed(sample_vectors(num_cells * leaf_size))
    for direction in sample_split_directions(vectors, (extra_levels,), rng):
        trunk = _add_tree_level(trunk, direction, sample_df)
    visit_counts = _visits_needed(
        trunk, rng.permutation(vectors)[:PROBES], vectors_df.select("vector")
    )
    return replace(
        trunk, leaves_to_visit=math.ceil(np.quantile(visit_counts or [1], recall))
    )


def _add_tree_level(
    trunk: ProjectionForest, direction: np.ndarray, sample_df: DataFrame
) -> ProjectionForest:
    """Return ``trunk`` with each leaf split along ``direction`` at the median projection of its ``sample_df`` rows."""

    def project_vectors(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            vectors = batches.to_matrix(batch[0])
            yield pa.record_batch(
                {"leaf": trunk.home_leaves(vectors), "height": vectors @ direction}
            )

    median = percentile_approx("height", 0.5, _MEDIAN_ACCURACY).alias("height")
    medians = (
        sample_df.mapInArrow(project_vectors, "leaf long, height double")
        .groupBy("leaf")
        .agg(median)
        .toArrow()
    )
    new_thresholds = np.zeros((1, trunk.leaf_count))
    new_thresholds[0, medians["leaf"].to_numpy()] = medians["height"].to_numpy()
    directions = np.hstack([trunk.directions, direction[None, None]])
    return replace(
        trunk,
        directions=directions,
        thresholds=np.hstack([trunk.thresholds, new_thresholds]),
    )


def _visits_needed(
    trunk: ProjectionForest, probes: np.ndarray, vectors_df: DataFrame
) -> list[int]:
    """Count the cells a search visits to reach each true nearest neighbour of each probe in ``vectors_df``."""

    def find_batch_neighbours(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            vectors = np.unique(batches.to_matrix(batch[0]), axis=0)
            distance_matrix = np.stack([distances(vectors, probe) for probe in probes])
            top_k = np.argsort(distance_matrix, axis=1)[:, : PROBE_NEIGHBOURS + 1]
            probe_indices = np.repeat(np.arange(len(probes)), top_k.shape[1])
            row_indices = top_k.ravel()
            leaves = trunk.home_leaves(vectors[row_indices])
            yield pa.record_batch(
                {
                    "probe": probe_indices,
                    "distance": distance_matrix[probe_indices, row_indices],
                    "leaf": leaves,
                }
            )

    rank = dense_rank().over(Window.partitionBy("probe").orderBy("distance", "leaf"))
    candidates_df = vectors_df.mapInArrow(
        find_batch_neighbours, "probe long, distance double, leaf long"
    ).where("distance > 0")
    neighbours_df = (
        candidates_df.withColumn("place", rank)
        .where(col("place") <= PROBE_NEIGHBOURS)
        .distinct()
    )

    visit_counts = []
    for probe_index, neighbour_leaves in (
        neighbours_df.groupBy("probe").agg(collect_list("leaf")).collect()
    ):
        traversal = enumerate(trunk.leaves(probes[probe_index]), start=1)
        visits_by_leaf = {}
        for target_leaf in neighbour_leaves:
            while target_leaf not in visits_by_leaf:
                visit_count, (_, leaf) = next(traversal)
                visits_by_leaf[leaf] = visit_count
            visit_counts.append(visits_by_leaf[target_leaf])
    return visit_counts
