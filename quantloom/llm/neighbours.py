"""Approximate nearest neighbour search by Euclidean distance, using a random-projection forest.

All trees share their upper levels (the *trunk*), so each vector is stored only once. The trunk partitions the space
into cells, whose number grows with the table. Spark shuffles each row to its cell, where the trees are built
independently. An oversized cell is split into parts, all of which are searched.

A query searches its home cell first, then the closest cells that could contain a better match than those found so
far. Within each cell, all trees are traversed with a single priority queue, and rows in the visited leaves are
ranked by exact distance. The number of cells and leaves to visit is calibrated against brute-force search at build
time: few for clustered data, and most of them for unstructured data.
"""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
)

from quantloom.llm import batches
from quantloom.llm.projection_trees import ProjectionForest
from quantloom.llm.trunk import build_trunk
from quantloom.operators.joins import broadcast_or_salted_join
from quantloom.runtime import checkpointed, stored, estimate_task_count

_CELL_KEYS = ["dimensions", "cell"]
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class ForestSettings:
    """Index build and search settings. The overall recall target is ``cell_recall * leaf_recall``.

    The ``*_values`` limits count vector components, so they bound memory use. The trunk is sent to every task and
    takes eight bytes per cell, so the default ``max_cells`` caps it at 8 MB.
    """

    trees: int = 24
    leaf_size: int = 64
    cell_recall: float = 0.99
    leaf_recall: float = 0.97
    seed: int = 0
    max_cells: int = 1 << 20
    sample_values: int = 1 << 21
    part_values: int = 1 << 19
    query_block_values: int = 1 << 18


@dataclass(frozen=True)
class NeighbourIndex:
    """The trunk and a materialized ``dimensions, cell, part, forest`` table containing every valid row."""

    settings: ForestSettings
    trunk: ProjectionForest
    parts: DataFrame

    def search(
        self,
        queries_df: DataFrame,
        k: int = 10,
        exclude_own_id: bool = True,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> DataFrame:
        """Return up to ``k`` approximate nearest neighbours per query as ``query_id, rank, vec_id, score``.

        The score is the exact distance in double precision, with ties broken by the smaller id. Invalid queries
        produce no rows. Duplicate ids, in the queries or the index, are deduplicated by minimum distance. Other
        columns are ignored. The result is empty if the queries or the index are empty.
        """
        trunk = self.trunk

        def find_nearby_cells(
            vectors: np.ndarray, radii: np.ndarray
        ) -> Iterator[np.ndarray]:
            for vector, home_cell, radius in zip(
                vectors, trunk.home_leaves(vectors), radii
            ):
                cells = np.array(
                    [
                        cell
                        for _, cell in islice(
                            trunk.leaves(vector), trunk.leaves_to_visit
                        )
                    ]
                )
                yield cells[
                    (cells != home_cell) & ~(trunk.clearances(vector, cells) > radius)
                ]

        valid_df = _prepare_valid_vectors(queries_df, id_col, vector_col)
        part_counts_df = checkpointed(
            self.parts.groupBy(_CELL_KEYS).agg((F.max("part") + 1).alias("pieces"))
        )
        home_matches_df = checkpointed(
            _rank_top_k(
                self._visit(
                    _assign_home_cells(valid_df, trunk),
                    part_counts_df,
                    k,
                    exclude_own_id,
                ),
                k,
            )
        )
        radii_df = home_matches_df.where(col("rank") == k).selectExpr(
            "query_id AS id", "score AS radius"
        )
        probes_df = _assign_cells(
            broadcast_or_salted_join(valid_df, radii_df, ["id"], "vector", "left"),
            trunk,
            find_nearby_cells,
            [],
        )
        nearby_matches_df = self._visit(
            stored(probes_df, "probes"), part_counts_df, k, exclude_own_id
        )
        return _rank_top_k(home_matches_df.drop("rank").union(nearby_matches_df), k)

    def _visit(
        self,
        probes_df: DataFrame,
        part_counts_df: DataFrame,
        k: int,
        exclude_own_id: bool,
    ) -> DataFrame:
        """Search every part of each probe's assigned cell and return the candidate matches."""

        def search_part(query_block: pa.Table, part: pa.Table) -> pa.Table:
            if not len(query_block) or not len(part):
                return _MATCH_SCHEMA.empty_table()
            arrays = dict(np.load(io.BytesIO(part["forest"][0].as_py())))
            ids = arrays.pop("ids")
            id_offsets = arrays.pop("id_bounds")
            matches = []
            num_duplicates = len(ids) - len(np.unique(ids))
            results = ProjectionForest(**arrays).nearest(
                batches.to_matrix(query_block["vector"].combine_chunks()),
                k + 1 + num_duplicates,
            )
            for query_id, (indices, distances) in zip(
                query_block["id"].to_pylist(), results
            ):
                id_groups = (
                    ids[start:end]
                    for start, end in zip(
                        id_offsets[indices].tolist(), id_offsets[indices + 1].tolist()
                    )
                )
                top_k = _top_k_ids_with_ties(
                    id_groups,
                    distances.tolist(),
                    k,
                    query_id if exclude_own_id else None,
                )
                matches += ((query_id, *neighbour) for neighbour in top_k.items())
            return pa.Table.from_struct_array(
                pa.array(matches, pa.struct(_MATCH_SCHEMA))
            )

        probes_df, block_counts_df = _split_cells_into_chunks(
            probes_df, "block", self.settings.query_block_values
        )
        cogrouped = _replicate_for_cogroup(
            probes_df, "part", part_counts_df, "id"
        ).cogroup(_replicate_for_cogroup(self.parts, "block", block_counts_df, "part"))
        return cogrouped.applyInArrow(
            search_part, "query_id long, vec_id long, score double"
        )


def build_index(
    df: DataFrame,
    settings: ForestSettings = ForestSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> NeighbourIndex:
    """Build a nearest neighbour index over the valid rows of ``df``.

    A row is invalid if its id or vector is null, or if the vector is empty, all zeros, or has a null or non-finite
    component. Vectors of different dimensions are never neighbours. Only the most common dimension is partitioned
    by the trunk; every other dimension uses a single cell.
    """
    valid_df = _prepare_valid_vectors(df, id_col, vector_col)
    trunk = _fit_trunk(valid_df, settings)

    def build_forest(key: tuple, part: pa.Table) -> pa.Table:
        vectors, vector_indices = np.unique(
            batches.to_matrix(part["vector"].combine_chunks()),
            axis=0,
            return_inverse=True,
        )
        vector_indices, ids = np.unique(
            np.column_stack([vector_indices.ravel(), part["id"]]), axis=0
        ).T
        forest = ProjectionForest.grow(
            vectors,
            settings.trees,
            settings.leaf_size,
            settings.leaf_recall,
            settings.seed,
        )
        buffer = io.BytesIO()
        np.savez(
            buffer,
            ids=ids,
            id_bounds=batches.offsets(np.bincount(vector_indices)),
            **asdict(forest),
        )
        return pa.table(
            [[value] for value in (*key, buffer.getvalue())],
            [*_CELL_KEYS, "part", "forest"],
        )

    chunked_df, _ = _split_cells_into_chunks(
        _assign_home_cells(valid_df, trunk), "part", settings.part_values
    )
    by_part = chunked_df.repartition(
        estimate_task_count(df.sparkSession), *_CELL_KEYS, "part"
    ).groupBy(*_CELL_KEYS, "part")
    forests_df = by_part.applyInArrow(
        build_forest, "dimensions int, cell int, part long, forest binary"
    )
    return NeighbourIndex(settings, trunk, stored(forests_df, "forests"))


def _fit_trunk(valid_df: DataFrame, settings: ForestSettings) -> ProjectionForest:
    """Fit one tree on vectors of the most common dimension, sized so each leaf is expected to fill most of a part."""
    dimensions, row_count = valid_df.groupBy("dimensions").count().orderBy(
        desc("count"), "dimensions"
    ).first() or (1, 0)
    num_cells = min(
        max(1.0, 1.25 * row_count * dimensions / settings.part_values),
        settings.max_cells,
    )
    common_dim_df = valid_df.where(col("dimensions") == dimensions)
    sample_size = max(1, settings.sample_values // dimensions)
    return build_trunk(
        common_dim_df,
        row_count,
        num_cells,
        sample_size,
        settings.leaf_size,
        settings.cell_recall,
        settings.seed,
    )


def _assign_home_cells(df: DataFrame, trunk: ProjectionForest) -> DataFrame:
    unbounded_df = df.withColumn("radius", lit(math.inf))
    return _assign_cells(
        unbounded_df, trunk, lambda vectors, _: trunk.home_leaves(vectors)[:, None], [0]
    )


def _assign_cells(
    df: DataFrame,
    trunk: ProjectionForest,
    find_cells: Callable[[np.ndarray, np.ndarray], Iterable],
    default_cells: list[int],
) -> DataFrame:
    """Explode rows by the cells found for their vector and ``radius``, or ``default_cells`` on a dimension mismatch."""

    def assign_batch(batch: pa.Array) -> Iterator[pa.Array]:
        has_trunk_dim = (
            batches.list_sizes(batch.field("vector")) == trunk.vectors.shape[1]
        )
        cells = [default_cells] * len(batch)
        if has_trunk_dim.any():
            vectors, radii = batch.filter(has_trunk_dim).flatten()
            for row_idx, row_cells in zip(
                np.flatnonzero(has_trunk_dim).tolist(),
                find_cells(batches.to_matrix(vectors), np.asarray(radii)),
            ):
                cells[row_idx] = row_cells.tolist()
        yield pa.array(cells, pa.list_(pa.int32()))

    cell_ids = batches.map_arrays(
        assign_batch, "array<int>", struct("vector", "radius")
    )
    return df.withColumn("cell", explode(cell_ids)).drop("radius")


def _rank_top_k(matches_df: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        matches_df.groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .where(col("rank") <= k)
    )


def _split_cells_into_chunks(
    df: DataFrame, chunk_col: str, max_values: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``df`` with a hash-based chunk index in ``chunk_col``, and the chunk count (``pieces``) per cell."""
    chunk_counts_df = checkpointed(
        df.groupBy(_CELL_KEYS).agg(
            ceil(F.sum("dimensions") / max_values).alias("pieces")
        )
    )
    chunked_df = broadcast_or_salted_join(
        df, chunk_counts_df, _CELL_KEYS, "id"
    ).withColumn(chunk_col, pmod(F.hash("id", "vector"), col("pieces")))
    return chunked_df.drop("pieces"), chunk_counts_df


def _replicate_for_cogroup(
    df: DataFrame, chunk_col: str, chunk_counts_df: DataFrame, salt_col: str
) -> GroupedData:
    """Replicate each row for every chunk of its cell on the other side, then group by the cogroup keys."""
    chunk_index = explode(sequence(lit(0), col("pieces") - 1))
    replicated_df = broadcast_or_salted_join(
        df, chunk_counts_df, _CELL_KEYS, salt_col
    ).withColumn(chunk_col, chunk_index)
    keys = *_CELL_KEYS, "part", "block"
    return replicated_df.repartition(
        estimate_task_count(df.sparkSession), *keys
    ).groupBy(*keys)


def _top_k_ids_with_ties(
    id_groups: Iterable[np.ndarray],
    distances: list[float],
    k: int,
    excluded_id: int | None,
) -> dict[int, float]:
    """Map the ``k`` nearest ids, plus ties, to their distances, given each vector's ids in order of distance."""
    top_k: dict[int, float] = {}
    for ids, distance in zip(id_groups, distances):
        if len(top_k) >= k and distance > max(top_k.values()):
            break
        for vec_id in ids[: k + 1].tolist():
            if vec_id != excluded_id:
                top_k.setdefault(vec_id, distance)
    return top_k


def _prepare_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    typed_df = df.select(
        df[id_col].cast("long").alias("id"),
        df[vector_col].cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("id").isNotNull() & is_finite & exists("vector", lambda value: value != 0)
    )
    return stored(
        typed_df.where(is_valid).distinct().withColumn("dimensions", size("vector")),
        "vectors",
    )
