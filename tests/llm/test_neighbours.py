import math
from dataclasses import replace

import numpy as np
import pytest

from quantloom.llm.neighbours import ForestSettings, build_index
from quantloom.llm.projection_trees import ProjectionForest, distances
from tests.helpers import NAN, collect_sorted_rows, create_dataframe
from tests.llm.corpus import with_clashing_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>"
MANY_CELLS_SETTINGS = ForestSettings(
    leaf_size=16, sample_values=64_000, part_values=8000, query_block_values=600
)
# Samples about 60 vectors, enough to split the space into four cells.
SMALL_SAMPLE_SETTINGS = replace(MANY_CELLS_SETTINGS, sample_values=2000)


def generate_points(kind: str, count: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    noise = rng.normal(size=(count, 32))
    return (
        noise
        if kind == "uniform"
        else noise + 6 * rng.normal(size=(80, 32))[rng.integers(80, size=count)]
    )


@pytest.mark.parametrize("kind", ["uniform", "clustered"])
@pytest.mark.parametrize("settings", [MANY_CELLS_SETTINGS, SMALL_SAMPLE_SETTINGS])
def test_recall_against_brute_force(spark, kind, settings):
    vectors = generate_points(kind, 5000)
    vectors_df = create_dataframe(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    index = build_index(vectors_df, settings)
    assert index.parts.count() >= 32 and (index.trunk.leaves_to_visit <= 8) == (
        kind == "clustered"
    )
    results = collect_sorted_rows(index.search(vectors_df.where("vec_id % 100 = 0")))
    assert [row[:2] for row in results] == [
        (query_id, rank) for query_id in range(0, 5000, 100) for rank in range(1, 11)
    ]

    hits = 0
    for query_id, _, neighbour_id, score in results:
        exact_distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        assert score == pytest.approx(exact_distances[neighbour_id], rel=1e-14)
        hits += neighbour_id in np.argsort(exact_distances)[1:11]
    assert hits / len(results) >= 0.95


@pytest.mark.parametrize(
    ("count", "max_cells", "cells"),
    [(3000, 1000, 16), (12_000, 1000, 64), (12_000, 16, 16)],
)
def test_cells_are_balanced_and_scale_with_row_count_up_to_max_cells(
    spark, count, max_cells, cells
):
    vectors = generate_points("uniform", count)
    vectors_df = create_dataframe(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    cell_sizes = np.bincount(
        build_index(
            vectors_df, replace(SMALL_SAMPLE_SETTINGS, max_cells=max_cells)
        ).trunk.home_leaves(vectors)
    )
    assert (
        len(cell_sizes) == cells
        and 0 < cell_sizes.min()
        and cell_sizes.max() < 3 * count / cells
    )


def test_forest_indexes_all_rows_and_prunes_candidates_on_clustered_data():
    forest = ProjectionForest.grow(
        generate_points("clustered", 8000), trees=24, leaf_size=64, recall=0.97, seed=0
    )
    assert (np.sort(forest.members, axis=1) == np.arange(8000)).all()
    assert forest.candidates(forest.vectors[0], 10).sum() < 8000 / 10


@pytest.mark.parametrize(
    ("shift", "scale"), [(0, 1), (1e9, 1), (0, 1e-160), (0, 1e152)]
)
def test_matrix_product_reranking_matches_exact_distances(shift, scale):
    vectors = generate_points("uniform", 2000) * scale + shift
    forest = ProjectionForest.grow(vectors, trees=4, leaf_size=32, recall=0.9, seed=0)
    for query, (neighbours, neighbour_distances) in zip(
        vectors, forest.nearest(vectors[:40], 10)
    ):
        candidates = np.flatnonzero(forest.candidates(query, 10))
        exact_distances = distances(vectors[candidates], query)
        assert neighbour_distances[:10].tolist() == sorted(exact_distances)[
            :10
        ] and set(neighbours) <= set(candidates)


def test_leaf_lower_bounds_do_not_exceed_exact_distances():
    vectors = generate_points("clustered", 2000)
    tree = ProjectionForest.grow(vectors, trees=1, leaf_size=32, recall=0.9, seed=0)
    for query in vectors[:20]:
        lower_bounds = tree.clearances(query, tree.home_leaves(vectors))
        assert (lower_bounds <= distances(vectors, query)).all() and np.median(
            lower_bounds
        ) > 0


def test_every_row_is_indexed_and_is_its_own_nearest_neighbour(spark):
    vectors_df = create_dataframe(
        spark, VECTORS_SCHEMA, enumerate(generate_points("clustered", 3000).tolist())
    )
    result_df = build_index(vectors_df, MANY_CELLS_SETTINGS).search(
        vectors_df, k=1, exclude_own_id=False
    )
    assert collect_sorted_rows(result_df) == [
        (vec_id, 1, vec_id, 0.0) for vec_id in range(3000)
    ]


@pytest.mark.parametrize("settings", [MANY_CELLS_SETTINGS, SMALL_SAMPLE_SETTINGS])
def test_ties_between_duplicate_vectors_are_broken_by_smallest_id(spark, settings):
    vectors = generate_points("uniform", 3000)
    vectors[::3] = vectors[0]
    vectors_df = create_dataframe(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    result_df = build_index(vectors_df, settings).search(
        vectors_df.where("vec_id = 6"), k=4
    )
    assert collect_sorted_rows(result_df) == [
        (6, 1, 0, 0.0),
        (6, 2, 3, 0.0),
        (6, 3, 9, 0.0),
        (6, 4, 12, 0.0),
    ]


def test_search_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (2, [1.0, 2.0]),
        (1, [1.0, -2.0]),
        (1, [9.0, 9.0]),
        (3, [1.0]),
    ]
    invalid_rows = enumerate(
        [None, [], [0.0, -0.0], [1.0, None], [1.0, NAN], [1.0, -math.inf]], start=10
    )
    vectors_df = with_clashing_columns(
        create_dataframe(
            spark, VECTORS_SCHEMA, [*valid_rows, *invalid_rows, (None, [1.0, 0.1])]
        )
    )
    index = build_index(vectors_df)
    assert collect_sorted_rows(
        index.search(vectors_df.where("vec_id NOT IN (1, 2)"))
    ) == [(0, 1, 1, 2.0), (0, 2, 2, 2.0)]
    assert collect_sorted_rows(
        index.search(vectors_df.where("vec_id = 3"), exclude_own_id=False)
    ) == [(3, 1, 3, 0.0)]
    assert (
        index.search(vectors_df.limit(0)).collect()
        == build_index(vectors_df.limit(0)).search(vectors_df).collect()
        == []
    )
