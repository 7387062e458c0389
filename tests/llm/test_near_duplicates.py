import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash

from quantloom.llm import near_duplicates
from quantloom.llm.components import connected_components
from quantloom.llm.near_duplicates import (
    SimHashSettings,
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from tests.helpers import create_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_preserved,
    documents,
    get_executed_plan,
    generate_text,
    with_clashing_columns,
)


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * (hashes >> np.uint64(bit) & 1).sum() > len(hashes)
        )
    )


def find_component_roots(edges) -> dict[int, int]:
    """Map each non-root node to its root, the smallest node in its connected component."""
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    return {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }


@pytest.fixture(scope="module")
def drifting_copies():
    """Return chains of near-duplicate documents, each one word substitution away from the previous version."""
    rng, texts = random.Random(1), []
    for _ in range(8):
        words = generate_text(rng, 400).split()
        for _ in range(15):
            words[rng.randrange(len(words))] = "edited"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    return [
        *enumerate(
            [*texts, texts[0].upper().replace("É", "é"), "one two", "ONE\ttwo "]
        ),
        *EDGE_CASE_ROWS,
        (None, "x"),
    ]


def reference_cluster_leaders(rows) -> list[tuple]:
    fingerprints = [reference_simhash(text) for _, text in rows]
    roots = find_component_roots(
        pair for pair in combinations(set(fingerprints), 2) if distance(*pair) <= 3
    )
    groups = [roots.get(bits, bits) for bits in fingerprints]
    docs_with_ids = [
        (doc_id, group)
        for (doc_id, _), group in zip(rows, groups)
        if doc_id is not None
    ]
    min_id_by_group = {
        group: doc_id for doc_id, group in sorted(docs_with_ids, reverse=True)
    }
    return [
        (doc_id, bits, min_id_by_group.get(group))
        for (doc_id, _), bits, group in zip(rows, fingerprints, groups)
    ]


def test_groups_match_brute_force(spark, drifting_copies):
    expected = reference_cluster_leaders(drifting_copies)
    assert len({row[2] for row in expected}) < len({row[1] for row in expected}) - 30
    groups_df = find_near_duplicate_groups(
        with_clashing_columns(documents(spark, drifting_copies))
    )
    assert Counter(map(tuple, groups_df.collect())) == Counter(expected)


def test_deduplication_keeps_one_row_per_group(spark, drifting_copies):
    docs_df = with_clashing_columns(documents(spark, drifting_copies))
    deduped_df = drop_near_duplicates(docs_df)
    expected = {
        row
        for row, (_, _, component_id) in zip(
            drifting_copies, reference_cluster_leaders(drifting_copies)
        )
        if row[0] == component_id
    }
    assert deduped_df.columns == docs_df.columns and Counter(
        row[:2] for row in deduped_df.collect()
    ) == Counter(expected)
    assert_clashing_columns_preserved(deduped_df)


def assert_components_preserved(spark, config: SimHashSettings) -> None:
    rng, fingerprints = random.Random(2), {0, 1, 2**64 - 1, 2**63 - 1}
    for _ in range(60):
        bits = rng.getrandbits(64)
        for _ in range(12):
            bits ^= sum(
                1 << bit
                for bit in rng.sample(range(64), rng.randint(1, config.radius + 1))
            )
            fingerprints.add(bits)
    fingerprints = [to_signed_int64(bits) for bits in fingerprints]
    edges = build_fingerprint_edges(
        create_dataframe(spark, "fingerprint long", zip(fingerprints)), config
    ).collect()
    assert find_component_roots(edges) == find_component_roots(
        pair
        for pair in combinations(fingerprints, 2)
        if distance(*pair) <= config.radius
    )


@pytest.mark.parametrize(
    "method",
    [
        SimHashSettings(),
        SimHashSettings(tile_size=7),
        SimHashSettings(tile_size=5, shard_size=40),
        SimHashSettings(radius=6, shard_size=1),
    ],
)
def test_tiling_and_sharding_preserve_components(spark, method):
    assert_components_preserved(spark, method)


def test_large_corpus_shard_masks_preserve_components(spark, monkeypatch):
    masks = near_duplicates.shard_masks(10**11)
    monkeypatch.setattr(near_duplicates, "shard_masks", lambda count, config: masks)
    assert_components_preserved(spark, SimHashSettings())


@pytest.mark.parametrize(
    ("count", "copies"),
    [(0, 1), (10**6, 4), (2 * 10**9, 4), (5 * 10**11, 10), (10**13, 20)],
)
def test_shard_masks_bound_shard_size_and_tolerate_three_bit_flips(count, copies):
    masks = near_duplicates.shard_masks(count)
    assert len(masks) == copies and all(
        count >> distance(mask, 0) <= SimHashSettings.shard_size for mask in masks
    )
    bit_flips = (sum(1 << bit for bit in bits) for bits in combinations(range(64), 3))
    assert all(any(not flipped & mask for mask in masks) for flipped in bit_flips)


def test_dense_cluster_produces_far_fewer_edges_than_pairs(spark):
    fingerprints = [
        sum(1 << bit for bit in bits)
        for count in range(3)
        for bits in combinations(range(60), count)
    ]
    assert build_fingerprint_edges(
        create_dataframe(spark, "fingerprint long", zip(fingerprints))
    ).count() < 3 * len(fingerprints)


@pytest.mark.usefixtures("tiny_tasks")
def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    path_edges = list(pairwise(rng.sample(range(-100, 0), 100)))
    star_edges = [(5000, node) for node in range(4500, 5500)]
    random_edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(250)]
    edges = path_edges + star_edges + random_edges
    assert dict(
        connected_components(create_dataframe(spark, "a long, b long", edges)).collect()
    ) == find_component_roots(edges)


@pytest.mark.usefixtures("tiny_tasks")
def test_assigns_component_ids_with_skewed_duplicate_group(spark):
    rows = [
        (doc_id, "the same words" if doc_id % 3 else f"text number {doc_id}")
        for doc_id in range(2400)
    ]
    component_ids = {
        row.doc_id: row.component_id
        for row in find_near_duplicate_groups(documents(spark, rows)).collect()
    }
    assert component_ids == {
        doc_id: 1 if doc_id % 3 else doc_id for doc_id in range(2400)
    }


@pytest.mark.usefixtures("tiny_tasks")
def test_heavily_duplicated_row_is_salted_and_deduplicated(spark):
    paired_rows = [(doc_id, f"text number {doc_id // 2}") for doc_id in range(400)]
    deduped_df = drop_near_duplicates(
        documents(spark, [*paired_rows, *[(None, "the same words")] * 3000])
    )
    assert "salt" in get_executed_plan(deduped_df)
    assert Counter(map(tuple, deduped_df.collect())) == Counter(
        [*paired_rows[::2], (None, "the same words")]
    )


def test_plan_has_no_union_without_exact_duplicate_rows(spark):
    deduped_df = drop_near_duplicates(
        documents(spark, [(1, "a b c"), (2, "A B C"), (3, "d e f")])
    )
    assert "Union" not in get_executed_plan(deduped_df) and sorted(
        row.doc_id for row in deduped_df.collect()
    ) == [1, 3]


@pytest.mark.usefixtures("tiny_tasks")
def test_components_preserved_when_full_buckets_exceed_broadcast_limit(spark):
    assert_components_preserved(spark, SimHashSettings(tile_size=1, shard_size=40))


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
