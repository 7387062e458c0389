import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quantloom.llm.inverted_lists import InvertedIndex, merge_skip
from quantloom.llm.jaccard_join import JaccardSettings, find_similarity_groups
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
    word,
)

number_sets = st.lists(st.sets(st.integers(0, 14), min_size=1), min_size=1, max_size=12)


def brute_force_jaccard_join(rows, config: JaccardSettings) -> Counter:
    shingle_sets = []
    for _, text in rows:
        words, width = (text or "").encode().lower().split(), config.shingle_words
        shingle_sets.append(
            {
                tuple(words[start : start + width])
                for start in range(max(len(words) - width + 1, bool(words)))
            }
        )
    degrees = Counter()
    components = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= config.ratio * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            degrees.update((a, b))
            if components[a] is not components[b]:
                components[a] |= components[b]
                for i in components[a]:
                    components[i] = components[a]
    component_ids = [
        min({rows[i][0] for i in component} - {None}, default=None)
        for component in components
    ]
    return Counter(
        (row[0], len(shingle_sets[i]), component_ids[i], degrees[i])
        for i, row in enumerate(rows)
    )


def edited(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = [word(rng)] * rng.randint(0, 1)
    return " ".join(words)


@pytest.fixture(scope="module")
def related_rows():
    """Return chains of small edits, a large near-duplicate cluster, and texts of varying length with a shared prefix."""
    rng, texts = random.Random(3), []
    for size in (2, 6, 20, 45, 90, 200) * 3:
        texts.append(generate_text(rng, size))
        for _ in range(6):
            texts.append(edited(rng, texts[-1], rng.randint(0, 3)))
    original = generate_text(rng, 120)
    shared_prefix = generate_text(rng, 70)
    texts += [edited(rng, original, rng.randint(0, 5)) for _ in range(120)]
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randint(0, 40))}" for _ in range(80)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@settings(max_examples=300, deadline=None, database=None)
@given(lists=number_sets, least=st.integers(1, 6), below=st.integers(0, 15))
def test_merge_skip_matches_naive_counts(lists, least, below):
    values = [value for postings in lists for value in sorted(postings)]
    offsets = np.cumsum([0, *map(len, lists)])
    expected = [
        (value, count)
        for value, count in sorted(Counter(values).items())
        if count >= least and value < below
    ]
    assert list(merge_skip(values, pairwise(offsets), least, below)) == expected


@settings(max_examples=300, deadline=None, database=None)
@given(
    sets=number_sets,
    crowd=st.sampled_from([1, 20]),
    threshold=st.fractions(Fraction(1, 9), 1, max_denominator=9),
)
def test_inverted_index_finds_similar_sets_with_plain_and_complemented_postings(
    sets, crowd, threshold
):
    members = sets * crowd
    index = InvertedIndex([np.array(sorted(member)) for member in members], threshold)
    for query in (*sets, {3, 4, 5, 99}):
        expected = [
            i
            for i, member in enumerate(members)
            if len(member & query) >= threshold * len(member | query)
        ]
        assert index.similar(np.array(sorted(query)), len(members)).tolist() == expected


@pytest.mark.parametrize(
    "method",
    [
        JaccardSettings(4, 0.85),
        JaccardSettings(2, 0.5, tile_sets=25),
        JaccardSettings(tile_shingles=300),
    ],
)
def test_groups_and_edge_counts_match_brute_force(spark, related_rows, method):
    expected = brute_force_jaccard_join(related_rows, method)
    assert {0, 1, 2} < {row[3] for row in expected}
    assert (
        Counter(
            map(
                tuple,
                find_similarity_groups(
                    documents(spark, related_rows), method
                ).collect(),
            )
        )
        == expected
    )


def test_handles_edge_case_rows_and_similarity_exactly_at_threshold(spark):
    tokens = [str(i) for i in range(23)]
    boundary_rows = [(size, " ".join(tokens[:size])) for size in (23, 20, 16)]
    rows = [
        *EDGE_CASE_ROWS,
        *boundary_rows,
        (None, None),
        (7, "no ID"),
        (8, f"{LONG_TEXT} and more"),
    ]
    actual = find_similarity_groups(
        with_clashing_columns(documents(spark, rows)), JaccardSettings(4, 0.85)
    ).collect()
    assert Counter(map(tuple, actual)) == brute_force_jaccard_join(
        rows, JaccardSettings(4, 0.85)
    )
    assert {(23, 20, 20, 1), (16, 13, 16, 0), (9001, 0, 9001, 0)} < set(
        map(tuple, actual)
    )
    assert find_similarity_groups(documents(spark, [])).collect() == []


@pytest.mark.usefixtures("tiny_tasks")
def test_counts_edges_in_large_duplicate_cluster_without_materializing_pairs(spark):
    text = generate_text(random.Random(4), 60)
    rows = [
        (doc_id, text if doc_id % 2 else f"{text} {doc_id}")
        for doc_id in range(1, 2001)
    ]
    groups_df = find_similarity_groups(
        documents(spark, rows), JaccardSettings(tile_sets=300)
    )
    assert list(
        map(tuple, groups_df.groupBy("component_id", "n_links").count().collect())
    ) == [(1, 1999, 2000)]
