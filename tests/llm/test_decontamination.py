import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col

from quantloom.llm.decontamination import (
    Matching,
    drop_contaminated,
    find_contamination,
    simhash,
)
from tests.helpers import max_partition_rows, collect_sorted_rows, create_dataframe
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_clashing_columns_preserved,
    documents,
    get_executed_plan,
    generate_text,
    with_clashing_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def count_shingles(words: list[str], width: int) -> Counter:
    return Counter(
        " ".join(words[start : start + width]).strip()
        for start in range(max(1, len(words) - width + 1))
    )


def reference_simhash(shingles: Counter) -> int:
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(shingle.encode(), 42)
            for shingle in shingles.elements()
        ],
        np.uint64,
    )
    bit_counts = (hashes[:, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1)).sum(
        axis=0
    )
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def brute_force_window_matches(docs, items, config: Matching) -> list[tuple]:
    best_matches = []
    for item_id, item in items:
        item_words = re.findall(r"\w+", item.lower())
        item_shingles = count_shingles(item_words, config.shingle_words)
        for doc_id, text in docs:
            doc_words = re.findall(r"\w+", text.lower())
            matches = []
            doc_words += [""] * (len(item_words) - len(doc_words))
            for start in range(len(doc_words) - len(item_words) + 1):
                window_shingles = count_shingles(
                    doc_words[start : start + len(item_words)], config.shingle_words
                )
                similarity = (window_shingles & item_shingles).total() / (
                    window_shingles | item_shingles
                ).total()
                if similarity >= config.threshold:
                    distance = (
                        reference_simhash(window_shingles)
                        ^ reference_simhash(item_shingles)
                    ).bit_count()
                    if distance <= config.radius:
                        matches.append((similarity, start, len(item_words), distance))
            if matches:
                best_matches.append(
                    (doc_id, item_id, *max(matches, key=lambda match: match[0]))
                )
    return sorted(best_matches)


@pytest.fixture(scope="module")
def planted():
    """Return (docs, items), where each document quotes an item with up to three words replaced, deleted or inserted."""
    rng = random.Random(7)
    items = [
        generate_text(rng, size) for size in (3, 5, 6, 14, 30, 30, 45, 60, 140)
    ] + ["la la la di " * 8]
    docs = []
    for doc_id in range(120):
        quote = rng.choice(items).split()
        for _ in range(rng.choice([0, 1, 1, 2, 3])):
            position = rng.choice([0, len(quote) - 1, rng.randrange(len(quote) + 1)])
            quote[position : position + rng.randint(0, 1)] = ["edited"] * rng.randint(
                0, 1
            )
        parts = (
            generate_text(rng, rng.choice([0, 1, 20])),
            " ".join(quote).upper(),
            generate_text(rng, rng.choice([0, 9])),
        )
        docs.append((doc_id, "\n".join(parts)))
    return [*docs, (120, items[7].split(maxsplit=2)[-1])], list(enumerate(items))


@pytest.mark.parametrize(
    "matching",
    [
        Matching(),
        Matching(5, 0.5, radius=11, blocks=4, max_filter_bits=512),
        Matching(5, 0.8, radius=3, blocks=4),
    ],
)
def test_find_contamination_matches_brute_force(
    spark, planted, matching, checkpointed_plans
):
    docs, items = planted
    expected = brute_force_window_matches(docs, items, matching)
    assert any(row[2] < 1 for row in expected) and len(
        {row[0] for row in expected}
    ) < len(docs)
    matches_df = find_contamination(
        documents(spark, docs), create_dataframe(spark, ITEMS_SCHEMA, items), matching
    )
    assert collect_sorted_rows(matches_df) == expected
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop",
        " ".join([*checkpointed_plans, get_executed_plan(matches_df)]),
    )


def test_default_radius_has_no_false_negatives(planted):
    assert brute_force_window_matches(
        *planted, Matching()
    ) == brute_force_window_matches(*planted, Matching(radius=64))


def test_detects_quote_with_one_substitution_at_any_offset(spark):
    rng = random.Random(9)
    items = [generate_text(rng, 15 + i % 45).split() for i in range(135)]
    docs = []
    for i, item in enumerate(items):
        edit_position = rng.randrange(len(item))
        quote = " ".join([*item[:edit_position], "edited", *item[edit_position + 1 :]])
        docs += [
            (i, f"{generate_text(rng, i)} {quote} {generate_text(rng, 30)}"),
            (-1 - i, generate_text(rng, 300)),
        ]
    matches_df = find_contamination(
        documents(spark, docs),
        create_dataframe(spark, ITEMS_SCHEMA, enumerate(map(" ".join, items))),
    )
    assert [row[:2] for row in collect_sorted_rows(matches_df)] == [
        (i, i) for i in range(len(items))
    ]


def test_long_repetitive_text_gives_same_match_as_short_text(spark):
    items = [(1, "what is the sum of " + "0 " * 100)]
    matches_df = find_contamination(
        documents(spark, [(7, "0 " * 200_000)]),
        create_dataframe(spark, ITEMS_SCHEMA, items),
    )
    assert (
        collect_sorted_rows(matches_df)
        == brute_force_window_matches([(7, "0 " * 200)], items, Matching())
        != []
    )


def test_window_with_minimum_distinct_shingles_matches_when_another_item_has_no_repeats(
    spark,
):
    # A match needs 12 of the first item's 14 shingles: its nine repeated shingles plus three distinct ones.
    items = [
        (1, "a b c d " + "0 " * 11),
        (2, "0 0 " + generate_text(random.Random(3), 13)),
    ]
    docs = [
        (prefix_length, " ".join("abcd"[4 - prefix_length :]) + " 0" * 40)
        for prefix_length in range(5)
    ]
    actual = collect_sorted_rows(
        find_contamination(
            documents(spark, docs), create_dataframe(spark, ITEMS_SCHEMA, items)
        )
    )
    assert actual == brute_force_window_matches(docs, items, Matching())
    assert [row[:2] for row in actual] == [(2, 1), (3, 1), (4, 1)]


@pytest.mark.parametrize("size", [2, 127, 128, 40_000])
def test_simhash_with_packed_counters_matches_reference(spark, size):
    shingle_lists = [["same"] * size, [str(i % 50) for i in range(size)]]
    shingles_df = create_dataframe(
        spark, "id int, shingles array<string>", enumerate(shingle_lists)
    )
    fingerprints = collect_sorted_rows(
        shingles_df.select("id", simhash(col("shingles"), size).alias("bits"))
    )
    assert [bits % 2**64 for _, bits in fingerprints] == [
        reference_simhash(Counter(shingles)) for shingles in shingle_lists
    ]


def test_drops_only_rows_with_contaminated_text(spark):
    item = "which of these made up planets has the most moons"
    items_df = create_dataframe(
        spark,
        ITEMS_SCHEMA,
        [(1, item), (1, item), (None, item.title()), (2, None), (3, "?!")],
    )
    contaminated_rows = [
        (9100, item),
        (None, f"Q: {item}?"),
        (5, f"{LONG_TEXT} {item}"),
        (6, f"{item} " * 300),
    ]
    docs_df = with_clashing_columns(
        documents(spark, [*EDGE_CASE_ROWS, *contaminated_rows, contaminated_rows[0]])
    )
    clean_df = drop_contaminated(docs_df, with_clashing_columns(items_df))
    assert clean_df.columns == docs_df.columns and Counter(
        row[:2] for row in clean_df.collect()
    ) == Counter(EDGE_CASE_ROWS)
    assert_clashing_columns_preserved(clean_df)
    pairs = Counter(row[:2] for row in find_contamination(docs_df, items_df).collect())
    assert pairs == Counter(
        (doc_id, item_id) for doc_id, _ in contaminated_rows for item_id in (1, None)
    )


@pytest.mark.usefixtures("tiny_tasks")
def test_finds_all_matches_for_skewed_item(spark):
    item = generate_text(random.Random(1), 12)
    docs_df = documents(
        spark,
        [(doc_id, f"{doc_id} {item if doc_id % 4 else ''}") for doc_id in range(2000)],
    )
    matches_df = find_contamination(
        docs_df, create_dataframe(spark, ITEMS_SCHEMA, [(0, item)])
    )
    assert collect_sorted_rows(matches_df.select("doc_id")) == [
        (doc_id,) for doc_id in range(2000) if doc_id % 4
    ]


@pytest.mark.usefixtures("tiny_tasks")
def test_heavily_duplicated_clean_row_does_not_skew_partitions(spark):
    item = generate_text(random.Random(1), 12)
    docs_df = documents(
        spark, [*((doc_id, item) for doc_id in range(200)), *[(None, "clean")] * 9000]
    ).repartition(15)
    clean_df = drop_contaminated(
        docs_df, create_dataframe(spark, ITEMS_SCHEMA, [(0, item)])
    )
    assert (
        collect_sorted_rows(clean_df.groupBy("text").count()) == [("clean", 9000)]
        and max_partition_rows(clean_df) < 5000
    )


def test_empty_docs_or_items_return_no_matches(spark):
    for docs, items in (([], [(1, "an item")]), ([(1, "a text")], [])):
        assert (
            find_contamination(
                documents(spark, docs), create_dataframe(spark, ITEMS_SCHEMA, items)
            ).collect()
            == []
        )
