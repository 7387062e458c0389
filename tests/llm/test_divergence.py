import random
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from quantloom.llm.divergence import (
    DivergenceSettings,
    _scaled_share,
    compute_source_divergence,
)
from quantloom.llm.term_index import merge_pages
from tests.helpers import create_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    get_executed_plan,
    generate_text,
    with_clashing_columns,
)

TEXTS_SCHEMA = "lang string, source string, text string"


def reference_divergence(rows, config: DivergenceSettings) -> list[tuple]:
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(rb"[a-z\x80-\xff]+", (text or "").encode().lower())
        term_counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def compute_scaled_shares(counts: Counter) -> dict:
        total = sum(counts[term] + config.smoothing for term in vocab)
        return {
            term: 1 + 10**9 * (counts[term] + config.smoothing) // total
            for term in vocab
        }

    results = []
    for lang, source_counts in term_counts.items():
        vocab = [
            term
            for term, count in doc_freqs[lang].items()
            if count >= config.min_documents
        ]
        q, p = compute_scaled_shares(sum(source_counts.values(), Counter())), {
            source: compute_scaled_shares(counts)
            for source, counts in source_counts.items()
        }
        for source, shares in p.items():
            pairs = [
                (-sum(abs(shares[t] - p[other][t]) for t in vocab), other.encode())
                for other in p
                if other != source
            ]
            terms = [
                (q[term] - shares[term], term)
                for term in vocab
                if source_counts[source][term] and shares[term] > q[term]
            ]
            for part, items in (
                ("pair", sorted(pairs)),
                ("term", sorted(terms)[: config.top_terms]),
            ):
                results += [
                    (lang, source, part, item.decode(), -value, rank)
                    for rank, (value, item) in enumerate(items, 1)
                ]
    return sorted(results)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    sources = ["hot"] * 6 + ["a", "b", "é", "🙂", "￿", "", None]
    random_rows = [
        (
            rng.choice(["en", "en", "de", None]),
            rng.choice(sources),
            generate_text(rng, 25),
        )
        for _ in range(400)
    ]
    edge_case_rows = [
        ("en", "odd", text) for text in (*EDGE_CASE_TEXTS, "A1b_c`d{e@f[g\x7fh")
    ] * 3
    rows_without_terms = [
        ("en", "silent", "12 34"),
        ("en", "mute", None),
        ("xx", "a", "rare"),
        ("xx", "b", "words"),
    ]
    return [*random_rows, *edge_case_rows, *rows_without_terms, ("alone", "a", "")]


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.sets(st.binary(min_size=1, max_size=2), min_size=1).map(sorted)))
def test_pages_are_merged_in_order(pages):
    merged = merge_pages(zip(page) for page in sorted(pages))
    assert [term for (term,) in merged] == sorted(
        term for page in pages for term in page
    )


def test_merge_reads_pages_lazily():
    pages = iter([zip([b"a", b"c"]), zip([b"b", b"e"]), zip([b"d"]), zip([b"f"])])
    assert next(merge_pages(pages)) == (b"a",) and len(list(pages)) == 2


def test_divergence_matches_reference(spark, rows):
    result_df = compute_source_divergence(
        with_clashing_columns(create_dataframe(spark, TEXTS_SCHEMA, rows)).repartition(
            3
        )
    )
    assert sorted(map(tuple, result_df.collect())) == reference_divergence(
        rows, DivergenceSettings()
    )
    assert not re.search(
        "Cartesian|NestedLoop", get_executed_plan(result_df)
    ) and "WindowGroupLimit" in get_executed_plan(result_df)


@pytest.mark.usefixtures("tiny_tasks")
def test_divergence_matches_reference_with_many_runs_bands_and_shards(spark, rows):
    config = DivergenceSettings(
        min_documents=3, smoothing=1, top_terms=7, block_bytes=2000, band_sources=3
    )
    result_df = compute_source_divergence(
        create_dataframe(spark, TEXTS_SCHEMA, rows).repartition(3), config
    )
    assert sorted(map(tuple, result_df.collect())) == reference_divergence(rows, config)


def test_scaled_share_is_exact_for_counts_in_the_trillions(spark):
    count = 3 * 10**12 + 1
    total = 9 * 10**13 + 7
    n_terms = 10**9
    share_df = (
        spark.range(n_terms, n_terms + 1)
        .toDF("n_terms")
        .select(_scaled_share(lit(count), lit(total), DivergenceSettings()))
    )
    assert share_df.first()[0] == 1 + 10**9 * (count + 5) // (total + 5 * n_terms)


def test_empty_input_returns_no_rows(spark):
    assert (
        compute_source_divergence(create_dataframe(spark, TEXTS_SCHEMA, [])).collect()
        == []
    )
