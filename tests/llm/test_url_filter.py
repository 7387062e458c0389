import random
from collections import Counter

import pytest
from pyspark.sql.functions import xxhash64

from quantloom.llm import url_filter
from tests.helpers import collect_sorted_rows, create_dataframe
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    get_executed_plan,
    with_clashing_columns,
)

RULES = "host string, path string, verdict string"
PAGES = "page_id long, url string"


def classify_urls(spark, rules, urls, **options):
    index = url_filter.build_index(create_dataframe(spark, RULES, rules))
    return index.judge(create_dataframe(spark, PAGES, enumerate(urls)), **options)


def test_longest_matching_rule_takes_precedence(spark):
    rules = [
        ("net", "/", "block"),
        ("Example.NET", "/en/", "allow"),
        ("both.org", None, "allow"),
        ("both.org", "", "block"),
        ("b.io", "/xy", "block"),
        ("a.b.io", "/", "allow"),
        (None, "/", "block"),
        ("com", "/", "maybe"),
    ]
    expected = {
        "HTTP://WWW.Example.net/en/Ä?u=http://x/#y": (
            "www.example.net",
            "/en/Ä",
            "example.net/en/",
            "allow",
        ),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "unlisted"),
        "http://É.both.org": ("É.both.org", "", "both.org", "block"),
        "http://a.b.io/xyz": ("a.b.io", "/xyz", "a.b.io/", "allow"),
        "http://planet/": ("planet", "/", None, "unlisted"),
        "http://x.com/": ("x.com", "/", None, "unlisted"),
        f"://{'a.' * 9000}net/{'b/' * 9000}": (
            "a." * 9000 + "net",
            "/" + "b/" * 9000,
            "net/",
            "block",
        ),
        "example.net/": ("", "", None, "unlisted"),
        "": ("", "", None, "unlisted"),
        None: ("", "", None, "unlisted"),
    }
    verdicts = classify_urls(spark, rules, expected, default="unlisted")
    assert [row[2:] for row in collect_sorted_rows(verdicts, "page_id")] == list(
        expected.values()
    )
    assert "Exchange" not in get_executed_plan(verdicts)


@pytest.mark.parametrize("digests", [2**62, 5])
@pytest.mark.usefixtures("tiny_tasks")
def test_verdicts_match_brute_force_despite_hash_collisions(
    spark, monkeypatch, digests
):
    def generate_address():
        return ".".join(rng.choices("abcé", k=rng.randint(2, 4))), "/" + "".join(
            rng.choices("xy/", k=4)
        )

    def reference_verdict(host, path):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best = max(
            matching_rules,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
            default=None,
        )
        return (
            (host, path, best[0] + best[1], best[2])
            if best
            else (host, path, None, "allow")
        )

    monkeypatch.setattr(url_filter, "_digest", lambda text: xxhash64(text) % digests)
    rng = random.Random(1)
    addresses = [generate_address() for _ in range(900)]
    rules = [
        (host, path[: rng.randint(2, 5)], rng.choice(["allow", "block"]))
        for host, path in addresses[:200]
    ]
    verdicts = classify_urls(
        spark, rules, [f"https://{host}{path}" for host, path in addresses]
    )
    assert Counter(row[2:] for row in verdicts.collect()) == Counter(
        reference_verdict(*addr) for addr in addresses
    )


def test_handles_empty_tables_and_clashing_columns(spark):
    index = url_filter.build_index(create_dataframe(spark, RULES, []))
    pages = with_clashing_columns(
        create_dataframe(
            spark, f"{PAGES}, host int, rule int", [(1, "http://a/", 0, 0)] * 2
        )
    )
    assert (
        collect_sorted_rows(index.judge(pages).select("host", "rule", "verdict"))
        == [("a", None, "allow")] * 2
    )
    assert_clashing_columns_preserved(index.judge(pages))
    assert index.judge(pages.limit(0)).collect() == []


def test_build_index_rejects_rules_exceeding_max_bytes(spark):
    with pytest.raises(ValueError, match="max_bytes"):
        url_filter.build_index(
            create_dataframe(spark, RULES, [("example.net", "/", "block")]),
            max_bytes=10,
        )
